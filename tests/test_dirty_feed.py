"""The feed's dirty lines and missing values. All rows are made up for the tests."""
from contrail.operators.quality import quarantine_rows, raw_flight_validation, violations_by_rule
from contrail.sources.csv_lines import parse_csv_lines
from tests.builders import raw_rows
from tests.test_csv import GOOD, HEADER


def test_fields_of_any_length(spark):
    long_text, quotes = GOOD.replace("N1063B", "x" * 1_000_000), GOOD.replace("N1063B", '""' * 200_000)
    unbalanced = GOOD.replace('"N1063B"', '"' + "x" * 1_000_000)
    rows = [("f.csv", i, line) for i, line in enumerate([HEADER, long_text, quotes, unbalanced], start=1)]
    parsed = parse_csv_lines(spark.createDataFrame(rows, "source_file string, line_number long, line string"))
    found = {r.line_number: r for r in parsed.selectExpr("line_number", "valid", "length(Tail_Number) AS size").collect()}
    assert (found[2].valid, found[2].size) == (True, 1_000_000)
    assert (found[3].valid, found[3].size) == (True, 200_000)
    assert not found[4].valid


def test_missing_values_break_no_rule(spark):
    rows = [
        {"DepDelay": None, "ArrDelay": None}, {"DepDelayMinutes": None, "ArrDelayMinutes": None, "DepDel15": None, "ArrDel15": None},
        {"FlightDate": None, "CRSDepTime": None, "Cancelled": None, "Diverted": None}, {},
        {"DayOfWeek": 1}, {"DepDelayMinutes": 4.0}, {"ArrDel15": 1.0}, {"CRSArrTime": 1075}, {"Diverted": 2.0}, {"Cancelled": 1.0}, {"TaxiIn": float("nan")},
    ]
    raw = raw_rows(spark, rows)
    expected = dict.fromkeys(["date_parts", "clamped_delay", "del15_flag", "clock_range", "flag_values", "cancelled_with_arrival", "nan_values"], 1)
    assert {r.rule: r.violations for r in raw_flight_validation(raw).collect()} == expected
    assert {r.rule: r.violations for r in violations_by_rule(quarantine_rows(raw)).collect()} == expected
