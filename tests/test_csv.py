"""Landing-line parsing and the CSV hand-off round trip."""

from contrail.plans.inputs import cleaned_flights
from contrail.sources.csv_lines import parse_csv_lines

HEADER = ",".join(f'"{c}"' for c in [
    "Year", "Quarter", "Month", "DayofMonth", "DayOfWeek", "FlightDate", "Reporting_Airline", "Tail_Number",
    "Flight_Number_Reporting_Airline", "Origin", "Dest", "CRSDepTime", "DepTime", "DepDelay", "DepDelayMinutes",
    "DepDel15", "DepartureDelayGroups", "DepTimeBlk", "TaxiOut", "WheelsOff", "WheelsOn", "TaxiIn", "CRSArrTime",
    "ArrTime", "ArrDelay", "ArrDelayMinutes", "ArrDel15", "ArrivalDelayGroups", "ArrTimeBlk", "Cancelled", "Diverted",
    "CRSElapsedTime", "ActualElapsedTime", "AirTime", "Distance", "DistanceGroup", "DivAirportLandings",
    "DestCityName", "OriginCityName", "CancellationCode", "CarrierDelay", "WeatherDelay", "NASDelay",
    "SecurityDelay", "LateAircraftDelay"]) + ","

# A made-up data line in the feed's layout.
GOOD = ('2021,1,1,1,5,2021-01-01,"2K","N1063B",10012,"QQD","DCJ",2335,2353,18.00,18.00,1.00,1,"2300-2359",'
        '20.00,13,227,7.00,222,234,12.00,12.00,0.00,0,"0001-0559",0.00,0.00,167.00,161.00,134.00,996.00,4,0,'
        '"Skó, ""GZ""","Vin, OS",,,,,,,')


def _parse(spark, lines):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(lines)]
    return parse_csv_lines(spark.createDataFrame(rows, "source_file string, line_number long, line string"))


def test_line_rules(spark):
    lines = [
        HEADER,
        GOOD,
        GOOD.replace("2021-01-01", "2021-02-30"),      # impossible date
        GOOD.replace("2021-01-01", "20210101"),        # other date format
        GOOD.replace(",18.00,18.00", ",--,18.00"),     # non-number delay
        GOOD.replace(",20.00,13", ",NaN,13"),          # NaN text
        GOOD[:120],                                    # cut short
        GOOD + '"extra"',                              # extra field
        GOOD.replace('"2K"', '2K"'),                   # unbalanced quote
        "",                                            # empty line
        HEADER,                                        # repeated header
        GOOD + "  ",                                   # trailing blanks
        GOOD,                                          # repeated line
    ]
    parsed = {r.line_number: r for r in _parse(spark, lines).collect()}
    valid = sorted(n for n, r in parsed.items() if r.valid)
    assert valid == [2, 6, 13]
    assert parsed[1].reason == "header"
    good = parsed[2]
    assert good.DestCityName == 'Skó, "GZ"' and good.OriginCityName == "Vin, OS"
    assert good.DepDelay == 18.0 and good.CancellationCode is None and good.Year == 2021


def test_parser_round_trips_random_rows(spark):
    """Random rows (made up for the test) formatted in the feed's layout parse back exactly."""
    import datetime as dt
    import random

    from contrail.schema import CSV_COLUMNS, RAW_TYPES

    rng = random.Random(7)
    alphabet = ['a', 'Z', ' ', ',', '"', 'é', 'ñ', '-', '1']

    def value(name):
        kind = RAW_TYPES[name].typeName()
        if rng.random() < 0.15:
            return None
        if kind == "integer":
            return rng.randint(-3000, 3000)
        if kind == "double":
            return round(rng.uniform(-500, 500), 2)
        if kind == "date":
            return dt.date(2021, 1, 1) + dt.timedelta(days=rng.randint(0, 729))
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))

    def field(v):
        if v is None:
            return ""
        if isinstance(v, str):
            return '"' + v.replace('"', '""') + '"'
        if isinstance(v, float):
            return f"{v:.2f}"
        return str(v)

    rows = [[value(c) for c in CSV_COLUMNS] for _ in range(300)]
    lines = [HEADER] + [",".join(field(v) for v in r) + "," for r in rows]
    parsed = _parse(spark, lines).where("valid").orderBy("line_number").collect()
    assert len(parsed) == len(rows)
    for got, want in zip(parsed, rows):
        for name, v in zip(CSV_COLUMNS, want):
            if isinstance(v, str) and v == "":
                assert got[name] == ""  # a quoted empty string stays empty text
            else:
                assert got[name] == v, (name, got[name], v)
