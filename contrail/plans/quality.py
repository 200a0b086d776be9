"""Ingestion and data-quality queries over a data folder, with DuckDB SQL stating their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import quality
from contrail.operators.revisions import dedupe_flight_revisions, flight_version_history
from contrail.plans.inputs import AIRPORT_DIMENSION_SQL, airport_dimension, cleaned_flights, raw_flights, with_cleaned
from contrail.schema import CLEANED_SCHEMA, FEATURE_COLUMNS, FLIGHT_KEY, RAW_FIELDS, RAW_TYPES
from contrail.session import materialize, work_dir
from contrail.sources import csv_files
from contrail.sources.csv_lines import ingest_flight_csv_lines
from contrail.sources.tables import read_csv_lines


def _q(c: str) -> str:
    return f'"{c}"'


MISSING_VALUE_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {_q(n)} IS NULL"
    + (f" OR isnan({_q(n)})" if t.typeName() == "double" else "")
    + f") AS {_q(n)}"
    for n, t in RAW_FIELDS
) + " FROM flights"


def run_missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_value_profile(raw_flights(spark, folder))


ROW_COUNTS_SQL = with_cleaned(
    "SELECT 'raw' AS stage, (SELECT count(*) FROM flights) AS rows "
    "UNION ALL SELECT 'cleaned', (SELECT count(*) FROM c)"
)


def run_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.row_counts_one_pass(raw_flights(spark, folder), airport_dimension(spark, folder))


def _violated(cond: str) -> str:
    return f"coalesce({cond}, false)"


_CLOCKS = ["CRSDepTime", "DepTime", "WheelsOff", "WheelsOn", "CRSArrTime", "ArrTime"]
_DOUBLES = [n for n, t in RAW_FIELDS if t.typeName() == "double"]
_RULES_SQL = {
    "date_parts": " OR ".join(_violated(c) for c in [
        "Year <> year(FlightDate)", "Quarter <> quarter(FlightDate)", "Month <> month(FlightDate)",
        "DayofMonth <> day(FlightDate)", "DayOfWeek <> isodow(FlightDate)"]),
    "clamped_delay": " OR ".join(_violated(c) for c in [
        f"{c} IS NOT NULL AND {c}Minutes <> greatest({c}, 0.0)" for c in ("DepDelay", "ArrDelay")]),
    "del15_flag": " OR ".join(_violated(c) for c in [
        f"{c}Delay IS NOT NULL AND {c}Del15 <> CASE WHEN {c}Delay >= 15 THEN 1.0 ELSE 0.0 END" for c in ("Dep", "Arr")]),
    "clock_range": " OR ".join(_violated(f"({c} < 0 OR {c} > 2400 OR {c} % 100 >= 60)") for c in _CLOCKS),
    "flag_values": " OR ".join(_violated(f"{c} NOT IN (0.0, 1.0)") for c in ("Cancelled", "Diverted")),
    "cancelled_with_arrival": _violated("Cancelled = 1.0 AND ArrTime IS NOT NULL"),
    "nan_values": " OR ".join(_violated(f"isnan({c})") for c in _DOUBLES),
}

RAW_FLIGHT_VALIDATION_SQL = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE {cond}) AS violations FROM flights"
    for rule, cond in _RULES_SQL.items()
)


def run_raw_flight_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per rule; rows breaking any rule go to a quarantine table."""
    return quality.violations_by_rule(materialize(quality.quarantine_rows(raw_flights(spark, folder)), "quarantine"))


_COMPLETE_SQL = " AND ".join(
    f"{_q(c)} IS NOT NULL" + (f" AND NOT isnan({_q(c)})" if RAW_TYPES[c].typeName() == "double" else "")
    for c in FEATURE_COLUMNS
)

UNMATCHED_AIRPORTS_REPORT_SQL = (
    f"WITH k AS (SELECT Origin, Dest FROM flights WHERE Diverted = 0 AND {_COMPLETE_SQL}), "
    f"d AS ({AIRPORT_DIMENSION_SQL}) "
    "SELECT 'origin' AS side, Origin AS code, count(*) AS rows FROM k "
    "WHERE Origin NOT IN (SELECT IATA FROM d) GROUP BY Origin "
    "UNION ALL SELECT 'dest', Dest, count(*) FROM k WHERE Dest NOT IN (SELECT IATA FROM d) GROUP BY Dest"
)


def run_unmatched_airports_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_airports_report(raw_flights(spark, folder), airport_dimension(spark, folder))


_KEY_SQL = "FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin"

REPEATED_RECORD_REPORT_SQL = (
    "WITH g AS (SELECT *, count(*) AS n FROM flights GROUP BY ALL), "
    "p AS (SELECT DISTINCT " + _KEY_SQL + ", source_file, ingested_at FROM g), "
    "r AS (SELECT source_file, count(*) FILTER (WHERE ingested_at > first_at) AS revised FROM "
    "(SELECT *, min(ingested_at) OVER (PARTITION BY " + _KEY_SQL + ") AS first_at FROM p) GROUP BY source_file) "
    "SELECT f.source_file, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated, "
    "CAST(coalesce(any_value(r.revised), 0) AS BIGINT) AS revised "
    "FROM g f LEFT JOIN r ON f.source_file = r.source_file GROUP BY f.source_file"
)


def run_repeated_record_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_record_report(raw_flights(spark, folder))


LATE_RECORD_REPORT_SQL = (
    "WITH f AS (SELECT source_file, ingested_at, count(*) AS rows, max(FlightDate) AS latest "
    "FROM flights GROUP BY 1, 2), "
    "m AS (SELECT *, max(latest) OVER (ORDER BY epoch_us(ingested_at) "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM f) "
    "SELECT m.source_file, m.ingested_at, m.rows, "
    "count(*) FILTER (WHERE x.FlightDate < m.mark) AS late_rows, "
    "CAST(max(CASE WHEN x.FlightDate < m.mark THEN m.mark - x.FlightDate END) AS INTEGER) AS max_lateness_days "
    "FROM m JOIN flights x ON x.source_file = m.source_file AND x.ingested_at = m.ingested_at "
    "GROUP BY m.source_file, m.ingested_at, m.rows"
)


def run_late_record_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_record_report(raw_flights(spark, folder))


DEDUPE_FLIGHT_REVISIONS_SQL = (
    "SELECT DISTINCT * EXCLUDE (rk) FROM (SELECT *, rank() OVER (PARTITION BY " + _KEY_SQL
    + " ORDER BY ingested_at DESC, source_file DESC) AS rk FROM flights) WHERE rk = 1"
)


def run_dedupe_flight_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The current-version raw table, stored as a table and read back."""
    return materialize(dedupe_flight_revisions(raw_flights(spark, folder)), "current-flights")


FLIGHT_VERSION_HISTORY_SQL = (
    f"WITH d AS (SELECT DISTINCT {_KEY_SQL}, ingested_at, source_file FROM flights), n AS (SELECT *, lead(ingested_at) OVER ("
    f"PARTITION BY {_KEY_SQL} ORDER BY ingested_at NULLS FIRST, source_file NULLS FIRST) AS valid_to FROM d) "
    "SELECT DISTINCT f.*, n.valid_to FROM flights f JOIN n ON "
    + " AND ".join(f"f.{_q(c)} IS NOT DISTINCT FROM n.{_q(c)}" for c in [*FLIGHT_KEY, "ingested_at", "source_file"])
)


def run_flight_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of all flights with their time spans, stored as a table and read back."""
    return materialize(flight_version_history(raw_flights(spark, folder)), "flight-versions")


def _ingest_sql() -> str:
    from contrail.schema import CSV_COLUMNS
    from contrail.sources.csv_lines import (
        DATE_PATTERN, DECIMAL_PATTERN, FIELD_COUNT, FIELD_KINDS, INTEGER_PATTERN,
    )

    # DuckDB's engine has no possessive repeats and needs none.
    field = '"(?:[^"]|"")*"|[^,"]*'
    whole_line = f"^(?:{field})(?:,(?:{field})){{{FIELD_COUNT - 1}}}$"

    def lit(text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    casts, checks = [], []
    for i, name in enumerate(CSV_COLUMNS, start=1):
        t, kind = f"ts[{i}]", FIELD_KINDS[i - 1]
        if kind == "int":
            casts.append(f"TRY_CAST({t} AS INTEGER) AS {_q(name)}")
            checks.append(f"({t} IS NULL OR (regexp_matches({t}, {lit(INTEGER_PATTERN)}) AND TRY_CAST({t} AS INTEGER) IS NOT NULL))")
        elif kind == "double":
            casts.append(f"TRY_CAST({t} AS DOUBLE) AS {_q(name)}")
            checks.append(f"({t} IS NULL OR regexp_matches({t}, {lit(DECIMAL_PATTERN)}))")
        elif kind == "date":
            casts.append(f"TRY_CAST({t} AS DATE) AS {_q(name)}")
            checks.append(f"({t} IS NULL OR (regexp_matches({t}, {lit(DATE_PATTERN)}) AND TRY_CAST({t} AS DATE) IS NOT NULL))")
        else:
            casts.append(f"{t} AS {_q(name)}")
    unquote = (
        "list_transform(fs, lambda f: CASE WHEN starts_with(f, '\"') "
        "THEN replace(substring(f, 2, length(f) - 2), '\"\"', '\"') WHEN f = '' THEN NULL ELSE f END)"
    )
    return (
        "WITH l AS (SELECT source_file, line_number, "
        f"regexp_extract_all(',' || line, {lit(',(' + field + ')')}, 1) AS fs FROM ontime_csv_lines "
        f"WHERE line_number > 1 AND regexp_matches(line, {lit(whole_line)})), "
        f"t AS (SELECT source_file, line_number, fs[46] AS last_field, {unquote} AS ts FROM l) "
        "SELECT " + ", ".join(casts) + ", source_file, CAST(line_number AS BIGINT) AS line_number FROM t "
        "WHERE last_field = '' AND " + " AND ".join(checks)
    )


# Valid landing lines parsed by position, with the same field and type rules.
INGEST_FLIGHT_CSV_LINES_SQL = _ingest_sql()


def run_ingest_flight_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the landing lines, append valid rows to a raw table and invalid
    lines to a quarantine table, and return the raw rows as stored."""
    from contrail.schema import CSV_COLUMNS
    from contrail.sources.csv_lines import load_landing_lines

    base = work_dir(spark, "landing")
    load_landing_lines(read_csv_lines(spark, folder), f"{base}/raw", f"{base}/quarantine")
    schema = ingest_flight_csv_lines(read_csv_lines(spark, folder)).schema
    return spark.read.schema(schema).parquet(f"{base}/raw").select(*CSV_COLUMNS, "source_file", "line_number")


def run_capture_raw_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the raw schema from the first landing file, store it as JSON,
    load it back and list its fields as (position, name, type)."""
    base = work_dir(spark, "raw-schema")
    schema = csv_files.capture_raw_schema(read_csv_lines(spark, folder))
    csv_files.store_schema(spark, schema, f"{base}/schema.json")
    stored = csv_files.load_schema(spark, f"{base}/schema.json")
    rows = csv_files.schema_fields(stored)
    return spark.createDataFrame(rows, "position int, name string, type string")


def run_export_cleaned_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned table as headed CSV and read it back by position."""
    target = f"{work_dir(spark, 'cleaned-csv')}/cleaned"
    csv_files.write_csv(cleaned_flights(spark, folder), target)
    return csv_files.read_csv_typed(spark, target, CLEANED_SCHEMA)
