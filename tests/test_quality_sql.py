"""Ingestion and quality reports equal their DuckDB SQL in DuckDB."""

import pytest

from contrail.plans import quality
from tests.duckdb_check import assert_matches_sql

CASES = [
    (quality.run_missing_value_profile, quality.MISSING_VALUE_PROFILE_SQL),
    (quality.run_row_counts, quality.ROW_COUNTS_SQL),
    (quality.run_raw_flight_validation, quality.RAW_FLIGHT_VALIDATION_SQL),
    (quality.run_unmatched_airports_report, quality.UNMATCHED_AIRPORTS_REPORT_SQL),
    (quality.run_repeated_record_report, quality.REPEATED_RECORD_REPORT_SQL),
    (quality.run_late_record_report, quality.LATE_RECORD_REPORT_SQL),
    (quality.run_dedupe_flight_revisions, quality.DEDUPE_FLIGHT_REVISIONS_SQL),
    (quality.run_flight_version_history, quality.FLIGHT_VERSION_HISTORY_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_report_matches_duckdb_sql(spark, request, scale, query, sql):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(query(spark, folder), folder, sql)


def test_dedupe_is_idempotent(spark, odd):
    from contrail.operators.revisions import dedupe_flight_revisions
    from contrail.plans.inputs import raw_flights

    once = dedupe_flight_revisions(raw_flights(spark, odd))
    twice = dedupe_flight_revisions(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_history_holds_the_current_rows_of_every_moment(spark, odd):
    from pyspark.sql import functions as F

    from contrail.operators.revisions import dedupe_flight_revisions, flight_version_history
    from contrail.plans.inputs import raw_flights

    raw = raw_flights(spark, odd)
    history = flight_version_history(raw).cache()
    moments = sorted(r[0] for r in raw.select("ingested_at").distinct().collect() if r[0] is not None)
    for moment in (moments[0], moments[len(moments) // 2], moments[-1]):
        held = history.where((F.col("ingested_at") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).drop("valid_to")
        current = dedupe_flight_revisions(raw.where(F.col("ingested_at") <= moment))
        assert held.count() == current.count() > 0 and held.exceptAll(current).isEmpty()


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_csv_line_parse_matches_duckdb_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(quality.run_ingest_flight_csv_lines(spark, folder), folder, quality.INGEST_FLIGHT_CSV_LINES_SQL)
