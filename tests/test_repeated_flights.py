"""Flights with one row stay where they are; only flights with several rows are compared. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.operators import revisions
from contrail.operators.quality import repeated_record_report
from tests.builders import raw_rows
from tests.test_plans import plan_text

KEY = "Flight_Number_Reporting_Airline"


def deliveries(spark):
    later = {"source_file": "later.csv", "ingested_at": dt.datetime(2013, 5, 1)}
    return raw_rows(spark, [
        {KEY: 1}, {KEY: 2}, {KEY: 2}, {KEY: 3}, {KEY: 3, "ArrDelay": 9.0, **later}, {KEY: 4, "ArrDelay": 1.0}, {KEY: 4, "ArrDelay": 2.0},
        {KEY: None}, {KEY: None, "ArrDelay": 7.0, **later},
    ])


def test_only_flights_with_several_rows_are_compared(spark):
    single, several = revisions.split_repeated_flights(deliveries(spark), revisions.FLIGHT_KEY)
    assert [r[KEY] for r in single.collect()] == [1]
    assert several.count() == 8


@pytest.mark.parametrize("known", [revisions.KNOWN_FLIGHTS, 0])
def test_results_do_not_depend_on_how_many_flights_repeat(spark, monkeypatch, known):
    monkeypatch.setattr(revisions, "KNOWN_FLIGHTS", known)
    raw = deliveries(spark)
    current = revisions.dedupe_flight_revisions(raw)
    assert current.columns == raw.columns
    order = lambda rows: sorted(rows, key=str)
    assert order((r[KEY], r.ArrDelay) for r in current.collect()) == order([(1, 5.0), (2, 5.0), (3, 9.0), (4, 1.0), (4, 2.0), (None, 7.0)])
    history = revisions.flight_version_history(raw)
    found = order((r[KEY], r.ArrDelay, r.ended) for r in history.select("*", F.col("valid_to").isNotNull().alias("ended")).collect())
    assert found == order([
        (1, 5.0, False), (2, 5.0, False), (3, 5.0, True), (3, 9.0, False), (4, 1.0, False), (4, 2.0, False), (None, 5.0, True), (None, 7.0, False)])


def test_repeats_are_counted_without_shuffling_whole_rows(spark):
    nan = float("nan")
    raw = raw_rows(spark, [
        {KEY: 1, "CarrierDelay": 5.0}, {KEY: 1, "WeatherDelay": 5.0},  # the same values in other columns
        {KEY: 2, "TaxiIn": 0.0}, {KEY: 2, "TaxiIn": -0.0}, {KEY: 3, "TaxiIn": nan}, {KEY: 3, "TaxiIn": nan}, {KEY: 3, "TaxiIn": None},
        {KEY: 3, "source_file": "later.csv", "ingested_at": dt.datetime(2013, 5, 1)},
    ])
    report = repeated_record_report(raw)
    assert {(r.source_file, r.rows, r.repeated, r.revised) for r in report.collect()} == {("ontime_2013_03.csv", 7, 2, 0), ("later.csv", 1, 0, 1)}
    exchanged = [part for part in plan_text(report).split("\n\n") if ") Exchange" in part.split("\n")[0]]
    assert exchanged and not any("TaxiIn" in part for part in exchanged)
