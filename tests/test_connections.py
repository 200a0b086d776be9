"""Connections, earliest arrivals and aircraft rotations. Small timetables are made up for the tests."""

import datetime as dt
import random

import pytest

from contrail.operators.connections import aircraft_rotations, earliest_arrivals, missed_connections
from contrail.operators.history import delay_history_features
from contrail.operators.revisions import dedupe_flight_revisions
from contrail.plans import punctuality
from contrail.sources.tables import read_flights
from tests.builders import cleaned_rows, raw_rows
from tests.duckdb_check import assert_matches_sql


@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_missed_connections_match_duckdb_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(punctuality.run_missed_connections(spark, folder), folder, punctuality.MISSED_CONNECTIONS_SQL)


def flight(origin, dest, dep, arr, day=1, **other):
    return {"FlightDate": dt.date(2013, 3, day), "Origin": origin, "Dest": dest, "CRSDepTime": dep, "CRSArrTime": arr, **other}


def test_layovers_include_both_ends_and_midnight(spark):
    flights = raw_rows(spark, [
        flight("AAA", "HUB", 2000, 2230, ArrDelay=0.0),
        flight("HUB", "BBB", 2315, 2359, DepDelay=0.0),  # 45 minutes
        flight("HUB", "CCC", 130, 300, day=2, DepDelay=0.0),  # 180 minutes, over midnight
        flight("HUB", "DDD", 2314, 2359, DepDelay=0.0), flight("HUB", "EEE", 131, 300, day=2, DepDelay=0.0),  # a minute outside
        flight("HUB", "AAA", 2330, 100, DepDelay=0.0),  # back to where it came from
        flight("HUB", "FFF", 2330, 100, DepDelay=None), flight("HUB", "GGG", 2330, 100, DepDelay=float("nan")),
    ])
    found = {r.airport: (r.connections, r.made, r.missed_share) for r in missed_connections(flights).collect()}
    assert found == {"HUB": (4, 2, 0.5)}


@pytest.mark.parametrize("late, made", [(15.0, 1), (16.0, 0)])
def test_a_transfer_needs_half_an_hour(spark, late, made):
    flights = raw_rows(spark, [flight("AAA", "HUB", 800, 900, ArrDelay=late), flight("HUB", "BBB", 945, 1000, DepDelay=0.0)])
    assert missed_connections(flights).first().made == made


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_delay_history_matches_duckdb_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(punctuality.run_delay_history_features(spark, folder), folder, punctuality.DELAY_HISTORY_FEATURES_SQL)


def test_history_counts_calendar_days_before_the_flight(spark):
    rows = [flight("AAA", "BBB", 800, 900, day=d, ArrDelay=late) for d, late in ((1, 5.0), (1, 0.0), (4, 9.0), (5, 9.0), (5, -1.0))]
    found = {(r.FlightDate.day, r.route_flights, r.route_late_share) for r in delay_history_features(cleaned_rows(spark, rows), days=3).collect()}
    assert found == {(1, 0, None), (4, 2, 0.5), (5, 1, 1.0)}


def search_all_journeys(timetable, transfer=45):
    """Earliest arrivals by following every journey."""
    best = {}
    def go(start, place, ready, day):
        for origin, dest, leaves, lands in timetable[day]:
            if origin == place and leaves >= ready:
                if dest != start:
                    best[day, start, dest] = min(lands, best.get((day, start, dest), lands))
                go(start, dest, lands + transfer, day)
    for day, flights in timetable.items():
        for start in {f[0] for f in flights}:
            go(start, start, 0, day)
    return best


def test_earliest_arrivals_equal_all_journeys(spark):
    draw = random.Random(3)
    clock = lambda minute: minute // 60 % 24 * 100 + minute % 60
    timetable, rows = {}, []
    for day in range(1, 5):
        timetable[day] = []
        for _ in range(25):
            origin, dest = draw.sample(["AAA", "BBB", "CCC", "DDD", "EEE"], 2)
            leaves = draw.randrange(0, 1440, 5)
            lands = leaves + draw.randrange(0, 300, 5)
            timetable[day].append((origin, dest, leaves, lands))
            rows.append(flight(origin, dest, clock(leaves), clock(lands), day=day))
    found = earliest_arrivals(raw_rows(spark, rows + rows[:5]))
    assert found.dtypes == [("FlightDate", "date"), ("Origin", "string"), ("Dest", "string"), ("arrival", "int")]
    assert {(r.FlightDate.day, r.Origin, r.Dest): r.arrival for r in found.collect()} == search_all_journeys(timetable)


def test_a_minute_short_of_the_transfer_misses_the_flight(spark):
    rows = [flight("AAA", "BBB", 800, 900), flight("BBB", "CCC", 944, 1030), flight("BBB", "CCC", 945, 1100)]
    assert {(r.Origin, r.Dest): r.arrival for r in earliest_arrivals(raw_rows(spark, rows)).collect()}["AAA", "CCC"] == 660


def test_no_direct_flight_is_earlier(spark, small):
    flights = dedupe_flight_revisions(read_flights(spark, small))
    found = {(r.FlightDate, r.Origin, r.Dest): r.arrival for r in earliest_arrivals(flights).collect()}
    minutes = lambda t: t // 100 * 60 + t % 100
    for r in flights.where("Origin != Dest").collect():
        lands = minutes(r.CRSArrTime) + (1440 if r.CRSArrTime < r.CRSDepTime else 0)
        assert found[r.FlightDate, r.Origin, r.Dest] <= lands


def test_rotations_split_delay_into_inherited_and_added(spark):
    columns = "FlightDate date, Tail_Number string, Flight_Number_Reporting_Airline bigint, Origin string, Dest string, CRSDepTime int, CRSArrTime int, DepDelay double, ArrDelay double, Cancelled double"
    day = lambda d: dt.date(2021, 5, d)
    rows = [
        (day(1), "n1 ", 1, "AAA", "BBB", 800, 900, 20.0, 30.0, 0.0), (day(1), "N1", 2, "BBB", "CCC", 1000, 1100, 50.0, 10.0, 0.0),
        (day(1), "N1", 2, "BBB", "CCC", 1000, 1100, 50.0, 10.0, 0.0),  # repeated row
        (day(1), "N1", 3, "CCC", "DDD", 1200, 1300, float("nan"), 5.0, 0.0), (day(1), "N1", 4, "XXX", "AAA", 1400, 1500, 7.0, None, 0.0),  # moved without a record
        (day(1), "N1", 5, "AAA", "BBB", 2100, 2330, 3.0, 9.0, 0.0),  # exactly 360 minutes on the ground
        (day(2), "N1", 6, "BBB", "AAA", 100, 200, 4.0, 0.0, 0.0), (day(2), "N1", 7, "AAA", "BBB", 801, 900, -5.0, 0.0, 0.0),  # over midnight; 361 minutes
        (day(2), "N1", 8, "BBB", "CCC", 930, 1000, None, None, 1.0), (day(2), None, 9, "AAA", "BBB", 800, 900, 1.0, 1.0, 0.0), (day(2), "  ", 10, "AAA", "BBB", 800, 900, 1.0, 1.0, 0.0),
    ]
    found = {r.first_flight: (r.FlightDate, r.aircraft, r.flights, r.inherited, r.added) for r in aircraft_rotations(spark.createDataFrame(rows, columns)).collect()}
    assert found == {1: (day(1), "N1", 3, 30.0, 40.0), 4: (day(1), "N1", 3, 4.0, 10.0), 7: (day(2), "N1", 1, 0.0, 0.0)}


def test_rotations_keep_every_flight_and_minute(spark, medium):
    flights = spark.read.parquet(f"{medium}/aircraft_flights.parquet")
    flown = flights.dropDuplicates().where("Cancelled = 0 AND trim(Tail_Number) != ''")
    expected = flown.selectExpr("count(*)", "sum(CASE WHEN DepDelay > 0 AND NOT isnan(DepDelay) THEN DepDelay ELSE 0 END)").first()
    found = punctuality.run_aircraft_rotations(spark, medium)
    assert tuple(found.selectExpr("sum(flights)", "sum(inherited + added)").first()) == tuple(expected)
    assert found.count() == found.select("FlightDate", "first_flight").distinct().count()


def test_sketches_answer_ranges_within_a_point_of_rank(spark, medium):
    from contrail.operators.delay_sketches import daily_delay_sketches, delays_in_ranges
    from contrail.plans.inputs import cleaned_flights

    delays = sorted((r.FlightDate, r.ArrDelay) for r in cleaned_flights(spark, medium).select("FlightDate", "ArrDelay").collect())
    found = punctuality.run_delay_sketch_rollup(spark, medium).collect()
    months = len({(d.year, d.month) for d, _ in delays})
    assert len(found) == months * (months + 1) // 2
    for r in found:
        own = [late for d, late in delays if r.from_date <= d <= r.to_date]
        assert r.flights == len(own)
        for p, value in ((0.5, r.median_delay), (0.9, r.p90_delay)):
            assert sum(x <= value for x in own) >= (p - 0.01) * len(own) and sum(x < value for x in own) <= (p + 0.01) * len(own)
    empty = spark.createDataFrame([(dt.date(1990, 1, 1), dt.date(1990, 1, 9))], "from_date date, to_date date")
    assert [tuple(r)[2:] for r in delays_in_ranges(daily_delay_sketches(cleaned_rows(spark, [{}])), empty).collect()] == [(0, None, None)]
