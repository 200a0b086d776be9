"""Punctuality reports and the route map at state scope. Small rows are made up for the tests."""

import datetime as dt

import pytest

from contrail.operators.punctuality import delay_change_drivers, route_punctuality
from contrail.operators.routes import state_route_map_view, state_routes
from contrail.plans import models, punctuality
from contrail.plans.inputs import cleaned_flights
from contrail.sources.tables import read_states
from tests.builders import cleaned_rows
from tests.duckdb_check import assert_matches_sql


@pytest.mark.parametrize("scale", ["medium", "odd"])
@pytest.mark.parametrize("query, sql", [
    (punctuality.run_delay_causes, punctuality.DELAY_CAUSES_SQL), (punctuality.run_route_punctuality, punctuality.ROUTE_PUNCTUALITY_SQL),
    (punctuality.run_delay_change_drivers, punctuality.DELAY_CHANGE_DRIVERS_SQL),
], ids=["delay_causes", "route_punctuality", "delay_change_drivers"])
def test_report_matches_duckdb_sql(spark, request, scale, query, sql):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(query(spark, folder), folder, sql)


def test_percentiles_are_delays_that_occurred(spark):
    row = route_punctuality(cleaned_rows(spark, [{"ArrDelay": d} for d in (-5.0, 0.0, 10.0, 40.0)])).first()
    assert (row.flights, row.on_time_share, row.median_delay, row.p90_delay) == (4, 0.75, 0.0, 40.0)


def test_change_of_mean_delay_splits_into_punctuality_and_mix(spark):
    old, new = dt.date(2013, 5, 1), dt.date(2014, 5, 1)
    flights = cleaned_rows(spark, [
        {"FlightDate": day, "Reporting_Airline": carrier, "ArrDelay": delay} for day, carrier, delay in (
            (old, "AA", 10.0), (old, "BB", 30.0), (new, "AA", 20.0), (new, "AA", 20.0), (new, "AA", 20.0), (new, "CC", 0.0))])
    found = {r.Reporting_Airline: r for r in delay_change_drivers(flights).collect()}
    # Means: 20 before, 15 after. AA went from half to three quarters of all flights and from 10 to 20 minutes.
    assert (found["AA"].punctuality_effect, found["AA"].mix_effect) == (6.25, -0.625)
    assert (found["BB"].delay_after, found["BB"].flights_after, found["BB"].punctuality_effect, found["BB"].mix_effect) == (None, 0, 0.0, -6.25)
    assert sum(r.punctuality_effect + r.mix_effect for r in found.values()) == pytest.approx(15 - 20)
    with pytest.raises(ValueError, match="no flights from 2015"):
        delay_change_drivers(flights, after=(dt.date(2015, 1, 1), dt.date(2015, 12, 31)))
    with pytest.raises(ValueError):
        delay_change_drivers(flights.limit(0))


def test_state_routes_get_names_weights_and_sizes(spark):
    rows = [{"DEST_STATE": s, "ArrDelay": d} for s, d in (("S1", -5.0), ("S2", 0.0), ("S3", 15.0), ("S3", 15.0))]
    names = spark.createDataFrame([(f"Städt {i}", "", f"S{i}") for i in (1, 2, 3)], "State string, unk string, Abbreviation string")
    found = {r.DEST_STATE: r for r in state_route_map_view(cleaned_rows(spark, rows), names, query="AverageArrivalDelay").collect()}
    assert {s: (r.weight, r.size) for s, r in found.items()} == {"S1": (0.0, 1.0), "S2": (0.25, 6.0), "S3": (1.0, 21.0)}
    assert found["S3"].label == "Städt 3: 15.00" and found["S3"].ORIGIN_STATE_FULL_NAME == "Städt 1"
    counted = {r.DEST_STATE: r.weight for r in state_route_map_view(cleaned_rows(spark, rows), names).collect()}
    assert counted == {"S1": 0.5, "S2": 0.5, "S3": 1.0}


def test_state_map_keeps_the_routes(spark, small):
    cleaned, states = cleaned_flights(spark, small), read_states(spark, small)
    routes, view = state_routes(cleaned), state_route_map_view(cleaned, states)
    assert view.select("ORIGIN_STATE", "DEST_STATE", "NumFlights").exceptAll(routes.select("ORIGIN_STATE", "DEST_STATE", "NumFlights")).count() == 0
    assert view.count() == routes.count()


def test_classifier_trains_on_the_balanced_rows(spark, small):
    key = ["FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "ArrDelay"]
    balanced = models.classifier_data(cleaned_flights(spark, small)).balanced.select(key)
    expected = models.run_balance_classes(spark, small).select(key)
    assert balanced.exceptAll(expected).count() == 0 and expected.exceptAll(balanced).count() == 0
