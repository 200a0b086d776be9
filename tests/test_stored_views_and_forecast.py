"""Stored dashboard views and the late-arrival forecast."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from contrail.ml.forecast import area_under_curve, forecast_inputs, forecast_late_arrivals, late_probability, retrain_delay_forecast
from contrail.operators.rankings import daily_flights_for_place
from contrail.operators.routes import airport_routes, state_routes
from contrail.operators.trends import arrival_delay_trend, departure_delay_trend
from contrail.plans.inputs import cleaned_flights
from contrail.plans.stored_views import precompute_dashboard_views, read_stored_view
from tests.builders import cleaned_rows
from tests.duckdb_check import canonical


def test_stored_results_equal_their_queries(spark, small, tmp_path):
    cleaned = cleaned_flights(spark, small).cache()
    listed = precompute_dashboard_views(cleaned, str(tmp_path))
    rows = {tuple(r)[:4]: r.rows for r in listed.collect()}
    n = lambda c: cleaned.select(c).distinct().count()
    ends = [n(f"{end}_{kind}_FULL_NAME") for end in ("ORIGIN", "DEST") for kind in ("STATE", "AIRPORT")]
    assert len(rows) == 4 * n("Origin") + sum(ends) + 3 * sum(ends) and min(rows.values()) > 0
    busiest = lambda c: cleaned.groupBy(c).count().orderBy(F.desc("count"), c).first()[0]
    airport, state, name = busiest("Origin"), busiest("DEST_STATE_FULL_NAME"), busiest("ORIGIN_AIRPORT_FULL_NAME")
    cases = [
        ("airport_routes", "Origin", airport, q, airport_routes(cleaned, airport, query=q)) for q in ("NumFlights", "AverageArrivalDelay")
    ] + [
        ("state_routes", "Origin", airport, "AverageArrivalDelay", state_routes(cleaned, airport, query="AverageArrivalDelay")),
        ("daily_flights_for_place", "ORIGIN_AIRPORT_FULL_NAME", name, "Daily", daily_flights_for_place(cleaned, "ORIGIN_AIRPORT_FULL_NAME", name)),
        ("arrival_delay_trend", "DEST_STATE_FULL_NAME", state, "Monthly", arrival_delay_trend(cleaned, state, aggregation_level="Monthly")),
        ("departure_delay_trend", "ORIGIN_AIRPORT_FULL_NAME", name, "Weekly", departure_delay_trend(cleaned, name, "ORIGIN_AIRPORT_FULL_NAME", "Weekly")),
    ]
    for view, attribute, place, option, expected in cases:
        found = read_stored_view(spark, str(tmp_path), view, attribute, place, option)
        assert found.columns == expected.columns
        assert canonical(found.collect()) == canonical(expected.collect()), view
        assert rows[view, attribute, place, option] == found.count()
    cleaned.unpersist()


def test_a_rerun_replaces_results_and_places_compare_exactly(spark, tmp_path):
    names = ["Alpha", "alpha", "Alpha ", "Álpha"]
    first = cleaned_rows(spark, [{"ORIGIN_AIRPORT_FULL_NAME": name} for name in [*names, "Gone"]])
    precompute_dashboard_views(first, str(tmp_path))
    second = precompute_dashboard_views(first.where("ORIGIN_AIRPORT_FULL_NAME != 'Gone'"), str(tmp_path))
    assert {r.place for r in second.where("attribute = 'ORIGIN_AIRPORT_FULL_NAME'").collect()} == set(names)
    for name in names:
        found = read_stored_view(spark, str(tmp_path), "daily_flights_for_place", "ORIGIN_AIRPORT_FULL_NAME", name, "Daily")
        assert [tuple(r) for r in found.collect()] == [(dt.date(2013, 3, 2), 1)]


def test_forecast_knows_the_schedule_only(spark, medium, tmp_path):
    cleaned = cleaned_flights(spark, medium).cache()
    cutoff = dt.date(2022, 9, 1)
    found = forecast_late_arrivals(cleaned, f"{tmp_path}/a", cutoff).cache()
    assert found.count() == cleaned.where(F.col("FlightDate") >= F.lit(cutoff)).count() >= 3000
    assert found.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1 OR prediction != int(probability >= 0.5)").isEmpty()
    assert area_under_curve(found) >= 0.54
    assert spark.read.parquet(f"{tmp_path}/a/accuracy").first().flights == found.count()

    # Flights of the scored days with other actual times, and one with a carrier and airport never seen before.
    later = F.col("FlightDate") >= F.lit(cutoff)
    measured = ["DepTime", "DepDelay", "TaxiOut", "WheelsOff", "WheelsOn", "TaxiIn", "ArrTime", "ArrDelay", "AirTime", "ActualElapsedTime", "DepDel15", "ArrDel15"]
    changed = cleaned.withColumns({c: F.when(later, F.lit(7).cast(t)).otherwise(F.col(c)) for c, t in cleaned.dtypes if c in measured})
    key = ["FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "probability"]
    again = forecast_late_arrivals(changed, f"{tmp_path}/b", cutoff).select(key)
    assert again.exceptAll(found.select(key)).isEmpty() and found.select(key).exceptAll(again).isEmpty()
    new = forecast_inputs(cleaned_rows(spark, [{"Reporting_Airline": "??", "Origin": "???"}]))
    assert 0 < late_probability(PipelineModel.load(f"{tmp_path}/a/model"), new).first().probability < 1
    with pytest.raises(ValueError):
        forecast_late_arrivals(cleaned, f"{tmp_path}/c", dt.date(2000, 1, 1))


def test_a_forecast_is_replaced_only_when_beaten(spark, tmp_path):
    """Made-up months: carrier AA is late on even days, BB never; in May all flights are late."""
    rows = [{"FlightDate": dt.date(2013, m, d), "Month": m, "Reporting_Airline": c, "ArrDelay": 5.0 if m == 5 or (c == "AA" and d % 2 == 0) else -5.0}
            for m in (3, 4, 5, 6) for d in range(1, 21) for c in ("AA", "BB")]
    found = retrain_delay_forecast(cleaned_rows(spark, rows), str(tmp_path)).orderBy("month").collect()
    assert [(r.month.month, r.flights, r.promoted) for r in found] == [(4, 40, True), (5, 40, False), (6, 40, False)]
    assert found[0].current_auc is None and found[0].new_auc > 0.5
    assert (found[1].current_auc, found[1].new_auc) == (None, None) and found[2].current_auc == found[2].new_auc
    assert spark.read.parquet(f"{tmp_path}/in_use").count() == 1
