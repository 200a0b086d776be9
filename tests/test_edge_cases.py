"""Hand-worked edge cases for cleaning, summaries, rankings and rollups."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from contrail.functions.calendar import week_of_month
from contrail.ml.features import add_cyclic_time_features, with_delay_label
from contrail.operators import rankings, rollups, routes, summaries, trends
from contrail.operators.cleaning import build_airport_dimension, filter_date_range, filter_month_day_box, prepare_flights
from contrail.operators.quality import missing_value_profile
from tests.builders import airports, cleaned_rows, raw_rows, states

D = dt.date


def test_week_of_month_examples(spark):
    days = [(D(2013, 3, 2),), (D(2013, 3, 3),), (D(2013, 3, 31),), (D(2013, 4, 1),)]
    df = spark.createDataFrame(days, "d date").select(week_of_month(F.col("d")).alias("w"))
    assert [r.w for r in df.collect()] == [D(2013, 3, 1), D(2013, 3, 2), D(2013, 3, 6), D(2013, 4, 1)]


def test_week_of_month_matches_calendar_rule(spark):
    start = D(2020, 1, 1)
    days = [(start + dt.timedelta(days=i),) for i in range(366 * 3)]
    got = spark.createDataFrame(days, "d date").select("d", week_of_month(F.col("d")).alias("w")).collect()
    for r in got:
        first = r.d.replace(day=1)
        offset = (first.weekday() + 1) % 7  # Sunday-first column of day 1
        assert r.w == r.d.replace(day=(r.d.day + offset - 1) // 7 + 1)


def test_date_range_keeps_both_bounds(spark):
    df = cleaned_rows(spark, [{"FlightDate": d} for d in (D(2013, 3, 1), D(2013, 3, 2), D(2013, 3, 9), D(2013, 3, 10))])
    kept = filter_date_range(df, "2013-03-02", "2013-03-09").select("FlightDate").collect()
    assert sorted(r[0] for r in kept) == [D(2013, 3, 2), D(2013, 3, 9)]


def test_month_day_box_is_not_a_date_range(spark):
    df = cleaned_rows(spark, [{"Month": 1, "DayofMonth": 25}, {"Month": 2, "DayofMonth": 10}])
    kept = filter_month_day_box(df, 1, 3, 10, 20).collect()
    assert [(r.Month, r.DayofMonth) for r in kept] == [(2, 10)]


def test_prepare_keeps_only_the_good_row(spark):
    raw = raw_rows(spark, [
        {"Flight_Number_Reporting_Airline": 1},
        {"Flight_Number_Reporting_Airline": 2, "Diverted": 1.0},
        {"Flight_Number_Reporting_Airline": 3, "Tail_Number": None},
        {"Flight_Number_Reporting_Airline": 4, "DepDelay": float("nan")},
        {"Flight_Number_Reporting_Airline": 5, "Dest": "ZZZ"},
        {"Flight_Number_Reporting_Airline": 6, "Dest": "PRR"},
        {"Flight_Number_Reporting_Airline": 7, "CarrierDelay": None, "CancellationCode": None},
    ])
    out = prepare_flights(raw, airports(spark), states(spark)).collect()
    assert sorted(r.Flight_Number_Reporting_Airline for r in out) == [1, 7]
    row = out[0]
    assert row.DEST_AIRPORT_FULL_NAME == "Beta Field "  # trailing blank kept
    assert row.ORIGIN_STATE_FULL_NAME == "State One" and row.WeekofMonth == D(2013, 3, 1)


def test_airport_dimension_drops_territories_and_unknown_states(spark):
    dim = build_airport_dimension(airports(spark), states(spark)).collect()
    assert sorted(r.IATA for r in dim) == ["AAA", "BBB"]


def test_cancellations_honour_dates_but_rollup_does_not(spark):
    raw = raw_rows(spark, [
        {"FlightDate": D(2013, 3, 2), "Cancelled": 1.0},
        {"FlightDate": D(2013, 5, 2), "Cancelled": 1.0},
    ])
    ranged = summaries.carrier_cancellations(raw, "2013-03-01", "2013-03-31").collect()
    whole = rollups.carrier_cancellation_rollup(raw).collect()
    assert ranged[0].Cancelled == 1.0 and whole[0].Cancelled == 2.0


def test_range_kpis_worked_example(spark):
    cleaned = cleaned_rows(spark, [
        {"FlightDate": D(2013, 3, 1), "ArrDelay": 10.0},
        {"FlightDate": D(2013, 3, 2), "ArrDelay": -2.0},
        {"FlightDate": D(2013, 3, 2), "ArrDelay": 0.0},
        {"FlightDate": D(2013, 3, 2), "ArrDelay": 4.0},
    ])
    raw = raw_rows(spark, [{"FlightDate": D(2013, 3, 2), "Cancelled": 1.0}])
    row = rollups.range_kpis(cleaned, raw).first()
    assert (row.flights, row.delayed, row.cancelled, row.diverted) == (4, 2, 1.0, 0.0)
    assert row.average_delay == pytest.approx(3.0)
    from_rollups = rollups.range_kpis_from_rollups(
        rollups.daily_delay_rollup(cleaned), rollups.daily_disruption_rollup(raw)
    ).first()
    assert tuple(from_rollups) == tuple(row)
    empty = rollups.range_kpis(cleaned, raw, "2014-01-01", "2014-01-31").first()
    assert tuple(empty) == (0, 0, 0.0, 0.0, None)


def test_disruption_weekday_is_monday_first(spark):
    raw = raw_rows(spark, [{"FlightDate": D(2013, 1, 1)}])
    assert rollups.daily_disruption_rollup(raw).first().DayOfWeek == 2


def test_period_profile_averages_hhmm_as_numbers(spark):
    df = cleaned_rows(spark, [{"DepTime": 2350}, {"DepTime": 10}])
    assert summaries.period_profile(df).first().DepTime == pytest.approx(1180.0)


def test_signed_and_clamped_delay_means(spark):
    df = cleaned_rows(spark, [
        {"ArrDelay": -10.0, "ArrDelayMinutes": 0.0}, {"ArrDelay": 20.0, "ArrDelayMinutes": 20.0},
    ])
    assert summaries.carrier_delay(df).first().ArrDelay == pytest.approx(5.0)
    trend = trends.arrival_delay_trend(df, "State Two").first()
    assert trend.ArrDelayMinutes == pytest.approx(10.0)


def test_state_routes_weights_coordinates_by_flights(spark):
    df = cleaned_rows(spark, [{"DEST_LATITUDE": 30.0}] * 3 + [{"DEST_LATITUDE": 40.0}])
    assert routes.state_routes(df, origin="AAA").first().DEST_LATITUDE == pytest.approx(32.5)


def test_heatmap_matrix_leaves_empty_cells_null(spark):
    df = cleaned_rows(spark, [{"Month": 1, "DayOfWeek": 1}, {"Month": 2, "DayOfWeek": 2}])
    rows = {r.DayOfWeek: r for r in summaries.heatmap_matrix(df).collect()}
    assert rows[1]["1"] == 1 and rows[1]["2"] is None and rows[2]["1"] is None


def test_top_places_break_ties_by_place(spark):
    df = cleaned_rows(spark, [{"DEST_STATE_FULL_NAME": n} for n in ("B", "A", "C", "C")])
    top = rankings.top_places(df, x=2).collect()
    assert [(r[0], r.Count) for r in top] == [("C", 2), ("A", 1)]
    bottom = rankings.top_places(df, x=1, direction="Bottom").collect()
    assert [r[0] for r in bottom] == ["A"]


def test_route_weights(spark):
    def weights(values, query):
        col = "NumFlights" if query == "NumFlights" else "AverageArrivalDelay"
        df = spark.createDataFrame([(float(v),) for v in values], f"{col} double")
        return [r[0] for r in df.select(routes.route_weight(query)).collect()]

    assert weights([-5, 0, 15], "AverageArrivalDelay") == pytest.approx([0.0, 0.25, 1.0])
    assert weights([7, 7], "AverageArrivalDelay") == [0.0, 0.0]
    assert weights([1, 4], "NumFlights") == pytest.approx([0.25, 1.0])


def test_missing_values_count_nan_only_for_doubles(spark):
    df = spark.createDataFrame([(None, None), (float("nan"), "a"), (1.0, "b")], "x double, t string")
    row = missing_value_profile(df).first()
    assert (row.x, row.t) == (2, 1)


def test_cyclic_clock_mode(spark):
    df = spark.createDataFrame([(0,), (600,), (2400,)], "CRSDepTime int")
    out = add_cyclic_time_features(df, columns=["CRSDepTime"]).collect()
    got = [(r.CRSDepTime_sin, r.CRSDepTime_cos) for r in out]
    for (s, c), (es, ec) in zip(got, [(0, 1), (1, 0), (0, 1)]):
        assert math.isclose(s, es, abs_tol=1e-12) and math.isclose(c, ec, abs_tol=1e-12)


def test_delay_label(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,), (None,)], "ArrDelay double")
    assert [r.label for r in with_delay_label(df).collect()] == [0, 0, 1, 0]


@pytest.mark.parametrize("call", [
    lambda df: summaries.heatmap_cells(df, x="Week"),
    lambda df: summaries.state_pair_summary(df, query="median"),
    lambda df: routes.airport_routes(df, query="Seats"),
    lambda df: rankings.top_places(df, direction="Middle"),
    lambda df: rankings.top_places(df, place_attribute="CITY"),
    lambda df: trends.arrival_delay_trend(df, "X", aggregation_level="Hourly"),
    lambda df: summaries.state_summary(df, group="CITY"),
    lambda df: summaries.period_profile(df, period="Quarter"),
])
def test_unknown_options_raise(spark, call):
    with pytest.raises(ValueError):
        call(cleaned_rows(spark, [{}]))


def test_one_pass_kpis_equal_two_input_kpis(spark, odd):
    from contrail.operators.quality import row_counts, row_counts_one_pass
    from contrail.plans.inputs import airport_dimension, cleaned_flights, raw_flights

    raw, dim, cleaned = raw_flights(spark, odd), airport_dimension(spark, odd), cleaned_flights(spark, odd)
    for bounds in ((None, None), ("2021-03-01", "2021-06-30"), ("2030-01-01", "2030-01-31")):
        a = rollups.range_kpis(cleaned, raw, *bounds).first()
        b = rollups.range_kpis_one_pass(raw, dim, *bounds).first()
        assert a[:4] == b[:4]
        assert (a[4] is None and b[4] is None) or a[4] == pytest.approx(b[4], rel=1e-12)
    assert sorted(row_counts(raw, cleaned).collect()) == sorted(row_counts_one_pass(raw, dim).collect())
