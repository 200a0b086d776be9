"""Physical plans: lookups broadcast, filters reach the scan, top-k stays a
top-k, no Python runs in the dashboard queries, one shuffle for dedupe."""

import contextlib
import io

import pytest

from contrail.operators import connections, history, rankings, summaries
from contrail.plans import dashboard, inputs, quality
from tests.builders import cleaned_rows, raw_rows


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_lookups_are_broadcast_and_fact_columns_pruned(spark, small):
    plan = plan_text(dashboard.run_carrier_flights(spark, small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    fact_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "FlightDate" in line][0]
    assert "ArrDelay" in fact_scan  # completeness needs the 39 feature columns
    assert "CancellationCode" not in fact_scan and "ingested_at" not in fact_scan


def test_date_bounds_reach_the_scan(spark, small):
    cleaned = inputs.cleaned_flights(spark, small)
    plan = plan_text(summaries.state_pair_summary(cleaned, "2021-03-01", "2021-03-31"))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "FlightDate" in line]
    assert pushed and "GreaterThanOrEqual(FlightDate" in pushed[0]


def test_top_places_plans_as_top_k(spark, small):
    plan = plan_text(rankings.top_places(inputs.cleaned_flights(spark, small)))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("query", [
    dashboard.run_top_state_pairs, dashboard.run_heatmap_cells, dashboard.run_airport_routes,
    dashboard.run_range_kpis, dashboard.run_period_profile, quality.run_raw_flight_validation,
])
def test_no_python_in_dashboard_plans(spark, small, query):
    plan = plan_text(query(spark, small))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


@pytest.mark.parametrize("query", [
    dashboard.run_airport_routes, dashboard.run_state_routes, dashboard.run_top_places_daily,
    dashboard.run_daily_flights_for_place, dashboard.run_arrival_delay_trend, dashboard.run_departure_delay_trend,
    quality.run_repeated_record_report, quality.run_late_record_report,
])
def test_reports_scan_the_fact_table_once(spark, small, query):
    plan = plan_text(query(spark, small))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "FlightDate" in line]
    assert len(scans) == 1


def test_dedupe_collapses_copies_before_any_shuffle(spark, small):
    from contrail.operators.revisions import dedupe_flight_revisions

    plan = plan_text(dedupe_flight_revisions(inputs.raw_flights(spark, small)))
    tree = plan.split("\n\n")[0].splitlines()
    exchanges = [i for i, line in enumerate(tree) if "Exchange" in line]
    partial = [i for i, line in enumerate(tree) if "HashAggregate" in line]
    # In the printed tree the scan is last; the deepest exchange must sit
    # above a (partial) aggregate, so copies merge before they are shuffled.
    assert exchanges and partial and max(partial) > max(exchanges)


def test_top_places_daily_counts_sum_to_ranking(spark, small):
    cleaned = inputs.cleaned_flights(spark, small)
    daily = rankings.top_places_daily(cleaned, x=5).groupBy("DEST_STATE_FULL_NAME").sum("count").collect()
    top = rankings.top_places(cleaned, x=5).collect()
    assert sorted((r[0], r[1]) for r in daily) == sorted((r[0], r[1]) for r in top)


def shuffles(df) -> int:
    return sum(line.startswith("Arguments: hashpartitioning(") for line in plan_text(df).splitlines())


def test_pairing_flights_shuffles_each_end_once(spark):
    """Two shuffles of flights, and one of the counts per airport. The flight is made up for the test."""
    assert shuffles(connections.missed_connections(raw_rows(spark, [{}]))) == 3


def test_history_shuffles_flights_for_their_route_only(spark):
    """Days of the routes take two shuffles, and meeting the flights two more. The flight is made up for the test."""
    assert shuffles(history.delay_history_features(cleaned_rows(spark, [{}]))) <= 4
