"""Every dashboard query equals its DuckDB SQL in DuckDB."""

import pytest

from contrail.plans import dashboard
from tests.duckdb_check import assert_matches_sql

# (query function, DuckDB SQL, whether the row order is part of the result)
CASES = [
    (dashboard.run_heatmap_cells, dashboard.HEATMAP_CELLS_SQL, False),
    (dashboard.run_heatmap_matrix, dashboard.HEATMAP_MATRIX_SQL, False),
    (dashboard.run_state_pair_summary, dashboard.STATE_PAIR_SUMMARY_SQL, False),
    (dashboard.run_top_state_pairs, dashboard.TOP_STATE_PAIRS_SQL, False),
    (dashboard.run_airport_routes, dashboard.AIRPORT_ROUTES_SQL, True),
    (dashboard.run_state_routes, dashboard.STATE_ROUTES_SQL, True),
    (dashboard.run_carrier_flights, dashboard.CARRIER_FLIGHTS_SQL, True),
    (dashboard.run_carrier_delay, dashboard.CARRIER_DELAY_SQL, True),
    (dashboard.run_carrier_cancellations, dashboard.CARRIER_CANCELLATIONS_SQL, True),
    (dashboard.run_carrier_summary_labelled, dashboard.CARRIER_SUMMARY_LABELLED_SQL, True),
    (dashboard.run_top_places, dashboard.TOP_PLACES_SQL, True),
    (dashboard.run_top_places_share, dashboard.TOP_PLACES_SHARE_SQL, False),
    (dashboard.run_daily_flights_by_place, dashboard.DAILY_FLIGHTS_BY_PLACE_SQL, True),
    (dashboard.run_top_places_daily, dashboard.TOP_PLACES_DAILY_SQL, True),
    (dashboard.run_daily_flights_for_place, dashboard.DAILY_FLIGHTS_FOR_PLACE_SQL, True),
    (dashboard.run_arrival_delay_trend, dashboard.ARRIVAL_DELAY_TREND_SQL, True),
    (dashboard.run_departure_delay_trend, dashboard.DEPARTURE_DELAY_TREND_SQL, True),
    (dashboard.run_period_profile, dashboard.PERIOD_PROFILE_SQL, False),
    (dashboard.run_state_summary, dashboard.STATE_SUMMARY_SQL, False),
    (dashboard.run_state_map_view, dashboard.STATE_MAP_VIEW_SQL, False),
    (dashboard.run_daily_delay_rollup, dashboard.DAILY_DELAY_ROLLUP_SQL, False),
    (dashboard.run_daily_disruption_rollup, dashboard.DAILY_DISRUPTION_ROLLUP_SQL, False),
    (dashboard.run_carrier_cancellation_rollup, dashboard.CARRIER_CANCELLATION_ROLLUP_SQL, True),
    (dashboard.run_distinct_dates, dashboard.DISTINCT_DATES_SQL, True),
    (dashboard.run_distinct_places, dashboard.DISTINCT_PLACES_SQL, False),
    (dashboard.run_range_kpis, dashboard.RANGE_KPIS_SQL, False),
    (dashboard.run_range_kpis_from_rollups, dashboard.RANGE_KPIS_FROM_ROLLUPS_SQL, False),
    (dashboard.run_week_of_month, dashboard.WEEK_OF_MONTH_SQL, False),
    (dashboard.run_delay_label, dashboard.DELAY_LABEL_SQL, False),
]


@pytest.mark.parametrize("query, sql, ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_query_matches_duckdb_sql(spark, request, scale, query, sql, ordered):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(query(spark, folder), folder, sql, ordered=ordered)


def test_prepare_flights_matches_duckdb_sql(spark, medium):
    from contrail.plans.inputs import CLEANED_FLIGHTS_SQL

    assert_matches_sql(dashboard.run_prepare_flights(spark, medium), medium, CLEANED_FLIGHTS_SQL)
