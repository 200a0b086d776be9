"""Dashboard queries over a data folder, with DuckDB SQL stating their results.

Every ``run_*`` derives the cleaned table from the folder's raw tables and
applies one view's operator with the view's default parameters.  Where a
view needs an airport or a place, the default is the busiest one in the
data, chosen by Spark inside the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import rankings, rollups, routes, summaries, trends
from contrail.plans.inputs import airport_dimension, cleaned_flights, raw_flights, with_cleaned
from contrail.session import materialize
from contrail.sources.tables import read_airlines, read_states

# ------------------------------------------------------------ preparation


def run_prepare_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table, written once (never over an existing one) and read back."""
    return materialize(cleaned_flights(spark, folder), "cleaned-flights")


def run_build_airport_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return airport_dimension(spark, folder)


# ------------------------------------------------------------- heat map

HEATMAP_CELLS_SQL = with_cleaned(
    "SELECT Month, DayOfWeek, count(*) AS count_agg FROM c GROUP BY Month, DayOfWeek"
)


def run_heatmap_cells(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.heatmap_cells(cleaned_flights(spark, folder))


HEATMAP_MATRIX_SQL = with_cleaned(
    "SELECT DayOfWeek, "
    + ", ".join(f'CAST(sum(CASE WHEN Month = {m} THEN 1 END) AS BIGINT) AS "{m}"' for m in range(1, 13))
    + " FROM c GROUP BY DayOfWeek"
)


def run_heatmap_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.heatmap_matrix(cleaned_flights(spark, folder))


# ----------------------------------------------------------- state pairs

STATE_PAIR_SUMMARY_SQL = with_cleaned(
    "SELECT ORIGIN_STATE, DEST_STATE, count(*) AS count FROM c GROUP BY ORIGIN_STATE, DEST_STATE"
)


def run_state_pair_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.state_pair_summary(cleaned_flights(spark, folder))


TOP_STATE_PAIRS_SQL = with_cleaned(
    "SELECT *, CASE WHEN count >= 0 THEN count / sum(CASE WHEN count >= 0 THEN count END) OVER () END AS share "
    "FROM (SELECT p.ORIGIN_STATE, p.DEST_STATE, o.State AS ORIGIN_STATE_NAME, d.State AS DEST_STATE_NAME, "
    "o.State || ' - ' || d.State AS pair_label, p.count "
    "FROM (SELECT ORIGIN_STATE, DEST_STATE, count(*) AS count FROM c GROUP BY 1, 2) p "
    "JOIN states o ON p.ORIGIN_STATE = o.Abbreviation JOIN states d ON p.DEST_STATE = d.Abbreviation "
    "ORDER BY p.count DESC, p.ORIGIN_STATE, p.DEST_STATE LIMIT 20) t"
)


def run_top_state_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.top_state_pairs(cleaned_flights(spark, folder), read_states(spark, folder))


# ---------------------------------------------------------------- routes

_BUSIEST_ORIGIN = "(SELECT Origin FROM c GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 1)"

AIRPORT_ROUTES_SQL = with_cleaned(
    "SELECT Origin, Dest, ORIGIN_LATITUDE, ORIGIN_LONGITUDE, DEST_LATITUDE, DEST_LONGITUDE, "
    "count(*) AS NumFlights, avg(ArrDelay) AS AverageArrivalDelay FROM c "
    f"WHERE Origin = {_BUSIEST_ORIGIN} GROUP BY 1, 2, 3, 4, 5, 6 ORDER BY NumFlights DESC, Dest LIMIT 100"
)


def run_airport_routes(spark: SparkSession, folder: str) -> DataFrame:
    return routes.airport_routes(cleaned_flights(spark, folder))


STATE_ROUTES_SQL = with_cleaned(
    "SELECT ORIGIN_STATE, DEST_STATE, avg(ORIGIN_LATITUDE) AS ORIGIN_LATITUDE, "
    "avg(ORIGIN_LONGITUDE) AS ORIGIN_LONGITUDE, avg(DEST_LATITUDE) AS DEST_LATITUDE, "
    "avg(DEST_LONGITUDE) AS DEST_LONGITUDE, count(*) AS NumFlights, avg(ArrDelay) AS AverageArrivalDelay "
    f"FROM c WHERE Origin = {_BUSIEST_ORIGIN} GROUP BY 1, 2 ORDER BY NumFlights DESC, DEST_STATE LIMIT 100"
)


def run_state_routes(spark: SparkSession, folder: str) -> DataFrame:
    return routes.state_routes(cleaned_flights(spark, folder))


def run_route_map_view(spark: SparkSession, folder: str) -> DataFrame:
    return routes.route_map_view(cleaned_flights(spark, folder), airport_dimension(spark, folder))


def run_state_route_map_view(spark: SparkSession, folder: str) -> DataFrame:
    return routes.state_route_map_view(cleaned_flights(spark, folder), read_states(spark, folder))


# -------------------------------------------------------------- carriers

CARRIER_FLIGHTS_SQL = with_cleaned(
    "SELECT Reporting_Airline, count(*) AS count FROM c GROUP BY 1 ORDER BY 2 DESC, 1"
)


def run_carrier_flights(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.carrier_flights(cleaned_flights(spark, folder))


CARRIER_DELAY_SQL = with_cleaned(
    "SELECT Reporting_Airline, avg(ArrDelay) AS ArrDelay FROM c GROUP BY 1 ORDER BY 2 DESC, 1"
)


def run_carrier_delay(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.carrier_delay(cleaned_flights(spark, folder))


CARRIER_CANCELLATIONS_SQL = (
    "SELECT Reporting_Airline, coalesce(sum(CAST(Cancelled AS DOUBLE)), 0.0) AS Cancelled "
    "FROM flights GROUP BY 1 ORDER BY 2 DESC, 1"
)


def run_carrier_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.carrier_cancellations(raw_flights(spark, folder))


CARRIER_SUMMARY_LABELLED_SQL = with_cleaned(
    "SELECT k.Reporting_Airline, a.Name, k.count FROM "
    "(SELECT Reporting_Airline, count(*) AS count FROM c GROUP BY 1) k "
    "JOIN airlines a ON k.Reporting_Airline = a.IATA ORDER BY k.count DESC, k.Reporting_Airline"
)


def run_carrier_summary_labelled(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.carrier_summary_labelled(
        cleaned_flights(spark, folder), raw_flights(spark, folder), read_airlines(spark, folder)
    )


# --------------------------------------------------------- place rankings

_TOP_PLACES = (
    "SELECT DEST_STATE_FULL_NAME, count(*) AS Count FROM c "
    "WHERE Month BETWEEN 1 AND 12 AND DayofMonth BETWEEN 1 AND 31 "
    "GROUP BY 1 ORDER BY Count DESC, DEST_STATE_FULL_NAME LIMIT 10"
)

TOP_PLACES_SQL = with_cleaned(_TOP_PLACES)


def run_top_places(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_places(cleaned_flights(spark, folder))


TOP_PLACES_SHARE_SQL = with_cleaned(
    f"SELECT DEST_STATE_FULL_NAME, Count, Count / sum(Count) OVER () AS share FROM ({_TOP_PLACES}) t"
)


def run_top_places_share(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_places_share(cleaned_flights(spark, folder))


_DAILY_BY_PLACE = (
    "SELECT DEST_STATE_FULL_NAME, FlightDate, count(*) AS count FROM c "
    "WHERE Month BETWEEN 1 AND 12 AND DayofMonth BETWEEN 1 AND 31 GROUP BY 1, 2"
)

DAILY_FLIGHTS_BY_PLACE_SQL = with_cleaned(_DAILY_BY_PLACE + " ORDER BY FlightDate, DEST_STATE_FULL_NAME")


def run_daily_flights_by_place(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.daily_flights_by_place(cleaned_flights(spark, folder))


TOP_PLACES_DAILY_SQL = with_cleaned(
    f"SELECT * FROM ({_DAILY_BY_PLACE}) d WHERE DEST_STATE_FULL_NAME IN "
    f"(SELECT DEST_STATE_FULL_NAME FROM ({_TOP_PLACES}) t) ORDER BY FlightDate, DEST_STATE_FULL_NAME"
)


def run_top_places_daily(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_places_daily(cleaned_flights(spark, folder))


_BUSIEST_DEST_STATE = (
    "(SELECT DEST_STATE_FULL_NAME FROM c WHERE DEST_STATE_FULL_NAME IS NOT NULL "
    "GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
)

DAILY_FLIGHTS_FOR_PLACE_SQL = with_cleaned(
    f"SELECT FlightDate, count(*) AS count FROM c WHERE DEST_STATE_FULL_NAME = {_BUSIEST_DEST_STATE} "
    "GROUP BY 1 ORDER BY 1"
)


def run_daily_flights_for_place(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.daily_flights_for_place(cleaned_flights(spark, folder))


# ----------------------------------------------------------------- trends

ARRIVAL_DELAY_TREND_SQL = with_cleaned(
    "SELECT DEST_STATE_FULL_NAME, FlightDate, avg(ArrDelayMinutes) AS ArrDelayMinutes FROM c "
    f"WHERE DEST_STATE_FULL_NAME = {_BUSIEST_DEST_STATE} GROUP BY 1, 2 ORDER BY 2, 1"
)


def run_arrival_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.arrival_delay_trend(cleaned_flights(spark, folder))


DEPARTURE_DELAY_TREND_SQL = with_cleaned(
    "SELECT ORIGIN_STATE_FULL_NAME, FlightDate, avg(DepDelayMinutes) AS DepDelayMinutes FROM c "
    "WHERE ORIGIN_STATE_FULL_NAME = (SELECT ORIGIN_STATE_FULL_NAME FROM c WHERE ORIGIN_STATE_FULL_NAME IS NOT NULL "
    "GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) GROUP BY 1, 2 ORDER BY 2, 1"
)


def run_departure_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.departure_delay_trend(cleaned_flights(spark, folder))


# ---------------------------------------------------------- state summaries

PERIOD_PROFILE_SQL = with_cleaned(
    "SELECT FlightDate, count(*) AS count, avg(ArrDelay) AS ArrDelay, avg(DepDelay) AS DepDelay, "
    "avg(TaxiIn) AS TaxiIn, avg(TaxiOut) AS TaxiOut, avg(DepTime) AS DepTime, avg(ArrTime) AS ArrTime, "
    "avg(AirTime) AS AirTime, avg(Distance) AS Distance FROM c GROUP BY 1"
)


def run_period_profile(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.period_profile(cleaned_flights(spark, folder))


STATE_SUMMARY_SQL = with_cleaned(
    "SELECT ORIGIN_STATE, avg(ArrDelay) AS ArrDelay, count(*) AS count FROM c GROUP BY 1"
)


def run_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.state_summary(cleaned_flights(spark, folder))


STATE_MAP_VIEW_SQL = with_cleaned(
    "SELECT k.ORIGIN_STATE, k.ArrDelay, k.count, s.State FROM "
    "(SELECT ORIGIN_STATE, avg(ArrDelay) AS ArrDelay, count(*) AS count FROM c GROUP BY 1) k "
    "JOIN states s ON k.ORIGIN_STATE = s.Abbreviation "
    "WHERE k.ORIGIN_STATE IS NULL OR k.ORIGIN_STATE NOT IN ('AS', 'GU')"
)


def run_state_map_view(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.state_map_view(cleaned_flights(spark, folder), read_states(spark, folder))


# ------------------------------------------------------- rollups and KPIs

DAILY_DELAY_ROLLUP_SQL = with_cleaned(
    "SELECT FlightDate, CAST(count(*) FILTER (WHERE ArrDelay > 0) AS BIGINT) AS delay_count, "
    "count(*) AS count, sum(ArrDelay) AS delay_sum FROM c GROUP BY 1"
)


def run_daily_delay_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup, stored as a table and read back."""
    return materialize(rollups.daily_delay_rollup(cleaned_flights(spark, folder)), "daily-delays")


DAILY_DISRUPTION_ROLLUP_SQL = (
    "SELECT FlightDate, coalesce(sum(Diverted), 0.0) AS Diverted, coalesce(sum(Cancelled), 0.0) AS Cancelled, "
    "CAST(month(FlightDate) AS INTEGER) AS Month, CAST(isodow(FlightDate) AS INTEGER) AS DayOfWeek "
    "FROM flights GROUP BY FlightDate"
)


def run_daily_disruption_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup, stored as a table and read back."""
    return materialize(rollups.daily_disruption_rollup(raw_flights(spark, folder)), "daily-disruptions")


CARRIER_CANCELLATION_ROLLUP_SQL = CARRIER_CANCELLATIONS_SQL


def run_carrier_cancellation_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup, stored as a table and read back, busiest first."""
    stored = materialize(rollups.carrier_cancellation_rollup(raw_flights(spark, folder)), "carrier-cancellations")
    return stored.orderBy(F.desc("Cancelled"), F.asc("Reporting_Airline"))


DISTINCT_DATES_SQL = with_cleaned("SELECT DISTINCT FlightDate FROM c ORDER BY 1")


def run_distinct_dates(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.distinct_dates(cleaned_flights(spark, folder))


DISTINCT_PLACES_SQL = with_cleaned("SELECT DISTINCT DEST_STATE_FULL_NAME AS place FROM c")


def run_distinct_places(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.distinct_places(cleaned_flights(spark, folder))


_RANGE_KPIS_FROM = (
    "SELECT CAST(coalesce(sum(f), 0) AS BIGINT) AS flights, CAST(coalesce(sum(dl), 0) AS BIGINT) AS delayed, "
    "CAST(coalesce(sum(ca), 0.0) AS DOUBLE) AS cancelled, CAST(coalesce(sum(dv), 0.0) AS DOUBLE) AS diverted, "
    "CAST(sum(ds) / nullif(coalesce(sum(f), 0), 0) AS DOUBLE) AS average_delay FROM ("
)

RANGE_KPIS_SQL = with_cleaned(
    _RANGE_KPIS_FROM
    + "SELECT 1 AS f, CASE WHEN ArrDelay > 0 THEN 1 ELSE 0 END AS dl, NULL AS ca, NULL AS dv, ArrDelay AS ds FROM c "
    "UNION ALL SELECT NULL, NULL, Cancelled, Diverted, NULL FROM flights) u"
)


def run_range_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.range_kpis_one_pass(raw_flights(spark, folder), airport_dimension(spark, folder))


RANGE_KPIS_FROM_ROLLUPS_SQL = RANGE_KPIS_SQL


def run_range_kpis_from_rollups(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = cleaned_flights(spark, folder)
    raw = raw_flights(spark, folder)
    delays = materialize(rollups.daily_delay_rollup(cleaned), "daily-delays")
    disruptions = materialize(rollups.daily_disruption_rollup(raw), "daily-disruptions")
    return rollups.range_kpis_from_rollups(delays, disruptions)


# -------------------------------------------------------- per-row columns

WEEK_OF_MONTH_SQL = (
    "SELECT DISTINCT FlightDate, make_date(year(FlightDate), month(FlightDate), "
    "CAST(floor((day(FlightDate) + dayofweek(CAST(date_trunc('month', FlightDate) AS DATE)) - 1) / 7) AS INTEGER) + 1"
    ") AS WeekofMonth FROM flights"
)


def run_week_of_month(spark: SparkSession, folder: str) -> DataFrame:
    from contrail.functions.calendar import week_of_month

    dates = raw_flights(spark, folder).select("FlightDate").distinct()
    return dates.withColumn("WeekofMonth", week_of_month(F.col("FlightDate")))


DELAY_LABEL_SQL = with_cleaned(
    "SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, ArrDelay, "
    "CAST(CASE WHEN ArrDelay > 0 THEN 1 ELSE 0 END AS INTEGER) AS label FROM c"
)


def run_delay_label(spark: SparkSession, folder: str) -> DataFrame:
    from contrail.ml.features import with_delay_label

    return with_delay_label(cleaned_flights(spark, folder)).select(
        "FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "ArrDelay", "label"
    )


def run_cyclic_time_features(spark: SparkSession, folder: str) -> DataFrame:
    from contrail.ml.features import CYCLIC_OUTPUT_COLUMNS, add_cyclic_time_features

    return add_cyclic_time_features(cleaned_flights(spark, folder)).select(
        "FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", *CYCLIC_OUTPUT_COLUMNS
    )

