"""Punctuality, connection and rotation reports, mostly over the current version of each flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.ml import forecast
from contrail.operators import connections, delay_sketches, history, punctuality
from contrail.operators.cleaning import prepare_flights
from contrail.operators.revisions import dedupe_flight_revisions
from contrail.plans.inputs import cleaned_flights, cleaned_flights_sql, raw_flights
from contrail.plans.quality import DEDUPE_FLIGHT_REVISIONS_SQL
from contrail.session import materialize, work_dir
from contrail.sources.tables import read_airports, read_states, read_table

_CAUSES_SQL = " UNION ALL ".join(
    f"SELECT Reporting_Airline, Year, Month, '{c}' AS cause, CASE WHEN NOT isnan({c}) THEN {c} END AS m FROM d"
    for c in punctuality.CAUSES
)
DELAY_CAUSES_SQL = (
    f"WITH d AS ({DEDUPE_FLIGHT_REVISIONS_SQL}), u AS ({_CAUSES_SQL}), g AS ("
    "SELECT Reporting_Airline, Year, Month, cause, coalesce(sum(m), 0.0) AS minutes, count(*) FILTER (WHERE m > 0) AS flights "
    "FROM u GROUP BY ALL) SELECT *, minutes / nullif(sum(minutes) OVER (PARTITION BY Reporting_Airline, Year, Month), 0) AS share FROM g"
)


def run_delay_causes(spark: SparkSession, folder: str) -> DataFrame:
    return punctuality.delay_causes(dedupe_flight_revisions(raw_flights(spark, folder)))


ROUTE_PUNCTUALITY_SQL = (
    f"WITH c AS ({cleaned_flights_sql('(' + DEDUPE_FLIGHT_REVISIONS_SQL + ')')}), r AS (SELECT *, "
    "cume_dist() OVER (PARTITION BY Origin, Dest, Reporting_Airline ORDER BY ArrDelay) AS upto FROM c) "
    "SELECT Origin, Dest, Reporting_Airline, count(*) AS flights, avg(CASE WHEN ArrDelay < 15 THEN 1.0 ELSE 0.0 END) AS on_time_share, "
    "min(ArrDelay) FILTER (WHERE upto >= 0.5) AS median_delay, min(ArrDelay) FILTER (WHERE upto >= 0.9) AS p90_delay FROM r GROUP BY ALL"
)


def run_route_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    return punctuality.route_punctuality(current_flights(spark, folder))


def current_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every flight, cleaned."""
    return prepare_flights(dedupe_flight_revisions(raw_flights(spark, folder)), read_airports(spark, folder), read_states(spark, folder))


DELAY_CHANGE_DRIVERS_SQL = (
    f"WITH c AS ({cleaned_flights_sql('(' + DEDUPE_FLIGHT_REVISIONS_SQL + ')')}), "
    "r AS (SELECT *, year(FlightDate) = (SELECT min(year(FlightDate)) FROM c) AS b, year(FlightDate) = (SELECT max(year(FlightDate)) FROM c) AS a FROM c), "
    "t AS (SELECT count(*) FILTER (b) AS n1, count(*) FILTER (a) AS n2, (avg(ArrDelay) FILTER (b) + avg(ArrDelay) FILTER (a)) / 2 AS usual FROM r), "
    "g AS (SELECT Reporting_Airline, Origin, count(*) FILTER (b) AS flights_before, count(*) FILTER (a) AS flights_after, "
    "avg(ArrDelay) FILTER (b) AS delay_before, avg(ArrDelay) FILTER (a) AS delay_after FROM r WHERE a OR b GROUP BY ALL), "
    "m AS (SELECT *, coalesce(delay_before, delay_after) AS m1, coalesce(delay_after, delay_before) AS m2, flights_before / n1 AS s1, flights_after / n2 AS s2 FROM g, t) "
    "SELECT Reporting_Airline, Origin, flights_before, flights_after, delay_before, delay_after, "
    "(m2 - m1) * (s1 + s2) / 2 AS punctuality_effect, (s2 - s1) * ((m1 + m2) / 2 - usual) AS mix_effect FROM m"
)


def run_delay_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    needed = current_flights(spark, folder).select("FlightDate", "Reporting_Airline", "Origin", "ArrDelay")
    return punctuality.delay_change_drivers(materialize(needed, "current-delays"))  # read once for the periods, once for the effects


def planned_sql(clock: str) -> str:
    """Minutes from 1970-01-01 to an HHMM time of FlightDate."""
    return f"(date_diff('day', DATE '1970-01-01', FlightDate) * 1440 + {clock} // 100 * 60 + {clock} % 100)"


_ARRIVAL_SQL = f"({planned_sql('CRSArrTime')} + CASE WHEN CRSArrTime < CRSDepTime THEN 1440 ELSE 0 END)"
MISSED_CONNECTIONS_SQL = (
    f"WITH f AS (SELECT *, {planned_sql('CRSDepTime')} AS dep, {_ARRIVAL_SQL} AS arr FROM ({DEDUPE_FLIGHT_REVISIONS_SQL})), "
    "p AS (SELECT i.Dest AS airport, i.Reporting_Airline, "
    "coalesce(NOT isnan(o.DepDelay) AND NOT isnan(i.ArrDelay) AND o.dep - i.arr + o.DepDelay - i.ArrDelay >= 30, false) AS held "
    "FROM f i JOIN f o ON i.Reporting_Airline = o.Reporting_Airline AND i.Dest = o.Origin AND o.Dest <> i.Origin "
    "AND o.dep - i.arr BETWEEN 45 AND 180) "
    "SELECT airport, Reporting_Airline, count(*) AS connections, count(*) FILTER (WHERE held) AS made, "
    "count(*) FILTER (WHERE NOT held) / count(*) AS missed_share FROM p GROUP BY ALL"
)


def run_missed_connections(spark: SparkSession, folder: str) -> DataFrame:
    columns = ["FlightDate", "Reporting_Airline", "Origin", "Dest", "CRSDepTime", "CRSArrTime", "DepDelay", "ArrDelay"]
    current = dedupe_flight_revisions(raw_flights(spark, folder)).select(*columns)
    return connections.missed_connections(materialize(current, "current-times"))  # both ends read it


_HISTORY_SQL = ", ".join(
    f"count(*) FILTER (WHERE {same}) AS {name}_flights, avg(p.label) FILTER (WHERE {same}) AS {name}_late_share"
    for name, same in (("route", "p.Origin = f.Origin AND p.Dest = f.Dest"), ("carrier", "p.Reporting_Airline = f.Reporting_Airline"), ("origin", "p.Origin = f.Origin"))
)
DELAY_HISTORY_FEATURES_SQL = (
    f"WITH f AS (SELECT *, CASE WHEN ArrDelay > 0 THEN 1 ELSE 0 END AS label, row_number() OVER () AS nth FROM ({cleaned_flights_sql('(' + DEDUPE_FLIGHT_REVISIONS_SQL + ')')})), "
    f"h AS (SELECT f.nth, {_HISTORY_SQL} FROM f JOIN f p ON p.FlightDate BETWEEN f.FlightDate - 28 AND f.FlightDate - 1 GROUP BY f.nth) "
    "SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest, label, "
    + ", ".join(f"coalesce({g}_flights, 0) AS {g}_flights, {g}_late_share" for g in ("route", "carrier", "origin")) + " FROM f LEFT JOIN h USING (nth)"
)


def run_delay_history_features(spark: SparkSession, folder: str) -> DataFrame:
    needed = ["FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest", "ArrDelay"]
    return history.delay_history_features(materialize(current_flights(spark, folder).select(*needed), "current-delays"))


def run_earliest_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return connections.earliest_arrivals(dedupe_flight_revisions(raw_flights(spark, folder)))


def run_aircraft_rotations(spark: SparkSession, folder: str) -> DataFrame:
    return connections.aircraft_rotations(read_table(spark, folder, "aircraft_flights"))


def run_delay_sketch_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary of every day and answer all ranges of months from the stored summaries."""
    flights = cleaned_flights(spark, folder)
    days = materialize(delay_sketches.daily_delay_sketches(flights), "daily-delay-sketches")
    return delay_sketches.delays_in_ranges(days, delay_sketches.monthly_ranges(days))


def run_forecast_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_late_arrivals(current_flights(spark, folder), work_dir(spark, "forecast"))


def run_retrain_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.retrain_delay_forecast(current_flights(spark, folder), work_dir(spark, "forecasts"))
