"""The dashboard's place views, computed for every place at once and stored.

Each run writes a folder of its own and then names it as the current one, so that readers never
see half of a run and a rerun replaces all earlier results. The results of a view, attribute and
option are dealt into 16 small partitions by place, and sorted there: a click reads one of them, and
only the rows of its selection.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators.routes import COORDINATES, ROUTE_LIMIT, ROUTE_QUERIES
from contrail.operators.trends import AGGREGATION_LEVELS
from contrail.plans.inputs import cleaned_flights
from contrail.schema import PLACE_COLUMNS
from contrail.session import materialize, work_dir

SELECTION = ["attribute", "place", "option"]
#: Views of delay trends: their place columns and measure.
TRENDS = {
    "arrival_delay_trend": (["DEST_STATE_FULL_NAME", "DEST_AIRPORT_FULL_NAME"], "ArrDelayMinutes"),
    "departure_delay_trend": (["ORIGIN_STATE_FULL_NAME", "ORIGIN_AIRPORT_FULL_NAME"], "DepDelayMinutes"),
}
PERIODS = list(AGGREGATION_LEVELS.values())


def daily_routes(cleaned: DataFrame) -> DataFrame:
    """Flights and summed delays per day and route: all that the views need, in one scan of the flights."""
    return cleaned.groupBy(*PERIODS, "Origin", "Dest", "ORIGIN_STATE", "DEST_STATE", *PLACE_COLUMNS, *COORDINATES).agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in ("ArrDelay", "ArrDelayMinutes", "DepDelayMinutes")))


def top_routes(daily: DataFrame, keys: list[str], last: str) -> DataFrame:
    """The top routes of every origin by each measure."""
    mean = lambda name: (F.sum(F.col(name) * F.col("n")) / F.sum("n")).alias(name)
    routes = daily.groupBy(*dict.fromkeys(["Origin", *keys])).agg(
        F.sum("n").alias("NumFlights"), (F.sum("ArrDelay") / F.sum("n")).alias("AverageArrivalDelay"),
        *(mean(c) for c in COORDINATES if c not in keys))
    options = F.explode(F.array(*(F.struct(F.lit(q).alias("option"), F.col(q).cast("double").alias("measure")) for q in ROUTE_QUERIES)))
    ranked = routes.withColumn("chosen", options).withColumn("position", F.row_number().over(
        Window.partitionBy("Origin", "chosen.option").orderBy(F.desc_nulls_last("chosen.measure"), last)))
    return ranked.where(F.col("position") <= ROUTE_LIMIT).withColumns(
        {"attribute": F.lit("Origin"), "place": F.col("Origin"), "option": F.col("chosen.option")})


def place_views(daily: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """For each view all its results, with the columns that it shows. ``position`` orders a result."""
    airport_columns = ["Origin", "Dest", *COORDINATES, *ROUTE_QUERIES]
    state_columns = ["ORIGIN_STATE", "DEST_STATE", *COORDINATES, *ROUTE_QUERIES]
    places = lambda columns: F.explode(F.array(*(F.struct(F.lit(c).alias("attribute"), F.col(c).alias("place")) for c in columns)))
    by_place = daily.withColumn("at", places(PLACE_COLUMNS)).groupBy("at.attribute", "at.place", "FlightDate").agg(F.sum("n").alias("count"))
    views = {
        "airport_routes": (top_routes(daily, ["Origin", "Dest", *COORDINATES], "Dest"), airport_columns),
        "state_routes": (top_routes(daily, ["ORIGIN_STATE", "DEST_STATE"], "DEST_STATE"), state_columns),
        "daily_flights_for_place": (
            by_place.withColumns({"option": F.lit("Daily"), "position": F.unix_date("FlightDate")}), ["FlightDate", "count"]),
    }
    # A period is a date for days and weeks and a number for months; the columns of the other levels stay empty.
    levels = F.explode(F.array(*(
        F.struct(F.lit(level).alias("option"), *((F.col(p) if p == period else F.lit(None).cast(dict(daily.dtypes)[p])).alias(p) for p in PERIODS))
        for level, period in AGGREGATION_LEVELS.items())))
    for view, (columns, measure) in TRENDS.items():
        keys = ["at.attribute", "at.place", "level.option", *(f"level.{p}" for p in PERIODS)]
        trend = daily.withColumn("at", places(columns)).withColumn("level", levels).groupBy(*keys).agg((F.sum(measure) / F.sum("n")).alias(measure))
        position = F.coalesce(F.unix_date("FlightDate"), F.unix_date("WeekofMonth"), "Month")
        views[view] = trend.withColumn("position", position), [*PERIODS, measure]
    return views


def precompute_dashboard_views(cleaned: DataFrame, store: str) -> DataFrame:
    """Store every place view under ``store``; returns (view, attribute, place, option, rows).

    Equals airport_routes, state_routes, daily_flights_for_place and the two delay trends over all
    dates for each place in ``cleaned``. Places compare exactly.
    """
    spark = cleaned.sparkSession
    daily = materialize(daily_routes(cleaned), "daily-routes")
    runs = current_runs(spark, store)
    run = runs[-1] + 1 if runs else 1
    sizes = []
    for view, (results, columns) in place_views(daily).items():
        part = ["attribute", "option", "place_part"]
        stored = results.select(*SELECTION, "position", *(c for c in columns if c not in SELECTION), F.substring(F.md5("place"), 1, 1).alias("place_part"))
        stored.repartition(*part).sortWithinPartitions(*part, "place", "position").write.mode("errorifexists").partitionBy(*part).parquet(f"{store}/run={run}/{view}")
        sizes.append(results.groupBy(*SELECTION).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(view).alias("view"), *SELECTION, "rows"))
    listed = sizes[0]
    for size in sizes[1:]:
        listed = listed.unionByName(size)
    listed.write.mode("errorifexists").parquet(f"{store}/run={run}/results")
    spark.createDataFrame([(run,)], "run int").write.mode("append").parquet(f"{store}/complete")
    return spark.read.schema(listed.schema).parquet(f"{store}/run={run}/results")


def current_runs(spark: SparkSession, store: str) -> list[int]:
    """Complete runs in order; the last one is in use."""
    try:
        return sorted(r.run for r in spark.read.schema("run int").parquet(f"{store}/complete").distinct().collect())
    except AnalysisException:
        return []


def read_stored_view(spark: SparkSession, store: str, view: str, attribute: str, place: str, option: str) -> DataFrame:
    """One stored result as the view's own query returns it, read from one partition."""
    run = current_runs(spark, store)[-1]
    part = hashlib.md5(place.encode()).hexdigest()[0]
    stored = spark.read.parquet(f"{store}/run={run}/{view}/attribute={attribute}/option={option}/place_part={part}")
    stored = stored.where(F.col("place") == F.lit(place)).orderBy("position")
    if view not in TRENDS:
        return stored.drop("place", "position")
    return stored.select(F.col("place").alias(attribute), AGGREGATION_LEVELS[option], TRENDS[view][1])


def run_precompute_dashboard_views(spark: SparkSession, folder: str) -> DataFrame:
    return precompute_dashboard_views(cleaned_flights(spark, folder), work_dir(spark, "dashboard-views"))
