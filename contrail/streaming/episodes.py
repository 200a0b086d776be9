"""Disruption episodes of airports, followed as delivery files land.

An episode joins an airport's days of many cancellations and diversions. What later files can
still change is kept per airport and day. Rows far older than what has been read are late and left
out, so days before that limit are final: those of episodes that end well before it are closed,
which no later batch reads, and those without disruption are forgotten. The state holds airports
times days of the open span, not flights.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.plans.incremental import pending_files
from contrail.session import shuffles_of_at_most

#: Days that a row may lie behind the newest day of earlier files.
LATE_DAYS = 120
#: Share of disrupted flights that makes a day disrupted, and days between two days of one episode.
SHARE, GAP_DAYS = 0.1, 2
#: Partitions of what a batch groups: its deliveries.
BATCH_PARTITIONS = 4

DAYS = "Origin string, FlightDate date, flights bigint, disrupted_flights bigint, closed boolean"
LOG = "batch bigint, newest date, late_rows bigint, folder string"


def disruption_days(raw: DataFrame) -> DataFrame:
    """Flights, and cancelled or diverted ones, per airport and day. Every row counts."""
    disrupted = (F.col("Cancelled") == 1) | (F.col("Diverted") == 1)
    return raw.groupBy("Origin", "FlightDate").agg(F.count(F.lit(1)).alias("flights"), F.count_if(disrupted).alias("disrupted_flights"))


def numbered_days(days: DataFrame, share: float, gap: int) -> DataFrame:
    """All days with ``disrupted`` and, for disrupted ones, the number of their ``episode`` within the airport."""
    order = Window.partitionBy("Origin").orderBy("FlightDate")
    before = F.last(F.when(F.col("disrupted"), F.col("FlightDate")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("disrupted", F.col("disrupted_flights") / F.col("flights") >= share).withColumn("before", before)
    starts = F.col("disrupted") & F.coalesce(F.datediff("FlightDate", "before") > gap, F.lit(True))
    return days.withColumn("episode", F.count_if(starts).over(order)).drop("before")


def episodes_of(days: DataFrame, share: float, gap: int) -> DataFrame:
    return numbered_days(days, share, gap).where("disrupted").groupBy("Origin", "episode").agg(
        F.min("FlightDate").alias("first_day"), F.max("FlightDate").alias("last_day"), F.count(F.lit(1)).alias("disrupted_days"),
        F.sum("flights").alias("flights"), F.sum("disrupted_flights").alias("disrupted_flights")).drop("episode")


def disruption_episodes(raw: DataFrame, share: float = SHARE, gap: int = GAP_DAYS) -> DataFrame:
    """Episodes of a whole table: disrupted days of one airport, at most ``gap`` days from one to the next."""
    return episodes_of(disruption_days(raw), share, gap)


def _log(spark: SparkSession, checkpoint: str) -> list[Row]:
    """One row for each batch applied so far, oldest first."""
    try:
        return sorted(spark.read.schema(LOG).parquet(f"{checkpoint}/episodes/log").collect())
    except AnalysisException:
        return []


def stream_disruption_episodes(
    raw: DataFrame, checkpoint: str, late_days: int = LATE_DAYS, share: float = SHARE, gap: int = GAP_DAYS, once: bool = True,
) -> StreamingQuery:
    """Follow episodes over arriving delivery files, each of which is one file.

    A row is late if its FlightDate lies more than ``late_days`` before the greatest one of the
    files read earlier. Progress and state live under ``checkpoint``. Each batch writes its state to
    a new folder and then logs it, so that a batch repeated after a stop starts from the same state
    and one that was logged is skipped.
    """
    spark = raw.sparkSession

    def follow(batch: DataFrame, batch_id: int) -> None:
        log = _log(spark, checkpoint)
        if log and log[-1].batch >= batch_id:
            return
        folder = f"{checkpoint}/episodes/{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        newest, left_out = (log[-1].newest, log[-1].late_rows) if log else (None, 0)
        state = open_days(spark, log)
        for source_file, ingested_at in pending_files(batch, set()):
            rows = batch.where((F.col("source_file") == source_file) & (F.col("ingested_at") == F.lit(ingested_at)))
            late = F.col("FlightDate") < F.lit(newest - dt.timedelta(days=late_days) if newest else None).cast("date")
            late = F.coalesce(late, F.lit(False))
            seen = rows.agg(F.max("FlightDate").alias("newest"), F.count_if(late).alias("late")).first()
            state = state.unionByName(disruption_days(rows.where(~late)))
            newest, left_out = max(filter(None, (newest, seen.newest))), left_out + seen.late
        summed = state.groupBy("Origin", "FlightDate").agg(*(F.sum(c).alias(c) for c in ("flights", "disrupted_flights")))
        final_before = F.lit(newest - dt.timedelta(days=late_days))
        last = F.max(F.when(F.col("disrupted"), F.col("FlightDate"))).over(Window.partitionBy("Origin", "episode"))
        days = numbered_days(summed, share, gap).withColumn("closed", F.col("disrupted") & (F.datediff(final_before, last) > gap))
        days.where(F.col("disrupted") | (F.col("FlightDate") >= final_before)).select(*summed.columns, "closed").write.parquet(folder)
        spark.createDataFrame([(batch_id, newest, left_out, folder)], LOG).coalesce(1).write.mode("append").parquet(f"{checkpoint}/episodes/log")

    writer = raw.writeStream.option("checkpointLocation", f"{checkpoint}/progress").foreachBatch(follow)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    with shuffles_of_at_most(spark, BATCH_PARTITIONS):
        return writer.start()


def open_days(spark: SparkSession, log: list[Row]) -> DataFrame:
    """The days that later files can still change or join to."""
    days = spark.read.schema(DAYS).parquet(log[-1].folder).where("NOT closed") if log else spark.createDataFrame([], DAYS)
    return days.drop("closed")


def read_episodes(spark: SparkSession, checkpoint: str, share: float = SHARE, gap: int = GAP_DAYS) -> DataFrame:
    """All episodes so far, open ones included."""
    log = _log(spark, checkpoint)
    days = open_days(spark, log)
    if log:
        days = days.unionByName(spark.read.schema(DAYS).parquet(*(r.folder for r in log)).where("closed").drop("closed"))
    return episodes_of(days, share, gap)


def late_rows(spark: SparkSession, checkpoint: str) -> int:
    """Rows left out as late so far."""
    log = _log(spark, checkpoint)
    return log[-1].late_rows if log else 0
