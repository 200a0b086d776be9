"""Versions of each flight: the latest delivery is current, earlier ones held until the next came."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.schema import FLIGHT_KEY

#: Flights with several rows that all tasks can be told of; if there are more, every row is compared.
KNOWN_FLIGHTS = 5_000_000


def split_repeated_flights(raw: DataFrame, key: list[str]) -> tuple[DataFrame | None, DataFrame]:
    """(rows of flights that have no other row, all further rows); the first is None if too many flights repeat.

    Only numbers made from the flight keys are shuffled to tell them apart.  Flights that share a
    number by chance count as repeated, which costs time but changes no result.
    """
    numbered = raw.withColumn("_flight", F.xxhash64(*key))
    repeated = numbered.groupBy("_flight").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_flight")
    if repeated.count() > KNOWN_FLIGHTS:
        return None, raw
    repeated = F.broadcast(repeated)
    return tuple(numbered.join(repeated, "_flight", how).drop("_flight") for how in ("left_anti", "left_semi"))


def _apart(raw: DataFrame, key: list[str], compare: Callable[[DataFrame], DataFrame], alone: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``compare`` of the flights with several rows and ``alone`` of the others, whose rows stay where they are."""
    single, several = split_repeated_flights(raw, key)
    return compare(several) if single is None else compare(several).unionByName(alone(single))


def dedupe_flight_revisions(raw: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keep, per flight, the rows of its latest delivery; collapse exact repeats.

    The latest delivery is the greatest ``(ingested_at, source_file)``.
    Distinct rows that still tie are all kept.  A flight's only row is current
    and isn't shuffled.  Of the others, exact copies collapse first,
    partly on the map side, so a row repeated a million times reaches the
    flight-key shuffle once; the window then sees only distinct versions.
    Idempotent: running it on its output changes nothing.
    """
    key = key or FLIGHT_KEY
    version = F.struct(F.col("ingested_at"), F.col("source_file"))

    def latest(rows: DataFrame) -> DataFrame:
        newest = F.max(version).over(Window.partitionBy(*key))
        return rows.dropDuplicates().withColumn("_latest", newest).where(version == F.col("_latest")).drop("_latest")

    return _apart(raw, key, latest, lambda rows: rows)


def flight_version_history(raw: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Every version of every flight, with the time at which a later delivery ended it.

    A version holds from ``ingested_at`` up to, but not including, ``valid_to``, which is NULL for
    the current one.  The rows that hold at any moment are those ``dedupe_flight_revisions`` keeps
    of all deliveries until then.  Exact copies collapse; distinct rows of one delivery all stay.
    Flights with one row aren't shuffled.  Of the others, only the names of deliveries are put in
    order per flight; the rows then join theirs, so a flight with very many rows can be split between tasks.
    """
    key = key or FLIGHT_KEY

    def ended(rows: DataFrame) -> DataFrame:
        # Structs compare NULL fields as equal, so flights with a NULL in their key join too.
        delivery = F.struct(*key, "ingested_at", "source_file").alias("_delivery")
        order = Window.partitionBy(*(f"_delivery.{k}" for k in key)).orderBy("_delivery.ingested_at", "_delivery.source_file")
        deliveries = rows.select(delivery).distinct().withColumn("valid_to", F.lead("_delivery.ingested_at").over(order))
        return rows.dropDuplicates().select("*", delivery).join(deliveries, "_delivery").drop("_delivery")

    return _apart(raw, key, ended, lambda rows: rows.withColumn("valid_to", F.lit(None).cast(raw.schema["ingested_at"].dataType)))
