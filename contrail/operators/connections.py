"""Planned connections between flights: which ones held, and how early each airport can be reached.

``flights`` holds each flight once, as ``dedupe_flight_revisions`` returns them. Planned times are
minutes since 1970-01-01 00:00 in local time; a flight planned to arrive at an earlier clock time
than it leaves arrives the next day. Clock changes are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.clock import MINUTES_PER_DAY


def planned_minute(hhmm: str, date: str = "FlightDate") -> Column:
    """Minutes from 1970-01-01 to an HHMM time of ``date``."""
    return F.unix_date(date).cast("bigint") * MINUTES_PER_DAY + F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100


def planned_arrival(date: str = "FlightDate") -> Column:
    next_day = F.when(F.col("CRSArrTime") < F.col("CRSDepTime"), MINUTES_PER_DAY).otherwise(0)
    return planned_minute("CRSArrTime", date) + next_day


def given(minutes: str) -> Column:
    """A delay, NULL if it is NaN."""
    return F.when(~F.isnan(minutes), F.col(minutes))


def missed_connections(flights: DataFrame, shortest: int = 45, longest: int = 180, transfer: int = 30) -> DataFrame:
    """Planned connections per airport and carrier, and how many of them held.

    A connection is a flight of the same carrier that leaves ``shortest`` to ``longest`` minutes
    after another's planned arrival there and doesn't go back to where that one came from. It is
    made if ``transfer`` minutes are left between the actual times; a missing delay counts as missed.

    Pairs are sought within buckets of time that are as wide as the range of layovers, so that a
    flight meets only those of the next hours, and a hub is spread over as many tasks as it has
    buckets. Flights are dealt to their buckets first. There, those that look alike are counted
    before they are paired, so neither counting nor pairing shuffles them again.
    """
    width = longest - shortest + 1
    place = ["airport", "Reporting_Airline", "bucket"]
    first = F.floor((F.col("arrival") + shortest) / width)
    inbound = flights.select(
        F.col("Dest").alias("airport"), "Reporting_Airline", F.col("Origin").alias("source"),
        planned_arrival().alias("arrival"), given("ArrDelay").alias("late_in"),
    ).where("arrival IS NOT NULL").withColumn("bucket", F.explode(F.array(first, first + 1)))
    onward = flights.select(
        F.col("Origin").alias("airport"), "Reporting_Airline", F.col("Dest").alias("target"),
        planned_minute("CRSDepTime").alias("departure"), given("DepDelay").alias("late_out"),
    ).withColumn("bucket", F.floor(F.col("departure") / width))
    inbound = inbound.repartition(*place).groupBy(*place, "source", "arrival", "late_in").agg(F.count(F.lit(1)).alias("n_in"))
    onward = onward.repartition(*place).groupBy(*place, "target", "departure", "late_out").agg(F.count(F.lit(1)).alias("n_out"))
    layover = F.col("departure") - F.col("arrival")
    pairs = inbound.join(onward, place).where(layover.between(shortest, longest) & (F.col("source") != F.col("target")))
    n = F.col("n_in") * F.col("n_out")
    held = layover + F.col("late_out") - F.col("late_in") >= transfer
    found = pairs.groupBy("airport", "Reporting_Airline").agg(F.sum(n).alias("connections"), F.sum(F.when(held, n).otherwise(0)).alias("made"))
    return found.withColumn("missed_share", (F.col("connections") - F.col("made")) / F.col("connections"))


def earliest_arrivals(flights: DataFrame, transfer: int = 45) -> DataFrame:
    """(FlightDate, Origin, Dest, arrival): the earliest planned arrival by flights of one day.

    Each further flight leaves at least ``transfer`` minutes after the planned arrival of the one
    before. ``arrival`` is in minutes after midnight of FlightDate. The timetable of a day is read
    once in order of departure, and only the best arrival so far is kept for each pair of airports.
    A task holds one day's timetable, with one flight for each pair of airports and minute.
    """
    day = F.unix_date("FlightDate").cast("bigint") * MINUTES_PER_DAY
    timetable = flights.where("Origin != Dest").groupBy(
        "FlightDate", "Origin", "Dest", (planned_minute("CRSDepTime") - day).cast("int").alias("departure"),
    ).agg(F.min(planned_arrival() - day).cast("int").alias("arrival")).where("departure IS NOT NULL AND arrival IS NOT NULL AND FlightDate IS NOT NULL")

    def search(flown: pd.DataFrame) -> pd.DataFrame:
        flown = flown.sort_values("departure")
        codes, places = pd.factorize(pd.concat([flown["Origin"], flown["Dest"]]))
        never = np.iinfo(np.int32).max - transfer
        best = np.full((len(places), len(places)), never)  # rows: airports where a journey ends
        half = len(flown)
        for source, target, leaves, lands in zip(codes[:half], codes[half:], flown["departure"], flown["arrival"]):
            caught = best[source] + transfer <= leaves
            caught[source] = True
            np.minimum(best[target], lands, out=best[target], where=caught)
        np.fill_diagonal(best, never)
        target, source = np.nonzero(best < never)
        return pd.DataFrame({
            "FlightDate": flown["FlightDate"].iloc[0], "Origin": places[source], "Dest": places[target], "arrival": best[target, source]})

    return timetable.groupBy("FlightDate").applyInPandas(search, "FlightDate date, Origin string, Dest string, arrival int")


def aircraft_rotations(flights: DataFrame, longest_stop: int = 360) -> DataFrame:
    """Delay that each rotation's flights inherited from the flight before, and delay that they added.

    A rotation is an aircraft's flights in planned order, each leaving from where the one before
    landed, 0 to ``longest_stop`` minutes after its planned arrival. Repeated rows count once;
    cancelled flights and those without a tail number are left out. Missing and negative delays
    count as 0. A task holds one aircraft at a time, and an aircraft flies a few times a day.
    """
    aircraft = F.upper(F.trim("Tail_Number"))
    delay = lambda name: F.greatest(F.coalesce(given(name), F.lit(0.0)), F.lit(0.0))
    number = F.col("Flight_Number_Reporting_Airline").cast("bigint")
    flown = flights.dropDuplicates().where((aircraft != "") & ~F.coalesce(F.col("Cancelled") == 1, F.lit(False))).select(
        "FlightDate", number.alias("number"), aircraft.alias("aircraft"), "Origin", "Dest",
        planned_minute("CRSDepTime").alias("departure"), planned_arrival().alias("arrival"),
        delay("DepDelay").alias("late_out"), delay("ArrDelay").alias("late_in"),
    )
    order = "OVER (PARTITION BY aircraft ORDER BY departure, number, FlightDate, Origin, Dest)"
    linked = flown.withColumn("before", F.expr(f"lag(struct(Dest, arrival, late_in)) {order}"))
    stop = F.col("departure") - F.col("before.arrival")
    follows = F.coalesce((F.col("before.Dest") == F.col("Origin")) & stop.between(0, longest_stop), F.lit(False))
    linked = linked.withColumn("follows", follows).withColumn("inherited", F.when(follows, F.least("late_out", "before.late_in")).otherwise(0.0))
    numbered = linked.withColumn("rotation", F.expr(f"count_if(NOT follows) {order}"))
    first = lambda name: F.max(F.when(~F.col("follows"), F.col(name)))
    return numbered.groupBy("aircraft", "rotation").agg(
        first("FlightDate").alias("FlightDate"), first("number").alias("first_flight"), F.count(F.lit(1)).alias("flights"),
        F.sum("inherited").alias("inherited"), F.sum(F.col("late_out") - F.col("inherited")).alias("added"),
    ).select("FlightDate", "first_flight", "aircraft", "flights", "inherited", "added")
