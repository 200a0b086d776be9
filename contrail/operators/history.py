"""What was known about a flight's punctuality the day before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.labels import late_label
from contrail.schema import FLIGHT_KEY
from contrail.session import broadcast_if_small, materialize

#: Flights that are compared with one another, by what they have in common.
GROUPS = {"route": ["Origin", "Dest"], "carrier": ["Reporting_Airline"], "origin": ["Origin"]}
#: Days of carriers or airports that all tasks can be told of: 20 years of 270 airports.
KNOWN_DAYS = 2_000_000


def delay_history_features(flights: DataFrame, days: int = 28) -> DataFrame:
    """Flights of the last ``days`` calendar days per route, carrier and origin, and their late share.

    The day of the flight itself never counts, days without flights do. Every row of ``flights``
    gets one row; shares are NULL where nothing flew before. Flights are summed per day and group
    first, so windows see sums of days, never flights. Carriers and airports have few days, which
    go to all tasks; flights are shuffled once, to meet the days of their route.
    """
    labelled = flights.select(*FLIGHT_KEY, "Dest", late_label().alias("label"))
    known = labelled
    for name, columns in GROUPS.items():
        daily = labelled.groupBy(*columns, "FlightDate").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("late"))
        past = Window.partitionBy(*columns).orderBy(F.unix_date("FlightDate")).rangeBetween(-days, -1)
        count = F.coalesce(F.sum("n").over(past), F.lit(0))
        history = daily.select(
            *columns, "FlightDate", count.alias(f"{name}_flights"), (F.sum("late").over(past) / F.nullif(count, F.lit(0))).alias(f"{name}_late_share"))
        if name != "route":
            history = broadcast_if_small(materialize(history, f"{name}-days"), KNOWN_DAYS)
        known = known.join(history, [*columns, "FlightDate"])
    measures = [f"{name}_{measure}" for name in GROUPS for measure in ("flights", "late_share")]
    return known.select(*FLIGHT_KEY, "Dest", "label", *measures)
