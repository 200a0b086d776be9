"""Place rankings and daily facets inside a month-and-day box."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.cleaning import check_choice, check_place_column, filter_month_day_box
from contrail.operators.routes import of_busiest

DIRECTIONS = ("Top", "Bottom")


def top_places(
    df: DataFrame, x: int = 10, start_month: int = 1, end_month: int = 12, start_day: int = 1,
    end_day: int = 31, place_attribute: str = "DEST_STATE_FULL_NAME", direction: str = "Top",
) -> DataFrame:
    """The ``x`` places with the most (Top) or fewest (Bottom) flights in the box.

    Ties break by place ascending.  A sort followed by a limit plans as a
    top-k (``TakeOrderedAndProject``), so no full sort happens.
    """
    check_place_column(place_attribute)
    check_choice("direction", direction, DIRECTIONS)
    counts = (
        filter_month_day_box(df, start_month, end_month, start_day, end_day)
        .groupBy(place_attribute)
        .agg(F.count(F.lit(1)).alias("Count"))
    )
    order = F.desc("Count") if direction == "Top" else F.asc("Count")
    return counts.orderBy(order, F.asc(place_attribute)).limit(int(x))


def top_places_share(df: DataFrame, direction: str = "Top", **box) -> DataFrame:
    """top_places with each place's share of the flights the kept places hold."""
    top = top_places(df, direction=direction, **box)
    total = F.sum("Count").over(Window.partitionBy())
    order = F.desc("Count") if direction == "Top" else F.asc("Count")
    place = top.columns[0]
    return top.withColumn("share", F.try_divide(F.col("Count").cast("double"), total)).orderBy(order, F.asc(place))


def daily_flights_by_place(
    df: DataFrame, start_month: int = 1, end_month: int = 12, start_day: int = 1, end_day: int = 31,
    place_attribute: str = "DEST_STATE_FULL_NAME",
) -> DataFrame:
    """Flights per (place, day) inside the box, ordered by date then place."""
    check_place_column(place_attribute)
    return (
        filter_month_day_box(df, start_month, end_month, start_day, end_day)
        .groupBy(place_attribute, "FlightDate")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("FlightDate", place_attribute)
    )


def top_places_daily(
    df: DataFrame, x: int = 10, start_month: int = 1, end_month: int = 12, start_day: int = 1,
    end_day: int = 31, place_attribute: str = "DEST_STATE_FULL_NAME", direction: str = "Top",
) -> DataFrame:
    """Daily counts in the box for only the top or bottom ``x`` places.

    The fact table is read once and aggregated per (place, day).  Each place
    then carries its daily counts through the ranking, so the kept places
    need no second look at the fact rows.
    """
    check_place_column(place_attribute)
    check_choice("direction", direction, DIRECTIONS)
    box = dict(start_month=start_month, end_month=end_month, start_day=start_day, end_day=end_day)
    daily = filter_month_day_box(df, **box).groupBy(place_attribute, "FlightDate").agg(
        F.count(F.lit(1)).alias("count")
    )
    totals = daily.groupBy(place_attribute).agg(
        F.sum("count").alias("Count"), F.collect_list(F.struct("FlightDate", "count")).alias("_days")
    )
    order = F.desc("Count") if direction == "Top" else F.asc("Count")
    ranked = totals.orderBy(order, F.asc(place_attribute)).limit(int(x)).where(F.col(place_attribute).isNotNull())
    return ranked.select(place_attribute, F.inline("_days")).orderBy("FlightDate", place_attribute)


def daily_flights_for_place(df: DataFrame, place_column: str = "DEST_STATE_FULL_NAME", place=None) -> DataFrame:
    """Flights per day for one place, compared exactly; None picks the busiest."""
    check_place_column(place_column)
    if place is None:
        daily = df.groupBy(place_column, "FlightDate").agg(F.count(F.lit(1)).alias("count"))
        return of_busiest(daily, place_column, "count").select("FlightDate", "count").orderBy("FlightDate")
    matching = df.where(F.col(place_column) == F.lit(place))
    return matching.groupBy("FlightDate").agg(F.count(F.lit(1)).alias("count")).orderBy("FlightDate")
