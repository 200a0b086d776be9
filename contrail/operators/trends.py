"""Mean clamped delay per place and period, for chosen places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.cleaning import check_choice, filter_places
from contrail.operators.routes import of_busiest

# Dashboard aggregation levels and the column each groups by.  Month pools years.
AGGREGATION_LEVELS = {"Daily": "FlightDate", "Weekly": "WeekofMonth", "Monthly": "Month"}


def _delay_trend(df: DataFrame, places, attribute: str, level: str, measure: str) -> DataFrame:
    check_choice("aggregation level", level, AGGREGATION_LEVELS)
    period = AGGREGATION_LEVELS[level]
    chosen = df if places is None else filter_places(df, attribute, places)
    trend = chosen.groupBy(attribute, period).agg(F.avg(measure).alias(measure), F.count(F.lit(1)).alias("_rows"))
    if places is None:
        trend = of_busiest(trend, attribute, "_rows")
    return trend.drop("_rows").orderBy(period, attribute)


def arrival_delay_trend(
    df: DataFrame, places=None, dest_attribute: str = "DEST_STATE_FULL_NAME", aggregation_level: str = "Daily"
) -> DataFrame:
    """Mean ArrDelayMinutes per destination and period.  ``places`` is one name
    or a list; None means the destination with the most flights."""
    check_choice("destination attribute", dest_attribute, ("DEST_STATE_FULL_NAME", "DEST_AIRPORT_FULL_NAME"))
    return _delay_trend(df, places, dest_attribute, aggregation_level, "ArrDelayMinutes")


def departure_delay_trend(
    df: DataFrame, places=None, origin_attribute: str = "ORIGIN_STATE_FULL_NAME", aggregation_level: str = "Daily"
) -> DataFrame:
    """Mean DepDelayMinutes per origin and period."""
    check_choice("origin attribute", origin_attribute, ("ORIGIN_STATE_FULL_NAME", "ORIGIN_AIRPORT_FULL_NAME"))
    return _delay_trend(df, places, origin_attribute, aggregation_level, "DepDelayMinutes")
