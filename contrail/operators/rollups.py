"""Daily and per-carrier rollups, selector domains and headline KPIs.

The rollups are small (one row per day or carrier) and are what the
dashboard serves from; KPIs for a date range can then be answered from the
rollups without touching fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.calendar import iso_weekday
from contrail.operators.cleaning import check_place_column, filter_date_range
from contrail.operators.summaries import carrier_cancellations


def _predicate(delayed_when) -> Column:
    if delayed_when is None:
        return F.col("ArrDelay") > 0
    if isinstance(delayed_when, str):
        return F.expr(delayed_when)
    if isinstance(delayed_when, bool):
        return F.lit(delayed_when)
    return delayed_when


def daily_delay_rollup(cleaned: DataFrame, delayed_when=None) -> DataFrame:
    """Per day: delayed flights, flights and summed signed ArrDelay.

    ``delayed_when`` defaults to ``ArrDelay > 0``; ``True`` counts every
    flight as delayed.
    """
    delayed = _predicate(delayed_when)
    return cleaned.groupBy("FlightDate").agg(
        F.count_if(F.coalesce(delayed, F.lit(False))).alias("delay_count"),
        F.count(F.lit(1)).alias("count"),
        F.sum("ArrDelay").alias("delay_sum"),
    )


def daily_disruption_rollup(raw: DataFrame) -> DataFrame:
    """Per day, over raw records: summed Diverted and Cancelled, month and weekday."""
    return (
        raw.groupBy("FlightDate")
        .agg(
            F.coalesce(F.sum(F.col("Diverted").cast("double")), F.lit(0.0)).alias("Diverted"),
            F.coalesce(F.sum(F.col("Cancelled").cast("double")), F.lit(0.0)).alias("Cancelled"),
        )
        .withColumn("Month", F.month("FlightDate").cast("int"))
        .withColumn("DayOfWeek", iso_weekday(F.col("FlightDate")))
    )


def carrier_cancellation_rollup(raw: DataFrame) -> DataFrame:
    """Cancelled flights per carrier over all raw records and dates."""
    return carrier_cancellations(raw)


def distinct_dates(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("FlightDate").distinct().orderBy("FlightDate")


def distinct_places(cleaned: DataFrame, column: str = "DEST_STATE_FULL_NAME") -> DataFrame:
    check_place_column(column)
    return cleaned.select(F.col(column).alias("place")).distinct()


_KPI_COLUMNS = ["flights", "delayed", "cancelled", "diverted", "average_delay"]


def _kpi_row(tagged: DataFrame) -> DataFrame:
    """One global aggregate over a union of tagged partial rows."""
    flights = F.coalesce(F.sum("_flights"), F.lit(0)).cast("long")
    return tagged.agg(
        flights.alias("flights"),
        F.coalesce(F.sum("_delayed"), F.lit(0)).cast("long").alias("delayed"),
        F.coalesce(F.sum("_cancelled"), F.lit(0.0)).cast("double").alias("cancelled"),
        F.coalesce(F.sum("_diverted"), F.lit(0.0)).cast("double").alias("diverted"),
        F.try_divide(F.sum("_delay_sum"), F.nullif(flights, F.lit(0))).cast("double").alias("average_delay"),
    ).select(*_KPI_COLUMNS)


def range_kpis(cleaned: DataFrame, raw: DataFrame, from_date=None, to_date=None, delayed_when=None) -> DataFrame:
    """Flights, delayed flights, cancellations, diversions and average delay.

    Flights and delays come from cleaned rows, cancellations and diversions
    from raw rows (cleaning removes both).  Both inputs feed one global
    aggregate through a union, so each is scanned once and only partial
    sums per partition reach the final step.
    """
    delayed = _predicate(delayed_when)
    c = filter_date_range(cleaned, from_date, to_date).select(
        F.lit(1).cast("long").alias("_flights"),
        F.when(F.coalesce(delayed, F.lit(False)), 1).otherwise(0).cast("long").alias("_delayed"),
        F.lit(None).cast("double").alias("_cancelled"),
        F.lit(None).cast("double").alias("_diverted"),
        F.col("ArrDelay").cast("double").alias("_delay_sum"),
    )
    r = filter_date_range(raw, from_date, to_date).select(
        F.lit(None).cast("long").alias("_flights"),
        F.lit(None).cast("long").alias("_delayed"),
        F.col("Cancelled").cast("double").alias("_cancelled"),
        F.col("Diverted").cast("double").alias("_diverted"),
        F.lit(None).cast("double").alias("_delay_sum"),
    )
    return _kpi_row(c.unionByName(r))


def range_kpis_one_pass(raw: DataFrame, dimension: DataFrame, from_date=None, to_date=None, delayed_when=None) -> DataFrame:
    """range_kpis from the raw table alone, in a single scan.

    Each raw row carries a flag telling whether cleaning keeps it; flights,
    delays and the delay sum count flagged rows, cancellations and
    diversions count every row.
    """
    from contrail.operators.cleaning import flag_cleaned

    rows = filter_date_range(flag_cleaned(raw, dimension), from_date, to_date)
    kept = F.col("_cleaned")
    delayed = kept & F.coalesce(_predicate(delayed_when), F.lit(False))
    return _kpi_row(rows.select(
        F.when(kept, 1).otherwise(0).cast("long").alias("_flights"),
        F.when(delayed, 1).otherwise(0).cast("long").alias("_delayed"),
        F.col("Cancelled").cast("double").alias("_cancelled"),
        F.col("Diverted").cast("double").alias("_diverted"),
        F.when(kept, F.col("ArrDelay")).cast("double").alias("_delay_sum"),
    ))


def range_kpis_from_rollups(delays: DataFrame, disruptions: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """The same figures as range_kpis, summed over stored daily rollups."""
    d = filter_date_range(delays, from_date, to_date).select(
        F.col("count").cast("long").alias("_flights"),
        F.col("delay_count").cast("long").alias("_delayed"),
        F.lit(None).cast("double").alias("_cancelled"),
        F.lit(None).cast("double").alias("_diverted"),
        F.col("delay_sum").cast("double").alias("_delay_sum"),
    )
    x = filter_date_range(disruptions, from_date, to_date).select(
        F.lit(None).cast("long").alias("_flights"),
        F.lit(None).cast("long").alias("_delayed"),
        F.col("Cancelled").cast("double").alias("_cancelled"),
        F.col("Diverted").cast("double").alias("_diverted"),
        F.lit(None).cast("double").alias("_delay_sum"),
    )
    return _kpi_row(d.unionByName(x))
