"""Small daily delay summaries that answer any date range.

Each day has a KLL sketch of its arrival delays: a few kilobytes, however many flights it holds.
Sketches merge without losing accuracy, so a range of any length is answered from the stored days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch. Ranks are off by 0.4 percentage points at most, with 99 % confidence.
SKETCH_SIZE = 800


def daily_delay_sketches(cleaned: DataFrame) -> DataFrame:
    """(FlightDate, flights, sketch) for every day; tasks send sketches, not flights."""
    return cleaned.groupBy("FlightDate").agg(
        F.count(F.lit(1)).alias("flights"), F.kll_sketch_agg_double(F.col("ArrDelay").cast("double"), F.lit(SKETCH_SIZE)).alias("sketch"))


def monthly_ranges(days: DataFrame) -> DataFrame:
    """(from_date, to_date) from the first day of each month to the last day of it and of every later one."""
    months = days.select(F.trunc("FlightDate", "MM").alias("month")).distinct()
    later = months.agg(F.sort_array(F.collect_list("month")).alias("months"))  # a row per month at most
    from_date = later.select(F.explode("months").alias("from_date"), "months")
    return from_date.select("from_date", F.explode(F.filter("months", lambda m: m >= F.col("from_date"))).alias("to")).select(
        "from_date", F.last_day("to").alias("to_date"))


def delays_in_ranges(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Flights, median and 90th percentile of the arrival delay for each (from_date, to_date), both inclusive.

    ``days`` comes from daily_delay_sketches. A range without flights gives 0, NULL, NULL.
    """
    ranges = ranges.select("from_date", "to_date").distinct()
    # Each range is spread over its days, which then meet their summaries by date.
    wanted = ranges.where("from_date <= to_date").withColumn("FlightDate", F.explode(F.sequence("from_date", "to_date")))
    merged = wanted.join(days, "FlightDate").groupBy("from_date", "to_date").agg(
        F.sum("flights").alias("flights"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    percentile = lambda p: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
    return ranges.join(merged, ["from_date", "to_date"], "left").select(
        "from_date", "to_date", F.coalesce("flights", F.lit(0)).alias("flights"), percentile(0.5).alias("median_delay"), percentile(0.9).alias("p90_delay"))
