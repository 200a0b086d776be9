"""Grouped summaries behind the heat map, state pairs, carriers and scatter view.

Each is one ``groupBy().agg()``: Spark aggregates partially on the map side,
so only one row per group and partition crosses the shuffle and a hot key
(the hub airport holds a tenth of all flights) costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.cleaning import check_choice, exclude_codes, filter_date_range, MAP_EXCLUDED_STATES
from contrail.session import broadcast_if_small, checkpoint_root

HEATMAP_X = ("Month", "DepTimeBlk", "ArrTimeBlk")
HEATMAP_Y = ("DayOfWeek",)
HEATMAP_Z = ("count", "ArrDelay")

STATE_PAIR_QUERIES = ("count", "ArrDelay")
STATE_GROUPS = ("ORIGIN_STATE", "DEST_STATE")
PERIODS = ("FlightDate", "Month", "DayOfWeek")
PROFILE_MEASURES = ["ArrDelay", "DepDelay", "TaxiIn", "TaxiOut", "DepTime", "ArrTime", "AirTime", "Distance"]
CARRIER_MEASURES = ("count", "avg", "Cancelled")


def heatmap_cells(df: DataFrame, x: str = "Month", y: str = "DayOfWeek", z: str = "count") -> DataFrame:
    """Row count (``count_agg``) or mean ArrDelay (``ArrDelay_agg``) per (x, y) cell."""
    check_choice("heat map x", x, HEATMAP_X)
    check_choice("heat map y", y, HEATMAP_Y)
    check_choice("heat map measure", z, HEATMAP_Z)
    measure = F.count(F.lit(1)) if z == "count" else F.avg("ArrDelay")
    return df.groupBy(x, y).agg(measure.alias(f"{z}_agg"))


def heatmap_matrix(df: DataFrame, x: str = "Month", z: str = "count") -> DataFrame:
    """The heat map as a matrix: one row per weekday, one column per x value.

    Cells are aggregated first, so the pivot runs over at most a few hundred
    rows; x has a fixed small domain (12 months or 19 hour blocks).  Empty
    cells stay NULL, also for counts.
    """
    checkpoint_root(df.sparkSession)
    # One scan of the fact table: the few hundred cells are checkpointed to
    # the shared folder, then both the column list and the pivot read them.
    cells = heatmap_cells(df, x=x, z=z).checkpoint(eager=True)
    values = [r[0] for r in cells.select(x).distinct().orderBy(x).collect()]
    return (
        cells.groupBy("DayOfWeek")
        .pivot(x, values)
        .agg(F.first(f"{z}_agg"))
        .orderBy("DayOfWeek")
    )


def _measure_order(measure: str, *keys: str):
    return [F.desc_nulls_last(measure)] + [F.asc(k) for k in keys]


def state_pair_summary(df: DataFrame, from_date=None, to_date=None, query: str = "count") -> DataFrame:
    """Flights (``count``) or mean ``ArrDelay`` per directed state pair, largest first."""
    check_choice("state pair measure", query, STATE_PAIR_QUERIES)
    measure = F.count(F.lit(1)) if query == "count" else F.avg("ArrDelay")
    return (
        filter_date_range(df, from_date, to_date)
        .groupBy("ORIGIN_STATE", "DEST_STATE")
        .agg(measure.alias(query))
        .orderBy(*_measure_order(query, "ORIGIN_STATE", "DEST_STATE"))
    )


def label_state_pairs(pairs: DataFrame, states: DataFrame) -> DataFrame:
    """Attach ORIGIN_STATE_NAME and DEST_STATE_NAME; unmatched pairs vanish."""
    names = broadcast_if_small(states.select("Abbreviation", "State"))
    o = names.select(F.col("Abbreviation").alias("_o"), F.col("State").alias("ORIGIN_STATE_NAME"))
    d = names.select(F.col("Abbreviation").alias("_d"), F.col("State").alias("DEST_STATE_NAME"))
    out = pairs.join(o, pairs["ORIGIN_STATE"] == o["_o"], "inner").drop("_o")
    return out.join(d, out["DEST_STATE"] == d["_d"], "inner").drop("_d")


def share_of_kept(measure: str) -> F.Column:
    """Each row's measure over the sum of non-negative measures of all rows.

    Used only after a limit, so the unpartitioned window sees a bounded
    number of rows.  NULL for a negative measure or a zero total.
    """
    non_negative = F.when(F.col(measure) >= 0, F.col(measure))
    total = F.sum(non_negative).over(Window.partitionBy())
    return F.when(F.col(measure) >= 0, F.try_divide(F.col(measure).cast("double"), F.nullif(total, F.lit(0))))


def top_state_pairs(
    df: DataFrame, states: DataFrame, from_date=None, to_date=None, query: str = "count", n: int = 20
) -> DataFrame:
    """The first ``n`` state pairs by measure with names, a label and a share."""
    pairs = state_pair_summary(df, from_date, to_date, query)
    top = (
        label_state_pairs(pairs, states)
        .orderBy(*_measure_order(query, "ORIGIN_STATE", "DEST_STATE"))
        .limit(n)
    )
    return top.select(
        "ORIGIN_STATE", "DEST_STATE", "ORIGIN_STATE_NAME", "DEST_STATE_NAME",
        F.concat(F.col("ORIGIN_STATE_NAME"), F.lit(" - "), F.col("DEST_STATE_NAME")).alias("pair_label"),
        query,
        share_of_kept(query).alias("share"),
    ).orderBy(*_measure_order(query, "ORIGIN_STATE", "DEST_STATE"))


def state_summary(df: DataFrame, group: str = "ORIGIN_STATE") -> DataFrame:
    """Mean signed ArrDelay and flights per origin or destination state, all dates."""
    check_choice("state group", group, STATE_GROUPS)
    return df.groupBy(group).agg(F.avg("ArrDelay").alias("ArrDelay"), F.count(F.lit(1)).alias("count"))


def state_map_view(
    df: DataFrame, states: DataFrame, group: str = "ORIGIN_STATE", excluded=MAP_EXCLUDED_STATES
) -> DataFrame:
    """state_summary without excluded codes, labelled with the full state name."""
    summary = exclude_codes(state_summary(df, group), group, excluded)
    names = broadcast_if_small(states.select(F.col("Abbreviation").alias("_code"), "State"))
    return summary.join(names, summary[group] == names["_code"], "inner").select(group, "ArrDelay", "count", "State")


def carrier_flights(df: DataFrame, from_date=None, to_date=None) -> DataFrame:
    return (
        filter_date_range(df, from_date, to_date)
        .groupBy("Reporting_Airline")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(*_measure_order("count", "Reporting_Airline"))
    )


def carrier_delay(df: DataFrame, from_date=None, to_date=None) -> DataFrame:
    return (
        filter_date_range(df, from_date, to_date)
        .groupBy("Reporting_Airline")
        .agg(F.avg("ArrDelay").alias("ArrDelay"))
        .orderBy(*_measure_order("ArrDelay", "Reporting_Airline"))
    )


def cancellations_by_carrier(raw: DataFrame) -> DataFrame:
    """Sum of Cancelled per carrier, unordered (also valid on a stream)."""
    return raw.groupBy("Reporting_Airline").agg(
        F.coalesce(F.sum(F.col("Cancelled").cast("double")), F.lit(0.0)).alias("Cancelled")
    )


def carrier_cancellations(raw: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Sum of Cancelled per carrier over raw records (cleaning drops them all)."""
    return cancellations_by_carrier(filter_date_range(raw, from_date, to_date)).orderBy(
        *_measure_order("Cancelled", "Reporting_Airline")
    )


def label_carriers(summary: DataFrame, airlines: DataFrame, measure: str) -> DataFrame:
    """Attach the carrier Name; carriers absent from the lookup vanish."""
    names = broadcast_if_small(airlines.select(F.col("IATA").alias("_iata"), "Name"))
    return (
        summary.join(names, summary["Reporting_Airline"] == names["_iata"], "inner")
        .select("Reporting_Airline", "Name", measure)
        .orderBy(*_measure_order(measure, "Reporting_Airline"))
    )


def carrier_summary_labelled(
    cleaned: DataFrame, raw: DataFrame, airlines: DataFrame, measure: str = "count", from_date=None, to_date=None
) -> DataFrame:
    """The carrier view: flights, mean delay or all-dates cancellations, named."""
    check_choice("carrier measure", measure, CARRIER_MEASURES)
    if measure == "count":
        return label_carriers(carrier_flights(cleaned, from_date, to_date), airlines, "count")
    if measure == "avg":
        return label_carriers(carrier_delay(cleaned, from_date, to_date), airlines, "ArrDelay")
    return label_carriers(carrier_cancellations(raw), airlines, "Cancelled")


def period_profile(df: DataFrame, period: str = "FlightDate") -> DataFrame:
    """Per period: flights and the means of eight measures.

    DepTime and ArrTime are HHMM numbers averaged as plain numbers, which is
    what the scatter view plots; they are not clock-time means.
    """
    check_choice("period", period, PERIODS)
    return df.groupBy(period).agg(
        F.count(F.lit(1)).alias("count"), *[F.avg(c).alias(c) for c in PROFILE_MEASURES]
    )
