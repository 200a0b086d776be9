"""Routes out of one airport, per destination airport or per state pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.cleaning import check_choice, filter_date_range
from contrail.session import broadcast_if_small

ROUTE_QUERIES = ("NumFlights", "AverageArrivalDelay")
ROUTE_LIMIT = 100
COORDINATES = ["ORIGIN_LATITUDE", "ORIGIN_LONGITUDE", "DEST_LATITUDE", "DEST_LONGITUDE"]


def of_busiest(groups: DataFrame, column: str, rows: str) -> DataFrame:
    """The groups of the value of ``column`` that has the most rows (ties: smallest).

    Used when a view's airport or place is not given.  ``groups`` is already
    aggregated, with ``rows`` counting the fact rows of each group, so the fact
    table is read once for the choice and for the view.
    """
    return (
        groups.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.sum(rows).alias("_n"), F.collect_list(F.struct(*groups.columns)).alias("_groups"))
        .orderBy(F.desc("_n"), F.asc(column))
        .limit(1)
        .select(F.inline("_groups"))
    )


def flights_from(df: DataFrame, origin: str | None, from_date=None, to_date=None) -> DataFrame:
    """Flights leaving ``origin`` (any origin when None) within the dates."""
    df = filter_date_range(df, from_date, to_date)
    return df if origin is None else df.where(F.col("Origin") == F.lit(origin))


def _route_order(query: str, *keys: str) -> list[Column]:
    return [F.desc_nulls_last(query)] + [F.asc(k) for k in keys]


def airport_routes(
    df: DataFrame, origin: str | None = None, from_date=None, to_date=None, query: str = "NumFlights",
    limit: int = ROUTE_LIMIT,
) -> DataFrame:
    """Top routes out of one airport (None: the busiest) by flights or mean arrival delay."""
    check_choice("route measure", query, ROUTE_QUERIES)
    routes = (
        flights_from(df, origin, from_date, to_date)
        .groupBy("Origin", "Dest", *COORDINATES)
        .agg(F.count(F.lit(1)).alias("NumFlights"), F.avg("ArrDelay").alias("AverageArrivalDelay"))
    )
    if origin is None:
        routes = of_busiest(routes, "Origin", "NumFlights")
    return routes.orderBy(*_route_order(query, "Dest")).limit(limit)


def state_routes(
    df: DataFrame, origin: str | None = None, from_date=None, to_date=None, query: str = "NumFlights",
    limit: int = ROUTE_LIMIT,
) -> DataFrame:
    """Routes out of one airport (None: the busiest) rolled up to state pairs,
    with flight-weighted mean coordinates."""
    check_choice("route measure", query, ROUTE_QUERIES)
    routes = (
        flights_from(df, origin, from_date, to_date)
        .groupBy("Origin", "ORIGIN_STATE", "DEST_STATE")
        .agg(
            *[F.avg(c).alias(c) for c in COORDINATES],
            F.count(F.lit(1)).alias("NumFlights"),
            F.avg("ArrDelay").alias("AverageArrivalDelay"),
        )
    )
    if origin is None:
        routes = of_busiest(routes, "Origin", "NumFlights")
    return routes.drop("Origin").orderBy(*_route_order(query, "DEST_STATE")).limit(limit)


def route_weight(query: str) -> Column:
    """Scale the measure within the (limited) result to 0..1.

    Counts: v / max.  Delays: (v - min) / (max - min).  0 where undefined.
    """
    whole = Window.partitionBy()
    v = F.col(query).cast("double")
    if query == "NumFlights":
        w = F.try_divide(v, F.max(v).over(whole))
    else:
        lo, hi = F.min(v).over(whole), F.max(v).over(whole)
        w = F.try_divide(v - lo, hi - lo)
    return F.coalesce(F.when(F.isnan(w), None).otherwise(w), F.lit(0.0))


def _with_markers(routes: DataFrame, query: str, place: str, key: str) -> DataFrame:
    """Add the label (destination and measure), the weight and the marker size."""
    measure_text = F.format_number(F.col(query).cast("double"), 0 if query == "NumFlights" else 2)
    out = routes.withColumn("label", F.concat(F.col(place), F.lit(": "), measure_text))
    out = out.withColumn("weight", route_weight(query))
    return out.withColumn("size", F.col("weight") * 20 + 1).orderBy(*_route_order(query, key))


def route_map_view(
    df: DataFrame, dimension: DataFrame, origin: str | None = None, from_date=None, to_date=None,
    query: str = "NumFlights",
) -> DataFrame:
    """airport_routes rows with airport names, a label, a weight and a marker size."""
    routes = airport_routes(df, origin, from_date, to_date, query)
    names = broadcast_if_small(dimension.select("IATA", "AIRPORT"))
    o = names.select(F.col("IATA").alias("_o"), F.col("AIRPORT").alias("ORIGIN_AIRPORT_FULL_NAME"))
    d = names.select(F.col("IATA").alias("_d"), F.col("AIRPORT").alias("DEST_AIRPORT_FULL_NAME"))
    out = routes.join(o, routes["Origin"] == o["_o"], "inner").drop("_o")
    out = out.join(d, out["Dest"] == d["_d"], "inner").drop("_d")
    return _with_markers(out, query, "DEST_AIRPORT_FULL_NAME", "Dest")


def state_route_map_view(
    df: DataFrame, states: DataFrame, origin: str | None = None, from_date=None, to_date=None,
    query: str = "NumFlights",
) -> DataFrame:
    """state_routes rows with state names, a label, a weight and a marker size."""
    routes = state_routes(df, origin, from_date, to_date, query)
    names = broadcast_if_small(states.select("Abbreviation", "State"))
    for end in ("ORIGIN", "DEST"):
        own = names.select(F.col("Abbreviation").alias(f"{end}_STATE"), F.col("State").alias(f"{end}_STATE_FULL_NAME"))
        routes = routes.join(own, f"{end}_STATE")
    columns = ["ORIGIN_STATE", "DEST_STATE", *COORDINATES, *ROUTE_QUERIES, "ORIGIN_STATE_FULL_NAME", "DEST_STATE_FULL_NAME"]
    return _with_markers(routes.select(*columns), query, "DEST_STATE_FULL_NAME", "DEST_STATE")
