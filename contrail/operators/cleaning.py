"""Cleaning and enrichment: raw records -> the 50-column cleaned fact table.

Everything here is narrow (per-row) work plus two joins against the airport
dimension, a fixed-size lookup that is broadcast after a size check, so the
fact table is never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.calendar import week_of_month
from contrail.schema import CLEANED_COLUMNS, ENRICHMENT, FEATURE_COLUMNS, PLACE_COLUMNS
from contrail.session import broadcast_if_small

# Territory codes the enrichment lookup leaves out.
EXCLUDED_TERRITORIES = ("PR", "GU", "VI")

# Codes the state map drops by default.
MAP_EXCLUDED_STATES = ("AS", "GU")


def build_airport_dimension(airports: DataFrame, states: DataFrame) -> DataFrame:
    """Airports with full state names, minus territories and unknown states.

    Matching is exact; airports whose STATE has no states row (such as the
    text ``NA`` or ``AS``) vanish, as do PR, GU and VI.
    """
    names = states.select(F.col("Abbreviation"), F.col("State").alias("STATE_FULL_NAME"))
    kept = airports.where(~F.col("STATE").isin(*EXCLUDED_TERRITORIES))
    return kept.join(broadcast_if_small(names), kept["STATE"] == names["Abbreviation"], "inner").select(
        "IATA", "AIRPORT", "CITY", "STATE", "COUNTRY", "LATITUDE", "LONGITUDE", "STATE_FULL_NAME"
    )


def keep_not_diverted(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("Diverted") == 0)


def project_features(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Keep the listed columns in list order (default: the 39 feature columns)."""
    return df.select(*(names or FEATURE_COLUMNS))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows holding NULL, or NaN in a floating column, in any column."""
    return df.dropna(how="any")


def complete_row(columns: list[str], dtypes: dict[str, str]) -> Column:
    """True when none of ``columns`` is NULL (or NaN, for floating columns)."""
    checks = []
    for c in columns:
        missing = F.col(c).isNull()
        if dtypes[c] in ("double", "float"):
            missing = missing | F.isnan(F.col(c))
        checks.append(~missing)
    return reduce(lambda a, b: a & b, checks)


def cleanable(raw: DataFrame) -> DataFrame:
    """The rows cleaning keeps before its joins: not diverted, 39 columns complete."""
    return drop_incomplete(project_features(keep_not_diverted(raw)))


def _end_of_flight(dimension: DataFrame, prefix: str) -> DataFrame:
    return dimension.select(
        F.col("IATA").alias(f"{prefix}_IATA"),
        *[F.col(src).alias(f"{prefix}_{name}") for name, src, _ in ENRICHMENT],
    )


def enrich_airports(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Inner-join Origin, then Dest, to the airport dimension.

    Each side gains ``<P>_AIRPORT_FULL_NAME, <P>_STATE, <P>_LATITUDE,
    <P>_LONGITUDE, <P>_STATE_FULL_NAME``; flights touching an airport without
    a dimension row vanish.
    """
    dim = broadcast_if_small(dimension)
    origin = _end_of_flight(dim, "ORIGIN")
    dest = _end_of_flight(dim, "DEST")
    out = df.join(origin, df["Origin"] == origin["ORIGIN_IATA"], "inner").drop("ORIGIN_IATA")
    out = out.join(dest, out["Dest"] == dest["DEST_IATA"], "inner").drop("DEST_IATA")
    return out


def flag_cleaned(raw: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every raw row, enriched where possible, with ``_cleaned`` = whether
    cleaning keeps it (not diverted, 39 columns complete, both airports in the
    dimension).

    Lets a report that needs both raw and cleaned figures read the raw table
    once instead of twice.  Airport codes are unique in the dimension, so the
    left joins never repeat a row.
    """
    dim = broadcast_if_small(dimension)
    origin = _end_of_flight(dim, "ORIGIN")
    dest = _end_of_flight(dim, "DEST")
    out = raw.join(origin, raw["Origin"] == origin["ORIGIN_IATA"], "left")
    out = out.join(dest, out["Dest"] == dest["DEST_IATA"], "left")
    kept = (
        (F.col("Diverted") == 0)
        & complete_row(FEATURE_COLUMNS, dict(raw.dtypes))
        & F.col("ORIGIN_IATA").isNotNull()
        & F.col("DEST_IATA").isNotNull()
    )
    return add_week_of_month(out).withColumn("_cleaned", F.coalesce(kept, F.lit(False))).drop("ORIGIN_IATA", "DEST_IATA")


def add_week_of_month(df: DataFrame) -> DataFrame:
    return df.withColumn("WeekofMonth", week_of_month(F.col("FlightDate")))


def prepare_flights(raw: DataFrame, airports: DataFrame, states: DataFrame) -> DataFrame:
    """Raw records -> the cleaned, airport-enriched 50-column fact table.

    Keeps non-diverted flights, keeps the 39 feature columns and drops rows
    missing any of them, enriches both ends from the airport dimension and
    adds ``WeekofMonth``.  Repeated rows and every version of a revised
    flight stay; deduplication is a separate, explicit step.
    """
    dimension = build_airport_dimension(airports, states)
    return prepare_with_dimension(raw, dimension)


def prepare_with_dimension(raw: DataFrame, dimension: DataFrame) -> DataFrame:
    return add_week_of_month(enrich_airports(cleanable(raw), dimension)).select(*CLEANED_COLUMNS)


# ---------------------------------------------------------------- filters


def filter_date_range(df: DataFrame, from_date=None, to_date=None, column: str = "FlightDate") -> DataFrame:
    """``from_date <= column <= to_date``; a missing bound is open."""
    if from_date is not None:
        df = df.where(F.col(column) >= F.lit(from_date).cast("date"))
    if to_date is not None:
        df = df.where(F.col(column) <= F.lit(to_date).cast("date"))
    return df


def filter_month_day_box(
    df: DataFrame, start_month: int = 1, end_month: int = 12, start_day: int = 1, end_day: int = 31
) -> DataFrame:
    """Month in [start_month, end_month] AND day of month in [start_day, end_day].

    This is a box, not a date range: months 1-3 with days 10-20 exclude
    25 January.  The year is ignored.
    """
    return df.where(
        F.col("Month").between(int(start_month), int(end_month))
        & F.col("DayofMonth").between(int(start_day), int(end_day))
    )


def filter_places(df: DataFrame, column: str, values) -> DataFrame:
    """Membership in a list of places; a single string is a one-element list."""
    if isinstance(values, str):
        values = [values]
    return df.where(F.col(column).isin(list(values)))


def exclude_codes(df: DataFrame, column: str, codes=MAP_EXCLUDED_STATES) -> DataFrame:
    """Remove the listed codes; a NULL code survives."""
    return df.where(F.col(column).isNull() | ~F.col(column).isin(list(codes)))


def check_choice(name: str, value, allowed) -> None:
    if value not in allowed:
        raise ValueError(f"unknown {name} {value!r}; expected one of {list(allowed)}")


def check_place_column(column: str) -> None:
    check_choice("place column", column, PLACE_COLUMNS)
