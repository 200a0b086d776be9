"""Shared inputs of the runnable queries: raw flights and the cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.cleaning import build_airport_dimension, prepare_flights
from contrail.schema import ENRICHMENT, FEATURE_COLUMNS, RAW_TYPES
from contrail.sources.tables import read_airports, read_flights, read_states


def raw_flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_flights(spark, folder)


def airport_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return build_airport_dimension(read_airports(spark, folder), read_states(spark, folder))


def cleaned_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned fact table derived from the folder's raw tables."""
    return prepare_flights(read_flights(spark, folder), read_airports(spark, folder), read_states(spark, folder))


def _q(name: str) -> str:
    return f'"{name}"'


# The airport dimension in SQL: airports with full state names, no territories.
AIRPORT_DIMENSION_SQL = (
    "SELECT a.IATA, a.AIRPORT, a.CITY, a.STATE, a.COUNTRY, a.LATITUDE, a.LONGITUDE, "
    "s.State AS STATE_FULL_NAME FROM airports a JOIN states s ON a.STATE = s.Abbreviation "
    "WHERE a.STATE NOT IN ('PR', 'GU', 'VI')"
)

_COMPLETE = " AND ".join(
    f"f.{_q(c)} IS NOT NULL" + (f" AND NOT isnan(f.{_q(c)})" if RAW_TYPES[c].typeName() == "double" else "")
    for c in FEATURE_COLUMNS
)
_ENDS = ", ".join(
    f"{alias}.{src} AS {prefix}_{name}"
    for prefix, alias in (("ORIGIN", "o"), ("DEST", "d"))
    for name, src, _ in ENRICHMENT
)

def cleaned_flights_sql(source: str = "flights") -> str:
    """The cleaned fact table in SQL over ``source`` (a table name or a
    parenthesised query): non-diverted, complete, enriched, week label."""
    return (
        "SELECT " + ", ".join(f"f.{_q(c)}" for c in FEATURE_COLUMNS) + ", " + _ENDS + ", "
        "make_date(year(f.FlightDate), month(f.FlightDate), "
        "CAST(floor((day(f.FlightDate) + dayofweek(CAST(date_trunc('month', f.FlightDate) AS DATE)) - 1) / 7) AS INTEGER) + 1"
        ") AS WeekofMonth "
        f"FROM {source} f JOIN ({AIRPORT_DIMENSION_SQL}) o ON f.Origin = o.IATA "
        f"JOIN ({AIRPORT_DIMENSION_SQL}) d ON f.Dest = d.IATA "
        f"WHERE f.Diverted = 0 AND {_COMPLETE}"
    )


CLEANED_FLIGHTS_SQL = cleaned_flights_sql()


def with_cleaned(select_sql: str) -> str:
    """Prefix a query over ``c`` (the cleaned table) with its definition."""
    return f"WITH c AS ({CLEANED_FLIGHTS_SQL}) {select_sql}"
