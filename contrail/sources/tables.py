"""Parquet tables of a data folder: raw flights, landing CSV lines and lookups.

Each reader takes the folder holding ``<name>.parquet`` and returns a lazy
DataFrame; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schema import STATE_FIELDS, struct_of


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Raw on-time records, one row per delivered record (47 columns)."""
    df = read_table(spark, folder, "flights")
    # Landing times are instants; a timestamp without zone is read as UTC.
    if dict(df.dtypes).get("ingested_at") == "timestamp_ntz":
        df = df.withColumn("ingested_at", F.to_utc_timestamp(F.col("ingested_at").cast("timestamp"), "UTC"))
    if dict(df.dtypes).get("FlightDate") != "date":
        df = df.withColumn("FlightDate", F.col("FlightDate").cast("date"))
    return df


def read_airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airports")


def read_states(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "states")


def read_airlines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airlines")


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landing CSV files as text: ``source_file, line_number, line``."""
    return read_table(spark, folder, "ontime_csv_lines")


def read_states_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The states lookup as it arrives on disk: tab-separated, no header.

    Columns are full name, an unused short form and the two-letter code.
    """
    return (
        spark.read.schema(struct_of(STATE_FIELDS))
        .option("sep", "\t")
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
