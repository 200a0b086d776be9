"""The preparation job: raw monthly CSV files -> the stored cleaned table.

The raw schema is captured once, from the lexically first file, stored as
JSON, and then bound by position to every file, so all months are read under
one schema.  Lines are parsed once; invalid ones go to a quarantine with their
file, line number and text.  The cleaned table is written once, as headed CSV
part files with its own stored schema; an existing target is refused before
anything is written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.cleaning import prepare_flights
from contrail.plans.inputs import cleaned_flights_sql
from contrail.plans.quality import INGEST_FLIGHT_CSV_LINES_SQL
from contrail.schema import CLEANED_SCHEMA, CSV_COLUMNS
from contrail.session import work_dir
from contrail.sources import csv_files
from contrail.sources.csv_lines import FIELD_COUNT, quarantined_lines, split_fields, stored_parse, valid_flight_rows
from contrail.sources.tables import read_airports, read_csv_lines, read_states, read_states_tsv

#: Text values keep their outer blanks on the way through CSV files.
KEEP_BLANKS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def first_file(spark: SparkSession, folder: str, pattern: str = "*.csv") -> str:
    """The lexically first file of ``folder`` matching ``pattern`` (file listing only)."""
    files = spark.read.option("pathGlobFilter", pattern).text(folder).inputFiles()
    if not files:
        raise ValueError(f"no files matching {pattern} under {folder}")
    return min(files)


def read_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every line of the raw files (source_file, line_number, line).

    Text files carry no line numbers: lines that equal the first file's header get 1, all
    others 0.  The comma that ends each line of the feed may be missing and is added.
    """
    header = spark.read.text(first_file(spark, folder, pattern)).first()
    text = spark.read.option("pathGlobFilter", pattern).text(folder)
    line = F.col("value")
    whole = F.when(F.size(split_fields(line)) == FIELD_COUNT - 1, F.concat(line, F.lit(","))).otherwise(line)
    number = F.when(line == (header[0] if header else ""), 1).otherwise(0).cast("long")
    return text.select(F.col("_metadata.file_path").alias("source_file"), number.alias("line_number"), whole.alias("line"))


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise AnalysisException if there is anything at ``path``."""
    try:
        spark.read.text(path)
    except AnalysisException:
        return
    raise AnalysisException(f"{path} exists already")


def clean_landing_files(lines: DataFrame, airports: DataFrame, states: DataFrame | str, target: str) -> DataFrame:
    """Clean the flights of raw CSV files, given as (source_file, line_number, line), into ``target``.

    Writes ``raw_schema.json``, ``quarantine`` (Parquet), ``cleaned`` (headed CSV) and
    ``cleaned_schema.json`` there, and fails before that if ``cleaned`` exists.  ``states`` may be the
    path of a tab-separated file without header.  Returns the stored table read back under its
    stored schema, the hand-off to the dashboard and model jobs.
    """
    spark = lines.sparkSession
    refuse_existing(spark, f"{target}/cleaned")
    states = read_states_tsv(spark, states) if isinstance(states, str) else states
    csv_files.store_schema(spark, csv_files.capture_raw_schema(lines), f"{target}/raw_schema.json")
    schema = csv_files.load_schema(spark, f"{target}/raw_schema.json")
    parsed = stored_parse(lines)
    quarantined_lines(parsed).write.mode("errorifexists").parquet(f"{target}/quarantine")
    raw = valid_flight_rows(parsed).select(*(F.col(at).cast(f.dataType).alias(f.name) for at, f in zip(CSV_COLUMNS, schema.fields)))
    return store_cleaned(prepare_flights(raw, airports, states), target)


def store_cleaned(cleaned: DataFrame, target: str) -> DataFrame:
    """Write the cleaned table as headed CSV with its schema beside it, and read it back."""
    spark = cleaned.sparkSession
    csv_files.write_csv(cleaned, f"{target}/cleaned", **KEEP_BLANKS)
    csv_files.store_schema(spark, CLEANED_SCHEMA, f"{target}/cleaned_schema.json")
    schema: T.StructType = csv_files.load_schema(spark, f"{target}/cleaned_schema.json")
    return csv_files.read_csv_typed(spark, f"{target}/cleaned", schema, **KEEP_BLANKS)


def preparation_job(
    spark: SparkSession, raw_folder: str, airports: DataFrame, states: DataFrame | str, target: str, pattern: str = "*.csv",
) -> DataFrame:
    """clean_landing_files over a folder of raw CSV files."""
    return clean_landing_files(read_lines(spark, raw_folder, pattern), airports, states, target)


CLEAN_LANDING_FILES_SQL = cleaned_flights_sql(f"({INGEST_FLIGHT_CSV_LINES_SQL})")


def run_clean_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return clean_landing_files(
        read_csv_lines(spark, folder), read_airports(spark, folder), read_states(spark, folder), work_dir(spark, "preparation"))
