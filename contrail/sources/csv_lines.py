"""Parse landing CSV lines into typed raw flight rows, quarantining bad lines.

A landing file arrives as text rows ``(source_file, line_number, line)``.
Line 1 is the header.  A data line is valid when it splits into exactly 46
CSV fields (each bare, or wholly quoted with doubled inner quotes), the 46th
is empty, and every non-empty field converts to its column's type: plain
decimal integers and doubles (or the text NaN), and ``FlightDate`` as a real
``YYYY-MM-DD`` date.  The schema is bound to fields by position.

Everything is expressed with JVM regular-expression and cast functions, so
parsing stays inside whole-stage code generation and scales with the number
of lines; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schema import CSV_COLUMNS, RAW_TYPES
from contrail.session import materialize

# One CSV field: wholly quoted (with "" for a quote inside) or bare.  The
# possessive repeats never backtrack, so fields of any length take little stack.
FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
FIELD_COUNT = 46
LINE_PATTERN = f"^(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN})){{{FIELD_COUNT - 1}}}$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def split_fields(line: Column) -> Column:
    """The raw text of every field, quotes included, as an array."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({FIELD_PATTERN})"), 1)


def kind_of(dtype: T.DataType) -> str:
    if isinstance(dtype, T.IntegerType):
        return "int"
    if isinstance(dtype, T.DoubleType):
        return "double"
    if isinstance(dtype, T.DateType):
        return "date"
    return "string"


# The type of each of the 46 fields by position; the 46th is nameless.
FIELD_KINDS = [kind_of(RAW_TYPES[c]) for c in CSV_COLUMNS] + ["string"]


def field_content(field: Column) -> Column:
    """Field content: quoted text loses its outer quotes and un-doubles inner
    ones; an empty bare field is NULL."""
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(field.startswith('"'), inner).when(field == "", F.lit(None).cast("string")).otherwise(field)


def converts(text: Column, kind: Column) -> Column:
    """True when the content is NULL or converts to the field's type."""
    return text.isNull() | (
        F.when(kind == "int", text.rlike(INTEGER_PATTERN) & text.try_cast("int").isNotNull())
        .when(kind == "double", text.rlike(DECIMAL_PATTERN))
        .when(kind == "date", text.rlike(DATE_PATTERN) & F.try_to_date(text, "yyyy-MM-dd").isNotNull())
        .otherwise(F.lit(True))
    )


def _typed(text: Column, kind: str) -> Column:
    if kind == "int":
        return text.try_cast("int")
    if kind == "double":
        return text.try_cast("double")
    if kind == "date":
        return F.try_to_date(text, "yyyy-MM-dd")
    return text


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parse: 45 typed columns, ``valid`` and ``reason``.

    Fields are unquoted and type-checked as arrays (one ``transform`` and
    one ``zip_with``), which keeps the generated code small however many
    columns the feed has.  Header lines (line 1) get reason ``header``.
    """
    fields = split_fields(F.col("line"))
    shaped = F.col("line").rlike(LINE_PATTERN) & (F.element_at(fields, FIELD_COUNT) == "")
    kinds = F.array(*[F.lit(k) for k in FIELD_KINDS])
    staged = lines.withColumn("_texts", F.when(shaped, F.transform(fields, field_content)))
    staged = staged.withColumn(
        "_converts", F.forall(F.zip_with(F.col("_texts"), kinds, converts), lambda ok: ok)
    )
    reason = (
        F.when(F.col("line_number") == 1, F.lit("header"))
        .when(F.col("_texts").isNull(), F.lit("shape"))
        .when(~F.col("_converts"), F.lit("type"))
    )
    staged = staged.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    columns = {
        name: _typed(F.element_at(F.col("_texts"), i), FIELD_KINDS[i - 1])
        for i, name in enumerate(CSV_COLUMNS, start=1)
    }
    return staged.withColumns(columns).drop("_texts", "_converts")


def valid_flight_rows(parsed: DataFrame) -> DataFrame:
    """Valid data lines as typed raw rows: 45 columns, source_file, line_number."""
    return parsed.where("valid").select(*CSV_COLUMNS, "source_file", F.col("line_number").cast("long"))


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Invalid data lines with file, line number, text and the reason."""
    return parsed.where(~F.col("valid") & (F.col("reason") != "header")).select(
        "source_file", "line_number", "line", "reason"
    )


def ingest_flight_csv_lines(lines: DataFrame) -> DataFrame:
    """Typed raw rows from landing CSV lines (invalid lines excluded)."""
    return valid_flight_rows(parse_csv_lines(lines))


def stored_parse(lines: DataFrame) -> DataFrame:
    """The parsed lines as a table, for jobs that write both their rows and the quarantine.

    Only invalid lines keep their text.
    """
    parsed = parse_csv_lines(lines)
    return materialize(parsed.withColumn("line", F.when(~F.col("valid"), F.col("line"))), "parsed-lines")


def load_landing_lines(lines: DataFrame, raw_target: str, quarantine_target: str) -> None:
    """Append valid rows to the raw table and invalid lines to the quarantine.

    Both tables are partitioned by ``source_file`` and written with dynamic
    partition overwrite, so re-running a file replaces its rows instead of
    appending them twice.
    """
    parsed = stored_parse(lines)
    for frame, target in ((valid_flight_rows(parsed), raw_target), (quarantined_lines(parsed), quarantine_target)):
        (
            frame.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_file")
            .parquet(target)
        )
