"""Data-quality reports over raw records: missing values, encoding rules,
unmatched airports, repeated and revised records, and late deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.cleaning import cleanable
from contrail.schema import FLIGHT_KEY
from contrail.session import broadcast_if_small

CLOCK_COLUMNS = ["CRSDepTime", "DepTime", "WheelsOff", "WheelsOn", "CRSArrTime", "ArrTime"]


def _double_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t in ("double", "float")]


def missing_value_profile(raw: DataFrame) -> DataFrame:
    """One row: per column, rows holding NULL (or NaN, for floating columns)."""
    floating = set(_double_columns(raw))
    counts = []
    for c in raw.columns:
        missing = F.col(c).isNull()
        if c in floating:
            missing = missing | F.isnan(F.col(c))
        counts.append(F.count_if(missing).cast("long").alias(c))
    return raw.agg(*counts)


def row_counts(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Two rows: the raw record count and the cleaned table's row count."""
    r = raw.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("raw").alias("stage"), "rows")
    c = cleaned.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("cleaned").alias("stage"), "rows")
    return r.unionByName(c)


def row_counts_one_pass(raw: DataFrame, dimension: DataFrame) -> DataFrame:
    """row_counts from the raw table alone, in a single scan."""
    from contrail.operators.cleaning import flag_cleaned

    counts = flag_cleaned(raw, dimension).agg(
        F.count(F.lit(1)).alias("raw"), F.count_if(F.col("_cleaned")).alias("cleaned")
    )
    return counts.selectExpr("stack(2, 'raw', raw, 'cleaned', cleaned) AS (stage, rows)")


def _breaks(condition: Column) -> Column:
    """A rule check where NULL operands never count as a violation."""
    return F.coalesce(condition, F.lit(False))


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [_breaks(c) for c in conditions])


def validation_rules(raw: DataFrame) -> dict[str, Column]:
    """The feed's encoding rules, as named boolean 'violated' expressions."""
    d = F.col("FlightDate")
    # greatest() skips NULL, so a missing delay has to be ruled out first.
    clamped = lambda delay, minutes: F.col(delay).isNotNull() & (F.col(minutes) != F.greatest(F.col(delay), F.lit(0.0)))
    flag = lambda delay, late: F.col(late) != (F.col(delay) >= 15).cast("double")
    return {
        "date_parts": _any([
            F.col("Year") != F.year(d), F.col("Quarter") != F.quarter(d), F.col("Month") != F.month(d),
            F.col("DayofMonth") != F.dayofmonth(d), F.col("DayOfWeek") != F.weekday(d) + 1,
        ]),
        "clamped_delay": _any([
            clamped("DepDelay", "DepDelayMinutes"), clamped("ArrDelay", "ArrDelayMinutes"),
        ]),
        "del15_flag": _any([flag("DepDelay", "DepDel15"), flag("ArrDelay", "ArrDel15")]),
        "clock_range": _any(
            [(F.col(c) < 0) | (F.col(c) > 2400) | (F.col(c) % 100 >= 60) for c in CLOCK_COLUMNS]
        ),
        "flag_values": _any([~F.col(c).isin(0.0, 1.0) for c in ("Cancelled", "Diverted")]),
        "cancelled_with_arrival": _breaks((F.col("Cancelled") == 1.0) & F.col("ArrTime").isNotNull()),
        "nan_values": _any([F.isnan(F.col(c)) for c in _double_columns(raw)]),
    }


def raw_flight_validation(raw: DataFrame) -> DataFrame:
    """One row per rule with the number of rows breaking it (all rules present)."""
    rules = validation_rules(raw)
    counts = raw.agg(*[F.count_if(v).cast("long").alias(k) for k, v in rules.items()])
    pairs = ", ".join(f"'{k}', `{k}`" for k in rules)
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, violations)")


def violations_by_rule(quarantine: DataFrame) -> DataFrame:
    """The same counts as ``raw_flight_validation``, from the rows of ``quarantine_rows``."""
    names = list(validation_rules(quarantine))
    count = lambda name: F.count_if(F.array_contains("broken_rules", name)).cast("long").alias(name)
    pairs = ", ".join(f"'{k}', `{k}`" for k in names)
    return quarantine.agg(*map(count, names)).selectExpr(f"stack({len(names)}, {pairs}) AS (rule, violations)")


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Rows breaking any rule, with the array of rules each one breaks."""
    rules = validation_rules(raw)
    broken = F.filter(
        F.array(*[F.when(v, F.lit(k)) for k, v in rules.items()]), lambda x: x.isNotNull()
    )
    return raw.withColumn("broken_rules", broken).where(F.size("broken_rules") > 0)


def unmatched_airports_report(raw: DataFrame, dimension: DataFrame) -> DataFrame:
    """Codes that make cleaning drop flights: (side, code, rows).

    One scan: each kept row emits an (origin, code) and a (dest, code) pair,
    the pairs are counted with map-side partial aggregation, and only one
    row per distinct code meets the anti-join against the dimension.
    """
    kept = cleanable(raw)
    pairs = kept.select(F.explode(F.array(
        F.struct(F.lit("origin").alias("side"), F.col("Origin").alias("code")),
        F.struct(F.lit("dest").alias("side"), F.col("Dest").alias("code")),
    )).alias("p")).select("p.side", "p.code")
    per_code = pairs.groupBy("side", "code").agg(F.count(F.lit(1)).alias("rows"))
    codes = broadcast_if_small(dimension.select(F.col("IATA").alias("_iata")))
    return per_code.join(codes, per_code["code"] == codes["_iata"], "left_anti").select("side", "code", "rows")


def repeated_record_report(raw: DataFrame) -> DataFrame:
    """Per delivery file: rows, exact repeats, and flights revising an
    earlier-landed version.

    Rows of one flight and file repeat if two 64-bit hashes over all columns
    agree (NaN equals NaN and NULL equals NULL), so only keys and hashes are
    shuffled.  Copies collapse first; then each flight's deliveries go to one
    task, and both measures come from there.
    """
    # Hashes skip NULLs, so which columns are NULL is hashed too.
    values = [*(F.col(c) for c in raw.columns), *(F.col(c).isNull() for c in raw.columns)]
    hashes = [F.xxhash64(F.lit(seed), *values).alias(f"_hash{seed}") for seed in (1, 2)]
    content = raw.groupBy(*FLIGHT_KEY, "source_file", "ingested_at", *hashes).agg(F.count(F.lit(1)).alias("_n"))
    landed = content.repartition(*FLIGHT_KEY).groupBy(*FLIGHT_KEY, "source_file", "ingested_at").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_contents")
    )
    first_landing = F.min("ingested_at").over(Window.partitionBy(*FLIGHT_KEY))
    return landed.withColumn("_first", first_landing).groupBy("source_file").agg(
        F.sum("_rows").cast("long").alias("rows"),
        (F.sum("_rows") - F.sum("_contents")).cast("long").alias("repeated"),
        F.count_if(F.col("ingested_at") > F.col("_first")).cast("long").alias("revised"),
    )


def late_record_report(raw: DataFrame) -> DataFrame:
    """Per delivery file: rows whose FlightDate precedes the latest FlightDate
    among files that landed earlier, and by how many days at most.

    The fact table is read once, into rows per file and FlightDate.  Each file
    carries its days in one row of a delivery log, over which the running
    maximum runs, and counts its late days from there.
    """
    days = raw.groupBy("source_file", "ingested_at", "FlightDate").agg(F.count(F.lit(1)).alias("n"))
    files = days.groupBy("source_file", "ingested_at").agg(
        F.sum("n").cast("long").alias("rows"), F.max("FlightDate").alias("_latest"),
        F.collect_list(F.struct("FlightDate", "n")).alias("_days"),
    )
    earlier = Window.orderBy(F.unix_micros("ingested_at")).rangeBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_m", F.max("_latest").over(earlier))
    files = files.withColumn("_late", F.filter("_days", lambda d: d["FlightDate"] < F.col("_m")))
    return files.select(
        "source_file", "ingested_at", "rows",
        F.aggregate("_late", F.lit(0).cast("long"), lambda total, d: total + d["n"]).alias("late_rows"),
        F.datediff("_m", F.array_min("_late.FlightDate")).cast("int").alias("max_lateness_days"),
    )
