"""Seeded, partition-independent sampling, splitting, balancing and ordering.

Every decision hashes the row's own values with a seed and a salt, so the
same input gives the same rows on any cluster, and equal rows share their
fate.  ``DataFrame.sample`` and ``randomSplit`` do not guarantee that: their
draws follow partition layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.draws import BALANCE_SALT, ORDER_SALT, SAMPLE_SALT, SPLIT_SALT, uniform_draw


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement: each row kept with ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return df.where(uniform_draw(df, seed, SAMPLE_SALT) < F.lit(float(fraction)))


def train_test_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """Every row once, with ``split`` = 'train' or 'test' (test share = weights[1])."""
    train_w, test_w = (float(w) for w in weights)
    if train_w < 0 or test_w < 0 or train_w + test_w <= 0:
        raise ValueError(f"invalid split weights {weights}")
    test_share = test_w / (train_w + test_w)
    draw = uniform_draw(df, seed, SPLIT_SALT)
    return df.withColumn("split", F.when(draw < F.lit(test_share), F.lit("test")).otherwise(F.lit("train")))


def class_counts(df: DataFrame, label: str = "label") -> tuple[int, int]:
    """(rows with label 1, rows with label 0) in one pass; two numbers reach the driver."""
    row = df.agg(
        F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros")
    ).first()
    return int(row["ones"]), int(row["zeros"])


def class_balance(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: ones, zeros and ones / zeros (NULL when there are no zeros)."""
    return df.agg(
        F.count_if(F.col(label) == 1).cast("long").alias("ones"),
        F.count_if(F.col(label) == 0).cast("long").alias("zeros"),
    ).withColumn("ratio", F.try_divide(F.col("ones").cast("double"), F.nullif(F.col("zeros"), F.lit(0))))


def balance_classes(
    train: DataFrame, seed: int = 42, label: str = "label", columns: list[str] | None = None
) -> DataFrame:
    """Keep every row of the smaller class and each larger-class row with
    probability smaller / larger.  Equal class sizes drop nothing.

    The draw hashes ``columns`` (all by default); name them where columns
    were added that must not change which rows are kept."""
    ones, zeros = class_counts(train, label)
    if ones == zeros:
        return train
    larger = 1 if ones > zeros else 0
    rate = min(ones, zeros) / max(ones, zeros)
    keep = (F.col(label) != larger) | (uniform_draw(train, seed, BALANCE_SALT, columns) < F.lit(rate))
    return train.where(keep)


def shuffle_rows(df: DataFrame, seed: int = 42) -> DataFrame:
    """All rows in a seeded random order that ignores partitioning.

    Ordered by a keyed draw, then by every column, so even rows sharing a
    draw come out in a fixed sequence.  A range-partitioned global sort; the
    last tie-break only orders identical copies among themselves (which
    leaves the sequence of values unchanged) and lets the range partitioner
    spread a heavily repeated row over several tasks.
    """
    return df.orderBy(
        uniform_draw(df, seed, ORDER_SALT),
        *[F.col(c).asc_nulls_first() for c in df.columns],
        F.monotonically_increasing_id(),
    )


def fold_column(df: DataFrame, folds: int, seed: int, name: str = "fold") -> DataFrame:
    """Assign each row a cross-validation fold in [0, folds) by keyed draw."""
    draw = uniform_draw(df, seed, f"fold{folds}")
    return df.withColumn(name, F.least(F.floor(draw * folds).cast("int"), F.lit(folds - 1)))
