"""Seeded pseudo-random draws that depend only on a row's values.

``DataFrame.sample`` and ``randomSplit`` draw per partition, so the rows they
keep change with partitioning and cluster size.  These draws hash the row's
own values with a seed and a salt instead: equal rows share their fate and a
rerun on any cluster keeps the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Salts keep the sample, the split, the class balance and the shuffle order
# independent of one another even when they share a seed.
SAMPLE_SALT = "sample"
SPLIT_SALT = "split"
BALANCE_SALT = "balance"
ORDER_SALT = "order"


def uniform_draw(df: DataFrame, seed: int, salt: str, columns: list[str] | None = None) -> Column:
    """A value in [0, 1) from a 64-bit xxHash of (salt, seed, row values).

    ``xxhash64`` is a built-in, NULL-aware hash over any column types, so the
    draw stays inside generated code.  The low 53 bits become the fraction.
    """
    cols = [F.col(c) for c in (columns or df.columns)]
    h = F.xxhash64(F.lit(salt), F.lit(int(seed)), *cols)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
