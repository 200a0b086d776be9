"""Pairwise Pearson correlation in long form.

Pairwise-complete moments are computed per partition with numpy
(``mapInPandas``, Arrow batches) and merged by a Spark aggregation over one
row per column pair and batch, so the work is one scan of the data plus a
tiny shuffle whatever the row count.  Columns are first shifted by
a value taken from the first row so the moment sums do not lose precision,
and a constant column gives an exactly zero variance, hence NULL.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Regressor inputs, raw clock columns and the target, as the study lists them.
CORRELATION_COLUMNS = [
    "DepDelayMinutes", "DepartureDelayGroups", "TaxiOut", "TaxiIn", "Cancelled", "CRSElapsedTime",
    "Distance", "DistanceGroup", "CRSDepTime", "DepTime", "CRSArrTime", "WheelsOff", "WheelsOn", "ArrDelay",
]

_MOMENTS = "i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double"


def _partial_moments(k: int):
    def moments(batches):
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            present = ~np.isnan(x)
            m = present.astype("float64")
            v = np.where(present, x, 0.0)
            n += m.T @ m
            sx += v.T @ m          # sum of column i over rows where j is present too
            sxx += (v * v).T @ m
            sxy += v.T @ v
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
            "n": n.ravel(), "sx": sx.ravel(), "sy": sx.T.ravel(),
            "sxx": sxx.ravel(), "syy": sxx.T.ravel(), "sxy": sxy.ravel(),
        })

    return moments


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ordered pair (x, y): Pearson correlation over rows where
    both are present (NaN counts as missing).  NULL when either side is
    constant there or fewer than two rows exist; the diagonal is 1 unless
    NULL, and the matrix is symmetric."""
    cols = columns or CORRELATION_COLUMNS
    k = len(cols)
    values = df.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)])
    values = values.select(*[F.when(~F.isnan(f"v{i}"), F.col(f"v{i}")).alias(f"v{i}") for i in range(k)])
    # Any constant shift leaves the correlation unchanged; a value taken from
    # the data keeps the moment sums small without a pass over all rows.
    centre_row = values.first()
    centres = [float(v) if centre_row is not None and v is not None else 0.0 for v in (centre_row or [None] * k)]
    shifted = values.select(*[(F.col(f"v{i}") - F.lit(centres[i])).alias(f"v{i}") for i in range(k)])
    partial = shifted.mapInPandas(_partial_moments(k), _MOMENTS)
    m = partial.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    n = F.col("n")
    var_x = F.col("sxx") - F.col("sx") * F.col("sx") / n
    var_y = F.col("syy") - F.col("sy") * F.col("sy") / n
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    defined = (n >= 2) & (var_x > 0) & (var_y > 0)
    corr = F.when(defined & (F.col("i") == F.col("j")), F.lit(1.0)).when(
        defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_x * var_y)))
    )
    names = F.array(*[F.lit(c) for c in cols])
    return m.select(
        F.element_at(names, F.col("i") + 1).alias("x"),
        F.element_at(names, F.col("j") + 1).alias("y"),
        corr.alias("corr"),
    )
