"""Least squares from sums over the rows instead of the rows themselves.

Linear models depend on their rows only through the sums of all products of two columns. These are
gathered once for each fold; a few weighted rows with the same sums then stand for millions, and
the squared error of any linear model follows from them too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Number of rows, mean, and sums of products of deviations from the mean; the label is the last column."""

    n: float
    mean: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        apart = other.mean - self.mean
        return Moments(n, self.mean + apart * other.n / n, self.products + other.products + np.outer(apart, apart) * self.n * other.n / n)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Weighted rows (features, label, weight) with these moments: pairs on both sides of the mean."""
        spread = np.sqrt(np.diag(self.products) / self.n)
        spread[spread <= 1e-12 * np.abs(self.mean)] = 0  # constant columns stay constant
        scale = np.where(spread > 0, spread, 1)
        sizes, directions = np.linalg.eigh(self.products / self.n / np.outer(scale, scale))
        steps = (directions * np.sqrt(np.maximum(sizes, 0) * len(sizes))).T * spread
        weight = self.n / (2 * len(steps))
        found = [(Vectors.dense(x[:-1]), float(x[-1]), weight) for x in np.concatenate([self.mean + steps, self.mean - steps])]
        return spark.createDataFrame(found, ["features", "label", "weight"]).coalesce(1)

    def rmse(self, coefficients: np.ndarray, intercept: float) -> float:
        """Root mean squared error of a linear model on the rows."""
        by = np.append(-coefficients, 1.0)
        return float(np.sqrt(max(by @ self.products @ by / self.n, 0) + (by @ self.mean - intercept) ** 2))


def moments_by_fold(rows: DataFrame, fold: str) -> dict[int, Moments]:
    """Moments of (features, label) for each fold, in one pass; a few numbers for each task reach the driver."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, Moments] = {}
        for batch in filter(len, batches):
            folds = batch.column(0).to_numpy()
            x = np.column_stack([batch.column(1).flatten().to_numpy().reshape(len(batch), -1), batch.column(2).to_numpy()])
            for k in np.unique(folds).tolist():
                part = x[folds == k]
                mean = part.mean(axis=0)
                own = Moments(len(part), mean, (part - mean).T @ (part - mean))
                sums[k] = sums[k] + own if k in sums else own
        for k, m in sums.items():
            yield pa.record_batch([pa.array([k], pa.int32()), pa.array([float(m.n)]), pa.array([m.mean.tolist()]), pa.array([m.products.ravel().tolist()])],
                                  names=["fold", "n", "mean", "products"])

    parts = rows.select(F.col(fold).cast("int"), vector_to_array("features"), F.col("label").cast("double")).mapInArrow(
        gather, "fold int, n double, mean array<double>, products array<double>")
    found: dict[int, Moments] = {}
    for r in parts.toLocalIterator():
        part = Moments(r.n, np.array(r.mean), np.array(r.products).reshape(len(r.mean), -1))
        found[r.fold] = found[r.fold] + part if r.fold in found else part
    return found
