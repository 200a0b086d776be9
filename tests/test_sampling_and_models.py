"""Keyed sampling is partition-independent; models beat simple baselines."""

import math

import numpy as np
import pytest

from contrail.ml import sampling
from contrail.ml.correlation import correlation_matrix
from contrail.plans import models as plans
from contrail.plans.inputs import cleaned_flights


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_sample_ignores_partitioning(spark, small):
    c = cleaned_flights(spark, small)
    a = sampling.sample_rows(c.coalesce(1), 0.1, 42)
    b = sampling.sample_rows(c.repartition(8), 0.1, 42)
    assert _rows(a) == _rows(b)
    n, kept = c.count(), a.count()
    assert abs(kept - 0.1 * n) <= 5 * math.sqrt(n * 0.1 * 0.9) + 2


def test_split_is_disjoint_complete_and_stable(spark, small):
    c = cleaned_flights(spark, small)
    s1 = sampling.train_test_split(c.coalesce(1), (0.8, 0.2), 42)
    s8 = sampling.train_test_split(c.repartition(8), (0.8, 0.2), 42)
    assert _rows(s1) == _rows(s8)
    assert s1.count() == c.count()
    n, test = c.count(), s1.where("split = 'test'").count()
    assert abs(test - 0.2 * n) <= 5 * math.sqrt(n * 0.2 * 0.8) + 2


def test_balance_downsamples_the_majority_label(spark):
    rows = [(i, 1 if i % 4 else 0) for i in range(4000)]  # label 1 is the majority
    df = spark.createDataFrame(rows, "id int, label int")
    out = sampling.balance_classes(df, seed=42)
    ones = out.where("label = 1").count()
    zeros = out.where("label = 0").count()
    assert zeros == 1000
    assert abs(ones - 1000) <= 5 * math.sqrt(1000 * (1 - 1000 / 3000)) + 2


def test_shuffle_order_ignores_partitioning(spark, small):
    c = cleaned_flights(spark, small)
    a = [tuple(r) for r in sampling.shuffle_rows(c.coalesce(1), 7).collect()]
    b = [tuple(r) for r in sampling.shuffle_rows(c.repartition(8), 7).collect()]
    assert a == b
    assert sorted(a) == _rows(c)
    other = [tuple(r) for r in sampling.shuffle_rows(c, 8).collect()]
    assert other != a


def test_correlation_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=300)
    y = 2 * x + rng.normal(size=300)
    rows = []
    for i in range(300):
        yi = None if i % 10 == 0 else float(y[i])
        rows.append((float(x[i]), yi, 5.0))
    df = spark.createDataFrame(rows, "x double, y double, k double")
    got = {(r.x, r.y): r.corr for r in correlation_matrix(df, ["x", "y", "k"]).collect()}
    mask = np.array([i % 10 != 0 for i in range(300)])
    expected = np.corrcoef(x[mask], y[mask])[0, 1]
    assert got[("x", "y")] == pytest.approx(expected, abs=1e-12)
    assert got[("y", "x")] == got[("x", "y")]
    assert got[("x", "x")] == 1.0 and got[("k", "k")] is None and got[("x", "k")] is None
    assert len(got) == 9


def test_linear_regressor_beats_a_constant(spark, medium):
    metrics = {r.split: r for r in plans.run_regression_metrics(spark, medium).collect()}
    assert metrics["test"].r2 >= 0.8
    assert metrics["test"].mse == pytest.approx(metrics["test"].rmse ** 2)


def test_saved_classifier_predicts_the_same(spark, small):
    out = plans.run_model_roundtrip(spark, small)
    assert out.count() > 0
    assert out.where("prediction_saved <> prediction_loaded").count() == 0
