"""Category encoding and class counts on rows small enough to work out by hand."""

from contrail.ml import features, sampling


def test_categories_become_ranked_slots_before_the_numbers(spark):
    rows = [("a", 1.0), ("b", 2.0), ("a", 3.0), ("c", 4.0), ("b", 5.0), ("a", 6.0)]
    train = spark.createDataFrame(rows, "k string, n double")
    encoders = features.classifier_feature_pipeline(["k"], ["n"]).fit(train)
    # "d" was never seen and NULL has no category: both rows go.
    scored = spark.createDataFrame([("a", 7.0), ("b", 8.0), ("c", 9.0), ("d", 0.0), (None, 0.0)], "k string, n double")
    found = {r.k: (r.kIndex, r.features.toArray().tolist()) for r in encoders.transform(scored).collect()}
    assert found == {"a": (0.0, [1.0, 0.0, 7.0]), "b": (1.0, [0.0, 1.0, 8.0]), "c": (2.0, [0.0, 0.0, 9.0])}


def test_class_balance_counts_each_label(spark):
    labels = spark.createDataFrame([(1,), (0,), (1,), (1,)], "label int")
    assert [tuple(r) for r in sampling.class_balance(labels).collect()] == [(3, 1, 3.0)]
    ones = sampling.class_balance(labels.where("label = 1")).first()
    assert (ones["ones"], ones["zeros"], ones["ratio"]) == (3, 0, None)
