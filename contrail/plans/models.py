"""Model queries and jobs over a data folder.

The classifier reads the cleaned table, splits it 80 / 20 (seed 42), fits
its encoders on the training rows, balances the training classes and fits a
forest; the regressors split 90 / 10 (seed 26) and model ArrDelay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.ml import features as feat
from contrail.ml import metrics, models, sampling, tuning
from contrail.ml.correlation import correlation_matrix
from contrail.plans.inputs import cleaned_flights
from contrail.plans.refresh import store_cleaned_for_serving
from contrail.session import materialize, work_dir
from contrail.sources import csv_files

CLASSIFIER_SPLIT = ((0.8, 0.2), 42)
REGRESSOR_SPLIT = ((0.9, 0.1), 26)
IDENTITY = feat.IDENTITY_COLUMNS


# ------------------------------------------------------------- sampling


def run_sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.sample_rows(cleaned_flights(spark, folder), 0.1, 42)


def run_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.train_test_split(cleaned_flights(spark, folder), *CLASSIFIER_SPLIT)


def _labelled_train(cleaned: DataFrame) -> DataFrame:
    split = sampling.train_test_split(cleaned, *CLASSIFIER_SPLIT)
    return feat.with_delay_label(split.where(F.col("split") == "train").drop("split"))


def run_balance_classes(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.balance_classes(_labelled_train(cleaned_flights(spark, folder)), seed=42)


def run_shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.shuffle_rows(cleaned_flights(spark, folder), seed=42)




def run_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.class_balance(feat.with_delay_label(cleaned_flights(spark, folder)))


def run_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return correlation_matrix(cleaned_flights(spark, folder))


def run_sampled_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return correlation_matrix(sampling.sample_rows(cleaned_flights(spark, folder), 0.09, 42))


# ------------------------------------------------------------- features


def run_index_categories(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = cleaned_flights(spark, folder)
    indexed = feat.category_indexer().fit(cleaned).transform(cleaned)
    return indexed.select(
        *IDENTITY, "Dest", "ORIGIN_STATE", "DEST_STATE", *[f"{c}Index" for c in feat.CATEGORICAL_COLUMNS]
    )


def run_one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = cleaned_flights(spark, folder)
    indexed = feat.category_indexer().fit(cleaned).transform(cleaned)
    encoded = feat.category_encoder().fit(indexed).transform(indexed)
    return encoded.select(*IDENTITY, *[f"{c}OHE" for c in feat.CATEGORICAL_COLUMNS])


def run_assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = feat.assemble_classifier_features(cleaned_flights(spark, folder))
    return rows.select(*IDENTITY, "features", "label")


@dataclass
class ClassifierData:
    """Encoders fitted on the training split, and the encoded row sets."""

    encoders: PipelineModel
    train: DataFrame
    balanced: DataFrame
    test: DataFrame


def classifier_data(cleaned: DataFrame, seed: int = 42) -> ClassifierData:
    split = materialize(feat.with_delay_label(sampling.train_test_split(cleaned, *CLASSIFIER_SPLIT)), "classifier-rows")
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    encoders = feat.classifier_feature_pipeline().fit(train)
    drawn_by = [c for c in train.columns if c != "split"]
    balanced = sampling.balance_classes(train, seed=seed, columns=drawn_by)
    return ClassifierData(encoders, encoders.transform(train), encoders.transform(balanced), encoders.transform(test))


def run_fit_feature_encoders(spark: SparkSession, folder: str) -> DataFrame:
    data = classifier_data(cleaned_flights(spark, folder))
    return data.train.unionByName(data.test).select(*IDENTITY, "split", "features", "label")


# ------------------------------------------------------------ classifier


def fit_delay_classifier(data: ClassifierData, **overrides):
    return models.delay_forest(**overrides).fit(data.balanced)


def run_delay_classifier(spark: SparkSession, folder: str) -> DataFrame:
    data = classifier_data(cleaned_flights(spark, folder))
    forest = fit_delay_classifier(data)
    return models.probability_label(forest.transform(data.test))


def run_tune_classifier(spark: SparkSession, folder: str) -> DataFrame:
    data = classifier_data(cleaned_flights(spark, folder))
    _, table = tuning.tune_classifier(spark, data.balanced)
    return table


def run_classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    data = classifier_data(cleaned_flights(spark, folder))
    forest = fit_delay_classifier(data)
    scored = forest.transform(data.balanced).unionByName(forest.transform(data.test))
    return metrics.classification_metrics(scored)


def run_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    data = classifier_data(cleaned_flights(spark, folder))
    whole = PipelineModel(stages=[*data.encoders.stages, fit_delay_classifier(data)])
    return spark.createDataFrame(models.feature_importance(whole), "column string, importance double")


def _fitted_whole_classifier(cleaned: DataFrame) -> tuple[PipelineModel, ClassifierData]:
    data = classifier_data(cleaned)
    return PipelineModel(stages=[*data.encoders.stages, fit_delay_classifier(data)]), data


_SCORING_OUTPUTS = ["prediction", "probability", "rawPrediction", "features"]


def run_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the classifier with its encoders, reload it, and score the test
    split's plain cleaned rows with both copies side by side."""
    cleaned = cleaned_flights(spark, folder)
    model, _ = _fitted_whole_classifier(cleaned)
    path = f"{work_dir(spark, 'classifier')}/model"
    models.save_model(model, path)
    loaded = models.load_classifier(path)
    test = sampling.train_test_split(cleaned, *CLASSIFIER_SPLIT).where(F.col("split") == "test").drop("split")
    generated = [f"{c}Index" for c in feat.CATEGORICAL_COLUMNS] + [f"{c}OHE" for c in feat.CATEGORICAL_COLUMNS]
    first = model.transform(test).withColumnRenamed("prediction", "prediction_saved")
    first = first.drop(*generated, "probability", "rawPrediction", "features")
    second = loaded.transform(first)
    return second.select(*IDENTITY, "prediction_saved", F.col("prediction").alias("prediction_loaded"))


def run_score_flights(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = cleaned_flights(spark, folder)
    model, _ = _fitted_whole_classifier(cleaned)
    path = f"{work_dir(spark, 'classifier')}/model"
    models.save_model(model, path)
    loaded = models.load_classifier(path)
    return loaded.transform(cleaned).select(*IDENTITY, "rawPrediction", "probability", "prediction")


# ------------------------------------------------------------ regressors


def regression_data(cleaned: DataFrame, fraction: float | None = None) -> tuple[DataFrame, DataFrame]:
    """(train, test) regressor rows, optionally from a seeded sample first."""
    rows = cleaned if fraction is None else sampling.sample_rows(cleaned, fraction, 42)
    split = materialize(sampling.train_test_split(rows, *REGRESSOR_SPLIT), "regressor-rows")
    split = feat.assemble_regressor_features(split)
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def _fit_and_score(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    train, test = regression_data(cleaned_flights(spark, folder))
    model = models.regressor(kind).fit(train)
    return model.transform(test).select(*IDENTITY, "label", "prediction")


def run_ridge_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_and_score(spark, folder, "ridge")


def run_lasso_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_and_score(spark, folder, "lasso")


def run_elastic_net_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_and_score(spark, folder, "elastic_net")


def run_forest_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_and_score(spark, folder, "forest")


def run_regression_metrics(spark: SparkSession, folder: str, kind: str = "ridge") -> DataFrame:
    train, test = regression_data(cleaned_flights(spark, folder))
    model = models.regressor(kind).fit(train)
    return metrics.regression_metrics(model.transform(train).unionByName(model.transform(test)))


# Penalties searched by the registered linear search, with the elastic-net
# mixes of the ridge, elastic-net and lasso presets.
LINEAR_SEARCH_LAMBDAS = [0.001, 0.01, 0.1]
LINEAR_SEARCH_MIXES = [0.0, 0.43, 1.0]


def run_tune_linear(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = regression_data(cleaned_flights(spark, folder))
    _, table = tuning.tune_linear(spark, train, LINEAR_SEARCH_LAMBDAS, LINEAR_SEARCH_MIXES)
    return table


def run_tune_forest_regression(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = regression_data(cleaned_flights(spark, folder))
    _, table = tuning.tune_forest_regression(spark, train)
    return table


# ------------------------------------------------------------ whole jobs


def classification_job(
    spark: SparkSession, cleaned_path: str, schema_path: str, output: str, fraction: float = 0.1,
    grid: dict | None = None, folds: int = 5,
) -> DataFrame:
    """The whole classification job over a stored cleaned table.

    Reads the table under its stored schema, labels it, samples ``fraction``
    (seed 42), splits 80 / 20 (seed 42), fits the encoders on the training
    rows, balances and shuffles them, tunes the forest by cross-validation,
    fits the final forest (60 trees, depth 6, 60 bins), saves the whole model
    with its encoders to ``output/model``, writes feature importances to
    ``output/feature_importance`` and returns train and test metrics.
    """
    schema = csv_files.load_schema(spark, schema_path)
    cleaned = csv_files.read_csv_typed(spark, cleaned_path, schema)
    sample = sampling.sample_rows(cleaned, fraction, 42)
    data = classifier_data(sample)
    train_rows = materialize(sampling.shuffle_rows(data.balanced, seed=42), "training-rows")
    tuning.tune_classifier(spark, train_rows, grid=grid, folds=folds)
    forest = models.delay_forest().fit(train_rows)
    whole = PipelineModel(stages=[*data.encoders.stages, forest])
    models.save_model(whole, f"{output}/model")
    importance = spark.createDataFrame(models.feature_importance(whole), "column string, importance double")
    importance.write.mode("overwrite").parquet(f"{output}/feature_importance")
    scored = forest.transform(data.train).unionByName(forest.transform(data.test))
    return metrics.classification_metrics(scored)


def run_train_delay_classifier(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "classification")
    table, schema = store_cleaned_for_serving(spark, cleaned_flights(spark, folder), base)
    return classification_job(spark, table, schema, f"{base}/output")


def regression_study(cleaned: DataFrame, output: str | None = None) -> DataFrame:
    """Fit and compare the delay regressors on two samples of the cleaned table.

    At 9 % all four models are fitted, at 99 % the three linear ones; each
    is scored on its own run's test rows.  One row per (model, fraction).
    With ``output``, the sampled correlation matrix and the comparison table
    are written there.
    """
    spark = cleaned.sparkSession
    runs = [(0.09, list(models.REGRESSORS)), (0.99, ["ridge", "lasso", "elastic_net"])]
    results = []
    for fraction, kinds in runs:
        train, test = regression_data(cleaned, fraction)
        for kind in kinds:
            model = models.regressor(kind).fit(train)
            m = metrics.regression_metrics(model.transform(test).withColumn("split", F.lit("test")))
            results.append(m.select(F.lit(kind).alias("model"), F.lit(fraction).alias("fraction"), "mse", "r2"))
    table = results[0]
    for r in results[1:]:
        table = table.unionByName(r)
    if output is not None:
        correlation_matrix(sampling.sample_rows(cleaned, 0.09, 42)).write.mode("overwrite").parquet(f"{output}/correlation")
        table.write.mode("overwrite").parquet(f"{output}/comparison")
        table = spark.read.parquet(f"{output}/comparison")
    return table


def run_delay_regression_study(spark: SparkSession, folder: str) -> DataFrame:
    return regression_study(cleaned_flights(spark, folder), f"{work_dir(spark, 'regression')}/output")
