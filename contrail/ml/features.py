"""Labels, cyclic clock features, category encoders and feature vectors."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.clock import CYCLIC_COLUMNS, cyclic_pair
from contrail.functions.labels import late_label

IDENTITY_COLUMNS = ["FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin"]

# Classifier inputs: five categorical columns, then nine numeric ones.
CATEGORICAL_COLUMNS = ["Reporting_Airline", "Origin", "Dest", "ORIGIN_STATE", "DEST_STATE"]
NUMERIC_COLUMNS = [
    "Quarter", "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "CRSArrTime",
    "CRSElapsedTime", "AirTime", "Distance",
]

# Regressor inputs: eight measures, then the ten clock-mode cyclic columns.
REGRESSOR_BASE_COLUMNS = [
    "DepDelayMinutes", "DepartureDelayGroups", "TaxiOut", "TaxiIn", "Cancelled",
    "CRSElapsedTime", "Distance", "DistanceGroup",
]
CYCLIC_OUTPUT_COLUMNS = [f"{c}_{part}" for c in CYCLIC_COLUMNS for part in ("sin", "cos")]
REGRESSOR_COLUMNS = REGRESSOR_BASE_COLUMNS + CYCLIC_OUTPUT_COLUMNS


def with_delay_label(df: DataFrame) -> DataFrame:
    """Add ``label`` = 1 when ArrDelay > 0, else 0."""
    return df.withColumn("label", late_label())


def add_cyclic_time_features(df: DataFrame, mode: str = "clock", columns: list[str] | None = None) -> DataFrame:
    """Add ``<c>_sin`` and ``<c>_cos`` for each HHMM clock column."""
    new = {}
    for c in columns or CYCLIC_COLUMNS:
        s, co = cyclic_pair(F.col(c), mode)
        new[f"{c}_sin"] = s
        new[f"{c}_cos"] = co
    return df.withColumns(new)


def category_indexer(columns: list[str] | None = None) -> StringIndexer:
    """Frequency-ranked indices, ties by value; NULL or unseen rows are dropped."""
    cols = columns or CATEGORICAL_COLUMNS
    return StringIndexer(
        inputCols=cols,
        outputCols=[f"{c}Index" for c in cols],
        handleInvalid="skip",
        stringOrderType="frequencyDesc",
    )


def category_encoder(columns: list[str] | None = None) -> OneHotEncoder:
    """One-hot vectors of k - 1 slots; the last category is all zeros."""
    cols = columns or CATEGORICAL_COLUMNS
    return OneHotEncoder(
        inputCols=[f"{c}Index" for c in cols],
        outputCols=[f"{c}OHE" for c in cols],
        dropLast=True,
        handleInvalid="error",
    )


def classifier_assembler(
    categorical: list[str] | None = None, numeric: list[str] | None = None
) -> VectorAssembler:
    cats = categorical or CATEGORICAL_COLUMNS
    nums = numeric or NUMERIC_COLUMNS
    return VectorAssembler(inputCols=[f"{c}OHE" for c in cats] + nums, outputCol="features", handleInvalid="error")


def regressor_assembler(columns: list[str] | None = None) -> VectorAssembler:
    return VectorAssembler(inputCols=columns or REGRESSOR_COLUMNS, outputCol="features", handleInvalid="error")


def classifier_feature_pipeline(
    categorical: list[str] | None = None, numeric: list[str] | None = None
) -> Pipeline:
    """Index -> one-hot -> assemble, fitted on training rows only."""
    return Pipeline(stages=[
        category_indexer(categorical), category_encoder(categorical), classifier_assembler(categorical, numeric)
    ])


def classifier_rows(df: DataFrame) -> DataFrame:
    """Cleaned rows with the late label; the assembler reads numeric inputs
    of any numeric type as doubles."""
    return df if "label" in df.columns else with_delay_label(df)


def regressor_rows(df: DataFrame) -> DataFrame:
    """Cleaned rows with the cyclic columns and ``label`` = ArrDelay."""
    out = add_cyclic_time_features(df)
    out = out.withColumns({c: F.col(c).cast("double") for c in REGRESSOR_BASE_COLUMNS})
    return out.withColumn("label", F.col("ArrDelay").cast("double"))


def assemble_classifier_features(df: DataFrame, fitted: PipelineModel | None = None) -> tuple[DataFrame, PipelineModel]:
    """Feature vectors for the classifier; fits the encoders when not given."""
    rows = classifier_rows(df)
    model = fitted or classifier_feature_pipeline().fit(rows)
    return model.transform(rows), model


def assemble_regressor_features(df: DataFrame) -> DataFrame:
    return regressor_assembler().transform(regressor_rows(df))
