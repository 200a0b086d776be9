"""Forecasting late arrivals from what is known before departure."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.labels import late_label
from contrail.schema import FLIGHT_KEY
from contrail.session import materialize

#: The schedule of a flight. Nothing that is measured on the day is an input.
SCHEDULE = ["Month", "DayOfWeek", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "Distance", "Reporting_Airline", "Origin", "Dest"]
CATEGORIES = ["Reporting_Airline", "Origin", "Dest", "month_name", "weekday", "leaves", "lands", "reach"]
HORIZON_DAYS = 90


def derive_categories() -> SQLTransformer:
    """Adds the inputs that are made from the schedule."""
    return SQLTransformer(statement=(
        "SELECT *, string(Month) AS month_name, string(DayOfWeek) AS weekday, string(floor(CRSDepTime / 100)) AS leaves, "
        "string(floor(CRSArrTime / 100)) AS lands, string(floor(sqrt(Distance) / 5)) AS reach FROM __THIS__"))


#: Flights for each (label, position in CATEGORIES, value), which is all that a forecast learns from.
Counts = Counter[tuple[int, int, str | None]]


def count_categories(flights: DataFrame, by: Column) -> dict[object, Counts]:
    """The counts of each group of flights, in one pass over them."""
    values = F.array(*(F.struct(F.lit(i).alias("category"), F.col(c).alias("value")) for i, c in enumerate(CATEGORIES)))
    each = derive_categories().transform(flights).select(by.alias("group"), "label", F.inline(values))
    found: dict[object, Counts] = defaultdict(Counter)
    for group, label, category, value, n in each.groupBy("group", "label", "category", "value").count().collect():
        found[group][label, category, value] = n
    return found


def forecast_from_counts(flights: DataFrame, counts: Counts) -> PipelineModel:
    """The forecast that flights with these counts teach; of ``flights`` only the columns are read.

    The model holds every step from plain flight rows to probabilities. Carriers and airports
    that it hasn't seen get a slot of their own, so they can be scored too.
    """
    seen = [Counter() for _ in CATEGORIES]
    for (_, category, value), n in counts.items():
        if value is not None:
            seen[category][value] += n
    values = [sorted(of, key=lambda v: (-of[v], v)) for of in seen]
    index, slots = [f"{c}_index" for c in CATEGORIES], [f"{c}_slots" for c in CATEGORIES]
    steps = [derive_categories(), *(StringIndexerModel.from_labels(of, c, i, "keep") for of, c, i in zip(values, CATEGORIES, index))]
    encoder = OneHotEncoder(inputCols=index, outputCols=slots, handleInvalid="keep", dropLast=False)
    steps += [encoder.fit(PipelineModel(steps).transform(flights.limit(0))), VectorAssembler(inputCols=slots, outputCol="features")]

    # A category has a slot for each value, one for unseen values and one for indices out of range.
    widths = [len(of) + 2 for of in values]
    first = [sum(widths[:i]) for i in range(len(widths))]
    slot = {(i, v): first[i] + n for i, of in enumerate(values) for n, v in enumerate([*of, None])}
    sums = {label: np.zeros(sum(widths)) for label, _, _ in counts}
    for (label, category, value), n in counts.items():
        sums[label][slot[category, value]] = n
    # Bayes' rule needs sums only, so one mean flight for each label stands for all of them.
    weights = {label: of[:widths[0]].sum() for label, of in sums.items()}
    means = [(float(label), float(weights[label]), Vectors.dense(of / weights[label])) for label, of in sorted(sums.items())]
    bayes = NaiveBayes(labelCol="label", weightCol="weight", smoothing=5.0)
    return PipelineModel([*steps, bayes.fit(flights.sparkSession.createDataFrame(means, ["label", "weight", "features"]))])


def fit_forecast(past: DataFrame) -> PipelineModel:
    """Learn the probability of a late arrival from ``past`` flights (SCHEDULE and label), which are read once."""
    return forecast_from_counts(past, count_categories(past, F.lit(0))[0])


def late_probability(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """The flights with ``probability`` of a late arrival, from their schedule alone."""
    scored = model.transform(flights)
    return scored.select(*flights.columns, vector_to_array("probability")[1].alias("probability"))


def forecast_inputs(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(*dict.fromkeys([*FLIGHT_KEY, *SCHEDULE]), late_label().alias("label"))


def area_under_curve(scored: DataFrame) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0).evaluate(scored)


def forecast_late_arrivals(cleaned: DataFrame, target: str, cutoff: dt.date | None = None) -> DataFrame:
    """Learn from flights before ``cutoff`` and score all from then on.

    Without a cutoff, it is 90 days before the last flight. The model goes to ``target/model``, its
    accuracy on the scored flights to ``target/accuracy``. Returns one row per scored flight with
    label, probability and prediction. Raises ValueError if no flight is older than the cutoff.
    """
    flights = materialize(forecast_inputs(cleaned), "forecast-inputs")  # a fit makes many passes
    if cutoff is None:
        last = flights.agg(F.max("FlightDate")).first()[0]
        cutoff = last - dt.timedelta(days=HORIZON_DAYS) if last else None
    past = flights.where(F.col("FlightDate") < F.lit(cutoff))
    if past.isEmpty():
        raise ValueError(f"no flights before {cutoff} to learn from")
    model = fit_forecast(past)
    model.write().save(f"{target}/model")
    scored = late_probability(model, flights.where(F.col("FlightDate") >= F.lit(cutoff)))
    scored = scored.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))
    scored.agg(
        F.lit(cutoff).alias("cutoff"), F.count(F.lit(1)).alias("flights"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(F.pow(F.col("probability") - F.col("label"), 2)).alias("squared_error"),
    ).write.mode("errorifexists").parquet(f"{target}/accuracy")
    return scored.select(*FLIGHT_KEY, "label", "probability", "prediction")


def retrain_delay_forecast(cleaned: DataFrame, target: str) -> DataFrame:
    """Month by month, learn a new forecast and put it to use if it beats the one in use.

    Both are scored on the month, which neither has seen, by the area under the ROC curve. Promoted
    models go to ``target/forecasts/<month>``, and ``target/in_use`` gets a row for each. Returns
    (month, flights, current_auc, new_auc, promoted) for every month but the first; scores are NULL
    in a month with one label only, which leaves a forecast in use as it is. Flights are counted once
    per month, and each forecast learns from the sums of the months before.
    """
    spark = cleaned.sparkSession
    flights = materialize(forecast_inputs(cleaned).withColumn("month", F.trunc("FlightDate", "MM")), "forecast-inputs")
    months = flights.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("label").alias("labels")).orderBy("month").collect()
    counts, past = count_categories(flights, F.col("month")), Counter()
    in_use, report = None, []
    for before, month in zip(months, months[1:]):
        past.update(counts[before.month])
        own = flights.where(F.col("month") == F.lit(month.month))
        new = forecast_from_counts(flights, past)
        comparable = month.labels == 2
        current_auc = area_under_curve(late_probability(in_use, own)) if in_use and comparable else None
        new_auc = area_under_curve(late_probability(new, own)) if comparable else None
        promoted = in_use is None or (comparable and new_auc > current_auc)
        if promoted:
            new.write().save(f"{target}/forecasts/{month.month}")
            spark.createDataFrame([(month.month,)], "learned_before date").write.mode("append").parquet(f"{target}/in_use")
            in_use = new
        report.append((month.month, month.n, current_auc, new_auc, promoted))
    return spark.createDataFrame(report, "month date, flights bigint, current_auc double, new_auc double, promoted boolean")
