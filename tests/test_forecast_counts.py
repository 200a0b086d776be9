"""Forecasts from counts against the same steps fitted on the flights themselves. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

from contrail.ml import forecast
from tests.builders import cleaned_rows


@pytest.fixture(scope="module")
def flights(spark):
    rows = [
        {"FlightDate": dt.date(2013, m, d), "Month": m, "DayOfWeek": d % 7 + 1, "Reporting_Airline": c, "Origin": "AB"[d % 2] * 3, "CRSDepTime": d * 70,
         "ArrDelay": 5.0 if (d + m + len(c)) % 3 else -5.0}
        for m in (3, 4, 5, 6) for d in range(1, 21) for c in ("AA", "B")]
    return forecast.forecast_inputs(cleaned_rows(spark, rows)).cache()


def test_counts_teach_what_the_flights_teach(flights):
    index, slots = [f"{c}_index" for c in forecast.CATEGORIES], [f"{c}_slots" for c in forecast.CATEGORIES]
    direct = Pipeline(stages=[
        forecast.derive_categories(), StringIndexer(inputCols=forecast.CATEGORIES, outputCols=index, handleInvalid="keep"),
        OneHotEncoder(inputCols=index, outputCols=slots, handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=slots, outputCol="features"), NaiveBayes(labelCol="label", smoothing=5.0)])
    past = flights.where("Month < 5")  # later months are unseen values
    expected, found = direct.fit(past), forecast.fit_forecast(past)
    assert [found.stages[i + 1].labels for i in range(len(index))] == [list(of) for of in expected.stages[1].labelsArray]
    probabilities = [[r.probability for r in forecast.late_probability(m, flights).orderBy(*flights.columns).collect()] for m in (expected, found)]
    assert probabilities[1] == pytest.approx(probabilities[0], abs=1e-12)


def test_no_month_is_learned_from_flight_by_flight(flights, spark, tmp_path, monkeypatch):
    learned = []
    fit = NaiveBayes._fit
    monkeypatch.setattr(NaiveBayes, "_fit", lambda self, rows: learned.append(rows.count()) or fit(self, rows))
    cleaned = flights.selectExpr("*", "CASE WHEN label = 1 THEN 5.0D ELSE -5.0D END AS ArrDelay").drop("label")
    assert forecast.retrain_delay_forecast(cleaned, str(tmp_path)).count() == 3
    assert learned == [2, 2, 2]
