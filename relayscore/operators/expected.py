"""Expect a record's Quantity from its year, month and make, as a count.

Poisson regression with a logarithmic link: the expected count is a product of a
base, a yearly growth, and a factor each for the month and the make. Rows are summed
per year, month and make first, which leaves the fit as it is. The model is a small
table of weights, one per factor, and the number of rows that it was fitted on; MLlib
fits up to about 4,000 makes at a time.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayscore.functions.payloads import plain_name
from relayscore.operators.totals import per_make

YEARS, MIDDLE = (2009, 2025), 2017
WEIGHTS_SCHEMA = "feature string, value string, weight double"


def training_rows(registrations: DataFrame) -> DataFrame:
    """Rows with a possible year and month, a make, and a quantity that isn't negative."""
    return registrations.where(
        F.col("Year").between(*YEARS) & F.col("Month").between(1, 12) & F.col("Make").isNotNull() & (F.col("Quantity") >= 0)
    )


def fit_weights(registrations: DataFrame) -> DataFrame:
    """The weights (feature, value, weight) that make the ``training_rows`` most likely.

    A month or make whose quantities are all 0 has a weight of minus infinity. Without
    any positive quantity there are only such weights. The feature ``rows`` holds the
    number of training rows.
    """
    cells = per_make(training_rows(registrations), "Year", "Month").select(
        (F.col("Year") - MIDDLE).cast("double").alias("Year"), F.col("Month").cast("string").alias("Month"), "make",
        F.col("n_records").cast("double").alias("n"), (F.col("quantity") / F.col("n_records")).alias("mean"),
    ).persist()
    n = cells.agg(F.sum("n")).first()[0]
    rows, names = [("rows", None, n)] if n else [], {}
    for feature in ("Month", "make"):
        totals = {r[feature]: r["total"] for r in cells.groupBy(feature).agg(F.sum("mean").alias("total")).collect()}
        rows += [(feature, value, -math.inf) for value, total in totals.items() if not total]
        names[feature] = [value for value, total in totals.items() if total]
    if names["make"]:
        positive = cells.where(F.col("Month").isin(names["Month"]) & F.col("make").isin(names["make"]))
        # With a single category there is nothing to tell apart, so it has no column.
        several = [f for f in names if len(names[f]) > 1]
        stages = [
            *([StringIndexer(inputCols=several, outputCols=[f"{f}_index" for f in several])] if several else []),
            *([OneHotEncoder(inputCols=[f"{f}_index" for f in several], outputCols=[f"{f}_columns" for f in several])] if several else []),
            VectorAssembler(inputCols=["Year", *(f"{f}_columns" for f in several)], outputCol="features"),
            GeneralizedLinearRegression(family="poisson", link="log", labelCol="mean", weightCol="n", maxIter=100, tol=1e-11),
        ]
        fitted = Pipeline(stages=stages).fit(positive)
        model, weights = fitted.stages[-1], list(fitted.stages[-1].coefficients)
        rows += [("base", None, float(model.intercept)), ("Year", None, float(weights.pop(0)))]
        labels = dict(zip(several, fitted.stages[0].labelsArray)) if several else {}
        for feature in names:
            # The last category is the one that the others are compared with.
            values = labels.get(feature, names[feature])
            rows += [(feature, value, float(weights.pop(0)) if i < len(values) - 1 else 0.0) for i, value in enumerate(values)]
    cells.unpersist()
    return registrations.sparkSession.createDataFrame(rows, WEIGHTS_SCHEMA)


def with_expected(records: DataFrame, weights: DataFrame) -> DataFrame:
    """``records``, a table or a stream, with ``expected``: the mean count for their year, month and make.

    It is null if one of these is null or no training row has this month or make.
    """
    by_feature = {(r["feature"], r["value"]): r["weight"] for r in weights.where("feature != 'make'").collect()}
    month = F.lit(None).cast("double")
    for (feature, value), weight in by_feature.items():
        if feature == "Month":
            month = F.when(F.col("Month") == int(value), F.lit(weight)).otherwise(month)
    makes = weights.where("feature = 'make'").select(F.col("value").alias("_make"), F.col("weight").alias("_weight"))
    growth = (F.col("Year") - MIDDLE) * by_feature.get(("Year", None), 0.0)
    expected = F.exp(by_feature.get(("base", None), 0.0) + growth + month + F.col("_weight"))
    named = records.withColumn("_make", plain_name("Make")).join(makes, "_make", "left")
    return named.withColumn("expected", expected).drop("_make", "_weight")


def compare_models(models: dict[str, DataFrame], test: DataFrame) -> DataFrame:
    """Per named model: its training rows, the test rows and the mean distance of ``expected`` from Quantity.

    Test rows are those that the first model can predict. The model with the smaller
    distance is ``kept``, the first one if they are equal or there are no test rows.
    """
    scored = test
    for i, weights in enumerate(models.values()):
        scored = with_expected(scored, weights).withColumnRenamed("expected", f"_{i}")
    errors = [F.avg(F.abs(F.col(f"_{i}") - F.col("Quantity"))) for i in range(len(models))]
    n_test, *means = scored.where("_0 is not null").agg(F.count("*"), *errors).first()
    best = min(range(len(means)), key=lambda i: (means[i] is None, means[i] or 0.0, i))
    rows = []
    for i, (name, weights) in enumerate(models.items()):
        rows.append((name, int(weights.where("feature = 'rows'").agg(F.sum("weight")).first()[0] or 0), n_test, means[i], i == best))
    return test.sparkSession.createDataFrame(rows, "model string, n_train long, n_test long, mean_error double, kept boolean")
