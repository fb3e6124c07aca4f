"""The classifier: feature assembly and logistic regression as one MLlib model.

The label is a record column cast to an integer, so the model is multinomial
with one class per value from 0 to the largest label (binomial for labels 0 and
1). When the label's source is also a feature, the fit leaks the target: its
accuracy says nothing about model quality.

Fitting is distributed: each L-BFGS step sends the coefficients to the tasks and
adds up their gradients. ``softmax`` fits the usual case, many classes without
regularisation, and MLlib all others; either way the model is MLlib's. Scoring is a
projection, so it runs unchanged on a stream with the model fixed for the life
of the query.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

import numpy as np
from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relayscore.operators.layout import dealt
from relayscore.operators.records import label_derive
from relayscore.operators.softmax import fit_softmax

# Feature lists: the stream scorer uses all four numeric fields, the table model three.
STREAM_FEATURES = ("Year", "Month", "Quantity", "Pct")
TABLE_FEATURES = ("Year", "Month", "Quantity")

# The margin of a class that no training row has; the largest margin of a row is at least 0.
UNSEEN_MARGIN = -1000.0

# MLlib's logistic-regression defaults, stated so a saved model records them all.
CLASSIFIER_PARAMS = {
    "maxIter": 100,
    "tol": 1e-6,
    "regParam": 0.0,
    "elasticNetParam": 0.0,
    "fitIntercept": True,
    "standardization": True,
    "family": "auto",
    "threshold": 0.5,
    "aggregationDepth": 2,
}


def assemble_features(df: DataFrame, inputs: Sequence[str], output: str = "features", invalid: str = "error") -> DataFrame:
    """Append a vector of the inputs as doubles.

    ``invalid``: "error" fails on a null or NaN input, "skip" drops the row,
    "keep" passes NaN on.
    """
    return VectorAssembler(inputCols=list(inputs), outputCol=output, handleInvalid=invalid).transform(df)


def features_array(df: DataFrame, inputs: Sequence[str], output: str = "features", invalid: str = "skip") -> DataFrame:
    """``assemble_features`` with the vector returned as ``array<double>``."""
    assembled = assemble_features(df, inputs, "_vector", invalid)
    return assembled.withColumn(output, vector_to_array("_vector")).drop("_vector")


def classifier(inputs: Sequence[str], features: str = "features", label: str = "label", invalid: str = "skip", **params) -> Pipeline:
    """Assembly and logistic regression as one unfitted model of the raw columns."""
    assembler = VectorAssembler(inputCols=list(inputs), outputCol=features, handleInvalid=invalid)
    settings = {**CLASSIFIER_PARAMS, **params}
    lr = LogisticRegression(featuresCol=features, labelCol=label, **settings)
    return Pipeline(stages=[assembler, lr])


def fit_classifier(
    df: DataFrame,
    inputs: Sequence[str] = TABLE_FEATURES,
    label_source: str = "Quantity",
    features: str = "features",
    invalid: str = "skip",
    partitions: int | None = None,
    **params,
) -> PipelineModel:
    """Fit the classifier of ``label_source`` on ``inputs``.

    Rows that are equal in the features and the label are one row whose weight is
    their number, and only labels that occur are fitted as classes: each pass costs
    distinct features x distinct labels. The model has a class for every label from 0 to
    the largest all the same. The training rows are dealt out to ``partitions`` tasks,
    by default one per core. ``params`` are those of MLlib's logistic regression; with
    others than ``maxIter`` and ``tol``, and for labels 0 and 1 alone, MLlib does the fit.

    With ``invalid="skip"`` rows with a null or NaN feature are left out of the
    fit; "error" fails on them instead. A negative, null or fractional label
    makes the fit fail.
    """
    if label_source in inputs:
        warnings.warn(f"{label_source} is both the label and a feature", stacklevel=2)
    labelled = label_derive(df, label_source).select(*inputs, "label")
    counted = labelled.groupBy(*labelled.columns).agg(F.count(F.lit(1)).cast("double").alias("_rows"))
    partitions = partitions or df.sparkSession.sparkContext.defaultParallelism
    counted = dealt(counted, partitions).persist()
    try:
        assembler, lr = classifier(inputs, features, "label", invalid, **{"weightCol": "_rows", **params}).getStages()
        rows = assembler.transform(counted)
        seen = [r["label"] for r in rows.select("label").distinct().collect()]
        if len(seen) < 2 or None in seen or min(seen) < 0 or max(seen) == 1 or invalid == "keep" or not params.keys() <= {"maxIter", "tol"}:
            if "maxBlockSizeInMB" not in params:
                lr.setMaxBlockSizeInMB(block_size_mb(len(seen), len(inputs)))
            return PipelineModel([assembler, lr.fit(rows)])
        labels, weights = fit_softmax(rows, features, "label", "_rows", partitions, lr.getMaxIter(), lr.getTol())
        return PipelineModel([assembler, with_unseen_classes(lr, labels, weights)])
    finally:
        counted.unpersist()


def with_unseen_classes(lr: LogisticRegression, labels: Sequence[int], weights: np.ndarray) -> LogisticRegressionModel:
    """The model of ``lr`` with a class for every label from 0 to the largest.

    ``weights`` has the coefficients and the intercept of each of ``labels``. Without
    regularisation, the likelihood is largest when a label that no row has gets
    probability 0. The margins of the labels that occur are centred, so their largest is
    never below 0, and a margin of -1000 leaves nothing for the others.
    """
    every = np.zeros((labels[-1] + 1, weights.shape[1]))
    every[:, -1] = UNSEEN_MARGIN
    every[labels] = weights - weights.mean(axis=0)
    matrix = DenseMatrix(len(every), weights.shape[1] - 1, every[:, :-1].ravel(order="F"))
    # MLlib builds a model from given coefficients only on the JVM's side.
    sc = SparkContext.getOrCreate()
    whole = LogisticRegressionModel(
        sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
            lr.uid, _py2java(sc, matrix), _py2java(sc, Vectors.dense(every[:, -1])), len(every), True
        )
    )
    for param, value in lr.extractParamMap().items():
        whole.set(whole.getParam(param.name), value)
    return whole


def block_size_mb(n_classes: int, n_features: int) -> float:
    """Rows per optimiser block sized so one block's margins stay near 256 KB.

    Each step multiplies a block of rows by the coefficient matrix, giving
    rows x classes margins that are then passed over several times. With
    thousands of classes MLlib's default 1 MB of input rows makes that product
    hundreds of megabytes per task; smaller blocks keep it in a core's own cache
    and change only the order of summation. Few classes keep the default.
    """
    rows = max(16, (256 << 10) // (8 * max(n_classes, 2)))
    return min(1.0, rows * (n_features + 2) * 8 / (1 << 20))


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Persist every stage; an existing path is an error unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    """The model saved at ``path``; fails when there is none."""
    return PipelineModel.load(path)


def fit_or_load(df: DataFrame, path: str, inputs: Sequence[str], label_source: str = "Quantity", invalid: str = "skip") -> PipelineModel:
    """Load the model at ``path``; when there is none, fit one and save it there first."""
    try:
        return load_model(path)
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error) and "does not exist" not in str(error):
            raise
    model = fit_classifier(df, inputs, label_source, invalid=invalid)
    save_model(model, path)
    return model


def lr_stage(model: PipelineModel) -> LogisticRegressionModel:
    return next(s for s in model.stages if isinstance(s, LogisticRegressionModel))


def features_column(model: PipelineModel) -> str:
    return next(s for s in model.stages if isinstance(s, VectorAssembler)).getOutputCol()


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append features, margins, class probabilities and the predicted class."""
    return model.transform(df)


def predicted_probability(probability: str = "probability", prediction: str = "prediction") -> Column:
    """The probability of the predicted class."""
    return F.element_at(vector_to_array(probability), F.col(prediction).cast("int") + 1)


def scored_arrays(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Scores with features, margins and probabilities as plain arrays of doubles.

    The rows are dealt out to one task per core before they are scored: until then they
    are small, and with thousands of classes each one's arrays take long to fill and write.
    """
    scored = score(model, dealt(df, df.sparkSession.sparkContext.defaultParallelism))
    return scored.select(
        *[F.col(c) for c in keep],
        vector_to_array(features_column(model)).alias("features"),
        vector_to_array("rawPrediction").alias("raw_prediction"),
        vector_to_array("probability").alias("probability"),
        F.col("prediction"),
    )


def coefficient_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per class index: intercept and per-feature coefficients, original scale.

    A binomial model has one row, class 1. The table is the model's own size
    (classes x features), not the data's.
    """
    lr = lr_stage(model)
    schema = T.StructType(
        [
            T.StructField("class_index", T.IntegerType(), False),
            T.StructField("intercept", T.DoubleType(), True),
            T.StructField("coefficients", T.ArrayType(T.DoubleType()), True),
        ]
    )
    if lr.numClasses == 2 and lr.getFamily() != "multinomial" and lr.coefficientMatrix.numRows == 1:
        rows = [(1, float(lr.intercept), [float(x) for x in lr.coefficients.toArray()])]
    else:
        matrix = lr.coefficientMatrix.toArray()
        intercepts = lr.interceptVector.toArray()
        rows = [(k, float(intercepts[k]), [float(x) for x in matrix[k]]) for k in range(matrix.shape[0])]
    return spark.createDataFrame(rows, schema)
