"""The classifier's fit for many classes, on made-up rows."""

import numpy as np
import pytest

from relayscore.operators import models


def test_a_feature_that_never_varies_changes_nothing(spark):
    df = spark.createDataFrame([(i % 5, 7, i % 5 // 2 + 1) for i in range(50)], "x int, same int, y int")
    model = models.fit_classifier(df, ["x", "same"], "y")
    assert not models.lr_stage(model).coefficientMatrix.toArray()[:, 1].any()
    assert models.score(model, df).where("prediction != y").isEmpty()
