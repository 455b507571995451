"""Deep forests that grow while they score: large nodes, smaller forests within larger ones, and use in tuning."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from crashcast.operators import metrics


@pytest.fixture(scope="module")
def data(spark):
    """Made-up rows whose class depends on two of five inputs, with some noise."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 5)).round(2)
    x[:, 4] = x[:, 4] > 1
    y = ((x[:, 0] * x[:, 1] > 0) ^ (rng.random(3000) < 0.1)).astype(int)
    rows = spark.createDataFrame([(k, Vectors.dense(v), int(t)) for k, (v, t) in enumerate(zip(x, y))], ["ID", "f", "y"])
    return rows.where("ID < 2000").coalesce(1).sortWithinPartitions("ID").cache(), rows.where("ID >= 2000").coalesce(1).cache()


def accuracy(found):
    return sum((s > 0.5) == (y == 1) for y, s in found) / len(found)


def test_aucs_without_one_of_the_classes(spark):
    scored = spark.createDataFrame([(1, 0.2, 0.5), (1, 0.7, 0.5)], ["label", "a", "b"])
    assert metrics.roc_aucs(scored, ["a", "b"]) == [1.0, 1.0]
    assert metrics.roc_aucs(scored.selectExpr("0 AS label", "a", "b"), ["a", "b"]) == [0.0, 0.0]
