"""Feature stages: index order, one-hot width, assembly of missing values, scaling without centring."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors

from crashcast.operators import features as feat


def test_index_by_frequency_then_name_and_unseen_last(spark):
    df = spark.createDataFrame([(c,) for c in ["c", "c", "b", "b", "a", "z"]], "g string")
    model = feat.category_indexer("g", "idx").fit(df)
    assert model.labels == ["b", "c", "a", "z"]
    probe = spark.createDataFrame([("z",), ("q",), (None,)], "g string")
    enc = feat.category_encoder("idx", "oh").fit(model.transform(df))
    out = enc.transform(model.transform(probe)).select("g", "idx", feat.as_array("oh")).collect()
    got = {r.g: (r.idx, r.oh) for r in out}
    assert got["z"] == (3.0, [0.0, 0.0, 0.0, 1.0])
    assert got["q"] == (4.0, [0.0, 0.0, 0.0, 0.0])
    assert got[None] == (4.0, [0.0, 0.0, 0.0, 0.0])


def test_assembling_a_missing_value_raises(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "x double")
    with pytest.raises(Exception):
        VectorAssembler(inputCols=["x"], outputCol="v", handleInvalid="error").transform(df).collect()


def test_scaling_divides_by_sample_deviation_and_zeroes_constants(spark):
    df = spark.createDataFrame([(Vectors.dense([1.0, 5.0]),), (Vectors.dense([2.0, 5.0]),), (Vectors.dense([3.0, 5.0]),)],
                               ["features"])
    model = feat.scaler().fit(df)
    assert list(model.std.toArray()) == [1.0, 0.0]
    out = sorted(tuple(r.s) for r in model.transform(df).select(feat.as_array("scaled_features", "s")).collect())
    assert out == [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0)]


def test_pipeline_slot_order(spark):
    row = dict(Humidity=1.0, Distance=2.0, Pressure=3.0, Temperature=4.0, Visibility=5.0, Wind_Speed=6.0,
               Precipitation=7.0, Duration_Minutes=8.0)
    rows = [dict(row, Weather_Grouped="Rain"), dict(row, Weather_Grouped="Rain"), dict(row, Weather_Grouped="Fog")]
    df = spark.createDataFrame(rows)
    model = Pipeline(stages=feat.feature_stages()[:3]).fit(df)
    arr = [r.features for r in model.transform(df).select(feat.as_array("features")).collect()]
    assert arr[0] == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 1.0, 0.0, 8.0]
    assert arr[2] == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 0.0, 1.0, 8.0]


def test_category_index_table_counts(spark):
    df = spark.createDataFrame([(g,) for g in "aabbbc"], "Weather_Grouped string")
    got = {r.Weather_Grouped: (r.rows, r.weather_index) for r in feat.category_index_table(df).collect()}
    assert got == {"b": (3, 0.0), "a": (2, 1.0), "c": (1, 2.0)}
