"""End-to-end jobs: preparation writes an exact, complete, readable sample; strict parsing raises."""

import os
import tempfile

import pytest
from pyspark.sql import types as T

from crashcast.functions.timestamps import parse_timestamp
from crashcast.plans import preparation
from crashcast.sources import tables
from tests.conftest import tables_dir


def test_balanced_sample_too_large_raises(spark):
    accidents = tables.accidents(spark, tables_dir("sf0.001"))
    with pytest.raises(ValueError):
        preparation.balanced_sample(accidents, n=10_000)


def test_strict_parsing_raises_on_malformed_text(spark):
    df = spark.createDataFrame([("2021-02-30 08:00:00",)], "t string")
    assert df.select(parse_timestamp("t").alias("p")).first().p is None
    with pytest.raises(Exception):
        df.select(parse_timestamp("t", strict=True)).collect()
    ok = spark.createDataFrame([("2021-02-03 08:00:00.5",), (None,)], "t string")
    got = [r.p for r in ok.select(parse_timestamp("t", strict=True).alias("p")).collect()]
    assert got[1] is None and got[0].second == 0


def test_tokens_as_missing_only_touches_text(spark):
    df = spark.createDataFrame([("NA", 1.0), ("", 2.0), ("ok", float("nan")), ("N/A Precipitation", None)],
                               T.StructType([T.StructField("s", T.StringType()), T.StructField("x", T.DoubleType())]))
    got = preparation.tokens_as_missing(df).collect()
    assert [r.s for r in got] == [None, None, "ok", "N/A Precipitation"]
    assert got[2].x != got[2].x
