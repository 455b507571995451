"""Schema checks name the offending columns."""

import pytest

from crashcast.schema import ACCIDENT_SCHEMA
from crashcast.sources.validation import SchemaMismatch, require_schema, schema_report
from tests.conftest import tables_dir


def test_given_table_passes(spark):
    df = spark.read.parquet(tables_dir("sf0.001") + "/accidents.parquet")
    assert all(r.ok for r in require_schema(spark, df, ACCIDENT_SCHEMA).collect())


def test_wrong_type_missing_and_extra_columns_fail(spark):
    df = spark.read.parquet(tables_dir("sf0.001") + "/accidents.parquet")
    bad = df.withColumn("Severity", df.Severity.cast("string")).drop("City").withColumnRenamed("State", "state")
    report = {r.column_name: r for r in schema_report(spark, bad, ACCIDENT_SCHEMA).collect()}
    assert report["Severity"].actual_type == "string" and not report["Severity"].ok
    assert report["City"].actual_type is None
    assert report["state"].expected_type is None
    with pytest.raises(SchemaMismatch, match="Severity"):
        require_schema(spark, bad, ACCIDENT_SCHEMA)
