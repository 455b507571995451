"""Schema checks run before a job reads a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """Raised when a table lacks expected columns, has extra ones or a wrong type."""


def schema_report(spark: SparkSession, df: DataFrame, expected: T.StructType) -> DataFrame:
    """One row per expected column and per extra column: names compared exactly, case included.

    Columns: column_name, expected_type (null for an extra column), actual_type
    (null when absent) and ok.  Only the schema is inspected; no data is read.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for f in expected.fields:
        got = actual.get(f.name)
        want = f.dataType.simpleString()
        rows.append((f.name, want, got, got is not None and got == want))
    expected_names = {f.name for f in expected.fields}
    for name, got in actual.items():
        if name not in expected_names:
            rows.append((name, None, got, False))
    schema = "column_name string, expected_type string, actual_type string, ok boolean"
    return spark.createDataFrame(rows, schema)


def require_schema(spark: SparkSession, df: DataFrame, expected: T.StructType) -> DataFrame:
    """The report of :func:`schema_report`; raises :class:`SchemaMismatch` naming bad columns."""
    report = schema_report(spark, df, expected)
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    bad = [f.name for f in expected.fields if actual.get(f.name) != f.dataType.simpleString()]
    bad += [n for n in actual if n not in {f.name for f in expected.fields}]
    if bad:
        raise SchemaMismatch(f"columns not as expected: {', '.join(bad)}")
    return report
