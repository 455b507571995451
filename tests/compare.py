"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("accidents", "weather_groups", "accident_export_lines")


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    return v


def _sort_key(row):
    return tuple(repr(round(x, 6)) if isinstance(x, float) else repr(x) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b) or math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def compare(spark_df, sql: str, tables_dir: str, rel: float = 0.0, check_columns: bool = True):
    """Assert the Spark DataFrame equals the SQL result as a bag of rows (floats within ``rel``)."""
    con = duck(tables_dir)
    rel_ = con.sql(sql)
    expected_cols = rel_.columns
    expected = [tuple(_norm(v) for v in r) for r in rel_.fetchall()]
    actual = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    if check_columns:
        assert list(spark_df.columns) == list(expected_cols), (spark_df.columns, expected_cols)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a_sorted, e_sorted = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    bad = [(x, y) for x, y in zip(a_sorted, e_sorted) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ; first: {bad[0]}"
