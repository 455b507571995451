"""Measured sizes used to decide broadcasts."""

from crashcast.operators import sizing
from crashcast.operators.sizing import measured_bytes, small_enough_to_broadcast


def test_measured_bytes_counts_text_by_length_and_numbers_by_width(spark):
    df = spark.createDataFrame([("abc", 1.0, 2), ("é", None, 3), (None, 2.0, None)], "s string, x double, i int")
    assert measured_bytes(df) == (3 + 2 + 0) + 3 * 8 + 3 * 4
    assert small_enough_to_broadcast(df, 3)
    assert not small_enough_to_broadcast(df, 10_000_000)


def test_larger_tables_are_dealt_out_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    df = spark.range(2000).selectExpr("cast(id % 900 as string) ID", "id % 7 x")
    distinct = sizing.spread_by_key(df, "ID").distinct()
    sizes = [len(p) for p in distinct.rdd.glom().collect()]
    assert len(sizes) == 20 and max(sizes) < 300
    assert sum(sizes) == df.distinct().count()
