"""Measured sizes, so that a broadcast is chosen only for data proven to be small, and tasks stay small in large tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_BROADCAST_BYTES = 64 << 20
MAX_BROADCAST_ROWS = 200_000
ROWS_PER_TASK = 250_000

_FIXED = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4, T.FloatType: 4,
          T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8}


def _row_bytes(df: DataFrame):
    parts = [F.lit(0)]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        else:
            parts.append(F.lit(_FIXED.get(type(f.dataType), 16)))
    return sum(parts[1:], parts[0])


def measured_bytes(df: DataFrame) -> int:
    """Bytes of the rows' values: text and binary by length, fixed-width types by width (one scan)."""
    return int(df.agg(F.sum(_row_bytes(df)).alias("b")).first()["b"] or 0)


def small_enough_to_broadcast(df: DataFrame, rows: int | None = None) -> bool:
    """True when ``df`` has at most ``MAX_BROADCAST_ROWS`` rows and measures at most ``MAX_BROADCAST_BYTES``.

    Without a known row count, rows and bytes are measured in the same scan.
    """
    if rows is not None:
        return rows <= MAX_BROADCAST_ROWS and measured_bytes(df) <= MAX_BROADCAST_BYTES
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
    return r["n"] <= MAX_BROADCAST_ROWS and int(r["b"] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df``, marked for a broadcast when its measured size is small, whatever the session's own limit is."""
    return F.broadcast(df) if small_enough_to_broadcast(df, rows) else df


def spread_by_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt out by ``key`` to as many tasks as its row count needs.

    Joins and groupings by ``key`` keep this layout, so the memory of one task doesn't grow with the table.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(usual, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(tasks, key)
