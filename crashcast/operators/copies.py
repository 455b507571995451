"""Numbering repeated rows so that each copy is a separate, keyed candidate.

Rows equal in their key are copies of one record.  Each copy gets
``copy_no`` in ``0 .. copies-1`` and the row key ``<key>#<copy_no>``, which
depends only on the data, never on partitioning or row order.  The copies are
counted by a hash aggregation (combined map-side, so a key holding a large
share of the rows costs one partial row per task) and expanded again; keys
with more than ``chunk_rows`` copies are expanded in chunks spread over tasks.

Wide rows that need no other shuffle can be numbered in place: a bitmap of hashed keys that occur
more than once, whose size is fixed, tells which rows have to meet at all.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 100_000
COPIES = "__copies"
#: Bits of the bitmap of repeated keys, held in 64-bit words.
BITMAP_BITS = 1 << 26


def row_key(key="ID", copy_no="copy_no"):
    """The row key ``<key>#<copy_no>``."""
    return F.concat(F.col(key).cast("string"), F.lit("#"), F.col(copy_no).cast("string"))


def _may_repeat(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``__may_repeat``, true for every row whose key occurs more than once and for few others."""
    def place(of):
        return F.pmod(F.xxhash64(of), F.lit(BITMAP_BITS))

    repeated = df.groupBy(F.col(key)).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(place(key).alias("at"))
    words = repeated.groupBy(F.shiftright("at", 6).alias("__word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("__bits"))
    marked = df.withColumn("__at", place(key)).withColumn("__word", F.shiftright("__at", 6)).join(F.broadcast(words), "__word", "left")
    hit = F.expr("coalesce(shiftright(__bits, cast(__at & 63 as int)) & 1, 0) = 1")
    return marked.withColumn("__may_repeat", hit).drop("__at", "__word", "__bits")


def number_copies(df: DataFrame, key: str = "ID", copy_col: str = "copy_no",
                  key_col: str = "row_key", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every row of ``df`` once, with ``copy_col`` and the unique ``key_col``.

    The bag of rows is unchanged; identical rows are grouped, counted and
    expanded, so the copies of one record are numbered from 0.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES))
    few = counted.where(F.col(COPIES) <= chunk_rows).select(
        *cols, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(COPIES) - 1)).alias(copy_col))
    chunk = F.col("__chunk")
    many = (counted.where(F.col(COPIES) > chunk_rows)
            .withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                        F.floor((F.col(COPIES) - 1) / chunk_rows))))
            .repartition(F.col(key), chunk)
            .select(*cols, F.explode(F.sequence(chunk * chunk_rows,
                                                F.least(F.col(COPIES), (chunk + 1) * chunk_rows) - 1))
                    .alias(copy_col)))
    numbered = few.unionByName(many)
    return numbered.withColumn(key_col, row_key(key, copy_col))


def number_copies_in_place(df: DataFrame, key: str = "ID", copy_col: str = "copy_no", key_col: str = "row_key") -> DataFrame:
    """As :func:`number_copies`, but rows whose key occurs once are not shuffled.

    It reads ``df`` three times, once for the keys alone.  A row that only shares a repeated key's bit is shuffled as well,
    with the same result.
    """
    marked = _may_repeat(df, key)
    once = marked.where("not __may_repeat").select(*df.columns, F.lit(0).cast("bigint").alias(copy_col))
    repeated = number_copies(marked.where("__may_repeat").select(*df.columns), key, copy_col, key_col)
    return once.withColumn(key_col, row_key(key, copy_col)).unionByName(repeated)
