"""Reproducible sampling, oversampling, splits and folds from key hashes.

Every random decision is a function of the seed and a row key (see
:mod:`crashcast.functions.hashing`), so results never depend on partitioning
or row order and are the same on every run.  Sizes are exact: an
oversample draws exactly the requested number of rows, and an exact sample
returns exactly ``n`` rows.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.functions.hashing import DEFAULT_SEED, key_hash, unit_interval
from crashcast.functions.labels import NEGATIVE_SEVERITIES, POSITIVE_SEVERITIES
from crashcast.operators.copies import number_copies, number_copies_in_place
from crashcast.operators.ranking import dense_index, nth_smallest
from crashcast.operators.sizing import broadcast_if_small, small_enough_to_broadcast

DRAWS_PER_PARTITION = 5_000_000
SPLIT_RESOLUTION = 10_000


class EmptyPopulation(ValueError):
    """Raised when a draw is asked of a population with no rows."""


class SampleTooLarge(ValueError):
    """Raised when more rows are asked without replacement than the table holds."""


def oversample(df: DataFrame, n_draws: int, key_col: str, row_id_col: str = "row_id",
               seed: int = DEFAULT_SEED, rows: int | None = None) -> DataFrame:
    """Exactly ``n_draws`` independent uniform draws with replacement from the rows of ``df``.

    ``key_col`` must be unique.  Rows are numbered 0..m-1 in the order of
    ``(hash('rank', key), key)``; draw ``d`` takes row ``hash('draw', d) mod m``.
    Each output row carries ``row_id = <key>@<d>``.  Only the narrow
    (key, index) and (draw, index) tables are joined; the wide rows are joined
    once, by key, or broadcast when their measured size is small.
    """
    spark = df.sparkSession
    m = df.count() if rows is None else rows
    if m == 0:
        raise EmptyPopulation("cannot draw from an empty set of rows")
    keys = df.select(F.col(key_col), key_hash("rank", key_col, seed).alias("__h"))
    indexed = dense_index(keys, "__h", key_col, "__idx", m).select(key_col, "__idx")
    parts = max(spark.sparkContext.defaultParallelism, -(-n_draws // DRAWS_PER_PARTITION))
    draws = spark.range(0, n_draws, numPartitions=parts).select(
        F.col("id").alias("__draw"), F.pmod(key_hash("draw", F.col("id"), seed), F.lit(m)).alias("__idx"))
    if small_enough_to_broadcast(df, m):
        # A small population drawn many times would send all draws to a few tasks, so its
        # rows are broadcast with their index and the draws stay where they are.
        out = draws.join(F.broadcast(indexed.join(df, key_col)), "__idx").select(*df.columns, "__draw")
    else:
        picked = draws.join(indexed, "__idx").select(key_col, "__draw")
        out = picked.join(df, key_col).select(*df.columns, "__draw")
    return out.withColumn(row_id_col, F.concat(F.col(key_col).cast("string"), F.lit("@"),
                                               F.col("__draw").cast("string"))).drop("__draw")


def sample_exact(df: DataFrame, n: int, key_col: str, seed: int = DEFAULT_SEED,
                 rows: int | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Exactly ``n`` rows drawn without replacement, every n-subset equally likely.

    ``key_col`` must be unique.  The rows with the n smallest
    ``(hash('sample', key), key)`` are kept: the n-th smallest pair is found by
    histogram refinement (see :func:`nth_smallest`) and the sample is a plain
    filter, so no row-level sort or single-partition step is needed.  ``keys``
    may give a narrow frame holding just ``key_col`` to search instead of ``df``.
    """
    total = df.count() if rows is None else rows
    if n > total:
        raise SampleTooLarge(f"asked for {n} rows without replacement from {total}")
    if n == total:
        return df
    if n <= 0:
        return df.limit(0)
    h = key_hash("sample", key_col, seed)
    search = (keys if keys is not None else df.select(key_col)).select(F.col(key_col), h.alias("__h"))
    # The narrow (key, hash) table is read once per refinement level, so keep it for the search.
    search = search.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ht, kt = nth_smallest(search, "__h", key_col, n)
    finally:
        search.unpersist()
    hc = key_hash("sample", key_col, seed)
    keep = (hc < F.lit(ht)) | ((hc == F.lit(ht)) & (F.col(key_col) <= F.lit(kt)))
    return df.where(keep)


def split_side(key="ID", train_share: float = 0.8, seed: int = DEFAULT_SEED) -> F.Column:
    """'train' with probability ``train_share`` per key, else 'test'."""
    cut = int(round(train_share * SPLIT_RESOLUTION))
    return F.when(unit_interval("split", key, seed, SPLIT_RESOLUTION) < F.lit(cut), F.lit("train")) \
        .otherwise(F.lit("test"))


def fold_of(key="ID", folds: int = 3, seed: int = DEFAULT_SEED) -> F.Column:
    """Fold 0..folds-1 per key, uniform and independent."""
    return F.pmod(key_hash("fold", key, seed), F.lit(folds)).cast("int")


def balanced_counts(df: DataFrame, severity="Severity", majority=NEGATIVE_SEVERITIES,
                    minority=POSITIVE_SEVERITIES) -> tuple[int, int]:
    """Majority and minority row counts, from one scan."""
    s = F.col(severity)
    row = df.agg(F.count_if(s.isin(*majority)).alias("M"), F.count_if(s.isin(*minority)).alias("m")).first()
    return int(row["M"]), int(row["m"])


def rebalance(df: DataFrame, key: str = "ID", severity: str = "Severity", row_id_col: str = "row_id",
              seed: int = DEFAULT_SEED, majority=NEGATIVE_SEVERITIES,
              minority=POSITIVE_SEVERITIES) -> tuple[DataFrame, int]:
    """Every majority row once plus as many minority draws with replacement: (rows, M).

    Copies of a record are separate rows (``row_id = <key>#<copy>``); minority
    rows appear only through the draws (``row_id = <key>#<copy>@<draw>``).
    Rows of other severities are dropped.  Raises when the minority is empty.
    """
    cols = df.columns
    M, m = balanced_counts(df, severity, majority, minority)
    if m == 0:
        raise EmptyPopulation("the minority class has no rows to oversample")
    s = F.col(severity)
    major = number_copies_in_place(df.where(s.isin(*majority)), key, "__copy", row_id_col).select(*cols, row_id_col)
    minor = number_copies(df.where(s.isin(*minority)), key, "__copy", "__row_key").select(*cols, "__row_key")
    drawn = oversample(minor, M, "__row_key", row_id_col, seed, rows=m).select(*cols, row_id_col)
    return major.unionByName(drawn), M


def keyed_copies(df: DataFrame, key: str = "ID", row_id_col: str = "row_id") -> DataFrame:
    """Every row with a unique ``row_id = <key>#<copy>``."""
    cols = df.columns
    return number_copies(df, key=key, copy_col="__copy", key_col=row_id_col).select(*cols, row_id_col)


def sample_rows(df: DataFrame, n: int, key: str = "ID", row_id_col: str = "row_id",
                seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``n`` of the rows of ``df`` without replacement; copies are separate candidates.

    Keys alone decide; whole rows are fetched for the chosen keys only, and only these are shuffled
    unless the sample is large.
    """
    narrow = keyed_copies(df.select(key), key, row_id_col)
    chosen = checkpointed(sample_exact(narrow, n, row_id_col, seed, rows=df.count()))
    wanted = broadcast_if_small(chosen.select(key).distinct(), n)
    rows = keyed_copies(df.join(wanted, key, "left_semi").select(*df.columns), key, row_id_col)
    return rows.join(chosen.select(row_id_col), row_id_col, "left_semi").select(*df.columns, row_id_col)


def split_then_rebalance(df: DataFrame, key: str = "ID", severity: str = "Severity",
                         side_col: str = "side", row_id_col: str = "row_id", train_share: float = 0.8,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Split by key first, then rebalance only the training side.

    Test rows keep the true class mix, each occurrence once; no key is on both
    sides.  Rows of severities outside both classes are dropped.
    """
    s = F.col(severity)
    in_scope = df.where(s.isin(*NEGATIVE_SEVERITIES, *POSITIVE_SEVERITIES))
    side = split_side(key, train_share, seed)
    train = in_scope.where(side == F.lit("train"))
    test = in_scope.where(side == F.lit("test"))
    balanced, _ = rebalance(train, key, severity, row_id_col, seed)
    cols = df.columns
    return (balanced.select(*cols, F.lit("train").alias(side_col), row_id_col)
            .unionByName(number_copies_in_place(test, key, "__copy", row_id_col)
                         .select(*cols, F.lit("test").alias(side_col), row_id_col)))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder, cutting its lineage."""
    return df.checkpoint(eager=True)
