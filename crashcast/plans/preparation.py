"""Preparation: clean raw records, rebalance the classes, draw an exact sample, write it.

The job keeps complete rows (no null or NaN anywhere, with empty fields and
missing-value tokens in text columns read as missing), replaces the severe
minority by as many draws with replacement as there are non-severe rows,
unions both, draws exactly ``n`` rows without replacement and writes them as
CSV with a header.  All random choices come from key hashes with seed 599.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashcast.functions.hashing import DEFAULT_SEED
from crashcast.functions.missing import PREPARATION_TOKENS, null_if_token
from crashcast.operators import profiling
from crashcast.operators.cleaning import drop_incomplete
from crashcast.operators.sampling import (EmptyPopulation, SampleTooLarge, balanced_counts, checkpointed,
                                          keyed_copies, oversample, rebalance, sample_exact)
from crashcast.operators.sizing import broadcast_if_small
from crashcast.sources.csv_files import write_csv

DEFAULT_SAMPLE_ROWS = 10_000


def tokens_as_missing(df: DataFrame, tokens=PREPARATION_TOKENS) -> DataFrame:
    """Text columns with the empty string and whole-field ``tokens`` read as null."""
    return df.select(*[null_if_token(F.col(f"`{f.name}`"), tokens).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


@dataclass
class BalancedSample:
    """The drawn sample and the reports printed along the way."""
    sample: DataFrame
    complete_counts: DataFrame
    sample_counts: DataFrame
    shape: DataFrame
    head: DataFrame
    path: str | None


def balanced_union(records: DataFrame, key: str = "ID", seed: int = DEFAULT_SEED,
                   tokens=PREPARATION_TOKENS) -> tuple[DataFrame, DataFrame, int]:
    """Complete rows, and the checkpointed balanced union of 2M keys with severity and ``row_id``; returns M too."""
    cleaned = tokens_as_missing(records, tokens) if tokens is not None else records
    complete = drop_incomplete(cleaned)
    union, M = rebalance(complete.select(key, "Severity"), key=key, seed=seed)
    return complete, checkpointed(union), M


def balanced_sample(records: DataFrame, n: int = DEFAULT_SAMPLE_ROWS, out_path: str | None = None,
                    key: str = "ID", seed: int = DEFAULT_SEED, tokens=PREPARATION_TOKENS,
                    mode: str = "errorifexists") -> BalancedSample:
    """Run the preparation job; writes the sample as CSV to ``out_path`` when given.

    The severity counts before and after, the sample's shape and its first rows go to ``<out_path>_reports``.

    ``mode='overwrite'`` replaces an existing folder; by default one is an error.

    Raises when the minority is empty or the balanced union holds fewer than ``n`` rows.
    """
    complete, union, M = balanced_union(records, key, seed, tokens)
    if 2 * M < n:
        raise SampleTooLarge(f"the balanced table holds {2 * M} rows, fewer than the {n} asked for")
    drawn = sample_exact(union, n, "row_id", seed, rows=2 * M).select(key, "row_id")
    wanted = broadcast_if_small(drawn.select(key).distinct(), n)
    rows = complete.join(wanted, key, "left_semi").select(*complete.columns).distinct()
    sample = checkpointed(rows.join(drawn, key).select(*complete.columns, "row_id"))
    result = BalancedSample(sample=sample, complete_counts=profiling.class_counts(complete),
                            sample_counts=profiling.class_counts(sample), shape=profiling.table_shape(sample),
                            head=profiling.preview(sample, "row_id"), path=out_path)
    if out_path is not None:
        for name in ("complete_counts", "sample_counts", "shape", "head"):
            write_csv(getattr(result, name), f"{out_path}_reports/{name}", mode)
        write_csv(sample, out_path, mode)
    return result


def rebalance_plan(records: DataFrame, key: str = "ID") -> DataFrame:
    """Class sizes of the complete rows that decide the size of the balanced table."""
    complete = drop_incomplete(records)
    s = F.col("Severity")
    return complete.agg(
        F.count(F.lit(1)).alias("complete_rows"),
        F.count_if(s.isin(1, 2)).alias("majority_rows"),
        F.count_if(s.isin(3, 4)).alias("minority_rows"),
        F.count_distinct(F.when(s.isin(3, 4), F.col(key))).alias("minority_distinct"),
    ).select("complete_rows", "majority_rows", "minority_rows",
             (F.lit(2) * F.col("majority_rows")).alias("balanced_rows"), "minority_distinct")


def oversampled_minority(records: DataFrame, key: str = "ID", seed: int = DEFAULT_SEED) -> DataFrame:
    """M draws with replacement from the complete severe rows, M being the complete non-severe count."""
    complete = drop_incomplete(records)
    M, m = balanced_counts(complete)
    if m == 0:
        raise EmptyPopulation("the minority class has no rows to oversample")
    cols = complete.columns
    minority = keyed_copies(complete.where(F.col("Severity").isin(3, 4)), key, "__row_key")
    return oversample(minority, M, "__row_key", "row_id", seed, rows=m).select(*cols, "row_id")


def rebalanced_rows(records: DataFrame, key: str = "ID", seed: int = DEFAULT_SEED) -> DataFrame:
    """Every complete non-severe row once plus as many severe draws with replacement."""
    union, _ = rebalance(drop_incomplete(records), key=key, seed=seed)
    return union
