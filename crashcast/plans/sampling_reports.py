"""Rebalancing, sampling and splitting reports over the accident table, ``(spark, tables_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.operators import profiling
from crashcast.operators.cleaning import drop_incomplete
from crashcast.operators.sampling import (fold_of, sample_rows, split_side,
                                          split_then_rebalance)
from crashcast.plans import preparation
from crashcast.sources import tables, workspace

DEFAULT_SAMPLE_ROWS = preparation.DEFAULT_SAMPLE_ROWS


def rebalance_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete, majority, minority and balanced row counts, and distinct minority IDs."""
    return preparation.rebalance_plan(tables.accidents(spark, tables_dir))


def oversampled_minority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many draws with replacement from the complete severe rows as there are complete non-severe rows."""
    return preparation.oversampled_minority(tables.accidents(spark, tables_dir))


def rebalanced_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete non-severe row once plus as many severe draws with replacement, each with a row_id."""
    return preparation.rebalanced_rows(tables.accidents(spark, tables_dir))


def exact_sample(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SAMPLE_ROWS) -> DataFrame:
    """Exactly ``n`` accident rows without replacement; each copy of a record is a candidate."""
    return sample_rows(tables.accidents(spark, tables_dir), n)


def id_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct ID with its side, train with probability 0.8."""
    ids = tables.accidents(spark, tables_dir).select("ID").distinct()
    return ids.select("ID", split_side("ID").alias("side"))


def id_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct ID with its cross-validation fold, 0 to 2."""
    ids = tables.accidents(spark, tables_dir).select("ID").distinct()
    return ids.select("ID", fold_of("ID", 3).alias("fold"))


def split_first_then_rebalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows split by ID; train side rebalanced, test side kept as it is."""
    return split_then_rebalance(drop_incomplete(tables.accidents(spark, tables_dir)))


def balanced_sample(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SAMPLE_ROWS) -> DataFrame:
    """Run the preparation job and return the sample it wrote as CSV."""
    out = workspace.new_folder(spark, "balanced-sample")
    result = preparation.balanced_sample(tables.accidents(spark, tables_dir), n, out, mode="overwrite")
    return result.sample


def sample_class_counts(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SAMPLE_ROWS) -> DataFrame:
    """Severity counts of the preparation job's sample, sorted by severity."""
    result = preparation.balanced_sample(tables.accidents(spark, tables_dir), n, None)
    return profiling.class_counts(result.sample)


def leaky_split_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records reach both sides when the balanced table is split row by row.

    The balanced union of complete rows is split per row (each copy and draw
    on its own, as a row-level random split does), then the source IDs on both
    sides are counted.  One row: train_rows, test_rows, train_ids, test_ids,
    shared_ids and leaked_test_rows (test rows whose ID is also in train).
    """
    _, union, _ = preparation.balanced_union(tables.accidents(spark, tables_dir), tokens=None)
    sided = union.select("ID", split_side("row_id").alias("side"))
    per_id = sided.groupBy("ID").agg(F.count_if(F.col("side") == "train").alias("tr"),
                                     F.count_if(F.col("side") == "test").alias("te"))
    return per_id.agg(
        F.sum("tr").alias("train_rows"), F.sum("te").alias("test_rows"),
        F.count_if(F.col("tr") > 0).alias("train_ids"), F.count_if(F.col("te") > 0).alias("test_ids"),
        F.count_if((F.col("tr") > 0) & (F.col("te") > 0)).alias("shared_ids"),
        F.sum(F.when(F.col("tr") > 0, F.col("te")).otherwise(0)).alias("leaked_test_rows"))
