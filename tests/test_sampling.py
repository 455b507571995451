"""Exact, reproducible sampling: sizes, uniqueness, partition independence, copies kept together."""

import re

import pytest
from pyspark.sql import functions as F
from crashcast.operators.copies import number_copies
from crashcast.operators.sampling import (EmptyPopulation, SampleTooLarge, fold_of, oversample, rebalance,
                                          sample_exact, sample_rows, split_side, split_then_rebalance)


def classes(spark, major=90, minor=10, parts=1):
    rows = [(f"A-{i}", 2) for i in range(major)] + [(f"A-{major + i}", 3) for i in range(minor)]
    return spark.createDataFrame(rows, "ID string, Severity int").repartition(parts)


def test_rebalance_gives_both_classes_equal_size(spark):
    out, M = rebalance(classes(spark))
    rows = out.collect()
    assert M == 90 and len(rows) == 180
    assert sum(r.Severity == 2 for r in rows) == 90 and sum(r.Severity == 3 for r in rows) == 90
    assert len({r.row_id for r in rows}) == 180
    assert sorted(r.ID for r in rows if r.Severity == 2) == sorted(f"A-{i}" for i in range(90))


def test_rebalance_without_minority_raises(spark):
    with pytest.raises(EmptyPopulation):
        rebalance(classes(spark, minor=0))


def test_exact_sample_sizes_and_limits(spark):
    out, _ = rebalance(classes(spark))
    s = sample_exact(out, 50, "row_id", rows=180).collect()
    assert len(s) == 50 and len({r.row_id for r in s}) == 50
    assert sample_exact(out, 180, "row_id", rows=180).count() == 180
    with pytest.raises(SampleTooLarge):
        sample_exact(out, 181, "row_id", rows=180)


def test_results_do_not_depend_on_partitioning_but_on_seed(spark):
    a, _ = rebalance(classes(spark, parts=1))
    b, _ = rebalance(classes(spark, parts=7))
    assert sorted(r.row_id for r in a.collect()) == sorted(r.row_id for r in b.collect())
    sa = {r.row_id for r in sample_exact(a, 40, "row_id").collect()}
    sb = {r.row_id for r in sample_exact(b, 40, "row_id").collect()}
    assert sa == sb
    c, _ = rebalance(classes(spark), seed=600)
    assert sorted(r.row_id for r in c.collect()) != sorted(r.row_id for r in a.collect())


def test_copies_are_separate_candidates_and_numbered(spark):
    # Made-up records: A-1 delivered three times, A-2 once, A-3 twice.
    rows = [("A-1", 2)] * 3 + [("A-2", 3)] + [("A-3", 2)] * 2
    df = spark.createDataFrame(rows, "ID string, Severity int")
    keys = sorted(r.row_key for r in number_copies(df).collect())
    assert keys == ["A-1#0", "A-1#1", "A-1#2", "A-2#0", "A-3#0", "A-3#1"]
    chunked = sorted(r.row_key for r in number_copies(df, chunk_rows=1).collect())
    assert chunked == keys
    assert sample_rows(df, 6).count() == 6
    got = sample_rows(df, 4).collect()
    assert len({r.row_id for r in got}) == 4


def test_hot_key_expands_in_chunks(spark):
    df = spark.createDataFrame([("HOT", 1)] * 2500 + [("B", 1)], "ID string, Severity int")
    out = number_copies(df, chunk_rows=300)
    assert out.count() == 2501
    assert out.select("row_key").distinct().count() == 2501


def test_oversample_draws_exact_count_from_population(spark):
    pop = spark.createDataFrame([(f"m{i}",) for i in range(7)], "key string")
    out = oversample(pop, 1000, "key", rows=7).collect()
    assert len(out) == 1000 and len({r.row_id for r in out}) == 1000
    counts = {}
    for r in out:
        counts[r.key] = counts.get(r.key, 0) + 1
    assert set(counts) == {f"m{i}" for i in range(7)}
    assert all(80 < c < 210 for c in counts.values())
    with pytest.raises(EmptyPopulation):
        oversample(pop.limit(0), 5, "key", rows=0)


def test_split_and_folds_keep_copies_together(spark):
    rows = [(f"A-{i % 400}",) for i in range(1200)]
    df = spark.createDataFrame(rows, "ID string").select("ID", split_side("ID").alias("side"), fold_of("ID").alias("fold"))
    per_id = df.groupBy("ID").agg(F.countDistinct("side").alias("s"), F.countDistinct("fold").alias("f")).collect()
    assert all(r.s == 1 and r.f == 1 for r in per_id)
    share = df.select("ID", "side").distinct().where("side = 'train'").count() / 400
    assert 0.72 < share < 0.88


def test_split_then_rebalance_never_leaks(spark):
    rows = [(f"A-{i}", 2 if i % 4 else 3) for i in range(400)] + [(f"A-{i}", 2 if i % 4 else 3) for i in range(0, 400, 9)]
    df = spark.createDataFrame(rows, "ID string, Severity int")
    out = split_then_rebalance(df).collect()
    train = [r for r in out if r.side == "train"]
    test = [r for r in out if r.side == "test"]
    assert not ({r.ID for r in train} & {r.ID for r in test})
    assert sum(r.Severity in (1, 2) for r in train) * 2 == len(train)
    assert len({r.row_id for r in out}) == len(out)


def test_only_repeated_keys_are_regrouped(spark, monkeypatch):
    from collections import Counter

    from crashcast.operators import copies
    rows = [(f"k{i}", i % 3) for i in range(300)] + [("k7", 1)] * 4 + [("k9", 5), (None, 1), (None, 1)]
    df = spark.createDataFrame(rows, "ID string, v int")
    marked = {r.ID for r in copies._may_repeat(df, "ID").where("__may_repeat").collect()}
    assert marked == {"k7", "k9", None}
    expected = sorted((str(k), v, n) for (k, v), c in Counter(rows).items() for n in range(c))
    for bits in (copies.BITMAP_BITS, 64):
        monkeypatch.setattr(copies, "BITMAP_BITS", bits)
        assert sorted((str(r.ID), r.v, r.copy_no) for r in copies.number_copies_in_place(df).collect()) == expected


def test_a_small_sample_leaves_other_rows_where_they_are(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        drawn = sample_rows(classes(spark, parts=3), 10)
        plan = drawn._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"BroadcastHashJoin \[ID#\d+\], \[ID#\d+\], LeftSemi", plan)
        assert len({r.row_id for r in drawn.collect()}) == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
