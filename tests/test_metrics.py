"""Metric operators against hand-computed cases and brute force."""

import itertools
import random

import pytest

from crashcast.operators import metrics


def pairs(spark, tp, fp, fn, tn):
    rows = [(1.0, 1.0)] * tp + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(0.0, 0.0)] * tn
    return spark.createDataFrame(rows, "label double, prediction double")


def test_textbook_metrics_and_matrix(spark):
    df = pairs(spark, 3, 1, 2, 4)
    m = metrics.classification_metrics(df).first()
    assert (m.n, m.tp, m.fp, m.fn, m.tn) == (10, 3, 1, 2, 4)
    assert (m.accuracy, m.precision, m.recall, m.f1) == (0.7, 0.75, 0.6, 0.6667)
    cells = {(r.label, r.prediction): r.n for r in metrics.confusion_matrix(df).collect()}
    assert cells == {(0.0, 0.0): 4, (0.0, 1.0): 1, (1.0, 0.0): 2, (1.0, 1.0): 3}


def test_swapped_order_exchanges_precision_and_recall(spark):
    m = metrics.swapped_order_metrics(pairs(spark, 3, 1, 2, 4)).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == (0.7, 0.6, 0.75, 0.6667)


def test_class_never_predicted_gives_zeros_and_four_cells(spark):
    df = pairs(spark, 0, 0, 1, 1)
    m = metrics.classification_metrics(df).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == (0.5, 0.0, 0.0, 0.0)
    assert metrics.confusion_matrix(df).count() == 4


def test_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame([(0.1, 0.0), (0.4, 0.0), (0.4, 1.0), (0.8, 1.0)], "score double, label double")
    r = metrics.roc_auc(df).first()
    assert (r.auc, r.positives, r.negatives) == (0.875, 2, 2)


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([(0.1, 1.0), (0.4, 1.0)], "score double, label double")
    r = metrics.roc_auc(df).first()
    assert r.auc is None and r.positives == 2 and r.negatives == 0


def brute_auc(rows):
    pos = [s for s, l in rows if l == 1]
    neg = [s for s, l in rows if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_matches_brute_force_and_binned_is_close(spark):
    rnd = random.Random(7)
    rows = [(float(rnd.randint(0, 400)) / 4, float(rnd.random() < 0.3 + 0.002 * i)) for i in range(300)]
    df = spark.createDataFrame(rows, "score double, label double")
    exact = metrics.roc_auc(df).first().auc
    assert exact == pytest.approx(brute_auc(rows), abs=1e-12)
    binned = metrics.roc_auc_binned(df, num_bins=20).first()
    assert binned.thresholds <= 20
    assert abs(binned.auc - exact) < 0.02
    full = metrics.roc_auc_binned(df, num_bins=1000).first()
    assert full.auc == pytest.approx(exact, abs=1e-9)


@pytest.mark.parametrize("distinct", [1500, 1999, 2500])
def test_binned_auc_keeps_its_cap(spark, distinct):
    df = spark.range(distinct).selectExpr("cast(id as double) score", "cast(id * 7919 % 1000 < 500 as double) label")
    binned = metrics.roc_auc_binned(df).first()
    assert binned.thresholds <= 1000
    assert abs(binned.auc - metrics.roc_auc(df).first().auc) < 0.005


def test_metrics_by_group_sum_to_overall(spark):
    rows = [(g, float(l), float(p)) for g in "abc" for l in (0, 1) for p in (0, 1) for _ in range(ord(g) % 5 + 1)]
    df = spark.createDataFrame(rows, "g string, label double, prediction double")
    per = metrics.metrics_by_group(df, "g").collect()
    total = metrics.classification_metrics(df).first()
    assert sum(r.tp for r in per) == total.tp and sum(r.n for r in per) == total.n
