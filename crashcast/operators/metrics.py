"""Evaluation of binary classifiers from (label, prediction) or (label, score) rows.

Class 1 is the positive class.  Confusion cells are counted in one
aggregation; ratios are rounded half up from exact counts
(:mod:`crashcast.functions.rounding`).  The exact ROC AUC is the tie-aware
rank-sum statistic over per-score counts; the binned AUC follows the
threshold-binning of the tuning evaluator.
"""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashcast.functions.rounding import rounded_ratio
from crashcast.operators.ranking import ordered_prefix_sums

CELLS = ("tp", "fp", "fn", "tn")


def confusion_cells(label, prediction, prefix: str = ""):
    """Aggregates that count the four confusion cells, named ``tp``, ``fp``, ``fn`` and ``tn`` after ``prefix``."""
    l, p = F.col(label), F.col(prediction)
    return [F.count_if((l == lv) & (p == pv)).alias(prefix + c)
            for c, lv, pv in (("tp", 1, 1), ("fp", 0, 1), ("fn", 1, 0), ("tn", 0, 0))]


def confusion_matrix(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Always four rows ``(label, prediction, n)`` over 0.0 and 1.0, zero cells included."""
    one = pairs.agg(*confusion_cells(label, prediction))
    cells = [F.struct(F.lit(lv).alias("label"), F.lit(pv).alias("prediction"), F.col(c).alias("n"))
             for lv, pv, c in ((0.0, 0.0, "tn"), (0.0, 1.0, "fp"), (1.0, 0.0, "fn"), (1.0, 1.0, "tp"))]
    return one.select(F.explode(F.array(*cells)).alias("c")).select("c.label", "c.prediction", "c.n")


def ratios(swapped: bool = False):
    """Accuracy, precision, recall and F1, rounded half up from the four cells."""
    tp, fp, fn, tn = (F.col(c) for c in CELLS)
    n = tp + fp + fn + tn
    prec_den, rec_den = (tp + fn, tp + fp) if swapped else (tp + fp, tp + fn)
    return [rounded_ratio(tp + tn, n).alias("accuracy"), rounded_ratio(tp, prec_den).alias("precision"),
            rounded_ratio(tp, rec_den).alias("recall"),
            rounded_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1")]


def classification_metrics(pairs: DataFrame, label: str = "label", prediction: str = "prediction",
                           with_n: bool = True) -> DataFrame:
    """One row: (n,) tp, fp, fn, tn, accuracy, precision, recall and F1 of class 1."""
    one = pairs.agg(*confusion_cells(label, prediction))
    n = [(F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n")] if with_n else []
    return one.select(*n, *CELLS, *ratios())


def metrics_by_group(pairs: DataFrame, group: str, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Per ``group`` value: n, the four cells and the four rounded ratios."""
    per = pairs.groupBy(group).agg(*confusion_cells(label, prediction))
    n = (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n")
    return per.select(group, n, *CELLS, *ratios())


def swapped_order_metrics(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """The figures obtained when label and prediction are passed to an evaluator in swapped order.

    Accuracy and F1 are unchanged; precision becomes TP/(TP+FN) and recall TP/(TP+FP).
    """
    one = pairs.agg(*confusion_cells(label, prediction))
    return one.select(*ratios(swapped=True))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact tie-aware AUC with the positive and negative counts; auc null if a class is absent.

    AUC = sum over scores s of pos(s) * (2 * neg(below s) + neg(s)) / (2 * P * N),
    summed in exact integers.
    """
    l = F.col(label)
    per_score = scored.groupBy(F.col(score).alias("__s")).agg(
        F.count_if(l == 1).cast("decimal(38,0)").alias("pos"), F.count_if(l == 0).cast("decimal(38,0)").alias("neg"))
    ranked = ordered_prefix_sums(per_score, "__s", ["neg"])
    u2 = F.sum(F.col("pos") * (F.lit(2) * F.col("__before_neg") + F.col("neg")))
    tot = ranked.agg(u2.alias("u2"), F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 F.col("u2").cast("double") / (F.lit(2) * F.col("P") * F.col("N")).cast("double"))
    return tot.select(auc.alias("auc"), F.coalesce(F.col("P"), F.lit(0)).cast("bigint").alias("positives"),
                      F.coalesce(F.col("N"), F.lit(0)).cast("bigint").alias("negatives"))


def roc_aucs(scored: DataFrame, scores: list[str], label: str = "label") -> list[float]:
    """Exact tie-aware AUC of each of the columns ``scores``, all from one sort.

    Each task adds up its own range of scores, and only these sums reach the driver.
    Without negatives an AUC is 1, and without positives 0.
    """
    l = F.col(label)
    per_score = scored.select(l, F.posexplode(F.array(*scores)).alias("column", "score")).groupBy("column", "score").agg(
        F.count_if(l == 1).alias("pos"), F.count_if(l == 0).alias("neg"))

    def summed(frames):
        found = {}
        for frame in frames:
            for column, f in frame.groupby("column"):
                first, pos, neg, twice = found.get(column, (f.score.iloc[0], 0, 0, 0))
                twice += (f.pos * (2 * (neg + f.neg.cumsum()) - f.neg)).sum()
                found[column] = first, pos + f.pos.sum(), neg + f.neg.sum(), twice
        yield pd.DataFrame([(k, *v) for k, v in found.items()], columns=["column", "first", "pos", "neg", "twice"])

    ranges = per_score.repartitionByRange("column", "score").sortWithinPartitions("column", "score").mapInPandas(
        summed, "column int, first double, pos long, neg long, twice long").collect()
    pos, neg, twice = ([0] * len(scores) for _ in range(3))
    for r in sorted(ranges):
        twice[r.column] += r.twice + 2 * r.pos * neg[r.column]
        pos[r.column] += r.pos
        neg[r.column] += r.neg
    return [t / (2 * p * n) if p and n else float(p > 0) for p, n, t in zip(pos, neg, twice)]


def threshold_metrics(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Per distinct score, taken as the lowest one that counts as class 1: cells, precision, recall and F1.

    Scores must not be missing.  Rows below a threshold are running sums over
    the distinct scores, so no row is compared with any threshold.
    """
    l = F.col(label)
    per_score = scored.groupBy(F.col(score).alias("threshold")).agg(F.count_if(l == 1).alias("pos"),
                                                                    F.count_if(l == 0).alias("neg"))
    total = per_score.agg(F.count(F.lit(1)).alias("n"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).first()
    ranked = ordered_prefix_sums(per_score, "threshold", ["pos", "neg"], rows=total["n"])
    cells = ranked.select("threshold", (F.lit(total["pos"]) - F.col("__before_pos")).alias("tp"),
                          (F.lit(total["neg"]) - F.col("__before_neg")).alias("fp"),
                          F.col("__before_pos").alias("fn"), F.col("__before_neg").alias("tn"))
    return cells.select("*", *ratios()).drop("accuracy")


def roc_auc_binned(scored: DataFrame, score: str = "score", label: str = "label",
                   num_bins: int = 1000) -> DataFrame:
    """AUC from at most ``num_bins`` thresholds: consecutive distinct scores (highest first) are
    grouped into bins of equal count, and the ROC through the bin boundaries is integrated by
    trapezoids.  One row: auc and thresholds.
    """
    l = F.col(label)
    per_score = scored.groupBy(F.col(score).alias("__s")).agg(
        F.count_if(l == 1).alias("pos"), F.count_if(l == 0).alias("neg"))
    distinct = per_score.count()
    grouping = -(-distinct // num_bins) if num_bins > 0 else 0
    if grouping >= 2:
        ranked = ordered_prefix_sums(per_score, "__s", [], descending=True, rows=distinct)
        per_score = ranked.groupBy((F.col("__rank") / F.lit(grouping)).cast("bigint").alias("__bin")).agg(
            F.max("__s").alias("__s"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    # At most num_bins rows remain, so windows over them are a small local job.
    w = Window.orderBy(F.col("__s").desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev = Window.orderBy(F.col("__s").desc())
    pts = per_score.select(
        "__s", (F.sum("neg").over(w) / F.sum("neg").over(whole)).alias("x"),
        (F.sum("pos").over(w) / F.sum("pos").over(whole)).alias("y"),
        F.count(F.lit(1)).over(whole).alias("k"))
    pts = pts.withColumn("px", F.coalesce(F.lag("x").over(prev), F.lit(0.0))) \
        .withColumn("py", F.coalesce(F.lag("y").over(prev), F.lit(0.0)))
    area = pts.agg(F.sum((F.col("x") - F.col("px")) * (F.col("y") + F.col("py")) / 2).alias("auc"),
                   F.max("k").alias("thresholds"))
    return area.select("auc", F.col("thresholds").cast("bigint"))
