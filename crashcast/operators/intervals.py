"""Ranges for the held-out metrics of several classifiers, by drawing the test records anew.

A draw takes as many records as there are, with replacement, each with all its rows.  Only a record's
confusion cells matter to the metrics, so records with equal cells are counted together and a draw is one
multinomial sample of these few counts, however many records there are.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.functions.hashing import DEFAULT_SEED
from crashcast.functions.rounding import rounded_ratio
from crashcast.operators import metrics

METRICS = ("accuracy", "precision", "recall", "f1")
DRAWS = 4000
#: Drawn counts that are held at once.
BLOCK = 1 << 22


def _quotients(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numerators and denominators of the metrics, along a new last axis, from tp, fp, fn and tn along the last one."""
    tp, fp, fn, tn = np.moveaxis(cells, -1, 0)
    return np.stack([tp + tn, tp, tp, 2 * tp], -1), np.stack([tp + fp + fn + tn, tp + fp, tp + fn, 2 * tp + fp + fn], -1)


def drawn_metrics(cells: np.ndarray, records: np.ndarray, draws: int = DRAWS, seed: int = DEFAULT_SEED) -> np.ndarray:
    """Metrics (draw, model, metric) of random draws of the records.

    ``cells`` has the confusion cells (model, cell) of each kind of record, ``records`` the number of its records.
    """
    rng, total, found = np.random.default_rng(seed), int(records.sum()), []
    for at in range(0, draws, step := max(1, BLOCK // max(1, len(records)))):
        many = min(step, draws - at)
        drawn = rng.multinomial(total, records / total, many) if total else np.zeros((many, len(records)), int)
        top, bottom = _quotients(np.tensordot(drawn, cells, 1))
        found.append(np.divide(top, bottom, out=np.zeros(top.shape), where=bottom > 0))
    return np.concatenate(found)


def metric_intervals(predicted: DataFrame, names, key: str = "ID", label: str = "Severity_Binary", draws: int = DRAWS,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Per model and metric: the exact quotient, its rounded value, a 95% range, and how often the model is best.

    ``predicted`` has a column ``pred_<name>`` for each model.  All models are measured on the same draws; a best
    place that is shared counts in equal parts.  A quotient without a denominator is 0.
    """
    names = list(names)
    columns = [f"{name}__{c}" for name in names for c in metrics.CELLS]
    per_record = predicted.groupBy(key).agg(*(c for name in names for c in metrics.confusion_cells(label, f"pred_{name}", f"{name}__")))
    kinds = per_record.groupBy(*columns).agg(F.count(F.lit(1)).alias("records")).orderBy(*columns).collect()
    cells = np.array([[row[c] for c in columns] for row in kinds], np.int64).reshape(len(kinds), len(names), len(metrics.CELLS))
    records = np.array([row["records"] for row in kinds], np.int64)

    top, bottom = _quotients(np.tensordot(records, cells, 1))
    found = drawn_metrics(cells, records, draws, seed)
    lower, upper = np.quantile(found, (0.025, 0.975), axis=0)
    best = found == found.max(1, keepdims=True)
    share = (best / best.sum(1, keepdims=True)).mean(0)
    rows = [(name, metric, int(top[m, k]), int(bottom[m, k]), float(lower[m, k]), float(upper[m, k]), float(share[m, k]))
            for m, name in enumerate(names) for k, metric in enumerate(METRICS)]
    table = predicted.sparkSession.createDataFrame(
        rows, "model string, metric string, numerator long, denominator long, lower double, upper double, best_share double")
    return table.select("model", "metric", "numerator", "denominator", rounded_ratio("numerator", "denominator").alias("value"),
                        "lower", "upper", "best_share")
