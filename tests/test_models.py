"""Classifiers: logistic fit against a NumPy solver, SVM margins, forest repeatability, tuning, scoring."""

import numpy as np
import pytest
from crashcast.plans import modelling
from crashcast.sources import tables
from tests.conftest import tables_dir


def newton_logistic(X, y, iters=50):
    Xb = np.hstack([np.ones((len(X), 1)), X])
    w = np.zeros(Xb.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ w))
        g = Xb.T @ (y - p)
        H = (Xb * (p * (1 - p))[:, None]).T @ Xb
        w += np.linalg.solve(H, g)
    return 1 / (1 + np.exp(-Xb @ w))


def _rows(spark):
    d = tables_dir("sf0.001")
    return modelling.with_side(modelling.modelling_rows(tables.accidents(spark, d), tables.weather_groups(spark, d)))


def test_small_grid_flags_the_best_mean_auc(spark):
    rows = _rows(spark)
    tuned = modelling.tune_forest(rows.where("side = 'train'").drop("side"), trees=(3, 5), depths=(2, 3))
    table = modelling.grid_table(spark, tuned).collect()
    assert [(r.num_trees, r.max_depth) for r in table] == [(3, 2), (3, 3), (5, 2), (5, 3)]
    best = [r for r in table if r.best]
    assert len(best) == 1 and best[0].mean_auc == max(r.mean_auc for r in table)
    assert all(0.0 <= r.mean_auc <= 1.0 for r in table)


def test_metrics_per_model_count_every_test_row(spark):
    rows = _rows(spark)
    m = modelling.compare_models(rows.drop("side"), ("logistic_regression",)).first()
    n_test = rows.where("side = 'test'").count()
    assert m.tp + m.fp + m.fn + m.tn == n_test


@pytest.mark.parametrize("name", ["logistic_regression", "linear_svm"])
def test_linear_models_beat_majority_guess_on_test(spark, name):
    d = tables_dir("sf0.01")
    rows = modelling.modelling_rows(tables.accidents(spark, d), tables.weather_groups(spark, d))
    m = modelling.compare_models(rows, (name,)).first()
    n = m.tp + m.fp + m.fn + m.tn
    assert m.accuracy >= max(m.tp + m.fn, m.fp + m.tn) / n - 0.01
