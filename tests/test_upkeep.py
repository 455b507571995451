"""Calibration, metric ranges, retraining and excess severity against plain versions on the small tables."""

import collections
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from crashcast.operators import intervals
from crashcast.plans import modelling, upkeep
from crashcast.sources import tables
from tests.conftest import tables_dir

D = tables_dir("sf0.01")


def test_metric_ranges_agree_with_explicit_resampling(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(1500):
        label = int(rng.random() < 0.4)
        a, b = (label if rng.random() < skill else 1 - label for skill in (0.8, 0.75))
        rows += [(f"r{i}", label, float(a), float(b))] * int(rng.choice([1, 1, 1, 3]))
    found = intervals.metric_intervals(spark.createDataFrame(rows, "ID string, Severity_Binary int, pred_a double, pred_b double"), ["a", "b"])
    got = {(r.model, r.metric): r for r in found.collect()}

    by_id = collections.defaultdict(list)
    for row in rows:
        by_id[row[0]].append(row)
    records = list(by_id.values())

    def ratios(drawn, at):
        tp = sum(r[1] and r[at] for g in drawn for r in g)
        said, true = sum(r[at] for g in drawn for r in g), sum(r[1] for g in drawn for r in g)
        n = sum(map(len, drawn))
        return (n - said - true + 2 * tp) / n, tp / said, tp / true, 2 * tp / (said + true)

    draws = [[records[k] for k in rng.integers(len(records), size=len(records))] for _ in range(400)]
    values = np.array([[ratios(d, 2), ratios(d, 3)] for d in draws])
    lower, upper = np.quantile(values, (0.025, 0.975), axis=0)
    for m, model in enumerate("ab"):
        exact = ratios(records, 2 + m)
        for k, metric in enumerate(intervals.METRICS):
            r = got[model, metric]
            assert math.isclose(r.numerator / r.denominator, exact[k]) and abs(r.value - exact[k]) <= 0.00005 + 1e-12
            assert abs(r.lower - lower[m, k]) < 0.2 * (upper - lower)[m, k] and abs(r.upper - upper[m, k]) < 0.2 * (upper - lower)[m, k]
            assert 0 <= r.lower <= r.upper <= 1
    for k, metric in enumerate(intervals.METRICS):
        assert math.isclose(got["a", metric].best_share + got["b", metric].best_share, 1)
        assert abs(got["a", metric].best_share - (values[:, 0, k] > values[:, 1, k]).mean()) < 0.1


def test_metrics_without_test_rows_are_zero(spark):
    found = intervals.metric_intervals(spark.createDataFrame([], "ID string, Severity_Binary int, pred_a double"), ["a"]).collect()
    assert [(r.numerator, r.value, r.lower, r.upper, r.best_share) for r in found] == [(0, 0, 0, 0, 1)] * 4


def test_ranges_belong_to_the_compared_models(spark):
    found = {(r.model, r.metric): r for r in upkeep.model_metric_intervals(spark, D).collect()}
    rows = modelling.modelling_rows(tables.accidents(spark, D), tables.weather_groups(spark, D))
    for r in modelling.compare_models(rows).collect():
        assert all(found[r.model, metric].value == r[metric] for metric in intervals.METRICS)
    assert len(found) == 12


def rising_fit(scores, labels):
    """Pool neighbouring scores until their means rise; returns the mean at every score."""
    pools = []
    for s in sorted(set(scores)):
        pools.append([[s], sum(y for x, y in zip(scores, labels) if x == s), scores.count(s)])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return {s: total / n for at, total, n in pools for s in at}


def test_calibrated_probabilities(spark):
    rows = upkeep.calibrated_severity(spark, D).collect()
    sides = {side: [r for r in rows if r.side == side] for side in ("calibrate", "test")}
    calibrate, test = sides["calibrate"], sides["test"]
    assert len(rows) == len(calibrate) + len(test) and not {r.ID for r in calibrate} & {r.ID for r in test}
    fit = rising_fit([r.score for r in calibrate], [r.Severity_Binary for r in calibrate])
    at, value = zip(*sorted(fit.items()))
    assert np.allclose([r.probability for r in rows], np.interp([r.score for r in rows], at, value), atol=1e-6)
    assert math.isclose(np.mean([r.probability for r in calibrate]), np.mean([r.Severity_Binary for r in calibrate]), abs_tol=1e-9)
    brier = lambda column: np.mean([(r[column] - r.Severity_Binary) ** 2 for r in test])
    assert brier("probability") < brier("score")


def test_excess_severity_adds_up_and_ignores_copies(spark):
    accidents, vocabulary = tables.accidents(spark, D), tables.weather_groups(spark, D)
    found = {(r.State, r.City): r for r in upkeep.excess_severity(accidents.union(accidents.limit(500)), vocabulary).collect()}
    once = {(r.State, r.City): r for r in upkeep.severity_beyond_weather(spark, D).collect()}
    assert found.keys() == once.keys() and all(found[k].records == r.records and math.isclose(found[k].expected, r.expected, rel_tol=1e-6)
                                               for k, r in once.items())
    assert math.isclose(sum(r.expected for r in once.values()), sum(r.severe for r in once.values()), rel_tol=1e-5)
    assert any(r.City is None for r in once.values()) or accidents.where("City is null").count() == 0


def test_retraining_keeps_the_better_model(spark):
    found = {r.model: r for r in upkeep.retrain_with_exports(spark, D).collect()}
    current, candidate = found["current"], found["candidate"]
    assert current.test_rows == candidate.test_rows == current.tp + current.fp + current.fn + current.tn > 0
    assert candidate.train_rows > current.train_rows
    assert candidate.kept == (candidate.auc > current.auc) == (not current.kept)


@pytest.mark.parametrize("flipped, kept", [(False, "current"), (True, "candidate")])
def test_only_a_better_candidate_replaces_the_model(spark, tmp_path, flipped, kept):
    rows = modelling.modelling_rows(tables.accidents(spark, D), tables.weather_groups(spark, D)).dropDuplicates(["ID"])
    new = rows.where("ID like '%7'")
    old = rows.where("ID not like '%7'")
    if flipped:
        old = old.withColumn("Severity_Binary", 1 - F.col("Severity_Binary")).limit(200)
    else:
        new = new.withColumn("Severity_Binary", F.lit(1))
    folder = f"{tmp_path}/model"
    assert [r.model for r in upkeep.retrained(old, new, folder).where("kept").collect()] == [kept]
    assert PipelineModel.load(folder).stages
