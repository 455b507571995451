"""Laws of the reports whose values are learned, random or floating-point sums."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashcast.plans import model_reports, reports, sampling_reports
from crashcast.schema import ACCIDENT_COLUMN_NAMES
from tests.compare import duck
from tests.conftest import tables_dir

SF = tables_dir("sf0.01")
ODD = tables_dir("odd")

DUR = ("CAST(epoch(CASE WHEN regexp_full_match(substr(End_Time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
       "THEN try_strptime(substr(End_Time, 1, 19), '%Y-%m-%d %H:%M:%S') END) - epoch(CASE WHEN regexp_full_match(substr(Start_Time, 1, 19), "
       "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(Start_Time, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS DOUBLE) / 60")


@pytest.mark.parametrize("d", [SF, ODD])
def test_feature_summary_matches_sql_statistics(spark, d):
    got = {r.feature: r for r in reports.feature_summary(spark, d).collect()}
    con = duck(d)
    for name in ["Distance_mi", "Humidity_pct", "Pressure_in", "Temperature_F", "Visibility_mi", "Wind_Speed_mph",
                 "Precipitation_in", "Duration_Minutes"]:
        expr = DUR if name == "Duration_Minutes" else name
        n, mean, sd, lo, hi = con.sql(
            f"SELECT count(v), avg(v), stddev_samp(v), min(v), max(v) FROM (SELECT {expr} AS v FROM accidents) "
            "WHERE v IS NOT NULL AND NOT isnan(v)").fetchall()[0]
        r = got[name]
        assert r.n == n and r.min == lo and r.max == hi
        assert r.mean == pytest.approx(mean, rel=1e-9) and r.stddev == pytest.approx(sd, rel=1e-9)


def test_duration_stats_match_sql(spark):
    got = {r.Severity_Binary: r for r in reports.duration_stats_by_label(spark, SF).collect()}
    rows = duck(SF).sql(f"SELECT CASE WHEN Severity IN (1, 2) THEN 0 ELSE 1 END, count(d), avg(d), min(d), max(d) "
                        f"FROM (SELECT Severity, {DUR} AS d FROM accidents) GROUP BY 1").fetchall()
    for b, n, mean, lo, hi in rows:
        r = got[b]
        assert (r.n, r.min_minutes, r.max_minutes) == (n, lo, hi)
        assert r.mean_minutes == pytest.approx(mean, rel=1e-9)


def test_scaled_features_divide_by_sample_deviation(spark):
    rows = reports.assembled_features(spark, SF).collect()
    sd = np.array([r.features for r in rows]).std(axis=0, ddof=1)
    assembled = {r.ID: np.array(r.features) for r in rows}
    scaled = {r.ID: np.array(r.scaled_features) for r in reports.scaled_feature_rows(spark, SF).collect()}
    assert set(scaled) == set(assembled)
    for k, x in assembled.items():
        expected = np.where(sd > 0, x / np.where(sd > 0, sd, 1), 0.0)
        assert np.allclose(scaled[k], expected, rtol=1e-9, atol=1e-12)


def test_feature_stages_use_training_rows_only(spark):
    out = reports.features_fitted_on_train(spark, SF).collect()
    assembled = {r.ID: r.features for r in reports.assembled_features(spark, SF).collect()}
    train = np.array([assembled[r.ID] for r in out if r.side == "train"])
    assert {r.side for r in out} == {"train", "test"}
    sd_train = train[:, :7].std(axis=0, ddof=1)
    for r in out[:200]:
        raw = np.array(assembled[r.ID][:7])
        assert np.allclose(np.array(r.scaled_features[:7]), raw / sd_train, rtol=1e-9)


def test_approximate_counts_within_bounds(spark):
    con = duck(SF)
    r = reports.approx_distinct_ids(spark, SF).first()
    rows, exact = con.sql("SELECT count(*), count(DISTINCT ID) FROM accidents").fetchall()[0]
    assert r.rows == rows and abs(r.distinct_ids - exact) <= 0.02 * exact
    exact_by_state = dict(con.sql("SELECT State, count(DISTINCT Weather_Condition) FROM accidents "
                                  "WHERE State IS NOT NULL GROUP BY State").fetchall())
    for s in reports.approx_conditions_by_state(spark, SF).collect():
        assert abs(s.conditions - exact_by_state[s.State]) <= round(0.05 * exact_by_state[s.State])


def test_duration_quantiles_are_present_values_near_their_rank(spark):
    con = duck(SF)
    for r in reports.approx_duration_quantiles(spark, SF).collect():
        values = sorted(v for (v,) in con.sql(
            f"SELECT d FROM (SELECT CASE WHEN Severity IN (1, 2) THEN 0 ELSE 1 END AS b, {DUR} AS d FROM accidents) "
            f"WHERE d IS NOT NULL AND b = {r.Severity_Binary}").fetchall())
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i + 1 - q * r.n) for i in ranks) <= 0.01 * r.n + 1


def test_binned_auc_close_to_exact(spark):
    exact = reports.stand_in_auc(spark, SF).first().auc
    binned = reports.stand_in_binned_auc(spark, SF).first()
    assert binned.thresholds <= 1000 and abs(binned.auc - exact) <= 0.005


@pytest.mark.parametrize("d", [SF, ODD])
def test_sampling_reports_obey_their_laws(spark, d):
    a = spark.read.parquet(d + "/accidents.parquet")
    complete = a.dropna()
    for c, t in a.dtypes:
        if t == "double":
            complete = complete.where(~F.isnan(c))
    M = complete.where("Severity IN (1, 2)").count()
    over = sampling_reports.oversampled_minority(spark, d)
    assert over.count() == M and over.select("row_id").distinct().count() == M
    assert over.select(*ACCIDENT_COLUMN_NAMES).subtract(complete.where("Severity IN (3, 4)")).count() == 0
    union = sampling_reports.rebalanced_union(spark, d)
    major = union.where("Severity IN (1, 2)").select(*ACCIDENT_COLUMN_NAMES)
    assert major.count() == M and major.exceptAll(complete.where("Severity IN (1, 2)")).count() == 0
    assert union.count() == 2 * M
    sample = sampling_reports.exact_sample(spark, d, n=3000)
    assert sample.count() == 3000 and sample.select("row_id").distinct().count() == 3000
    assert sample.select(*ACCIDENT_COLUMN_NAMES).exceptAll(a).count() == 0


def test_split_and_fold_shares(spark):
    sides = sampling_reports.id_sides(spark, SF)
    n = sides.count()
    assert abs(sides.where("side = 'train'").count() / n - 0.8) <= 0.04
    for r in sampling_reports.id_folds(spark, SF).groupBy("fold").count().collect():
        assert 0.29 <= r["count"] / n <= 0.38


@pytest.mark.parametrize("d", [SF, ODD])
def test_split_then_rebalance_laws(spark, d):
    out = sampling_reports.split_first_then_rebalance(spark, d)
    train, test = out.where("side = 'train'"), out.where("side = 'test'")
    assert train.join(test, "ID", "left_semi").count() == 0
    assert train.count() == 2 * train.where("Severity IN (1, 2)").count()
    assert out.select("row_id").distinct().count() == out.count()


def test_logistic_probabilities_match_maximum_likelihood(spark):
    probs = {r.ID: r for r in model_reports.logistic_probabilities(spark, SF).collect()}
    scaled = reports.scaled_feature_rows(spark, SF).collect()
    labels = {r.ID: r.Severity_Binary for r in reports.modelling_table(spark, SF).collect()}
    X = np.array([r.scaled_features for r in scaled])
    y = np.array([labels[r.ID] for r in scaled], dtype=float)
    Xb = np.hstack([np.ones((len(X), 1)), X])
    w = np.zeros(Xb.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-Xb @ w))
        H = (Xb * (p * (1 - p))[:, None]).T @ Xb
        w += np.linalg.pinv(H) @ (Xb.T @ (y - p))
    p = 1 / (1 + np.exp(-Xb @ w))
    got = np.array([probs[r.ID].probability for r in scaled])
    assert np.max(np.abs(got - p)) < 1e-3
    assert all((r.probability > 0.5) == (r.prediction == 1.0) for r in probs.values() if abs(r.probability - 0.5) > 1e-3)
    assert not math.isnan(float(got.mean()))
