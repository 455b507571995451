"""Whitening against exact sums over plain Python integers, on vectors made up for the test."""

import math
import random

import numpy as np
import pytest

from crashcast.llm import whitening


@pytest.mark.parametrize("top", [1, 60, 1 << 40])
def test_bit_planes_give_exact_cross_products(top):
    rng = random.Random(top)
    x = np.array([[rng.randrange(-top, top) for _ in range(5)] + [7] for _ in range(130)], np.int64)
    n, sums, cross = whitening.scatter(x)
    rows = x.tolist()
    assert n == 130 and sums.tolist() == [sum(r[d] for r in rows) for d in range(6)]
    assert cross.tolist() == [[sum(r[i] * r[j] for r in rows) for j in range(6)] for i in range(6)]


def test_whitened_vectors(spark):
    rng = random.Random(2)
    vectors = [[rng.gauss(0, s) for s in (3, 2, 1, 0.5)] for _ in range(300)]
    rows = [(i, v, 0.0) for i, v in enumerate(vectors + [vectors[0]] * 50)]
    rows += [(900, None, 1.0), (901, [1.0, None, 0.0, 0.0], 1.0), (902, [1.0, float("nan"), 0.0, 0.0], 1.0), (903, [float("inf")] * 4, 1.0),
             (904, [1.0], 1.0), (905, [], 1.0), rows[3], (None, vectors[4], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened double")
    got = whitening.whitened(df, components=3).collect()
    usable = [(i, v) for i, v, _ in rows if v and len(v) == 4 and all(c is not None and math.isfinite(c) for c in v)]
    x = {(i, k): tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v) for k, (i, v) in enumerate(usable)}
    fit = sorted(set(x.values()))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    assert len(got) == 3 * len(usable) and {r.n for r in got} == {n} and {r.component for r in got} == {1, 2, 3}
    assert sorted((str(r.vec_id), r.deviation) for r in got if r.component == 1) == sorted(
        (str(i), sum((n * c - s) ** 2 for c, s in zip(v, sums))) for (i, _), v in x.items())
    covariance = np.cov(np.array(fit, float).T, bias=True)
    values, _ = np.linalg.eigh(covariance)
    share = {r.component: r.explained for r in got}
    assert np.allclose([share[k] for k in (1, 2, 3)], values[::-1][:3] / values.sum())
    assert {r.identity_error for r in got} == {got[0].identity_error} and got[0].identity_error < 1e-9
    by_vector = {}
    for r in got:
        if r.vec_id is not None:
            by_vector.setdefault(r.vec_id, {})[r.component] = r.whitened
    white = np.array([[by_vector[i][k] for k in (1, 2, 3)] for i in {v: i for (i, _), v in x.items() if i is not None}.values()])
    assert np.allclose(white.T @ white / len(white), np.eye(3), atol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]])
def test_nothing_that_varies(spark, rows):
    got = whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert got.collect() == [] and got.columns[:2] == ["vec_id", "component"]


def test_deviations_beyond_64_bits_are_null():
    model = whitening.Whitening(1 << 30, np.zeros(2, object), np.array([[1, 0], [0, 1]], object), 2)
    _, fits = model.deviations(np.array([[1, 1], [8, 0]], np.int64))
    assert fits.tolist() == [True, False]
