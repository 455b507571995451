"""The hidden Markov model against sums over all paths and plain counts, on texts made up for the test."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from crashcast.llm import hidden_markov as hm


def test_forward_recursion_is_the_sum_over_all_paths(monkeypatch):
    monkeypatch.setattr(hm, "STATES", 3)
    model = hm.HiddenMarkov(1)
    sequences = [hm.classes_of([b"a", b"b", b"a"]), hm.classes_of([]), hm.classes_of([b"c"] * 5)]
    for sequence, got in zip(sequences, model.log10_probability(sequences)):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(sequence)):
            p = model.start[path[0]] * np.prod([model.move[a, b] for a, b in itertools.pairwise(path)])
            total += p * np.prod([model.emit[c, s] for c, s in zip(sequence, path)])
        assert math.isclose(got, math.log10(total), rel_tol=1e-9)


def test_every_pass_raises_the_likelihood():
    rng = random.Random(1)
    vocabularies = [[b"%c%d" % (c, i) for i in range(30)] for c in b"abcd"]
    texts = [hm.classes_of(rng.choices(rng.choice(vocabularies), k=rng.randrange(1, 60))) for _ in range(200)]
    model, before = hm.HiddenMarkov(), -math.inf
    for _ in range(8):
        likelihood = model.log10_probability(texts).sum()
        assert likelihood > before - 1e-3 * abs(likelihood)
        before = likelihood
        start, moves, emitted, found = model.expected(texts)
        assert math.isclose(found, likelihood)
        assert math.isclose(emitted.sum(), sum(map(len, texts))) and math.isclose(start.sum(), len(texts))
        assert math.isclose(moves.sum(), sum(map(len, texts)) - len(texts))
        model = model.updated(start, moves, emitted)


def test_a_long_text_carries_its_state_from_part_to_part(monkeypatch):
    rng = random.Random(2)
    model = hm.HiddenMarkov(3)
    text = hm.classes_of([b"w%d" % rng.randrange(50) for _ in range(1000)])
    whole, score = model.expected([text]), model.log10_probability([text])
    monkeypatch.setattr(hm, "PART", 64)
    assert np.allclose(model.log10_probability([text]), score)
    for got, expected in zip(model.expected([text]), whole):
        assert np.allclose(got, expected)
    long, short = [g for g in hm._groups([text, text[:5], text[:900], text[:6]])], {1, 3}
    assert sorted(k for g in long for k, _ in g) == [0, 1, 2, 3] and [{k for k, _ in g} for g in long if len(g) > 1] == [short]


@pytest.mark.parametrize("frequent", [3, 100_000])
def test_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(hm, "FREQUENT_WORDS", frequent)
    rng = random.Random(3)
    words = [[f"{c}{i}" for i in range(40)] for c in "xyz"]
    rows = [(i, " ".join(rng.choices(rng.choice(words), k=rng.randrange(1, 80))), 1) for i in range(200)]
    rows += [(200, None, 1), (201, "", 2), (202, "NEW words É", 3), (201, "again x1", 4), (205, "x1 y2 " * 40_000, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = hm.scores(df, "doc_id % 5 != 1").collect()
    split = lambda t: [w.lower() for w in (t or "").replace("É", "\0").split()] + ["<end>"]
    counts = Counter(w for i, t, _ in rows if i % 5 != 1 for w in split(t))
    n, v = sum(counts.values()), len(counts)
    expected = sorted((i, len(w), sum(x in counts for x in w), n, round(sum(math.log10((counts[x] + 0.5) / (n + 0.5 * (v + 1))) for x in w), 4))
                      for i, t, _ in rows for w in [split(t)])
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == expected
    held_out = [r for r in got if r.doc_id % 5 == 1 and r.doc_id < 200]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_training_passes_over_all_rows_until_the_likelihood_settles(spark, monkeypatch):
    rng = random.Random(4)
    words = [[f"{c}{i}" for i in range(20)] for c in "xyz"]
    df = spark.createDataFrame([(i, " ".join(rng.choices(rng.choice(words), k=8))) for i in range(2000)], "doc_id long, text string")
    seen, one_pass = [], hm.baum_welch_pass

    def watched(model, sequences):
        new, likelihood = one_pass(model, sequences)
        seen.append((sequences.count(), likelihood))
        return new, likelihood

    monkeypatch.setattr(hm, "baum_welch_pass", watched)
    hm.scores(df, "true")
    assert {n for n, _ in seen} == {2000}
    gains = [(b - a) / (2000 * 9) for (_, a), (_, b) in itertools.pairwise(seen)]
    assert gains[-1] < hm.SETTLED <= min(gains[:-1])


def test_frequent_words_of_one_class_are_told_apart(spark):
    first = b"w0"
    other = next(w for w in (b"w%d" % i for i in itertools.count(1)) if hm.classes_of([w])[0] == hm.classes_of([first])[0])
    df = spark.createDataFrame([(i, " ".join([(first, other)[i % 2].decode()] * 20)) for i in range(400)], "doc_id long, text string")
    even_chances = 20 * math.log10(0.5)
    assert all(r.score > even_chances / 2 for r in hm.scores(df, "true").collect())


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = hm.scores(df, "false").collect()
    assert len(got) == 2 and all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in got)
    assert hm.scores(df.limit(0), "true").collect() == []
