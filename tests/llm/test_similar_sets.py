"""Near duplicates by min-max hashing against a comparison of all pairs, on texts made up for the test."""

import random

import numpy as np
import pytest

from crashcast.llm import similar_sets


def shingles(text, n=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected_groups(rows, percent=85):
    sets = [shingles(t) for _, t in rows]
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and component[i] != component[j]:
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    smallest = {}
    for c, (i, _) in zip(component, rows):
        if i is not None:
            smallest[c] = min(smallest.get(c, i), i)
    return sorted(str((i, len(s), smallest.get(c), i == smallest.get(c))) for (i, _), s, c in zip(rows, sets, component))


def made_up_rows(seed=5, groups=25):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Été", "STRASSE"]
    rows = []
    for _ in range(groups):
        base = rng.choices(words, k=rng.choice([1, 2, 3, 7, 40, 150, 300]))
        for _ in range(rng.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(rng.randrange(len(copy) // 30 + 1)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) * 7 + 3, " ".join(copy)))
    return rows


@pytest.mark.parametrize("cell", [1 << 19, 700])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(similar_sets, "CELL_SHINGLES", cell)
    rows = made_up_rows()
    rows += [(5001, None), (5002, ""), (5003, " \n"), (5004, rows[0][1].upper()), rows[5], rows[5], (None, "no id at all"), (None, rows[3][1]),
             (5005, "long " * 60_000 + "end")]
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, component_id string, row int")
    got = similar_sets.similar_groups(df)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    expected = expected_groups(rows)
    assert sorted(str(tuple(r)) for r in got.collect()) == expected


def test_pairs_at_the_limit_share_a_bucket():
    rng = np.random.default_rng(3)
    missed = 0
    for _ in range(2000):
        union = rng.integers(0, 1 << 63, 100).astype(np.uint64)
        a, b = (similar_sets.buckets(np.sort(s)) for s in (union[:93], union[8:]))
        missed += not (a == b).any()
    assert missed == 0


def test_empty_table(spark):
    assert similar_sets.similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
