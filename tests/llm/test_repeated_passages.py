"""Removal of repeated passages against a count of all strings, on texts made up for the test."""

import hashlib
import random
from collections import Counter

import pytest

from crashcast.llm import repeated_passages as rp


def plain(texts, length=200):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        yield len(d), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randrange(1, 7)))
    make = lambda n: " ".join(word() for _ in range(n))
    shared = [make(n) for n in (30, 45, 46, 50, 60, 120, 300)]
    made = []
    for _ in range(120):
        parts = [make(rng.randrange(1, 60))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(shared)
            if rng.random() < 0.5:
                at = rng.randrange(len(passage))
                passage = passage[:at] + rng.choice(["", "#", "xyz"]) + passage[at + 1:]
            parts += [passage[rng.randrange(40):], make(rng.randrange(3))]
        made.append(" ".join(parts))
    return [*made, None, "", "short", "a" * 199, "b" * 200, "c" * 201, "ab" * 3000, made[0], make(400) + shared[3] + shared[3]]


@pytest.mark.parametrize("limit", [4000, 2])
def test_same_bytes_as_a_count_of_all_strings(spark, monkeypatch, texts, limit):
    monkeypatch.setattr(rp, "BUCKET_SEGMENTS", limit)
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 2), (4, texts[9], 3), (None, texts[10], 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int")
    got = sorted(str(tuple(r)) for r in rp.without_repeats(df).collect())
    assert got == sorted(str((i, *p)) for (i, _, _), p in zip(rows, plain([t for _, t, _ in rows])))


def test_long_texts_are_cut_without_losing_starts(monkeypatch, texts):
    monkeypatch.setattr(rp, "CHUNK", 500)
    for text in texts:
        data = (text or "").encode()
        _, _, first, count = rp.segments(data)
        assert [a + k for a, n in zip(first, count) for k in range(n)] == list(range(len(data) - rp.LENGTH + 1))


def test_empty_table(spark):
    assert rp.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
