"""Spelling variants against a comparison of all words, on texts made up for the test."""

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from crashcast.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(rows):
    counts = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = crc32(f"{'' if i is None else i}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted(str((w, form[w], root(w), n, len(near[w]), counts.get(form[w]))) for w, n in counts.items())


def test_variants_match_a_comparison_of_all_words(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(7, 12))) for _ in range(30)]
    text = []
    for k, w in enumerate(words):
        text += [w] * (2 + 40 * (k % 3))
        for _ in range(3):
            at, other = rng.randrange(len(w) + 1), rng.choice("abcÿ")
            text += [w[:at] + other + w[at + rng.randrange(2):]] * rng.choice([1, 3])
    text += ["aaaaaaaaaa"] * 2000 + ["aaaaaaaaa"] * 20 + ["aaaaaaaa"] * 2 + ["STRASSENBAHN", "strassenbahn", "Éclairage", "éclairage", "short"] * 2
    rng.shuffle(text)
    rows = [(i, " ".join(text[i::40]) + ".") for i in range(40)]
    rows += [(50, None), (51, ""), (None, "aaaaaaaaaa,aaaaaaaaab"), rows[0], rows[0], (52, "verylongword" * 3000 + " " + "repeated-words " * 5000)]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n int")
    got = spelling.spelling_variants(df)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(str(tuple(r)) for r in got.collect()) == expected(rows)
    chain = {r.word: (r.form, r.root) for r in got.collect()}
    assert chain["aaaaaaaa"] == ("aaaaaaaaa", "aaaaaaaaaa")


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "few")]])
def test_no_words(spark, rows):
    assert spelling.spelling_variants(spark.createDataFrame(rows, "doc_id long, text string")).collect() == []
