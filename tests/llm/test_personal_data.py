"""Personal data: patterns against plain regular expressions, and the field's own finds.

All addresses, numbers and names are made up for the test.
"""

import itertools
import random
import re

import numpy as np
import pytest

from crashcast.llm import personal_data as pd_

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    def good(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == 1:
            return all(int(p) <= 255 for p in found.split("."))
        if kind == 2:
            total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and total % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15
    return sorted((m.start(), k, m.end()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if good(k, m[0]))


def test_patterns_match_plain_expressions():
    rng = random.Random(8)
    pieces = [*"0123456789", *"0123456789", ".", ".", "-", " ", "@", "+", "(", ")", "a", "é", "b.c", "@x.org", "4539 5787 6362 1486",
              "10.0.0.1", "+1 (555) 010-9999", "000000010", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 30)))
        assert pd_.pattern_spans(text) == plain_spans(text), text


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(6)
    rows = []
    for i in range(300):
        phone = f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        mail = f"name{rng.randrange(999)}@mail.example"
        ip = ".".join(str(rng.randrange(256)) for _ in range(4))
        words = [f"+1 {phone}", f"+1 {phone}", mail, f"{mail}.", ip, ip, str(rng.randrange(3000)), f"{rng.random():.3f}", "word", "more words"]
        rows.append((i, " and ".join(rng.sample(words, 7)), "clash"))
    return rows


def test_field_adds_repeated_mentions_and_keeps_the_patterns(spark, documents):
    text = "Call +1 (407) 555-7710 today. In 2019 there were 1234567 of them. Later (407) 555-7710 rang."
    odd = [(900, None, "a"), (901, "", "b"), (902, text, "c"), (903, "no such thing here", "d"), (904, "1" * 100_000 + " x" * 50_000, "e")]
    df = spark.createDataFrame(documents + odd, "doc_id long, text string, spans string")
    model = pd_.fit(df)
    got = {r.doc_id: r for r in df.select("doc_id", model.spans(df.text).alias("s"), model.redact(df.text).alias("t")).collect()}
    for i, t, _ in documents + odd:
        assert [(s.start, pd_.KINDS.index(s.kind), s.end) for s in got[i].s if s.by_pattern] == plain_spans((t or "")[:50_000])
    assert got[902].t == "Call [PHONE] today. In 2019 there were 1234567 of them. Later [PHONE] rang."
    assert got[900].t is None and got[901].t == "" and got[903].t == "no such thing here"


def test_empty_table(spark, documents):
    df = spark.createDataFrame(documents[:1], "doc_id long, text string, spans string").limit(0)
    assert df.select(pd_.fit(df).spans(df.text)).count() == 0


@pytest.mark.parametrize("mentions", [1, 5, 20, 100])
def test_every_later_mention_is_found(spark, documents, mentions):
    field = pd_.Field().train(pd_.Graph([t for _, t, _ in documents]))
    text = "Call +1 (407) 555-7710 today, not 1234567." + " Later (407) 555-7710 rang, 1234567 did not." * mentions
    found, = field.find([text])
    assert [text[s["start"]:s["end"]] for s in found] == ["+1 (407) 555-7710"] + ["(407) 555-7710"] * mentions


@pytest.mark.parametrize("text, tolerance", [
    ("12 34 56 and 1234567 or 1234567 7", 1e-3),
    ("me@x.example wrote me@x, me@xexample 5 then 77 8", 1e-3),
    ("123456 654321 and 123456 654321", 0.05),
])
def test_beliefs_match_exact_sums(text, tolerance):
    graph, rng = pd_.Graph([text]), np.random.default_rng(5)
    field = pd_.Field()
    field.spelling = rng.normal(size=field.spelling.shape) / 4
    field.near, field.far = rng.normal(size=field.near.shape) / 2, np.eye(pd_.LABELS)
    local = graph.features @ field.spelling
    exact = np.zeros_like(local)
    for labels in itertools.product(range(pd_.LABELS), repeat=len(local)):
        if all(known in (0, label) for known, label in zip(graph.label, labels)):
            score = sum(local[k, label] for k, label in enumerate(labels) if not graph.label[k])
            score += sum(field.near[labels[a], labels[b]] for a, b in graph.near) + sum(field.far[labels[a], labels[b]] for a, b in graph.far)
            exact[range(len(labels)), labels] += np.exp(score)
    assert len(graph.far) and np.abs(field.beliefs(graph) - exact / exact.sum(1, keepdims=True)).max() < tolerance


def test_rows_without_ids_keep_the_sample_small(spark, monkeypatch):
    seen = []
    train = pd_.Field.train
    monkeypatch.setattr(pd_.Field, "train", lambda self, graph: seen.append(len(graph.spans)) or train(self, graph))
    df = spark.range(3000).selectExpr("cast(null as long) doc_id", "concat('call ', id) text")
    pd_.fit(df, training_documents=100)
    pd_.fit(df.union(df), training_documents=10_000)
    assert seen == [100, 6000]
