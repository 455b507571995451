"""Benchmark passages against a full alignment of every pair, on texts made up for the test."""

import random
import re

import pytest

from crashcast.llm import contamination


def fewest_edits(passage, text):
    """Edits to the passage's best place in the text, by the whole table of the alignment."""
    row = [0] * (len(text) + 1)
    for a in passage:
        new = [row[0] + 1]
        for j, c in enumerate(text):
            new.append(min(row[j] + (c != a), row[j + 1] + 1, new[-1] + 1))
        row = new
    return min(row)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(2)
    syllables = ["the", "tion", "ing", "er", "é", "on", " ", " ", " and ", ". "]
    text = lambda n: "".join(rng.choices(syllables, k=n))
    benchmark = [(i, text(rng.randrange(25, 90))) for i in range(12)] + [(90, None), (91, "tiny"), (92, " \n ")]
    documents = [(0, None), (1, ""), (2, "short")]
    for i in range(3, 60):
        passage = list(" ".join(rng.choice(benchmark[:12])[1].upper().split()))
        for _ in range(rng.randrange(0, 24)):
            at = rng.randrange(len(passage))
            passage[at:at + rng.randrange(2)] = rng.choice(["", "z", "qq"])
        documents.append((i, text(60) + " \n" + "".join(passage) + "\t" + text(60) if i % 5 else text(150)))
    return documents + [(70, "A TINY, odd one"), (71, "tinyx destiny xtiny")], benchmark


def test_finds_exactly_the_passages_within_budget(spark, tables, monkeypatch):
    documents, benchmark = tables
    expected = {}
    for i, text in documents:
        for k, passage in benchmark:
            p = contamination.normalised(passage)
            if len(p) >= contamination.MIN_CHARS:
                budget = min(int(contamination.EDIT_RATE * len(p)), len(p) // contamination.Q - 1)
                edits = fewest_edits(p, contamination.normalised(text))
                if edits <= budget:
                    expected[i, k] = edits
            elif p and re.search(rf"(?<![^\W_]){re.escape(p)}(?![^\W_])", contamination.normalised(text)):
                expected[i, k] = 0
    docs = spark.createDataFrame([(i, t, "clash") for i, t in documents], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(benchmark, "item_id long, text string")
    got = contamination.contaminated(docs, bench).collect()
    assert {(r.doc_id, r.item_id): r.edits for r in got} == expected and len(expected) > 10 and (70, 91) in expected
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 300)
    assert len(list(contamination.passage_blocks(bench))) > 2
    kept = contamination.without_contaminated(docs, bench).collect()
    assert {r.doc_id for r in kept} == {i for i, _ in documents} - {i for i, _ in expected}
    assert kept[0].item_id == "clash"


def test_long_documents_are_searched_whole(monkeypatch, tables):
    passage = contamination.normalised("A passage that lies deep inside a very long document and must be found there.")
    index = contamination.Passages([(7, passage)])
    monkeypatch.setattr(contamination, "DOCUMENT_WINDOW", 500)
    for at in range(0, 3000, 37):
        text = contamination.normalised("word " * (at // 5) + passage.replace("deep", "dep") + " word" * 200)
        found, = index.find(text)
        assert found["edits"] == 1 and text[found["start"]:found["end"]].startswith("a passage")


def test_empty_tables(spark, tables):
    documents, benchmark = tables
    docs, bench = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string")
    assert contamination.contaminated(docs.limit(0), bench).count() == 0
    assert contamination.contaminated(docs, bench.limit(0)).count() == 0
    assert contamination.without_contaminated(docs, bench.limit(0)).count() == len(documents)


@pytest.mark.parametrize("size", [5, 19, 5000, 50_000])
def test_items_of_any_size_are_found(size):
    rng = random.Random(size)
    text = lambda n: "".join(rng.choices("abcdefghij klmnop", k=n))
    item = contamination.normalised("x" + text(2 * size)).ljust(size, "z")[:size - 1] + "z"
    index = contamination.Passages([(3, item)])
    document = contamination.normalised(text(3000) + " " + item + " " + text(3000))
    found, = index.find(document)
    assert found["share"] == 1 and found["edits"] == 0 and document[found["start"]:found["end"]] == item
    assert index.find(text(4000)) == []
    if size == 5000:
        edited = document[:4000] + "changed" + document[4003:6000] + document[6001:]
        found, = index.find(edited)
        assert found["share"] == 1 and 0 < found["edits"] <= 8


def test_a_large_part_of_a_long_item_is_reported():
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdefghij klmnop", k=n))
    item = contamination.normalised(text(2000))
    index = contamination.Passages([(3, item), (4, contamination.normalised(text(900)))])
    for lo, hi in ((0, 0.75), (0.25, 1), (0.1, 0.85)):
        part = item[int(lo * len(item)):int(hi * len(item))]
        found, = index.find(text(500) + " " + part + " " + text(500))
        assert found["item_id"] == 3 and 0.6 < found["share"] < 0.77
    assert index.find(text(500) + item[:len(item) // 4] + text(500)) == []
