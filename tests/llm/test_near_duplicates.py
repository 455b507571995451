"""Near duplicates against a direct comparison of all pairs, on texts made up for the test."""

import random

import pytest
import xxhash

from crashcast.llm import near_duplicates as nd


def brute_fingerprint(text, n=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(values, distance=3):
    values, groups = set(values), {}
    while values:
        todo = [values.pop()]
        group = set(todo)
        while todo:
            at = todo.pop()
            near = {v for v in values if (v ^ at).bit_count() <= distance}
            values -= near
            group |= near
            todo += near
        groups |= {v: frozenset(group) for v in group}
    return groups


def test_documents_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "STRASSE", "x y"]
    rows = []
    for i in range(40):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 60, 200]))
        for _ in range(rng.choice([1, 1, 3])):
            copy = list(words)
            if len(copy) > 50:
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows) * 7 + 3, " ".join(copy), "clash"))
    rows += [(1000, None, "a"), (1001, "", "b"), (1002, " \n", None), (1003, rows[0][1], "c"), rows[5], (None, "no id", "d"),
             (1004, "long " * 70000, "e")]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = nd.near_duplicate_groups(df).collect()
    prints = [brute_fingerprint(t) for _, t, _ in rows]
    groups = brute_groups(prints)
    expected = [(i, f"{p:016x}", min((j for (j, _, _), q in zip(rows, prints) if q in groups[p] and j is not None), default=None))
                for (i, _, _), p in zip(rows, prints)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    kept = nd.without_near_duplicates(df).collect()
    assert len(kept) == len({e[2] for e in expected})
    assert kept[0].__fields__ == ["doc_id", "text", "fingerprint"]


def test_documents_with_missing_or_shared_ids_are_kept(spark):
    rng = random.Random(6)
    text = lambda: " ".join(f"w{rng.randrange(10_000)}" for _ in range(80))
    clean = [(i, text()) for i in [None] * 6 + [7] * 4 + [1, 2]]
    copies = [(None, clean[0][1]), (None, clean[10][1]), (7, clean[6][1]), (9, clean[11][1]), (None, clean[7][1])]
    df = spark.createDataFrame(clean + copies, "doc_id long, text string")
    assert sorted(map(str, map(tuple, nd.without_near_duplicates(df).collect()))) == sorted(map(str, clean))


@pytest.mark.parametrize("limit", [4, 2048])
def test_crowded_buckets_keep_all_groups(spark, monkeypatch, limit):
    monkeypatch.setattr(nd, "BUCKET_LIMIT", limit)
    rng = random.Random(9)
    values = set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 5))}) for _ in range(60)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    if limit == 4:
        signed = signed[:120]
    links = nd.fingerprint_links(spark.createDataFrame(signed, "fp long"))
    roots = {r.node: r.root for r in nd.connected_components(links).collect()}
    expected = brute_groups([v % (1 << 64) for v, in signed])
    for group in set(expected.values()):
        names = {roots.get(v - (1 << 64) if v >> 63 else v, v) for v in group}
        assert len(names) == 1


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicate_groups(df).collect() == [] and nd.without_near_duplicates(df).collect() == []
