"""The corpus pipeline, stage by stage, on documents made up for the test."""

import os
import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    words = {"en": ["the", "house", "with", "thing", "other"], "de": ["der", "und", "schön", "nicht", "haus"]}
    text = lambda lang: " ".join(w + str.join("", rng.choices("aeiou", k=3)) for w in rng.choices(words[lang], k=60))
    passage = text("en")[:200]
    rows = [(i, text(lang), lang, "s") for i in range(40) for lang in [rng.choice(["en", "de"])]]
    copy = rows[3][1]
    rows += [(50, copy, "en", "s"), (51, None, "en", "s"), (52, "123 !!", "de", "s"), (53, text("en") + " " + passage + " " + text("en"), "en", "s"),
             (54, text("de") + " mail someone@mail.example now " + text("de"), "de", None), (50, copy, "en", "s")]
    documents = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, seen = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        seen[name] = {r.doc_id: r for r in docs.collect()}
        assert name == "tokens" or docs.columns == documents.columns
    every = {r[0] for r in rows}
    assert set(seen["language"]) == every - {51, 52}
    assert set(seen["near_duplicates"]) == every - {50, 51, 52}
    assert set(seen["benchmark"]) == every - {50, 51, 52, 53} == set(seen["personal_data"]) == set(seen["tokens"])
    assert "[EMAIL]" in seen["personal_data"][54].text and "someone@" not in seen["personal_data"][54].text
    assert all(r.decodes and r.n_tokens == len(r.ids) for r in seen["tokens"].values())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(seen["tokens"])


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
