"""Language identification: held-out accuracy, odd texts and codeword distance, on texts made up for the test."""

import random

import pytest

from crashcast.llm import languages

SYLLABLES = {"aa": ["ka", "to", "mi"], "bb": ["str", "en", "ung"], "cc": ["é", "oi", "ux"], "dd": ["Ж", "ы", "ло"]}


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(4)
    word = lambda s: "".join(rng.choices(s, k=3))
    return [(i, " ".join(word(SYLLABLES[lang]) for _ in range(rng.randrange(4, 40))), lang, "clash")
            for i in range(240) for lang in [rng.choice(sorted(SYLLABLES))]]


def test_held_out_accuracy_and_odd_texts(spark, labelled):
    odd = [(900, None, "aa", None), (901, "", None, None), (902, "12 $ ²", "bb", None), (903, "kato mika", None, None),
           (904, "toka " * 50_000, None, None)]
    df = spark.createDataFrame(labelled + odd, "doc_id long, text string, lang string, score string")
    model = languages.fit(df.where("doc_id % 4 != 0"))
    got = {r.doc_id: r.p for r in df.select("doc_id", model.predict(df.text).alias("p")).collect()}
    held_out = [r for r in labelled if r[0] % 4 == 0]
    assert sum(got[i].lang == lang for i, _, lang, _ in held_out) >= 0.97 * len(held_out)
    assert [got[i].lang for i in (900, 901, 902, 903, 904)] == ["und", "und", "und", "aa", "aa"]
    assert all(0 <= p.score <= 1 for p in got.values())


def test_nothing_or_one_language_to_learn(spark, labelled):
    df = spark.createDataFrame(labelled[:40], "doc_id long, text string, lang string, score string")
    assert df.limit(5).select(languages.fit(df.limit(0)).predict(df.text).lang).distinct().collect() == [("und",)]
    only = languages.fit(df.where("lang = 'aa'"))
    assert df.select(only.predict(df.text).lang).distinct().collect() == [("aa",)]


@pytest.mark.parametrize("n", [2, 4, 6, 20, 60])
def test_codewords_differ(n):
    code = languages.codewords(n)
    assert min(int((code[i] != code[j]).sum()) for i in range(n) for j in range(i)) >= max(1, code.shape[1] // 5)
