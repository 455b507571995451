"""Byte-pair encoding against the tokenizers library, on texts made up for the test."""

import os
import random

import pytest
from tokenizers import Tokenizer

from crashcast.llm.byte_pairs import BytePairs, Codec

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    letters = "abcdefghij  \n\t'stÉßñ漢字12٣½😀 ​　\x1c\x85#!?-_"
    made = ["".join(rng.choices(letters, k=rng.randrange(1, 200))) for _ in range(400)]
    every = ["".join(map(chr, range(a, a + 64))) for a in range(0, 0x3400, 64) if not 0xD800 <= a < 0xE000]
    return made + every + ["", None, "a<|endoftext|>  b <|endoftext|>", "x" * 70_000, "ab" * 30_000 + " end", "I'll we've  'S",
                           "thntblere of then, edtioner in inea that esly" * 40, "   ", "\n\n a"]


def test_same_ids_and_texts_as_the_library(spark, texts):
    library, codec = Tokenizer.from_file(PATH), Codec(spark, PATH)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    got = df.withColumn("ids", codec.encode(df.text)).withColumn("back", codec.decode("ids")).orderBy("doc_id").collect()
    for row in got:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids, row.text
        assert row.back == library.decode(ids, skip_special_tokens=False)


def test_forgetting_pieces_changes_nothing(monkeypatch, texts):
    from crashcast.llm import byte_pairs
    fresh, small = BytePairs(PATH), BytePairs(PATH)
    ids, upto = fresh.encode(texts)
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 10)
    for text, start, end in zip(texts, upto, upto[1:]):
        assert small.encode([text])[0].tolist() == ids[start:end].tolist()


def test_half_a_letter_decodes_to_a_replacement():
    library, rules = Tokenizer.from_file(PATH), BytePairs(PATH)
    ids = library.encode("漢").ids[:1]
    assert rules.decode(ids) == library.decode(ids)
