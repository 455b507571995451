"""Quality measures against plain Python, on texts made up for the test."""

import random
import re

from crashcast.llm.quality import RULES, quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
            len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_measures_match_plain_python(spark):
    rng = random.Random(7)
    words = ["the", "of", "and", "ünder", "x#", "😀", "word", "more", "a"]
    rows = [(i, "".join(w + rng.choice([" ", " ", "\n", "\t", "\r\n", "\x0b", " "]) for w in rng.choices(words[:rng.randrange(1, 9)], k=rng.randrange(120))), "c")
            for i in range(250)]
    rows += [(900, None, None), (901, "", "b"), (902, " \n\n", "b"), (903, "one two", "b"), rows[7], (None, "no id", "b"), (904, "The end of it. " * 3000, "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    got = quality(df)
    assert "Python" not in got._jdf.queryExecution().toString()
    keep = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    small = [r for r in rows if r[0] != 904]
    assert sorted(str((r.doc_id, *(r[c] for c in keep))) for r in got.collect() if r.doc_id != 904) == sorted(str((i, *plain(t))) for i, t, _ in small)
    assert quality(df.limit(0)).count() == 0


def test_rules_name_what_they_reject(spark):
    clean = " ".join(f"the word{i} of it{i}" for i in range(40))
    rows = [(1, clean), (2, clean.replace("word", "### ###")), (3, clean.replace("the", "xqz").replace("of", "vwk")), (4, "short")]
    got = {r.doc_id: r for r in quality(spark.createDataFrame(rows, "doc_id long, text string"), rules=RULES).collect()}
    assert got[1].kept and got[1].broken_rules == []
    assert got[2].broken_rules == ["symbols"] and got[3].broken_rules == ["stop_words"] and not got[3].kept
    assert got[4].base_failed and not got[4].kept
