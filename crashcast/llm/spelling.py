"""Spelling variants of words, by asymmetric q-chunks.

To find words that differ in one letter, one word is cut into two disjoint chunks, of which a single edit leaves
one whole.  The other word gives its positional grams of the chunks' lengths, wherever a chunk may lie.  The whole
chunk is among these, at most one place from where it was, so an equality join finds every pair; the pairs are
then verified.
"""

import re
from collections import Counter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.sources.workspace import stored

LETTERS = "A-Za-zÀ-ÿ"
COUNTER_WORDS = 300_000


def words_of(key: str, text: str | None, shortest: int, one_in: int = 31) -> Counter:
    """Words of at least ``shortest`` letters and how often they occur, with A-Z in lower case.

    Words are runs of Latin letters.  One in ``one_in`` loses a letter, chosen by a checksum of the text's key and the word.
    """
    found: Counter = Counter()
    lower = (text or "").encode().lower().decode()
    for run, n in Counter(re.findall(f"[{LETTERS}]{{{shortest},}}", lower)).items():
        h = crc32(f"{key}:{run}".encode())
        if h % one_in == 0:
            at = h % len(run)
            run = run[:at] + run[at + 1:]
        if len(run) >= shortest:
            found[run] += n
    return found


def word_counts(documents: DataFrame, id_col: str, text_col: str, shortest: int) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts; words are pre-aggregated within each task."""
    def count(batches):
        words: Counter = Counter()

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                words.update(words_of(key.as_py(), text.as_py(), shortest))
                if len(words) > COUNTER_WORDS:
                    yield rows()
                    words.clear()
        yield rows()

    key = F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))
    return (documents.select(key.alias("key"), F.col(f"`{text_col}`").alias("text"))
            .mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))


def _chunk_keys(word: Column, length: Column) -> Column:
    """Keys of the places where ``word`` may hold a whole chunk of a word of ``length`` letters.

    A chunk that lies behind the edit has moved by the difference in length.  Very many words may share a chunk,
    so a key also has one half of the other chunk: the edit, which is in there, leaves one of them whole as well.
    """
    first = F.floor(length / 2).cast("int")
    second, quarter, half = length - first, F.floor(first / 2).cast("int"), F.floor((length - first) / 2).cast("int")
    behind = F.length(word) - second

    def key(name, *pieces):
        return F.xxhash64(F.lit(name), length, *(F.substring(word, start + 1, size) for start, size in pieces))

    return F.array(key(0, (F.lit(0), first), (first, half)),
                   key(1, (F.lit(0), first), (F.length(word) - second + half, second - half)),
                   key(2, (behind, second), (F.lit(0), quarter)),
                   key(3, (behind, second), (behind - first + quarter, first - quarter)))


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair ``word``-``near`` of column ``word`` that differs by one inserted, deleted or replaced letter."""
    chunks = words.select("word", F.explode(_chunk_keys(F.col("word"), F.length("word"))).alias("key"))
    lengths = F.explode(F.array(*(F.length("word") + k for k in (-1, 0, 1))))
    grams = (words.select(F.col("word").alias("near"), lengths.alias("length"))
             .select("near", F.explode(_chunk_keys(F.col("near"), F.col("length"))).alias("key")))
    return (chunks.join(grams, "key").where("word != near").where(F.levenshtein("word", "near", 1) == 1)
            .select("word", "near").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """The last of the forms that lead on from each ``word``; every step goes to a more frequent word, so no chain is a ring."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 7,
                      least: int = 2, ratio: int = 10) -> DataFrame:
    """Words of at least ``shortest`` letters that occur ``least`` times, grouped with the usual spelling.

    A word's form is the most frequent word that differs from it by one letter (the first in code-point order, if
    several are), if that is at least ``ratio`` times as frequent.  Returns ``word``, ``form`` (null if there is none), ``root``
    (where the forms of forms end; the word itself without one), ``n`` and ``form_n`` (occurrences) and ``n_near`` (words one letter away).

    Null and empty texts have no words.  A missing id counts as an empty one.  Repeated rows count each time.
    """
    words = stored(word_counts(documents, id_col, text_col, shortest).where(F.col("n") >= least), "word-counts")
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left")
    enough = -F.col("best.minus_n") >= ratio * F.col("n")
    found = stored(joined.select("word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                 F.when(enough, -F.col("best.minus_n")).alias("form_n")), "word-forms")
    roots = _roots(found.where("form is not null"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
