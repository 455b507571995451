"""Language identification with error-correcting output codes.

Every language has a codeword of bits, and a binary classifier over hashed
character trigrams predicts each bit.  A text's language is the one whose
codeword is nearest to the predictions.  The distance is a loss in which each classifier
counts by how reliable it was for that language.  A text about as near to a
second codeword is flagged as ambiguous.
"""

import itertools
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
GRAM_BITS = 15
SMOOTHING = 0.5
EVIDENCE = 12.0
AMBIGUOUS_BELOW = 0.6
MAX_LANGUAGES = 500
NO_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
PREDICTION = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("ambiguous", T.BooleanType())])


def has_letter(text: str | None) -> bool:
    return bool(text) and (re.search("[A-Za-z]", text) is not None or any(map(str.isalpha, text)))


def trigrams(text: str) -> np.ndarray:
    """Hashed trigrams of the lower-cased bytes; runs of other characters than letters count as one space."""
    words = text.lower().encode().translate(NO_LETTERS).split()
    a = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    if len(a) < 3:
        return np.zeros(0, np.uint32)
    return ((a[:-2] << 16 | a[1:-1] << 8 | a[2:]) * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of +1 and -1, one row each.

    Up to six languages get every distinct split in two; more get the random
    code, of several tries, whose nearest two codewords differ most.
    """
    if n < 2:
        return np.ones((n, 1))
    if n <= 6:
        return np.array([(1, *rest) for rest in itertools.product((1, -1), repeat=n - 1)][1:]).T
    best, width = None, math.ceil(10 * math.log2(n))
    for seed in range(50):
        code = np.random.default_rng(seed).choice([-1, 1], (n, width))
        code = code[:, np.abs(code.sum(0)) < n]
        nearest = (code.shape[1] - (code @ code.T - 2 * code.shape[1] * np.eye(n, dtype=int)).max()) / 2
        if best is None or nearest > best[0]:
            best = nearest, code
    return best[1]


class LanguageCode:
    """Languages with their codewords, bit classifiers and the classifiers' reliability for each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        """``counts``: how often each hashed trigram occurs in each language's texts."""
        self.languages, self.code = languages, codewords(len(languages))
        share = (counts + SMOOTHING) / (counts.sum(1, keepdims=True) + SMOOTHING * counts.shape[1])
        yes, no = (self.code > 0).astype(float), (self.code < 0).astype(float)
        means = [w.T @ share / np.maximum(w.sum(0), 1)[:, None] for w in (yes, no)]
        self.weights = (np.log(np.maximum(means[0], 1e-12)) - np.log(np.maximum(means[1], 1e-12))).T.astype(np.float32)
        self.trust = np.full(self.code.shape, 1 / self.code.shape[1])

    def margins(self, text: str) -> np.ndarray:
        """Mean log odds of every bit."""
        grams = trigrams(text)
        total = np.zeros(self.code.shape[1])
        for start in range(0, len(grams), 1 << 16):
            total += self.weights[grams[start:start + (1 << 16)]].sum(0)
        return total / max(1, len(grams))

    def set_reliability(self, correct: np.ndarray) -> None:
        """``correct``: the share of each language's texts for which each bit came out right."""
        useful = np.maximum(correct - 0.5, 0.01)
        self.trust = useful / useful.sum(1, keepdims=True)

    def decode(self, margins: np.ndarray) -> tuple[str, float, bool]:
        loss = (self.trust * np.logaddexp(0, -EVIDENCE * self.code * margins)).sum(1)
        near = np.exp(loss.min() - loss)
        best = int(loss.argmin())
        score = float(near[best] / near.sum())
        return self.languages[best], score, bool(score < AMBIGUOUS_BELOW)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, False
        return self.decode(self.margins(text))


def _trigram_counts(labelled: DataFrame) -> DataFrame:
    """Occurrences of each trigram by language, summed within each task before the shuffle."""
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                total = totals.setdefault(lang.as_py(), np.zeros(1 << GRAM_BITS, np.int64))
                grams, n = np.unique(trigrams(text.as_py()), return_counts=True)
                total[grams] += n
        for lang, total in totals.items():
            there = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(there), pa.string()),
                                              "gram": pa.array(there, pa.int64()), "n": pa.array(total[there])})

    return (labelled.mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class LanguageModel:
    """A fitted language code as a column expression."""

    def __init__(self, code: LanguageCode, spark):
        self.code = spark.sparkContext.broadcast(code)

    def predict(self, text: Column) -> Column:
        """Struct of ``lang``, ``score`` (0 to 1) and ``ambiguous``.

        Null texts and texts without a letter get ``und`` with score 0, as does every text if
        no language was learned.
        """
        code = self.code

        @F.arrow_udf(PREDICTION)
        def of(texts: pa.Array) -> pa.Array:
            found = [code.value.predict(t.as_py()) for t in texts]
            lang, score, ambiguous = zip(*found) if found else ((), (), ())
            return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                                               pa.array(ambiguous, pa.bool_())], ["lang", "score", "ambiguous"])

        return of(text)


def fit(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row that has a text and a language; other columns are ignored.

    All rows count: trigram counts by language are summed on the executors,
    then each classifier is tried on every training text to learn its reliability.
    Only these totals reach Spark's driver, so the number of languages is limited to ``MAX_LANGUAGES``.
    """
    spark = documents.sparkSession
    labelled = (documents.select(F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text"))
                .where("lang is not null and text is not null"))
    counts = _trigram_counts(labelled).checkpoint()
    languages = [r["lang"] for r in counts.select("lang").distinct().orderBy("lang").limit(MAX_LANGUAGES + 1).collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values; it doesn't hold languages")
    table = np.zeros((len(languages), 1 << GRAM_BITS))
    row_of = {lang: k for k, lang in enumerate(languages)}
    found = counts.toPandas()
    table[found["lang"].map(row_of).to_numpy(int), found["gram"].to_numpy(int)] = found["n"]
    code = LanguageCode(languages, table)
    if len(languages) > 1:
        shared = spark.sparkContext.broadcast(code)

        @F.arrow_udf(T.ArrayType(T.DoubleType()))
        def margins(texts: pa.Array) -> pa.Array:
            return pa.array([shared.value.margins(t.as_py()).tolist() for t in texts], pa.list_(pa.float64()))

        right = (labelled.select("lang", F.posexplode(margins(F.col("text"))).alias("bit", "margin"))
                 .groupBy("lang", "bit").agg(F.avg((F.col("margin") > 0).cast("double")).alias("positive")).collect())
        correct = np.full(code.code.shape, 0.5)
        for r in right:
            k = row_of[r["lang"]]
            correct[k, r["bit"]] = r["positive"] if code.code[k, r["bit"]] > 0 else 1 - r["positive"]
        code.set_reliability(correct)
    return LanguageModel(code, spark)
