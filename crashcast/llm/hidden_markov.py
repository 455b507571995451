"""A hidden Markov language model over words.

Latent states emit frequent words and classes of the others, and a class emits its words by their share in
the training texts.  The probability of a text is therefore that of its classes, summed over
all paths of states by the scaled forward recursion, times its words' shares.
Baum-Welch passes add up expected counts on the executors.  The vocabulary,
which grows with the corpus, stays a distributed table that is joined to the texts.
"""

from collections import Counter, defaultdict
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.sources.workspace import stored

STATES = 8
CLASSES = 1 << 13
END = CLASSES
#: Training ends when a pass raises the log10 likelihood by less than this for each token.
SETTLED = 0.001
FREQUENT_WORDS = 100_000
#: Frequent words seen this often have emissions of their own; rarer ones tell too little, and stand for unseen words.
OWN_COUNT = 5
GROUP_TOKENS = 800_000
COUNTER_WORDS = 300_000
#: Tokens of a long text that are taken at once; the state is carried on to the next part.
PART = 50_000


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def classes_of(words: list[bytes], own: dict[bytes, int] | None = None) -> np.ndarray:
    """Class number of every word, and of the end that follows them; words in ``own`` have the number given there."""
    if not own:
        return np.append(np.fromiter(map(crc32, words), np.uint32, len(words)) % CLASSES, END).astype(np.int64)
    found = list(map(own.get, words))
    return np.array([crc32(w) % CLASSES if k is None else k for k, w in zip(found, words)] + [END], np.int64)


class Steps:
    """Sequences side by side, longest first, laid out step by step.

    ``seen`` holds the classes of all sequences at the first step, then of those that
    reach the second, and so on; step ``t`` lies between ``cut[t]`` and ``cut[t + 1]``.
    """

    def __init__(self, sequences: list[np.ndarray]):
        sizes = np.array([len(s) for s in sequences])
        self.order = np.argsort(-sizes, kind="stable")
        sizes = sizes[self.order]
        step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.active = np.bincount(step)
        self.cut = [0, *np.cumsum(self.active).tolist()]
        self.seen = np.empty(len(step), np.int64)
        self.seen[np.array(self.cut)[step] + np.repeat(np.arange(len(sizes)), sizes)] = np.concatenate([sequences[k] for k in self.order])
        self.sequence = np.arange(len(step)) - np.repeat(self.cut[:-1], self.active)


class HiddenMarkov:
    """Start, transition and emission probabilities; emissions have one row for each class, the end and each word of its own."""

    def __init__(self, seed: int = 0, own_words: int = 0):
        rng = np.random.default_rng(seed)
        self.start = np.full(STATES, 1 / STATES)
        self.move = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
        self.emit = rng.random((CLASSES + 1 + own_words, STATES)) + 0.5
        self.emit /= self.emit.sum(0)

    def _forward(self, steps: Steps, emitted: np.ndarray, first: np.ndarray, keep: bool) -> tuple[np.ndarray, np.ndarray]:
        """Scaled forward probabilities (of the last step only, if they aren't to be kept) and scales of every token."""
        alphas = np.empty_like(emitted) if keep else None
        move, first = self.move.astype(emitted.dtype), first.astype(emitted.dtype)
        scales, ones, alpha = np.empty(len(emitted), emitted.dtype), np.ones(STATES, emitted.dtype), None
        for lo, hi in pairwise(steps.cut):
            alpha = np.multiply(first if alpha is None else alpha[:hi - lo] @ move, emitted[lo:hi], out=alphas[lo:hi] if keep else None)
            alpha /= np.dot(alpha, ones, out=scales[lo:hi])[:, None]
        return alphas if keep else alpha, scales

    def _along(self, parts: list[np.ndarray]) -> tuple[list[np.ndarray], float]:
        """Forward state at the end of every part of one sequence, and its log10 likelihood."""
        ends, total = [], 0.0
        for part in parts:
            steps = Steps([part])
            alpha, scales = self._forward(steps, self.emit[steps.seen], ends[-1] @ self.move if ends else self.start, keep=False)
            ends.append(alpha[0])
            total += float(np.log10(scales).sum())
        return ends, total

    def log10_probability(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Exact likelihood of every sequence of classes."""
        if len(sequences) == 1:
            return np.array([self._along(_parts(sequences[0]))[1]])
        steps = Steps(sequences)
        _, scales = self._forward(steps, self.emit[steps.seen], self.start, keep=False)
        result = np.empty(len(sequences))
        result[steps.order] = np.bincount(steps.sequence, np.log10(scales), len(sequences))
        return result

    def expected(self, sequences: list[np.ndarray], precision=np.float64) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected counts of starts, moves and emissions over some sequences, and their log10 likelihood.

        A long sequence alone is taken part by part, from its end; the forward state at each cut is found beforehand.
        Single ``precision`` is enough for training, as every step is scaled and sums are double.
        """
        parts = _parts(sequences[0]) if len(sequences) == 1 else []
        if len(parts) < 2:
            return self._expected(sequences, self.start, np.ones(STATES), precision)[:4]
        ends, _ = self._along(parts[:-1])
        moves, emitted, likelihood, after = 0, 0, 0.0, np.ones(STATES)
        for k in range(len(parts) - 1, -1, -1):
            start, m, e, found, ahead = self._expected([parts[k]], ends[k - 1] @ self.move if k else self.start, after, precision)
            moves, emitted, likelihood = moves + m, emitted + e, likelihood + found
            if k:
                moves = moves + np.outer(ends[k - 1], ahead) * self.move
                after = self.move @ ahead
        return start, moves, emitted, likelihood

    def _expected(self, sequences: list[np.ndarray], first: np.ndarray, after: np.ndarray, precision):
        """:meth:`expected`, with the states expected at the first token and what follows the last; and what the first token and all later ones tell."""
        steps = Steps(sequences)
        ahead = self.emit.astype(precision)[steps.seen]
        alphas, scales = self._forward(steps, ahead, first, keep=True)
        ahead /= scales[:, None]
        betas, back, moves = np.tile(after.astype(precision), (len(alphas), 1)), self.move.T.astype(precision, "C"), np.zeros((STATES, STATES))
        for before, lo, hi in zip(steps.cut[-3::-1], steps.cut[-2::-1], steps.cut[::-1]):
            ahead[lo:hi] *= betas[lo:hi]
            np.dot(ahead[lo:hi], back, out=betas[before:before + hi - lo])
            moves += alphas[before:before + hi - lo].T @ ahead[lo:hi]
        alphas *= betas
        emitted = np.stack([np.bincount(steps.seen, of_state, len(self.emit)) for of_state in np.ascontiguousarray(alphas.T)], 1)
        return alphas[:steps.cut[1]].sum(0, dtype=float), moves * self.move, emitted, float(np.log10(scales).sum(dtype=float)), ahead[0] * betas[0]

    def updated(self, start: np.ndarray, moves: np.ndarray, emitted: np.ndarray) -> "HiddenMarkov":
        """The model that fits these counts, smoothed towards even moves and the classes' overall shares."""
        new = HiddenMarkov()
        new.start = (start + 0.1) / (start + 0.1).sum()
        new.move = (moves + 0.1) / (moves + 0.1).sum(1, keepdims=True)
        overall = emitted.sum(1, keepdims=True) + 0.5
        smoothed = emitted + 20 * overall / overall.sum()
        new.emit = smoothed / smoothed.sum(0)
        return new


def _parts(sequence: np.ndarray) -> list[np.ndarray]:
    return [sequence[at:at + PART] for at in range(0, len(sequence), PART)]


def _groups(sequences):
    """Lists of ``(position, sequence)`` of similar length, up to about ``GROUP_TOKENS`` tokens together; one longer than ``PART`` is alone."""
    waiting, sizes = defaultdict(list), Counter()
    for k, sequence in enumerate(sequences):
        width = len(sequence).bit_length()
        waiting[width].append((k, sequence))
        sizes[width] += len(sequence)
        if sizes[width] > GROUP_TOKENS or len(sequence) > PART:
            if len(sequence) > PART:
                yield [waiting[width].pop()]
                sizes[width] -= len(sequence)
            else:
                yield waiting.pop(width)
                sizes[width] = 0
    yield from filter(None, waiting.values())


def encoded(texts: DataFrame, own: dict[bytes, int]) -> DataFrame:
    """``texts`` stored with ``classes`` (32-bit numbers) and ``rare`` (the words not in ``own``) in place of column ``text``.

    Training and scoring both read this table, so that every text is split and looked up once.
    """
    shared = texts.sparkSession.sparkContext.broadcast(own)

    @F.arrow_udf("struct<classes: binary, rare: array<binary>>")
    def of(texts: pa.Array) -> pa.Array:
        own, classes, rare = shared.value, [], []
        for text in texts:
            words = words_of(text.as_py())
            found = classes_of(words, own)
            classes.append(found.astype(np.int32).tobytes())
            rare.append([words[k] for k in np.flatnonzero(found < END)])
        return pa.StructArray.from_arrays([pa.array(classes, pa.binary()), pa.array(rare, pa.list_(pa.binary()))], ["classes", "rare"])

    kept = [c for c in texts.columns if c != "text"]
    return stored(texts.select(*kept, of("text").alias("t")).select(*kept, "t.*").withColumn("row", F.monotonically_increasing_id()), "word-classes")


def baum_welch_pass(model: HiddenMarkov, sequences: DataFrame) -> tuple[HiddenMarkov, float]:
    """One pass over column ``classes``: the next model, and the log10 likelihood under the given one.

    Every task adds up its expected counts, then Spark sums those of the tasks.
    """
    shared = sequences.sparkSession.sparkContext.broadcast(model)
    names, size = [f"s{k}" for k in range(STATES)], len(model.emit)

    def count(batches):
        total = np.zeros((size + 2 + STATES, STATES))
        for group in _groups(np.frombuffer(c.as_py(), np.int32) for batch in batches for c in batch["classes"]):
            start, moves, emitted, likelihood = shared.value.expected([sequence for _, sequence in group], np.float32)
            total[:size] += emitted
            total[size] += start
            total[size + 1:-1] += moves
            total[-1, 0] += likelihood
        there = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(there), *(pa.array(total[there, k]) for k in range(STATES))], ["at", *names])

    sums = (sequences.select("classes").mapInArrow(count, ", ".join(["at long", *(f"{n} double" for n in names)]))
            .groupBy("at").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
    total = np.zeros((size + 2 + STATES, STATES))
    total[sums["at"].to_numpy(int)] = sums[names].to_numpy()
    return model.updated(total[size], total[size + 1:-1], total[:size]), total[-1, 0]


def trained(model: HiddenMarkov, sequences: DataFrame, tokens: int) -> HiddenMarkov:
    """Pass over all sequences until their likelihood settles."""
    before = -np.inf
    while True:
        model, likelihood = baum_welch_pass(model, sequences)
        if likelihood - before < SETTLED * tokens:
            return model
        before = likelihood


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in column ``text``; words are pre-aggregated within each task."""
    def count(batches):
        words: Counter = Counter()

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                words.update(words_of(text.as_py()))
                if len(words) > COUNTER_WORDS:
                    yield rows()
                    words.clear()
        yield rows()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def scores(documents: DataFrame, training: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model learned from the rows for which the SQL condition ``training`` holds.

    Returns per row: the id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (smoothed single-token log10 probability) and
    ``score`` (the model's log10 probability).  Null and empty texts are an end alone.

    Every pass of training uses every training row.  The ``FREQUENT_WORDS``
    commonest words' counts are sent to the executors and the others' are joined, so no word of the join is hot.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.expr(training), F.lit(False)).alias("learn"), F.col(f"`{text_col}`").alias("text"))
    counts = stored(word_counts(texts.where("learn")), "word-counts")
    shares = (counts.groupBy((F.crc32("word") % CLASSES).alias("class"))
              .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).toPandas())
    in_class = np.full(CLASSES + 1, 0.5)
    in_class[shares["class"].to_numpy(int)] += shares["n"].to_numpy(float) + 0.5 * shares["v"].to_numpy(float)
    frequent = counts.where(F.col("n") >= OWN_COUNT).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    own = {bytes(r["word"]): END + 1 + k for k, r in enumerate(frequent)}
    alone = np.array([r["n"] + 0.5 for r in frequent])
    in_class -= np.bincount(classes_of(list(own))[:-1], alone, CLASSES + 1)
    in_class = np.append(in_class, alone)

    read = encoded(texts, own)
    ends = read.where("learn").count()
    total, distinct = int(shares["n"].sum()) + ends, int(shares["v"].sum()) + (ends > 0)
    model = HiddenMarkov(own_words=len(own))
    if ends:
        model = trained(model, read.where("learn"), total)
    shared = spark.sparkContext.broadcast((model, np.log10(in_class)))

    @F.arrow_udf("struct<n_tokens: long, n_frequent: long, classes: double, frequent: double>")
    def of(batch: pa.Array) -> pa.Array:
        model, in_class = shared.value
        found = np.zeros((4, len(batch)))
        for group in _groups(np.frombuffer(c.as_py(), np.int32) for c in batch):
            for (k, sequence), p in zip(group, model.log10_probability([sequence for _, sequence in group])):
                logs, alone = in_class[sequence[:-1]], sequence[:-1] > END
                found[:, k] = len(sequence), alone.sum(), p - logs.sum(), logs[alone].sum()
        return pa.StructArray.from_arrays([pa.array(found[0].astype(int)), pa.array(found[1].astype(int)), pa.array(found[2]), pa.array(found[3])],
                                          ["n_tokens", "n_frequent", "classes", "frequent"])

    others = (read.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
              .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("others"), F.count("n").alias("n_others")))
    seen_end = 1 if ends else 0
    words = F.col("frequent") + F.coalesce("others", F.lit(0.0))
    base = words + float(np.log10(ends + 0.5)) - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))
    return (read.select("id", "row", of("classes").alias("t")).select("id", "row", "t.*").join(others, "row", "left")
            .select(F.col("id").alias(id_col), "n_tokens",
                    (F.col("n_frequent") + F.coalesce("n_others", F.lit(0)) + seen_end).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
                    (words + F.col("classes")).alias("score")))
