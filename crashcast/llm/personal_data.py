"""Personal data in documents: fixed patterns, and a skip-chain conditional random field.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  The field labels every word that holds a digit or ``@``; others can't
belong to these kinds.  It joins neighbouring words and, over any distance, words with the same
letters and digits: each mention with the first one that a pattern found, or with the next
one if there is none.  Loopy message passing carries a pattern's finding to all
other mentions in the document, such as a phone number repeated without its country code.
"""

import itertools
import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1
TRAINING_DOCUMENTS = 4000
MIN_KEY = 6
CERTAIN = 0.6
SETTLED = 1e-3
#: Evidence against all other labels of a pattern's finding; no number of mentions outvotes it.
IMPOSSIBLE = 1e9
PATIENCE = 200
SAMPLE_WORD = 200

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType()), T.StructField("by_pattern", T.BooleanType())])
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                  ("by_pattern", pa.bool_())]))

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
CANDIDATE = re.compile("[0-9@]")


def passes_luhn(digits: str) -> bool:
    """The check digit of payment cards: from the right, every second digit counts double."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str):
    end = before = 0
    while (at := text.find("@", before)) >= 0:
        since = max(end, before)
        start = since + len(text[since:at].rstrip(LOCAL_PART))
        before = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of every match, in order; matches of one kind don't overlap."""
    if not CANDIDATE.search(text):
        return []
    spans = [(start, 0, end) for start, end in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() <= 40 else ""
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def _features(word: str) -> list[bool]:
    """What the spelling of one word says about its label."""
    core = word.strip(".,;:!?()[]{}<>\"'#$%&*")
    digits = _digits(core)
    plain = set(core) <= set("0123456789+-(). ")
    return [True, "@" in core, "@" in core and "." in core.split("@")[-1], plain, core.startswith("+"),
            plain and core.count(".") == 3 and IP.fullmatch(core) is not None, "-" in core, word.startswith("("),
            len(digits) < 4, 4 <= len(digits) < 9, 9 <= len(digits) < 12, 12 <= len(digits) < 20, len(digits) >= 20,
            plain and 12 <= len(digits) < 20 and passes_luhn(digits)]


N_FEATURES = len(_features("0"))
#: Features of words that are an address or a number by themselves, never a part of one.
WHOLE = [1, 5, 11, 12]


def _mention_keys(words: list[str], joined: list[bool]) -> list[tuple | None]:
    """What equal mentions share: the word, or for a short one the word and its neighbour (the next, else the last)."""
    keys = []
    for k, word in enumerate(words):
        after = (0, word, words[k + 1]) if k + 1 < len(words) and joined[k + 1] else ()
        before = (1, words[k - 1], word) if joined[k] else ()
        choices = ((2, word), after, before)
        keys.append(next((c for c in choices if sum(map(len, c[1:])) >= MIN_KEY), None))
    return keys


class Graph:
    """The candidate words of some documents, with their neighbour and same-word links."""

    def __init__(self, texts: list[str]):
        self.document, self.start, self.end, features, self.label = [], [], [], [], []
        self.spans = [pattern_spans(text) for text in texts]
        near, far, unsure = [], [], []
        for d, text in enumerate(texts):
            keys, joined = [], []
            previous, spans = None, sorted((end, start, kind) for start, kind, end in self.spans[d])
            ends = [end for end, _, _ in spans]
            for m in WORD.finditer(text) if CANDIDATE.search(text) else ():
                k = len(self.start)
                core = m[0].strip(".,;:!?[]{}<>\"'#$%&*")
                start = m.start() + m[0].find(core)
                at = bisect_left(ends, m.start() + 1)
                self.label.append(1 + spans[at][2] if at < len(spans) and spans[at][1] < m.end() else 0)
                self.document.append(d)
                self.start.append(start)
                self.end.append(start + len(core))
                features.append(_features(m[0]))
                joined.append(previous is not None and m.start() - previous <= 1)
                if joined[-1]:
                    near.append((k - 1, k))
                previous = m.end()
                keys.append("".join(filter(str.isalnum, core.lower())))
            mentions: dict[tuple, list[int]] = {}
            for k, key in enumerate(_mention_keys(keys, joined), len(self.start) - len(keys)):
                if key:
                    mentions.setdefault(key, []).append(k)
            for same in mentions.values():
                found = [k for k in same if self.label[k]]
                others = [k for k in same if not self.label[k]]
                far += zip(found, found[1:])
                far += [(found[0], k) for k in others] if found else zip(others, others[1:])
                unsure += others if found else []
        self.features = np.array(features, float).reshape(-1, N_FEATURES)
        self.label = np.array(self.label, np.int64)
        self.near, self.far = (np.array(x, np.int64).reshape(-1, 2) for x in (near, far))
        #: Words that no pattern found although it found an equal one, and their neighbours.
        self.unsure = np.zeros(len(self.label), bool)
        self.unsure[np.array(unsure, np.int64)] = True
        beside = self.near[self.unsure[self.near].any(1)].ravel()
        self.unsure[beside[self.label[beside] == 0]] = True


class Field:
    """Weights of the random field: of spellings, of neighbouring labels and of equal words' labels.

    Equal words share one weight for agreeing, whatever the label.
    """

    def __init__(self):
        self.spelling = np.zeros((N_FEATURES, LABELS))
        self.near, self.far = np.zeros((LABELS, LABELS)), np.zeros((LABELS, LABELS))

    def train(self, graph: Graph, steps: int = 400, decay: float = 1e-3) -> "Field":
        """Fit to the patterns' labels by pseudo-likelihood: each label given its neighbours' labels.

        Half of the words hide their spelling, or the patterns' own clues would leave nothing to the links.
        Mentions that only the patterns miss have no known label, so nothing is learned from theirs.
        """
        shown = np.random.default_rng(0).random(len(graph.label)) < 0.5
        features = graph.features * (shown[:, None] | (np.arange(N_FEATURES) == 0))
        n, known = len(graph.label), np.eye(LABELS)[graph.label]
        if not n:
            return self
        known_links = lambda links: links[~graph.unsure[links].any(1)].T
        (a, b), (c, d) = known_links(graph.near), known_links(graph.far)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (self.spelling, self.near, self.far)]
        for step in range(1, steps + 1):
            score = features @ self.spelling
            np.add.at(score, b, self.near[graph.label[a]])
            np.add.at(score, a, self.near[:, graph.label[b]].T)
            np.add.at(score, d, self.far[graph.label[c]])
            np.add.at(score, c, self.far[graph.label[d]])
            score = np.exp(score - score.max(1, keepdims=True))
            off = np.where(graph.unsure[:, None], 0, known - score / score.sum(1, keepdims=True))
            far = np.trace(known[c].T @ off[d] + known[d].T @ off[c]) / LABELS * np.eye(LABELS)
            slopes = (features.T @ off, known[a].T @ off[b] + off[a].T @ known[b], far)
            for w, slope, (first, second) in zip((self.spelling, self.near, self.far), slopes, moments):
                slope = slope / n - decay * w
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                w += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        return self

    def beliefs(self, graph: Graph) -> np.ndarray:
        """Each word's label probabilities by loopy message passing; pattern findings are fixed.

        Messages pass until they settle.  Should some swing in a loop instead, all take
        smaller and smaller steps.
        """
        fixed = graph.label > 0
        local = graph.features @ self.spelling
        local = np.where(fixed[:, None], np.where(np.eye(LABELS)[graph.label] > 0, 0, -IMPOSSIBLE), local)
        source = np.concatenate([graph.near[:, 0], graph.near[:, 1], graph.far[:, 0], graph.far[:, 1]])
        target = np.concatenate([graph.near[:, 1], graph.near[:, 0], graph.far[:, 1], graph.far[:, 0]])
        n, f = len(graph.near), len(graph.far)
        back = np.concatenate([np.arange(n, 2 * n), np.arange(n), 2 * n + np.arange(f, 2 * f), 2 * n + np.arange(f)])
        pair = np.exp(np.stack([self.near, self.near.T, self.far, self.far.T]))
        which = np.repeat([0, 1, 2, 3], [n, n, f, f])
        messages = np.zeros((len(source), LABELS))
        total = local
        for turn in itertools.count() if len(source) else ():
            out = total[source] - messages[back]
            out = np.exp(out - out.max(1, keepdims=True))
            new = np.log(np.einsum("ei,eij->ej", out, pair[which]))
            new -= new.max(1, keepdims=True)
            step = (new - messages) / 2 ** (1 + turn // PATIENCE)
            messages = messages + step
            total = local.copy()
            np.add.at(total, target, messages)
            if np.abs(step).max() < SETTLED:
                break
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)

    def find(self, texts: list[str | None]) -> list[list[dict]]:
        """All spans of each text by start and kind: the patterns' own and those that the field adds.

        Parts of a number are added only if one of them occurs elsewhere in the document too.
        """
        graph = Graph([t or "" for t in texts])
        spans = [[(s, k, e, True) for s, k, e in own] for own in graph.spans]
        if len(graph.label):
            beliefs = self.beliefs(graph)
            best = np.where(beliefs.max(1) >= CERTAIN, beliefs.argmax(1), 0)
            joined = set(map(tuple, graph.near.tolist()))
            whole = (graph.features[:, WHOLE] > 0).any(1)
            again = np.isin(np.arange(len(best)), graph.far)
            runs: list[list[int]] = []
            for k in np.flatnonzero((best > 0) & (graph.label == 0)).tolist():
                before = runs[-1][-1] if runs else -1
                if (before, k) in joined and best[before] == best[k] and not whole[before] and not whole[k]:
                    runs[-1].append(k)
                else:
                    runs.append([k])
            for run in runs:
                if whole[run[0]] or again[run].any():
                    spans[graph.document[run[0]]].append((graph.start[run[0]], int(best[run[0]]) - 1, graph.end[run[-1]], False))
        return [[{"kind": KINDS[k], "start": s, "end": e, "by_pattern": p} for s, k, e, p in sorted(own)]
                for own in spans]


def redacted(text: str, spans: list[dict]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, end = [], 0
    for span in spans:
        if span["start"] >= end:
            parts += [text[end:span["start"]], f"[{span['kind'].upper()}]"]
        end = max(end, span["end"])
    return "".join(parts) + text[end:]


class PersonalData:
    """A trained field as column expressions."""

    def __init__(self, field: Field, spark):
        self.field = spark.sparkContext.broadcast(field)

    def spans(self, text: Column) -> Column:
        """Array of structs ``kind``, ``start``, ``end`` and ``by_pattern``, places in characters; empty for null texts."""
        field = self.field

        @F.arrow_udf(T.ArrayType(SPAN))
        def of(texts: pa.Array) -> pa.Array:
            return pa.array(field.value.find(texts.to_pylist()), ARROW_SPANS)

        return of(text)

    def redact(self, text: Column) -> Column:
        """The text without personal data; null stays null."""
        field = self.field

        @F.arrow_udf(T.StringType())
        def of(texts: pa.Array) -> pa.Array:
            texts = texts.to_pylist()
            return pa.array([None if t is None else redacted(t, s) for t, s in zip(texts, field.value.find(texts))], pa.string())

        return of(text)


def fit(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        training_documents: int = TRAINING_DOCUMENTS) -> PersonalData:
    """Train the field on a bounded sample: the ``training_documents`` rows that come first by a hash of their id.

    Only rows with a digit or ``@`` count; rows whose ids are equal or missing go by their
    words.  The patterns label the sample.  Only words with a digit or ``@`` reach
    Spark's driver, each cut to ``SAMPLE_WORD`` characters.  Without any such word the
    weights stay zero and only the patterns find something.
    """
    keyed = documents.select(F.xxhash64(F.col(f"`{id_col}`")).alias("h"), F.col(f"`{text_col}`").alias("text"))

    @F.arrow_udf(T.StringType())
    def candidates(texts: pa.Array) -> pa.Array:
        return pa.array([_excerpt(t.as_py() or "") for t in texts], pa.string())

    chosen = (keyed.where(F.col("text").rlike("[0-9@]")).select("h", candidates(F.col("text")).alias("text"))
              .orderBy("h", "text").limit(training_documents))
    texts = [r["text"] for r in chosen.collect()]
    return PersonalData(Field().train(Graph(texts)), documents.sparkSession)


def _excerpt(text: str) -> str:
    """The candidate words, with a letter in place of what lies between those that aren't neighbours."""
    parts, end = [], 0
    for m in WORD.finditer(text):
        parts.append(" " if m.start() - end <= 1 else " x ")
        parts.append(m[0][:SAMPLE_WORD])
        end = m.end()
    return "".join(parts)
