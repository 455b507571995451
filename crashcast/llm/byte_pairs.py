"""Byte-pair encoding of texts into token ids, and back.

A text is cut into pieces at the vocabulary's special tokens and by the
byte-level split pattern.  A piece starts as single bytes.  An array holds its
parts and the merge rank of every adjacent pair.  The smallest rank is found by
scanning, its boundary is deleted and the neighbouring ranks are refreshed,
until no pair can merge.  Short pieces of a batch do this side by side in
one matrix; long ones keep their ranks in a heap, so that they take no
quadratic time.
"""

import functools
import heapq
import json
import re
from collections import defaultdict
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHORT = 48
REMEMBERED = 300_000
NO_MERGE = np.iinfo(np.int32).max


@functools.cache
def split_pattern(last: int) -> re.Pattern:
    """The byte-level split pattern for texts whose letters lie at or below code point ``last``.

    It takes contractions, then words, numbers and other symbols with the space before them, then
    white space.  The standard library's patterns are several times faster than Unicode
    properties, so the classes are written out as ranges.
    """
    letters = "".join(map(chr, [*range(0xD800), *range(0xE000, last + 1)]))
    L, N, S = ("".join(f"{re.escape(m[0])}-{re.escape(m[-1])}" for m in regex.findall(p + "+", letters))
               for p in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+")


BEYOND_FIRST_PLANE = re.compile("[\U00010000-\U0010FFFF]")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairs:
    """Merge rules and token bytes of one vocabulary file; encodes and decodes in memory."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        byte_of = _byte_letters()
        ids = content["model"]["vocab"]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.size = max([*ids.values(), *special.values()]) + 1
        self.tokens = [b""] * self.size
        for token, i in ids.items():
            self.tokens[i] = token.encode() if token in special else bytes(byte_of[c] for c in token)
        for token, i in special.items():
            self.tokens[i] = token.encode()
        self.special = special
        self.byte_ids = np.zeros(256, np.int32)
        for letter, byte in byte_of.items():
            self.byte_ids[byte] = ids[letter]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        self._forget()

    def _forget(self) -> None:
        """Start with no remembered pieces: numbers of pieces, and by number the ids' count and place."""
        self.number = defaultdict(count().__next__)
        self.counts, self.starts, self.values = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("number", "counts", "starts", "values")}

    def __setstate__(self, state):
        self.__dict__ |= state
        self._forget()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids; ``NO_MERGE`` where there is none or an id is -1."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.ranks[at], NO_MERGE)

    def _short(self, pieces: list[bytes]) -> np.ndarray:
        """Ids of pieces of at most ``SHORT`` bytes, one row for each, filled up with -1."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max()) + 1
        filled = np.arange(width) < lengths[:, None]
        parts = np.full((len(pieces), width), -1, np.int32)
        parts[filled] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full((len(pieces), width), NO_MERGE, np.int32)
        ranks[:, :-1] = self._rank(parts[:, :-1], parts[:, 1:])
        columns, done = np.arange(width), np.arange(len(pieces))
        result = np.full((len(pieces), width), -1, np.int32)
        while len(done):
            at = ranks.argmin(1)
            row = np.arange(len(done))
            best = ranks[row, at]
            over = best == NO_MERGE
            if over.any():
                result[done[over]] = parts[over]
                done, parts, ranks, at, best = done[~over], parts[~over], ranks[~over], at[~over], best[~over]
                row = np.arange(len(done))
                if not len(done):
                    break
            shifted = np.minimum(columns + (columns > at[:, None]), width - 1)
            parts, ranks = np.take_along_axis(parts, shifted, 1), np.take_along_axis(ranks, shifted, 1)
            parts[row, at] = self.merged[best]
            ranks[row, at] = self._rank(parts[row, at], parts[row, np.minimum(at + 1, width - 1)])
            before = at > 0
            row, at = row[before], at[before]
            ranks[row, at - 1] = self._rank(parts[row, at - 1], parts[row, at])
        return result

    def _long(self, piece: bytes) -> list[int]:
        """Ids of one long piece, with its ranks in a heap."""
        parts = self.byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = self._rank(parts[:-1], parts[1:])
        heap = [(int(r), k) for k, r in enumerate(ranks) if r != NO_MERGE]
        heapq.heapify(heap)
        current, parts = [*ranks.tolist(), NO_MERGE], parts.tolist()
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rank_of = dict(zip(self.keys.tolist(), self.ranks.tolist())) if len(heap) > 4096 else None

        def refresh(k: int) -> None:
            n = after[k]
            if n >= len(parts):
                current[k] = NO_MERGE
                return
            if rank_of is not None:
                current[k] = rank_of.get(parts[k] * self.size + parts[n], NO_MERGE)
            else:
                current[k] = int(self._rank(np.array([parts[k]]), np.array([parts[n]]))[0])
            if current[k] != NO_MERGE:
                heapq.heappush(heap, (current[k], k))

        while heap:
            rank, k = heapq.heappop(heap)
            if parts[k] < 0 or current[k] != rank:
                continue
            gone = after[k]
            parts[k], parts[gone] = int(self.merged[rank]), -1
            after[k] = after[gone]
            if after[k] < len(parts):
                before[after[k]] = k
            refresh(k)
            if before[k] >= 0:
                refresh(before[k])
        return [p for p in parts if p >= 0]

    def _learn(self, pieces: list[str]) -> None:
        """Encode and remember pieces that have just been numbered."""
        found = {}
        raw = [p.encode() for p in pieces]
        sizes = np.array([len(p) for p in raw])
        for k in np.flatnonzero(sizes > SHORT):
            found[k] = self._long(raw[k])
        found |= {k: [self.special[p]] for k, p in enumerate(pieces) if p in self.special}
        counts = np.array([len(found.get(k, ())) for k in range(len(pieces))]) if found else np.zeros(len(pieces), int)
        rows = []
        for low in range(0, SHORT, 6):
            group = np.flatnonzero((sizes > low) & (sizes <= low + 6) & (counts == 0))
            for some in np.array_split(group, len(group) // (1 << 14) + 1):
                if len(some):
                    ids = self._short([raw[k] for k in some])
                    counts[some] = (ids >= 0).sum(1)
                    rows.append((some, ids))
        starts = np.cumsum(counts) - counts
        values = np.empty(int(counts.sum()), np.int32)
        for some, ids in rows:
            there = ids >= 0
            values[(starts[some][:, None] + np.arange(ids.shape[1]))[there]] = ids[there]
        for k, ids in found.items():
            values[starts[k]:starts[k] + len(ids)] = ids
        self.starts = np.concatenate([self.starts, starts + len(self.values)])
        self.counts = np.concatenate([self.counts, counts])
        self.values = np.concatenate([self.values, values])

    def _pieces(self, text: str) -> list[str]:
        pattern = split_pattern(0x10FFFF if BEYOND_FIRST_PLANE.search(text) else 0xFFFF)
        if not any(token in text for token in self.special):
            return pattern.findall(text)
        longest_first = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        return [piece for part in re.split(f"({longest_first})", text)
                for piece in ([part] if part in self.special else pattern.findall(part))]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the places where each text's ids begin and end.

        Null and empty texts have none.
        """
        if len(self.number) > REMEMBERED:
            self._forget()
        numbers, ends, before = [], [0], len(self.number)
        for text in texts:
            pieces = self._pieces(text or "")
            numbers.append(np.fromiter(map(self.number.__getitem__, pieces), np.int64, len(pieces)))
            ends.append(ends[-1] + len(pieces))
        if len(self.number) > before:
            self._learn(list(islice(reversed(self.number), len(self.number) - before))[::-1])
        numbers = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        counts = self.counts[numbers]
        upto = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(self.starts[numbers] - upto[:-1], counts) + np.arange(upto[-1])
        return self.values[places], upto[ends]

    def decode(self, ids: list[int]) -> str:
        """Text of token ids, special tokens included; bytes that are not UTF-8 become U+FFFD."""
        return b"".join([self.tokens[i] for i in ids]).decode("utf-8", "replace")


class Codec:
    """Columns that encode and decode with one vocabulary file.

    The file is read once, where the job starts, and its rules are sent to the
    executors; a vocabulary is a fixed table of tokens that doesn't grow with the data.
    """

    GROUP_CHARS = 4_000_000

    def __init__(self, spark: SparkSession, path: str):
        self.rules = spark.sparkContext.broadcast(BytePairs(path))

    def encode(self, text: Column) -> Column:
        """``array<int>`` of token ids; empty for null and empty texts."""
        rules, most = self.rules, self.GROUP_CHARS

        def groups(texts):
            group, chars = [], 0
            for text in texts:
                text = text.as_py()
                group.append(text)
                chars += len(text or "")
                if chars > most:
                    yield group
                    group, chars = [], 0
            yield group

        @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
        def of(texts: pa.Array) -> pa.Array:
            done = [rules.value.encode(group) for group in groups(texts)]
            values = pa.array(np.concatenate([ids for ids, _ in done]), pa.int32())
            ends = np.cumsum(np.concatenate([[0], *(np.diff(upto) for _, upto in done)]))
            kind = pa.list_(pa.field("element", pa.int32(), False))
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, type=kind)

        return of(text)

    def decode(self, ids: Column) -> Column:
        """Text of an ``array<int>`` column of token ids; null stays null."""
        rules = self.rules

        @F.arrow_udf(T.StringType())
        def of(lists: pa.Array) -> pa.Array:
            return pa.array([None if x is None or not x.is_valid else
                             rules.value.decode(x.values.to_numpy(zero_copy_only=False).tolist())
                             for x in lists], pa.string())

        return of(ids)
