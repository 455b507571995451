"""Benchmark passages in documents, with a few edits, by the q-gram lemma.

A passage of ``m`` characters that occurs with at most ``k`` edits keeps at least
``m + 1 - q (k + 1)`` of its q-grams, on neighbouring diagonals (place in the
document less place in the passage).  Shared q-grams are counted in overlapping
bands of diagonals.  Bands that reach the bound are verified by an alignment
that stays within the band.

Passages too short for this are looked up as they are, between word boundaries.  Long ones are
also searched in overlapping pieces, each with its own budget, so that a document that
copies a large part of one is found.

Texts are compared in lower case with single spaces.  Starts and ends are places in that form.
"""

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

Q = 10
EDIT_RATE = 0.08
MIN_CHARS = 20
PIECE_CHARS = 200
PIECES_FROM_CHARS = 400
LEAST_SHARE = 0.5
BLOCK_CHARS = 4_000_000
DOCUMENT_WINDOW = 1 << 20
FILTER_BITS = 22
NO_LETTER = 0xFFFFFFFF
BASE = np.array([0x9E3779B97F4A7C15], np.uint64)


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(letters: np.ndarray) -> np.ndarray:
    """Polynomial hash of every ``Q`` letters, by joining the hashes of shorter runs."""
    runs, length, power = letters.astype(np.uint64) + np.uint64(1), 1, BASE
    result, covered = None, 0
    rest = Q
    while rest:
        if rest & 1:
            part = runs[covered:]
            if result is None:
                result = part
            else:
                n = min(len(result), len(part))
                result = result[:n] * power + part[:n]
            covered += length
        rest >>= 1
        if rest:
            runs = runs[:-length] * power + runs[length:] if len(runs) > length else runs[:0]
            power, length = power * power, 2 * length
    n = max(0, len(letters) - Q + 1)
    return (result[:n] ^ result[:n] >> np.uint64(29)) * BASE


def pieces(length: int) -> list[tuple[int, int]]:
    """Starts and ends of the overlapping pieces in which a long passage is searched; none for others."""
    if length < PIECES_FROM_CHARS:
        return []
    starts = list(range(0, length - PIECE_CHARS, PIECE_CHARS // 2)) + [length - PIECE_CHARS]
    return [(at, at + PIECE_CHARS) for at in starts]


class ShortPassages:
    """Passages of fewer than ``MIN_CHARS`` characters, found as they are between word boundaries."""

    def __init__(self, items: list[tuple]):
        """``items``: pairs of a number and a text in normal form."""
        self.items: dict[str, list[int]] = {}
        for k, text in items:
            self.items.setdefault(text, []).append(k)
        self.automaton = ahocorasick.Automaton()
        for text in self.items:
            self.automaton.add_word(text, text)
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """First place of every passage in a text."""
        found = {}
        for last, passage in self.automaton.iter(text) if self.items else ():
            start, end = last + 1 - len(passage), last + 1
            if passage in found or _inside_word(text, start) or _inside_word(text, end):
                continue
            found[passage] = start, end
        return {k: place for passage, place in found.items() for k in self.items[passage]}


def _inside_word(text: str, at: int) -> bool:
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


class Passages:
    """An index of some benchmark passages: the q-grams of long ones and their pieces, and the short ones as they are."""

    def __init__(self, items: list[tuple]):
        """``items``: pairs of id and text in normal form, none of them empty."""
        self.ids = [i for i, _ in items]
        self.sizes = [len(text) for _, text in items]
        self.short = ShortPassages([(k, text) for k, (_, text) in enumerate(items) if len(text) < MIN_CHARS])
        #: Item, start and text of everything that is searched by q-grams.
        self.parts = [(k, 0, text) for k, (_, text) in enumerate(items) if len(text) >= MIN_CHARS]
        self.parts += [(k, lo, text[lo:hi]) for k, (_, text) in enumerate(items) for lo, hi in pieces(len(text))]
        if self.parts:
            self._index([text for _, _, text in self.parts])

    def _index(self, texts: list[str]) -> None:
        self.letters = [_letters(text) for text in texts]
        sizes = np.array([len(x) for x in self.letters], np.int64)
        self.longest = int(sizes.max())
        self.edits = np.minimum((EDIT_RATE * sizes).astype(np.int64), sizes // Q - 1)
        self.bound = sizes + 1 - Q * (self.edits + 1)
        hashes = [gram_hashes(x) for x in self.letters]
        every = np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        self.grams, self.first, self.many = np.unique(every[order], return_index=True, return_counts=True)
        self.part = np.repeat(np.arange(len(texts)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([np.arange(len(h)) for h in hashes])[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[(self.grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True

    def _bands(self, letters: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a part and the first diagonal of a band that holds enough shared q-grams."""
        if len(letters) < Q:
            return set()
        hashes = gram_hashes(letters)
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        k = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        same = self.grams[k] == hashes[at]
        at, k = at[same], k[same]
        if len(at) < self.bound.min():
            return set()
        upto = np.cumsum(self.many[k])
        index = np.repeat(self.first[k] - upto + self.many[k], self.many[k]) + np.arange(upto[-1] if len(upto) else 0)
        part = self.part[index]
        enough = np.bincount(part, minlength=len(self.parts)) >= self.bound
        keep = enough[part]
        if not keep.any():
            return set()
        part = part[keep]
        diagonal = np.repeat(at, self.many[k])[keep] - self.place[index][keep]
        width = self.edits[part] + 1
        band = diagonal // width
        total: Counter = Counter()
        for lower in (band, band - 1):
            keys, counts = np.unique(np.stack([part, lower], 1), axis=0, return_counts=True)
            total.update(dict(zip(map(tuple, keys.tolist()), counts.tolist())))
        return {(i, b * (int(self.edits[i]) + 1)) for (i, b), n in total.items() if n >= self.bound[i]}

    def _align(self, letters: np.ndarray, part: int, first: int) -> tuple[int, int, int] | None:
        """Fewest edits with which the part ends on a diagonal near the band, with start and end; none above the budget.

        Holds one row of the alignment at a time.
        """
        passage, most = self.letters[part], int(self.edits[part])
        diagonals = np.arange(first - most, first + 3 * most + 2)
        width, steps = len(diagonals), np.arange(len(diagonals))
        low, high = first - most, first - most + width + len(passage)
        inside = letters[max(0, low):max(0, high)]
        around = np.full(high - low, NO_LETTER, np.uint32)
        around[max(0, -low):max(0, -low) + len(inside)] = inside
        cost = np.where((diagonals >= 0) & (diagonals <= len(letters)), 0, most + 1)
        start = diagonals.copy()
        missing, origin = np.full(width, most + 2), np.zeros(width, np.int64)
        for k, letter in enumerate(passage):
            matched = cost + (around[k:k + width] != letter)
            missing[:-1], origin[:-1] = cost[1:] + 1, start[1:]
            best = np.minimum(matched, missing)
            origin = np.where(matched <= missing, start, origin)
            source = np.minimum.accumulate((best - steps) * width + steps) % width
            cost, start = best[source] + steps - source, origin[source]
        end = np.clip(diagonals + len(passage), 0, len(letters))
        k = int(cost.argmin())
        if cost[k] > most:
            return None
        return int(cost[k]), int(start[k]), int(end[k])

    def _find_parts(self, text: str) -> dict[int, tuple[int, int, int]]:
        """The best occurrence of every part within its edit budget: edits, start and end.

        A very long text is searched in windows that overlap by the longest part and its budget.
        """
        letters = _letters(text)
        best: dict[int, tuple] = {}
        overlap = 2 * self.longest
        step = max(DOCUMENT_WINDOW, overlap)
        for offset in range(0, max(1, len(letters) - overlap), step):
            window = letters[offset:offset + step + overlap]
            for part, first in sorted(self._bands(window)):
                if part in best and best[part][0] == 0:
                    continue
                passage = self.parts[part][2]
                at = text.find(passage, offset, offset + step + overlap)
                if at >= 0:
                    best[part] = 0, at, at + len(passage)
                elif found := self._align(window, part, first):
                    edits, start, end = found
                    found = edits, start + offset, end + offset
                    best[part] = min(best.get(part, found), found)
        return best

    def find(self, text: str | None) -> list[dict]:
        """Every item found, by item: its ``share`` in the text, and ``edits``, ``start`` and ``end`` of that match.

        An item is found whole, within its edit budget, or by pieces that cover ``LEAST_SHARE`` of it or more.
        Then the edits are those of all found pieces, and the match reaches from the first to the last.
        """
        text = normalised(text)
        whole = {k: (1.0, 0, *place) for k, place in self.short.find(text).items()}
        some: dict[int, list] = {}
        for part, (edits, start, end) in sorted(self._find_parts(text).items()) if self.parts else ():
            item, lo, passage = self.parts[part]
            if len(passage) == self.sizes[item]:
                whole[item] = 1.0, edits, start, end
            elif item not in whole:
                some.setdefault(item, []).append((lo, edits, start, end))
        for item, found in some.items():
            covered = reached = 0
            for lo, *_ in found:
                covered += lo + PIECE_CHARS - max(lo, reached)
                reached = lo + PIECE_CHARS
            if covered >= LEAST_SHARE * self.sizes[item]:
                _, edits, starts, ends = zip(*found)
                whole[item] = covered / self.sizes[item], sum(edits), min(starts), max(ends)
        return [{"item_id": self.ids[i], "edits": e, "start": s, "end": t, "share": share}
                for i, (share, e, s, t) in sorted(whole.items())]


def passage_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[Passages]:
    """The benchmark in indexes of at most ``BLOCK_CHARS`` characters and one item more.

    Null items and those without a word are left out.
    """
    items, chars = [], 0
    for row in benchmark.select(id_col, text_col).toLocalIterator():
        text = normalised(row[1])
        if text:
            items.append((row[0], text))
            chars += len(text)
        if chars > BLOCK_CHARS:
            yield Passages(items)
            items, chars = [], 0
    if items:
        yield Passages(items)


def passages_found(text: Column, block: Passages, item_type: T.DataType, spark) -> Column:
    """Array of structs: ``item_id``, ``edits``, ``start``, ``end`` and ``share`` of each of the block's items in a text."""
    shared = spark.sparkContext.broadcast(block)
    kind = T.ArrayType(T.StructType([T.StructField("item_id", item_type), T.StructField("edits", T.LongType()),
                                     T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                                     T.StructField("share", T.DoubleType())]))
    arrow_kind = to_arrow_type(kind)

    @F.arrow_udf(kind)
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.find(t.as_py()) for t in texts], arrow_kind)

    return of(text)


def contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id") -> DataFrame:
    """Every document and benchmark item found in it, with the fewest ``edits``, where that match lies and the ``share`` of the item in it.

    The benchmark is a stated set of queries.  It is taken in blocks of bounded size, each sent to
    the executors and held against all documents.  An item found several times in a
    document gives one row.  Repeated documents or items give their rows again.
    """
    spark = documents.sparkSession
    item_type = benchmark.schema[item_col].dataType
    empty = T.StructType([T.StructField(id_col, documents.schema[id_col].dataType), T.StructField(item_col, item_type),
                          *(T.StructField(c, T.LongType()) for c in ("edits", "start", "end")), T.StructField("share", T.DoubleType())])
    result = spark.createDataFrame([], empty)
    for block in passage_blocks(benchmark, item_col):
        found = documents.select(F.col(f"`{id_col}`").alias("id"),
                                 F.explode(passages_found(F.col(f"`{text_col}`"), block, item_type, spark)).alias("m"))
        result = result.union(found.select("id", "m.item_id", "m.edits", "m.start", "m.end", "m.share"))
    return result


def without_contaminated(documents: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, all columns unchanged."""
    item_type = benchmark.schema["item_id"].dataType
    for block in passage_blocks(benchmark):
        found = passages_found(F.col(f"`{text_col}`"), block, item_type, documents.sparkSession)
        documents = documents.where(F.size(found) == 0)
    return documents
