"""Removal of passages that repeat anywhere in a corpus, exact to the byte.

A byte goes if some string of ``LENGTH`` bytes around it also starts elsewhere.  All
starts together would be far too many to sort, so each is filed under one q-gram of its string, the
one with the smallest hash.  Equal strings share that q-gram, and neighbouring starts
mostly do too, so that a segment of text stands for about seventy starts.

1. Segments are put in buckets by their q-gram.  Those alone in a bucket hold nothing repeated.
2. A segment that occurs twice as a whole is repeated as a whole.
3. Different segments of one bucket are compared by bucket-pointer refinement.
   Their starts are sorted by the first bytes.  Then each bucket is refined by the bucket pointers
   found at later offsets, which doubles the compared length with every round.
"""

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.sources.workspace import stored

LENGTH = 200
Q = 64
PLACE_BITS = 24
CHUNK = 1 << 22
BUCKET_SEGMENTS = 4_000
COMPARED_BYTES = 1 << 20
BASE = np.array([0x9E3779B97F4A7C15], np.uint64)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``Q`` bytes from each place on, by doubling the hashed length."""
    hashes, power, length = data.astype(np.uint64) + np.uint64(1), BASE, 1
    while length < Q:
        hashes, power, length = hashes[:-length] * power + hashes[length:], power * power, 2 * length
    hashes = (hashes ^ hashes >> np.uint64(31)) * BASE
    return hashes ^ hashes >> np.uint64(29)


def segments(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, content hash, first start and number of starts of every segment of one text."""
    found = []
    place = np.uint64((1 << PLACE_BITS) - 1)
    for base in range(0, len(data) - LENGTH + 1, CHUNK):
        part = data[base:base + CHUNK + LENGTH - 1]
        hashes = gram_hashes(np.frombuffer(part, np.uint8))
        least, width, spread = hashes & ~place | np.arange(len(hashes), dtype=np.uint64), 1, LENGTH - Q + 1
        while 2 * width <= spread:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        starts = len(part) - LENGTH + 1
        least = np.minimum(least[:starts], least[spread - width:spread - width + starts])
        first = np.concatenate([[0], np.flatnonzero(np.diff(least)) + 1])
        count = np.diff(np.append(first, starts))
        content = np.fromiter((xxhash.xxh3_64_intdigest(part[a:a + n + LENGTH - 1]) for a, n in zip(first.tolist(), count.tolist())),
                              np.uint64, len(first))
        found.append((hashes[(least[first] & place).astype(np.int64)].view(np.int64), content.view(np.int64), first + base, count))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.zeros(0, np.int64) for _ in range(4))


def repeated_starts(texts: list[bytes]) -> list[np.ndarray]:
    """For each segment's text, the starts of strings of ``LENGTH`` bytes that occur more than once among them all."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts) + bytes(LENGTH), np.uint8)
    begin = np.cumsum(sizes) - sizes
    left = np.repeat(begin + sizes, sizes) - np.arange(sizes.sum())
    starts = np.flatnonzero(left >= LENGTH)
    first = np.lib.stride_tricks.sliding_window_view(data, 8)[:len(left)].copy().view(np.uint64).ravel()
    _, bucket, size = np.unique(first, return_inverse=True, return_counts=True)
    pointer = (np.cumsum(size) - size)[bucket]
    length = 8
    while length < LENGTH:
        step = min(length, LENGTH - length)
        many = np.bincount(pointer, minlength=len(pointer))
        open_ = np.flatnonzero((many[pointer] > 1) & (left >= length + step))
        old, later = pointer[open_], pointer[open_ + step]
        order = np.lexsort((later, old))
        old, later = old[order], later[order]
        new_old = np.append(True, old[1:] != old[:-1])[:len(old)]
        new = new_old | np.append(True, later[1:] != later[:-1])[:len(old)]
        at = np.arange(len(old))
        refined = old + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(new_old, at, 0))
        pointer[open_[order]] = refined
        length += step
    return _starts_by_text(pointer, starts, begin, sizes)


def _starts_by_text(pointer, starts, begin, sizes) -> list[np.ndarray]:
    buckets, counts = np.unique(pointer[starts], return_counts=True)
    again = starts[np.isin(pointer[starts], buckets[counts > 1])]
    cut = np.searchsorted(again, begin)
    return [part - b for part, b in zip(np.split(again, cut[1:]), begin)]


def _runs(starts: np.ndarray) -> list[dict]:
    """Neighbouring starts as first start and end of the bytes that their strings cover."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > 1)
    return [{"a": int(a), "b": int(b) + LENGTH} for a, b in zip(starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)])]


def _segment_rows(batches):
    for batch in batches:
        found = [segments((text.as_py() or "").encode()) for text in batch["text"]]
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 4
        row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]), pa.int64())
        yield pa.RecordBatch.from_arrays([batch["id"].take(row), batch["hash"].take(row), *(pa.array(c, pa.int64()) for c in columns)],
                                         ["id", "hash", "bucket", "content", "first", "n"])


def _compared(contents: Column) -> Column:
    """For each bucket's segment texts, the covered runs of each."""
    run = pa.struct([("a", pa.int64()), ("b", pa.int64())])

    @F.arrow_udf("array<array<struct<a: long, b: long>>>")
    def of(buckets: pa.Array) -> pa.Array:
        result, group, size = [], [], 0
        lists = buckets.to_pylist()

        def compare():
            found = iter(repeated_starts([t for texts in group for t in texts]))
            result.extend([[_runs(next(found)) for _ in texts] for texts in group])

        for texts in lists:
            group.append(texts)
            size += sum(map(len, texts))
            if size > COMPARED_BYTES:
                compare()
                group, size = [], 0
        if group:
            compare()
        return pa.array(result, pa.list_(pa.list_(run)))

    return of(contents)


def _string_hashes(content: Column) -> Column:
    @F.arrow_udf("array<binary>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([[xxhash.xxh3_128_digest(t[a:a + LENGTH]) for a in range(len(t) - LENGTH + 1)] for t in texts.to_pylist()],
                        pa.list_(pa.binary()))

    return of(content)


def _cleaned(text: Column, spans: Column) -> Column:
    """What is left of a text without its spans, as sizes and a digest."""
    kind = "struct<n_bytes: long, n_removed: long, n_spans: long, kept_sha256: string>"

    @F.arrow_udf(kind)
    def of(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, spans):
            data, kept, end, runs = (text.as_py() or "").encode(), hashlib.sha256(), 0, 0
            removed = 0
            for span in sorted(own.as_py() or [], key=lambda s: s["a"]):
                if span["a"] > end or not runs:
                    kept.update(data[end:span["a"]])
                    runs, removed, end = runs + 1, removed + span["b"] - span["a"], span["b"]
                elif span["b"] > end:
                    removed, end = removed + span["b"] - end, span["b"]
            kept.update(data[end:])
            rows.append((len(data), removed, runs, kept.hexdigest()))
        columns = list(zip(*rows)) or [()] * 4
        return pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                          ["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return of(text, spans)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte spans ``a`` to ``b`` of repeated strings, for rows of ``id``, ``hash`` (of the text) and ``text``.

    Spans of one text may overlap.  A bucket of more than ``BUCKET_SEGMENTS`` different segments
    isn't gathered: hashes of its single strings are counted instead.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    every = stored(texts.mapInArrow(_segment_rows, f"id {id_type}, hash long, bucket long, content long, first long, n long"), "segments")
    shared = every.groupBy("bucket").count().where("count > 1").select("bucket")
    every = stored(every.join(shared, "bucket"), "shared-segments")
    kinds = (every.groupBy("bucket", "content")
             .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "hash", "first", "n")).alias("one")).checkpoint())
    whole = (every.join(kinds.where("copies > 1").select("bucket", "content"), ["bucket", "content"])
             .select("id", "hash", F.col("first").alias("a"), (F.col("first") + F.col("n") + LENGTH - 1).alias("b")))
    contested = kinds.groupBy("bucket").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("fewest")).where("kinds > 1 and fewest = 1")
    chosen = kinds.join(contested.select("bucket", "kinds"), "bucket").select("bucket", "kinds", "copies", "one.*")
    data = F.substring(F.col("text").cast("binary"), F.col("first").cast("int") + 1, F.col("n").cast("int") + LENGTH - 1)
    chosen = (chosen.withColumnsRenamed({"id": "own_id", "hash": "own_hash"})
              .join(texts, (F.col("own_hash") == F.col("hash")) & F.col("own_id").eqNullSafe(F.col("id")))
              .select("bucket", "kinds", "copies", "id", "hash", "first", data.alias("data"))
              .dropDuplicates(["bucket", "id", "hash", "first"]).checkpoint())
    small = (chosen.where(F.col("kinds") <= BUCKET_SEGMENTS).groupBy("bucket")
             .agg(F.collect_list(F.struct("id", "hash", "first", "copies", "data")).alias("own"))
             .withColumn("runs", _compared(F.col("own.data")))
             .select(F.explode(F.arrays_zip("own.id", "own.hash", "own.first", "own.copies", "runs")).alias("s")).select("s.*")
             .toDF("id", "hash", "first", "copies", "runs").where("copies = 1")
             .select("id", "hash", "first", F.explode("runs").alias("r"))
             .select("id", "hash", (F.col("first") + F.col("r.a")).alias("a"), (F.col("first") + F.col("r.b")).alias("b")))
    strings = (chosen.where(F.col("kinds") > BUCKET_SEGMENTS)
               .select("id", "hash", "first", F.posexplode(_string_hashes(F.col("data"))).alias("at", "string")))
    again = strings.groupBy("string").count().where("count > 1").select("string")
    large = strings.join(again, "string").select("id", "hash", (F.col("first") + F.col("at")).alias("a"),
                                                 (F.col("first") + F.col("at") + LENGTH).alias("b"))
    return whole.union(small).union(large)


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of the bytes that stay.

    Texts are UTF-8 bytes, and a null text is empty.  Strings never reach across documents,
    but one that repeats within its document counts.  Texts below ``LENGTH`` bytes always
    stay.  Rows that repeat an id and text are copies of each other.  Other columns are ignored.
    """
    texts = documents.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    texts = texts.select("id", F.xxhash64("text").alias("hash"), "text")
    spans = (repeated_spans(texts).groupBy("id", "hash").agg(F.collect_list(F.struct("a", "b")).alias("spans"))
             .withColumnsRenamed({"id": "own_id", "hash": "own_hash"}))
    return (texts.join(spans, (F.col("own_hash") == F.col("hash")) & F.col("own_id").eqNullSafe(F.col("id")), "left")
            .select(F.col("id").alias(id_col), _cleaned(F.col("text"), F.col("spans")).alias("c")).select(id_col, "c.*"))
