"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

A document's 64-bit fingerprint is the bitwise majority of the XXH64 hashes of
its word shingles.  To find all pairs within ``d`` differing bits, the bits are
cut into ``d // 2 + 1`` segments, so that at least one segment differs by one
bit at most.  Each segment is indexed once for every bit left out of it; two
such segments agree in the variant that leaves out the differing bit.  Equal
variants meet in a bucket, where the whole fingerprints are compared.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashcast.llm.components import connected_components

BITS = 64
HASH_SEED = 42
BUCKET_LIMIT = 2048
BLOCK = 1 << 16
INDEX_ROWS_PER_TASK = 500_000


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Fingerprint of one text as a signed 64-bit integer; 0 without any word.

    A-Z are lower-cased and words are separated by ASCII white space.  Repeated
    shingles count each time.  A text of fewer words than a shingle is hashed whole.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, BLOCK):
        stop = min(total, start + BLOCK)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                              for i in range(start, stop)), np.uint64, stop - start)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Column of :func:`text_fingerprint`."""
    @F.arrow_udf(T.LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _kept_bits(known: int, max_distance: int) -> list[int]:
    """Masks of known bits plus one segment of the others without one of its bits."""
    free = [i for i in range(BITS) if not known >> i & 1]
    segments = max_distance // 2 + 1
    cuts = [len(free) * k // segments for k in range(segments + 1)]
    return [_signed(known % (1 << BITS) | sum(1 << i for i in free[lo:hi] if i != out))
            for lo, hi in zip(cuts, cuts[1:]) for out in free[lo:hi]]


def _bucket(mask: Column) -> list[Column]:
    return [mask.alias("mask"), F.col("fp").bitwiseAND(mask).alias("value"), F.col("fp")]


def _spanning_links(max_distance: int):
    """For a bucket of distinct fingerprints: links that connect all that are connected within it."""
    link = pa.struct([("a", pa.int64()), ("b", pa.int64())])

    def of(values: np.ndarray) -> list[dict]:
        found, rest = [], values
        while len(rest) > 1:
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                at = reached.pop()
                near = np.bitwise_count((rest ^ at).view(np.uint64)) <= max_distance
                found += [{"a": int(at), "b": int(b)} for b in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
        return found

    @F.arrow_udf(T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])))
    def links(buckets: pa.Array) -> pa.Array:
        return pa.array([of(np.array(b.as_py(), np.int64)) for b in buckets], pa.list_(link))

    return links


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a``-``b`` that connect the distinct fingerprints (column ``fp``) as all close pairs would.

    A close pair need not appear itself if a chain of other links joins it, so
    a crowded bucket gives fewer links than members.  A bucket of more than
    ``BUCKET_LIMIT`` members is cut again by the same rule on its free bits.  Two more
    cuts leave so few free bits that no bucket can exceed the limit.  Fingerprints are spread
    over tasks before each becomes one row per variant.
    """
    spark = fingerprints.sparkSession
    first = _kept_bits(0, max_distance)
    tasks = -(-fingerprints.count() * len(first) // INDEX_ROWS_PER_TASK)
    rows = (fingerprints.select("fp").repartition(max(1, tasks), "fp")
            .select("fp", F.explode(F.array(*[F.lit(m) for m in first])).alias("mask")))
    rows = rows.select(*_bucket(F.col("mask")))
    found = None
    while True:
        sizes = (rows.groupBy("mask", "value")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"))
                 .where("n > 1").checkpoint())
        pairs = sizes.where(F.col("n") == 2).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        crowded = rows.join(sizes.where((F.col("n") > 2) & (F.col("n") <= BUCKET_LIMIT)).select("mask", "value"),
                            ["mask", "value"])
        linked = (crowded.groupBy("mask", "value").agg(F.collect_list("fp").alias("members"))
                  .select(F.explode(_spanning_links(max_distance)("members")).alias("link")).select("link.*"))
        new = pairs.select("a", "b").union(linked)
        found = new if found is None else found.union(new)
        hot = sizes.where(F.col("n") > BUCKET_LIMIT).select("mask", "value")
        if hot.isEmpty():
            return found
        masks = [row["mask"] for row in hot.select("mask").distinct().collect()]
        finer = spark.createDataFrame([(m, _kept_bits(m, max_distance)) for m in masks],
                                      "mask long, finer array<long>")
        rows = (rows.join(hot, ["mask", "value"]).join(F.broadcast(finer), "mask")
                .select("fp", F.explode("finer").alias("mask")).distinct())
        rows = rows.select(*_bucket(F.col("mask")))


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The group of near duplicates of every document.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links of at most ``max_distance``
    differing bits reach, the document itself included.  Copies share one
    fingerprint and are never compared.  Null and wordless texts have
    fingerprint zero, which links like any other.  Null ids are no
    group's name unless the whole group has none.  Other columns are ignored.
    """
    marked = documents.select(F.col(f"`{id_col}`").alias("id"),
                              fingerprint(F.col(f"`{text_col}`"), shingle_words).alias("fp")).checkpoint()
    smallest = marked.groupBy("fp").agg(F.min("id").alias("smallest"))
    roots = connected_components(fingerprint_links(smallest.select("fp"), max_distance))
    linked = smallest.join(roots, smallest.fp == roots.node)
    named = linked.groupBy("root").agg(F.min("smallest").alias("component_id"))
    of_linked = roots.join(named, "root").select(F.col("node").alias("fp"), "component_id")
    of_all = (smallest.join(of_linked, "fp", "left")
              .select("fp", F.coalesce("component_id", "smallest").alias("component_id")))
    return marked.join(of_all, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, all columns unchanged.

    Ids may repeat or be missing: groups go by fingerprints alone.  A row with an id is
    preferred to one without, and rows of one id are told apart by a hash of their text.  Of rows
    equal in both, one is kept.
    """
    row = F.struct(F.col(f"`{id_col}`").isNull().alias("no_id"), F.col(f"`{id_col}`").alias("id"),
                   F.md5(F.col(f"`{text_col}`").cast("binary")).alias("text"))
    marked = documents.select(row.alias("row"), fingerprint(F.col(f"`{text_col}`"), shingle_words).alias("fp")).checkpoint()
    first = marked.groupBy("fp").agg(F.min("row").alias("row"))
    roots = connected_components(fingerprint_links(first.select("fp"), max_distance))
    keep = (first.join(roots, first.fp == roots.node, "left").groupBy(F.coalesce("root", "fp").alias("root"))
            .agg(F.min("row").alias("row")).select(F.col("row.id").alias("_kept_id"), F.col("row.text").alias("_kept_text")).checkpoint())

    def kept_of(rows: DataFrame, id_: Column, text: Column) -> DataFrame:
        return rows.join(keep, id_.eqNullSafe(F.col("_kept_id")) & text.eqNullSafe(F.col("_kept_text")), "left_semi")

    kept = kept_of(documents, F.col(f"`{id_col}`"), F.md5(F.col(f"`{text_col}`").cast("binary")))
    if kept_of(marked.select("row.*"), F.col("id"), F.col("text")).count() == keep.count():
        return kept
    return (kept.withColumn("_text", F.md5(F.col(f"`{text_col}`").cast("binary")))
            .dropDuplicates([id_col, "_text"]).drop("_text"))
