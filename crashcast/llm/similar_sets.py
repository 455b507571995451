"""Near-duplicate documents by min-max hashing of their sets of word shingles.

A permutation of all shingles agrees on the smallest element of two sets with a probability equal to
their Jaccard similarity, and so it does on the largest.  Keeping both gives two signature values for each
hash evaluation.  The values are cut into bands; sets that agree in a whole band share a bucket.
Links are confirmed on the full sets, within buckets.

A bucket is never compared pair by pair.  Sets that are linked already need no comparison with each
other, so a crowd of near copies costs little more than one link each.  Large buckets are
spread over cells of bounded size.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.llm.components import connected_components
from crashcast.sources.workspace import stored

BANDS, VALUES = 20, 4
#: Bands of the first search, which joins most near copies.
FIRST_BANDS = 3
#: Shingles of all sets that are compared in one cell.
CELL_SHINGLES = 1 << 19
BLOCK = 1 << 14

_rng = np.random.default_rng(11)
PERMUTATIONS = _rng.integers(0, 1 << 63, BANDS * VALUES // 2).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def shingle_set(text: str | None, shingle_words: int = 3) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, and a wordless one has none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = (total ^ total >> np.uint64(31)) * _MIX + hashes[k:len(hashes) - width + 1 + k]
    return np.unique((total ^ total >> np.uint64(32)) * _MIX)


def buckets(shingles: np.ndarray) -> np.ndarray:
    """One bucket number for each band of the set's smallest and largest elements under all permutations."""
    low, high = np.full(len(PERMUTATIONS), ~np.uint64(0)), np.zeros(len(PERMUTATIONS), np.uint64)
    for at in range(0, len(shingles), BLOCK):
        moved = PERMUTATIONS[:, None] * shingles[at:at + BLOCK]
        low, high = np.minimum(low, moved.min(1)), np.maximum(high, moved.max(1))
    bands = np.stack([low, high], 1).reshape(BANDS, VALUES)
    return np.array([xxhash.xxh3_64_intdigest(b.tobytes(), k) for k, b in enumerate(bands)], np.uint64).view(np.int64)


def links_between(groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Positions of linked sets that join all groups which links join; sets of one group count as linked."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[k]) for k in order])
    starts = np.append(0, np.cumsum(sizes))
    known, flat = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    _, group = np.unique(groups[order], return_inverse=True)
    marked, waiting, found = np.zeros(len(known), bool), np.ones(len(order), bool), []
    while True:
        todo = np.flatnonzero(waiting & (group != np.bincount(group).argmax()))
        if not len(todo):
            return found
        at = todo[0]
        waiting[at] = False
        lo = np.searchsorted(sizes, -(-sizes[at] * percent // 100))
        hi = np.searchsorted(sizes, sizes[at] * 100 // percent, "right")
        own = flat[starts[at]:starts[at + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[flat[starts[lo]:starts[hi]]], starts[lo:hi] - starts[lo], dtype=np.int64)
        marked[own] = False
        near = 100 * shared >= percent * (sizes[lo:hi] + sizes[at] - shared)
        for other in lo + np.flatnonzero(near & (group[lo:hi] != group[at])):
            if group[other] != group[at]:
                found.append((int(order[at]), int(order[other])))
                group[group == group[other]] = group[at]


def _confirmed(cells: DataFrame, percent: int) -> DataFrame:
    """Links ``a``-``b`` within every cell (columns ``cell``, ``part``, ``row``, ``root`` and ``shingles``)."""
    def links(batches):
        def of(rows):
            if len(rows) < 2:
                return []
            sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
            names = rows["row"].to_numpy()
            return [(names[a], names[b]) for a, b in links_between(rows["root"].to_numpy(), sets, percent)]

        def result(pairs):
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            cell, part = table["cell"].to_numpy(), table["part"].to_numpy()
            ends = np.flatnonzero((cell[1:] != cell[:-1]) | (part[1:] != part[:-1])) + 1
            yield result([p for lo, hi in zip([0, *ends], ends) for p in of(table.slice(lo, hi - lo))])
            rest = table.slice(ends[-1] if len(ends) else 0)
        if rest is not None:
            yield result(of(rest))

    return (cells.repartition("cell", "part").sortWithinPartitions("cell", "part")
            .mapInArrow(links, "a long, b long"))


def _first_cells(members: DataFrame) -> DataFrame:
    """Each bucket in parts of bounded size, every set in one of them."""
    sizes = members.groupBy("bucket").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    parts = F.ceil(F.col("total") / CELL_SHINGLES)
    return (members.join(sizes, "bucket")
            .select(F.col("bucket").alias("cell"), F.pmod(F.xxhash64("row", "bucket"), parts).alias("part"), "row", "root"))


def _last_cells(members: DataFrame) -> DataFrame:
    """Parts of bounded size in which every set meets all sets of its bucket that it isn't linked to.

    The sets outside a bucket's largest component are dealt into chunks, and all sets into blocks;
    every chunk meets every block.
    """
    size = members.groupBy("bucket", "root").agg(F.sum("n").alias("n"))
    size = (size.groupBy("bucket").agg(F.sum("n").alias("total"), F.max(F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("roots"))
            .where("roots > 1"))
    at = members.join(size, "bucket").select(
        "bucket", "row", "root", (F.col("root") != F.col("main.root")).alias("other"),
        F.ceil(F.col("total") / CELL_SHINGLES).alias("blocks"),
        F.ceil((F.col("total") - F.col("main.n")) / CELL_SHINGLES).alias("chunks"))
    at = at.withColumns({"block": F.pmod(F.xxhash64("row"), "blocks"), "chunk": F.pmod(F.xxhash64("row"), "chunks")})
    as_any = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: c * F.col("blocks") + F.col("block"))
    as_other = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.col("chunk") * F.col("blocks") + b)
    parts = F.when(F.col("other"), F.array_union(as_any, as_other)).otherwise(as_any)
    return at.select(F.col("bucket").alias("cell"), F.explode(parts).alias("part"), "row", "root")


def _row_key(id_col: str, text_col: str):
    return F.unhex(F.md5(F.concat_ws("\0", F.col(f"`{id_col}`").cast("string"), F.col(f"`{text_col}`")).cast("binary")))


def similar_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 3, percent: int = 85) -> DataFrame:
    """The group of near duplicates of every document.

    Two documents are linked if their sets of word shingles share ``percent`` of a hundred of their union.
    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id that links
    reach, the document itself included) and ``kept``, true for the document that bears this id.
    Null and wordless texts have an empty set and are linked with nothing.  A missing id names a group
    only if no member has one, and its documents are kept then.  Rows equal in id are each kept or
    not by that id.  Other columns are ignored.  A pair at the limit shares no bucket, and is missed,
    about once in two million times.
    """
    @F.arrow_udf("struct<n: long, print: binary, buckets: array<long>>")
    def signature(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t.as_py(), shingle_words) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array(map(len, sets), pa.int64()),
             pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
             pa.array([buckets(s) if len(s) else None for s in sets], pa.list_(pa.int64()))], ["n", "print", "buckets"])

    @F.arrow_udf("binary")
    def full_set(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), shingle_words).tobytes() for t in texts], pa.binary())

    read = documents.select(F.col(f"`{id_col}`").alias("id"), _row_key(id_col, text_col).alias("key"), signature(F.col(f"`{text_col}`")).alias("s"))
    read = stored(read.select("id", "key", "s.*").withColumn("row", F.monotonically_increasing_id()), "shingle-signatures")
    sets = read.where("print is not null").groupBy("print").agg(F.min("row").alias("row"), F.min("id").alias("smallest"))
    members = read.join(sets.select("row"), "row", "left_semi").select("row", "n", F.posexplode("buckets").alias("band", "bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("bucket")
    members = stored(members.join(shared, "bucket", "left_semi"), "shingle-buckets")
    needed = read.select("row", "key").join(members.select("row").distinct(), "row", "left_semi")
    texts = documents.select(_row_key(id_col, text_col).alias("key"), F.col(f"`{text_col}`").alias("text"))
    full = stored(texts.join(needed, "key").dropDuplicates(["row"]).select("row", full_set("text").alias("shingles")), "shingle-sets")

    alone = members.withColumn("root", F.col("row"))
    links = _confirmed(_first_cells(alone.where(F.col("band") < FIRST_BANDS)).join(full, "row"), percent).checkpoint()
    roots = connected_components(links)
    joined = members.join(roots, members.row == roots.node, "left").select(
        "bucket", "row", "n", F.coalesce("root", "row").alias("root"))
    links = links.union(_confirmed(_last_cells(joined).join(full, "row"), percent).checkpoint())
    roots = connected_components(links)

    named = sets.join(roots, sets.row == roots.node, "left").withColumn("root", F.coalesce("root", "row"))
    smallest = named.groupBy("root").agg(F.min("smallest").alias("component_id"))
    of_print = named.join(smallest, "root").select("print", "component_id")
    # Empty sets look for a print of their own, which isn't there, so that they don't all meet in one task.
    own = F.encode(F.col("row").cast("string"), "utf-8")
    component = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id"))
    return (read.withColumn("print", F.coalesce("print", own)).join(of_print, "print", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))
