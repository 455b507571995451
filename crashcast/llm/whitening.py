"""Whitening of embeddings by exact cross-products of bit planes.

Vectors are read as whole numbers.  Each dimension, shifted to start at zero, is cut into bit planes, and the
planes are packed across rows into 64-bit words.  The cross-product of two dimensions is then the sum of the
bits that their planes share, weighted by the planes' powers of two, so that no rounding enters.
The products are centred as integers on the driver, where there are only as many as pairs of dimensions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.sources.workspace import stored

SCALE, SHIFT = 64, 1_000_000
ROWS = 1 << 14
#: Components with a smaller share of the variance are rounding noise.
LEAST_SHARE = 1e-13


def whole_numbers(vector: Column) -> Column:
    """``floor(64 * c) + 1000000`` of every entry; null for a vector that is null or holds null, NaN or infinity."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT))


def scatter(x: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, sums and cross-products of the columns of a matrix of 64-bit integers, as exact Python integers."""
    low = x.min(0)
    shifted = (x - low).astype(np.uint64)
    weights = [(d, p) for d, top in enumerate(shifted.max(0)) for p in range(int(top).bit_length())]
    low, n, width = low.astype(object), len(x), x.shape[1]
    sums, cross = np.zeros(width, object), np.zeros((width, width), object)
    if weights:
        dims, powers = np.array(weights).T
        bits = np.packbits((shifted[:, dims] >> powers.astype(np.uint64) & np.uint64(1)).astype(np.uint8), axis=0)
        words = np.zeros((len(dims), -(-n // 64) * 8), np.uint8)
        words[:, :len(bits)] = bits.T
        words = words.view(np.uint64)
        shared = np.zeros((len(dims), len(dims)), np.int64)
        for k, plane in enumerate(words):
            shared[k, k:] = np.bitwise_count(words[k:] & plane).sum(1, dtype=np.int64)
        shared = np.maximum(shared, shared.T)
        exact = np.int64 if 2 * powers.max() + 2 + n.bit_length() < 63 else object
        weigh = np.zeros((width, len(dims)), exact)
        weigh[dims, np.arange(len(dims))] = [1 << int(p) for p in powers]
        sums += weigh @ np.diag(shared).astype(exact)
        cross += weigh @ shared.astype(exact) @ weigh.T
    cross += np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)
    return n, sums + n * low, cross


def _matrices(batches):
    """Column ``x`` of record batches, in matrices of at most ``ROWS`` rows."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch["x"].slice(at, ROWS)
            if len(part):
                yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _total_scatter(fit: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """:func:`scatter` of all rows: each task adds up its own, then Spark those of the tasks."""
    upper = [(i, j) for i in range(width) for j in range(i, width)]

    def count(batches):
        n, sums, cross = 0, np.zeros(width, object), np.zeros((width, width), object)
        for x in _matrices(batches):
            more = scatter(x)
            n, sums, cross = n + more[0], sums + more[1], cross + more[2]
        if n:
            values = [n, *sums, *(cross[i, j] for i, j in upper)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()),
                                              pa.array([str(int(v)) for v in values])], ["at", "value"])

    total = dict(fit.mapInArrow(count, "at int, value string")
                 .groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect())
    cross = np.zeros((width, width), object)
    for at, (i, j) in enumerate(upper, 1 + width):
        cross[i, j] = cross[j, i] = int(total[at])
    return int(total[0]), np.array([int(total[1 + d]) for d in range(width)], object), cross


class Whitening:
    """Sums and unit components of the fitted vectors; components come by falling variance."""

    def __init__(self, n: int, sums: np.ndarray, cross: np.ndarray, components: int):
        centred = n * cross - np.outer(sums, sums)
        self.n, self.sums = n, sums
        values, vectors = np.linalg.eigh(np.array([[int(v) / n**2 for v in row] for row in centred]))
        trace = int(np.trace(centred)) / n**2
        keep = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > LEAST_SHARE * trace]
        self.explained = (values[keep] / trace).tolist() if keep else []
        self.project = vectors[:, keep] / np.sqrt(values[keep])

    def deviations(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``n * x - sums`` of every entry, and whether the squares of a row add up to a 64-bit integer."""
        away = x * np.int64(self.n) - self.sums.astype(np.int64)
        return away, np.square(away.astype(float)).sum(1) < 2.0**63 * (1 - 1e-9)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x)[0] / self.n @ self.project


def _identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    size = len(model.explained)
    shared = fit.sparkSession.sparkContext.broadcast(model)

    def count(batches):
        total = np.zeros((size + 1, size))
        for x in _matrices(batches):
            white = shared.value.whitened(x)
            total += np.vstack([white.sum(0), white.T @ white])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "value"])

    rows = fit.mapInArrow(count, "at int, value double").groupBy("at").agg(F.sum("value")).collect()
    total = np.zeros((size + 1) * size)
    for at, value in rows:
        total[at] = value / model.n
    mean, second = total[:size], total[size:].reshape(size, size)
    return float(np.abs(second - np.outer(mean, mean) - np.eye(size)).max())


def whitened(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """Embeddings projected on their leading components, each scaled to variance one.

    The fit takes each distinct vector of whole numbers once, however often it occurs.  Returns one row for each input row
    and component: the id, ``component`` (from 1), ``n`` (vectors of the fit), ``deviation`` (sum of the squares of
    ``n * x - sums``; null beyond 64 bits), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error`` (how far the covariance of the result is from the identity).

    Vectors that are null or hold null, NaN or infinite entries are left out, and so are vectors of
    another length than most.  Components without variance are left out; if no vector differs
    from the others, the result is empty.  Other columns are ignored, and repeated rows stay.
    """
    spark = embeddings.sparkSession
    schema = "id {}, component int, n long, deviation long, whitened double, explained double, identity_error double".format(
        embeddings.schema[id_col].dataType.simpleString())
    named = lambda rows: rows.withColumnRenamed("id", id_col)
    rows = embeddings.select(F.col(f"`{id_col}`").alias("id"), whole_numbers(F.col(f"`{vector_col}`")).alias("x")).where("x is not null")
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None or not usual["width"]:
        return named(spark.createDataFrame([], schema))
    rows = rows.where(F.size("x") == usual["width"])
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    model = Whitening(*_total_scatter(fit, usual["width"]), components)
    if not model.explained:
        return named(spark.createDataFrame([], schema))
    error = _identity_error(fit, model)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def of(vectors: pa.Array) -> pa.Array:
        deviation, white = [], []
        for x in _matrices([pa.RecordBatch.from_arrays([vectors], ["x"])]):
            away, fits = shared.value.deviations(x)
            deviation += [int(d) if ok else None for d, ok in zip(np.square(away).sum(1), fits)]
            white += list(shared.value.whitened(x))
        return pa.StructArray.from_arrays([pa.array(deviation, pa.int64()), pa.array(white, pa.list_(pa.float64()))], ["deviation", "whitened"])

    explained = F.array(*map(F.lit, model.explained))
    return named(rows.select("id", of("x").alias("w")).select("id", "w.deviation", F.posexplode("w.whitened").alias("k", "whitened"))
                 .select("id", (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                         F.get(explained, F.col("k")).alias("explained"), F.lit(error).alias("identity_error")))
