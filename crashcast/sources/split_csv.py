"""One large CSV file read by many tasks, although quoted texts hold line breaks.

Spark's multi-line reader gives each file to one task.  Here a file is cut into ranges of bytes.
A first scan counts the quotes of each range: an odd sum over all ranges before one means that it
begins inside a quoted text.  With that known, each task joins the lines of its ranges into whole
records.  Only records that cross the edge of a range are shuffled.  Spark's CSV parser then splits the
records into fields.

Quotes must stand only around fields and, doubled, inside them, as CSV writers put them.  A quote
that is never closed takes the rest of its file, but for the last line end, into one record, as it does in Spark's
multi-line reader.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGE_BYTES = 128 << 20


def read_records(spark: SparkSession, path: str, names: list[str], options: dict[str, str],
                 range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records below the header of a CSV file, or of every file in a folder, with all columns as text.

    ``names`` are the columns in the files' order and ``options`` those of Spark's CSV parser.
    Blank lines between records are skipped.  Where records end in ``\\r\\n``, line breaks in their texts become ``\\n``.
    """
    lines = _lines(spark, path, range_bytes)
    edges = _edges(lines)
    inside = {(e.file, e.start) for e in edges if e.begins_inside}
    records = lines.mapInArrow(_joined(inside, whole=True), PIECES).select("text")
    if edges:
        cut = lines.sparkSession.createDataFrame([(e.file, e.start) for e in edges], "file string, start long")
        pieces = (lines.join(F.broadcast(cut), ["file", "start"], "left_semi").select(*lines.columns)
                  .mapInArrow(_joined(inside, whole=False), PIECES))
        records = records.unionByName(_across_ranges(pieces))
    text = F.col("text").cast("string")
    text = F.when(text.endswith("\r"), F.rtrim(F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"))).otherwise(text)
    schema = ", ".join(f"`{name.replace('`', '``')}` STRING" for name in names)
    parsed = (records.select(text.alias("text")).where("text != ''")
              .select(F.from_csv("text", schema, {**options, "multiLine": "true"}).alias("record")).select("record.*"))
    # As the second part of a union, whose first is always empty, the records belong to the caller's session again.
    empty = spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast("string").alias(name) for name in names])
    return empty.union(parsed)


PIECES = "file string, start long, number long, text binary"


def _lines(spark: SparkSession, path: str, range_bytes: int) -> DataFrame:
    """Lines with the file and the range they start in.

    Every scan must cut files alike, but Spark cuts by the number of cores it has at the time.  A session
    of its own fixes the size for these scans alone.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", str(range_bytes))
    session.conf.set("spark.sql.files.openCostInBytes", str(range_bytes))
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary").alias("line"))


def _edges(lines: DataFrame) -> list:
    """Ranges that begin or end inside a quoted text: at most one short row for each range of the files."""
    line = F.col("line").cast("string")
    quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return (lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
            .withColumn("before", F.coalesce(F.sum("quotes").over(before), F.lit(0)))
            .select("file", "start", (F.col("before") % 2 == 1).alias("begins_inside"),
                    ((F.col("before") + F.col("quotes")) % 2 == 1).alias("ends_inside"))
            .where("begins_inside or ends_inside").collect())


class _Range:
    """Joins the lines of one range into records.

    Records are numbered from 1; number 0 is the rest of a record that began in an earlier range.
    """

    def __init__(self, file: str, start: int, inside: bool):
        self.file, self.start = file, start
        self.inside, self.number = inside, 0 if inside else 1
        self.open_lines: list[pa.Array] = []

    def add(self, lines: pa.Array) -> tuple[int, pa.Array] | None:
        """The number of the first record that ends in these lines, and all that do."""
        quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
        inside = (np.cumsum(quotes) + self.inside) % 2
        ends = np.flatnonzero(inside == 0) + 1
        self.inside = bool(inside[-1])
        if not len(ends):
            self.open_lines.append(lines)
            return None
        held = sum(map(len, self.open_lines))
        joined = _join(pa.concat_arrays([*self.open_lines, lines[:ends[-1]]]), np.append(0, ends + held))
        self.open_lines = [lines[ends[-1]:]] if ends[-1] < len(lines) else []
        first, self.number = self.number, self.number + len(joined)
        return first, joined

    def unfinished(self) -> pa.Array | None:
        """The start of a record that a later range ends."""
        if not self.open_lines:
            return None
        lines = pa.concat_arrays(self.open_lines)
        return _join(lines, np.array([0, len(lines)]))


def _join(lines: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines), b"\n")


def _joined(inside: set[tuple[str, int]], whole: bool):
    """A function over batches of lines: either whole records without headers, or the pieces of those cut by an edge."""

    def output(part: _Range, first: int, texts: pa.Array) -> pa.RecordBatch:
        n = len(texts)
        return pa.RecordBatch.from_arrays(
            [pa.array([None if whole else part.file] * n, pa.string()), pa.array(np.full(n, part.start)),
             pa.array(np.arange(first, first + n)), texts], ["file", "start", "number", "text"])

    def finished(part: _Range, lines: pa.Array) -> Iterator[pa.RecordBatch]:
        found = part.add(lines)
        if found is None:
            return
        first, texts = found
        if whole:
            skipped = first == 0 or (part.start == 0 and first == 1)
            yield output(part, first + skipped, texts[int(skipped):])
        elif first == 0:
            yield output(part, 0, texts[:1])

    def rest(part: _Range | None) -> Iterator[pa.RecordBatch]:
        if part is not None and not whole and (text := part.unfinished()) is not None:
            yield output(part, part.number, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        for batch in batches:
            files, starts, lines = batch.columns
            at = starts.to_numpy()
            names = files.dictionary_encode()
            codes = names.indices.to_numpy()
            cuts = np.flatnonzero((np.diff(at) != 0) | (np.diff(codes) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(at)]):
                if a == b:
                    continue
                key = names.dictionary[int(codes[a])].as_py(), int(at[a])
                if part is None or key != (part.file, part.start):
                    yield from rest(part)
                    part = _Range(*key, key in inside)
                yield from finished(part, lines[int(a):int(b)])
        yield from rest(part)

    return run


def _across_ranges(pieces: DataFrame) -> DataFrame:
    """Records put together from their pieces in successive ranges, without a header that was cut."""
    so_far = Window.partitionBy("file").orderBy("start", "number")
    opened = F.last(F.when(F.col("number") > 0, F.struct("start", "number")), ignorenulls=True).over(so_far)
    return (pieces.withColumn("opened", opened).groupBy("file", "opened")
            .agg(F.array_sort(F.collect_list(F.struct("start", "number", F.col("text").cast("string").alias("text"))))
                 .alias("pieces"))
            .where("not (opened.start = 0 and opened.number = 1)")
            .select(F.array_join("pieces.text", "\n").cast("binary").alias("text")))
