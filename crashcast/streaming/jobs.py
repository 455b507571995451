"""Streaming jobs: running counts, deduplication, feature rows, scoring, export ingest.

Every job reads a file-based stream, keeps its progress (processed files and
operator state) in a checkpoint folder and writes to a sink that a restart
neither duplicates nor loses: file sinks record committed batches in their own
log, complete-mode aggregates overwrite the sink with the whole result, and
``foreachBatch`` writers read back only the committed attempt of each batch id.

No watermark is set: records may arrive months late and are never dropped, so
the aggregation state holds one row per key (a few thousand days or groups).
Deduplication keeps no state: it compares each batch with the output committed before.
"""

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashcast.functions.labels import POSITIVE_SEVERITIES, severity_binary
from crashcast.functions.timestamps import parse_timestamp
from crashcast.functions.weather import with_weather_group
from crashcast.operators.cleaning import feature_table
from crashcast.operators.models import score_records
from crashcast.schema import ACCIDENT_SCHEMA
from crashcast.sources import export_lines, workspace


#: Many small files share a micro-batch, and a backlog is worked off in batches that fit the cluster.
BATCH_BYTES = 64 << 30
#: Deduplicated rows are stored with the range that the hash of their ID falls in.
ID_RANGE, ID_RANGES = "id_range", 4096


@dataclass
class StreamRun:
    """Where a streaming job keeps its output and progress."""
    sink: str
    checkpoint: str


def accident_stream(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Accident records arriving as Parquet files in ``folder``."""
    return lines_stream(spark, folder, ACCIDENT_SCHEMA, batch_bytes)


def lines_stream(spark: SparkSession, folder: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Rows arriving as Parquet files; a micro-batch takes files up to ``batch_bytes`` together, and one at least."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(folder)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch_once(df: DataFrame, folder: str) -> None:
    """Write ``df`` as a new attempt under ``folder`` unless a committed one is already there.

    A replayed micro-batch finds its earlier, committed output and writes
    nothing.  What an attempt left that failed before committing is never read.
    """
    if workspace.committed_attempt(df.sparkSession, folder) is None:
        df.write.parquet(workspace.new_attempt(folder))


def _batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:012d}")


def _complete_to_table(agg: DataFrame, run: StreamRun, name: str) -> StreamingQuery:
    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, _batch_folder(run.sink, batch_id))

    return (agg.writeStream.outputMode("complete").foreachBatch(store)
            .option("checkpointLocation", run.checkpoint).queryName(name)
            .trigger(availableNow=True).start())


def running_label_counts(stream: DataFrame, run: StreamRun) -> None:
    """Rows per binary severity label, kept up to date in the sink table."""
    agg = stream.groupBy(severity_binary("Severity").alias("Severity_Binary")).agg(F.count(F.lit(1)).alias("count"))
    _finish(_complete_to_table(agg, run, "label_counts"))


def running_weather_group_counts(stream: DataFrame, vocabulary: DataFrame, run: StreamRun) -> None:
    """Rows per weather group; the vocabulary is a static broadcast lookup."""
    grouped = with_weather_group(stream.select("Weather_Condition"), vocabulary)
    agg = grouped.groupBy("Weather_Grouped").agg(F.count(F.lit(1)).alias("rows"))
    _finish(_complete_to_table(agg, run, "weather_group_counts"))


def running_daily_severe_counts(stream: DataFrame, run: StreamRun) -> None:
    """Rows and severe rows per start day (severity 1 to 4, parseable start); late rows update old days."""
    s = F.col("Severity")
    day = F.to_date(parse_timestamp("Start_Time"))
    scoped = stream.where(s.isin(1, 2, 3, 4)).select(day.alias("day"), s)
    agg = scoped.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(s.isin(*POSITIVE_SEVERITIES)).alias("severe"))
    _finish(_complete_to_table(agg, run, "daily_severe_counts"))


def append_rows(df: DataFrame, run: StreamRun, name: str) -> None:
    """Append what has arrived to the Parquet sink, each row once across restarts."""
    q = (df.writeStream.outputMode("append").format("parquet").option("path", run.sink)
         .option("checkpointLocation", run.checkpoint).queryName(name).trigger(availableNow=True).start())
    _finish(q)


def deduplicated_records(stream: DataFrame, run: StreamRun, key: str = "ID") -> None:
    """First delivery of every ID, written to the sink; later deliveries are dropped however late.

    Rows without an ID count as one record.  The IDs written by earlier batches are read from the sink, so memory
    doesn't grow with them.  Rows lie there by the hash of their ID, and a small batch reads only the hash ranges
    that its own IDs fall in.  A batch that is run again sees the same earlier output, so it writes the same IDs.
    """
    hashed = F.pmod(F.xxhash64(key), F.lit(ID_RANGES)).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(ID_RANGE, hashed)
        new = rows.dropDuplicates([key])
        if earlier := _committed_batches(batch.sparkSession, run.sink, before=batch_id):
            ranges = [r[0] for r in rows.select(ID_RANGE).distinct().collect()]
            seen = (batch.sparkSession.read.schema(rows.schema).parquet(*earlier)
                    .where(F.col(ID_RANGE).isin(ranges)).select(F.col(key).alias("__seen")))
            new = new.join(seen, F.col(key).eqNullSafe(F.col("__seen")), "left_anti")
        write_batch_once(new.repartition(ID_RANGE).sortWithinPartitions(ID_RANGE), _batch_folder(run.sink, batch_id))

    _finish(stream.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
            .queryName("dedup_records").trigger(availableNow=True).start())


def feature_rows(stream: DataFrame, vocabulary: DataFrame, run: StreamRun) -> None:
    """Modelling rows of arriving records, appended to the feature table."""
    append_rows(feature_table(stream, vocabulary), run, "feature_rows")


def scored_records(stream: DataFrame, vocabulary: DataFrame, model_path: str, run: StreamRun) -> None:
    """Scores of arriving records from a pipeline model loaded once from ``model_path``."""
    model = PipelineModel.load(model_path)
    append_rows(score_records(model, stream, vocabulary), run, "scored_records")


def ingested_exports(stream: DataFrame, run: StreamRun) -> None:
    """Records and quarantined lines of arriving export files, batch by batch.

    Each micro-batch writes ``records/batch=<id>`` and ``quarantine/batch=<id>``
    once, so a restart gives each file exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        # Records and quarantine both read the batch, so its lines are kept for the two writes.
        lines = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            records, bad = export_lines.ingest(lines)
            write_batch_once(records, _batch_folder(os.path.join(run.sink, "records"), batch_id))
            write_batch_once(bad, _batch_folder(os.path.join(run.sink, "quarantine"), batch_id))
        finally:
            lines.unpersist()

    q = (stream.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
         .queryName("export_ingest").trigger(availableNow=True).start())
    _finish(q)


def _committed_batches(spark: SparkSession, path: str, before: int | None = None) -> list[str]:
    """The committed output of every batch, or of those with a number below ``before``."""
    batches = (os.path.join(path, name) for name in workspace.children(spark, path)
               if name.startswith("batch=") and (before is None or int(name.removeprefix("batch=")) < before))
    return [attempt for folder in batches if (attempt := workspace.committed_attempt(spark, folder))]


def read_sink(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Rows of an append sink: a file sink, or the committed batches of a per-batch one."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*(_committed_batches(spark, path) or [path]))


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The latest committed batch of a complete-mode sink: the current whole result."""
    done = _committed_batches(spark, path)
    if not done:
        raise FileNotFoundError(f"no committed batch under {path} yet")
    return spark.read.parquet(done[-1])
