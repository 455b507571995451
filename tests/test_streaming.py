"""Streaming jobs restart from their checkpoints without losing or repeating rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crashcast.schema import ACCIDENT_COLUMN_NAMES, ACCIDENT_SCHEMA
from crashcast.plans.reference_sql import reference_sql
from crashcast.plans.reports import with_rule_score
from crashcast.streaming import jobs, live
from tests.compare import compare
from tests.conftest import tables_dir


def land(spark, df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def fresh():
    base = tempfile.mkdtemp(prefix="crashcast-stream-", dir="/tmp")
    return os.path.join(base, "in"), jobs.StreamRun(os.path.join(base, "sink"), os.path.join(base, "ckpt"))


def _accidents(spark):
    return spark.read.parquet(tables_dir("sf0.001") + "/accidents.parquet").select(*ACCIDENT_COLUMN_NAMES)


def test_label_counts_survive_a_restart(spark):
    a = _accidents(spark)
    first, second = a.where("ID < 'A-5'"), a.where("ID >= 'A-5'")
    folder, run = fresh()
    land(spark, first, folder, "part=0")
    jobs.running_label_counts(jobs.accident_stream(spark, folder), run)
    land(spark, second, folder, "part=1")
    jobs.running_label_counts(jobs.accident_stream(spark, folder), run)
    got = {r.Severity_Binary: r["count"] for r in jobs.read_latest(spark, run.sink).collect()}
    expected = {r.b: r.c for r in a.groupBy(F.when(F.col("Severity").isin(1, 2), 0).otherwise(1).alias("b"))
                .agg(F.count("*").alias("c")).collect()}
    assert got == expected


def test_dedup_never_reemits_an_id_after_restart(spark):
    a = _accidents(spark)
    folder, run = fresh()
    land(spark, a, folder, "part=0")
    jobs.deduplicated_records(jobs.accident_stream(spark, folder), run)
    land(spark, a.limit(50), folder, "part=1")
    jobs.deduplicated_records(jobs.accident_stream(spark, folder), run)
    out = jobs.read_sink(spark, run.sink, ACCIDENT_SCHEMA)
    assert out.count() == out.select("ID").distinct().count() == a.select("ID").distinct().count()


def test_dedup_keeps_no_state_and_a_repeated_batch_adds_nothing(spark):
    # Made-up deliveries in small files: repeated within a file, across files, and without an ID.
    folder, run = fresh()
    schema = "ID string, n int"
    deliveries = [[("a", 1), ("a", 1), ("b", 1)], [("b", 1), (None, 0), ("c", 1)], [("a", 1), (None, 0)], [("d", 1)]]
    for i, rows in enumerate(deliveries):
        land(spark, spark.createDataFrame(rows, schema), folder, f"part={i}")
        jobs.deduplicated_records(jobs.lines_stream(spark, folder, schema, batch_bytes=1), run)
    every = [("a", 1), ("b", 1), ("c", 1), ("d", 1), (None, 0)]
    rows = lambda: sorted(map(tuple, jobs.read_sink(spark, run.sink, schema).collect()), key=repr)
    assert rows() == sorted(every, key=repr)
    assert not os.path.exists(os.path.join(run.checkpoint, "state"))
    # The last batch's output was written, but the stream stopped before it noted so: nothing is written twice.
    for name in ("3", ".3.crc"):
        os.remove(os.path.join(run.checkpoint, "commits", name))
    jobs.deduplicated_records(jobs.lines_stream(spark, folder, schema, batch_bytes=1), run)
    assert rows() == sorted(every, key=repr)


def test_export_ingest_processes_each_file_once(spark):
    lines = spark.read.parquet(tables_dir("sf0.01") + "/accident_export_lines.parquet")
    folder, run = fresh()
    for i, (lo, hi) in enumerate([(0, 300), (300, 600)]):
        land(spark, lines.where((F.col("line_id") > lo) & (F.col("line_id") <= hi)), folder, f"chunk={i}")
    jobs.ingested_exports(jobs.lines_stream(spark, folder, lines.schema), run)
    land(spark, lines.where(F.col("line_id") > 600), folder, "chunk=2")
    jobs.ingested_exports(jobs.lines_stream(spark, folder, lines.schema), run)
    from crashcast.sources.export_lines import ingest
    expected, _ = ingest(lines)
    got = jobs.read_sink(spark, os.path.join(run.sink, "records"))
    assert got.count() == expected.count()
    assert got.select("line_id").distinct().count() == expected.count()


def test_replayed_batch_ignores_an_uncommitted_attempt(spark):
    _, run = fresh()
    folder = os.path.join(run.sink, "batch=000000000000")
    rows = spark.range(10)
    jobs.write_batch_once(rows, folder)
    attempt = os.path.join(folder, os.listdir(folder)[0])
    os.rename(os.path.join(attempt, "_SUCCESS"), os.path.join(attempt, "_moved"))
    jobs.write_batch_once(rows, folder)
    jobs.write_batch_once(rows, folder)
    assert sorted(r.id for r in jobs.read_sink(spark, run.sink).collect()) == list(range(10))


def test_many_small_files_share_a_batch(spark):
    folder, run = fresh()
    spark.range(200).selectExpr("'A-' || id as ID", "2 as Severity").repartition(50).write.parquet(folder)
    jobs.running_label_counts(jobs.accident_stream(spark, folder), run)
    assert len(os.listdir(run.sink)) == 1 and jobs.read_latest(spark, run.sink).first()["count"] == 200


@pytest.mark.parametrize("first", ["forecasts", "outcomes", "both"])
def test_live_metrics_do_not_depend_on_the_order_of_arrival(spark, first):
    a = _accidents(spark)
    folder, run = fresh()
    early, late = a.where("ID < 'A-5'"), a.where("ID >= 'A-5'")
    parts = {"forecasts": [(early, late), (a.limit(0), a)], "outcomes": [(a.limit(0), a), (late, early)], "both": [(early, late), (late, early)]}[first]
    for k in (0, 1):
        for name, part in zip(("forecasts", "outcomes"), parts):
            land(spark, part[k], f"{folder}/{name}", f"part={k}")
        forecasts = with_rule_score(jobs.accident_stream(spark, f"{folder}/forecasts")).select("ID", "Start_Time", "prediction")
        outcomes = jobs.accident_stream(spark, f"{folder}/outcomes").where("Severity is not null")
        live.follow_forecasts(forecasts, outcomes, run)
        found = live.live_metrics(spark, run).collect()
        assert all(r.forecasts == r.pending + r.tp + r.fp + r.fn + r.tn for r in found)
    compare(live.live_metrics(spark, run), reference_sql("live_metrics"), tables_dir("sf0.001"))
