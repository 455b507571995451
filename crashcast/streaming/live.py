"""Quality of live severity forecasts, followed as the true severities arrive.

Forecasts and outcomes are two streams.  Each outcome is joined to its forecast whichever comes
first and however long the other takes, so both sides stay in the join's state.  Forecasts and matches are
appended to file sinks that a restart neither repeats nor loses.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.functions.labels import severity_binary
from crashcast.functions.timestamps import parse_timestamp
from crashcast.operators import metrics
from crashcast.streaming.jobs import StreamRun, append_rows

FORECAST_SCHEMA = "ID string, day date, prediction double"
MATCH_SCHEMA = "ID string, day date, prediction double, label int"


def _part(run: StreamRun, name: str) -> StreamRun:
    return StreamRun(os.path.join(run.sink, name), os.path.join(run.checkpoint, name))


def follow_forecasts(forecasts: DataFrame, outcomes: DataFrame, run: StreamRun) -> None:
    """Store new forecasts, and match them with outcomes by ID; an ID counts once in each stream.

    ``forecasts`` has ``ID``, ``Start_Time`` and ``prediction``, ``outcomes`` has ``ID`` and ``Severity`` (never null).
    """
    told = forecasts.select("ID", F.to_date(parse_timestamp("Start_Time")).alias("day"), F.col("prediction").cast("double")).dropDuplicates(["ID"])
    known = outcomes.select(F.col("ID").alias("known"), severity_binary("Severity").alias("label")).dropDuplicates(["known"])
    append_rows(told, _part(run, "forecasts"), "live_forecasts")
    append_rows(told.join(known, F.col("ID") == F.col("known")).drop("known"), _part(run, "matches"), "live_matches")


def live_metrics(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Per day of the forecast accidents: forecasts, those without an outcome yet, the confusion cells, precision and recall."""
    told = spark.read.schema(FORECAST_SCHEMA).parquet(_part(run, "forecasts").sink)
    matched = spark.read.schema(MATCH_SCHEMA).parquet(_part(run, "matches").sink)
    # One union counts both, so that a day whose date is missing needs no join.
    rows = told.select("day", F.lit(1).alias("told"), F.lit(None).cast("int").alias("label"), F.lit(None).cast("double").alias("prediction"))
    rows = rows.unionByName(matched.select("day", F.lit(0).alias("told"), "label", "prediction"))
    found = rows.groupBy("day").agg(F.sum("told").alias("forecasts"), F.count("label").alias("known"), *metrics.confusion_cells("label", "prediction"))
    _, precision, recall, _ = metrics.ratios()
    return found.select("day", "forecasts", (F.col("forecasts") - F.col("known")).alias("pending"), *metrics.CELLS, precision, recall)
