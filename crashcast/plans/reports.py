"""Reports over the accident tables, one function per report, each ``(spark, tables_dir)``.

``tables_dir`` holds ``accidents.parquet``, ``weather_groups.parquet`` and
``accident_export_lines.parquet``.  Each function reads what it needs and
returns a lazy DataFrame; jobs that must fit models or write files do that
work when called.
"""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.functions.labels import severity_binary
from crashcast.functions.missing import is_present
from crashcast.functions.timestamps import (duration_minutes, duration_seconds, parse_timestamp,
                                            truncate_timestamp_text)
from crashcast.functions.weather import with_weather_group
from crashcast.operators import cleaning, metrics, profiling, stations, suggestions
from crashcast.operators import features as feat
from crashcast.plans.modelling import modelling_rows, with_side
from crashcast.schema import ACCIDENT_SCHEMA, MEASURE_RENAMES
from crashcast.sources import csv_files, export_lines, tables, validation, workspace

STAND_IN_THRESHOLD = 130.0


# ---------------------------------------------------------------- labels, columns, times

def severity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID, Severity and the binary label (0 for severity 1 or 2, else 1)."""
    a = tables.accidents(spark, tables_dir)
    return a.select("ID", "Severity", severity_binary("Severity").alias("Severity_Binary"))


def class_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of severity 1 or 2 (majority) and 3 or 4 (minority), tagged with their side."""
    a = tables.accidents(spark, tables_dir).select("ID", "Severity")
    return cleaning.filter_classes(a)


def accident_weather_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID, Weather_Condition and its weather group by exact vocabulary lookup, else Unknown."""
    a = tables.accidents(spark, tables_dir).select("ID", "Weather_Condition")
    return with_weather_group(a, tables.weather_groups(spark, tables_dir))


def model_input_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key, the severity and the raw model inputs, unchanged."""
    return cleaning.select_model_columns(tables.accidents(spark, tables_dir))


def unit_free_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID and the seven measures under their unit-free names."""
    a = tables.accidents(spark, tables_dir).select("ID", *MEASURE_RENAMES)
    return cleaning.rename_measures(a)


def timestamp_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID and the first 19 characters of the start and end time text."""
    a = tables.accidents(spark, tables_dir)
    return a.select("ID", truncate_timestamp_text("Start_Time").alias("start_text"),
                    truncate_timestamp_text("End_Time").alias("end_text"))


def parsed_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID and the start and end times as wall-clock timestamps; null when malformed."""
    a = tables.accidents(spark, tables_dir)
    return a.select("ID", parse_timestamp("Start_Time").alias("start_time"),
                    parse_timestamp("End_Time").alias("end_time"))


def durations_in_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID and the whole-second duration; null when either time does not parse."""
    a = tables.accidents(spark, tables_dir)
    return a.select("ID", duration_seconds().alias("Duration_Seconds"))


def durations_in_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID and the duration in fractional minutes; null when either time does not parse."""
    a = tables.accidents(spark, tables_dir)
    return a.select("ID", duration_minutes().alias("Duration_Minutes"))


def unparseable_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose start or end time is null or malformed, with which side failed."""
    a = tables.accidents(spark, tables_dir)
    bad_start, bad_end = parse_timestamp("Start_Time").isNull(), parse_timestamp("End_Time").isNull()
    reason = F.when(bad_start & bad_end, "both").when(bad_start, "start").otherwise("end")
    return a.where(bad_start | bad_end).select("ID", "Start_Time", "End_Time", reason.alias("reason"))


def negative_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that end before they start, with the duration in minutes."""
    return profiling.negative_durations(tables.accidents(spark, tables_dir))


def modelling_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The modelling table of every accident row (label, measures, weather group, duration)."""
    return cleaning.feature_table(tables.accidents(spark, tables_dir), tables.weather_groups(spark, tables_dir))


# ---------------------------------------------------------------- stand-in scorer metrics

def with_rule_score(accidents: DataFrame) -> DataFrame:
    """The rows with humidity and visibility, their score = humidity + 10 x (10 - visibility), and prediction 1 from 130 up."""
    rows = accidents.where(is_present(accidents, "Humidity_pct") & is_present(accidents, "Visibility_mi"))
    scored = rows.withColumn("score", F.col("Humidity_pct") + F.lit(10.0) * (F.lit(10.0) - F.col("Visibility_mi")))
    return scored.withColumn("prediction", F.when(F.col("score") >= STAND_IN_THRESHOLD, 1.0).otherwise(0.0))


def stand_in_scores(spark: SparkSession, tables_dir: str, with_group: bool = False) -> DataFrame:
    """A fixed scoring rule and the binary severity, for checking the metric operators without a trained model."""
    out = with_rule_score(tables.accidents(spark, tables_dir)).select(
        "Weather_Condition", "score", severity_binary("Severity").cast("double").alias("label"), "prediction")
    if with_group:
        return with_weather_group(out, tables.weather_groups(spark, tables_dir))
    return out.drop("Weather_Condition")


def stand_in_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four confusion cells of the fixed scoring rule."""
    return metrics.confusion_matrix(stand_in_scores(spark, tables_dir))


def stand_in_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells, accuracy, precision, recall and F1 of the fixed scoring rule."""
    return metrics.classification_metrics(stand_in_scores(spark, tables_dir))


def stand_in_swapped_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed rule's figures with label and prediction exchanged."""
    return metrics.swapped_order_metrics(stand_in_scores(spark, tables_dir))


def stand_in_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact tie-aware AUC of the fixed score, with the class counts."""
    return metrics.roc_auc(stand_in_scores(spark, tables_dir))


def stand_in_binned_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the fixed score from at most 1,000 thresholds."""
    return metrics.roc_auc_binned(stand_in_scores(spark, tables_dir), num_bins=1000)


def stand_in_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells, precision, recall and F1 of the severe class at every cutoff of the fixed score."""
    return metrics.threshold_metrics(stand_in_scores(spark, tables_dir))


def stand_in_metrics_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed rule's cells and ratios per weather group."""
    return metrics.metrics_by_group(stand_in_scores(spark, tables_dir, with_group=True), "Weather_Grouped")


# ---------------------------------------------------------------- feature stages

def _feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modelling_rows(tables.accidents(spark, tables_dir), tables.weather_groups(spark, tables_dir))


def weather_index_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather group: rows and its index by falling frequency over all accident rows."""
    t = modelling_table(spark, tables_dir).select("Weather_Grouped")
    return feat.category_index_table(t)


def weather_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID, the weather group index and its indicator array, fitted on all accident rows."""
    t = modelling_table(spark, tables_dir).select("ID", "Weather_Grouped")
    model = feat.category_indexer().fit(t)
    enc = feat.category_encoder().fit(model.transform(t))
    out = enc.transform(model.transform(t))
    return out.select("ID", F.col("Weather_Index").alias("weather_index"), feat.as_array("Weather", "weather"))


def assembled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID and the unscaled feature array of every row with all model inputs."""
    rows = _feature_rows(spark, tables_dir)
    stages = feat.feature_stages()[:3]
    model = Pipeline(stages=stages).fit(rows)
    return model.transform(rows).select("ID", feat.as_array("features"))


def scaled_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID and the scaled feature array, every stage fitted on all rows with model inputs."""
    rows = _feature_rows(spark, tables_dir)
    model = feat.fit_feature_stages(rows)
    return model.transform(rows).select("ID", feat.as_array("scaled_features"))


def features_fitted_on_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID, side and scaled features, with every stage fitted on the train side only."""
    rows = with_side(_feature_rows(spark, tables_dir))
    model = feat.fit_feature_stages(rows.where(F.col("side") == "train"))
    return model.transform(rows).select("ID", "side", feat.as_array("scaled_features"))


# ---------------------------------------------------------------- CSV exports and files

def export_records_declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export record line typed into the declared schema; tokens such as NA stay text."""
    return export_lines.scan_with_schema(tables.export_lines(spark, tables_dir))


def export_records_with_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export record line with empty fields and NA-type tokens as null, types inferred."""
    return export_lines.scan_with_tokens_inferred(tables.export_lines(spark, tables_dir))


def export_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines whose field count is not 14, with their file and position."""
    return export_lines.quarantine(tables.export_lines(spark, tables_dir))


def export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the well-formed export lines (the quarantine is the other half)."""
    records, _ = export_lines.ingest(tables.export_lines(spark, tables_dir))
    return records


def export_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record IDs found on more than one export line, with those lines."""
    return export_lines.duplicate_records(tables.export_lines(spark, tables_dir))


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the accident table as a CSV folder (header, overwrite) and read it back."""
    path = workspace.new_folder(spark, "csv-round-trip")
    csv_files.write_csv(tables.accidents(spark, tables_dir), path, mode="overwrite")
    return csv_files.read_csv(spark, path, schema=ACCIDENT_SCHEMA, multi_line=True)


def accident_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected against actual column types; fails the run naming any bad column."""
    a = tables.accidents(spark, tables_dir)
    return validation.require_schema(spark, a, ACCIDENT_SCHEMA)


# ---------------------------------------------------------------- profiles

def complete_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident rows with a value in every column."""
    return cleaning.drop_incomplete(tables.accidents(spark, tables_dir))


def accident_table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the accident table."""
    return profiling.table_shape(tables.accidents(spark, tables_dir))


def first_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five accident rows by ID."""
    return profiling.preview(tables.accidents(spark, tables_dir), "ID", 5)


def accident_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls and NaNs per accident column."""
    return profiling.null_profile(tables.accidents(spark, tables_dir))


def repeated_accident_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDs delivered more than once, with their row counts."""
    return profiling.duplicate_keys(tables.accidents(spark, tables_dir).select("ID"), "ID", "copies")


def distinct_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per accident record."""
    return profiling.dedup(tables.accidents(spark, tables_dir), "ID")


def complete_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows per severity, sorted by severity."""
    return profiling.class_counts(cleaning.drop_incomplete(tables.accidents(spark, tables_dir)), "Severity")


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per binary severity label."""
    return profiling.label_balance(tables.accidents(spark, tables_dir).select("Severity"))


def weather_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct weather text, null included."""
    return profiling.distinct_values(tables.accidents(spark, tables_dir), "Weather_Condition")


def weather_vocabulary_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather texts the vocabulary does not hold, with their row counts."""
    a = tables.accidents(spark, tables_dir).select("Weather_Condition")
    return profiling.vocabulary_gaps(a, tables.weather_groups(spark, tables_dir))


def weather_spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather texts the vocabulary does not hold, each with the text it probably means."""
    return suggestions.nearest_texts(weather_vocabulary_gaps(spark, tables_dir), tables.weather_groups(spark, tables_dir))


def filled_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather readings of every accident row, missing ones taken from the same station at the nearest time."""
    return stations.fill_from_station(tables.accidents(spark, tables_dir))


def severity_by_weather_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severe share per weather group over severities 1 to 4."""
    return profiling.severity_by_group(tables.accidents(spark, tables_dir), tables.weather_groups(spark, tables_dir))


def severity_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severe share per state (null state as its own row), over severities 1 to 4."""
    return profiling.severe_share_by(tables.accidents(spark, tables_dir).select("State", "Severity"), "State")


def severity_by_start_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severe share per hour of day of the parsed start time (null when the start does not parse)."""
    a = tables.accidents(spark, tables_dir)
    hour = F.hour(parse_timestamp("Start_Time")).alias("start_hour")
    return profiling.severe_share_by(a.select("Severity", hour), "start_hour")


def severity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severe share per calendar month (first day of the month) of the parsed start time."""
    a = tables.accidents(spark, tables_dir)
    month = F.trunc(F.to_date(parse_timestamp("Start_Time")), "month").alias("start_month")
    return profiling.severe_share_by(a.select("Severity", month), "start_month")


def severity_by_road_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severe share per road-feature flag and value."""
    return profiling.severe_share_by_flag(tables.accidents(spark, tables_dir))


def duration_stats_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per binary label: rows with a duration and its mean, minimum and maximum."""
    return profiling.duration_stats_by_label(tables.accidents(spark, tables_dir))


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation and range of each numeric model input."""
    return profiling.feature_summary(tables.accidents(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and tail durations per binary label."""
    return profiling.approx_duration_quantiles(tables.accidents(spark, tables_dir))


def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count and an estimate of the distinct IDs."""
    return profiling.approx_distinct(tables.accidents(spark, tables_dir).select("ID"), "ID", rsd=0.0025)


def approx_conditions_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: rows and an estimate of the distinct weather texts."""
    a = tables.accidents(spark, tables_dir).select("State", "Weather_Condition")
    return profiling.approx_distinct_by(a, "State", "Weather_Condition", "conditions", rsd=0.01)
