"""Row filters and column shaping of accident records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.functions.labels import NEGATIVE_SEVERITIES, POSITIVE_SEVERITIES, class_side, severity_binary
from crashcast.functions.missing import all_present
from crashcast.functions.timestamps import duration_minutes
from crashcast.functions.weather import with_weather_group
from crashcast.schema import MEASURE_RENAMES, MODEL_INPUT_COLUMNS, RAW_FEATURE_MEASURES


def drop_incomplete(df: DataFrame, subset=None) -> DataFrame:
    """Rows with a value in every column of ``subset`` (default: all); NaN counts as missing."""
    return df.where(all_present(df, subset))


def filter_classes(df: DataFrame, severity="Severity", majority=NEGATIVE_SEVERITIES,
                   minority=POSITIVE_SEVERITIES, side_col="class_side") -> DataFrame:
    """Rows of the majority or minority severities, tagged with their side; others left out."""
    return df.withColumn(side_col, class_side(severity, majority, minority)).where(F.col(side_col).isNotNull())


def select_model_columns(df: DataFrame, columns=MODEL_INPUT_COLUMNS) -> DataFrame:
    """The key, the severity and the raw model inputs, in that order."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


def rename_measures(df: DataFrame, renames=MEASURE_RENAMES) -> DataFrame:
    """Drop the unit suffixes from the measure names, in one projection."""
    return df.withColumnsRenamed(dict(renames))


def feature_table(accidents: DataFrame, vocabulary: DataFrame, keep=("ID",)) -> DataFrame:
    """The modelling table: the columns to ``keep``, binary label, unit-free measures, weather group, duration.

    One projection over the records plus a broadcast lookup of the weather
    vocabulary; every input row gives one output row.
    """
    grouped = with_weather_group(accidents, vocabulary)
    return grouped.select(
        *keep,
        severity_binary("Severity").alias("Severity_Binary"),
        *[F.col(raw).alias(MEASURE_RENAMES[raw]) for raw in
          ("Distance_mi", "Humidity_pct", "Pressure_in", "Temperature_F", "Visibility_mi",
           "Wind_Speed_mph", "Precipitation_in")],
        F.col("Weather_Grouped"),
        duration_minutes("Start_Time", "End_Time").alias("Duration_Minutes"),
    )


def model_input_present(df: DataFrame, measures=None, duration="Duration_Minutes"):
    """Predicate: every measure is neither null nor NaN and the duration is not null."""
    measures = list(measures) if measures is not None else [MEASURE_RENAMES[m] for m in RAW_FEATURE_MEASURES]
    return all_present(df, measures + [duration])
