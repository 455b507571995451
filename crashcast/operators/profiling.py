"""Profiles of accident tables: class balance, vocabulary, shape, nulls, duplicates, spreads.

Each profile is one aggregation (combined map-side before the shuffle), so its
cost is one scan of the columns it reads plus a shuffle of partial rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashcast.functions.labels import NEGATIVE_SEVERITIES, POSITIVE_SEVERITIES, severity_binary
from crashcast.functions.timestamps import duration_minutes
from crashcast.functions.weather import vocabulary_lookup, with_weather_group


def class_counts(df: DataFrame, key: str = "Severity") -> DataFrame:
    """Rows per value of ``key`` (null keys left out), sorted by key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count")).orderBy(key)


def label_balance(df: DataFrame, severity: str = "Severity", label: str = "Severity_Binary") -> DataFrame:
    """Rows per binary severity label; null severities count as severe."""
    return df.groupBy(severity_binary(severity).alias(label)).agg(F.count(F.lit(1)).alias("count"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` once, null included."""
    return df.select(column).distinct()


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def preview(df: DataFrame, order_by: str = "ID", n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k, not a full sort)."""
    return df.orderBy(order_by).limit(n)


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: nulls, NaNs (doubles only) and the row count, from one scan."""
    aggs, entries = [F.count(F.lit(1)).alias("__rows")], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}"))
            nan = F.col(f"x{i}")
        else:
            nan = F.lit(0).cast("bigint")
        entries.append(F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                                nan.alias("nans")))
    one = df.agg(*aggs)
    return one.select(F.explode(F.array(*entries)).alias("e"), "__rows").select(
        "e.column_name", "e.nulls", "e.nans", F.col("__rows").alias("rows"))


def duplicate_keys(df: DataFrame, key: str = "ID", out: str = "copies") -> DataFrame:
    """Keys held by more than one row, with their row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)


def dedup(df: DataFrame, key: str = "ID") -> DataFrame:
    """One row per key, for tables whose rows sharing a key are identical copies.

    Distinct whole rows are then exactly one row per key, and the whole-row
    distinct runs as a hash aggregation (combined map-side) instead of the
    sort-based ``first()`` aggregation a per-key deduplication plans as.
    """
    return df.distinct()


def summary_stats(df: DataFrame, columns: dict) -> DataFrame:
    """One row per named numeric expression: n (not null, not NaN), mean, stddev, min, max."""
    aggs, entries = [], []
    for i, (name, expr) in enumerate(columns.items()):
        v = F.when(expr.isNotNull() & ~F.isnan(expr), expr)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        entries.append(F.struct(F.lit(name).alias("feature"), F.col(f"n{i}").alias("n"),
                                F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                                F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max")))
    return df.agg(*aggs).select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def feature_summary(df: DataFrame) -> DataFrame:
    """Spread of each numeric model input, including the derived duration in minutes."""
    measures = ["Distance_mi", "Humidity_pct", "Pressure_in", "Temperature_F", "Visibility_mi",
                "Wind_Speed_mph", "Precipitation_in"]
    cols = {m: F.col(m).cast("double") for m in measures}
    cols["Duration_Minutes"] = duration_minutes("Start_Time", "End_Time")
    return summary_stats(df, cols)


def duration_stats_by_label(df: DataFrame, label: str = "Severity_Binary") -> DataFrame:
    """Per binary label: rows with a duration, and the mean, min and max duration in minutes."""
    d = duration_minutes("Start_Time", "End_Time")
    return (df.select(severity_binary("Severity").alias(label), d.alias("__d"))
            .groupBy(label).agg(F.count("__d").alias("n"), F.avg("__d").alias("mean_minutes"),
                                F.min("__d").alias("min_minutes"), F.max("__d").alias("max_minutes")))


def negative_durations(df: DataFrame, key: str = "ID") -> DataFrame:
    """Rows whose end comes before their start, with the duration in minutes."""
    d = duration_minutes("Start_Time", "End_Time")
    return df.select(key, "Start_Time", "End_Time", d.alias("Duration_Minutes")) \
        .where(F.col("Duration_Minutes") < 0)


def vocabulary_gaps(df: DataFrame, vocabulary: DataFrame, condition: str = "Weather_Condition") -> DataFrame:
    """Texts the vocabulary does not hold exactly (null included), with their row counts."""
    lookup = vocabulary_lookup(vocabulary)
    gaps = df.join(lookup, df[condition] == lookup["__wx_condition"], "left_anti")
    return gaps.groupBy(condition).agg(F.count(F.lit(1)).alias("rows"))


def severe_share_by(df: DataFrame, key) -> DataFrame:
    """Per value of ``key`` (a column name or expression): rows of severity 1 to 4, severe rows, severe share."""
    s = F.col("Severity")
    k = F.col(key) if isinstance(key, str) else key
    scoped = df.where(s.isin(*NEGATIVE_SEVERITIES, *POSITIVE_SEVERITIES))
    return (scoped.groupBy(k).agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_if(s.isin(*POSITIVE_SEVERITIES)).alias("severe"))
            .withColumn("severe_share", F.col("severe") / F.col("rows")))


ROAD_FEATURES = ["Amenity", "Bump", "Crossing", "Give_Way", "Junction", "No_Exit", "Railway", "Roundabout",
                 "Station", "Stop", "Traffic_Calming", "Traffic_Signal", "Turning_Loop"]


def severe_share_by_flag(df: DataFrame, flags=ROAD_FEATURES) -> DataFrame:
    """Per road-feature flag and its value (true, false or null): rows, severe rows and severe share.

    All flags are counted in one aggregation, whose single row is then expanded.
    """
    s = F.col("Severity")
    scoped = df.where(s.isin(*NEGATIVE_SEVERITIES, *POSITIVE_SEVERITIES))
    cases = [(f, v, F.col(f).eqNullSafe(F.lit(v))) for f in flags for v in (True, False, None)]
    one = scoped.agg(*[F.struct(F.lit(f).alias("feature"), F.lit(v).cast("boolean").alias("present"),
                                F.count_if(here).alias("rows"),
                                F.count_if(here & s.isin(*POSITIVE_SEVERITIES)).alias("severe")).alias(f"c{i}")
                       for i, (f, v, here) in enumerate(cases)])
    return (one.select(F.inline(F.array(*one.columns))).where("rows > 0")
            .withColumn("severe_share", F.col("severe") / F.col("rows")))


def severity_by_group(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per weather group: rows of severity 1 to 4, severe rows and the severe share."""
    s = F.col("Severity")
    scoped = df.where(s.isin(*NEGATIVE_SEVERITIES, *POSITIVE_SEVERITIES)).select("Severity", "Weather_Condition")
    grouped = with_weather_group(scoped, vocabulary)
    return (grouped.groupBy("Weather_Grouped")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(s.isin(*POSITIVE_SEVERITIES)).alias("severe"))
            .withColumn("severe_share", F.col("severe") / F.col("rows")))


def approx_duration_quantiles(df: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000,
                              label: str = "Severity_Binary") -> DataFrame:
    """Per label: rows with a duration and approximate duration quantiles (rank error 1/accuracy)."""
    d = duration_minutes("Start_Time", "End_Time")
    q = F.percentile_approx("__d", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (df.select(severity_binary("Severity").alias(label), d.alias("__d")).where(F.col("__d").isNotNull())
            .groupBy(label).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select(label, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)]))


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.005) -> DataFrame:
    """One row: exact row count and an HyperLogLog++ estimate of distinct ``column`` values."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.approx_count_distinct(column, rsd).alias(f"distinct_{column.lower()}s"))


def approx_distinct_by(df: DataFrame, by: str, column: str, out: str, rsd: float = 0.01) -> DataFrame:
    """Per ``by`` value (nulls left out): exact rows and an estimate of distinct non-null ``column``."""
    return (df.where(F.col(by).isNotNull()).groupBy(by)
            .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(column, rsd).alias(out)))
