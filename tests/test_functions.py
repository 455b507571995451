"""Column functions: key hashes, labels, weather groups, timestamps, rounding."""

import datetime

from pyspark.sql import functions as F

from crashcast.functions.hashing import key_hash
from crashcast.functions.labels import class_side, severity_binary
from crashcast.functions.timestamps import duration_minutes, duration_seconds, parse_timestamp
from crashcast.functions.weather import with_weather_group


def test_key_hash_is_the_portable_md5_prefix(spark):
    row = spark.range(1).select(key_hash("split", F.lit(42)).alias("h")).first()
    assert row.h == 775919460768462969


def test_labels_and_sides(spark):
    df = spark.createDataFrame([(s,) for s in (1, 2, 3, 4, 0, 5, None)], "Severity int")
    got = {r.Severity: (r.b, r.side) for r in
           df.select("Severity", severity_binary("Severity").alias("b"), class_side("Severity").alias("side")).collect()}
    assert got == {1: (0, "majority"), 2: (0, "majority"), 3: (1, "minority"), 4: (1, "minority"),
                   0: (1, None), 5: (1, None), None: (1, None)}


def test_weather_matching_is_exact(spark):
    vocab = spark.createDataFrame([("Fair", "Clear/Fair"), ("Light Rain", "Rain"), ("N/A Precipitation", "Clear/Fair")],
                                  "condition string, weather_group string")
    texts = ["Fair", "fair", "Fair ", " Fair", "LIGHT RAIN", "Light Rain", "Mist", "", None, "N/A Precipitation",
             "Thunder / Windy"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, Weather_Condition string")
    got = [r.Weather_Grouped for r in with_weather_group(df, vocab).orderBy("i").collect()]
    assert got == ["Clear/Fair", "Unknown", "Unknown", "Unknown", "Unknown", "Rain", "Unknown", "Unknown", "Unknown",
                   "Clear/Fair", "Unknown"]


def test_durations_and_malformed_times(spark):
    cases = [
        ("2020-01-01 10:00:00", "2020-01-01 10:01:30", 1.5),
        ("2020-01-01 10:00:00.900000000", "2020-01-01 10:01:00.100", 1.0),
        ("2020-02-28 23:30:00", "2020-03-01 00:30:00", 1500.0),
        ("2020-01-01 10:05:00", "2020-01-01 10:00:00", -5.0),
        ("2021-03-14 01:30:00", "2021-03-14 03:30:00", 120.0),
        ("junk", "2020-01-01 10:00:00", None),
        ("2020-02-30 00:00:00", "2020-03-01 00:00:00", None),
        ("2020-01-01T10:00:00", "2020-01-01 11:00:00", None),
        ("2020-01-01", "2020-01-01 11:00:00", None),
        (" 2020-01-01 10:00:00", "2020-01-01 11:00:00", None),
        ("2020-01-01 24:00:00", "2020-01-02 11:00:00", None),
        (None, "2020-01-01 11:00:00", None),
    ]
    df = spark.createDataFrame([(i, s, e) for i, (s, e, _) in enumerate(cases)], "i int, Start_Time string, End_Time string")
    for tz in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        got = [r.m for r in df.select("i", duration_minutes().alias("m")).orderBy("i").collect()]
        assert got == [c[2] for c in cases], tz
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    secs = df.select(duration_seconds().alias("s")).where("i = 0").first().s
    assert secs == 90
    ts = df.select(parse_timestamp("Start_Time").alias("t")).where("i = 1").first().t
    assert ts == datetime.datetime(2020, 1, 1, 10, 0, 0)


def test_preparation_reads_every_missing_value_token_as_missing(spark):
    from crashcast.functions.missing import PREPARATION_TOKENS
    from crashcast.plans.preparation import tokens_as_missing
    kept = ["Fair", "NAN", "na", " NA", "NA "]
    df = spark.createDataFrame([(t,) for t in [*PREPARATION_TOKENS, "", None, *kept]], "text string")
    found = [r.text for r in tokens_as_missing(df).collect()]
    assert len(PREPARATION_TOKENS) == 18 and found == [None] * 20 + kept
