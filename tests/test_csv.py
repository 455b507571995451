"""CSV: export-line parsing, missing tokens, quarantine, and a lossless folder round trip."""

import os
import tempfile

from pyspark.sql import types as T

from crashcast.functions.missing import MISSING_TOKENS
from crashcast.sources import export_lines
from crashcast.sources.export_lines import field_count

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("note", T.StringType()),
                       T.StructField("x", T.DoubleType())])


def lines(spark, texts):
    rows = [(i + 1, "f.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


# Made-up export lines, including deliberately malformed ones.
TEXTS = ["id,note,x", '1,"a ""b"", c",1.5', "2,ok,NA\r", "3,,2.0", "4,N/A Precipitation,0.0", "5,None,3.0",
         "", "id,note,x", '6,"",4.0', "7,short", "8,too,many,fields", '9," padded ",nan']


def test_declared_schema_keeps_tokens_as_text(spark):
    out = {r.line_id: r for r in export_lines.scan_with_schema(lines(spark, TEXTS), SCHEMA).collect()}
    assert set(out) == {2, 3, 4, 5, 6, 9, 10, 11, 12}
    assert (out[2].note, out[2].x) == ('a "b", c', 1.5)
    assert out[3].x is None and out[3].note == "ok"
    assert out[4].note is None
    assert out[6].note == "None"
    assert out[9].note == ""
    assert out[10].x is None
    assert out[12].note == " padded "


def test_tokens_and_empty_fields_are_missing(spark):
    out = {r.line_id: r for r in export_lines.scan_with_tokens(lines(spark, TEXTS), SCHEMA,
                                                               tokens=MISSING_TOKENS).collect()}
    assert out[5].note == "N/A Precipitation"
    assert out[6].note is None and out[9].note is None and out[12].x is None


def test_quarantine_and_ingest_split_the_lines(spark):
    records, bad = export_lines.ingest(lines(spark, TEXTS), SCHEMA)
    assert sorted(r.line_id for r in bad.collect()) == [10, 11]
    assert {r.line_id: r.n_fields for r in bad.collect()} == {10: 2, 11: 4}
    assert sorted(r.line_id for r in records.collect()) == [2, 3, 4, 5, 6, 9, 12]


def test_field_count_respects_quotes(spark):
    df = spark.createDataFrame([('a,"b,c",d',), ('"x""y",z',), ("",), ('"open, quote',)], "t string")
    assert [r.n for r in df.select(field_count(df.t).alias("n")).collect()] == [3, 2, 1, 1]
