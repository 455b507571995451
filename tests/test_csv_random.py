"""Export-line parsing agrees with Python's csv module on random, awkward records."""

import csv
import io
import random

from pyspark.sql import types as T

from crashcast.sources import export_lines

ALPHABET = ['a', 'b', ' ', ',', '"', 'é', '東', '1', '.', '-', 'N', 'A']


def random_field(rnd: random.Random) -> str:
    kind = rnd.random()
    if kind < 0.1:
        return ""
    if kind < 0.15:
        return "NA"
    return "".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(1, 12)))


def test_field_count_with_stray_quotes(spark):
    rnd = random.Random(12)
    lines = ['a 5" pipe, x,b', *("".join(rnd.choices(ALPHABET, k=rnd.randint(1, 20))) for _ in range(3000))]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = df.select("line", export_lines.field_count(df.line).alias("n")).collect()
    assert [r.n for r in got] == [len(next(csv.reader([r.line]))) for r in got]


def test_parser_matches_python_csv(spark):
    rnd = random.Random(11)
    width = 5
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    rows, expected = [], {}
    for i in range(400):
        n = rnd.choice([width, width, width, 3, 7])
        fields = [random_field(rnd) for _ in range(n)]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        line = buf.getvalue()
        if line == "" or line == ",".join(f.name for f in schema.fields):
            continue
        if rnd.random() < 0.2:
            line += "\r"
        rows.append((i, "f.csv", i + 2, line))
        expected[i] = next(csv.reader([line.rstrip("\r")]))
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    counted = {r.line_id: r.n_fields for r in export_lines.record_lines(df, header="c0,c1,c2,c3,c4").collect()}
    assert counted == {k: len(v) for k, v in expected.items()}
    parsed = export_lines.scan_with_schema(df, schema).collect()
    for r in parsed:
        want = expected[r.line_id]
        got = [r[f"c{j}"] for j in range(width)]
        for j in range(width):
            if j >= len(want):
                assert got[j] is None
            elif want[j] == "":
                # An empty field: null when unquoted, '' when quoted.
                assert got[j] in (None, "")
            else:
                assert got[j] == want[j], (r.line_id, j, got[j], want[j])
