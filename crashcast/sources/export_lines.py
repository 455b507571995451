"""CSV export files delivered as lines: clean, count fields, parse, type, quarantine.

An export file is a header line followed by record lines.  Here each line is a
row (for instance from ``spark.read.text`` or a table of lines), so every step
is a per-row column expression that Spark runs in whole-stage code without a
shuffle: a trailing carriage return is removed, blank and header lines are
skipped, fields are counted by CSV rules (commas inside quotes do not split, a
doubled quote is one quote) and parsed with ``from_csv``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashcast.functions.missing import MISSING_TOKENS
from crashcast.schema import EXPORT_HEADER, EXPORT_SCHEMA

# A quoted section: a quote that opens a field, then non-quotes or doubled quotes, then the
# closing quote or the end of the line for a field that is never closed.  A quote
# inside an unquoted field is plain text.
QUOTED_SECTION = r'(^|,)"(?:[^"]|"")*+(?:"|$)'
_NULL_MARKER = "\u0001<null>\u0001"
_TEXT = "__text"


def field_count(text: Column) -> Column:
    """Number of CSV fields in a line of text."""
    return F.size(F.split(F.regexp_replace(text, QUOTED_SECTION, "$1"), ",", -1))


def record_lines(lines: DataFrame, line_col: str = "line", line_no_col: str | None = "line_no",
                 header: str = EXPORT_HEADER) -> DataFrame:
    """Lines that can hold records, with ``__text`` (no trailing CR) and ``n_fields``.

    Blank lines, line 1 (when a line-number column is given) and lines equal to
    the header are skipped.
    """
    text = F.regexp_replace(F.col(line_col), "\r$", "")
    df = lines.withColumn(_TEXT, text)
    keep = (F.col(_TEXT) != F.lit("")) & (F.col(_TEXT) != F.lit(header))
    if line_no_col is not None:
        keep = keep & (F.col(line_no_col) != F.lit(1))
    return df.where(keep).withColumn("n_fields", field_count(F.col(_TEXT)))


def parse_fields(df: DataFrame, schema: T.StructType = EXPORT_SCHEMA) -> DataFrame:
    """Add one string column per schema field, parsed from ``__text`` by CSV rules.

    An unquoted empty field is null; a quoted empty field is ''.  Missing
    trailing fields are null and nothing is trimmed.
    """
    text_schema = ", ".join(f"`{f.name}` string" for f in schema.fields)
    opts = {"quote": '"', "escape": '"', "nullValue": _NULL_MARKER,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "mode": "PERMISSIVE"}
    parsed = F.from_csv(F.col(_TEXT), text_schema, opts)
    return df.select("*", *[parsed[f.name].alias(f.name) for f in schema.fields])


def typed_fields(schema: T.StructType = EXPORT_SCHEMA, tokens=None,
                 empty_is_missing: bool = False) -> list[Column]:
    """Columns converting parsed text fields to ``schema``.

    ``tokens`` (whole-field, case-sensitive) and, with ``empty_is_missing``, the
    empty string become null first; a value that does not convert becomes null.
    """
    out = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        missing = list(tokens or []) + ([""] if empty_is_missing else [])
        if missing:
            c = F.when(~c.isin(*missing), c)
        if not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        out.append(c.alias(f.name))
    return out


def scan_with_schema(lines: DataFrame, schema: T.StructType = EXPORT_SCHEMA, key_col: str = "line_id",
                     line_col: str = "line", line_no_col: str | None = "line_no") -> DataFrame:
    """Every record line typed into the declared schema; tokens such as NA stay text."""
    df = parse_fields(record_lines(lines, line_col, line_no_col, _header_of(schema)), schema)
    return df.select(key_col, *typed_fields(schema))


def scan_with_tokens(lines: DataFrame, schema: T.StructType = EXPORT_SCHEMA, key_col: str = "line_id",
                     tokens=MISSING_TOKENS, line_col: str = "line",
                     line_no_col: str | None = "line_no") -> DataFrame:
    """Every record line typed into ``schema``, with empty fields and ``tokens`` as null."""
    df = parse_fields(record_lines(lines, line_col, line_no_col, _header_of(schema)), schema)
    return df.select(key_col, *typed_fields(schema, tokens, empty_is_missing=True))


def infer_types(df: DataFrame, columns: list[str]) -> dict[str, T.DataType]:
    """Type per text column: int when every value is an integer, double when every one is a number.

    One aggregation pass; only one row of flags reaches the driver.
    """
    flags = []
    for name in columns:
        c = F.col(f"`{name}`")
        is_int = c.rlike(r"^\s*[+-]?[0-9]+\s*$") & c.try_cast("int").isNotNull()
        is_num = c.try_cast("double").isNotNull()
        flags.append(F.bool_and(c.isNull() | is_int).alias(f"i{len(flags)}"))
        flags.append(F.bool_and(c.isNull() | is_num).alias(f"d{len(flags) - 1}"))
    row = df.agg(*flags).first()
    types = {}
    for i, name in enumerate(columns):
        all_int, all_num = row[2 * i], row[2 * i + 1]
        types[name] = T.IntegerType() if all_int in (True, None) else (
            T.DoubleType() if all_num else T.StringType())
    return types


def scan_with_tokens_inferred(lines: DataFrame, header_schema: T.StructType = EXPORT_SCHEMA,
                              key_col: str = "line_id", tokens=MISSING_TOKENS,
                              line_col: str = "line", line_no_col: str | None = "line_no") -> DataFrame:
    """Like :func:`scan_with_tokens`, but each column's type is inferred from its values."""
    names = [f.name for f in header_schema.fields]
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    df = parse_fields(record_lines(lines, line_col, line_no_col, _header_of(header_schema)), text_schema)
    text = df.select(key_col, *typed_fields(text_schema, tokens, empty_is_missing=True))
    types = infer_types(text, names)
    return text.select(key_col, *[F.col(f"`{n}`").try_cast(types[n]).alias(n)
                                  if not isinstance(types[n], T.StringType) else F.col(f"`{n}`")
                                  for n in names])


def quarantine(lines: DataFrame, n_fields: int = len(EXPORT_SCHEMA.fields), key_col: str = "line_id",
               file_col: str = "file_name", line_col: str = "line", line_no_col: str = "line_no",
               header: str = EXPORT_HEADER) -> DataFrame:
    """Lines that cannot be records: their field count is not ``n_fields``."""
    df = record_lines(lines, line_col, line_no_col, header)
    return df.where(F.col("n_fields") != F.lit(n_fields)).select(
        key_col, file_col, line_no_col, F.col("n_fields").cast("int").alias("n_fields"),
        F.col(_TEXT).alias(line_col))


def ingest(lines: DataFrame, schema: T.StructType = EXPORT_SCHEMA, key_col: str = "line_id",
           tokens=MISSING_TOKENS, line_col: str = "line",
           line_no_col: str | None = "line_no") -> tuple[DataFrame, DataFrame]:
    """Typed records of well-formed lines, and the quarantined lines, from one pass of cleaning.

    Records: lines with exactly the schema's field count, tokens and empty fields null.
    """
    cleaned = record_lines(lines, line_col, line_no_col, _header_of(schema))
    width = len(schema.fields)
    good = parse_fields(cleaned.where(F.col("n_fields") == F.lit(width)), schema)
    records = good.select(key_col, *typed_fields(schema, tokens, empty_is_missing=True))
    bad_cols = [key_col] + [c for c in ("file_name", line_no_col) if c and c in lines.columns]
    bad = cleaned.where(F.col("n_fields") != F.lit(width)).select(
        *bad_cols, F.col("n_fields").cast("int").alias("n_fields"), F.col(_TEXT).alias(line_col))
    return records, bad


def duplicate_records(lines: DataFrame, schema: T.StructType = EXPORT_SCHEMA, key_col: str = "line_id",
                      line_col: str = "line", line_no_col: str | None = "line_no") -> DataFrame:
    """IDs (first field, exact text) found on more than one well-formed record line.

    ``line_ids`` lists the lines holding each such ID in ascending order; the
    count is aggregated map-side first, so only repeated IDs build a list.
    """
    cleaned = record_lines(lines, line_col, line_no_col, _header_of(schema))
    width = len(schema.fields)
    first = schema.fields[0].name
    good = parse_fields(cleaned.where(F.col("n_fields") == F.lit(width)), schema) \
        .select(F.col(first).alias("ID"), F.col(key_col))
    repeated = good.groupBy("ID").agg(F.count("*").alias("copies")).where(F.col("copies") > 1)
    return (good.join(repeated.select("ID"), "ID", "left_semi")
            .groupBy("ID")
            .agg(F.count("*").alias("copies"), F.sort_array(F.collect_list(key_col)).alias("line_ids")))


def _header_of(schema: T.StructType) -> str:
    return ",".join(f.name for f in schema.fields)
