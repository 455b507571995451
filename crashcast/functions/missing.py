"""What counts as a missing value."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-field tokens read as missing in CSV exports (case counts), besides the empty field.
MISSING_TOKENS = ("NA", "N/A", "null", "NaN", "None", "n/a", "#N/A", "nan", "NULL", "<NA>")

# Whole-field tokens that preparation reads as missing (case counts), besides the empty field.
PREPARATION_TOKENS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                      "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def is_present(df: DataFrame, name: str) -> Column:
    """True when the column holds a value: not null and, for floating types, not NaN."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def all_present(df: DataFrame, columns=None) -> Column:
    """True when every listed column (default: all) holds a value."""
    names = list(columns) if columns is not None else df.columns
    return reduce(lambda a, b: a & b, [is_present(df, n) for n in names])


def null_if_token(c, tokens=MISSING_TOKENS, empty_is_missing: bool = True) -> Column:
    """The text, or null when it is empty or equals one of ``tokens`` as a whole."""
    c = F.col(c) if isinstance(c, str) else c
    values = list(tokens) + ([""] if empty_is_missing else [])
    return F.when(~c.isin(*values), c)
