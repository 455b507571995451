"""Weather text to weather group, by exact lookup in a vocabulary table.

The vocabulary maps each exact ``Weather_Condition`` text to one of six
groups.  Matching is exact: case, spaces and Unicode all count, so near
spellings, the empty string and null fall into ``Unknown``.  The vocabulary is
a small lookup table joined by broadcast once its rows and bytes are measured;
a vocabulary beyond those bounds is joined by shuffle instead (where adaptive
execution splits the partitions of very common texts).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.operators.sizing import small_enough_to_broadcast

UNKNOWN_GROUP = "Unknown"
def vocabulary_lookup(vocabulary: DataFrame, condition_col="condition", group_col="weather_group") -> DataFrame:
    """``(__wx_condition, __wx_group)`` per vocabulary row, broadcast when small.

    Conditions are unique in the vocabulary, so each record matches at most one row.
    """
    lookup = vocabulary.select(F.col(condition_col).alias("__wx_condition"),
                               F.col(group_col).alias("__wx_group"))
    if small_enough_to_broadcast(lookup):
        lookup = F.broadcast(lookup)
    return lookup


def with_weather_group(df: DataFrame, vocabulary: DataFrame, condition="Weather_Condition",
                       out="Weather_Grouped", condition_col="condition", group_col="weather_group") -> DataFrame:
    """Add ``out``: the vocabulary group of ``condition`` matched exactly, else 'Unknown'."""
    lookup = vocabulary_lookup(vocabulary, condition_col, group_col)
    joined = df.join(lookup, df[condition] == lookup["__wx_condition"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__wx_group"), F.lit(UNKNOWN_GROUP))) \
        .drop("__wx_condition", "__wx_group")
