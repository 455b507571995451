"""Known texts that a misspelt one probably means, by an index of deletion variants.

Two texts within k edits of each other have a common variant that leaves out at most k characters of
each.  Both sides are indexed by their variants and joined on equality, so no text is
compared with the whole vocabulary, and the edit distance is taken for the few pairs that meet.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "[ \\t\\r\\n\\u00A0]+"


def plain_spelling(text: Column) -> Column:
    """The text with A-Z in lower case, single spaces and none at its ends; other letters stay as they are."""
    return F.trim(F.regexp_replace(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), SPACES, " "))


def _without_one(texts: Column) -> Column:
    """An array of texts, and each of them without any one of its characters."""
    shorter = F.flatten(F.transform(texts, lambda t: F.when(F.length(t) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
        lambda i: F.concat(F.substring(t, 1, i - 1), F.substring(t, i + 1, F.length(t))))).otherwise(F.array(t))))
    return F.array_distinct(F.concat(texts, shorter))


def _variants(df: DataFrame, text: str, edits: int) -> DataFrame:
    """``df`` once for each variant of column ``text`` that leaves out up to ``edits`` characters."""
    df = df.withColumn("variants", F.array(text))
    for _ in range(edits):
        df = df.withColumn("variants", _without_one(F.col("variants")))
    return df.withColumn("variant", F.explode("variants")).drop("variants")


def nearest_texts(texts: DataFrame, vocabulary: DataFrame, text_col: str = "Weather_Condition", condition_col: str = "condition",
                  group_col: str = "weather_group", max_edits: int = 2) -> DataFrame:
    """Every row of ``texts`` with the vocabulary text it is nearest to.

    Adds ``suggestion``, its ``group_col`` and ``edits``, the characters to insert, delete or replace when case
    and spacing don't count.  All three are null without a text or with more than ``max_edits``.  Ties go to the first
    condition in code-point order.  The texts must be distinct.
    """
    known = vocabulary.select(F.col(condition_col).alias("suggestion"), F.col(group_col), plain_spelling(F.col(condition_col)).alias("known"))
    longest = known.agg(F.max(F.length("known"))).first()[0] or 0
    # A longer text is too far from every condition, and would have very many variants.
    asked = texts.select(text_col, plain_spelling(F.col(text_col)).alias("asked")).where(F.length("asked") <= longest + max_edits)
    pairs = _variants(asked, "asked", max_edits).join(_variants(known, "known", max_edits), "variant")
    edits = F.levenshtein("asked", "known", max_edits)
    best = (pairs.select(text_col, F.struct(edits.alias("edits"), "suggestion", group_col).alias("found")).where("found.edits >= 0")
            .groupBy(text_col).agg(F.min("found").alias("found")))
    return texts.join(best, text_col, "left").select(*texts.columns, "found.suggestion", f"found.{group_col}", "found.edits")
