"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

Words are runs of other characters than ASCII white space.  Every text is
measured whole.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: The commonest function words of English, German, French and Spanish.
STOP_WORDS = ["a", "and", "be", "by", "for", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
              "das", "dem", "den", "der", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
              "au", "dans", "des", "du", "en", "est", "et", "la", "le", "les", "pour", "que", "qui", "sur", "un", "une",
              "con", "de", "del", "el", "es", "las", "los", "no", "para", "por", "se", "su", "una", "y"]

#: Rule name, measured ratio, least and greatest value that pass (None: no bound).
RULES = [
    ("word_length", "word_chars / n_words", 2.0, 15.0),
    ("symbols", "n_symbols / n_words", None, 0.3),
    ("stop_words", "n_stop_words / n_words", 0.02, None),
    ("repeated_lines", "n_dup_lines / n_lines", None, 0.5),
]


def _measures(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Counts of words, characters, symbols, stop words, lines and repeated word windows."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = documents.select(F.col(f"`{id_col}`").alias(id_col), text.alias("_text"))
    lines = F.filter(F.split("_text", "\n"), lambda x: F.length(F.translate(x, WHITE_SPACE, "")) > 0)
    rows = rows.select(
        id_col, F.filter(F.split("_text", "[ \\t-\\r]+"), lambda x: x != "").alias("_words"), lines.alias("_lines"),
        F.length(F.translate("_text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"))
    windows = F.when(F.size("_words") > 2, F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.struct(F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("at"))))
    rows = rows.select(
        id_col, "word_chars", "n_symbols", F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.sort_array(windows).alias("_windows"))
    again = F.sort_array(F.transform(F.filter("_windows", lambda w, i: (
        (w["h"] == F.get("_windows", i - 1)["h"]).eqNullSafe(F.lit(True))
        | (w["h"] == F.get("_windows", i + 1)["h"]).eqNullSafe(F.lit(True)))), lambda w: w["at"]))
    rows = rows.withColumn("_again", again)
    covered = F.aggregate(F.transform("_again", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_again", i + 1) - at, F.lit(3)))),
                          F.lit(0).cast("long"), lambda total, x: total + x)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_windows", "_again")


def compiled(rules: list[tuple]) -> Column:
    """Names of the broken rules of a row of measures, as an array; a ratio without a value breaks none."""
    def broken(name, ratio, least, greatest):
        value = F.expr(f"try_divide({', '.join(ratio.split(' / '))})")
        bounds = [value < least] * (least is not None) + [value > greatest] * (greatest is not None)
        failed = bounds[0] if len(bounds) == 1 else bounds[0] | bounds[1]
        return F.when(failed, F.lit(name))

    return F.array_compact(F.array(*[broken(*r) for r in rules]))


def quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: list[tuple] = RULES) -> DataFrame:
    """Measures and verdict of every document; one row per input row, other columns are ignored.

    ``base_failed``: fewer than 50 words, or more than half of the words in repeated 3-word windows.
    ``kept``: neither that nor any of the ``rules`` is broken; ``broken_rules`` names those that are.
    Null and empty texts have no words and are not kept.
    """
    rows = _measures(documents, id_col, text_col)
    rows = rows.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    rows = rows.withColumn("broken_rules", compiled(rules))
    return rows.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"), "n_stop_words", "n_lines", "broken_rules")
