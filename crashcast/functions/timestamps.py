"""Timestamp text cleaning, parsing and durations.

Times arrive as wall-clock text ``yyyy-MM-dd HH:mm:ss``, possibly followed by
a fraction.  The first 19 characters are kept, checked for that exact shape
and read as a ``timestamp_ntz``; anything else becomes null instead of failing
the job.  Durations are differences of wall-clock times, so the session time
zone and daylight-saving changes have no effect.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_timestamp_text(c) -> Column:
    """The first 19 characters of the text (all of it if shorter); null stays null."""
    return F.substring(_col(c).cast("string"), 1, 19)


def parse_timestamp(c, strict: bool = False) -> Column:
    """Parse the first 19 characters as a wall-clock timestamp; null when malformed.

    With ``strict=True`` a malformed non-null value raises instead.
    """
    text = truncate_timestamp_text(c)
    shaped = text.rlike(TIMESTAMP_SHAPE)
    if strict:
        return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
            F.when(shaped, text).otherwise(F.raise_error(F.concat(F.lit("malformed timestamp: "), text)))
            .cast("timestamp_ntz"))
    return F.when(shaped, text.try_cast("timestamp_ntz"))


def duration_seconds(start="Start_Time", end="End_Time") -> Column:
    """End minus start in whole seconds; negative values kept; null if either side is null."""
    s, e = parse_timestamp(start), parse_timestamp(end)
    return F.timestamp_diff("SECOND", s, e).cast("bigint")


def duration_minutes(start="Start_Time", end="End_Time") -> Column:
    """The whole-second duration divided by 60, without rounding."""
    return (duration_seconds(start, end) / F.lit(60)).cast("double")
