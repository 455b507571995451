"""Severity labels and class sides."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE_SEVERITIES = (1, 2)
POSITIVE_SEVERITIES = (3, 4)


def severity_binary(severity="Severity", negatives=NEGATIVE_SEVERITIES) -> Column:
    """0 for the non-severe levels, 1 for anything else (null and out-of-range included)."""
    c = F.col(severity) if isinstance(severity, str) else severity
    return F.when(c.isin(*negatives), F.lit(0)).otherwise(F.lit(1)).cast("int")


def class_side(severity="Severity", majority=NEGATIVE_SEVERITIES, minority=POSITIVE_SEVERITIES) -> Column:
    """'majority', 'minority' or null for severities outside both sets."""
    c = F.col(severity) if isinstance(severity, str) else severity
    return F.when(c.isin(*majority), F.lit("majority")).when(c.isin(*minority), F.lit("minority"))
