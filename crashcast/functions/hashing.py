"""Portable key hashes for reproducible random decisions.

``key_hash(salt, key)`` reads the first 15 hex digits of
``md5('<salt>:<seed>:<key>')`` as a 60-bit non-negative integer.  The value
depends only on the salt, the seed and the key text, never on partitioning or
row order, and any SQL engine with ``md5`` can recompute it.  Each purpose
(ranking, drawing, sampling, splitting, folding) uses its own salt so that the
decisions are independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 599
HASH_BITS = 60


def key_hash(salt: str, key, seed: int = DEFAULT_SEED) -> Column:
    """60-bit hash of ``key`` (a column or column name) under ``salt`` and ``seed``."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{salt}:{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def unit_interval(salt: str, key, seed: int = DEFAULT_SEED, resolution: int = 10000) -> Column:
    """Integer in ``[0, resolution)`` taken from the key hash; used for split shares."""
    return F.pmod(key_hash(salt, key, seed), F.lit(resolution))
