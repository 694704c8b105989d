"""Portable, partition-independent pseudo-random numbers.

``seeded_hash(seed, key)`` is the first 15 hexadecimal digits of
``md5('<seed>:<key>')`` read as a non-negative BIGINT below ``2**60``.  It
depends only on the seed and the key, never on partitioning or row order, and
any engine with ``md5`` computes the same value, so samples repeat exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_RANGE = float(2 ** HASH_BITS)


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def seeded_hash(seed, key) -> Column:
    """md5-based hash of ``'<seed>:<key>'`` in ``[0, 2**60)``."""
    prefix = F.concat(seed.cast("string"), F.lit(":")) if isinstance(seed, Column) else F.lit(f"{seed}:")
    text = F.concat(prefix, _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_uniform(seed, key) -> Column:
    """Uniform double in ``[0, 1)`` from :func:`seeded_hash`."""
    return seeded_hash(seed, key).cast("double") / F.lit(HASH_RANGE)


def hash_bucket(h: Column, bits: int = 16) -> Column:
    """Top ``bits`` bits of a :func:`seeded_hash` value, a monotone bucket."""
    return F.shiftright(h, HASH_BITS - bits).cast("int")
