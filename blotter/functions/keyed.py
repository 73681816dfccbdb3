"""Keyed pseudo-random draws.

A draw is a pure function of a salt and a row key, so samples and splits do not depend on
partitioning, row order or executor retries, and every version of one incident falls on the
same side.  ``H(salt, key)`` is the first eight hexadecimal digits of
``md5(salt + ':' + key)`` read as an unsigned integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_hash(salt: str, key: str | Column) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt + ":"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_draw_below(salt: str, key: str | Column, threshold: int, modulus: int = 10_000) -> Column:
    """True when ``H(salt, key) mod modulus < threshold``."""
    return (keyed_hash(salt, key) % F.lit(modulus)) < F.lit(threshold)
