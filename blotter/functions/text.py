"""Text repair for category and place values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_label(c: str | Column) -> Column:
    """Trim, collapse inner white-space runs to one space and upper-case; empty becomes null."""
    col = F.col(c) if isinstance(c, str) else c
    folded = F.upper(F.trim(F.regexp_replace(col, r"\s+", " ")))
    return F.when(folded != F.lit(""), folded)


def normalise_op(c: str | Column = "op") -> Column:
    """Change-feed operation name, trimmed and lower-cased; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


VALID_OPS = ("upsert", "delete")
