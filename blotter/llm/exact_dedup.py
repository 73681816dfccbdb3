"""Exact duplicates by progressive refinement.

Rows are compared in three steps, each only among the rows that the step before could not tell
apart: by length, by a hash of the first characters, by a hash of the whole text.  The first two
steps work on a table of two numbers a row.  The surviving groups reach the full-hash step as a
set of at most ``2**BUCKET_BITS`` bucket numbers, which is small enough to broadcast at any input
size; a bucket hit by chance only costs one more full hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import SPACE, stored

PREFIX_CHARS = 256
BUCKET_BITS = 20


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE}]{{2,}}|[\\x09-\\x0D]", " ")


def _bucket(n_bytes: Column, prefix_hash: Column) -> Column:
    return F.pmod(F.xxhash64(n_bytes, prefix_hash), F.lit(1 << BUCKET_BITS))


def _refined(df: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` whose ``keys`` occur more than once."""
    repeated = df.groupBy(*keys).agg(F.sum("n").alias("rows")).where("rows > 1").select(*keys)
    return df.join(repeated, keys, "left_semi")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size`` and ``kept`` appended.

    Texts are equal when they are the same after white-space runs become one space.  Of equal
    texts the row with the smallest id is kept.  Null texts equal empty ones.  Rows that repeat an
    id stay or go together; a null id is only kept when no row of its group has an id.  Columns
    that already bear one of the three names are replaced.  An empty table gives an empty result.
    """
    carried = docs.drop("keep_id", "group_size", "kept")
    text = normalised(F.col(text_col))
    sizes = stored(
        docs.select(
            F.octet_length(text).alias("n_bytes"),
            F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("prefix_hash"),
        )
        .groupBy("n_bytes", "prefix_hash")
        .agg(F.count("*").alias("n")),
        "exact_dedup",
    )
    alike = _refined(_refined(sizes, ["n_bytes"]), ["n_bytes", "prefix_hash"])
    buckets = alike.select(_bucket(F.col("n_bytes"), F.col("prefix_hash")).alias("_bucket")).distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in carried.columns]).alias("row")
    keyed = docs.select(
        row,
        text.alias("_text"),
        _bucket(F.octet_length(text), F.xxhash64(F.substring(text, 1, PREFIX_CHARS))).alias("_bucket"),
    )
    # At most 2**20 distinct numbers: 8 MB of keys.
    small = F.broadcast(stored(buckets, "exact_dedup"))
    candidates = keyed.join(small, "_bucket", "left_semi").select("row", F.sha2("_text", 256).alias("_hash"))
    groups = stored(
        candidates.groupBy("_hash")
        .agg(F.min(f"row.{id_col}").alias("_keep"), F.count("*").alias("_size"))
        .where("_size > 1"),
        "exact_dedup",
    )
    # Both sides of this join are plain exchanges, so Spark can split the rows of a hot text.
    matched = candidates.join(groups, "_hash", "left").select("row", "_keep", "_size")
    lone = keyed.join(small, "_bucket", "left_anti").select(
        "row", F.lit(None).cast(docs.schema[id_col].dataType).alias("_keep"), F.lit(None).cast("long").alias("_size")
    )
    doc_id = F.col(f"row.{id_col}")
    keep_id = F.when(F.col("_size").isNull(), doc_id).otherwise(F.col("_keep"))
    return matched.unionAll(lone).select(
        "row.*",
        keep_id.alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        doc_id.eqNullSafe(keep_id).alias("kept"),
    )
