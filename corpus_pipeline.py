"""From raw documents to training sequences in five steps.

Every step takes all that the one before has kept, and is written to the shared folder before the
next begins, so a run that loses executors only repeats the step at hand.  What a step has stored on
its way is deleted when the next one begins.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import exact_dedup, packing, quality_rules, repeated_spans, simhash
from blotter.llm.common import FREE_SHUFFLES, discard, noted_steps, read, stored


inner_steps: list[DataFrame] = []


def stage(work: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage that first frees the disk space of earlier ones, except for tables that ``docs`` reads."""

    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        # Shuffle files go too when the result is written.
        spark.conf.set(FREE_SHUFFLES, "true")
        files = docs.inputFiles() if inner_steps else []
        done = [table for table in inner_steps if not any(table.stored_at in file for file in files)]
        discard(*done)
        inner_steps[:] = [table for table in inner_steps if table not in done]
        with noted_steps() as made:
            result = work(spark, docs, base_dir)
        inner_steps.extend(table for table in made if not table.discarded)
        return result

    return run_stage


@stage
def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop rows that the quality rules reject, and from the others the lines that their host repeats."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_chars")]).alias("row")
    judged = quality_rules.apply_quality_rules(docs.select(row, "text", "source"), id_col="row").where("kept")
    return judged.select("row.*", "text", F.char_length("text").cast("long").alias("n_chars")).select(*docs.columns)


@stage
def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the smallest id, and one row of that."""
    kept = exact_dedup.exact_duplicates(docs).where("kept")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    kept = stored(kept.select(row, (F.col("group_size") > 1).alias("repeated")), "pipeline")
    text = F.sha2(exact_dedup.normalised(F.col("row.text")), 256)
    one_each = kept.where("repeated").withColumn("hash", text).dropDuplicates(["hash"]).select("row.*")
    return kept.where("NOT repeated").select("row.*").unionAll(one_each)


@stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id.

    Rows are told apart by id and text, as ids may be null or repeat.  Null ids come last.
    """
    text_hash = F.md5(F.coalesce("text", F.lit("")))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", text_hash.alias("hash")).alias("key")
    groups = simhash.near_duplicates(docs.select(key, "text"), id_col="key", shingle_words=4, max_bits=4)
    copies = groups.where(~F.col("key").eqNullSafe(F.col("component_id")))
    dropped = stored(copies.select(F.col("key.doc_id").alias("_id"), F.col("key.hash").alias("_hash")), "pipeline")
    same_row = (text_hash == dropped["_hash"]) & docs["doc_id"].eqNullSafe(dropped["_id"])
    return docs.join(dropped, same_row, "left_anti")


@stage
def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave passages of 200 bytes or more in one of their places only.  No document goes."""
    text = F.col("kept").cast("string")
    cleaned = repeated_spans.remove_repeats(docs, keep_characters=True, keep_first=True).withColumn("text", text)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


@stage
def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut documents into unpadded token sequences; the tokenizer is in the folder ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack(docs, file.read())


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the result is one row per training sequence."""
    docs = read(spark, base_dir, "documents")
    before = []
    for _, work in STAGES:
        docs = stored(work(spark, docs, base_dir), "pipeline")
        discard(*before)
        before = [docs]
    return docs
