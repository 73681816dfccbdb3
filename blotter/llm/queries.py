"""Jobs over a folder of tables, one function ``(spark, base_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    byte_bpe,
    conversation_trie,
    exact_dedup,
    filter_audit,
    html_text,
    packing,
    quality_rules,
    repeated_spans,
    sharding,
    simhash,
    token_files,
    toxicity,
    warc_zip,
)
from blotter.llm.common import read


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    return quality_rules.apply_quality_rules(read(spark, base_dir, "documents"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    docs = read(spark, base_dir, "documents").select(
        "doc_id", "text", F.sha2(exact_dedup.normalised(F.col("text")), 256).alias("text_sha256")
    )
    return exact_dedup.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards with equal row counts that keep equal texts together."""
    return sharding.assign_shards(read(spark, base_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document its SimHash and the group of near copies that it belongs to."""
    return simhash.near_duplicates(read(spark, base_dir, "documents"), shingle_words=4, max_bits=4)


def byte_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE of every document: token count, and digests of the ids and the decoded text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(read(spark, base_dir, "documents"), ranks, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document cut into unpadded sequences of up to 2,048 tokens, with digests of their ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    pieces = packing.cut(read(spark, base_dir, "documents"), tokenizer)
    return packing.number_sequences(
        pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC records in ZIP files, read them back and list what they hold."""
    pages = read(spark, base_dir, "pages")
    archives = warc_zip.write_archives(pages, warc_zip.archive_folder(pages))
    return warc_zip.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, base_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document goes when strings of 200 bytes may occur only once."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return repeated_spans.remove_repeats(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read(spark, base_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    fitted = toxicity.fit(toxicity.labelled_sample(docs, labels))
    return toxicity.score_toxicity(docs, *fitted).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five document filters remove in every order, for each language."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    return filter_audit.audit_filters(docs, read(spark, base_dir, "labels"))


def stored_token_ids(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compact files, read them back and list what they hold."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    written = token_files.write_token_files(read(spark, base_dir, "documents"), definition)
    return token_files.read_token_files(*written, with_ids=False).withColumnRenamed("id", "doc_id")


def conversation_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trie of all conversations, each with an opening shared within its group."""
    return conversation_trie.prefix_trie(*conversation_trie.with_shared_openings(read(spark, base_dir, "conversations")))
