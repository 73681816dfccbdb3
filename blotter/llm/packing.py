"""Packing documents into training sequences by powers of two.

A document of ``n`` tokens is cut into full windows and one piece for each set bit of the rest, so
1,300 tokens make pieces of 1,024, 256, 16 and 4.  Every piece is a sequence of its own: none is
padded and none holds two documents.  Pieces of equal length form a bucket, from which batches of
one shape are read.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.common import stored

WINDOW = 2048
END_OF_DOCUMENT = 1
REMEMBERED_WORDS = 600_000
PARTS = 256
TRAILING = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

# How byte-level tokenizers write bytes: printable Latin-1 as itself, the others from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
OTHERS = iter(range(0x100, 0x200))
BYTE_LETTERS = [chr(b if b in PRINTABLE else next(OTHERS)) for b in range(256)]


def little_endian(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def parsed_tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


class WordTokens(dict):
    """Token ids of a UTF-8 word as little-endian 32-bit numbers, remembered for many words.

    For byte-level tokenizers that lower the case, drop white space and never join letters with the
    punctuation after them.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.normalised = tokenizer.normalizer.normalize_str

    def encoded(self, word: bytes) -> bytes:
        plain = word.isalpha()  # letters from A to Z only
        text = word.lower().decode() if plain else self.normalised(word.decode())
        if text.isalpha():  # one piece for the model
            piece = text if plain else "".join([BYTE_LETTERS[b] for b in text.encode()])
            ids = [token.id for token in self.model.tokenize(piece)]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return little_endian(ids)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        stem = word.rstrip(TRAILING)
        if len(stem) < len(word) and stem.decode()[-1:].isalnum():
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = self.encoded(word)
        self[word] = ids
        return ids


def token_ids(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids)``: tokens and the end mark of each text, as little-endian unsigned 32-bit numbers.

    ``tokenizer`` is the JSON definition.  A null text is an empty one and only has the end mark.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordTokens(parsed_tokenizer(tokenizer)), little_endian([END_OF_DOCUMENT])
        for batch in source:
            ids = [b"".join(map(words.__getitem__, t.as_py().split())) + end for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(batches, rows.select("id", F.lit(b"").alias("ids")).schema)


def piece_lengths(tokens, window: int = WINDOW):
    """Lengths of the pieces of ``tokens`` tokens, longest first, as an array column."""
    bits = [1 << k for k in range(window.bit_length() - 2, -1, -1)]
    rest = F.filter(F.array(*[F.lit(b).cast("long") for b in bits]), lambda b: tokens.bitwiseAND(b) > 0)
    return F.concat(F.array_repeat(F.lit(window).cast("long"), F.floor(tokens / window).cast("int")), rest)


def cut(
    docs: DataFrame, tokenizer: str, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: id, ``start``, ``length``, ``ids`` and ``doc_tokens``.

    ``start`` counts the document's tokens before the piece.  ``window`` must be a power of two.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    tokens = (F.octet_length("ids") / 4).cast("long")
    pieces = token_ids(docs, tokenizer, id_col, text_col).select(
        "id", "ids", tokens.alias("doc_tokens"), F.posexplode(piece_lengths(tokens, window)).alias("place", "length")
    )
    # Pieces come longest first, so those before one hold the tokens of all higher bits.
    before = F.when(F.col("length") == window, F.col("place").cast("long") * window).otherwise(
        F.col("doc_tokens") - F.pmod(F.col("doc_tokens"), 2 * F.col("length"))
    )
    return pieces.withColumn("start", before).select(
        F.col("id").alias(id_col),
        "start",
        "length",
        F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))").alias("ids"),
        "doc_tokens",
    )


def number_sequences(pieces: DataFrame) -> DataFrame:
    """Make each piece a sequence: append ``sequence_id`` and ``offset``, which is always 0.

    Ids count from 0 without gaps, the shortest bucket first, so that a bucket is a range of ids.
    Rows are numbered in ``PARTS`` hashed parts of each bucket.  All columns of ``pieces`` are
    shuffled once: drop what isn't needed before.
    """
    rows = stored(pieces.withColumn("rid", F.monotonically_increasing_id()), "packing")
    part = F.pmod(F.xxhash64("rid"), F.lit(PARTS)).alias("part")
    # At most PARTS rows for each of the twelve lengths, so one task can add them up.
    sizes = rows.groupBy("length", part).agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.orderBy("length", "part"))
    before = F.broadcast(sizes.select("length", "part", (upto - F.col("n")).alias("before")))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("rid"))
    return (
        rows.withColumn("part", part)
        .withColumn("within", within)
        .join(before, ["length", "part"])
        .select(
            *pieces.columns,
            (F.col("before") + F.col("within") - 1).alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
        )
    )


def pack(
    docs: DataFrame, tokenizer: str, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per sequence with its ``ids``: :func:`cut`, then :func:`number_sequences`.

    Null and repeated ids are documents like any other, and a null text has one token, its end
    mark.  An empty table gives no sequence.
    """
    return number_sequences(cut(docs, tokenizer, window, id_col, text_col))
