"""How document filters interact: what each removes in every order in which they could run.

A document is marked once with the filters that it fails, and only these marks are counted: 32 cells
for five filters.  A walk over all subsets of filters in Gray code then switches one filter on or off
at a time.  Each cell keeps the number of active filters that it fails, and those at zero survive.
With the survivors of all 32 subsets known, a step of any order is the difference of two of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import stored

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = re.compile(rb"[#$%&*|]")
COPY = 1 << FILTERS.index("E")
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def failures(text: bytes, characters: int) -> int:
    """The filters A to D that a UTF-8 text fails, as bits."""
    words = text.split()  # at ASCII white space
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MAX_CAPITALS_PERCENT * characters) << 2
        | (SYMBOLS.search(text) is not None) << 3
    )


def marked(docs: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """``(id, part, mask, hash)``: the filters that each text fails by itself, and a 128-bit hash of it."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            sizes = pc.utf8_length(batch.column("text")).to_pylist()
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            masks = pa.array(map(failures, texts, sizes), pa.int32())
            hashes = pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("part"), masks, hashes], names)

    names = ["id", "part", "mask", "hash"]
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), part.alias("part"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow(batches, rows.select("id", "part", F.lit(0).alias("mask"), F.lit(b"").alias("hash")).schema)


def failure_cells(rows: DataFrame) -> DataFrame:
    """``(part, mask, n, good, toxic)``: documents by the filters that they fail, copies included.

    Copies fail the same filters as the first of them.  So those counted under filter E are all
    documents less the first of each text, and no text's group of copies ever comes together.
    """
    row = [F.col(c) for c in ("part", "mask", "good", "toxic")]
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", *row)).alias("first")
    firsts = rows.groupBy("hash").agg(first).select("first.*")
    counts = [F.lit(1), F.col("good"), F.col("toxic")]
    signed = [
        rows.select("part", F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask"), *counts),
        firsts.select("part", F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask"), *[-c for c in counts]),
        firsts.select("part", "mask", *counts),
    ]
    cells = [t.toDF("part", "mask", "n", "good", "toxic").groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")]) for t in signed]
    total = cells[0].unionAll(cells[1]).unionAll(cells[2]).groupBy("part", "mask")
    return total.agg(*[F.sum(c).cast("long").alias(c) for c in ("n", "good", "toxic")])


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """For each subset of filters, as bits, the sums of ``counts`` over cells that fail none of them."""
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    failing, running, active = np.zeros(len(masks), np.int64), counts.sum(axis=0), 0
    states[0] = running
    for turn in range(1, 1 << filters):
        toggled = (turn & -turn).bit_length() - 1  # the bit in which one Gray code differs from the next
        hit = (masks >> toggled) & 1 == 1
        active ^= 1 << toggled
        if active >> toggled & 1:
            running = running - counts[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            running = running + counts[hit & (failing == 0)].sum(axis=0)
        states[active] = running
    return states


def audit_orders(part: str, masks: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """Every order of the filters, step by step, from the cells of one part."""
    n, everything = len(FILTERS), (1 << len(FILTERS)) - 1
    states = survivors(masks, counts, n)
    rows, shapley = [], [0] * n
    for order in permutations(range(n)):
        active = 0
        for step, f in enumerate(order, 1):
            lost = states[active] - states[active | 1 << f]
            active |= 1 << f
            fails = states[0, 0] - states[1 << f, 0]
            alone = states[everything ^ 1 << f, 0] - states[everything, 0]
            shapley[f] += int(lost[0])
            name = "".join(FILTERS[i] for i in order)
            rows.append([part, name, step, states[active, 0], lost[0], fails - lost[0], alone, lost[1], lost[2], f])
    table = pd.DataFrame(rows, columns=[c.split()[0] for c in AUDIT_SCHEMA.split(", ")])
    table["shapley"] = table["shapley"].map(shapley.__getitem__)
    return table


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """One row per part, order of the filters and step, with what the step keeps and removes.

    The filters are A: fewer than 200 words; B: under half of the words distinct; C: over 3% capitals
    from A to Z; D: a symbol of ``#$%&*|``; E: a copy of a text with a smaller id, in whatever part.
    ``redundant`` fails the filter but is gone already, ``unique_fails`` fails no other, and
    ``shapley`` is what the filter removes, summed over all orders.  ``labels`` has ``quality`` and
    ``toxic`` for some ids.

    A null text is an empty one, and a null part the part ``''``.  A null id is larger than all
    others.  Of rows that repeat id and text, one passes filter E.  An empty table gives no rows.
    """
    flags = labels.groupBy(F.col(id_col).alias("_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("_good"), F.max((F.col("toxic") == 1).cast("int")).alias("_toxic")
    )
    rows = marked(docs, id_col, text_col, part_col).join(flags, F.col("id") == F.col("_id"), "left").select(
        "id", "part", "mask", "hash", *[F.coalesce(f"_{c}", F.lit(0)).alias(c) for c in ("good", "toxic")]
    )
    cells = failure_cells(stored(rows, "filter_audit"))

    def audit(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        return audit_orders(key[0], table["mask"].to_numpy(), table[["n", "good", "toxic"]].to_numpy(np.int64))

    return cells.groupBy("part").applyInPandas(audit, AUDIT_SCHEMA)
