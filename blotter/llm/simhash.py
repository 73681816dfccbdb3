"""Near-duplicate documents by SimHash and ball hashing.

Two fingerprints differ in at most ``max_bits`` bits exactly when some number lies within half of
that of both.  So every distinct fingerprint emits all its variants up to half the distance, Spark
shuffles the variants, and fingerprints that meet at one are linked.  As all that meet at a variant
are within ``max_bits`` of each other, linking each to the smallest of them loses nothing and no
group is ever expanded into pairs.

There are 2,081 variants for four bits.  They are dealt out in ``SLICES`` passes, so that only a
sixteenth of them is on disk at a time, and travel packed in one row for each bucket of variants.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import stored
from blotter.llm.components import connected_components

SEED = 42
SLICES = 16
VARIANTS_A_BATCH = 1 << 21
VARIANTS_A_BUCKET = 1 << 22
MIN_BUCKET_BITS = 12


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles of UTF-8 ``text``, A to Z in lower case; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_digest
    hashes = b"".join(
        [digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[len(words) - n :].tolist())]
    )
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(n, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, fingerprint)`` of every row; the fingerprint is stored as a signed long."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    schema = rows.select("id", F.lit(0).cast("long").alias("fingerprint")).schema
    return rows.mapInArrow(batches, schema)


def _codes(values: np.ndarray) -> np.ndarray:
    """The slice of each number: the exclusive or of its set bits' places, modulo ``SLICES``."""
    code = np.zeros(len(values), np.int64)
    for place in range(64):
        code ^= ((values >> np.uint64(place)) & np.uint64(1)).astype(np.int64) * (place % SLICES)
    return code


def _masks(radius: int) -> list[np.ndarray]:
    """All numbers with up to ``radius`` set bits, by slice."""
    masks = [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(64), k)]
    masks = np.array(masks, np.uint64)
    codes = _codes(masks)
    return [masks[codes == c] for c in range(SLICES)]


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Numbers as binary values, a new one at each of ``cuts``."""
    offsets = pa.py_buffer((cuts * 8).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, offsets, pa.py_buffer(values)])


def _by_bucket(variants: np.ndarray, values: np.ndarray, bits: int) -> pa.RecordBatch:
    """One row per bucket with its variants and the fingerprints they come from."""
    bucket = (variants * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)  # the golden ratio's bits mix well
    bucket = bucket.astype(np.uint16 if bits <= 16 else np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.concatenate(([0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(bucket)]))
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[cuts[:-1]].astype(np.int64)), _packed(variants[order], cuts), _packed(values[order], cuts)],
        ["bucket", "variants", "fingerprints"],
    )


def _emit(radius: int, part: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Variants that fall into slice ``part``, with the ``group`` of the fingerprint they come from.

    The slice of ``a ^ b`` is that of ``a`` exclusive or that of ``b``, so the masks to use follow
    from the fingerprint and no variant of another slice is ever made.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = _masks(radius)
        step = VARIANTS_A_BATCH // max(map(len, masks))
        for batch in source:
            every, groups = (batch.column(c).to_numpy().view(np.uint64) for c in ("fingerprint", "group"))
            for at in range(0, len(every), step):
                some = every[at : at + step]
                codes = _codes(some)
                own = [(codes == code, masks[part ^ code]) for code in range(SLICES)]
                variants = np.concatenate([(some[at_code][:, None] ^ mask).ravel() for at_code, mask in own])
                sources = np.concatenate([np.repeat(groups[at : at + step][at_code], len(mask)) for at_code, mask in own])
                if len(variants):
                    yield _by_bucket(variants, sources, bits)

    return batches


def spanning_links(pairs: np.ndarray) -> list[tuple[int, int]]:
    """Of ``pairs``, those that connect what was not connected yet."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    links = []
    for a, b in pairs.tolist():
        if (x := root(a)) != (y := root(b)):
            parent[max(x, y)] = min(x, y)
            links.append((a, b))
    return links


def _whole_buckets(source: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Variants and their fingerprints from rows sorted by bucket, a few whole buckets at a time."""
    held: list[tuple[bytes, bytes]] = []
    size, last = 0, None
    for batch in source:
        for bucket, *packed in zip(*(batch.column(c).to_pylist() for c in ("bucket", "variants", "fingerprints"))):
            if size >= VARIANTS_A_BATCH and bucket != last:
                yield tuple(np.frombuffer(b"".join(x), np.int64) for x in zip(*held))
                held, size = [], 0
            held.append(packed)
            size, last = size + len(packed[0]) // 8, bucket
    if held:
        yield tuple(np.frombuffer(b"".join(x), np.int64) for x in zip(*held))


def _link(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between values that meet at a variant and are ``max_bits`` or fewer apart, from rows sorted by bucket."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for variant, value in _whole_buckets(source):
            order = np.argsort(variant, kind="stable")
            variant, value = variant[order], value[order]
            follows = np.flatnonzero(variant[1:] == variant[:-1]) + 1
            new_run = np.ones(len(variant), bool)
            new_run[follows] = False
            first = np.maximum.accumulate(np.where(new_run, np.arange(len(variant)), 0))
            pairs = np.unique(np.stack([value[first[follows]], value[follows]], axis=1), axis=0)
            apart = np.bitwise_count(pairs[:, 0].view(np.uint64) ^ pairs[:, 1].view(np.uint64))
            links = np.array(spanning_links(pairs[apart <= max_bits]), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return batches


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect every two fingerprints ``max_bits`` or fewer bits apart.

    ``prints`` holds each ``fingerprint`` once.  Of links that would close a circle, some are left out.
    The first pass finds most links of a large group of near copies.  Later passes link the groups it
    found, however far their names are apart, and so don't find the same group again in every task.
    """
    grouped = prints.select("fingerprint", F.col("fingerprint").alias("group"))
    largest = max(map(len, _masks(max_bits // 2)))
    bits = max(MIN_BUCKET_BITS, (prints.count() * largest // VARIANTS_A_BUCKET).bit_length())
    links = None
    for part in range(SLICES):
        variants = grouped.mapInArrow(
            _emit(max_bits // 2, part, bits), "bucket long, variants binary, fingerprints binary"
        )
        met = variants.repartition("bucket").sortWithinPartitions("bucket")
        found = stored(met.mapInArrow(_link(64 if part else max_bits), "a long, b long"), "simhash")
        links = found if links is None else links.unionAll(found)
        if part == 0:
            named = prints.join(connected_components(found), F.col("fingerprint") == F.col("node"), "left")
            grouped = stored(named.select("fingerprint", F.coalesce("component", "fingerprint").alias("group")), "simhash")
    return links


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits at most, an even
    number; ``component_id`` is the smallest id reachable over links.  Texts with fewer words than
    a shingle are one shingle; null texts and those without words have fingerprint zero and are
    linked like any other.  Null and repeated ids are rows like any other.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "simhash")
    links = linked_fingerprints(prints.select("fingerprint"), max_bits)
    named = stored(connected_components(links), "simhash")
    component = F.coalesce("component", "fingerprint")
    members = prints.join(named, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", component.alias("component")
    )
    least = members.groupBy("component").agg(F.min("least_id").alias("component_id"))
    reached = stored(members.join(least, "component").select("fingerprint", "component_id"), "simhash")
    return rows.join(reached, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
