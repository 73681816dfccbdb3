"""Removal of byte strings that occur more than once in a collection.

A byte goes when a string of ``LENGTH`` bytes over it also starts elsewhere.  Comparing the string
at every position would shuffle more than the collection itself, so positions are gathered in runs.
Of the short grams inside a string, the one with the smallest hash is its anchor; equal strings
have equal anchors, and neighbouring strings mostly share theirs, which makes a run.

* A run whose anchor occurs nowhere else holds no repeated string.
* Equal runs, text and all, are repeated as a whole.  These are nearly all there are.
* What remains lies at the edges of repeated passages.  Only there are single strings compared.

All comparisons are of two 64-bit hashes, in plain joins and aggregations; no group of any size
comes together in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import discard, stored

LENGTH, GRAM = 200, 64
SLICES = 4  # passes over single strings, so that a quarter of them is on disk at a time
SEGMENT = 1 << 19
PIECES_A_CHUNK = 4096
PLACE_BITS = 21  # a chunk of segments is shorter than this many bits can count


@cache
def hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An odd number for each byte, and powers of an odd base and of its inverse, modulo 2**64."""
    base, count = 0x9E3779B97F4A7C15, 1 << PLACE_BITS
    powers = []
    for factor in (base, pow(base, -1, 1 << 64)):
        power = np.full(count, factor, np.uint64)
        power[0] = 1
        powers.append(np.multiply.accumulate(power))
    numbers = np.random.default_rng(42).integers(0, 1 << 63, 256, np.uint64)
    return numbers * np.uint64(2) + np.uint64(1), *powers


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any stretch of ``data``, from one running sum."""

    def __init__(self, data: bytes):
        numbers, self.powers, inverses = hash_tables()
        values = np.frombuffer(data, np.uint8)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(numbers[values] * inverses[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.powers[starts])


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    count, span = len(values) - width + 1, 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:count], values[width - span :][:count])


def runs_of(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs in joined segments that end at ``ends``: segment, first and last start, anchor and run hash."""
    hashes, count = Hashes(data), len(data) - LENGTH + 1
    places = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(places, places + GRAM)
    low = np.uint64(PLACE_BITS)
    # Hash and place in one number: the minimum names the leftmost of the smallest.
    least = smallest((grams >> low << low) | places.astype(np.uint64), LENGTH - GRAM + 1)
    anchors = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    segment = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:count]
    starts = np.flatnonzero(np.arange(count) + LENGTH <= ends[segment])
    anchors, segment = anchors[starts], segment[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (segment[1:] != segment[:-1])
    first = np.flatnonzero(new)
    last = starts[np.append(first[1:], len(starts))[: len(first)] - 1]
    anchor, begin = anchors[first], starts[first]
    shape = ((last - begin) << 8 | (anchor - begin)).astype(np.uint64)
    run = mixed(hashes.of(begin, last + LENGTH) ^ mixed(shape))
    return segment[first], begin, last, grams[anchor], run


def segments(rids: list[int], copies: list[int], texts: list[bytes]) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """Chunks of segments ``(rid, copies, offset, bytes)``; a string lies in exactly one segment of its text."""
    some, size = [], 0
    for rid, times, text in zip(rids, copies, texts):
        for at in range(0, len(text) - LENGTH + 1, SEGMENT):
            part = text[at : at + SEGMENT + LENGTH - 1]
            if size + len(part) >= 1 << (PLACE_BITS - 1):
                yield some
                some, size = [], 0
            some.append((rid, times, at, part))
            size += len(part)
    if some:
        yield some


def find_runs(texts: DataFrame) -> DataFrame:
    """``(rid, copies, anchor, run, first, last)`` for every run of starts in ``texts``."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for chunk in segments(*(batch.column(c).to_pylist() for c in ("rid", "copies", "text"))):
                rids, copies, offsets = (np.array([x[k] for x in chunk], np.int64) for k in (0, 1, 2))
                ends = np.cumsum([len(x[3]) for x in chunk])
                segment, first, last, anchor, run = runs_of(b"".join([x[3] for x in chunk]), ends)
                shift = (offsets - np.append(0, ends)[:-1])[segment]
                columns = (rids[segment], copies[segment], anchor, run, first + shift, last + shift)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in columns], names)

    names = ["rid", "copies", "anchor", "run", "first", "last"]
    return texts.select("rid", "copies", "text").mapInArrow(batches, ", ".join(f"{n} long" for n in names))


def cut_out(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """``runs`` (``rid``, ``anchor``, ``first``, ``last``) with ``data``, the bytes of all their strings."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found = [
                {"rid": rid, **run, "data": text[run["first"] : run["last"] + LENGTH]}
                for rid, text, runs in zip(*(batch.column(c).to_pylist() for c in ("rid", "text", "runs")))
                for run in runs
            ]
            yield pa.RecordBatch.from_pylist(found, schema)

    numbers = [(c, pa.int64()) for c in ("rid", "anchor", "first", "last")]
    schema = pa.schema([*numbers, ("data", pa.binary())])
    by_text = runs.groupBy("rid").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs"))
    return (
        texts.join(by_text, "rid")
        .select("rid", "text", "runs")
        .mapInArrow(batches, "rid long, anchor long, first long, last long, data binary")
    )


def single_strings(pieces: DataFrame, part: int, located: bool = False) -> DataFrame:
    """``(anchor, string, piece, place)`` for the strings of ``pieces`` whose hash falls into ``part``.

    With ``located`` also ``rid`` and ``start``, the place in the whole text.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for at in range(0, batch.num_rows, PIECES_A_CHUNK):
                some = batch.slice(at, PIECES_A_CHUNK)
                data = some.column("data").to_pylist()
                sizes = np.array([len(x) for x in data])
                counts = sizes - LENGTH + 1
                row = np.repeat(np.arange(len(data)), counts)
                place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                starts = place + (np.cumsum(sizes) - sizes)[row]
                strings = Hashes(b"".join(data)).of(starts, starts + LENGTH)
                own = np.flatnonzero(strings % np.uint64(SLICES) == part)
                anchor, piece = (some.column(c).to_numpy()[row[own]] for c in ("anchor", "piece"))
                found = [anchor, strings[own].view(np.int64), piece, place[own]]
                if located:
                    rid, first = (some.column(c).to_numpy()[row[own]] for c in ("rid", "first"))
                    found += [rid, first + place[own]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names)

    names = ["anchor", "string", "piece", "place", *(["rid", "start"] if located else [])]
    given = pieces.select("piece", "anchor", "data", *(["rid", "first"] if located else []))
    return given.mapInArrow(batches, ", ".join(f"{n} long" for n in names))


def repeated_in(pieces: DataFrame, keep_first: bool) -> DataFrame:
    """``(rid, first, last)``: for each piece its first and last string that occurs twice or more.

    All strings of a piece hold its anchor, so those two cover whatever lies between them.  With
    ``keep_first`` the first place of a string isn't counted.
    """
    at = F.struct("rid", F.col("start").alias("first"))
    found = None
    for part in range(SLICES):
        strings = single_strings(pieces, part, keep_first)
        kept = [F.min(at).alias("kept")] if keep_first else []
        twice = strings.groupBy("anchor", "string").agg(F.count("*").alias("n"), *kept).where("n > 1").drop("n")
        twice = stored(twice, "repeats")
        again = strings.join(twice.hint("shuffle_hash"), ["anchor", "string"])
        places = (again.where(at != F.col("kept")) if keep_first else again).groupBy("piece")
        places = stored(places.agg(F.min("place").alias("low"), F.max("place").alias("high")), "repeats")
        discard(twice)
        found = places if found is None else found.unionAll(places)
    ends = found.groupBy("piece").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return pieces.drop("data").join(ends, "piece").select(
        "rid", (F.col("first") + F.col("low")).alias("first"), (F.col("first") + F.col("high")).alias("last")
    )


def repeated_starts(texts: DataFrame, keep_first: bool = False) -> DataFrame:
    """``(rid, first, last)``: ranges from one string that also starts elsewhere to another.

    Strings between the two needn't be repeated, but all their bytes are covered.  ``texts`` has
    ``rid``, ``text`` in bytes and ``copies``, how often the text occurs.  With ``keep_first`` one place
    of each string isn't counted.
    """
    runs, times = stored(find_runs(texts), "repeats"), F.sum("copies")
    anchors = runs.groupBy("anchor").agg(times.alias("n"), (F.min("run") != F.max("run")).alias("varied")).where("n > 1")
    anchors = stored(anchors.select("anchor", "varied"), "repeats")
    known = stored(runs.join(anchors.hint("shuffle_hash"), "anchor"), "repeats")
    discard(runs, anchors)
    place = F.struct("rid", "first")
    alike = stored(known.groupBy("anchor", "run").agg(times.alias("n"), F.min(place).alias("one")), "repeats")
    judged = stored(known.join(alike.hint("shuffle_hash"), ["anchor", "run"]).drop("run", "copies"), "repeats")
    discard(known, alike)
    again = (F.col("n") > 1) & (F.col("one") != place) if keep_first else F.col("n") > 1
    whole = judged.where(again).select("rid", "first", "last")
    # One of each kind of repeated run stands in for all when single strings are compared.
    doubtful = judged.where(F.col("varied") & ((F.col("n") == 1) | (F.col("one") == place)))
    pieces = cut_out(texts, doubtful).withColumn("piece", F.monotonically_increasing_id())
    return whole.unionAll(repeated_in(stored(pieces, "repeats"), keep_first))


def removed_spans(ranges: list[dict]) -> np.ndarray:
    """Maximal spans ``(start, end)`` that the strings starting in ``ranges`` cover."""
    edges = np.array([(r["first"], r["last"] + LENGTH) for r in ranges], np.int64).reshape(-1, 2)
    edges = edges[np.argsort(edges[:, 0], kind="stable")]
    reach = np.maximum.accumulate(edges[:, 1])
    new = np.append(True, edges[1:, 0] > reach[:-1])[: len(edges)]
    return np.stack([edges[new, 0], reach[np.append(new[1:], True)[: len(edges)]]], axis=1)


def whole_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The span without the characters of UTF-8 ``text`` that it only covers in part."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def remove_repeats(
    docs: DataFrame, text_col: str = "text", keep_characters: bool = False, keep_first: bool = False
) -> DataFrame:
    """``docs`` without ``text_col`` and with ``n_bytes``, ``kept`` (bytes) and ``spans``.

    ``spans`` lists the removed parts of the UTF-8 text from start to end.  With
    ``keep_characters`` a character goes whole or not at all, so that ``kept`` is text again.  Null and short texts
    lose nothing.  Texts that occur twice or more are removed whole when they have ``LENGTH`` bytes.
    Ids play no part: null and repeated ones are rows like any other.

    With ``keep_first`` a string stays at one of its places, so a passage that documents share is left in
    one of them.  Rows with equal texts are still treated alike.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rows = []
            for key, text, ranges in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "ranges"))):
                spans = removed_spans(ranges or []).tolist()
                if keep_characters:
                    spans = [whole_characters(text, *span) for span in spans]
                keep = zip([0, *[b for _, b in spans]], [*[a for a, _ in spans], len(text)])
                kept = b"".join([text[a:b] for a, b in keep])
                rows.append({"key": key, "n_bytes": len(text), "kept": kept, "spans": [{"start": a, "end": b} for a, b in spans]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("key", pa.binary()), ("n_bytes", pa.int64()), ("kept", pa.binary()), ("spans", span)])
    text = F.coalesce(text_col, F.lit(""))
    key = F.unhex(F.md5(text))
    distinct = docs.groupBy(key.alias("key")).agg(F.first(text).cast("binary").alias("text"), F.count("*").alias("copies"))
    texts = stored(distinct.withColumn("rid", F.monotonically_increasing_id()), "repeats")
    ranges = repeated_starts(texts, keep_first).groupBy("rid").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    cleaned = texts.join(ranges, "rid", "left").select("key", "text", "ranges").mapInArrow(
        batches, "key binary, n_bytes long, kept binary, spans array<struct<start: long, end: long>>"
    )
    carried = docs.drop("n_bytes", "kept", "spans", text_col).columns
    row = F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row")
    return docs.select(row, key.alias("key")).join(cleaned, "key").select("row.*", "n_bytes", "kept", "spans")
