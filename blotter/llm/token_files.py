"""Token ids in compact binary files, ordered by document.

Ids are replaced by their rank in the corpus, most frequent first, so that most fit into one byte.
A rank takes as many bytes as it needs, one to four, and the lengths of four ranks share a control
byte.  Control bytes lie apart from the data, so a table of all 256 of them turns a whole block into
ids with a few numpy steps.

A folder holds ``ranks``, the ids from the most to the least frequent, and any number of files.  A file
is a row of blocks, then the place of each block and their number.  A block holds whole documents: a
header, the ids of the documents, their lengths, the control bytes and the data.

Texts are sorted before they are encoded, and encoded once.  Plain ids are kept in files of the same
shape until the corpus has been counted, and deleted then.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.common import stored
from blotter.llm.packing import BYTE_LETTERS
from blotter.plans.common import output_dir

# How byte-level tokenizers of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space in runs of this length may overrun the stack of the faster encoder.
LONG_SPACE = re.compile(r"\s{100000}")
END_OF_DOCUMENT = 0
BYTES_A_FILE = 1 << 26
TOKENS_A_BLOCK = 1 << 20
FAN_IN = 64
HEADER = struct.Struct("<4sIQQ")  # mark, documents, ids, bytes of data
PLACE = struct.Struct("<QQQ")  # offset, length, ids in the file before the block
MARK = b"IDS1"
LENGTHS = np.array([[(control >> 2 * k & 3) + 1 for k in range(4)] for control in range(256)], np.uint8)


@cache
def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Ids of a text by a byte-level BPE given as JSON; names of special tokens are ordinary text."""
    parsed = json.loads(definition)
    special = {t["content"] for t in parsed["added_tokens"]}
    byte = {letter: b for b, letter in enumerate(BYTE_LETTERS)}
    ranks = {bytes(map(byte.__getitem__, t)): i for t, i in parsed["model"]["vocab"].items() if t not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    safe = Tokenizer.from_str(definition)
    safe.encode_special_tokens = True

    def encode(text: str) -> np.ndarray:
        if len(text) >= 100_000 and LONG_SPACE.search(text):
            return np.array(safe.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(fast.encode_ordinary(text), np.uint32)

    return encode


def coded(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data of some ranks."""
    sizes = 1 + (ranks >= 1 << 8).astype(np.int64) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    ends = np.cumsum(sizes)
    data = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for k in range(4):
        longer = sizes > k
        if not longer.any():
            break
        data[(ends - sizes)[longer] + k] = ranks[longer] >> np.uint32(8 * k) & np.uint32(255)
    four = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    four[: len(ranks)] = sizes - 1
    four = four.reshape(-1, 4)
    return four[:, 0] | four[:, 1] << 2 | four[:, 2] << 4 | four[:, 3] << 6, data


def decoded(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ranks that :func:`coded` packed."""
    sizes = LENGTHS[control].ravel()[:count].astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    ranks = np.zeros(count, np.uint32)
    for k in range(4):
        longer = np.flatnonzero(sizes > k)
        if not len(longer):
            break
        ranks[longer] |= data[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def block(documents: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    known = np.array([d is not None for d in documents], np.uint8)
    numbers = np.array([d or 0 for d in documents], np.int64)
    control, data = coded(ids)
    head = HEADER.pack(MARK, len(documents), len(ids), len(data))
    return b"".join([head, known.tobytes(), numbers.tobytes(), np.array(lengths, np.int64).tobytes(), control.tobytes(), data.tobytes()])


def parsed_block(raw: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Documents, their lengths, and their ids one after another."""
    mark, documents, count, size = HEADER.unpack_from(raw)
    if mark != MARK:
        raise ValueError("not a block of token ids")
    at, parts = HEADER.size, []
    for kind, n in ((np.uint8, documents), (np.int64, documents), (np.int64, documents), (np.uint8, -(-count // 4)), (np.uint8, size)):
        parts.append(np.frombuffer(raw, kind, n, at))
        at += parts[-1].nbytes
    known, numbers, lengths, control, data = parts
    return [d if k else None for k, d in zip(known.tolist(), numbers.tolist())], lengths, decoded(control, data, count)


class FileWriter:
    """Writes blocks to a new file of ``folder``; only a file whose place is reported counts."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.ids"
        store, inner = fs.FileSystem.from_uri(self.path)
        self.out, self.places, self.size, self.ids = store.open_output_stream(inner), [], 0, 0

    def add(self, documents: list[int | None], lengths: list[int], ids: np.ndarray) -> None:
        raw = block(documents, lengths, ids)
        self.out.write(raw)
        self.places.append(PLACE.pack(self.size, len(raw), self.ids))
        self.size += len(raw)
        self.ids += len(ids)

    def close(self) -> None:
        self.out.write(b"".join(self.places) + struct.pack("<Q", len(self.places)))
        self.out.close()


def opened(path: str):
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def read_range(file, offset: int, length: int) -> bytes:
    file.seek(offset)
    return file.read(length)


def places_of(file) -> list[tuple[int, int, int]]:
    """Offset, length and ids before it for each block of a file."""
    end = file.size() - 8
    (count,) = struct.unpack("<Q", read_range(file, end, 8))
    return list(PLACE.iter_unpack(read_range(file, end - count * PLACE.size, count * PLACE.size)))


def new_folder(docs: DataFrame) -> str:
    folder = output_dir(docs.sparkSession, "token_files")
    store, inner = fs.FileSystem.from_uri(folder)
    store.create_dir(inner)
    return folder


def write_plain(docs: DataFrame, definition: str, folder: str, id_col: str, text_col: str) -> DataFrame:
    """Encode all texts in order of their ids: ``part``, ``path``, ``n`` ids and ``counts`` of each file."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(definition), np.array([END_OF_DOCUMENT], np.uint32)
        writer, counts, waiting, held = None, np.zeros(0, np.int64), [], 0
        for batch in source:
            for document, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.concatenate([encode(text), end])
                waiting.append((document, ids))
                held += len(ids)
                if held >= TOKENS_A_BLOCK:
                    writer, counts = flush(writer, waiting, counts)
                    waiting, held = [], 0
        if waiting:
            writer, counts = flush(writer, waiting, counts)
        if writer is not None:
            writer.close()
            part = TaskContext.get().partitionId()
            used = np.flatnonzero(counts)
            table = [{"part": part, "path": writer.path, "n": writer.ids, "ids": used.tolist(), "counts": counts[used].tolist()}]
            yield pa.RecordBatch.from_pylist(table, schema)

    def flush(writer: FileWriter | None, waiting: list, counts: np.ndarray) -> tuple[FileWriter, np.ndarray]:
        writer = writer or FileWriter(folder)
        ids = np.concatenate([ids for _, ids in waiting])
        writer.add([d for d, _ in waiting], [len(ids) for _, ids in waiting], ids)
        found = np.bincount(ids, minlength=len(counts))
        found[: len(counts)] += counts
        return writer, found

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int64()), ("path", pa.string()), ("n", pa.int64()), ("ids", longs), ("counts", longs)])
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long") + 1)).first()[0] or 0
    # The hash splits the rows of an id that repeats very often.
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    ordered = rows.repartitionByRange(size // BYTES_A_FILE + 1, *order).sortWithinPartitions(*order)
    return stored(ordered.mapInArrow(batches, "part long, path string, n long, ids array<long>, counts array<long>"), "token_files")


def most_frequent_first(counts: DataFrame) -> np.ndarray:
    """Ids by their total counts; equal ones by id.

    Each row of ``counts`` has the distinct ``ids`` of a file and how often each occurs.  Rows are added
    up ``FAN_IN`` at a time until one is left, so a task and the driver only ever hold that many vocabularies.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in source:
            for ids, counts in zip(batch.column("ids"), batch.column("counts")):
                ids, counts = ids.values.to_numpy(), counts.values.to_numpy()
                total = np.pad(total, (0, max(0, int(ids.max(initial=-1)) + 1 - len(total))))
                total[ids] += counts
        used = np.flatnonzero(total)
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([x], longs) for x in (used, total[used])], ["ids", "counts"])

    left = counts.count()
    while left > 1:
        left = -(-left // FAN_IN)
        counts = stored(counts.repartition(left).mapInArrow(batches, "ids array<long>, counts array<long>"), "token_files")
    found = counts.first()
    ids, n = (np.array(x, np.int64) for x in (found or ([], [])))
    return ids[np.lexsort((ids, -n))].astype(np.uint32)


def write_token_files(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> tuple[str, DataFrame]:
    """Write the ids of all texts; return the folder, and its files as ``path``, ``n`` and ``before``.

    ``definition`` is the JSON of a byte-level BPE tokenizer.  Each document ends with id 0.  Documents
    come in ascending order of their integer ids, null ids first, and ``before`` counts the ids in
    earlier files.  A null text is an empty one.  Rows with equal ids are ordered by a hash of their texts.
    An empty table gives no file.
    """
    plain, folder = new_folder(docs), new_folder(docs)
    files = write_plain(docs, definition, plain, id_col, text_col)
    by_rank = most_frequent_first(files.select("ids", "counts"))
    store, inner = fs.FileSystem.from_uri(f"{folder}/ranks")
    with store.open_output_stream(inner) as out:
        out.write(by_rank.tobytes())

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
        rank[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
        for batch in source:
            paths = []
            for path in batch.column("path").to_pylist():
                writer = FileWriter(folder)
                with opened(path) as file:
                    for offset, length, _ in places_of(file):
                        documents, lengths, ids = parsed_block(read_range(file, offset, length))
                        writer.add(documents, lengths, rank[ids])
                writer.close()
                paths.append(writer.path)
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("n"), pa.array(paths, pa.string())], ["part", "n", "path"])

    each = files.select("part", "n", "path").repartition(max(1, files.count()), "part")
    written = stored(each.mapInArrow(batches, "part long, n long, path string"), "token_files")
    store, inner = fs.FileSystem.from_uri(plain)
    store.delete_dir(inner)
    # One row for each file, so one task can add them up.
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    return folder, written.select("path", "n", before.alias("before"))


def read_token_files(folder: str, files: DataFrame, with_ids: bool = True) -> DataFrame:
    """One row per document in ``files``: ``id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` counts the ids of all documents before it.  ``ids`` are little-endian unsigned 32-bit
    numbers, left out without ``with_ids``, and ``ids_crc32`` is the checksum of them.
    """

    def places(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                with opened(path) as file:
                    found = [{"path": path, "offset": a, "length": n, "start": before + ids} for a, n, ids in places_of(file)]
                yield pa.RecordBatch.from_pylist(found, place_schema)

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with opened(f"{folder}/ranks") as file:
            by_rank = np.frombuffer(file.read(), np.uint32)
        for batch in source:
            for place in batch.to_pylist():
                with opened(place["path"]) as file:
                    documents, lengths, ranks = parsed_block(read_range(file, place["offset"], place["length"]))
                ends = np.cumsum(lengths)
                data = memoryview(by_rank[ranks].tobytes())
                own = [data[4 * (end - n) : 4 * end] for end, n in zip(ends.tolist(), lengths.tolist())]
                columns = [
                    pa.array(documents, pa.int64()),
                    pa.array(ends - lengths + place["start"]),
                    pa.array(lengths),
                    pa.array(map(zlib.crc32, own), pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.array(map(bytes, own), pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    names = ["id", "start", "n_tokens", "ids_crc32", "ids"]
    place_schema = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("start", pa.int64())])
    each = files.repartition(max(1, files.count()), "path")
    found = stored(each.mapInArrow(places, "path string, offset long, length long, start long"), "token_files")
    schema = "id long, start long, n_tokens long, ids_crc32 long" + (", ids binary" if with_ids else "")
    return found.repartition(max(1, found.count() // 8), "path", "offset").mapInArrow(rows, schema)
