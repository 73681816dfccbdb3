"""Byte-level BPE encoding and decoding.

Text is cut into pre-tokens by this pattern, but without a regular-expression engine::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each character becomes one of nine symbols, each symbol a function from the state before it to the
state after it.  Composing functions is associative, so whole arrays are scanned block by block;
the states then tell where pre-tokens start.  The bytes between two starts go to pair merging,
which remembers the pieces it has seen.  Tokens keep their end offsets, from which decoding knows
where in the text each token's bytes belong.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHARS_A_CHUNK = 1 << 20
BLOCK = 64
REMEMBERED_PIECES = 200_000

LETTER, DIGIT, OTHER, JOINING_SPACE, LAST_SPACE, SPACE, SHORT_SUFFIX, LONG_SUFFIX, END = range(9)
IN_LETTERS, IN_DIGITS, IN_OTHERS, IN_SPACES, JOINS, CLOSED, ONE_LEFT, TWO_LEFT = range(8)


def step(state: int, symbol: int) -> tuple[int, bool]:
    """State after ``symbol``, and whether a pre-token starts with it.

    A joining space belongs to the word after it; a suffix is an apostrophe with the one or two
    letters that make a contraction, which only counts where no other pre-token goes on.
    """
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (CLOSED if state == ONE_LEFT else ONE_LEFT), False
    if symbol in (SHORT_SUFFIX, LONG_SUFFIX) and state not in (IN_OTHERS, JOINS):
        return (ONE_LEFT if symbol == SHORT_SUFFIX else TWO_LEFT), True
    into = {
        LETTER: IN_LETTERS,
        DIGIT: IN_DIGITS,
        SPACE: IN_SPACES,
        JOINING_SPACE: JOINS,
        LAST_SPACE: CLOSED,
        END: CLOSED,
    }.get(symbol, IN_OTHERS)
    if symbol in (JOINING_SPACE, LAST_SPACE, END):
        return into, True
    return into, not (state == into or (state == JOINS and symbol != SPACE))


@cache
def transitions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tables of all functions that symbols compose to.

    Function of each symbol; composition of two functions; state after a function, by the state
    before; and whether a pre-token starts, by state before and symbol.
    """
    of_symbol = [tuple(step(state, symbol)[0] for state in range(8)) for symbol in range(9)]
    known = list(dict.fromkeys(of_symbol))
    for f in known:  # grows while it is read
        known += [h for g in dict.fromkeys(of_symbol) if (h := tuple(g[s] for s in f)) not in known]
    number = {f: i for i, f in enumerate(known)}
    compose = np.array([[number[tuple(g[s] for s in f)] for g in known] for f in known], np.uint8)
    starts = np.array([[step(state, symbol)[1] for symbol in range(9)] for state in range(8)])
    return np.array([number[f] for f in of_symbol], np.uint8), compose, np.array(known, np.uint8), starts


@cache
def character_classes() -> np.ndarray:
    """``LETTER``, ``DIGIT``, ``SPACE`` or ``OTHER`` for every code point."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    major = np.fromiter((ord(unicodedata.category(chr(c))[0]) for c in range(sys.maxunicode + 1)), np.uint8)
    classes[major == ord("L")] = LETTER
    classes[major == ord("N")] = DIGIT
    classes[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return classes


def symbols_of(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The symbol of each code point; texts end at the positions ``ends``."""
    found = character_classes()[points]
    found[ends] = END
    after = np.append(found[1:], END)
    before_word = (found == SPACE) & (after != SPACE) & (after != END)
    padded = np.append(points, np.zeros(2, points.dtype))
    one, two = padded[1:-1], padded[2:]
    apostrophe = (points == ord("'")) & (found == OTHER)
    short = apostrophe & np.isin(one, [ord(c) for c in "stmd"])
    pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
    found[before_word] = np.where(points[before_word] == 0x20, JOINING_SPACE, LAST_SPACE)
    found[apostrophe & (pairs[0] | pairs[1] | pairs[2])] = LONG_SUFFIX
    found[short] = SHORT_SUFFIX
    return found


def composed(functions: np.ndarray) -> np.ndarray:
    """For each position, all functions up to it composed into one."""
    _, compose, _, _ = transitions()
    width, table = len(compose), compose.ravel()
    n = len(functions)
    if n <= BLOCK:
        out = functions.copy()
        for i in range(1, n):
            out[i] = compose[out[i - 1], out[i]]
        return out
    blocks = -(-n // BLOCK)
    grid = np.zeros(blocks * BLOCK, np.uint8)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(blocks, BLOCK).T)
    for i in range(1, BLOCK):
        grid[i] = table[grid[i - 1].astype(np.intp) * width + grid[i]]
    before = composed(grid[-1])[:-1].astype(np.intp) * width
    grid[:, 1:] = table[before + grid[:, 1:]]
    return grid.T.ravel()[:n]


def pretoken_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions in ``points`` at which a pre-token or the end of a text lies."""
    function_of, _, after, starts = transitions()
    symbols = symbols_of(points, ends)
    states = np.empty(len(points), np.uint8)
    states[0] = CLOSED
    states[1:] = after[composed(function_of[symbols])[:-1], CLOSED]
    return np.flatnonzero(starts[states, symbols])


def pretokens(texts: list[str]) -> Iterator[list[bytes]]:
    """The pre-tokens of each text as UTF-8."""
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = pretoken_starts(points, ends)
    widths = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
    offsets = (np.cumsum(widths) - widths)[starts].tolist()
    data, first = joined.encode(), 0
    for last in np.searchsorted(starts, ends).tolist():
        yield [data[a:b] for a, b in zip(offsets[first:last], offsets[first + 1 : last + 1])]
        first = last + 1


class Merger(dict):
    """Token ids of a piece of bytes, remembered for up to ``REMEMBERED_PIECES`` pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> list[int]:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        whole = self.ranks.get(piece)
        self[piece] = ids = self.merged(piece) if whole is None else [whole]
        return ids

    def merged(self, piece: bytes) -> list[int]:
        """Merge the adjacent pair of lowest rank, the leftmost first, until none is known."""
        rank, n = self.ranks.get, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # by where a part starts; end 0: merged away
        queue = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapify(queue)
        while queue:
            _, start, stop = heappop(queue)
            middle = end[start]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[start], end[middle] = stop, 0
            if stop < n:
                before[stop] = start
                if (r := rank(piece[start : end[stop]])) is not None:
                    heappush(queue, (r, start, end[stop]))
            if (left := before[start]) >= 0 and (r := rank(piece[left:stop])) is not None:
                heappush(queue, (r, left, stop))
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[piece[at : end[at]]])
            at = end[at]
        return ids


def read_ranks(path: str) -> bytes:
    """A rank file, for :func:`encode` and :func:`decode`: lines of base64 bytes and their rank."""
    with open(path, "rb") as file:
        return file.read()


@cache
def parsed_ranks(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(piece): int(rank) for piece, rank in (x.split() for x in rank_file.splitlines() if x)}


def chunks(texts: Iterable[pa.StringScalar]) -> Iterator[list[str]]:
    """Consecutive texts of about ``CHARS_A_CHUNK`` characters together, a longer text alone."""
    some, size = [], 0
    for value in texts:
        text = value.as_py()
        if some and size + len(text) > CHARS_A_CHUNK:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text)
    if some:
        yield some


def list_array(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(values)))


class Vocabulary:
    """The bytes of all tokens in one array."""

    def __init__(self, ranks: dict[bytes, int]):
        size = max(ranks.values()) + 1
        self.data = np.frombuffer(b"".join(ranks), np.uint8)
        self.lengths, self.first = np.zeros(size, np.int32), np.zeros(size, np.int32)
        ids = list(ranks.values())
        self.lengths[ids] = [len(piece) for piece in ranks]
        self.first[ids] = np.cumsum([0, *map(len, ranks)])[:-1]

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends in the text."""
        return np.cumsum(self.lengths[ids], dtype=np.int32)

    def text(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for, put where their offsets say."""
        starts = np.append(np.int32(0), ends)[:-1]
        places = np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)
        return self.data[np.repeat(self.first[ids] - starts, ends - starts) + places].tobytes()


def encode(
    docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text", with_decoded: bool = False
) -> DataFrame:
    """``(id, ids, ends)`` of every row: token ids and where each token ends in the UTF-8 text.

    ``with_decoded`` decodes the ids again in the same pass and returns the bytes as ``decoded`` in
    place of ``ends``, to check a corpus against its tokens.  A null text is an empty one and has
    no tokens.  Null and repeated ids are rows like any other.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = parsed_ranks(rank_file)
        merger, vocabulary = Merger(ranks), Vocabulary(ranks)
        for batch in source:
            at = 0
            for texts in chunks(batch.column("text")):
                ids = [
                    np.fromiter(chain.from_iterable(map(merger.__getitem__, pieces)), np.int32)
                    for pieces in pretokens(texts)
                ]
                ends = [vocabulary.ends(x) for x in ids]
                last = pa.array(map(vocabulary.text, ids, ends), pa.binary()) if with_decoded else list_array(ends)
                keys = batch.column("id").slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([keys, list_array(ids), last], ["id", "ids", name])
                at += len(texts)

    name = "decoded" if with_decoded else "ends"
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    none = F.array().cast("array<int>")
    schema = rows.select("id", none.alias("ids"), (F.lit(b"") if with_decoded else none).alias(name)).schema
    return rows.mapInArrow(batches, schema).withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, rank_file: bytes) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that ``ids`` stand for, in place of ``ends``."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(parsed_ranks(rank_file))
        for batch in source:
            pairs = zip(batch.column("ids"), batch.column("ends"))
            decoded = [vocabulary.text(ids.values.to_numpy(), ends.values.to_numpy()) for ids, ends in pairs]
            names = [n for n in batch.schema.names if n != "ends"]
            kept = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(decoded, pa.binary())], [*names, "decoded"])

    schema = tokens.drop("ends").withColumn("decoded", F.lit(b"")).schema
    return tokens.mapInArrow(batches, schema)
