"""The trie of conversation prefixes, and what a model could save by reading shared ones once.

A node is a distinct sequence of first turns.  A chain of digests along each conversation names its
nodes, and Spark counts who passes through each.  Sums over subtrees need parents and children
together, so the trie is cut: nodes with more than ``SUBTREE`` turns below them form its top, and
each subtree hanging from the top goes whole to one task.  There a minimal perfect hash gives every
node a slot in flat numpy arrays, and sums move from slots to parent slots, deepest nodes first.  The
totals of the subtrees then enter the top, which is summed in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.common import SPACE, stored

SUBTREE = 50_000
NODES_A_TASK = 200_000
ROOT = bytes(16)
NO_ENDS = hashlib.sha256(b"").hexdigest()


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, turn, words)`` with places from 0, a digest of role and text, and the text's words.

    Rows are ordered by turn, null first, then by role and text.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    digest = F.unhex(F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text")))
    words = F.regexp_count("text", F.lit(f"[^{SPACE}]+")).cast("long")
    return rows.select("conv_id", (F.row_number().over(in_order) - 1).alias("place"), digest.alias("turn"), words.alias("words"))


def prefixes(turns: DataFrame) -> DataFrame:
    """``turns`` with the ``depth``, ``node`` and ``parent`` of each, and the ``turns_below`` it, itself included."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, node, depth = None, ROOT, 0
        for batch in source:
            convs, digests, words, sizes = (column.to_pylist() for column in batch.columns)
            depths, nodes, parents = [], [], []
            for conv, digest in zip(convs, digests):
                if conv != current:
                    current, node, depth = conv, ROOT, 0
                parents.append(node)
                node, depth = hashlib.md5(node + digest).digest(), depth + 1
                nodes.append(node)
                depths.append(depth)
            below = np.array(sizes, np.int64) - np.array(depths, np.int64) + 1
            columns = [pa.array(x) for x in (convs, depths, nodes, parents, words, below)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "depth", "node", "parent", "words", "turns_below"])

    sized = turns.withColumn("size", F.count("*").over(Window.partitionBy("conv_id")))
    in_order = sized.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return in_order.select("conv_id", "turn", "words", "size").mapInArrow(
        batches, "conv_id long, depth long, node binary, parent binary, words long, turns_below long"
    )


class SlotTable:
    """A minimal perfect hash of distinct 128-bit keys: each has a slot from 0 to their number less one.

    Keys that are alone at their place of a level stay there, and the others go on to the next level.
    Slots number the places taken.  The key kept at a slot tells whether one that is looked up is it.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, self.keys, first, left = [], np.zeros_like(keys), 0, keys
        while len(left):
            place = self.places(left, len(self.levels), len(left))
            alone = np.bincount(place, minlength=len(left)) == 1
            slots = np.where(alone, first + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            stays = alone[place]
            self.keys[slots[place[stays]]] = left[stays]
            first, left = first + int(alone.sum()), left[~stays]

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xD6E8FEB86659FD93)
        mixed = (mixed ^ (mixed >> np.uint64(32)) ^ keys[:, 1]) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for one that isn't in the table."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            at = slots[self.places(keys[left], level, len(slots))]
            found[left[at >= 0]] = at[at >= 0]
            left = left[at < 0]
        known = found >= 0
        known[known] = (self.keys[found[known]] == keys[known]).all(axis=1)
        return np.where(known, found, -1)


def summed(nodes: DataFrame) -> DataFrame:
    """Totals over the subtrees of ``nodes``, where each partition holds whole subtrees.

    ``n_children``, ``n_leaves`` and ``saved_tokens`` come with what lies below a node outside this
    table.  ``parent_conv_id`` is null where the parent is outside.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = list(source)
        if not sum(map(len, some)):
            return
        given = pa.Table.from_batches(some)
        raw = [np.frombuffer(b"".join(given[c].to_pylist()), np.uint64).reshape(-1, 2) for c in ("node", "parent")]
        table = SlotTable(raw[0])
        slot, parent_of_row = table.slots(raw[0]), table.slots(raw[1])
        flat = {}
        for name in ("conv_id", "depth", "n_convs", "words", "n_children", "n_leaves", "saved_tokens"):
            flat[name] = np.zeros(len(slot), np.int64)
            flat[name][slot] = given[name].to_numpy()
        parent = np.full(len(slot), -1)
        parent[slot] = np.where(parent_of_row == slot, -1, parent_of_row)
        flat["saved_tokens"] += (flat["n_convs"] - 1) * flat["words"]
        order = np.argsort(-flat["depth"], kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(flat["depth"][order])) + 1):
            flat["n_leaves"][level[flat["n_children"][level] == 0]] = 1
            up = level[parent[level] >= 0]
            np.add.at(flat["n_children"], parent[up], 1)
            for name in ("n_leaves", "saved_tokens"):
                np.add.at(flat[name], parent[up], flat[name][up])
        above = pa.array(flat["conv_id"][parent], mask=parent < 0)
        columns = [given["node"], given["parent"], above.take(pa.array(slot))]
        columns += [pa.array(flat[name][slot]) for name in names[3:]]
        yield from pa.Table.from_arrays(columns, names).combine_chunks().to_batches(10_000)

    names = ["node", "parent", "parent_conv_id", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    given = ["node", "parent", "conv_id", "depth", "n_convs", "words", "n_children", "n_leaves", "saved_tokens"]
    binary = ("node", "parent")
    return nodes.select(*given).mapInArrow(batches, ", ".join(f"{c} {'binary' if c in binary else 'long'}" for c in names))


def ends_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` from ``node`` and ``conv_id``: a digest of the comma-joined ids in ascending order.

    Rows stream through in order, so a node where very many conversations end takes no more memory.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, hashlib.sha256()
        for batch in source:
            done = []
            for node, conv in zip(*(column.to_pylist() for column in batch.columns)):
                if node == current:
                    digest.update(b",%d" % conv)
                else:
                    if current is not None:
                        done.append({"node": current, "ends_sha256": digest.hexdigest()})
                    current, digest = node, hashlib.sha256(b"%d" % conv)
            yield pa.RecordBatch.from_pylist(done, schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([{"node": current, "ends_sha256": digest.hexdigest()}], schema)

    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    in_order = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return in_order.mapInArrow(batches, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame, subtree: int = SUBTREE) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``place``, ``turn``, ``words``).

    ``conversations`` has every ``conv_id`` once, those without turns too.  ``conv_id`` in the result is
    the smallest of the ``n_convs`` conversations that begin with the node, ``parent_conv_id`` that of
    the node above, null for the root.  ``n_leaves`` and ``saved_tokens`` are totals over the subtree:
    nodes without children, and the words of last turns that others repeat.  ``ends_sha256`` is a
    digest of the conversations that end at the node.

    Without conversations there are no nodes, not even a root.
    """
    steps = stored(prefixes(turns), "conversation_trie")
    root = [F.lit(ROOT).alias(c) for c in ("node", "parent")]
    top = steps.groupBy("node").agg(F.sum("turns_below").alias("n")).where(F.col("n") > subtree)
    top = stored(top.select(F.col("node").alias("_node"), F.lit(True).alias("in_top")), "conversation_trie")
    along = Window.partitionBy("conv_id")
    cut = F.min(F.when(F.col("in_top").isNull(), F.struct("depth", "node"))).over(along)["node"]
    placed = steps.join(top, F.col("node") == F.col("_node"), "left").withColumn("subtree", F.when(F.col("in_top").isNull(), cut))
    same = [F.first(c).alias(c) for c in ("parent", "depth", "words", "subtree")]
    nodes = placed.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *same)
    nodes = stored(nodes, "conversation_trie")

    totals = ["n_children", "n_leaves", "saved_tokens"]
    lower = nodes.where("subtree IS NOT NULL").withColumns({c: F.lit(0).cast("long") for c in totals})
    lower = stored(summed(lower.repartition(lower.count() // NODES_A_TASK + 1, "subtree")), "conversation_trie")
    hanging = lower.where("parent_conv_id IS NULL").groupBy(F.col("parent").alias("_node")).agg(
        F.count("*").alias("n_children"), *[F.sum(c).alias(c) for c in totals[1:]]
    )
    everyone = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    zero = F.lit(0).cast("long")
    columns = ["node", "parent", "conv_id", "depth", "n_convs", "words"]
    upper = nodes.where("subtree IS NULL").select(*columns).unionAll(
        everyone.select(*root, "conv_id", zero.alias("depth"), "n_convs", zero.alias("words"))
    )
    upper = upper.join(hanging, F.col("node") == F.col("_node"), "left").select(*columns, *[F.coalesce(c, zero).alias(c) for c in totals])
    # Each node here has more than ``subtree`` turns below it, so there are few at any depth.
    upper = stored(summed(upper.repartition(1)), "conversation_trie")

    above = upper.select(F.col("node").alias("_node"), F.col("conv_id").alias("_conv_id"))
    lower = lower.join(above, F.col("parent") == F.col("_node"), "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_conv_id")
    )
    silent = conversations.join(turns.select("conv_id").distinct(), "conv_id", "left_anti").select(root[0], "conv_id")
    ends = ends_digests(steps.where("turns_below = 1").select("node", "conv_id").unionAll(silent))
    ends = ends.withColumnRenamed("node", "_end")
    found = upper.unionAll(lower.select(*upper.columns)).join(ends, F.col("node") == F.col("_end"), "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *totals, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")
    )


def with_shared_openings(turns: DataFrame, group: int = 20, longest: int = 3) -> tuple[DataFrame, DataFrame]:
    """Give conversations the opening of the first one of their group, as regenerated ones would have.

    Conversations form groups of ``group`` neighbouring ids.  The first 0 to ``longest`` turns of each,
    as many as a checksum of its id says, are replaced by those of the group's first conversation.
    Returns the turns (as :func:`ordered_turns`) and every ``conv_id``, with turns or without.
    """
    turns = stored(ordered_turns(turns), "conversation_trie")
    conversations = turns.select("conv_id").distinct()
    opening = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)
    heads = turns.where((F.col("conv_id") % group == 0) & (F.col("place") < longest)).withColumnRenamed("conv_id", "_first")
    taken = conversations.join(heads, (F.col("conv_id") - F.col("conv_id") % group == F.col("_first")) & (F.col("place") < opening))
    return taken.select(*turns.columns).unionAll(turns.where(F.col("place") >= opening)), conversations
