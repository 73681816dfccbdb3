"""Balanced label propagation: spread documents over shards, keeping linked ones together.

Documents with the same text are linked.  Linked documents start in hashed shards; in each round
a join tells every one where the others of its group are, and those that would gain move there as
far as the shard's quota has room.  When no room is left, two shards exchange documents in equal
numbers, until no one who wants to go finds a partner.  Unlinked documents cost nothing wherever they
lie, so they level the shards at the end and row counts differ by one at most.

What the driver reads are counts per shard and pair of shards: a few numbers at any input size.
"""

from __future__ import annotations

from collections import deque
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.common import stored

STEPS = 256


def quotas(total: int, shards: int) -> list[int]:
    """Rows per shard: equal, the first shards one more where they don't come out even."""
    return [total // shards + (s < total % shards) for s in range(shards)]


def _lookup(values: list[int], index: Column) -> Column:
    return F.array(*[F.lit(int(v)).cast("long") for v in values])[index]


def exchange(wanted: list[list[int]], room: list[int]) -> list[list[int]]:
    """How many rows may move from each shard to each other, given how many want to and the free room.

    Rows move in circles, so that each shard gives as many as it takes, or along chains that end in
    free room.  The last place of the matrix stands for that room.
    """
    n = len(room)
    left = [[*row, 0] for row in wanted] + [[sum(map(sum, wanted))] * n + [0]]
    for s, free in enumerate(room):
        left[s][n] = free
    given = [[0] * (n + 1) for _ in range(n + 1)]
    for start, end in product(range(n + 1), repeat=2):
        while left[start][end]:
            path = shortest_path(left, end, start)
            if path is None:
                break
            circle = list(zip([start, *path], path))
            size = min(left[a][b] for a, b in circle)
            for a, b in circle:
                left[a][b] -= size
                given[a][b] += size
    return [row[:n] for row in given[:n]]


def shortest_path(left: list[list[int]], start: int, end: int) -> list[int] | None:
    """The shards from ``start`` to ``end`` over pairs with something left, or None."""
    paths = deque([[start]])
    seen = {start}
    while paths:
        path = paths.popleft()
        if path[-1] == end:
            return path
        for shard, n in enumerate(left[path[-1]]):
            if n and shard not in seen:
                seen.add(shard)
                paths.append([*path, shard])
    return None


def propagate(linked: DataFrame, room_for: list[int]) -> DataFrame:
    """Move rows of ``linked`` (``rid``, ``link``, ``shard``) towards others with their ``link``.

    Rows only ever move to a shard that holds more of their group, or as many and comes first for
    that group in this round.  First they fill the room that ``room_for`` leaves, then they swap places.
    """
    shards, turn, swap = len(room_for), 0, False
    while True:
        held = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
        room = [max(0, q - held.get(s, 0)) for s, q in enumerate(room_for)]
        groups = stored(
            linked.groupBy("link").agg(
                F.array(*[F.count(F.when(F.col("shard") == s, 1)) for s in range(shards)]).alias("members")
            ),
            "sharding",
        )

        def tie(shard: Column) -> Column:
            """Settles ties, for each group and round another way."""
            return F.xxhash64("link", shard, F.lit(turn))

        # Full shards can't take anyone but in exchange.
        appeal = F.array(
            *[
                F.struct(
                    (F.col("members")[s] if swap or room[s] else F.lit(-1).cast("long")).alias("n"),
                    tie(F.lit(s)).alias("tie"),
                    F.lit(s).alias("shard"),
                )
                for s in range(shards)
            ]
        )
        best = groups.select("link", "members", F.array_max(appeal).alias("best"))
        there, here = F.col("best.n"), F.col("members")[F.col("shard")]
        gains = (F.col("best.shard") != F.col("shard")) & (
            (there > here) | ((there == here) & (F.col("best.tie") > tie(F.col("shard"))))
        )
        step = F.pmod(F.xxhash64("rid", F.lit(turn)), F.lit(STEPS))
        wishes = linked.join(best, "link").select(
            "rid", "link", "shard", F.when(gains, F.col("best.shard")).alias("target"), step.alias("step")
        )
        wishes = stored(wishes, "sharding")
        moves = wishes.where("target IS NOT NULL").groupBy("shard", "target", "step").agg(F.count("*").alias("n"))
        wanted = [[0] * shards for _ in range(shards)]
        for r in moves.groupBy("shard", "target").agg(F.sum("n").alias("n")).collect():
            wanted[r["shard"]][r["target"]] = r["n"]
        allowed = F.array(*[F.lit(n).cast("long") for row in exchange(wanted, room) for n in row])
        upto = F.sum("n").over(Window.partitionBy("shard", "target").orderBy("step"))
        granted = moves.withColumn("upto", upto).where(F.col("upto") <= allowed[F.col("shard") * shards + F.col("target")])
        # At most shards * shards * STEPS rows.
        granted = stored(granted.select("shard", "target", "step", F.lit(True).alias("go")), "sharding")
        turn += 1
        if granted.isEmpty():
            if swap:
                return linked
            swap = True
            continue
        linked = stored(
            wishes.join(F.broadcast(granted), ["shard", "target", "step"], "left").select(
                "rid", "link", F.when(F.col("go"), F.col("target")).otherwise(F.col("shard")).alias("shard")
            ),
            "sharding",
        )


def numbered(rows: DataFrame, first: Column) -> DataFrame:
    """Append ``slot``: gapless numbers from 0 in each shard, rows with the lower ``first`` first.

    Rows are numbered within ``STEPS`` hashed parts of a shard, then moved up by the sizes of the
    parts before, so no task sorts a whole shard.
    """
    parts = rows.withColumn("part", first * STEPS + F.pmod(F.xxhash64("rid"), F.lit(STEPS)))
    before = (
        parts.groupBy("shard", "part")
        .agg(F.count("*").alias("n"))
        .withColumn("upto", F.sum("n").over(Window.partitionBy("shard").orderBy("part")))
        .select("shard", "part", (F.col("upto") - F.col("n")).alias("before"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("rid"))
    return (
        parts.withColumn("within", within)
        .join(F.broadcast(before), ["shard", "part"])
        .withColumn("slot", F.col("before") + F.col("within") - 1)
        .drop("part", "within", "before")
    )


def levelled(rows: DataFrame, room_for: list[int]) -> DataFrame:
    """Move the last rows of overfull shards to the free slots of the others."""
    held = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    over, free, seen, given = [], [], 0, 0
    for s, quota in enumerate(room_for):
        n = held.get(s, 0)
        over.append(seen)
        seen += max(0, n - quota)
        free.append((given, given + max(0, quota - n), s, n))
        given = free[-1][1]
    extra = F.col("slot") - _lookup(room_for, F.col("shard")) + _lookup(over, F.col("shard"))
    moves = F.col("slot") >= _lookup(room_for, F.col("shard"))
    shard, slot = F.col("shard"), F.col("slot")
    for start, end, s, n in free:
        fits = moves & (extra >= start) & (extra < end)
        shard = F.when(fits, F.lit(s)).otherwise(shard)
        slot = F.when(fits, extra - start + n).otherwise(slot)
    return rows.withColumns({"shard": shard.cast("int"), "slot": slot.cast("long")})


def assign_shards(
    docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, ``size``, ``text_crc32``, ``link``, ``shard`` and ``slot``.

    Row counts of the shards differ by one at most and slots count from 0 without gaps.  Rows are
    linked when their texts are equal; a group larger than a shard fills several.  A null text is
    an empty one.  Null and repeated ids are rows like any other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("rid"),
            F.col(id_col).alias("id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.md5(text).alias("link"),
        ),
        "sharding",
    )
    room_for = quotas(rows.count(), shards)
    repeated = rows.groupBy("link").count().where("count > 1").select("link", F.lit(True).alias("is_linked"))
    start = F.pmod(F.xxhash64("rid"), F.lit(shards)).cast("int").alias("shard")
    repeated = stored(repeated, "sharding")
    linked = stored(rows.join(repeated, "link", "left_semi").select("rid", "link", start), "sharding")
    linked = propagate(linked, room_for)
    placed = linked.select("rid", "shard", F.lit(0).alias("lone")).unionAll(
        rows.join(repeated, "link", "left_anti").select("rid", start, F.lit(1).alias("lone"))
    )
    placed = levelled(stored(numbered(placed, F.col("lone")), "sharding"), room_for)
    return rows.join(placed, "rid").select(
        F.col("id").alias(id_col), "size", "text_crc32", "link", "shard", "slot"
    )
