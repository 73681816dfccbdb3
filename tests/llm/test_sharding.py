import zlib
from collections import Counter, defaultdict

from blotter.llm.sharding import assign_shards, exchange


def check(rows, found, shards=8):
    sizes = Counter(r["shard"] for r in found)
    assert len(found) == len(rows)
    assert max(sizes.values(), default=0) - min((sizes[s] for s in range(shards)), default=0) <= 1
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    measures = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == measures
    spread = defaultdict(set)
    for r in found:
        spread[r["link"]].add(r["shard"])
    return Counter(len(s) for s in spread.values())


def test_small_groups_stay_together(table):
    rows = [(i, f"text {i // 4}") for i in range(200)] + [(1000 + i, f"alone {i}") for i in range(200)]
    assert check(rows, assign_shards(table(rows)).collect()) == {1: 250}


def test_a_group_larger_than_a_shard_fills_few(table):
    rows = [(i, "same") for i in range(120)] + [(1000 + i, f"alone {i}") for i in range(240)]
    spread = check(rows, assign_shards(table(rows)).collect())
    assert spread[1] == 240 and max(spread) <= 4


def test_odd_rows_one_text_only_and_empty_table(table, odd_rows):
    check(odd_rows, assign_shards(table(odd_rows)).collect())
    copies = [(i, "same") for i in range(21)]
    check(copies, assign_shards(table(copies)).collect())
    assert assign_shards(table([])).count() == 0


def test_pairs_meet_when_there_is_nothing_else(table):
    rows = [(i, f"text {i // 2}") for i in range(4000)]
    spread = check(rows, assign_shards(table(rows)).collect())
    assert spread[1] >= 0.95 * 2000


def test_exchange_keeps_shards_in_size():
    wanted = [[0, 5, 0, 2], [0, 0, 4, 0], [3, 0, 0, 0], [0, 0, 0, 0]]
    # Three go round; of what is left, two find room in the last shard and one in the second.
    given = exchange(wanted, [0, 1, 0, 2])
    assert given == [[0, 4, 0, 2], [0, 0, 3, 0], [3, 0, 0, 0], [0, 0, 0, 0]]
    assert exchange([[0, 9], [0, 0]], [0, 0]) == [[0, 0], [0, 0]]
