import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from blotter.llm.conversation_trie import SlotTable, prefix_trie, with_shared_openings

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth string, place string, size string, words string"


def brute(rows):
    """All nodes by their definition, from every conversation's rebuilt list of turns."""
    original = defaultdict(list)
    for conv, turn, role, text in rows:
        original[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [x[2:] for x in sorted(t)] for c, t in original.items()}
    rebuilt = {}
    for c in turns:
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(turns.get(c - c % 20, [])[:h] + turns[c][h:])
    members = defaultdict(list)
    for c, t in rebuilt.items():
        for d in range(len(t) + 1):
            members[t[:d]].append(c)
    found = set()
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        parents = {x[:-1] for x in below if x}
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below if x)
        ends = ",".join(map(str, sorted(c for c in convs if len(rebuilt[c]) == len(node))))
        found.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(x[:-1] == node for x in below if x),
                   sum(x not in parents for x in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    assert len(found) == len(members)
    return found


# Made-up chat turns: few different ones, so that conversations share beginnings.
def talks():
    rng = random.Random(4)
    rows = []
    for c in rng.sample(range(200), 120):
        for t in range(rng.choice([1, 2, 3, 6])):
            rows.append((c, t, rng.choice(["user", "assistant", None]), rng.choice(["hi", "a  b\tc", "", None, "ünï çödé"])))
    rows += [(c, t, "user", "same words") for c in range(300, 340) for t in range(4)]  # a group of copies
    rows += [(400, t, "user", f"turn {t}") for t in range(150)]  # a long conversation
    rows += [(401, None, "user", "x"), (401, 0, "user", "z"), (401, 0, "user", "y"), (401, 0, "user", "y"), (402, 5, "ab", "c"), (403, 5, "a", "bc")]
    return rows


@pytest.mark.parametrize("subtree", [50_000, 20, 0])
def test_equals_every_prefix_of_every_conversation(spark, subtree):
    rows = talks()
    table = spark.createDataFrame([r + ("x",) * 5 for r in rows], SCHEMA)
    found = prefix_trie(*with_shared_openings(table), subtree=subtree).collect()
    want = brute(rows)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(3).integers(0, 1 << 63, (5000, 2), np.uint64)
    keys[:100, 0] = 7  # equal halves
    table = SlotTable(keys[:4000])
    assert sorted(table.slots(keys[:4000]).tolist()) == list(range(4000))
    assert (table.slots(keys[4000:]) == -1).all() and len(SlotTable(keys[:0]).slots(keys[:0])) == 0


def test_no_conversations(spark):
    assert prefix_trie(*with_shared_openings(spark.createDataFrame([], SCHEMA))).count() == 0
