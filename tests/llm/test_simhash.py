import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from blotter.llm import simhash
from blotter.llm.components import connected_components
from blotter.llm.simhash import fingerprint, near_duplicates


def plain_fingerprint(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and component[a] < component[b]:
                    component[b], changed = component[a], True
    return component


@pytest.mark.parametrize("text", ["", "One", "Über one TWO three", "a b c d", "a b c d e f g h i j k l m n"])
def test_fingerprint(text):
    assert fingerprint(text.encode(), 4) == plain_fingerprint(text, 4)


def test_groups_match_brute_force(table):
    random.seed(3)
    base = [" ".join(f"w{random.randrange(10**6)}" for _ in range(400)) for _ in range(6)]
    rows = [(i, text) for i, text in enumerate(base)]
    for i in range(10, 50):  # copies with one to three words changed
        words = random.choice(base).split(" ")
        for _ in range(random.randint(1, 3)):
            words[random.randrange(400)] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(100, ""), (101, None), (102, "  "), (103, base[0])]
    found = near_duplicates(table(rows)).collect()
    prints = {i: plain_fingerprint(t, 4) for i, t in rows}
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_components(prints)
    assert len({r["component_id"] for r in found}) < 40


def test_links_of_a_large_group_are_few(spark):
    prints = {sum(1 << b for b in bits) for k in (1, 2) for bits in combinations(range(0, 48, 3), k)}
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4)
    component = connected_components(links).collect()
    assert {r["node"] for r in component} == prints and len({r["component"] for r in component}) == 1
    assert links.count() < 3 * len(prints)


def test_null_and_repeated_ids_and_empty_table(table):
    rows = near_duplicates(table([(None, "a"), (None, "b c"), (2, "a"), (2, "a")])).collect()
    assert sorted((r["component_id"] is None, r["doc_id"] is None) for r in rows) == [
        (False, False), (False, False), (False, True), (True, True)
    ]
    assert near_duplicates(table([])).count() == 0
    with pytest.raises(ValueError):
        near_duplicates(table([]), max_bits=3)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 40)] + [(39, 5), (1000, 1000)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {found[i] for i in range(100, 141)} == {100}
    assert {found[i] for i in [5, 7, *range(20, 40)]} == {5}
    assert np.all([found[found[i]] == found[i] for i in found])


def test_buckets_are_linked_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(simhash, "VARIANTS_A_BATCH", 5)
    rows = []
    for bucket in range(40):  # in each, two fingerprints meet, in rows of their own
        for value in (16 * bucket, 16 * bucket + 3):
            rows.append((bucket, np.array([bucket, 1000 + value]).tobytes(), np.array([value, value]).tobytes()))
    columns = [pa.array(c) for c in zip(*rows)]
    whole = pa.RecordBatch.from_arrays(columns, ["bucket", "variants", "fingerprints"])
    source = [whole.slice(at, 7) for at in range(0, len(rows), 7)]
    found = list(simhash._link(4)(iter(source)))
    assert len(found) > 5 and max(b.num_rows for b in found) <= 3
    links = [(r["a"], r["b"]) for b in found for r in b.to_pylist()]
    assert links == [(16 * bucket, 16 * bucket + 3) for bucket in range(40)]
