"""Patrol zones and input drift against plain-Python computations."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from blotter.operators.drift import value_drift
from blotter.operators.zones import _sums, fit_zones
from blotter.plans import modelling, zones
from blotter.plans.snapshots import SNAPSHOT_SQL
from helpers import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_zones_are_centred_and_no_worse_than_districts(spark, scale):
    base = data_dir(scale)
    sql = f"SELECT district, x_coordinate, y_coordinate FROM ({SNAPSHOT_SQL})"
    rows = [r for r in duck(base).execute(sql).fetchall() if None not in r[1:] and all(map(math.isfinite, r[1:])) and any(r[1:])]
    known = {r[0] for r in duck(base).execute("SELECT district FROM districts").fetchall()}
    found = zones.patrol_zone_proposal(spark, base).collect()
    assert len(found) == min(len(known), len({r[1:] for r in rows}))
    assert sorted(z.zone for z in found) == list(range(len(found))) and all(z.incidents >= 1 for z in found)
    assert sum(z.incidents for z in found) == len(rows)

    centres = [(z.centre_x, z.centre_y) for z in found]
    members, present, cost = defaultdict(list), defaultdict(list), 0.0
    for district, *p in rows:
        nearest = min(range(len(centres)), key=lambda i: math.dist(centres[i], p))
        members[nearest].append(p)
        cost += math.dist(centres[nearest], p) ** 2
        if district in known:
            present[district].append(p)
    mean = lambda ps: [sum(c) / len(ps) for c in zip(*ps)]
    for i, ps in members.items():
        assert math.dist(mean(ps), centres[i]) <= 50
        assert found[i].mean_distance == pytest.approx(sum(math.dist(centres[i], p) for p in ps) / len(ps), abs=1e-3)
    middles = [mean(ps) for ps in present.values()]
    assert cost <= sum(min(math.dist(m, p) for m in middles) ** 2 for _, *p in rows) + 1e-3


def test_missing_and_equal_starts_are_moved(spark):
    points = spark.createDataFrame([(0.0, 0.0, 5), (1.0, 0.0, 1), (900.0, 0.0, 1), (0.0, 700.0, 2)], "x double, y double, n bigint")
    for start in ([], [(0.0, 0.0)] * 3, [(5000.0, 5000.0)]):
        found = fit_zones(points, start, 3, tolerance=0.001)
        assert sorted(z[3] for z in found) == [1, 2, 6]
    assert sorted(z[1:4] for z in fit_zones(points, [], 4)) == [(0.0, 0.0, 5), (0.0, 700.0, 2), (1.0, 0.0, 1), (900.0, 0.0, 1)]


def test_each_batch_of_points_is_summed_up_by_zone():
    x, y, n = [0.0, 3.0, 0.0, 90.0], [0.0, 4.0, 5.0, 0.0], [2, 1, 1, 4]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in (x, y, n)], ["x", "y", "n"])
    (found,) = _sums([(0.0, 0.0), (5000.0, 0.0), (90.0, 1.0)])(iter([batch]))
    assert [tuple(r.values()) for r in found.to_pylist()] == [(0, 4, 3.0, 9.0, 10.0, 25.0, 3.0, 4.0), (2, 4, 360.0, 0.0, 4.0, 1.0, 90.0, 0.0)]


def _drift(base, new):
    base, new = Counter(v for v in base if v is not None), Counter(v for v in new if v is not None)
    n, m = sum(new.values()), sum(base.values())
    shares = [abs(base[v] / m - new[v] / n) for v in base | new] if n and m else None
    return n, sum(c for v, c in new.items() if v not in base), shares and pytest.approx(sum(shares) / 2)


def test_drift_by_hand(spark):
    schema = "file string, a string, b int"
    base = [("", "x", 1), ("", "x", 2), ("", "y", None), ("", " y", 2)]
    new = [("f", "x", 1), ("f", "z", None), ("f", "y", 3), ("g", None, None), ("h", "x", 2), ("h", "x", 2), ("h", "y", 1), ("h", " y", 2)]
    got = {(r.file, r.feature): tuple(r)[2:] for r in value_drift(*(spark.createDataFrame(t, schema) for t in (base, new)), ["a", "b"], "file").collect()}
    want = {(f, c): _drift([r[i] for r in base], [r[i] for r in new if r[0] == f]) for f in "fgh" for i, c in ((1, "a"), (2, "b"))}
    assert got == want and got["g", "a"] == (0, 0, None) and got["h", "a"][2] == 0
    nothing = value_drift(spark.createDataFrame([], schema), spark.createDataFrame(new, schema), ["a"], "file").collect()
    assert {r.file: (r.n_rows, r.n_unseen, r.drift) for r in nothing} == {"f": (3, 3, None), "g": (0, 0, None), "h": (4, 4, None)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_file_has_its_four_inputs(spark, scale):
    rows = modelling.model_input_drift(spark, data_dir(scale)).collect()
    assert rows and set(Counter(r.file_name for r in rows).values()) == {4}
    assert all(r.drift is None or r.n_unseen / r.n_rows <= r.drift <= 1 for r in rows)
