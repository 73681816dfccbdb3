"""Patterns among incidents on small tables built for the purpose."""

import datetime as dt
import math
import random

import pytest

from blotter.operators import changes, patterns
from blotter.plans import patterns as plans
from blotter.sources.tables import INCIDENTS_SCHEMA, UPDATES_SCHEMA

START = dt.datetime(2024, 1, 1)


def events(spark, rows, columns):
    return spark.createDataFrame(rows, f"incident_id long, event_time timestamp_ntz, {columns}")


def distance(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("lat,lon", [(41.8, -87.6), (0.0, 180.0), (89.999, 10.0), (-60.0, 0.0)])
def test_near_repeats_equal_a_search_of_all_pairs(spark, lat, lon):
    rng = random.Random(7)
    wide = 0.02 / max(math.cos(math.radians(lat)), 0.01)
    rows = [
        (i, START + dt.timedelta(hours=rng.randrange(24 * 80)), max(-90.0, min(90.0, lat + rng.uniform(-0.01, 0.01))),
         (lon + rng.uniform(-wide, wide) + 180) % 360 - 180)
        for i in range(300)
    ]
    rows += [(1000 + i, START + dt.timedelta(days=28 * i), lat, lon) for i in range(3)]  # exactly four weeks apart
    rows += [(2000, START, lat, lon)]  # at the same instant as 1000
    found = {r[0]: (r[2], r[3]) for r in patterns.near_repeats(events(spark, rows, "latitude double, longitude double")).collect()}
    for i, at, *place in rows:
        before = [(at - t).total_seconds() / 3600 for _, t, *p in rows if 0 < (at - t).total_seconds() <= 28 * 86400 and distance(place, p) <= 0.4]
        assert found[i] == (len(before), pytest.approx(min(before)) if before else None)
    assert len(found) == len(rows)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_one_letter_apart_is_edit_distance(spark):
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("ab😀", k=rng.randrange(5))) for _ in range(80)})
    found = patterns.one_letter_apart(spark.createDataFrame([(w,) for w in words], "w string"), "w").collect()
    assert {tuple(r) for r in found} == {(a, b) for a in words for b in words if edits(a, b) <= 1} and len(found) == len(set(found))


def test_planted_double_reports_are_all_found(spark):
    rng = random.Random(5)
    rows = [(i, START + dt.timedelta(minutes=rng.randrange(60 * 24 * 20)), "THEFT", f"{rng.randrange(12):03d}XX N MAIN ST") for i in range(400)]
    rows += [(1000 + i, START + dt.timedelta(hours=i), "ARSON", "001XX W HOT ST") for i in range(0, 200, 24)]  # a day apart
    rows += [(5000 + i, START + dt.timedelta(minutes=i), "OTHER", "001XX W HOT ST") for i in range(300)]  # a busy block
    found = {r[0]: tuple(r[1:]) for r in patterns.double_reports(events(spark, rows, "primary_type string, block string")).collect()}
    for i, at, kind, block in rows:
        earlier = [(t, j, b) for j, t, k, b in rows if k == kind and (t, j) < (at, i) and at - t <= dt.timedelta(days=1) and edits(b, block) <= 1]
        if earlier:
            t, j, b = max(earlier)
            assert found.pop(i) == (j, pytest.approx((at - t).total_seconds() / 3600), b == block)
    assert not found


def test_item_sets(spark):
    baskets = [(["A", "B", "C"], 6), (["A", "B"], 4), (["C"], 5), (["A", "D"], 3), ([], 2)]
    found = patterns.item_sets(spark.createDataFrame(baskets, "items array<string>, baskets long"), 5).collect()
    sets = {tuple(r[:3]): (r[3], round(r[4], 6)) for r in found}
    # Of 20 baskets, 13 hold A, 10 B and 11 C.
    assert sets == {
        ("A", "B", None): (10, round(0.5 / (0.65 * 0.5), 6)),
        ("A", "C", None): (6, round(0.3 / (0.65 * 0.55), 6)),
        ("B", "C", None): (6, round(0.3 / (0.5 * 0.55), 6)),
        ("A", "B", "C"): (6, round(0.3 / (0.65 * 0.5 * 0.55), 6)),
    }
    assert patterns.item_sets(spark.createDataFrame([], "items array<string>, baskets long"), 5).count() == 0


def update(update_id, incident_id, hours, **more):
    at = START + dt.timedelta(hours=hours)
    row = {"update_id": update_id, "incident_id": incident_id, "change_ts": at, "received_at": at, **more}
    return tuple(row.get(c) for c in UPDATES_SCHEMA.names)


def test_bursts_end_after_a_quiet_day(spark):
    hours = [0, 23, 46.9, 70.9, 71, 200]
    rows = [update(i, 1, h) for i, h in enumerate(hours)] + [update(1, 1, 23), update(9, 2, 0)]
    found = changes.change_bursts(spark.createDataFrame(rows, UPDATES_SCHEMA)).collect()
    spans = sorted((r[0], (r[1] - START).total_seconds() / 3600, (r[2] - START).total_seconds() / 3600, r[3]) for r in found)
    assert spans == [(1, 0, 46.9, 3), (1, 70.9, 71, 2), (1, 200, 200, 1), (2, 0, 0, 1)]


def test_version_at_change(spark):
    def version(incident_id, hours, **more):
        row = {"incident_id": incident_id, "updated_on": START + dt.timedelta(hours=hours), **more}
        return tuple(row.get(c) for c in INCIDENTS_SCHEMA.names)

    exported = [version(1, 10, arrest=False), version(1, 10, arrest=False), version(1, 20, arrest=True), version(1, 30)]
    hot = [update(100 + i, 1, 25) for i in range(500)]
    rows = [update(1, 1, 9.9), update(2, 1, 10), update(2, 1, 10), update(3, 1, 29, arrest=False), update(4, 1, 31), update(5, 7, 31)]
    found = changes.with_version_at_change(
        spark.createDataFrame(rows + hot, UPDATES_SCHEMA), spark.createDataFrame(exported, INCIDENTS_SCHEMA)
    ).collect()
    seen = {r["update_id"]: (r["version_updated_on"] and (r["version_updated_on"] - START).seconds // 3600, r["arrest"], r["old_arrest"]) for r in found}
    assert len(found) == 505 and {seen.pop(100 + i) for i in range(500)} == {(20, None, True)}
    assert seen == {1: (None, None, None), 2: (10, None, False), 3: (20, False, True), 4: (6, None, None), 5: (None, None, None)}


def test_no_range_join_in_the_plans(spark, scratch_dir):
    for name, schema in (("incidents", INCIDENTS_SCHEMA), ("incident_updates", UPDATES_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (plans.near_repeat_burglaries, plans.changes_with_exported_version, plans.probable_double_reports):
        plan = job(spark, scratch_dir)
        text = plan._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in text and "NestedLoop" not in text and plan.count() == 0
    assert plans.offences_together(spark, scratch_dir).count() == plans.change_bursts(spark, scratch_dir).count() == 0
