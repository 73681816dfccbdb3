"""Change-feed merge: order independence, restarts, and the merge rules on tiny tables."""

import datetime as dt

import pytest

from blotter.operators import changes
from blotter.plans import snapshots
from blotter.sources.tables import INCIDENTS_SCHEMA, UPDATES_SCHEMA
from helpers import data_dir


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_with_restarts_equals_batch(spark, scratch_dir):
    base = data_dir("sf0.01")
    batch = snapshots.apply_incident_updates(spark, base, scratch_dir + "/batch")
    target = scratch_dir + "/incremental"

    class Stop(Exception):
        pass

    def crash():
        raise Stop

    snapshots.incremental_merge(spark, base, target, rows_per_commit=100, stop_after_commits=2)
    with pytest.raises(Stop):
        snapshots.incremental_merge(spark, base, target, rows_per_commit=100, before_commit=crash)
    resumed = snapshots.incremental_merge(spark, base, target, rows_per_commit=100)
    rerun = snapshots.incremental_merge(spark, base, target, rows_per_commit=100)
    assert _sorted(resumed) == _sorted(batch) == _sorted(rerun)


def test_batching_does_not_matter(spark):
    base = data_dir("sf0.001")
    from blotter.sources.tables import Tables

    t = Tables(spark, base)
    snap = changes.current_snapshot(t.incidents)
    ids = snap.select("incident_id")
    upd = changes.distinct_updates(t.updates)
    valid, _ = changes.split_valid_changes(upd, ids)
    whole = changes.apply_state(snap, changes.change_state(valid))
    # states of odd and even update ids, combined, equal the state of all changes at once
    odd_ids = valid.where("update_id % 2 = 1")
    even_ids = valid.where("update_id % 2 = 0")
    parts = changes.change_state(odd_ids).unionByName(changes.change_state(even_ids))
    combined = changes.apply_state(snap, changes.combine_states(parts))
    assert _sorted(whole) == _sorted(combined)


def _ts(h):
    return dt.datetime(2024, 1, 1, h, 0, 0)


def test_merge_rules_on_tiny_tables(spark):
    inc_rows = []
    for iid, arrest, place in ((1, False, "STREET"), (2, False, "ALLEY"), (3, True, "PARK")):
        row = {f.name: None for f in INCIDENTS_SCHEMA.fields}
        row.update(incident_id=iid, updated_on=_ts(0), arrest=arrest, location_description=place,
                   primary_type="THEFT", district=1, block="B", iucr="0110", description="D", fbi_code="06")
        inc_rows.append(row)
    inc_rows.append(dict(inc_rows[0]))  # an exact re-export
    incidents = spark.createDataFrame(inc_rows, INCIDENTS_SCHEMA)
    upd = [
        # made-up change feed for the test
        (10, 1, " UPSERT", _ts(5), _ts(6), 0, True, None, None, None),
        (11, 1, "upsert", _ts(3), _ts(9), 0, False, "SIDEWALK", None, None),  # older change, arrives later
        (11, 1, "upsert", _ts(3), _ts(9), 0, False, "SIDEWALK", None, None),  # redelivery
        (12, 2, "upsert", _ts(4), _ts(5), 0, True, None, None, 7),
        (13, 2, "Delete", _ts(4), _ts(5), 0, None, None, None, None),  # same time, higher id wins
        (14, 3, "merge", _ts(8), _ts(9), 0, False, None, None, None),  # unknown op
        (15, 99, "upsert", _ts(8), _ts(9), 0, True, None, None, None),  # unknown incident
        (16, 3, None, _ts(8), _ts(9), 0, False, None, None, None),
    ]
    updates = spark.createDataFrame(upd, UPDATES_SCHEMA)
    snap = changes.current_snapshot(incidents)
    merged, quarantine = changes.merge_updates(snap, updates)
    got = {r.incident_id: r for r in merged.collect()}
    assert sorted(got) == [1, 3]
    one = got[1]
    assert (one.arrest, one.location_description, one.changes, one.last_change_ts) == (True, "SIDEWALK", 2, _ts(5))
    three = got[3]
    assert (three.arrest, three.changes, three.last_change_ts) == (True, 0, None)
    reasons = {r.update_id: r.reason for r in quarantine.collect()}
    assert reasons == {14: "unknown_op", 15: "unknown_incident", 16: "unknown_op"}


def _replayed(snapshot, log):
    """The stored incidents after following the log from ``snapshot``, checking each action on the way."""
    store = {r.incident_id: tuple(r[f] for f in changes.CHANGE_FIELDS) for r in snapshot.collect()}
    for r in sorted(log.collect(), key=lambda r: (r.batch_id, r.incident_id)):
        after = tuple(r[f] for f in changes.CHANGE_FIELDS)
        assert r.action == ("insert" if r.incident_id not in store else "delete" if after == (None,) * 4 else "update")
        assert store.get(r.incident_id) != after
        store[r.incident_id] = after
        if r.action == "delete":
            del store[r.incident_id]
    return store


def test_change_log_replays_to_the_merged_store(spark, scratch_dir):
    base = data_dir("sf0.01")
    merged = snapshots.apply_incident_updates(spark, base, scratch_dir + "/batch")
    want = {r.incident_id: tuple(r[f] for f in changes.CHANGE_FIELDS) for r in merged.collect()}

    class Stop(Exception):
        pass

    def crash():
        raise Stop

    target = scratch_dir + "/incremental"
    run = lambda **how: snapshots.incremental_merge(spark, base, target, rows_per_commit=1000, with_change_log=True, **how)
    run(stop_after_commits=1)
    with pytest.raises(Stop):
        run(before_commit=crash)
    run()
    log = _sorted(snapshots.merge_change_log(spark, target))
    run()
    resumed = snapshots.merge_change_log(spark, target)
    assert _sorted(resumed) == log
    assert len({r[:2] for r in log}) == len(log)
    from blotter.sources.tables import Tables

    assert _replayed(changes.current_snapshot(Tables(spark, base).incidents), resumed) == want


def test_change_log_of_deleted_and_restored_incidents(spark):
    # made-up change feed for the test
    snapshot = spark.createDataFrame([(1, False, "STREET", "THEFT", 1)], "incident_id long, arrest boolean, location_description string, primary_type string, district int")
    feed = [
        (10, 1, "upsert", _ts(1), _ts(1), 0, False, None, None, None),  # changes nothing
        (11, 1, "delete", _ts(3), _ts(3), 1, None, None, None, None),
        (12, 1, "upsert", _ts(2), _ts(4), 2, True, None, None, None),  # older than the delete
        (13, 1, "upsert", _ts(5), _ts(5), 3, None, None, None, 7),
        (14, 1, "upsert", _ts(6), _ts(6), 4, None, None, "theft", None),
    ]
    valid = spark.createDataFrame(feed, UPDATES_SCHEMA)
    first = changes.change_log(snapshot, changes.change_state(valid.where("false")), valid)
    want = [(1, 1, "delete", None, None, None, None), (3, 1, "insert", True, "STREET", "THEFT", 7), (4, 1, "update", True, "STREET", "theft", 7)]
    assert _sorted(first) == want
    later = changes.change_log(snapshot, changes.change_state(valid.where("batch_id < 3")), valid.where("batch_id >= 3"))
    assert _sorted(later) == want[1:]
