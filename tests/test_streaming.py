"""The change log: whatever order days land in, and however often the stream stops, nothing is lost."""

import datetime as dt

from blotter.operators.changes import CHANGE_FIELDS
from blotter.sources.tables import UPDATES_SCHEMA
from blotter.streaming import changes as streams

DAY = dt.datetime(2024, 1, 1)


def change(update_id, incident_id, day, received=None, op="upsert", arrest=True, district=None):
    happened = DAY + dt.timedelta(days=day, hours=1)
    received = happened + dt.timedelta(hours=1) if received is None else DAY + dt.timedelta(days=received)
    return update_id, incident_id, op, happened, received, day, arrest, None, None, district


def drained(spark, folder, batches):
    """Land and read one batch after another, each in a run of its own from the same checkpoint."""
    for rows in batches:
        spark.createDataFrame(rows, UPDATES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        source = spark.readStream.schema(UPDATES_SCHEMA).parquet(f"{folder}/landing")
        query = streams.start_change_log(source, f"{folder}/log", f"{folder}/checkpoint")
        query.awaitTermination()
    return streams.logged_changes(spark, f"{folder}/log")


def test_days_in_any_order_all_count(spark, scratch_dir):
    snapshot = spark.createDataFrame(
        [(1, DAY, False, "A", "T", 7), (2, DAY, False, "A", "T", 8), (3, DAY, False, "A", "T", None)],
        "incident_id long, updated_on timestamp_ntz, arrest boolean, location_description string, "
        "primary_type string, district int",
    )
    twentieth, tenth = change(1, 1, 20), change(3, 3, 10)
    batches = [
        [twentieth],
        [change(2, 2, 21, op=" Delete", arrest=None), twentieth, change(6, 99, 21)],
        [tenth, change(4, 3, 10, received=15, district=9), change(5, 1, 10, op="merge")],
    ]
    log = drained(spark, scratch_dir, batches)

    late = streams.late_updates(log).collect()
    assert [(r["update_id"], r["delay_hours"]) for r in late] == [(4, 119.0)]
    counts = {(r["window_start"].day, r["op"]): r["changes"] for r in streams.change_counts(log).collect()}
    assert counts == {(21, "upsert"): 1, (22, "delete"): 1, (22, "upsert"): 1, (11, "upsert"): 1, (11, "merge"): 1}
    arrests = streams.arrests_by_district_day(log, snapshot).collect()
    assert {(r["district"], r["day"].day, r["arrests"]) for r in arrests} == {(7, 21, 1), (None, 11, 1)}

    merged, quarantine = streams.merged_snapshot(log, snapshot)
    rows = {r["incident_id"]: (r["arrest"], r["district"], r["changes"]) for r in merged.collect()}
    assert rows == {1: (True, 7, 1), 3: (True, 9, 2)}
    assert {(r["update_id"], r["reason"]) for r in quarantine.collect()} == {(5, "unknown_op"), (6, "unknown_incident")}


def test_an_empty_feed_gives_empty_results(spark, scratch_dir):
    log = drained(spark, scratch_dir, [[]])
    snapshot = spark.createDataFrame([], f"incident_id long, updated_on timestamp_ntz, {CHANGE_FIELDS[0]} boolean, location_description string, primary_type string, district int")
    assert streams.change_counts(log).count() == streams.late_updates(log).count() == 0
    assert streams.merged_snapshot(log, snapshot)[0].count() == 0
    assert streams.logged_changes(spark, f"{scratch_dir}/nothing").count() == 0
