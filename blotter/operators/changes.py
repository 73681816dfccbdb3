"""Current-state snapshots and change-feed merging.

The change feed is merged through a per-incident *change state*: for every field the latest
upsert that gave it a value, keyed by ``(change_ts, update_id)``, plus the latest change of any
kind and a change count.  Combining two states takes the larger key per field and adds the
counts, which is associative, commutative and exact.  That one definition serves three jobs:

* the batch merge aggregates all changes at once,
* the incremental merge stores one partial state per committed batch and combines them,
* the streaming merge does the same per micro-batch,

and all three give the same table whatever the arrival order or batching, because the
latest-by-key rule does not depend on when a change was seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import VALID_OPS, normalise_op

INCIDENT_COLUMNS_IN_SNAPSHOT = (
    "incident_id",
    "updated_on",
    "case_number",
    "date_text",
    "primary_type",
    "location_description",
    "arrest",
    "domestic",
    "beat",
    "district",
    "year",
)

# Fields a change can set; null in a change means "unchanged".
CHANGE_FIELDS = ("arrest", "location_description", "primary_type", "district")

MERGED_COLUMNS = (
    "incident_id",
    "updated_on",
    "arrest",
    "location_description",
    "primary_type",
    "district",
    "changes",
    "last_change_ts",
)


def current_snapshot(incidents: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per incident: its row with the greatest ``updated_on``, all columns unchanged.

    ``columns`` names those wanted besides ``incident_id`` and ``updated_on``; only they are read
    and shuffled.

    Rows equal in ``(incident_id, updated_on)`` are identical, so the maximum of a struct led by
    ``updated_on`` picks the whole latest row.  The aggregation is partial, so re-exports and
    older versions are collapsed before the shuffle.
    """
    others = [c for c in columns or incidents.columns if c not in ("incident_id", "updated_on")]
    latest = F.max(F.struct(F.col("updated_on"), *[F.col(c) for c in others])).alias("_latest")
    return (
        incidents.groupBy("incident_id")
        .agg(latest)
        .select("incident_id", *[F.col(f"_latest.{c}").alias(c) for c in ["updated_on", *others]])
    )


def distinct_updates(updates: DataFrame) -> DataFrame:
    """The change feed with redelivered rows removed, ``op`` normalised and ``valid_op`` flagged.

    Rows sharing an ``update_id`` are identical redeliveries, so one per id is kept.
    """
    return (
        updates.dropDuplicates(["update_id"])
        .withColumn("op", normalise_op("op"))
        .withColumn("valid_op", F.coalesce(F.col("op").isin(*VALID_OPS), F.lit(False)))
        .select(
            "update_id",
            "incident_id",
            "op",
            "valid_op",
            "change_ts",
            "received_at",
            "batch_id",
            *CHANGE_FIELDS,
        )
    )


def judged_changes(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Normalised changes with the ``reason`` for which one can't be applied, null for valid ones.

    A change is valid when its op is upsert or delete and its incident is in the snapshot.
    """
    known = snapshot.select("incident_id").withColumn("_known", F.lit(True))
    reason = F.when(~F.col("valid_op"), "unknown_op").when(F.col("_known").isNull(), "unknown_incident")
    return changes.join(known, "incident_id", "left").withColumn("reason", reason).drop("_known")


def split_valid_changes(changes: DataFrame, snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid changes, and the others with a ``reason``; both come from one :func:`judged_changes`."""
    judged = judged_changes(changes, snapshot)
    return judged.where("reason IS NULL").drop("reason"), judged.where("reason IS NOT NULL")


def _latest(cond, value_col: str):
    return F.max(F.when(cond, F.struct(F.col("change_ts"), F.col("update_id"), F.col(value_col).alias("v"))))


def change_state(valid_changes: DataFrame, keys: Sequence[str] = ("incident_id",)) -> DataFrame:
    """Aggregate valid changes into one change state per incident (see module docstring)."""
    upsert = F.col("op") == F.lit("upsert")
    return valid_changes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.max(
            F.struct(F.col("change_ts"), F.col("update_id"), (F.col("op") == F.lit("delete")).alias("v"))
        ).alias("last_change"),
        *[_latest(upsert & F.col(f).isNotNull(), f).alias(f"last_{f}") for f in CHANGE_FIELDS],
    )


def combine_states(states: DataFrame) -> DataFrame:
    """Combine several partial change states of the same incidents into one."""
    return states.groupBy("incident_id").agg(
        F.sum("n_changes").cast("bigint").alias("n_changes"),
        F.max("last_change").alias("last_change"),
        *[F.max(f"last_{f}").alias(f"last_{f}") for f in CHANGE_FIELDS],
    )


def apply_state(snapshot: DataFrame, state: DataFrame, carried: Sequence[str] = ("updated_on",)) -> DataFrame:
    """Merged snapshot: drop incidents whose last change is a delete, overlay upserted fields.

    Incidents in the state but not in the snapshot are ignored.  Both sides are keyed by
    ``incident_id``; the snapshot keeps its size, so this is a plain equi-join that Spark can
    run as a shuffle join partitioned on the key.  Columns named in ``carried`` stay as they are.
    """
    s = snapshot.select("incident_id", *carried, *CHANGE_FIELDS)
    joined = s.join(state, "incident_id", "left")
    return joined.where(~F.coalesce(F.col("last_change.v"), F.lit(False))).select(
        "incident_id",
        *carried,
        *[F.coalesce(F.col(f"last_{f}.v"), F.col(f)).alias(f) for f in CHANGE_FIELDS],
        F.coalesce(F.col("n_changes"), F.lit(0)).cast("bigint").alias("changes"),
        F.col("last_change.change_ts").alias("last_change_ts"),
    )


def change_log(snapshot: DataFrame, merged: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """What each batch of ``valid_changes``, merged in ascending ``batch_id``, does to the stored incidents.

    ``merged`` is the change state of the batches merged before.  One row per batch and incident whose
    stored fields it changes: ``action`` is insert, update or delete, with the fields as they are after
    the batch, null for a delete.  Changes are added up per batch first, so an incident has no more
    rows to sort than there are batches.
    """
    states = merged.withColumn("batch_id", F.lit(None).cast("bigint")).unionByName(
        change_state(valid_changes, ("batch_id", "incident_id"))
    )
    by_batch = Window.partitionBy("incident_id").orderBy(F.asc_nulls_first("batch_id"))
    latest = [F.max(c).over(by_batch).alias(c) for c in ("last_change", *[f"last_{f}" for f in CHANGE_FIELDS])]
    steps = states.select("batch_id", "incident_id", *latest).join(snapshot.select("incident_id", *CHANGE_FIELDS), "incident_id")
    stored = ~F.col("last_change.v")
    after = [F.when(stored, F.coalesce(F.col(f"last_{f}.v"), F.col(f))).alias(f) for f in CHANGE_FIELDS]
    exported = F.struct(F.lit(True).alias("stored"), *CHANGE_FIELDS)
    steps = steps.withColumn("after", F.struct(stored.alias("stored"), *after))
    steps = steps.withColumn("before", F.coalesce(F.lag("after").over(by_batch), exported))
    action = F.when(~F.col("after.stored"), "delete").when(~F.col("before.stored"), "insert").otherwise("update")
    return steps.where(F.col("batch_id").isNotNull() & ~F.col("before").eqNullSafe(F.col("after"))).select(
        "batch_id", "incident_id", action.alias("action"), *[F.col(f"after.{f}").alias(f) for f in CHANGE_FIELDS]
    )


def merge_updates(snapshot: DataFrame, updates: DataFrame):
    """Batch merge of a raw change feed into a snapshot; returns ``(merged, quarantine)``."""
    valid, quarantine = split_valid_changes(distinct_updates(updates), snapshot.select("incident_id"))
    return apply_state(snapshot, change_state(valid)), quarantine


def arrest_status_changes(snapshot: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Snapshot incidents without an arrest that a later upsert marks arrested, and the delay."""
    from blotter.functions.dates import hours_between, parse_event_time

    first = (
        valid_changes.where((F.col("op") == F.lit("upsert")) & F.col("arrest"))
        .groupBy("incident_id")
        .agg(F.min("change_ts").alias("first_arrest_ts"))
    )
    base = snapshot.where(F.col("arrest") == F.lit(False)).select(
        "incident_id", parse_event_time("date_text").alias("event_time")
    )
    return base.join(first, "incident_id", "inner").select(
        "incident_id",
        "event_time",
        "first_arrest_ts",
        hours_between("event_time", "first_arrest_ts").alias("hours_to_arrest"),
    )


def batch_audit(updates: DataFrame, incidents: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per arrival batch: rows, distinct updates, redeliveries, late, unknown-incident, bad-op counts."""
    from blotter.functions.dates import hours_between

    raw = updates.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    known = incidents.select("incident_id").distinct().withColumn("_known", F.lit(True))
    d = distinct_updates(updates).join(known, "incident_id", "left")
    per = d.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_if(hours_between("change_ts", "received_at") > F.lit(late_hours)).alias("late"),
        F.count_if(F.col("_known").isNull()).alias("unknown_incident"),
        F.count_if(~F.col("valid_op")).alias("bad_op"),
    )
    return raw.join(per, "batch_id", "inner").select(
        "batch_id",
        "rows",
        "updates",
        (F.col("rows") - F.col("updates")).alias("redelivered"),
        "late",
        "unknown_incident",
        "bad_op",
    )


def with_version_at_change(updates: DataFrame, incidents: DataFrame, columns: Sequence[str] = CHANGE_FIELDS) -> DataFrame:
    """Each distinct change with the incident as last exported before it, or at the same moment.

    ``version_updated_on`` and an ``old_`` column for each of ``columns`` are null when there was no
    version yet.  The versions of an incident, copies taken once, come together in one row, so the
    join is on the incident alone; Spark splits the changes of an incident that has very many.
    """
    version = F.struct("updated_on", *columns)
    versions = incidents.groupBy("incident_id").agg(F.collect_set(version).alias("_versions"))
    valid = F.array_max(F.filter("_versions", lambda v: v["updated_on"] <= F.col("change_ts")))
    joined = updates.dropDuplicates(["update_id"]).join(versions, "incident_id", "left").withColumn("_valid", valid)
    return joined.select(
        *updates.columns,
        F.col("_valid.updated_on").alias("version_updated_on"),
        *[F.col(f"_valid.{c}").alias(f"old_{c}") for c in columns],
    )


def change_bursts(updates: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Bursts of changes to one incident, each less than ``gap_hours`` after the one before.

    Returns ``burst_start``, ``burst_end`` and ``changes`` for each; redeliveries count once.
    """
    # Session windows still join what comes exactly the gap later.
    gap = f"{gap_hours * 3_600_000_000 - 1} microseconds"
    return (
        updates.dropDuplicates(["update_id"])
        .groupBy("incident_id", F.session_window("change_ts", gap))
        .agg(F.min("change_ts").alias("burst_start"), F.max("change_ts").alias("burst_end"), F.count("*").alias("changes"))
        .select("incident_id", "burst_start", "burst_end", "changes")
    )
