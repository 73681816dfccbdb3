"""Current-state snapshots, change-feed merges and reports on the current state."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators import changes, timeseries
from blotter.operators.prepare import with_event_time
from blotter.plans.commits import ROWS_PER_COMMIT, CommitLog
from blotter.plans.common import EVENT_TIME_SQL, output_dir, tables, write_table
from blotter.sources.tables import UPDATES_SCHEMA

SNAPSHOT_COLUMNS = list(changes.INCIDENT_COLUMNS_IN_SNAPSHOT)


def build_snapshot(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Write the latest version of every incident (all columns) to ``path`` and return it."""
    return write_table(changes.current_snapshot(tables(spark, base_dir).incidents), path)


def current_incident_snapshot(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Latest exported version of each incident, stored as a table."""
    out_path = out_path or output_dir(spark, "incident_snapshot")
    return build_snapshot(spark, base_dir, out_path).select(*SNAPSHOT_COLUMNS)


SNAPSHOT_SQL = """
SELECT * FROM incidents QUALIFY ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
"""

CURRENT_INCIDENT_SNAPSHOT_SQL = f"SELECT {', '.join(SNAPSHOT_COLUMNS)} FROM ({SNAPSHOT_SQL})"


def top_blocks_per_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five blocks with most current incidents in each district."""
    snap = changes.current_snapshot(tables(spark, base_dir).incidents, ["district", "block"])
    return timeseries.top_blocks_per_district(snap, 5).select(
        "district", "block", "incidents", F.col("rank").cast("int").alias("rank")
    )


TOP_BLOCKS_PER_DISTRICT_SQL = f"""
SELECT district, block, incidents, CAST(rank AS INTEGER) AS rank FROM (
  SELECT district, block, COUNT(*) AS incidents,
         ROW_NUMBER() OVER (PARTITION BY district ORDER BY COUNT(*) DESC, block ASC) AS rank
  FROM ({SNAPSHOT_SQL}) WHERE district IS NOT NULL AND block IS NOT NULL
  GROUP BY district, block) WHERE rank <= 5
"""


def grid_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current incidents and arrests per 0.01-degree grid cell."""
    snap = changes.current_snapshot(tables(spark, base_dir).incidents, ["latitude", "longitude", "arrest"])
    return timeseries.grid_hotspots(snap)


GRID_HOTSPOTS_SQL = f"""
SELECT floor(latitude * 100) / 100 AS cell_lat, floor(longitude * 100) / 100 AS cell_lon,
       COUNT(*) AS incidents, COUNT(*) FILTER (WHERE arrest) AS arrests
FROM ({SNAPSHOT_SQL})
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
GROUP BY 1, 2
"""


def rolling_28_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per district and day: that day's current incidents and those of the 28 days ending on it."""
    snap = with_event_time(changes.current_snapshot(tables(spark, base_dir).incidents, ["district", "date_text"]))
    return timeseries.rolling_day_counts(snap, "district", "event_time", 28)


ROLLING_28_DAY_COUNTS_SQL = f"""
WITH d AS (SELECT district, CAST({EVENT_TIME_SQL} AS DATE) AS day, COUNT(*) AS day_count
           FROM ({SNAPSHOT_SQL}) WHERE district IS NOT NULL AND {EVENT_TIME_SQL} IS NOT NULL
           GROUP BY 1, 2)
SELECT district, day, day_count,
       SUM(day_count) OVER (PARTITION BY district ORDER BY day
                            RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS rolling_28
FROM d
"""


def distinct_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change feed without redeliveries, with the operation normalised."""
    return changes.distinct_updates(tables(spark, base_dir).updates)


DISTINCT_UPDATES_CTE = """
SELECT update_id, incident_id, lower(trim(op)) AS op,
       COALESCE(lower(trim(op)) IN ('upsert', 'delete'), false) AS valid_op,
       change_ts, received_at, batch_id, arrest, location_description, primary_type, district
FROM (SELECT * FROM incident_updates QUALIFY ROW_NUMBER() OVER (PARTITION BY update_id) = 1)
"""

DISTINCT_UPDATES_SQL = DISTINCT_UPDATES_CTE

VALID_CHANGES_SQL = f"""
SELECT u.* FROM ({DISTINCT_UPDATES_CTE}) u
WHERE u.valid_op AND u.incident_id IN (SELECT incident_id FROM incidents)
"""


def merge_into_snapshot(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Batch merge of the whole change feed; writes the merged snapshot and the quarantine."""
    t = tables(spark, base_dir)
    snap = write_table(changes.current_snapshot(t.incidents, changes.CHANGE_FIELDS), f"{out_dir}/snapshot")
    judged = changes.judged_changes(changes.distinct_updates(t.updates), snap)
    judged = write_table(judged, f"{out_dir}/changes")
    merged = changes.apply_state(snap, changes.change_state(judged.where("reason IS NULL")))
    return write_table(merged, f"{out_dir}/merged"), judged.where("reason IS NOT NULL")


def apply_incident_updates(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current snapshot with the change feed applied: upserted fields overlaid, deletes removed."""
    out_dir = out_dir or output_dir(spark, "apply_incident_updates")
    merged, _ = merge_into_snapshot(spark, base_dir, out_dir)
    return merged.select(*changes.MERGED_COLUMNS)


def _last_value_sql(field: str) -> str:
    return (
        f"arg_max({field}, (change_ts, update_id)) FILTER (WHERE op = 'upsert' AND {field} IS NOT NULL)"
    )


APPLY_INCIDENT_UPDATES_SQL = f"""
WITH s AS ({SNAPSHOT_SQL}),
v AS (SELECT * FROM ({VALID_CHANGES_SQL})),
a AS (SELECT incident_id, COUNT(*) AS n, MAX(change_ts) AS last_ts,
             arg_max(op, (change_ts, update_id)) AS last_op,
             {_last_value_sql('arrest')} AS arrest,
             {_last_value_sql('location_description')} AS location_description,
             {_last_value_sql('primary_type')} AS primary_type,
             {_last_value_sql('district')} AS district
      FROM v GROUP BY incident_id)
SELECT s.incident_id, s.updated_on,
       COALESCE(a.arrest, s.arrest) AS arrest,
       COALESCE(a.location_description, s.location_description) AS location_description,
       COALESCE(a.primary_type, s.primary_type) AS primary_type,
       COALESCE(a.district, s.district) AS district,
       COALESCE(a.n, 0) AS changes, a.last_ts AS last_change_ts
FROM s LEFT JOIN a ON s.incident_id = a.incident_id
WHERE a.last_op IS DISTINCT FROM 'delete'
"""


def arrest_status_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents first recorded without an arrest that the change feed later marks arrested."""
    t = tables(spark, base_dir)
    snap = changes.current_snapshot(t.incidents, ["arrest", "date_text"])
    return changes.arrest_status_changes(snap, changes.distinct_updates(t.updates))


ARREST_STATUS_CHANGES_SQL = f"""
WITH s AS ({SNAPSHOT_SQL}),
f AS (SELECT incident_id, MIN(change_ts) AS first_arrest_ts FROM ({VALID_CHANGES_SQL})
      WHERE op = 'upsert' AND arrest GROUP BY incident_id)
SELECT s.incident_id, {EVENT_TIME_SQL} AS event_time, f.first_arrest_ts,
       date_diff('microsecond', {EVENT_TIME_SQL}, f.first_arrest_ts) / 3.6e9 AS hours_to_arrest
FROM s JOIN f ON s.incident_id = f.incident_id
WHERE s.arrest = false
"""


def update_batch_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival batch of the change feed: volume, redeliveries, late rows, unknown ids, bad ops."""
    t = tables(spark, base_dir)
    return changes.batch_audit(t.updates, t.incidents)


UPDATE_BATCH_AUDIT_SQL = f"""
WITH r AS (SELECT batch_id, COUNT(*) AS rows FROM incident_updates GROUP BY batch_id),
d AS ({DISTINCT_UPDATES_CTE})
SELECT r.batch_id, r.rows, COUNT(*) AS updates, r.rows - COUNT(*) AS redelivered,
       COUNT(*) FILTER (WHERE date_diff('microsecond', d.change_ts, d.received_at) > 48 * 3.6e9) AS late,
       COUNT(*) FILTER (WHERE d.incident_id NOT IN (SELECT incident_id FROM incidents)) AS unknown_incident,
       COUNT(*) FILTER (WHERE NOT d.valid_op) AS bad_op
FROM r JOIN d ON r.batch_id = d.batch_id
GROUP BY r.batch_id, r.rows
"""


STATE_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("n_changes", T.LongType()),
        T.StructField(
            "last_change",
            T.StructType(
                [
                    T.StructField("change_ts", T.TimestampNTZType()),
                    T.StructField("update_id", T.LongType()),
                    T.StructField("v", T.BooleanType()),
                ]
            ),
        ),
        *[
            T.StructField(
                f"last_{f}",
                T.StructType(
                    [
                        T.StructField("change_ts", T.TimestampNTZType()),
                        T.StructField("update_id", T.LongType()),
                        T.StructField("v", typ),
                    ]
                ),
            )
            for f, typ in zip(
                changes.CHANGE_FIELDS, (T.BooleanType(), T.StringType(), T.StringType(), T.IntegerType())
            )
        ],
    ]
)


QUARANTINE_SCHEMA = T.StructType([*UPDATES_SCHEMA.fields, T.StructField("valid_op", T.BooleanType()), T.StructField("reason", T.StringType())])


CHANGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("incident_id", T.LongType()),
        T.StructField("action", T.StringType()),
        *[UPDATES_SCHEMA[f] for f in changes.CHANGE_FIELDS],
    ]
)


def incremental_merge(
    spark: SparkSession,
    base_dir: str,
    out_dir: str,
    rows_per_commit: int = ROWS_PER_COMMIT,
    stop_after_commits: int | None = None,
    before_commit: Callable[[], None] | None = None,
    with_change_log: bool = False,
) -> DataFrame:
    """Apply new arrival batches of the change feed to a stored snapshot, resumably.

    The snapshot is stored by the first run.  The changes of all new batches are checked in one
    pass, or in several when they are more than ``rows_per_commit``: valid ones are aggregated into
    a partial change state, the others go to the quarantine, and both are committed with the list of
    batches.  Because combining states keeps the latest change per field by
    ``(change_ts, update_id)``, a late change loses to any later one, as in the batch merge.

    ``with_change_log`` also writes what each batch changed, in the same commit; read it with
    :func:`merge_change_log`.  Set it from the first run on, or the log lacks the batches before.

    ``stop_after_commits`` ends the run early and ``before_commit`` is called just before each
    commit; both exist to exercise restarts.
    """
    log = CommitLog(spark, out_dir)
    t = tables(spark, base_dir)
    current = changes.current_snapshot(t.incidents, changes.CHANGE_FIELDS)
    if not log.output_paths("snapshot"):
        path = f"{out_dir}/snapshot/{uuid.uuid4().hex}"
        write_table(current, path)
        log.record({"snapshot": path})
    snapshot = log.read_outputs("snapshot", current.schema)

    def merged_state() -> DataFrame:
        return changes.combine_states(log.read_outputs("state", STATE_SCHEMA))

    def write(part: DataFrame, folder: Callable[[str], str]) -> list[str]:
        judged = changes.judged_changes(changes.distinct_updates(part), snapshot)
        judged.write.parquet(folder("judged"))
        valid = spark.read.schema(QUARANTINE_SCHEMA).parquet(folder("judged")).where("reason IS NULL")
        changes.change_state(valid).write.parquet(folder("state"))
        if not with_change_log:
            return ["state", "judged"]
        changes.change_log(snapshot, merged_state(), valid).write.parquet(folder("changed"))
        return ["state", "judged", "changed"]

    for part in islice(log.pending(t.updates, "batch_id", rows_per_commit), stop_after_commits):
        log.commit(part, "batch_id", write, before_commit)

    return changes.apply_state(snapshot, merged_state()).select(*changes.MERGED_COLUMNS)


def merge_change_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Inserts, updates and deletes that each committed batch of :func:`incremental_merge` made."""
    return CommitLog(spark, out_dir).read_outputs("changed", CHANGE_LOG_SCHEMA)


def merge_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Changes that :func:`incremental_merge` did not apply, each with its ``reason``."""
    return CommitLog(spark, out_dir).read_outputs("judged", QUARANTINE_SCHEMA).where("reason IS NOT NULL")


def incremental_update_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """New arrival batches of the change feed applied to a stored snapshot."""
    out_dir = output_dir(spark, "incremental_update_merge")
    merged = incremental_merge(spark, base_dir, out_dir)
    return write_table(merged, f"{out_dir}/merged")


def store_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each arrival batch changed in the incident store, for copies kept elsewhere to follow."""
    out_dir = output_dir(spark, "store_change_log")
    incremental_merge(spark, base_dir, out_dir, with_change_log=True)
    return merge_change_log(spark, out_dir)


def _latest_so_far_sql(field: str) -> str:
    return f"{_last_value_sql(field)} OVER w AS {field}"


STORE_CHANGE_LOG_SQL = f"""
WITH s AS (SELECT incident_id, arrest, location_description, primary_type, district FROM ({SNAPSHOT_SQL})),
r AS (SELECT DISTINCT batch_id, incident_id, arg_max(op, (change_ts, update_id)) OVER w = 'delete' AS gone,
             {', '.join(_latest_so_far_sql(f) for f in changes.CHANGE_FIELDS)}
      FROM ({VALID_CHANGES_SQL}) WINDOW w AS (PARTITION BY incident_id ORDER BY batch_id)),
states AS (SELECT NULL AS batch_id, incident_id, false AS gone, {', '.join(changes.CHANGE_FIELDS)} FROM s
           UNION ALL
           SELECT r.batch_id, r.incident_id, r.gone,
                  {', '.join(f'CASE WHEN NOT r.gone THEN COALESCE(r.{f}, s.{f}) END' for f in changes.CHANGE_FIELDS)}
           FROM r JOIN s ON r.incident_id = s.incident_id),
steps AS (SELECT *, lag(gone) OVER o AS was_gone,
                 {' OR '.join(f'{f} IS DISTINCT FROM lag({f}) OVER o' for f in changes.CHANGE_FIELDS)} AS differs
          FROM states WINDOW o AS (PARTITION BY incident_id ORDER BY batch_id NULLS FIRST))
SELECT batch_id, incident_id, CASE WHEN gone THEN 'delete' WHEN was_gone THEN 'insert' ELSE 'update' END AS action,
       {', '.join(changes.CHANGE_FIELDS)}
FROM steps WHERE batch_id IS NOT NULL AND (gone <> was_gone OR differs)
"""
