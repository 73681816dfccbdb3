"""Structured Streaming jobs over the change feed.

The stream itself only logs changes: each micro-batch writes its distinct rows, normalised and
marked late or on time, to a folder named after the batch.  A batch that is replayed after a
failure overwrites its own folder, and the checkpoint tells which input was read, so stops and
restarts neither lose nor repeat a change.  There is no watermark and no streaming state: a day
that is sent again or months late counts like any other, whatever the order of arrival.

Results are built from the log when they are asked for.  Redelivered changes are removed there by
``update_id``, and the stored snapshot is joined once, not in every micro-batch.  Late changes lie
in partitions of their own, the late side output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.dates import hours_between
from blotter.functions.text import VALID_OPS, normalise_op
from blotter.operators import changes
from blotter.sources.tables import UPDATES_SCHEMA

LATE_HOURS = 48

LOG_SCHEMA = T.StructType(
    [
        *UPDATES_SCHEMA.fields,
        T.StructField("valid_op", T.BooleanType()),
        T.StructField("delay_hours", T.DoubleType()),
        T.StructField("is_late", T.BooleanType()),
    ]
)


def with_lateness(updates: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Add ``delay_hours`` and ``is_late`` (arrival more than ``late_hours`` after the change)."""
    delay = hours_between("change_ts", "received_at")
    return updates.withColumn("delay_hours", delay).withColumn("is_late", delay > F.lit(float(late_hours)))


def start_change_log(updates: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Log a stream of changes below ``path``, late ones in partitions of their own."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        logged = (
            with_lateness(batch.dropDuplicates(["update_id"]))
            .withColumn("op", normalise_op("op"))
            .withColumn("valid_op", F.coalesce(F.col("op").isin(*VALID_OPS), F.lit(False)))
        )
        logged.write.mode("overwrite").partitionBy("is_late").parquet(f"{path}/epoch={epoch_id}")

    writer = updates.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return writer.trigger(**trigger).start()


def logged_changes(spark: SparkSession, path: str) -> DataFrame:
    """Every change in the log once; an empty table when nothing has arrived yet."""
    try:
        log = spark.read.schema(LOG_SCHEMA).option("basePath", path).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        log = spark.createDataFrame([], LOG_SCHEMA)
    # Copies of a change are equal and so lie on the same side of the late limit.
    return log.select(*LOG_SCHEMA.names).dropDuplicates(["update_id", "is_late"])


def late_updates(log: DataFrame) -> DataFrame:
    """The late side output: changes that arrived too long after they happened."""
    return log.where("is_late").select("update_id", "incident_id", "change_ts", "received_at", "delay_hours")


def change_counts(log: DataFrame) -> DataFrame:
    """On-time changes per hour of the change and operation."""
    # From the fields, as truncation would go through the session's time zone.
    fields = [part("change_ts") for part in (F.year, F.month, F.dayofmonth, F.hour)]
    hour = F.make_timestamp_ntz(*fields, F.lit(0), F.lit(0))
    return (
        log.where("NOT is_late")
        .groupBy(hour.alias("window_start"), "op")
        .agg(F.count("*").alias("changes"))
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "op", "changes")
    )


def arrests_by_district_day(log: DataFrame, snapshot: DataFrame) -> DataFrame:
    """On-time arrests of known incidents per district and day of the change.

    A change without a district counts for the district that the snapshot has for its incident.
    """
    arrests = log.where((F.col("op") == "upsert") & F.col("arrest") & ~F.col("is_late"))
    known = snapshot.select("incident_id", F.col("district").alias("recorded"))
    return (
        arrests.join(known, "incident_id")
        .groupBy(F.coalesce("district", "recorded").alias("district"), F.to_date("change_ts").alias("day"))
        .agg(F.count("*").alias("arrests"))
    )


def merged_snapshot(log: DataFrame, snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The snapshot with all logged changes applied, late ones included, and the quarantine."""
    valid, quarantine = changes.split_valid_changes(log, snapshot)
    merged = changes.apply_state(snapshot, changes.change_state(valid))
    return merged.select(*changes.MERGED_COLUMNS), quarantine
