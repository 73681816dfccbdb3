"""The nightly refresh of the incident store from all three sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import changes
from blotter.operators.prepare import with_event_time
from blotter.plans.common import output_dir, tables, write_table
from blotter.plans.ingest import ingest_lines

CARRIED = ("source", "date_text", "domestic", "year")
STORE_COLUMNS = (*CARRIED[1:], *changes.CHANGE_FIELDS)


def store_base(incidents: DataFrame, exported: DataFrame) -> DataFrame:
    """One row per incident: its latest table version, or else its last line in the export files.

    Both are ranked in one aggregation, so a task sorts its incidents once, whichever source they come from.
    """
    no_line = [F.lit(None).cast(t).alias(c) for c, t in (("file_name", "string"), ("line_no", "bigint"))]
    no_version = F.lit(None).cast("timestamp_ntz").alias("updated_on")
    rows = incidents.select("incident_id", F.lit(True).alias("in_table"), "updated_on", *no_line, *STORE_COLUMNS).unionAll(
        exported.select("incident_id", F.lit(False).alias("in_table"), no_version, "file_name", "line_no", *STORE_COLUMNS)
    )
    rank = ("in_table", "updated_on", "file_name", "line_no")
    last = F.max(F.struct(*rank, *STORE_COLUMNS)).alias("last")
    source = F.when(F.col("last.in_table"), "table").otherwise("export").alias("source")
    return rows.groupBy("incident_id").agg(last).select("incident_id", source, *[f"last.{c}" for c in STORE_COLUMNS])


def refresh_store(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write ``{out_dir}/store``, with malformed lines and changes that don't apply beside it.

    Incidents come from the table and the export files, and the change feed is applied to both.
    Nothing depends on the order in which rows, files or changes arrive, so a rerun on the same
    input gives the same store.
    """
    t = tables(spark, base_dir)
    exported, _ = ingest_lines(t.feed_lines, f"{out_dir}/exports")
    base = write_table(store_base(t.incidents, exported), f"{out_dir}/base")
    judged = write_table(changes.judged_changes(changes.distinct_updates(t.updates), base), f"{out_dir}/changes")
    merged = changes.apply_state(base, changes.change_state(judged.where("reason IS NULL")), CARRIED)
    return write_table(with_event_time(merged), f"{out_dir}/store")


def incident_store_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The incident store after one nightly run."""
    return refresh_store(spark, base_dir, output_dir(spark, "incident_store")).select(
        "incident_id", "source", "date_text", "event_time", "primary_type", "location_description", "arrest",
        "domestic", "district", "year", "changes",
    )
