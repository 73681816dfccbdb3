"""Ingest of raw CSV export lines into the prepared incident table, once or resumably."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.commits import ROWS_PER_COMMIT, CommitLog
from blotter.plans.common import output_dir, tables, write_table
from blotter.sources import feed

INGEST_COLUMNS = [f.name for f in feed.PARSED_SCHEMA.fields]


def ingest_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse export lines into one table below ``out_dir``; return its good rows and its quarantine."""
    stored = write_table(feed.parsed_lines(lines), f"{out_dir}/lines", partition_by=["kind"])
    return feed.good_records(stored), feed.quarantined(stored)


def incident_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, prepared incident rows from every good export line; bad lines are quarantined."""
    good, _ = ingest_lines(tables(spark, base_dir).feed_lines, output_dir(spark, "incident_csv_ingest"))
    return good.select(*INGEST_COLUMNS)


def feed_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: lines read, header check, good records and rejected lines."""
    return feed.file_audit(feed.classify_lines(tables(spark, base_dir).feed_lines))


def resumable_ingest(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    rows_per_commit: int = ROWS_PER_COMMIT,
    stop_after_commits: int | None = None,
    before_commit: Callable[[], None] | None = None,
) -> DataFrame:
    """Ingest export files as units that commit whole, skipping files committed before.

    The lines of all new files are parsed and written in one pass, or in several when they are more
    than ``rows_per_commit``.  A stop at any moment leaves committed files complete and uncommitted
    ones invisible; the next run redoes only those.  ``stop_after_commits`` and ``before_commit``
    exist to exercise restarts.
    """

    def write(part: DataFrame, folder: Callable[[str], str]) -> list[str]:
        feed.parsed_lines(part).write.partitionBy("kind").parquet(folder("lines"))
        return ["lines"]

    log = CommitLog(spark, out_dir)
    for part in islice(log.pending(lines, "file_name", rows_per_commit), stop_after_commits):
        log.commit(part, "file_name", write, before_commit)
    return feed.good_records(log.read_outputs("lines", feed.STORED_SCHEMA))


def committed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return feed.quarantined(CommitLog(spark, out_dir).read_outputs("lines", feed.STORED_SCHEMA))


def feed_ingest_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restartable ingest of the export lines; the result equals one uninterrupted ingest."""
    out_dir = output_dir(spark, "feed_ingest")
    return resumable_ingest(spark, tables(spark, base_dir).feed_lines, out_dir).select(
        "file_name", "line_no", "incident_id", "case_number", "date_text", "primary_type",
        "location_description", "arrest", "domestic", "district", "year", "event_time", "hour",
        "label", "domestic_str",
    )
