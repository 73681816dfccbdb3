"""Publishing current incidents as export files for readers outside Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from blotter.operators import changes
from blotter.plans.commits import CommitLog
from blotter.plans.common import output_dir, tables, write_table
from blotter.plans.snapshots import SNAPSHOT_SQL
from blotter.sources.csv_files import as_exported, read_export_csv, write_export_csv
from blotter.sources.feed import DECIMAL_FIELDS, FIELD_COLUMNS, FLAG_FIELDS, INT_FIELDS


def _fingerprint(rows: DataFrame) -> Row:
    """Number of rows and the sum of their hashes: equal for equal rows in any order."""
    return rows.agg(F.count("*"), F.sum(F.xxhash64(*FIELD_COLUMNS).cast("decimal(20,0)"))).first()


def publish_incidents(spark: SparkSession, incidents: DataFrame, out_dir: str) -> str:
    """Write ``incidents`` as export CSV files in a new folder below ``out_dir`` and return the folder."""
    return publish_and_read(spark, incidents, out_dir)[0]


def publish_and_read(spark: SparkSession, incidents: DataFrame, out_dir: str) -> tuple[str, DataFrame]:
    """Folder of the new export CSV files, and what they hold; lines are parsed once, and their records stored.

    The files replace those of the run before only once they have been read back and found to hold
    the same rows; until then, and after a failed run, :func:`published_path` names the earlier ones.
    Earlier folders stay for readers that still have them open.
    """
    log = CommitLog(spark, out_dir)
    version = len(log.output_paths("files")) + 1
    name = f"version={version:08d}-{uuid.uuid4().hex}"
    path = f"{log.root}/files/{name}"
    write_export_csv(incidents, path)
    found = write_table(read_export_csv(spark, path), f"{log.root}/read_back/{name}")
    if _fingerprint(found.where("corrupt_record IS NULL")) != _fingerprint(as_exported(incidents)):
        raise ValueError(f"the files in {path} don't hold the incidents they were written from")
    log.record({"files": path})
    return path, found


def published_path(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the export files published last."""
    return max(CommitLog(spark, out_dir).output_paths("files"), default=None)


def incident_csv_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current incidents, as the export files published from them hold them."""
    out_dir = output_dir(spark, "incident_csv_publish")
    current = changes.current_snapshot(tables(spark, base_dir).incidents, FIELD_COLUMNS)
    _, found = publish_and_read(spark, write_table(current, f"{out_dir}/snapshot"), out_dir)
    return found.select(*FIELD_COLUMNS)


def _published_sql(column: str) -> str:
    if column in DECIMAL_FIELDS:
        return f"CASE WHEN isfinite({column}) THEN {column} END AS {column}"
    if column in ("incident_id", *INT_FIELDS, *FLAG_FIELDS):
        return column
    return f"nullif(translate({column}, chr(10) || chr(13), '  '), '') AS {column}"


INCIDENT_CSV_PUBLISH_SQL = f"SELECT {', '.join(map(_published_sql, FIELD_COLUMNS))} FROM ({SNAPSHOT_SQL})"
