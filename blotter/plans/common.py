"""Shared helpers for jobs: reading the table folder, writing result tables, SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.prepare import prepare_incidents
from blotter.sources.tables import Tables
from blotter.workspace import fresh_dir


def tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_incidents(Tables(spark, base_dir).incidents)


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the written table read back (lineage cut at the files)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return fresh_dir(spark, job)


# DuckDB expression for the event time of a ``MM/dd/yyyy hh:mm:ss AM`` text, used by the
# reference SQL of the queries; the same rule as blotter.functions.dates.parse_event_time.
EVENT_TIME_SQL = (
    "(CASE WHEN regexp_full_match(date_text, "
    "'[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]') "
    "THEN try_strptime(upper(date_text), '%m/%d/%Y %I:%M:%S %p') END)"
)

# DuckDB form of the keyed hash H(salt, incident_id).
def keyed_hash_sql(salt: str) -> str:
    return f"('0x' || substr(md5('{salt}:' || CAST(incident_id AS VARCHAR)), 1, 8))::BIGINT"


# DuckDB view of the prepared incidents.
PREPARED_SQL = f"""
SELECT *, {EVENT_TIME_SQL} AS event_time,
       CAST(hour({EVENT_TIME_SQL}) AS INTEGER) AS hour,
       CAST(arrest AS INTEGER) AS label,
       CASE WHEN domestic IS NULL THEN NULL WHEN domestic THEN 'true' ELSE 'false' END AS domestic_str
FROM incidents
"""
