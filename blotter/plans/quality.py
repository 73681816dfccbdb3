"""Ingest preparation and data-quality reports over the incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import quality
from blotter.operators.prepare import drop_incomplete, prepare_incidents as prepare, with_event_time
from blotter.plans.common import EVENT_TIME_SQL, PREPARED_SQL, output_dir, tables, write_table

PREPARED_COLUMNS = (
    "incident_id", "case_number", "date_text", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward", "community_area",
    "fbi_code", "x_coordinate", "y_coordinate", "year", "latitude", "longitude", "updated_on",
    "event_time", "hour", "label", "domestic_str",
)


def write_prepared(df: DataFrame, path: str) -> DataFrame:
    """Write prepared incidents partitioned by year (null year in its own partition).

    Rows are first gathered by year in parts of about equal size: small years share a task, and
    large ones are split, so the number of files follows the amount of data.
    """
    return write_table(df.select(*PREPARED_COLUMNS).hint("rebalance", "year"), path, partition_by=["year"])


def prepare_incidents(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Append event time, hour, label and domestic text to every incident row and store the table."""
    out_path = out_path or output_dir(spark, "prepared_incidents")
    return write_prepared(prepare(tables(spark, base_dir).incidents), out_path)


PREPARE_INCIDENTS_SQL = f"SELECT {', '.join(PREPARED_COLUMNS)} FROM ({PREPARED_SQL})"


def parse_incident_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event time and hour of day read from each incident's date text."""
    return with_event_time(tables(spark, base_dir).incidents).select(
        "incident_id", "updated_on", "date_text", "event_time", "hour"
    )


PARSE_INCIDENT_TIME_SQL = f"""
SELECT incident_id, updated_on, date_text, {EVENT_TIME_SQL} AS event_time,
       CAST(hour({EVENT_TIME_SQL}) AS INTEGER) AS hour
FROM incidents
"""


def drop_incomplete_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared incidents complete in the five model-input columns."""
    return drop_incomplete(prepare(tables(spark, base_dir).incidents)).select(
        "incident_id", "updated_on", "primary_type", "district", "hour", "domestic_str", "label"
    )


DROP_INCOMPLETE_INCIDENTS_SQL = f"""
SELECT incident_id, updated_on, primary_type, district, hour, domestic_str, label
FROM ({PREPARED_SQL})
WHERE district IS NOT NULL AND primary_type IS NOT NULL AND hour IS NOT NULL
  AND domestic_str IS NOT NULL AND label IS NOT NULL
"""


def incident_null_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count and share for every column of the incident table."""
    return quality.null_report(tables(spark, base_dir).incidents)


def _null_report_sql() -> str:
    from blotter.sources.tables import INCIDENTS_SCHEMA

    parts = [
        f"SELECT '{c}' AS column, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"CASE WHEN COUNT(*) = 0 THEN NULL ELSE CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / COUNT(*) END "
        f"AS null_share FROM incidents"
        for c in INCIDENTS_SCHEMA.fieldNames()
    ]
    return "\nUNION ALL\n".join(parts)


INCIDENT_NULL_REPORT_SQL = _null_report_sql()


def invalid_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident rows whose location is missing or zero."""
    return quality.invalid_coordinates(tables(spark, base_dir).incidents)


INVALID_COORDINATES_SQL = """
SELECT incident_id, updated_on, latitude, longitude,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing' ELSE 'zero' END AS reason
FROM incidents
WHERE latitude IS NULL OR longitude IS NULL OR (latitude = 0 AND longitude = 0)
"""


def unparseable_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date texts that do not parse, with the rows carrying each."""
    return quality.unparseable_dates(tables(spark, base_dir).incidents)


UNPARSEABLE_DATES_SQL = f"""
SELECT date_text, COUNT(*) AS rows FROM incidents
WHERE date_text IS NOT NULL AND {EVENT_TIME_SQL} IS NULL GROUP BY date_text
"""


def date_year_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose stored year differs from the year of their date text."""
    return quality.date_year_mismatch(tables(spark, base_dir).incidents)


DATE_YEAR_MISMATCH_SQL = f"""
SELECT incident_id, updated_on, date_text, year FROM incidents
WHERE year IS NOT NULL AND {EVENT_TIME_SQL} IS NOT NULL AND year <> year({EVENT_TIME_SQL})
"""


def incident_version_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents exported more than once: rows, versions, copies and arrest flips."""
    return quality.version_report(tables(spark, base_dir).incidents)


INCIDENT_VERSION_REPORT_SQL = """
SELECT incident_id, COUNT(*) AS rows, COUNT(DISTINCT updated_on) AS versions,
       COUNT(*) - COUNT(DISTINCT updated_on) AS copies,
       COALESCE(bool_or(arrest), false) AND COALESCE(bool_or(NOT arrest), false) AS arrest_changed
FROM incidents GROUP BY incident_id HAVING COUNT(*) >= 2
"""


def repeat_case_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case numbers covering more than one incident."""
    return quality.repeat_case_numbers(tables(spark, base_dir).incidents)


REPEAT_CASE_NUMBERS_SQL = """
SELECT case_number, COUNT(DISTINCT incident_id) AS incidents, MIN(incident_id) AS first_id,
       MAX(incident_id) AS last_id
FROM incidents WHERE case_number IS NOT NULL GROUP BY case_number
HAVING COUNT(DISTINCT incident_id) >= 2
"""
