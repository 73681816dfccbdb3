"""Reports that join incidents with the offence-code, beat and district dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import dictionaries as dicts
from blotter.plans.common import tables


def incidents_with_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every incident row with its offence-code entry and a flag for unknown codes."""
    t = tables(spark, base_dir)
    return dicts.attach_codes(
        t.incidents.select("incident_id", "updated_on", "iucr", "primary_type"), t.iucr_codes
    ).select(
        "incident_id", "updated_on", "iucr", "primary_type", "code_known",
        "code_type", "code_description", "index_code", "active",
    )


INCIDENTS_WITH_CODES_SQL = """
SELECT i.incident_id, i.updated_on, i.iucr, i.primary_type, c.iucr IS NOT NULL AS code_known,
       c.primary_type AS code_type, c.description AS code_description, c.index_code, c.active
FROM incidents i LEFT JOIN iucr_codes c ON i.iucr = c.iucr
"""


def unknown_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes used by incidents but missing from the dictionary, with rows and incidents."""
    t = tables(spark, base_dir)
    return dicts.unknown_codes(t.incidents, t.iucr_codes)


UNKNOWN_CODE_COUNTS_SQL = """
SELECT i.iucr, COUNT(*) AS rows, COUNT(DISTINCT i.incident_id) AS incidents
FROM incidents i WHERE NOT EXISTS (SELECT 1 FROM iucr_codes c WHERE c.iucr = i.iucr)
GROUP BY i.iucr
"""


def index_offence_counts_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents and arrests per year and index / non-index class."""
    t = tables(spark, base_dir)
    return dicts.index_offence_counts(t.incidents, t.iucr_codes)


INDEX_OFFENCE_COUNTS_BY_YEAR_SQL = """
SELECT i.year, c.index_code, COUNT(*) AS rows, COUNT(*) FILTER (WHERE i.arrest) AS arrests
FROM incidents i LEFT JOIN iucr_codes c ON i.iucr = c.iucr
GROUP BY i.year, c.index_code
"""


def district_arrest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workload, arrest rate and incidents per sworn officer, per district."""
    t = tables(spark, base_dir)
    return dicts.district_summary(t.incidents, t.districts)


DISTRICT_ARREST_SUMMARY_SQL = """
SELECT a.district, d.district_name, d.sworn_officers, a.records, a.arrests, a.arrest_rate,
       CASE WHEN d.sworn_officers IS NULL OR d.sworn_officers = 0 THEN NULL
            ELSE CAST(a.records AS DOUBLE) / d.sworn_officers END AS per_officer
FROM (SELECT district, COUNT(*) AS records, COUNT(*) FILTER (WHERE arrest) AS arrests,
             AVG(CAST(arrest AS INTEGER)) AS arrest_rate
      FROM incidents GROUP BY district) a
LEFT JOIN districts d ON a.district = d.district
"""


def beat_district_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident rows whose district disagrees with the district owning their beat."""
    t = tables(spark, base_dir)
    return dicts.beat_district_mismatch(t.incidents, t.beats)


BEAT_DISTRICT_MISMATCH_SQL = """
SELECT i.incident_id, i.updated_on, i.beat, i.district, b.district AS beat_district
FROM incidents i JOIN beats b ON i.beat = b.beat
WHERE i.district IS NOT NULL AND i.district <> b.district
"""


def orphan_reference_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident rows per beat or district value missing from the dictionaries."""
    t = tables(spark, base_dir)
    return dicts.orphan_references(t.incidents, t.beats, t.districts)


ORPHAN_REFERENCE_COUNTS_SQL = """
SELECT 'beat' AS kind, beat AS value, COUNT(*) AS rows FROM incidents
WHERE beat IS NOT NULL AND beat NOT IN (SELECT beat FROM beats) GROUP BY beat
UNION ALL
SELECT 'district', district, COUNT(*) FROM incidents
WHERE district IS NOT NULL AND district NOT IN (SELECT district FROM districts) GROUP BY district
"""


def station_distance_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and maximum distance in km from incidents to their district's station."""
    t = tables(spark, base_dir)
    return dicts.station_distance(t.incidents, t.districts)


STATION_DISTANCE_BY_DISTRICT_SQL = """
WITH x AS (
  SELECT i.district,
         2 * 6371.0 * asin(least(1.0, sqrt(
             pow(sin(radians(d.station_latitude - i.latitude) / 2), 2)
           + cos(radians(i.latitude)) * cos(radians(d.station_latitude))
             * pow(sin(radians(d.station_longitude - i.longitude) / 2), 2)))) AS km
  FROM incidents i JOIN districts d ON i.district = d.district
  WHERE i.latitude IS NOT NULL AND i.longitude IS NOT NULL
    AND NOT (i.latitude = 0 AND i.longitude = 0))
SELECT district, COUNT(*) AS rows, AVG(km) AS mean_km, MAX(km) AS max_km FROM x GROUP BY district
"""
