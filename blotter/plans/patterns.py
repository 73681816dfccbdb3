"""Patterns in time and space: near repeats, double reports, offences that occur together, reworked records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import normalise_label
from blotter.operators import changes, patterns
from blotter.operators.prepare import with_event_time
from blotter.plans.common import EVENT_TIME_SQL, output_dir, tables, write_table
from blotter.plans.snapshots import SNAPSHOT_SQL


def near_repeat_burglaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each burglary, how many others happened within 400 metres in the four weeks before."""
    snap = changes.current_snapshot(tables(spark, base_dir).incidents, ["primary_type", "date_text", "latitude", "longitude"])
    burglaries = with_event_time(snap.where(normalise_label("primary_type") == "BURGLARY"))
    on_the_map = "event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)"
    return patterns.near_repeats(burglaries.where(on_the_map))


NEAR_REPEAT_BURGLARIES_SQL = f"""
WITH b AS (SELECT incident_id, {EVENT_TIME_SQL} AS event_time, radians(latitude) AS lat, radians(longitude) AS lon
           FROM ({SNAPSHOT_SQL})
           WHERE upper(trim(primary_type)) = 'BURGLARY' AND {EVENT_TIME_SQL} IS NOT NULL
             AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)),
p AS (SELECT a.incident_id, c.event_time
      FROM b a JOIN b c ON c.event_time < a.event_time AND a.event_time <= c.event_time + INTERVAL 28 DAY
      WHERE 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((c.lat - a.lat) / 2), 2)
              + cos(a.lat) * cos(c.lat) * pow(sin((c.lon - a.lon) / 2), 2)))) <= 0.4)
SELECT b.incident_id, b.event_time, COUNT(p.event_time) AS earlier_nearby,
       date_diff('microsecond', MAX(p.event_time), b.event_time) / 3.6e9 AS hours_since_last
FROM b LEFT JOIN p ON b.incident_id = p.incident_id
GROUP BY b.incident_id, b.event_time
"""


def changes_with_exported_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change in the feed next to the incident as the exports had it at that moment."""
    t = tables(spark, base_dir)
    updates = t.updates.select("update_id", "incident_id", "change_ts", *changes.CHANGE_FIELDS)
    return changes.with_version_at_change(updates, t.incidents)


CHANGES_WITH_EXPORTED_VERSION_SQL = """
SELECT u.update_id, u.incident_id, u.change_ts, u.arrest, u.location_description, u.primary_type, u.district,
       i.updated_on AS version_updated_on, i.arrest AS old_arrest, i.location_description AS old_location_description,
       i.primary_type AS old_primary_type, i.district AS old_district
FROM (SELECT * FROM incident_updates QUALIFY ROW_NUMBER() OVER (PARTITION BY update_id) = 1) u
ASOF LEFT JOIN incidents i ON u.incident_id = i.incident_id AND u.change_ts >= i.updated_on
"""


def change_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts of changes to one incident, each less than a day after the one before."""
    return changes.change_bursts(tables(spark, base_dir).updates.select("update_id", "incident_id", "change_ts"))


CHANGE_BURSTS_SQL = """
WITH u AS (SELECT DISTINCT update_id, incident_id, change_ts FROM incident_updates),
s AS (SELECT *, COALESCE(change_ts >= LAG(change_ts) OVER w + INTERVAL 24 HOUR, true) AS starts
      FROM u WINDOW w AS (PARTITION BY incident_id ORDER BY change_ts, update_id)),
b AS (SELECT *, COUNT(*) FILTER (WHERE starts) OVER (PARTITION BY incident_id ORDER BY change_ts, update_id) AS burst FROM s)
SELECT incident_id, MIN(change_ts) AS burst_start, MAX(change_ts) AS burst_end, COUNT(*) AS changes
FROM b GROUP BY incident_id, burst
"""


def _located(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current incidents with an event time and a repaired category and block, all three present."""
    snap = changes.current_snapshot(tables(spark, base_dir).incidents, ["primary_type", "block", "date_text"])
    repaired = with_event_time(snap).select(
        "incident_id", "event_time", *[normalise_label(c).alias(c) for c in ("primary_type", "block")]
    )
    return repaired.dropna()


LABEL_SQL = "nullif(upper(trim(regexp_replace({0}, '\\s+', ' ', 'g'))), '')"

LOCATED_SQL = f"""
SELECT * FROM (SELECT incident_id, {EVENT_TIME_SQL} AS event_time, {LABEL_SQL.format('primary_type')} AS primary_type,
                      {LABEL_SQL.format('block')} AS block FROM ({SNAPSHOT_SQL}))
WHERE event_time IS NOT NULL AND primary_type IS NOT NULL AND block IS NOT NULL
"""


def offences_together(spark: SparkSession, base_dir: str, min_baskets: int = 100) -> DataFrame:
    """Categories that occur on one block within a calendar month, and how much more often than chance.

    Baskets with the same categories are counted before they are combined, so how many combinations
    are made depends on the variety of baskets, not on their number.
    """
    month = F.year("event_time") * 12 + F.month("event_time")
    each = _located(spark, base_dir).groupBy("block", month).agg(F.sort_array(F.collect_set("primary_type")).alias("items"))
    baskets = write_table(each.groupBy("items").agg(F.count("*").alias("baskets")), output_dir(spark, "offences_together"))
    return patterns.item_sets(baskets, min_baskets).withColumnsRenamed({f"item_{i}": f"offence_{i}" for i in (1, 2, 3)})


OFFENCES_TOGETHER_SQL = f"""
WITH i AS (SELECT DISTINCT block, date_trunc('month', event_time) AS month, primary_type AS o FROM ({LOCATED_SQL})),
s AS (SELECT o, COUNT(*) / (SELECT COUNT(*) FROM (SELECT DISTINCT block, month FROM i)) AS share FROM i GROUP BY o),
p AS (SELECT a.o AS offence_1, b.o AS offence_2, NULL AS offence_3
      FROM i a JOIN i b ON a.block = b.block AND a.month = b.month AND a.o < b.o
      UNION ALL
      SELECT a.o, b.o, c.o FROM i a JOIN i b ON a.block = b.block AND a.month = b.month AND a.o < b.o
      JOIN i c ON b.block = c.block AND b.month = c.month AND b.o < c.o)
SELECT offence_1, offence_2, offence_3, baskets,
       baskets / (SELECT COUNT(*) FROM (SELECT DISTINCT block, month FROM i))
         / (x.share * y.share * COALESCE(z.share, 1)) AS lift
FROM (SELECT offence_1, offence_2, offence_3, COUNT(*) AS baskets FROM p GROUP BY ALL HAVING COUNT(*) >= 100)
JOIN s x ON x.o = offence_1 JOIN s y ON y.o = offence_2 LEFT JOIN s z ON z.o = offence_3
"""


def probable_double_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents that are probably a second report of an earlier one, with the latest such one."""
    return patterns.double_reports(_located(spark, base_dir))


PROBABLE_DOUBLE_REPORTS_SQL = f"""
WITH i AS ({LOCATED_SQL})
SELECT a.incident_id, b.incident_id AS double_of,
       date_diff('microsecond', b.event_time, a.event_time) / 3.6e9 AS hours_apart, a.block = b.block AS same_block
FROM i a JOIN i b ON a.primary_type = b.primary_type AND b.event_time >= a.event_time - INTERVAL 24 HOUR
 AND (b.event_time < a.event_time OR (b.event_time = a.event_time AND b.incident_id < a.incident_id))
 AND levenshtein(a.block, b.block) <= 1
QUALIFY ROW_NUMBER() OVER (PARTITION BY a.incident_id ORDER BY b.event_time DESC, b.incident_id DESC) = 1
"""
