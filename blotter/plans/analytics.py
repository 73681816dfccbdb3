"""Descriptive reports over the incident table.

Each function runs one report over the whole table in ``base_dir`` and returns its
DataFrame.  The ``*_SQL`` constants state the same result in plain SQL over tables registered
under their names; the test suite checks the two against each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import approx, summaries, timeseries
from blotter.operators.prepare import filter_flag
from blotter.plans.common import EVENT_TIME_SQL, PREPARED_SQL, prepared, tables


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of incident rows, repeated rows and versions included."""
    return summaries.row_count(tables(spark, base_dir).incidents)


ROW_COUNT_SQL = "SELECT COUNT(*) AS rows FROM incidents"


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per exact offence category, largest first."""
    return summaries.category_counts(tables(spark, base_dir).incidents)


CATEGORY_COUNTS_SQL = """
SELECT primary_type, COUNT(*) AS incident_count
FROM incidents GROUP BY primary_type
ORDER BY incident_count DESC, primary_type ASC NULLS LAST
"""


def location_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten kinds of place with most incidents."""
    return summaries.location_hotspots(tables(spark, base_dir).incidents)


LOCATION_HOTSPOTS_SQL = """
SELECT location_description AS hotspot, COUNT(*) AS records
FROM incidents WHERE location_description IS NOT NULL
GROUP BY location_description ORDER BY records DESC, hotspot ASC LIMIT 10
"""


def yearly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per stored year, null year included, oldest first."""
    return summaries.yearly_trend(tables(spark, base_dir).incidents)


YEARLY_TREND_SQL = """
SELECT year, COUNT(*) AS incidents FROM incidents GROUP BY year ORDER BY year ASC NULLS FIRST
"""


def yearly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per non-null year, ascending, for charting."""
    return summaries.yearly_series(tables(spark, base_dir).incidents)


YEARLY_SERIES_SQL = """
SELECT year, COUNT(*) AS incidents FROM incidents WHERE year IS NOT NULL GROUP BY year ORDER BY year
"""


def yearly_trend_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per year from the first to the last year, gaps as zero."""
    return timeseries.yearly_trend_filled(tables(spark, base_dir).incidents)


YEARLY_TREND_FILLED_SQL = """
WITH c AS (SELECT year, COUNT(*) AS n FROM incidents WHERE year IS NOT NULL GROUP BY year),
     b AS (SELECT MIN(year) AS lo, MAX(year) AS hi FROM c)
SELECT CAST(g.year AS INTEGER) AS year, COALESCE(c.n, 0) AS incidents
FROM b, LATERAL (SELECT UNNEST(range(b.lo, b.hi + 1)) AS year) g
LEFT JOIN c ON c.year = g.year
WHERE b.lo IS NOT NULL
ORDER BY year
"""


def overall_arrest_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of all incidents with an arrest, as a percentage."""
    return summaries.overall_rate(tables(spark, base_dir).incidents)


OVERALL_ARREST_RATE_SQL = """
SELECT COUNT(*) AS total_records, COUNT(*) FILTER (WHERE arrest) AS arrest_records,
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE 100.0 * COUNT(*) FILTER (WHERE arrest) / COUNT(*) END AS rate_pct
FROM incidents
"""


def arrest_rate_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrest rate per category with at least 100 incidents, highest first."""
    return summaries.rate_by_key(tables(spark, base_dir).incidents, "primary_type", "arrest", 100)


ARREST_RATE_BY_TYPE_SQL = """
SELECT primary_type, COUNT(*) AS records, AVG(CAST(arrest AS INTEGER)) AS arrest_rate
FROM incidents GROUP BY primary_type HAVING COUNT(*) >= 100
ORDER BY arrest_rate DESC NULLS LAST, primary_type ASC NULLS LAST
"""


def arrested_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident rows that ended in an arrest."""
    return filter_flag(tables(spark, base_dir).incidents, "arrest").select(
        "incident_id", "updated_on", "primary_type", "location_description", "district", "year", "arrest"
    )


ARRESTED_INCIDENTS_SQL = """
SELECT incident_id, updated_on, primary_type, location_description, district, year, arrest
FROM incidents WHERE arrest
"""


def arrest_rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents and arrest rate per hour of day (unparseable dates form the null hour)."""
    return summaries.counts_and_rate(prepared(spark, base_dir), "hour")


ARREST_RATE_BY_HOUR_SQL = f"""
SELECT hour, COUNT(*) AS records, COUNT(*) FILTER (WHERE arrest) AS arrests,
       AVG(CAST(arrest AS INTEGER)) AS arrest_rate
FROM ({PREPARED_SQL}) GROUP BY hour
"""


def arrest_rate_by_district_domestic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents and arrest rate per district and domestic flag, with subtotals and a total."""
    return summaries.rate_rollup(tables(spark, base_dir).incidents, "district", "domestic")


ARREST_RATE_BY_DISTRICT_DOMESTIC_SQL = """
SELECT CASE GROUPING(district, domestic) WHEN 0 THEN 'pair' WHEN 1 THEN 'district' ELSE 'total' END AS level,
       district, domestic, COUNT(*) AS records, COUNT(*) FILTER (WHERE arrest) AS arrests,
       AVG(CAST(arrest AS INTEGER)) AS arrest_rate
FROM incidents GROUP BY ROLLUP (district, domestic)
"""


def community_area_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents and arrests per community area and offence category."""
    df = tables(spark, base_dir).incidents
    return df.groupBy("community_area", "primary_type").agg(
        F.count(F.lit(1)).alias("rows"), summaries.flag_count("arrest").alias("arrests")
    )


COMMUNITY_AREA_COUNTS_SQL = """
SELECT community_area, primary_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE arrest) AS arrests
FROM incidents GROUP BY community_area, primary_type
"""


def fbi_type_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts by reporting class and category, with class subtotals and a grand total."""
    return summaries.count_rollup(tables(spark, base_dir).incidents, "fbi_code", "primary_type")


FBI_TYPE_ROLLUP_SQL = """
SELECT CASE GROUPING(fbi_code, primary_type) WHEN 0 THEN 'pair' WHEN 1 THEN 'class' ELSE 'total' END AS level,
       fbi_code, primary_type, COUNT(*) AS rows
FROM incidents GROUP BY ROLLUP (fbi_code, primary_type)
"""

HOURS = list(range(24))


def type_hour_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category by hour-of-day count table, one column per hour and a total."""
    df = prepared(spark, base_dir).where(F.col("hour").isNotNull())
    return summaries.pivot_counts(df, "primary_type", "hour", HOURS, "h{:02d}")


TYPE_HOUR_MATRIX_SQL = (
    "SELECT primary_type, "
    + ", ".join(f"COUNT(*) FILTER (WHERE hour = {h}) AS h{h:02d}" for h in HOURS)
    + f", COUNT(*) AS total FROM ({PREPARED_SQL}) WHERE hour IS NOT NULL GROUP BY primary_type"
)


def normalised_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per category after repairing case and spacing variants."""
    return summaries.normalised_counts(tables(spark, base_dir).incidents, "primary_type")


def _norm_sql(col: str) -> str:
    return f"NULLIF(upper(trim(regexp_replace({col}, '\\s+', ' ', 'g'))), '')"


NORMALISED_CATEGORY_COUNTS_SQL = f"""
SELECT {_norm_sql('primary_type')} AS primary_type, COUNT(*) AS incident_count,
       COUNT(DISTINCT primary_type) AS variants
FROM incidents GROUP BY 1
"""


def normalised_location_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten places after repairing case and spacing variants."""
    return summaries.normalised_hotspots(tables(spark, base_dir).incidents, "location_description")


NORMALISED_LOCATION_HOTSPOTS_SQL = f"""
SELECT {_norm_sql('location_description')} AS hotspot, COUNT(*) AS records
FROM incidents WHERE {_norm_sql('location_description')} IS NOT NULL
GROUP BY 1 ORDER BY records DESC, hotspot ASC LIMIT 10
"""


def incident_analytics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five descriptive analyses in one long table."""
    return summaries.analytics_report(tables(spark, base_dir).incidents)


INCIDENT_ANALYTICS_REPORT_SQL = """
SELECT 'category_counts' AS report, primary_type AS group_key, COUNT(*) AS records,
       CAST(NULL AS BIGINT) AS arrests, CAST(NULL AS DOUBLE) AS rate
FROM incidents GROUP BY primary_type
UNION ALL
SELECT * FROM (
  SELECT 'location_hotspots', location_description, COUNT(*), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE)
  FROM incidents WHERE location_description IS NOT NULL GROUP BY location_description
  ORDER BY COUNT(*) DESC, location_description ASC LIMIT 10)
UNION ALL
SELECT 'yearly_trend', CAST(year AS VARCHAR), COUNT(*), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE)
FROM incidents GROUP BY year
UNION ALL
SELECT 'overall_arrest_rate', NULL, COUNT(*), COUNT(*) FILTER (WHERE arrest),
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * COUNT(*) FILTER (WHERE arrest) / COUNT(*) END
FROM incidents
UNION ALL
SELECT 'arrest_rate_by_type', primary_type, COUNT(*), COUNT(*) FILTER (WHERE arrest),
       AVG(CAST(arrest AS INTEGER))
FROM incidents GROUP BY primary_type HAVING COUNT(*) >= 100
"""


def hotspot_rank_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most frequent places in each year."""
    return timeseries.hotspot_rank_by_year(tables(spark, base_dir).incidents, 3).select(
        "year", "location_description", "records", F.col("rank").cast("int").alias("rank")
    )


HOTSPOT_RANK_BY_YEAR_SQL = """
SELECT year, location_description, records, CAST(rank AS INTEGER) AS rank FROM (
  SELECT year, location_description, COUNT(*) AS records,
         ROW_NUMBER() OVER (PARTITION BY year ORDER BY COUNT(*) DESC, location_description ASC) AS rank
  FROM incidents WHERE year IS NOT NULL AND location_description IS NOT NULL
  GROUP BY year, location_description) WHERE rank <= 3
"""


def type_year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and year: incidents, the year before, and the change in percent."""
    return timeseries.year_over_year(tables(spark, base_dir).incidents).select(
        "primary_type", "year", "incidents", "previous", "change_pct"
    )


TYPE_YEAR_OVER_YEAR_SQL = """
WITH c AS (SELECT primary_type, year, COUNT(*) AS incidents FROM incidents
           WHERE year IS NOT NULL GROUP BY primary_type, year)
SELECT a.primary_type, a.year, a.incidents, COALESCE(b.incidents, 0) AS previous,
       CASE WHEN COALESCE(b.incidents, 0) = 0 THEN NULL
            ELSE 100.0 * (a.incidents - b.incidents) / b.incidents END AS change_pct
FROM c a LEFT JOIN c b ON a.primary_type IS NOT DISTINCT FROM b.primary_type AND b.year = a.year - 1
"""


def monthly_type_counts_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly incidents per category over the full month range, empty months as zero."""
    return timeseries.monthly_counts_filled(prepared(spark, base_dir), "primary_type", "event_time")


MONTHLY_TYPE_COUNTS_FILLED_SQL = f"""
WITH p AS (SELECT primary_type, CAST(date_trunc('month', {EVENT_TIME_SQL}) AS DATE) AS month
           FROM incidents WHERE {EVENT_TIME_SQL} IS NOT NULL),
     c AS (SELECT primary_type, month, COUNT(*) AS n FROM p GROUP BY primary_type, month),
     b AS (SELECT MIN(month) AS lo, MAX(month) AS hi FROM c),
     m AS (SELECT UNNEST(range(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP) + INTERVAL 1 DAY,
                               INTERVAL 1 MONTH)) AS month FROM b),
     k AS (SELECT DISTINCT primary_type FROM c)
SELECT k.primary_type, CAST(m.month AS DATE) AS month, COALESCE(c.n, 0) AS incidents
FROM k CROSS JOIN m
LEFT JOIN c ON c.primary_type IS NOT DISTINCT FROM k.primary_type AND c.month = CAST(m.month AS DATE)
"""


def approx_distinct_blocks_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct address blocks per district."""
    return approx.approx_distinct_by(tables(spark, base_dir).incidents, "district", "block", "approx_blocks")


def approx_distinct_incidents_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct incidents per category, repeated exports counted once."""
    return approx.approx_distinct_by(
        tables(spark, base_dir).incidents, "primary_type", "incident_id", "approx_incidents"
    )


def report_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of export lag in hours, per year."""
    return approx.lag_quantiles(prepared(spark, base_dir))


def approx_hotspot_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate top ten places with estimated counts, from one bounded-memory pass."""
    return approx.approx_top_values(tables(spark, base_dir).incidents, "location_description", 10)
