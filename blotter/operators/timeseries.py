"""Time series over incidents: gap-filled series, rolling windows, year-over-year change.

Every series is aggregated to one row per (key, period) before any window or gap filling, so
window partitions hold periods, never raw incident rows, and a district or category holding a
large share of the data costs no more than a small one.  Series bounds come from scalar
subqueries over the aggregated counts, which are checkpointed once so the bounds and the
fill do not rescan the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.summaries import flag_count, top_per_group
from blotter.workspace import ensure_checkpoint_dir


def yearly_trend_filled(df: DataFrame, year_col: str = "year") -> DataFrame:
    """Rows per year for every year from the first to the last non-null one; gaps are 0."""
    ensure_checkpoint_dir(df.sparkSession)
    counts = (
        df.where(F.col(year_col).isNotNull())
        .groupBy(year_col)
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint(eager=True)
    )
    lo = counts.select(F.min(year_col)).scalar()
    hi = counts.select(F.max(year_col)).scalar()
    years = (
        counts.sparkSession.range(1)
        .select(F.explode(F.sequence(lo, hi)).alias(year_col))
        .where(F.col(year_col).isNotNull())
    )
    return (
        years.join(counts, year_col, "left")
        .select(year_col, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("incidents"))
        .orderBy(year_col)
    )


def monthly_counts_filled(df: DataFrame, key: str = "primary_type", time_col: str = "event_time") -> DataFrame:
    """Rows per key and month for every key present and every month between the first and last.

    Months come from the event time; rows without it are left out.  A null key is a group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = (
        df.where(F.col(time_col).isNotNull())
        .select(key, F.trunc(F.to_date(time_col), "month").alias("month"))
        .groupBy(key, "month")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint(eager=True)
    )
    lo = counts.select(F.min("month")).scalar()
    hi = counts.select(F.max("month")).scalar()
    grid = (
        counts.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_k"))
        .select(key, F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    joined = grid.join(
        counts.withColumnRenamed(key, "_key").withColumnRenamed("month", "_month"),
        F.col(key).eqNullSafe(F.col("_key")) & (F.col("month") == F.col("_month")),
        "left",
    )
    return joined.select(
        key, "month", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("incidents")
    )


def rolling_day_counts(df: DataFrame, group: str = "district", time_col: str = "event_time", days: int = 28) -> DataFrame:
    """Per group and day with rows: that day's rows and rows over the ``days`` calendar days ending on it."""
    daily = (
        df.where(F.col(group).isNotNull() & F.col(time_col).isNotNull())
        .select(group, F.to_date(time_col).alias("day"))
        .groupBy(group, "day")
        .agg(F.count(F.lit(1)).alias("day_count"))
    )
    w = (
        Window.partitionBy(group)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.withColumn("rolling_28", F.sum("day_count").over(w).cast("bigint"))


def year_over_year(df: DataFrame, key: str = "primary_type", year_col: str = "year") -> DataFrame:
    """Rows per key and year, rows of the year before (0 if none) and the change in percent."""
    counts = (
        df.where(F.col(year_col).isNotNull())
        .groupBy(key, year_col)
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    w = Window.partitionBy(key).orderBy(year_col).rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("incidents").over(w), F.lit(0)).cast("bigint")
    return counts.withColumn("previous", prev).withColumn(
        "change_pct",
        F.when(
            F.col("previous") != 0,
            F.lit(100.0) * (F.col("incidents") - F.col("previous")) / F.col("previous"),
        ),
    )


def hotspot_rank_by_year(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent places per year (ties by place), ranked 1..k."""
    counts = (
        df.where(F.col("year").isNotNull() & F.col("location_description").isNotNull())
        .groupBy("year", "location_description")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return top_per_group(counts, "year", "location_description", "records", k)


def top_blocks_per_district(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` blocks with most incidents per district (ties by block), ranked 1..k."""
    counts = (
        snapshot.where(F.col("district").isNotNull() & F.col("block").isNotNull())
        .groupBy("district", "block")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    return top_per_group(counts, "district", "block", "incidents", k)


def grid_hotspots(snapshot: DataFrame, per_degree: int = 100) -> DataFrame:
    """Incidents and arrests per grid cell of ``1/per_degree`` degrees; unmappable rows left out."""
    from blotter.functions.geo import grid_cell

    located = snapshot.where(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    )
    return (
        located.select(
            grid_cell(F.col("latitude"), per_degree).alias("cell_lat"),
            grid_cell(F.col("longitude"), per_degree).alias("cell_lon"),
            "arrest",
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("incidents"), flag_count("arrest").alias("arrests"))
    )
