"""Grouped counts, rates, rollups and top-k reports over incident rows.

All of these are hash aggregations with a partial (map-side) phase, so a hot key -- one beat
or one category holding a large share of rows -- is combined inside each task before the
shuffle and never lands on one reducer as raw rows.  Final sorts run on the small aggregated
result; top-k uses ``orderBy().limit()``, which plans as ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import normalise_label
from blotter.workspace import ensure_checkpoint_dir


def flag_rate(flag_col: str = "arrest"):
    """Mean of a boolean as 1/0 over its non-null values; null if all are null."""
    return F.avg(F.col(flag_col).cast("int"))


def flag_count(flag_col: str = "arrest"):
    """Rows whose boolean is true."""
    return F.count_if(F.col(flag_col))


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``rows``: the number of input rows (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def category_counts(df: DataFrame, key: str = "primary_type", measure: str = "incident_count") -> DataFrame:
    """Rows per exact key value (null is a group), largest first, ties by key with null last."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(measure))
        .orderBy(F.desc(measure), F.asc_nulls_last(key))
    )


def location_hotspots(df: DataFrame, key: str = "location_description", k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null key values as ``(hotspot, records)``, via Spark SQL."""
    spark = df.sparkSession
    return spark.sql(
        f"""
        SELECT {key} AS hotspot, COUNT(*) AS records
        FROM {{incidents}}
        WHERE {key} IS NOT NULL
        GROUP BY {key}
        ORDER BY records DESC, hotspot ASC
        LIMIT {int(k)}
        """,
        incidents=df,
    )


def yearly_trend(df: DataFrame, year_col: str = "year") -> DataFrame:
    """Rows per stored year, oldest first with the null year first; missing years are absent."""
    return (
        df.groupBy(year_col)
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.asc_nulls_first(year_col))
    )


def yearly_series(df: DataFrame, year_col: str = "year") -> DataFrame:
    """The yearly trend without the null year, ready for charting."""
    return (
        df.where(F.col(year_col).isNotNull())
        .groupBy(year_col)
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(year_col)
    )


def overall_rate(df: DataFrame, flag_col: str = "arrest") -> DataFrame:
    """Total rows, true-flag rows and their ratio as a percentage, in one pass.

    Null flags count in the denominator only; an empty table gives a null rate.
    """
    return df.agg(
        F.count(F.lit(1)).alias("total_records"), flag_count(flag_col).alias("arrest_records")
    ).select(
        "total_records",
        "arrest_records",
        F.try_divide(F.col("arrest_records") * F.lit(100.0), F.col("total_records")).alias("rate_pct"),
    )


def rate_by_key(
    df: DataFrame,
    key: str = "primary_type",
    flag_col: str = "arrest",
    min_records: int = 100,
) -> DataFrame:
    """Row count and flag rate (a fraction) per key with at least ``min_records`` rows.

    Highest rate first, null rates last, ties by key.
    """
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("records"), flag_rate(flag_col).alias("arrest_rate"))
        .where(F.col("records") >= F.lit(min_records))
        .orderBy(F.desc_nulls_last("arrest_rate"), F.asc_nulls_last(key))
    )


def counts_and_rate(df: DataFrame, keys, flag_col: str = "arrest") -> DataFrame:
    """``records``, ``arrests`` and ``arrest_rate`` per key combination (nulls are groups)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        flag_count(flag_col).alias("arrests"),
        flag_rate(flag_col).alias("arrest_rate"),
    )


def rate_rollup(df: DataFrame, outer: str = "district", inner: str = "domestic", flag_col: str = "arrest") -> DataFrame:
    """Records, arrests and rate per (outer, inner), per outer, and overall."""
    gid = F.grouping_id(outer, inner)
    return (
        df.rollup(outer, inner)
        .agg(
            F.count(F.lit(1)).alias("records"),
            flag_count(flag_col).alias("arrests"),
            flag_rate(flag_col).alias("arrest_rate"),
            gid.alias("_gid"),
        )
        .select(
            _level(F.col("_gid"), "pair", "district", "total"),
            outer,
            inner,
            "records",
            "arrests",
            "arrest_rate",
        )
    )


def count_rollup(df: DataFrame, outer: str = "fbi_code", inner: str = "primary_type") -> DataFrame:
    """Rows per (outer, inner), per outer (level 'class') and overall."""
    gid = F.grouping_id(outer, inner)
    return (
        df.rollup(outer, inner)
        .agg(F.count(F.lit(1)).alias("rows"), gid.alias("_gid"))
        .select(_level(F.col("_gid"), "pair", "class", "total"), outer, inner, "rows")
    )


def _level(gid, pair: str, single: str, total: str):
    return (
        F.when(gid == 0, F.lit(pair)).when(gid == 1, F.lit(single)).otherwise(F.lit(total)).alias("level")
    )


def pivot_counts(df: DataFrame, row_key: str, col_key: str, values, name_fmt: str) -> DataFrame:
    """Count table with one column per listed ``col_key`` value, zeros for empty cells, and a total.

    The pivot values are listed up front, so Spark needs no extra pass to discover them.
    """
    values = list(values)
    wide = df.groupBy(row_key).pivot(col_key, values).agg(F.count(F.lit(1)))
    cells = [F.coalesce(F.col(str(v)), F.lit(0)).cast("bigint").alias(name_fmt.format(v)) for v in values]
    total = sum((F.coalesce(F.col(str(v)), F.lit(0)) for v in values), F.lit(0)).cast("bigint")
    return wide.select(row_key, *cells, total.alias("total"))


def normalised_counts(df: DataFrame, key: str = "primary_type") -> DataFrame:
    """Rows per repaired key value and how many distinct raw spellings fold into it."""
    return (
        df.select(normalise_label(key).alias("_norm"), F.col(key).alias("_raw"))
        .groupBy("_norm", "_raw")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(F.col("_norm").alias(key))
        .agg(F.sum("_n").cast("bigint").alias("incident_count"), F.count("_raw").alias("variants"))
        .orderBy(F.desc("incident_count"), F.asc_nulls_last(key))
    )


def normalised_hotspots(df: DataFrame, key: str = "location_description", k: int = 10) -> DataFrame:
    """Top ``k`` repaired key values by rows, ties by value; null after repair is left out."""
    return (
        df.select(normalise_label(key).alias("hotspot"))
        .where(F.col("hotspot").isNotNull())
        .groupBy("hotspot")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc("records"), F.asc("hotspot"))
        .limit(k)
    )


def analytics_report(df: DataFrame, k: int = 10, min_records: int = 100) -> DataFrame:
    """The five descriptive analyses as one long table ``(report, group_key, records, arrests, rate)``.

    One aggregation by ``(primary_type, location_description, year)`` feeds every report.  It
    is checkpointed once to the shared checkpoint folder, so the wide table is scanned a single
    time however Catalyst prunes each branch, and the five reports read the small aggregate.
    """
    ensure_checkpoint_dir(df.sparkSession)
    base = df.groupBy("primary_type", "location_description", "year").agg(
        F.count(F.lit(1)).alias("n"),
        flag_count("arrest").alias("t"),
        F.count("arrest").alias("nn"),
    ).checkpoint(eager=True)
    null_long = F.lit(None).cast("bigint")
    null_double = F.lit(None).cast("double")

    cats = base.groupBy("primary_type").agg(F.sum("n").alias("records"), F.sum("t").alias("arrests"), F.sum("nn").alias("nn"))
    by_cat = cats.select(
        F.lit("category_counts").alias("report"),
        F.col("primary_type").alias("group_key"),
        F.col("records").cast("bigint").alias("records"),
        null_long.alias("arrests"),
        null_double.alias("rate"),
    )
    hot = (
        base.where(F.col("location_description").isNotNull())
        .groupBy("location_description")
        .agg(F.sum("n").cast("bigint").alias("records"))
        .orderBy(F.desc("records"), F.asc("location_description"))
        .limit(k)
        .select(
            F.lit("location_hotspots").alias("report"),
            F.col("location_description").alias("group_key"),
            "records",
            null_long.alias("arrests"),
            null_double.alias("rate"),
        )
    )
    years = base.groupBy("year").agg(F.sum("n").cast("bigint").alias("records")).select(
        F.lit("yearly_trend").alias("report"),
        F.col("year").cast("string").alias("group_key"),
        "records",
        null_long.alias("arrests"),
        null_double.alias("rate"),
    )
    overall = cats.agg(F.sum("records").alias("records"), F.sum("arrests").alias("arrests")).select(
        F.lit("overall_arrest_rate").alias("report"),
        F.lit(None).cast("string").alias("group_key"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.col("arrests"), F.lit(0)).cast("bigint").alias("arrests"),
        F.try_divide(F.col("arrests") * F.lit(100.0), F.col("records")).alias("rate"),
    )
    rates = cats.where(F.col("records") >= F.lit(min_records)).select(
        F.lit("arrest_rate_by_type").alias("report"),
        F.col("primary_type").alias("group_key"),
        F.col("records").cast("bigint").alias("records"),
        F.col("arrests").cast("bigint").alias("arrests"),
        F.try_divide(F.col("arrests").cast("double"), F.col("nn").cast("double")).alias("rate"),
    )
    return by_cat.unionByName(hot).unionByName(years).unionByName(overall).unionByName(rates)


def top_per_group(counts: DataFrame, group: str, key: str, measure: str, k: int) -> DataFrame:
    """Rows ranked 1..k within each group by ``measure`` descending, ties by ``key`` ascending.

    Runs on already aggregated counts, so a group's window holds its distinct keys, not its
    raw rows.
    """
    w = Window.partitionBy(group).orderBy(F.desc(measure), F.asc(key))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
