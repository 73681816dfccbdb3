"""Bounded-memory approximate aggregates: distinct counts, quantiles and heavy hitters.

Each runs as an ordinary partial/final aggregation whose per-group buffer has a fixed size
(a theta sketch, a quantile summary, a frequent-items sketch), so memory does not
grow with the number of rows and a hot group costs the same as a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import hours_between

# A sketch that keeps up to 2^14 hashes of a group: exact below that, within 2.5% above it.
DISTINCT_SKETCH_BITS = 14

# Quantile-summary accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000

# Items tracked by the frequent-items sketch behind approximate top-k.
TOP_K_TRACKED = 10_000


def approx_distinct_by(df: DataFrame, group: str, value: str, alias: str, bits: int = DISTINCT_SKETCH_BITS) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``group`` (null group included)."""
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(value, bits))
    return df.groupBy(group).agg(F.coalesce(estimate, F.lit(0)).cast("long").alias(alias))


def lag_quantiles(prepared: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate 50/90/99th percentile of export lag (hours) per year."""
    lags = prepared.where(F.col("event_time").isNotNull() & F.col("year").isNotNull()).select(
        "year", hours_between("event_time", "updated_on").alias("lag_hours")
    )
    q = F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], accuracy)
    return (
        lags.groupBy("year")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "year",
            "rows",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_top_values(df: DataFrame, col: str, k: int = 10, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Approximate ``k`` most frequent non-null values with estimated counts, in one pass.

    Uses Spark's ``approx_top_k`` frequent-items sketch, whose memory is bounded by
    ``tracked`` items per partial aggregate.  Ties at the cut go to the smaller value.
    """
    sketch = F.call_function("approx_top_k", F.col(col), F.lit(k + 1), F.lit(tracked))
    items = (
        df.where(F.col(col).isNotNull())
        .agg(sketch.alias("_top"))
        .select(F.explode("_top").alias("_e"))
        .select(F.col("_e.item").alias("hotspot"), F.col("_e.count").cast("bigint").alias("approx_records"))
    )
    return items.orderBy(F.desc("approx_records"), F.asc("hotspot")).limit(k)
