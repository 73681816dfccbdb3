"""How far the values of some columns have moved between two sets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(rows: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows ``n`` for each value of each feature, as text, within each group; nulls have a row too."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features])
    return rows.select(*by, F.inline(pairs)).groupBy(*by, "feature", "value").agg(F.count("*").alias("n"))


def value_drift(base: DataFrame, new: DataFrame, features: Sequence[str], by: str) -> DataFrame:
    """Per group ``by`` of ``new`` and feature: how far its values are from those of ``base``.

    ``n_rows`` counts non-null values and ``n_unseen`` those that ``base`` lacks.  ``drift`` is half the
    summed difference of the values' shares: 0 for equal shares, 1 if no value is common, null if
    either side has no value.  As both sides' shares add up to 1, that equals what the group's values
    have gained over ``base``, so values found only in ``base`` need not be looked up for each group.
    """
    known = value_counts(base, features).where("value IS NOT NULL")
    known = known.withColumn("base_share", F.col("n") / F.sum("n").over(Window.partitionBy("feature"))).drop("n")
    group = Window.partitionBy(by, "feature")
    seen = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    counts = value_counts(new, features, [by]).withColumn("seen", seen).withColumn("n_rows", F.sum("seen").over(group))
    compared = counts.join(known, ["feature", "value"], "left")
    unseen = F.sum(F.when(F.col("base_share").isNull(), F.col("seen")).otherwise(0))
    gained = F.sum(F.greatest(F.col("seen") / F.nullif("n_rows", F.lit(0)) - F.col("base_share"), F.lit(0.0)))
    result = compared.groupBy(by, "feature", "n_rows").agg(unseen.alias("n_unseen"), F.coalesce(gained, F.lit(0.0)).alias("gained"))
    learned = known.select("feature").distinct().withColumn("learned", F.lit(True))
    moved = F.least(F.col("n_unseen") / F.nullif("n_rows", F.lit(0)) + F.col("gained"), F.lit(1.0))
    drift = F.when(F.col("learned") & (F.col("n_rows") > 0), moved)
    return result.join(learned, "feature", "left").select(by, "feature", "n_rows", "n_unseen", drift.alias("drift"))
