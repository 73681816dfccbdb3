"""Samples and train/test splits.

The keyed versions hash the incident id with a salt, so they are reproducible on any cluster
size, survive task retries unchanged, and keep every version of one incident on one side.
The native versions use Spark's seeded Bernoulli sampler, whose result depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.keyed import keyed_draw_below

BASIS_POINTS = 10_000


def keyed_sample(df: DataFrame, fraction: float = 0.05, seed: int | str = 42, key: str = "incident_id") -> DataFrame:
    """Rows whose ``H('sample:<seed>', key) mod 10000 < fraction * 10000``."""
    return df.where(keyed_draw_below(f"sample:{seed}", key, round(fraction * BASIS_POINTS)))


def keyed_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 42, key: str = "incident_id") -> DataFrame:
    """Append ``split``: 'train' when ``H('split:<seed>', key) mod 10000 < train_fraction * 10000``."""
    is_train = keyed_draw_below(f"split:{seed}", key, round(train_fraction * BASIS_POINTS))
    return df.withColumn("split", F.when(is_train, F.lit("train")).otherwise(F.lit("test")))


def native_sample_and_split(
    df: DataFrame, fraction: float = 0.05, weights=(0.8, 0.2), seed: int = 42
) -> DataFrame:
    """Spark's own seeded sample and ``randomSplit``, labelled with ``split``.

    Both draws depend on how the input is partitioned, so the result is reproducible only on
    the same input layout.
    """
    sampled = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    train, test = sampled.randomSplit(list(weights), seed=seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
