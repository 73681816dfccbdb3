"""Category dictionaries and feature vectors for the arrest model.

The feature vector is ``[hour, category_idx, district, domestic_idx]`` with no scaling or
one-hot step.  Dictionaries are learned from training rows only; most frequent value first,
ties by value in code-point order.  The category index keeps MLlib's nominal metadata, so tree
learners split on it as a categorical feature.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEXT_COLUMNS = ("primary_type", "domestic_str")
INDEX_COLUMNS = ("category_idx", "domestic_idx")
FEATURE_COLUMNS = ("hour", "category_idx", "district", "domestic_idx")


def category_indexer() -> StringIndexer:
    """Indexer for category and domestic text; rows with a null or unseen value are skipped."""
    return StringIndexer(
        inputCols=list(TEXT_COLUMNS),
        outputCols=list(INDEX_COLUMNS),
        handleInvalid="skip",
        stringOrderType="frequencyDesc",
    )


def feature_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features", handleInvalid="error")


def fit_indexer(train: DataFrame) -> StringIndexerModel:
    return category_indexer().fit(train)


def feature_stages():
    """Unfitted feature stages, for pipelines that also hold a classifier."""
    return [category_indexer(), feature_assembler()]


def dictionary(train: DataFrame) -> DataFrame:
    """``(column, value, frequency, index)`` for both text columns, learned from ``train``.

    Built with ordinary aggregation and a window per column over the distinct values, the
    same ordering rule ``StringIndexer`` applies.
    """
    parts = None
    for c in TEXT_COLUMNS:
        counts = (
            train.where(F.col(c).isNotNull())
            .groupBy(F.col(c).alias("value"))
            .agg(F.count(F.lit(1)).alias("frequency"))
            .withColumn("column", F.lit(c))
        )
        parts = counts if parts is None else parts.unionByName(counts)
    w = Window.partitionBy("column").orderBy(F.desc("frequency"), F.asc("value"))
    return parts.select(
        "column", "value", "frequency", (F.row_number().over(w) - 1).cast("double").alias("index")
    )


def category_count(indexer: StringIndexerModel) -> int:
    """Number of learned category values (drives the tree learners' bin count)."""
    return len(indexer.labelsArray[0])


def with_feature_array(df: DataFrame, vector_col: str = "features") -> DataFrame:
    """Replace the vector column by a portable ``array<double>``."""
    return df.withColumn(vector_col, vector_to_array(vector_col))
