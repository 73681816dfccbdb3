"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.common import output_dir, write_table
from blotter.sources.tables import table_path

# ASCII white space (space, tab to carriage return) as a class for Java regular expressions.
SPACE = r"\x20\x09-\x0D"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


# The lists to which :func:`stored` adds what it writes; see :func:`noted_steps`.
notes: list[list[DataFrame]] = []
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: lineage ends at the files.

    The shuffle files of the write are deleted with its end, so that a job of many steps only
    takes the disk space of one.
    """
    spark = df.sparkSession
    path, before = output_dir(spark, job), spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        write_table(df, path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_at, table.discarded = path, False
    for made in notes:
        made.append(table)
    return table


@contextmanager
def noted_steps() -> Iterator[list[DataFrame]]:
    """A list of all tables that :func:`stored` writes inside, to :func:`discard` them later."""
    made: list[DataFrame] = []
    notes.append(made)
    try:
        yield made
    finally:
        notes.pop()


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` wrote and that no later step reads."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(table.stored_at)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        table.discarded = True


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]
