"""Commit log for jobs that can be stopped and restarted.

A resumable job processes its input in units (export files, arrival batches).  Each attempt writes
its outputs, and the list of its units, to folders of its own; only then does the job append one
small record naming the folders.  A unit is done exactly when a record names its list, so:

* a stop before the record leaves only unreferenced folders, which readers never see, and the
  units are redone by the next run into new ones;
* a restart finds new units from one column, and reads only the range that holds them;
* a rerun with nothing new appends nothing.

How many commits a run takes follows from the number of rows, not of units, and no list of units
is ever brought to the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [T.StructField("commit_id", T.StringType()), T.StructField("outputs", T.MapType(T.StringType(), T.StringType()))]
)
UNIT_SCHEMA = T.StructType([T.StructField("unit", T.StringType())])
ROWS_PER_COMMIT = 1_000_000_000


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"

    def records(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def output_paths(self, name: str) -> list[str]:
        """Folders of ``name``, one for each commit."""
        rows = self.records().select(F.col("outputs")[name].alias("p")).where(F.col("p").isNotNull()).collect()
        return sorted({r["p"] for r in rows})

    def read_outputs(self, name: str, schema: T.StructType) -> DataFrame:
        """Union of the committed output folders of ``name``."""
        paths = self.output_paths(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        table = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths)
        return table.select(*schema.names)

    def pending(self, rows: DataFrame, unit: str, rows_per_commit: int = ROWS_PER_COMMIT) -> Iterator[DataFrame]:
        """Rows of units not committed yet, in as many parts of whole units as their number asks for.

        Units come in ascending order.  They are found from the column ``unit`` alone; a part is then
        read by a range of units, so that Parquet row groups with committed ones only are left out.
        """
        done = self.read_outputs("units", UNIT_SCHEMA).select(F.col("unit").alias("_unit"))
        new = F.col(unit).cast("string") == F.col("_unit")
        sizes = rows.groupBy(unit).count().join(done, new, "left_anti")
        # One row for each new unit, so one task can add them up.
        before = F.sum("count").over(Window.orderBy(unit)) - F.col("count")
        parts = sizes.select(unit, F.floor(before / rows_per_commit).alias("part")).groupBy("part")
        for r in parts.agg(F.min(unit).alias("first"), F.max(unit).alias("last")).orderBy("part").collect():
            yield rows.where(F.col(unit).between(r["first"], r["last"])).join(done, new, "left_anti")

    def commit(
        self, part: DataFrame, unit: str, write: Callable[[DataFrame, Callable[[str], str]], list[str]],
        before_commit: Callable[[], None] | None = None,
    ) -> None:
        """Have ``write`` store the outputs of ``part``, then record them with its units.

        ``write`` gets the rows and a function from an output's name to its folder, and returns the
        names it has written.
        """
        attempt = uuid.uuid4().hex

        def folder(name: str) -> str:
            return f"{self.root}/{name}/attempt={attempt}"

        names = write(part, folder)
        part.select(F.col(unit).cast("string").alias("unit")).distinct().write.parquet(folder("units"))
        if before_commit is not None:
            before_commit()
        self.record({n: folder(n) for n in [*names, "units"]})

    def record(self, outputs: dict[str, str]) -> None:
        """Make finished folders visible, all at once."""
        record = self.spark.createDataFrame([(uuid.uuid4().hex, outputs)], LOG_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.log_path)
