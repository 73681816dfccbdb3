"""Reading incident export files as CSV, malformed records included, and writing such files.

Exports are comma-separated with a header and double-quoted fields, where two quotes inside a field
stand for one.  Spark's CSV reader would turn a value that doesn't fit its column into a null, join
lines after an open quote, and take the first record for the header where line 1 is blank.  So files
are read as text, the first line of each is dropped, and records are judged and typed by the rules of
the line ingest; nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources.feed import DECIMAL_FIELDS, EXPORT_FIELDS, FIELD_COLUMNS, parsed_lines


def without_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file; ``block`` is where in its file the part holding a line begins.

    Spark reads the lines of a part in order, so the first line is the first one of the part at 0.
    """
    before = None
    for batch in batches:
        if batch.num_rows:
            files = batch.column("file_name")
            previous = pa.concat_arrays([pa.array([before], files.type), files.slice(0, len(files) - 1)])
            new = pc.fill_null(pc.not_equal(files, previous), True)
            yield batch.filter(pc.invert(pc.and_(new, pc.equal(batch.column("block"), 0))))
            before = files[-1].as_py()


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the CSV files below ``path``.

    A good record fills the incident columns.  Any other has its whole line in ``corrupt_record``
    and null in the incident columns.  ``file_name`` is the folder value of that name when files are
    kept in ``file_name=...`` folders, or else the file's path.  The first line of a file is its
    header, whatever it holds.
    """
    files = spark.read.schema("line string").option("lineSep", "\n").text(path)
    name = F.col("file_name") if "file_name" in files.columns else F.col("_metadata.file_path")
    rows = files.select(name.cast("string").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), "line")
    lines = rows.mapInArrow(without_first_lines, rows.schema).where(F.trim(F.regexp_replace("line", r"\r\z", "")) != "")
    records = parsed_lines(lines.select("file_name", F.lit(2).alias("line_no"), "line"))
    text = F.regexp_replace("line", r"\r\z", "")
    good = F.col("kind") == "good"
    return records.select(
        "file_name",
        *[F.when(good, F.col(c)).alias(c) for c in FIELD_COLUMNS],
        F.when(~good, text).alias("corrupt_record"),
    )


def as_exported(incidents: DataFrame) -> DataFrame:
    """The export's columns with the values that a CSV file can hold.

    A line break in a text becomes a space, as a record is one line; an empty text and a number that
    isn't finite become null.
    """

    def value(field: T.StructField) -> Column:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            one_line = F.when(c.contains("\n") | c.contains("\r"), F.translate(c, "\r\n", "  ")).otherwise(c)
            return F.when(c != "", one_line)
        if field.name in DECIMAL_FIELDS:
            return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)
        return c

    return incidents.select(*[value(incidents.schema[c]).alias(c) for c in FIELD_COLUMNS])


def write_export_csv(incidents: DataFrame, path: str) -> None:
    """Write the export's columns of ``incidents`` to new CSV files in ``path``, each with its header."""

    def text(name: str) -> Column:
        plain = F.col(name).cast("string")
        if name not in DECIMAL_FIELDS:
            return plain
        # Exports have no exponents; 345 places hold every digit of the smallest double.
        digits = F.regexp_replace(F.format_string("%.345f", name), r"0+\z", "")
        return F.when(plain.contains("E"), digits).otherwise(plain)

    rows = as_exported(incidents).select(*[text(c).alias(f) for c, f in zip(FIELD_COLUMNS, EXPORT_FIELDS)])
    rows.write.csv(
        path, header=True, quote='"', escape='"', nullValue="", lineSep="\n",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
