"""Data-quality profiles and quarantine lists for incident tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import parse_event_time


def null_report(df: DataFrame) -> DataFrame:
    """Null count and share for every column, from one aggregation pass.

    An empty string is a value, not a null.  The share is null for an empty table.
    """
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    stacked = wide.select(
        "__rows",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.lit(i).alias("pos"), F.col(f"__n{i}").alias("nulls"))
                    for i, c in enumerate(cols)
                ]
            )
        ),
    )
    return stacked.select(
        "column",
        F.col("__rows").alias("rows"),
        "nulls",
        F.try_divide(F.col("nulls").cast("double"), F.col("__rows").cast("double")).alias("null_share"),
        "pos",
    ).orderBy("pos").drop("pos")


def invalid_coordinates(df: DataFrame) -> DataFrame:
    """Rows whose position is missing (a null) or zero (both coordinates 0)."""
    missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    zero = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    return df.where(missing | zero).select(
        "incident_id",
        "updated_on",
        "latitude",
        "longitude",
        F.when(missing, F.lit("missing")).otherwise(F.lit("zero")).alias("reason"),
    )


def unparseable_dates(df: DataFrame, text_col: str = "date_text") -> DataFrame:
    """Distinct non-null date texts that do not parse, with the rows carrying each."""
    return (
        df.select(text_col)
        .where(F.col(text_col).isNotNull() & parse_event_time(text_col).isNull())
        .groupBy(text_col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def date_year_mismatch(df: DataFrame) -> DataFrame:
    """Rows whose stored year differs from the calendar year of their parsed date text."""
    et = parse_event_time("date_text")
    return df.where(
        F.col("year").isNotNull() & et.isNotNull() & (F.col("year") != F.year(et))
    ).select("incident_id", "updated_on", "date_text", "year")


def version_report(df: DataFrame) -> DataFrame:
    """Incidents exported more than once: rows, distinct versions, exact copies, arrest flip.

    Rows equal in ``(incident_id, updated_on)`` are copies, so the first aggregation collapses
    them map-side before any incident's rows meet on one reducer.
    """
    per_version = df.groupBy("incident_id", "updated_on").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bool_or(F.col("arrest")).alias("_any_true"),
        F.bool_or(~F.col("arrest")).alias("_any_false"),
    )
    return (
        per_version.groupBy("incident_id")
        .agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.coalesce(F.bool_or("_any_true"), F.lit(False)).alias("_t"),
            F.coalesce(F.bool_or("_any_false"), F.lit(False)).alias("_f"),
        )
        .where(F.col("rows") >= 2)
        .select(
            "incident_id",
            "rows",
            "versions",
            (F.col("rows") - F.col("versions")).alias("copies"),
            (F.col("_t") & F.col("_f")).alias("arrest_changed"),
        )
    )


def repeat_case_numbers(df: DataFrame) -> DataFrame:
    """Case numbers that cover at least two distinct incidents, with their id range."""
    return (
        df.where(F.col("case_number").isNotNull())
        .groupBy("case_number", "incident_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("case_number")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.min("incident_id").alias("first_id"),
            F.max("incident_id").alias("last_id"),
        )
        .where(F.col("incidents") >= 2)
    )
