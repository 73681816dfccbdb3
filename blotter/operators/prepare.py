"""Ingest-time column derivation and row filters for incident tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import parse_event_time

# Columns the arrest model needs; a row missing any of them cannot be encoded.
MODEL_INPUT_COLUMNS = ("district", "primary_type", "hour", "domestic_str", "label")


def with_event_time(df: DataFrame, text_col: str = "date_text") -> DataFrame:
    """Append ``event_time`` (wall clock, no zone) and ``hour`` (0-23) parsed from the date text."""
    return df.withColumn("event_time", parse_event_time(text_col)).withColumn(
        "hour", F.hour("event_time")
    )


def prepare_incidents(
    df: DataFrame,
    text_col: str = "date_text",
    flag_col: str = "arrest",
    domestic_col: str = "domestic",
) -> DataFrame:
    """Keep every column and append ``event_time``, ``hour``, ``label`` (0/1) and ``domestic_str``.

    No row is dropped and no text is trimmed; invalid dates give null event time and hour.
    """
    return with_event_time(df, text_col).withColumns(
        {
            "label": F.col(flag_col).cast("int"),
            "domestic_str": F.col(domestic_col).cast("string"),
        }
    )


def drop_incomplete(df: DataFrame, columns=MODEL_INPUT_COLUMNS) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``columns``; other columns may be null."""
    return df.dropna(how="any", subset=list(columns))


def filter_flag(df: DataFrame, flag_col: str = "arrest") -> DataFrame:
    """Rows whose flag is true; false and null are dropped."""
    return df.where(F.col(flag_col))
