"""Declared schemas and readers for the incident tables.

Tables are stored as Parquet, one folder or file per table, under a base folder:
``{base}/{name}.parquet``.  Reading with a declared schema keeps types stable across exports
and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INCIDENTS_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("case_number", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("block", T.StringType()),
        T.StructField("iucr", T.StringType()),
        T.StructField("primary_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("location_description", T.StringType()),
        T.StructField("arrest", T.BooleanType()),
        T.StructField("domestic", T.BooleanType()),
        T.StructField("beat", T.IntegerType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("ward", T.IntegerType()),
        T.StructField("community_area", T.IntegerType()),
        T.StructField("fbi_code", T.StringType()),
        T.StructField("x_coordinate", T.DoubleType()),
        T.StructField("y_coordinate", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("updated_on", T.TimestampNTZType()),
    ]
)

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("incident_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("change_ts", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("arrest", T.BooleanType()),
        T.StructField("location_description", T.StringType()),
        T.StructField("primary_type", T.StringType()),
        T.StructField("district", T.IntegerType()),
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

IUCR_CODES_SCHEMA = T.StructType(
    [
        T.StructField("iucr", T.StringType()),
        T.StructField("primary_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("index_code", T.StringType()),
        T.StructField("fbi_code", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)

BEATS_SCHEMA = T.StructType(
    [
        T.StructField("beat", T.IntegerType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("sector", T.IntegerType()),
        T.StructField("ward", T.IntegerType()),
        T.StructField("community_area", T.IntegerType()),
    ]
)

DISTRICTS_SCHEMA = T.StructType(
    [
        T.StructField("district", T.IntegerType()),
        T.StructField("district_name", T.StringType()),
        T.StructField("station_address", T.StringType()),
        T.StructField("station_latitude", T.DoubleType()),
        T.StructField("station_longitude", T.DoubleType()),
        T.StructField("sworn_officers", T.IntegerType()),
    ]
)

SCHEMAS = {
    "incidents": INCIDENTS_SCHEMA,
    "incident_updates": UPDATES_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "iucr_codes": IUCR_CODES_SCHEMA,
    "beats": BEATS_SCHEMA,
    "districts": DISTRICTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables under one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def incidents(self) -> DataFrame:
        return self._read("incidents")

    @property
    def updates(self) -> DataFrame:
        return self._read("incident_updates")

    @property
    def feed_lines(self) -> DataFrame:
        return self._read("feed_lines")

    @property
    def iucr_codes(self) -> DataFrame:
        return self._read("iucr_codes")

    @property
    def beats(self) -> DataFrame:
        return self._read("beats")

    @property
    def districts(self) -> DataFrame:
        return self._read("districts")
