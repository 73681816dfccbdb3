"""Joins between incidents and the fixed dictionaries (offence codes, beats, districts).

The dictionaries are small and fixed in size, so Spark's size-checked automatic broadcast
(``spark.sql.autoBroadcastJoinThreshold``) sends them to every task and the large incident side
is never shuffled for these joins.  Where only an aggregate is needed, incidents are aggregated
first and the join runs on the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import haversine_km
from blotter.operators.summaries import flag_count, flag_rate


def attach_codes(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Each incident row with its offence-code entry; ``code_known`` flags an exact match.

    ``iucr`` is unique in the dictionary, so rows are neither dropped nor multiplied.
    """
    c = codes.select(
        F.col("iucr").alias("_code"),
        F.col("primary_type").alias("code_type"),
        F.col("description").alias("code_description"),
        "index_code",
        "active",
    )
    return (
        incidents.join(c, incidents["iucr"] == c["_code"], "left")
        .withColumn("code_known", F.col("_code").isNotNull())
        .drop("_code")
    )


def unknown_codes(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes used by incidents but absent from the dictionary, with rows and distinct incidents."""
    return (
        incidents.join(codes.select("iucr"), "iucr", "left_anti")
        .groupBy("iucr", "incident_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("iucr")
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("incidents"))
    )


def index_offence_counts(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows and arrests per stored year and index class of the incident's code."""
    return (
        attach_codes(incidents.select("iucr", "year", "arrest"), codes)
        .groupBy("year", "index_code")
        .agg(F.count(F.lit(1)).alias("rows"), flag_count("arrest").alias("arrests"))
    )


def district_summary(incidents: DataFrame, districts: DataFrame) -> DataFrame:
    """Per district value in incidents: name, officers, workload, arrest rate, rows per officer."""
    agg = incidents.groupBy("district").agg(
        F.count(F.lit(1)).alias("records"),
        flag_count("arrest").alias("arrests"),
        flag_rate("arrest").alias("arrest_rate"),
    )
    d = districts.select(F.col("district").alias("_d"), "district_name", "sworn_officers")
    return agg.join(d, agg["district"] == d["_d"], "left").select(
        "district",
        "district_name",
        "sworn_officers",
        "records",
        "arrests",
        "arrest_rate",
        F.try_divide(F.col("records").cast("double"), F.col("sworn_officers").cast("double")).alias("per_officer"),
    )


def beat_district_mismatch(incidents: DataFrame, beats: DataFrame) -> DataFrame:
    """Incident rows whose district differs from the district owning their beat."""
    b = beats.select(F.col("beat").alias("_beat"), F.col("district").alias("beat_district"))
    return (
        incidents.where(F.col("beat").isNotNull() & F.col("district").isNotNull())
        .join(b, F.col("beat") == F.col("_beat"), "inner")
        .where(F.col("district") != F.col("beat_district"))
        .select("incident_id", "updated_on", "beat", "district", "beat_district")
    )


def orphan_references(incidents: DataFrame, beats: DataFrame, districts: DataFrame) -> DataFrame:
    """Rows per non-null beat or district value that the dictionaries do not hold."""

    def orphans(col: str, dictionary: DataFrame, kind: str) -> DataFrame:
        return (
            incidents.select(col)
            .where(F.col(col).isNotNull())
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("rows"))
            .join(dictionary.select(col), col, "left_anti")
            .select(F.lit(kind).alias("kind"), F.col(col).alias("value"), "rows")
        )

    return orphans("beat", beats, "beat").unionByName(orphans("district", districts, "district"))


def station_distance(incidents: DataFrame, districts: DataFrame) -> DataFrame:
    """Mean and maximum great-circle distance (km) from incidents to their district's station."""
    d = districts.select(F.col("district").alias("_d"), "station_latitude", "station_longitude")
    located = incidents.where(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    )
    dist = haversine_km(
        F.col("latitude"), F.col("longitude"), F.col("station_latitude"), F.col("station_longitude")
    )
    return (
        located.join(d, F.col("district") == F.col("_d"), "inner")
        .select("district", dist.alias("km"))
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("km").alias("mean_km"), F.max("km").alias("max_km"))
    )
