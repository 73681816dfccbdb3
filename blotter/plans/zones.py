"""Patrol zones proposed from where incidents happen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import changes
from blotter.operators.zones import ZONE_SCHEMA, fit_zones, located
from blotter.plans.common import output_dir, tables, write_table


def patrol_zone_proposal(spark: SparkSession, base_dir: str) -> DataFrame:
    """As many patrol zones as there are districts, each around the mean point of its incidents.

    The search starts from the middle of each present district, so the proposal never has incidents
    farther from their centres, by the sum of squares, than the districts have.  Incidents at one
    point are counted once, and only these counts are read again while centres move.
    """
    t = tables(spark, base_dir)
    current = located(changes.current_snapshot(t.incidents, ["district", "x_coordinate", "y_coordinate"]))
    counts = current.groupBy("district", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"))
    by_district = write_table(counts.agg(F.count("*").alias("n")), output_dir(spark, "incident_points"))
    points = write_table(by_district.groupBy("x", "y").agg(F.sum("n").alias("n")), output_dir(spark, "incident_points"))
    zones = min(t.districts.count(), points.count())
    if not zones:
        return spark.createDataFrame([], ZONE_SCHEMA)
    middle = [F.sum(F.col(c) * F.col("n")) / F.sum("n") for c in ("x", "y")]
    present = by_district.join(t.districts.select("district"), "district", "left_semi").groupBy("district").agg(*middle)
    start = [(r[1], r[2]) for r in present.orderBy("district").collect()]
    return spark.createDataFrame(fit_zones(points, start, zones), ZONE_SCHEMA)
