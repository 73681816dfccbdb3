"""Zones drawn around where things happen: every point belongs to the nearest of a few centres."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZONE_SCHEMA = "zone int, centre_x double, centre_y double, incidents bigint, mean_distance double"
SUMS = "zone int, n long, sum_x double, sum_y double, sum_distance double, square double, x double, y double"

Point = tuple[float, float]


def located(df: DataFrame, x: str = "x_coordinate", y: str = "y_coordinate") -> DataFrame:
    """Rows with usable plane coordinates: present, finite and not both 0."""
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")) for c in (x, y)]
    return df.where(finite[0] & finite[1] & ~((F.col(x) == 0) & (F.col(y) == 0)))


def _sums(centres: list[Point]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums over the points of each zone, and its farthest point, for every batch of ``x``, ``y`` and ``n``."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            x, y, n = (batch.column(c).to_numpy() for c in ("x", "y", "n"))
            squares = np.stack([(x - cx) ** 2 + (y - cy) ** 2 for cx, cy in centres])
            zone = squares.argmin(axis=0)
            square = squares[zone, np.arange(len(x))]
            order = np.lexsort((y, x, square, zone))
            last = order[np.flatnonzero(np.diff(zone[order], append=-1))]
            total = lambda values: np.bincount(zone, values, len(centres))[zone[last]]
            sums = [total(n).astype(np.int64), total(n * x), total(n * y), total(n * np.sqrt(square))]
            columns = [zone[last].astype(np.int32), *sums, square[last], x[last], y[last]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in SUMS.split(", ")])

    return batches


def _assigned(points: DataFrame, centres: list[Point]) -> list:
    """Size, mean point, mean distance and farthest point of every zone that has points."""
    return points.select("x", "y", "n").mapInArrow(_sums(centres), SUMS).groupBy("zone").agg(
        F.sum("n").alias("n"),
        (F.sum("sum_x") / F.sum("n")).alias("x"),
        (F.sum("sum_y") / F.sum("n")).alias("y"),
        (F.sum("sum_distance") / F.sum("n")).alias("distance"),
        F.max(F.struct("square", "x", "y")).alias("farthest"),
    ).collect()


def fit_zones(points: DataFrame, start: list[Point], zones: int, tolerance: float = 10.0) -> list[tuple]:
    """Centres for ``zones`` zones as rows of ``ZONE_SCHEMA``, improved from ``start``.

    ``points`` has distinct ``x`` and ``y`` with the number ``n`` of incidents there, and at least
    ``zones`` rows.  Centres move to the mean of their zone until none is farther than ``tolerance``
    from it.  No move adds to the sum of squared distances, so the result is never worse than
    ``start``.  A centre that is missing, or has lost all its points, goes to the point that is
    farthest from its own centre.  Only one row for each zone reaches the driver.
    """
    centres = start[:zones] or [tuple(points.select("x", "y").first())]
    while True:
        found = _assigned(points, centres)
        means = [(r["x"], r["y"]) for r in found]
        if len(found) == zones and all(math.dist(centres[r["zone"]], m) <= tolerance for r, m in zip(found, means)):
            return [(i, *centres[r["zone"]], r["n"], r["distance"]) for i, r in enumerate(found)]
        if len(found) == zones:
            centres = means
        else:
            far = sorted((r["farthest"] for r in found if r["farthest"]["square"] > 0), reverse=True)
            centres = [centres[r["zone"]] for r in found] + [(p["x"], p["y"]) for p in far[: zones - len(found)]]
