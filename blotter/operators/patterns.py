"""Patterns among incidents: near repeats, double reports, categories that occur together.

None of them joins all with all.  Rows only meet where a key says that they may be near: a cell of
space and time, a block with one letter changed, or a basket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import hours_between, ntz_to_instant
from blotter.functions.geo import EARTH_RADIUS_KM, haversine_km

MICROS_PER_HOUR = 3_600_000_000
CELL_KM = 1.0
SLACK_KM = 0.001  # far above the rounding error of coordinates in kilometres


def _micros(time: str) -> Column:
    return F.unix_micros(ntz_to_instant(time))


def near_repeats(events: DataFrame, max_km: float = 0.4, max_hours: int = 28 * 24) -> DataFrame:
    """For each event, ``earlier_nearby`` and ``hours_since_last``: others close by in the time before.

    ``events`` has unique ``incident_id``, ``event_time``, ``latitude`` and ``longitude``, none null.
    Positions are taken as points of a sphere and sorted into cubes of ``CELL_KM``, which works at
    any latitude.  An event looks for earlier ones in its own cube and period of ``max_hours``;
    earlier ones are sent to every cube within ``max_km`` of them, and to the next period.
    """
    lat, lon, radius = F.radians("latitude"), F.radians("longitude"), F.lit(EARTH_RADIUS_KM)
    axes = {"x": radius * F.cos(lat) * F.cos(lon), "y": radius * F.cos(lat) * F.sin(lon), "z": radius * F.sin(lat)}
    placed = events.select("incident_id", "event_time", "latitude", "longitude", _micros("event_time").alias("at"))
    period = F.floor(F.col("at") / (max_hours * MICROS_PER_HOUR))

    later = placed.withColumns({**{a: F.floor(v / CELL_KM) for a, v in axes.items()}, "period": period})
    earlier = placed.withColumn("period", F.explode(F.array(period, period + 1)))
    reach = max_km + SLACK_KM
    for axis, value in axes.items():
        cells = F.sequence(F.floor((value - reach) / CELL_KM), F.floor((value + reach) / CELL_KM))
        earlier = earlier.withColumn(axis, F.explode(cells))

    a, b = later.alias("a"), earlier.alias("b")
    gap = F.col("a.at") - F.col("b.at")
    distance = haversine_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    near = (gap > 0) & (gap <= max_hours * MICROS_PER_HOUR) & (distance <= max_km)
    for key in ("period", *axes):
        near = near & (F.col(f"a.{key}") == F.col(f"b.{key}"))
    return (
        a.join(b, near, "left")
        .groupBy("a.incident_id", "a.event_time")
        .agg(F.count("b.incident_id").alias("earlier_nearby"), F.max("b.event_time").alias("last"))
        .select("incident_id", "event_time", "earlier_nearby", hours_between("last", "event_time").alias("hours_since_last"))
    )


def one_letter_apart(texts: DataFrame, text: str) -> DataFrame:
    """``(text, near)``: each distinct value with itself and all that differ by one code point.

    Values meet at what is left without one of their code points.  Two that lack the same place are
    alike but for that place; one that is whole there is the other without a code point.  So every
    meeting is a match, and at most an alphabet of values meets at a place.
    """
    values = texts.select(F.col(text).alias("text")).distinct()
    t = F.col("text")
    shorter = F.transform(
        F.sequence(F.lit(0), F.char_length(t) - 1),
        lambda i: F.struct(F.concat(F.substring(t, F.lit(1), i), F.substring(t, i + 2, F.char_length(t))).alias("rest"), i.alias("place")),
    )
    whole = F.array(F.struct(t.alias("rest"), F.lit(-1).alias("place")))
    rests = values.select("text", F.inline(F.when(t == "", whole).otherwise(F.concat(whole, shorter))))
    a, b = rests.alias("a"), rests.alias("b")
    meet = (F.col("a.rest") == F.col("b.rest")) & (
        (F.col("a.place") == F.col("b.place")) | (F.least("a.place", "b.place") == -1)
    )
    return a.join(b, meet).select("a.text", F.col("b.text").alias("near")).distinct()


def double_reports(incidents: DataFrame, max_hours: int = 24) -> DataFrame:
    """Incidents that probably repeat an earlier one: ``double_of``, ``hours_apart`` and ``same_block``.

    ``incidents`` has unique ``incident_id``, ``event_time``, ``primary_type`` and ``block``, none
    null.  Each is sent to its own block and those one letter apart, and to its own and the next
    period of ``max_hours``.  Whatever precedes it at its own block and period is then the latest
    candidate, so no pairs are formed, and a busy block is split by time.
    """
    near = one_letter_apart(incidents, "block")
    period = F.floor(_micros("event_time") / (max_hours * MICROS_PER_HOUR))
    sent = (
        incidents.join(near, F.col("block") == F.col("text"))
        .withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
        .select("incident_id", "event_time", "primary_type", "block", "near", "later", (period + F.col("later")).alias("period"))
    )
    in_order = Window.partitionBy("primary_type", "near", "period").orderBy("event_time", "incident_id")
    before = F.lag(F.struct("incident_id", "event_time", "block")).over(in_order)
    hours = hours_between("before.event_time", "event_time")
    return (
        sent.withColumn("before", before)
        .where((F.col("near") == F.col("block")) & (F.col("later") == 0) & (hours <= max_hours))
        .select(
            "incident_id",
            F.col("before.incident_id").alias("double_of"),
            hours.alias("hours_apart"),
            (F.col("before.block") == F.col("block")).alias("same_block"),
        )
    )


def item_sets(baskets: DataFrame, min_baskets: int = 100) -> DataFrame:
    """Sets of two and three items that ``min_baskets`` or more baskets hold, with their ``lift``.

    ``baskets`` has ``items``, sorted and without repeats, and ``baskets``, how many are like that; it
    is read several times.  Columns are ``item_1`` to ``item_3``, the last null for a pair, then
    ``baskets`` and ``lift``.  Only items that are frequent themselves are combined.
    """
    total = baskets.agg(F.sum("baskets")).scalar()
    single = baskets.select("baskets", F.explode("items").alias("item")).groupBy("item").agg(F.sum("baskets").alias("n"))
    single = single.where(F.col("n") >= min_baskets)
    frequent = single.agg(F.collect_set("item")).scalar()

    def after(place: Column) -> Column:
        """The items behind a place, counted from 0."""
        return F.slice("items", place + 2, F.size("items"))

    found = baskets.select("baskets", F.array_intersect("items", frequent).alias("items"))
    found = found.select("*", F.posexplode("items").alias("i", "item_1"))
    found = found.select("*", F.posexplode(after(F.col("i"))).alias("j", "item_2"))
    third = F.concat(F.array(F.lit(None).cast("string")), after(F.col("i") + F.col("j") + 1))
    found = found.select("baskets", "item_1", "item_2", F.explode(third).alias("item_3"))
    found = found.groupBy("item_1", "item_2", "item_3").agg(F.sum("baskets").alias("baskets"))
    found = found.where(F.col("baskets") >= min_baskets)
    chance = F.lit(1.0)
    for i in (1, 2, 3):
        share = single.select(F.col("item").alias(f"_{i}"), (F.col("n") / total).alias(f"share_{i}"))
        found = found.join(share, F.col(f"item_{i}") == F.col(f"_{i}"), "left")
        chance = chance * F.coalesce(f"share_{i}", F.lit(1.0))
    return found.select("item_1", "item_2", "item_3", "baskets", (F.col("baskets") / total / chance).alias("lift"))
