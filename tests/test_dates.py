"""Date-text parsing: exact form only, junk gives null, wall clock is never shifted."""

import datetime as dt

import pytest

from blotter.functions.dates import hours_between, instant_to_ntz, ntz_to_instant, parse_event_time
from pyspark.sql import functions as F

CASES = [
    ("01/02/2020 12:05:00 AM", dt.datetime(2020, 1, 2, 0, 5), 0),
    ("01/02/2020 12:05:00 PM", dt.datetime(2020, 1, 2, 12, 5), 12),
    ("01/02/2020 11:05:00 pm", dt.datetime(2020, 1, 2, 23, 5), 23),
    ("01/02/2020 11:05:00 Pm", dt.datetime(2020, 1, 2, 23, 5), 23),
    ("03/12/2023 02:30:00 AM", dt.datetime(2023, 3, 12, 2, 30), 2),
    ("02/29/2020 01:00:00 AM", dt.datetime(2020, 2, 29, 1, 0), 1),
    ("junk", None, None),
    ("", None, None),
    ("N/A", None, None),
    ("02/30/2020 01:00:00 AM", None, None),
    ("02/29/2021 01:00:00 AM", None, None),
    ("1/2/2020 1:05:00 AM", None, None),
    ("01/02/2020 13:05:00 PM", None, None),
    ("01/02/2020 00:05:00 AM", None, None),
    ("01/02/2020 12:60:00 AM", None, None),
    ("01/02/2020 12:05:60 AM", None, None),
    (" 01/02/2020 12:05:00 AM", None, None),
    ("01/02/2020 12:05:00 AM ", None, None),
    ("2020-01-02 12:05:00", None, None),
    ("13/02/2020 01:00:00 PM", None, None),
    (None, None, None),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    got = df.select("t", parse_event_time("t").alias("ts")).withColumn("h", F.hour("ts")).collect()
    for (text, want_ts, want_h), row in zip(CASES, got):
        assert row["ts"] == want_ts, text
        assert row["h"] == want_h, text


def test_parse_is_zone_free(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("03/12/2023 02:30:00 AM",)], "t string")
        row = df.select(parse_event_time("t").alias("ts")).first()
        assert row["ts"] == dt.datetime(2023, 3, 12, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_instant_round_trip_and_hours(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 3, 1, 30))], "a timestamp_ntz, b timestamp_ntz"
    )
    row = df.select(
        instant_to_ntz(ntz_to_instant("a")).alias("a2"), hours_between("a", "b").alias("h")
    ).first()
    assert row["a2"] == dt.datetime(2024, 1, 1, 0, 0)
    assert abs(row["h"] - 49.5) < 1e-12


def test_instants_ignore_session_daylight_saving(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame(
            [(dt.datetime(2025, 3, 9, 1, 0), dt.datetime(2025, 3, 9, 2, 30, 15, 123456))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        row = df.select(
            instant_to_ntz(ntz_to_instant("b")).alias("b2"),
            instant_to_ntz(F.window(ntz_to_instant("b"), "1 hour").start).alias("w"),
            hours_between("a", "b").alias("h"),
        ).first()
        assert row["b2"] == dt.datetime(2025, 3, 9, 2, 30, 15, 123456)
        assert row["w"] == dt.datetime(2025, 3, 9, 2, 0)
        assert row["h"] == pytest.approx(1.5 + 15.123456 / 3600, abs=1e-9)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
