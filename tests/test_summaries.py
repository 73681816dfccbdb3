"""Report operators on tiny tables: null groups, the support threshold, empty input."""

import pytest

from blotter.operators import summaries
from blotter.sources.tables import INCIDENTS_SCHEMA


def _incidents(spark, rows):
    full = []
    for r in rows:
        row = {f.name: None for f in INCIDENTS_SCHEMA.fields}
        row.update(r)
        full.append(row)
    return spark.createDataFrame(full, INCIDENTS_SCHEMA)


def test_rates_with_null_arrests(spark):
    df = _incidents(spark, [{"primary_type": "A", "arrest": v} for v in (True, False, None)])
    overall = summaries.overall_rate(df).first()
    assert (overall.total_records, overall.arrest_records) == (3, 1)
    assert overall.rate_pct == pytest.approx(100 / 3)
    by_type = summaries.rate_by_key(df, min_records=1).first()
    assert (by_type.records, by_type.arrest_rate) == (3, 0.5)


def test_support_threshold_is_inclusive(spark):
    rows = [{"primary_type": "SMALL", "arrest": True}] * 99 + [{"primary_type": "BIG", "arrest": False}] * 100
    got = [r.primary_type for r in summaries.rate_by_key(_incidents(spark, rows), min_records=100).collect()]
    assert got == ["BIG"]


def test_null_groups(spark):
    rows = [
        {"primary_type": None, "location_description": None, "year": None},
        {"primary_type": "X", "location_description": "STREET", "year": 2020},
    ]
    df = _incidents(spark, rows)
    assert [r.primary_type for r in summaries.category_counts(df).collect()] == ["X", None]
    assert [r.year for r in summaries.yearly_trend(df).collect()] == [None, 2020]
    assert [r.hotspot for r in summaries.location_hotspots(df).collect()] == ["STREET"]
    assert [r.year for r in summaries.yearly_series(df).collect()] == [2020]


def test_ties_break_on_key(spark):
    rows = [{"location_description": p} for p in ("B", "A", "C", "C")]
    got = [(r.hotspot, r.records) for r in summaries.location_hotspots(_incidents(spark, rows), k=2).collect()]
    assert got == [("C", 2), ("A", 1)]


def test_empty_table(spark):
    df = _incidents(spark, [])
    assert summaries.row_count(df).first().rows == 0
    overall = summaries.overall_rate(df).first()
    assert (overall.total_records, overall.arrest_records, overall.rate_pct) == (0, 0, None)
