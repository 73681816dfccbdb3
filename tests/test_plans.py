"""Physical-plan checks: no Python in the data path, pruned scans, top-k without a full sort."""

import pytest

from blotter.plans import analytics, quality, reference, snapshots
from helpers import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    analytics.category_counts,
    analytics.location_hotspots,
    analytics.arrest_rate_by_type,
    analytics.type_hour_matrix,
    analytics.incident_analytics_report,
    analytics.report_lag_quantiles,
    analytics.approx_hotspot_counts,
    reference.incidents_with_codes,
    reference.station_distance_by_district,
    quality.parse_incident_time,
    quality.incident_null_report,
    snapshots.rolling_28_day_counts,
    snapshots.top_blocks_per_district,
    snapshots.arrest_status_changes,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_top_k_is_take_ordered(spark):
    plan = _plan(analytics.location_hotspots(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(analytics.yearly_trend(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<year:int>" in s for s in scans)


def test_filter_reaches_scan(spark):
    plan = _plan(analytics.arrested_incidents(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(arrest), EqualTo(arrest,true)]" in plan


def test_report_scans_incidents_once(spark):
    plan = _plan(analytics.incident_analytics_report(spark, data_dir("sf0.001")))
    # the five branches read one checkpointed aggregate instead of rescanning the table
    assert plan.count("FileScan parquet") <= 1
