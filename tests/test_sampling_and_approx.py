"""Keyed sampling laws and the error bounds of the approximate aggregates."""

import pytest
from pyspark.sql import functions as F

from blotter.operators import approx, sampling
from blotter.plans import analytics, modelling
from blotter.sources.tables import read_table
from helpers import data_dir


def test_keyed_sample_ignores_partitioning(spark):
    base = data_dir("sf0.01")
    complete = modelling.complete_rows(spark, base)
    one = sampling.keyed_split(sampling.keyed_sample(complete.coalesce(1)))
    many = sampling.keyed_split(sampling.keyed_sample(complete.repartition(13, "hour")))
    key = ["incident_id", "updated_on", "split"]
    assert sorted(one.select(*key).collect()) == sorted(many.select(*key).collect())
    # every version of one incident shares the draw
    per_id = one.groupBy("incident_id").agg(F.countDistinct("split").alias("k"))
    assert per_id.where("k > 1").count() == 0
    counts = {r.stage: r.rows for r in modelling.split_row_counts(spark, base).collect()}
    assert counts["train"] + counts["test"] == counts["sample"] <= counts["complete"] <= counts["all"]
    ids = complete.select("incident_id").distinct().count()
    sampled_ids = one.select("incident_id").distinct().count()
    assert 0.03 < sampled_ids / ids < 0.07


def _exact_distinct(df, group, value):
    return {r[0]: r[1] for r in df.groupBy(group).agg(F.countDistinct(value)).collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_bounds(spark, scale):
    inc = read_table(spark, data_dir(scale), "incidents")
    for fn, group, value, col in (
        (analytics.approx_distinct_blocks_by_district, "district", "block", "approx_blocks"),
        (analytics.approx_distinct_incidents_by_type, "primary_type", "incident_id", "approx_incidents"),
    ):
        exact = _exact_distinct(inc, group, value)
        got = {r[0]: r[col] for r in fn(spark, data_dir(scale)).collect()}
        assert set(got) == set(exact)
        for k, n in exact.items():
            if n < 20:
                assert got[k] == n
            else:
                assert abs(got[k] - n) <= 0.05 * n


def test_approx_hotspots_within_bounds(spark):
    inc = read_table(spark, data_dir("sf0.01"), "incidents").where(F.col("location_description").isNotNull())
    n = inc.count()
    exact = {r[0]: r[1] for r in inc.groupBy("location_description").count().collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    got = {r.hotspot: r.approx_records for r in analytics.approx_hotspot_counts(spark, data_dir("sf0.01")).collect()}
    assert len(got) == 10
    for place, est in got.items():
        assert abs(est - exact[place]) <= 0.001 * n
        assert exact[place] >= tenth - 0.002 * n
    for place, c in exact.items():
        if c > tenth + 0.002 * n:
            assert place in got


def test_lag_quantiles_ordered_and_close(spark):
    base = data_dir("sf0.01")
    q = analytics.report_lag_quantiles(spark, base).collect()
    assert q
    from blotter.functions.dates import hours_between
    from blotter.operators.prepare import prepare_incidents

    lags = (
        prepare_incidents(read_table(spark, base, "incidents"))
        .where(F.col("event_time").isNotNull() & F.col("year").isNotNull())
        .select("year", hours_between("event_time", "updated_on").alias("lag"))
    )
    by_year = {}
    for r in lags.collect():
        by_year.setdefault(r.year, []).append(r.lag)
    for row in q:
        values = sorted(by_year[row.year])
        assert row.rows == len(values)
        assert row.p50 <= row.p90 <= row.p99
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = values.index(v) + 1
            hi = len(values) - values[::-1].index(v)
            target = p * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_approx_top_values_inline(spark):
    rows = [("A",)] * 5 + [("B",)] * 3 + [("C",)] * 3 + [(None,)] * 9
    df = spark.createDataFrame(rows, "location_description string")
    got = [(r.hotspot, r.approx_records) for r in approx.approx_top_values(df, "location_description", 2).collect()]
    assert got == [("A", 5), ("B", 3)]
