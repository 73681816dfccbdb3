"""Jobs over small tables whose results are worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.operators import metrics
from blotter.plans import analytics, modelling, quality, reference, snapshots, store
from blotter.sources import feed
from blotter.sources.tables import SCHEMAS


def day(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture()
def folder(spark, scratch_dir):
    """Writes tables given as lists of dicts; columns left out are null."""

    def write(**tables):
        for name, rows in tables.items():
            schema = SCHEMAS[name]
            values = [tuple(row.get(c) for c in schema.names) for row in rows]
            spark.createDataFrame(values, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
        return scratch_dir

    return write


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def incident(incident_id, date="01/01/2024 01:00:00 PM", version="2024-02-01", **more):
    return {"incident_id": incident_id, "date_text": date, "updated_on": day(version), **more}


def test_update_batch_audit(spark, folder):
    def change(update_id, batch, incident_id=1, op="upsert", hours=1):
        at = day("2024-01-01")
        return {"update_id": update_id, "batch_id": batch, "incident_id": incident_id, "op": op, "change_ts": at,
                "received_at": at + dt.timedelta(hours=hours)}

    changes = [change(1, 0), change(1, 0), change(2, 0, op=" DELETE "), change(3, 0, op="merge", hours=48),
               change(4, 5, incident_id=9, op=None, hours=49), change(5, 5, hours=48.5)]
    base = folder(incidents=[incident(1), incident(1, version="2024-03-01")], incident_updates=changes)
    # batch, rows, updates, redelivered, late, unknown incident, bad operation
    assert rows(snapshots.update_batch_audit(spark, base)) == [(0, 4, 3, 1, 0, 0, 1), (5, 2, 2, 0, 2, 1, 1)]


def test_rolling_28_day_counts(spark, folder):
    days = ["01/01/2024", "01/01/2024", "01/28/2024", "01/29/2024", "03/01/2024"]
    table = [incident(i, f"{d} 11:59:59 PM", district=1) for i, d in enumerate(days)]
    table += [incident(10, "01/28/2024 12:00:00 AM", district=2), incident(11, "junk", district=1), incident(12)]
    table += [incident(4, "03/02/2024 01:00:00 AM", version="2024-05-01", district=1)]  # replaces 1 March
    found = rows(snapshots.rolling_28_day_counts(spark, folder(incidents=table)))
    assert [(d, str(when), n, total) for d, when, n, total in found] == [
        (1, "2024-01-01", 2, 2), (1, "2024-01-28", 1, 3), (1, "2024-01-29", 1, 2), (1, "2024-03-02", 1, 1),
        (2, "2024-01-28", 1, 1),
    ]


def test_monthly_type_counts_filled(spark, folder):
    table = [incident(1, "11/30/2023 01:00:00 AM", primary_type="A"), incident(2, "01/01/2024 01:00:00 AM", primary_type="A"),
             incident(3, "01/31/2024 01:00:00 AM", primary_type="A"), incident(4, "12/05/2023 01:00:00 AM", primary_type="B"),
             incident(5, "junk", primary_type="C")]
    found = analytics.monthly_type_counts_filled(spark, folder(incidents=table))
    assert sorted((r[0], str(r[1])[:7], r[2]) for r in found.collect()) == [
        ("A", "2023-11", 1), ("A", "2023-12", 0), ("A", "2024-01", 2),
        ("B", "2023-11", 0), ("B", "2023-12", 1), ("B", "2024-01", 0),
    ]


def test_station_distance_by_district(spark, folder):
    station = {"district": 1, "district_name": "One", "station_latitude": 41.0, "station_longitude": -87.0}
    table = [incident(1, district=1, latitude=42.0, longitude=-87.0), incident(2, district=1, latitude=41.0, longitude=-87.0),
             incident(3, district=1, latitude=0.0, longitude=0.0), incident(4, district=1), incident(5, district=7, latitude=41.0, longitude=-87.0)]
    found = reference.station_distance_by_district(spark, folder(incidents=table, districts=[station])).collect()
    assert len(found) == 1 and found[0]["district"] == 1
    # One degree of latitude is 111.19 km on a sphere of 6,371 km.
    assert {round(v, 1) for v in found[0].asDict().values() if isinstance(v, float)} == {55.6, 111.2}


def test_incident_version_report(spark, folder):
    table = [incident(1, arrest=False), incident(1, arrest=False), incident(1, version="2024-03-01", arrest=True), incident(2),
             incident(3, arrest=None), incident(3, version="2024-03-01", arrest=True)]
    assert rows(quality.incident_version_report(spark, folder(incidents=table))) == [(1, 3, 2, 1, True), (3, 2, 2, 0, False)]


def test_empty_incident_table_is_prepared(spark, folder):
    found = quality.prepare_incidents(spark, folder(incidents=[]))
    assert found.count() == 0 and dict(found.dtypes)["year"] == "int"


def test_years_that_are_all_null_keep_their_type(spark, folder):
    found = quality.prepare_incidents(spark, folder(incidents=[incident(1), incident(2)]))
    assert dict(found.dtypes)["year"] == "int" and found.count() == 2


def test_a_final_newline_is_no_date(spark, folder):
    table = [incident(1, "01/02/2020 11:05:00 PM\n"), incident(2, "01/02/2020 11:05:00 PM")]
    found = {r["incident_id"]: r["hour"] for r in quality.parse_incident_time(spark, folder(incidents=table)).collect()}
    assert found == {1: None, 2: 23}


def test_small_distinct_counts_are_exact(spark, folder):
    table = [incident(i, district=d, block=f"{d}-{i % 19}") for d in range(60) for i in range(38)]
    table += [incident(1, district=99), incident(1, block="x")]
    found = {r[0]: r[1] for r in analytics.approx_distinct_blocks_by_district(spark, folder(incidents=table)).collect()}
    assert found == {d: 19 for d in range(60)} | {99: 0, None: 1}


def test_metrics_of_counts(spark):
    # Scores 0.2, 0.6 and 0.6: of 3 * 4 pairs, 6 are in order, 4 are ties and 2 are not.
    counts = spark.createDataFrame([("m", 0.2, 3, 1), ("m", 0.6, 2, 1), ("m", 0.6, 2, 1), ("one", 0.9, 2, 2)], "model string, score double, n long, pos long")
    found = {r["model"]: r for r in metrics.metrics_of_counts(counts, ["model"]).collect()}
    m = found["m"]
    assert (m["tn"], m["fp"], m["fn"], m["tp"], m["n_scored"]) == (2, 2, 1, 2, 7)
    assert m["auc"] == pytest.approx((2 * 2 + 2 * 2 / 2 + 1 * 2 / 2) / 12) and found["one"]["auc"] is None
    assert metrics.metrics_of_counts(counts.limit(0), []).first()["n_scored"] == 0


def test_store_refresh(spark, folder):
    def line(file_name, line_no, text):
        return {"file_name": file_name, "line_no": line_no, "line": text}

    def export(incident_id, kind, arrest="false"):
        return f"{incident_id},C,01/02/2024 03:00:00 PM,B,1,{kind},D,STREET,{arrest},true,1,2,3,4,5,2024,1.0,2.0"

    lines = [line("b", 1, feed.HEADER_LINE), line("b", 2, export(1, "TABLE WINS")), line("b", 3, export(7, "OLD")),
             line("b", 4, export(7, "NEW")), line("a", 9, export(7, "OLDER")), line("b", 5, "broken"), line("b", 6, export(8, "GONE"))]
    at = day("2024-05-01")
    changes = [{"update_id": 1, "incident_id": 7, "op": "upsert", "change_ts": at, "received_at": at, "arrest": True},
               {"update_id": 2, "incident_id": 8, "op": "delete", "change_ts": at, "received_at": at},
               {"update_id": 3, "incident_id": 99, "op": "upsert", "change_ts": at, "received_at": at}]
    base = folder(incidents=[incident(1, primary_type="THEFT", district=4)], feed_lines=lines, incident_updates=changes)
    found = store.incident_store_refresh(spark, base).select("incident_id", "source", "primary_type", "arrest", "district", "changes")
    assert rows(found) == [(1, "table", "THEFT", None, 4, 0), (7, "export", "NEW", True, 2, 1)]


def test_store_base_sorts_incidents_once(spark):
    first, second = day("2024-01-01"), day("2024-02-01")
    table = [(1, first, "2023"), (1, second, "2024"), (2, first, "2022")]
    lines = [("z", 9, 1, "2020"), ("a", 7, 3, "2019"), ("b", 2, 3, "2018"), ("b", 3, 3, None)]
    others = {c: F.lit(None).cast(t) for c, t in (("domestic", "boolean"), ("year", "int"), ("arrest", "boolean"),
                                                  ("location_description", "string"), ("primary_type", "string"), ("district", "int"))}
    incidents = spark.createDataFrame(table, "incident_id long, updated_on timestamp_ntz, date_text string").withColumns(others)
    exported = spark.createDataFrame(lines, "file_name string, line_no long, incident_id long, date_text string").withColumns(others)
    base = store.store_base(incidents, exported)
    assert rows(base.select("incident_id", "source", "date_text")) == [(1, "table", "2024"), (2, "table", "2022"), (3, "export", None)]
    # A join would hold several sorted copies of the same incidents in the memory of one task.
    plan = base._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_snapshot_reports_read_the_columns_in_use(spark, folder):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    base = folder(incidents=[incident(1, district=1, block="b")], incident_updates=[])
    used = {
        snapshots.top_blocks_per_district: {"incident_id", "updated_on", "district", "block"},
        snapshots.grid_hotspots: {"incident_id", "updated_on", "latitude", "longitude", "arrest"},
        snapshots.rolling_28_day_counts: {"incident_id", "updated_on", "district", "date_text"},
        snapshots.arrest_status_changes: {"incident_id", "updated_on", "arrest", "date_text"},
    }
    for job, columns in used.items():
        plan = job(spark, base)._jdf.queryExecution().executedPlan().toString()
        scans = [x.split("ReadSchema: struct<")[1] for x in plan.splitlines() if "incidents.parquet" in x]
        read = [{c.split(":")[0] for c in scan.split(">")[0].split(",")} for scan in scans]
        assert read == [columns], job.__name__


def test_scorers_read_incidents_once(spark, folder, monkeypatch):
    reads = []
    original = modelling.split_rows
    monkeypatch.setattr(modelling, "split_rows", lambda *a: reads.append(1) or original(*a))
    table = [incident(i, district=i % 3, primary_type="AB"[i % 2], arrest=i % 5 == 0, domestic=i % 7 == 0) for i in range(2000)]
    found = modelling.baseline_scorer_comparison(spark, folder(incidents=table)).collect()
    assert len(found) == 3 and len(reads) == 1
