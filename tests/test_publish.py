"""Export files written for other readers: exact values, replacement of earlier files, failed runs."""

import datetime as dt
import glob

import pytest

from blotter.plans import publish
from blotter.sources.feed import FIELD_COLUMNS, HEADER_LINE
from blotter.sources.tables import INCIDENTS_SCHEMA


def _incidents(spark, rows):
    # made-up incidents for the test
    filled = {"updated_on": dt.datetime(2024, 1, 1), "block": "B", "iucr": "0110", "description": "D", "fbi_code": "06"}
    return spark.createDataFrame([{**dict.fromkeys(INCIDENTS_SCHEMA.names), **filled, **r} for r in rows], INCIDENTS_SCHEMA)


def _published(spark, out_dir):
    from blotter.sources.csv_files import read_export_csv

    rows = read_export_csv(spark, publish.published_path(spark, out_dir)).collect()
    assert not [r for r in rows if r.corrupt_record]
    return {r.incident_id: r for r in rows}


def test_values_survive_the_files(spark, scratch_dir):
    texts = ['a,b', 'say "x"', '"', '""', "back\\slash", "\\", '\\"', "  outer  ", " ", "\t", "#", "null", "é ", "a\nb\r\nc", ""]
    numbers = [0.0, -87.6, 1e-5, 4.9e-324, 1.7976931348623157e308, -1.2345678901234567e-7, 12345678.9, float("nan"), float("inf"), None]
    rows = [{"incident_id": i, "location_description": t, "case_number": t} for i, t in enumerate(texts)]
    rows += [{"incident_id": 100 + i, "latitude": n, "longitude": n, "arrest": i % 2 == 0} for i, n in enumerate(numbers)]
    publish.publish_incidents(spark, _incidents(spark, rows), scratch_dir)
    found = _published(spark, scratch_dir)
    assert len(found) == len(rows)
    for i, t in enumerate(texts):
        want = t.replace("\n", " ").replace("\r", " ") or None
        assert (found[i].location_description, found[i].case_number) == (want, want)
    assert [found[100 + i].latitude for i in range(len(numbers))] == [*numbers[:7], None, None, None]
    assert found[100].arrest is True and found[101].arrest is False and found[0].arrest is None


def test_files_are_replaced_whole_or_not_at_all(spark, scratch_dir, monkeypatch):
    many = _incidents(spark, [{"incident_id": i} for i in range(50)]).repartition(3)
    first = publish.publish_incidents(spark, many, scratch_dir)
    files = glob.glob(f"{first}/*.csv")
    assert len(files) == 3 and all(open(f).readline() == HEADER_LINE + "\n" for f in files)
    publish.publish_incidents(spark, many.where("incident_id < 20"), scratch_dir)
    assert sorted(_published(spark, scratch_dir)) == list(range(20))

    write = publish.write_export_csv
    monkeypatch.setattr(publish, "write_export_csv", lambda rows, path: write(rows.where("incident_id > 0"), path))
    with pytest.raises(ValueError):
        publish.publish_incidents(spark, many, scratch_dir)
    assert sorted(_published(spark, scratch_dir)) == list(range(20))


def test_no_incidents(spark, scratch_dir):
    publish.publish_incidents(spark, _incidents(spark, [{"incident_id": 1}]).where("false").select(*FIELD_COLUMNS), scratch_dir)
    assert _published(spark, scratch_dir) == {}


def test_lines_are_parsed_once(spark, monkeypatch, scratch_dir):
    _incidents(spark, [{"incident_id": i} for i in range(5)]).write.parquet(f"{scratch_dir}/incidents.parquet")
    reads, read = [], publish.read_export_csv
    monkeypatch.setattr(publish, "read_export_csv", lambda *a: reads.append(1) or read(*a))
    assert sorted(r.incident_id for r in publish.incident_csv_publish(spark, scratch_dir).collect()) == list(range(5))
    assert len(reads) == 1
