import hashlib
import io
import zipfile

import pytest

from blotter.llm import warc_zip
from blotter.llm.warc_zip import Archive, archive_folder, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, digest string, first string"


def archived(spark, rows):
    pages = spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)
    return read_archives(write_archives(pages, archive_folder(pages))).collect()


def test_pages_come_back_whole(spark):
    long_page = "<p>" + "über 漢字\r\n\r\n" * 50_000
    rows = [(9, "http://a/ü x\r\ny", "a" * 100), (3, None, "a" * 100), (4, "u", "a" * 100), (5, "u", "b" * 99), (6, "u", "b" * 99)]
    rows += [(7, "u", None), (8, "u", ""), (None, "u", "a" * 100), (10, "u", long_page), (11, "u", "c" * 200), (11, "u", "c" * 200)]
    found = archived(spark, rows)
    html = {i: (h or "").encode() for i, _, h in rows}
    assert len(found) == len(rows)
    for r in found:
        page = html[r["page_id"]]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(page), hashlib.sha256(page).hexdigest())
        assert r["payload"] is None if r["record_type"] == "revisit" else bytes(r["payload"]) == page
    assert {r["page_id"]: r["refers_to"] for r in found if r["record_type"] == "revisit"} == {9: 3, 4: 3, None: 3}


def test_no_pages(spark):
    assert archived(spark, []) == []


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        archive.writestr("one", b"1" * 50)
        archive.writestr("two", b"2" * 70)
        archive.writestr("packed", b"3" * 70, zipfile.ZIP_DEFLATED)
    found = Archive(file, len(file.getvalue()))
    assert found.read(*found.place("two")) == b"2" * 70
    with pytest.raises(ValueError, match="compressed"):
        found.place("packed")


def test_damage_is_reported(spark):
    with pytest.raises(ValueError, match="not a ZIP file"):
        Archive(io.BytesIO(b"x" * 100), 100)
    data = warc_zip.record(1, "u", b"payload", "0" * 64, None, "2020-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="digest"):
        warc_zip.row(*warc_zip.parsed(next(warc_zip.records_in(data))))
