"""CSV export ingest against a plain-Python parse, plus restart behaviour of the resumable job."""

import csv
import re

import pytest

from blotter.plans import ingest
from blotter.sources import feed
from blotter.sources.tables import read_table
from helpers import data_dir

INT = re.compile(r"^-?[0-9]+$")
DEC = re.compile(r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$")
STRUCT = re.compile(feed.RECORD_PATTERN.replace(r"\z", r"\Z"))


def _brute_force(rows):
    """Good (file, line) -> parsed fields, by Python's csv module and the ingest rules."""
    good = {}
    for file_name, line_no, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        if line_no == 1 or text == "" or not STRUCT.match(text):
            continue
        fields = next(csv.reader([text], quotechar='"', doublequote=True))
        if len(fields) != 18:
            continue
        f = [x if x != "" else None for x in fields]
        if f[0] is None or not INT.match(f[0]) or abs(int(f[0])) >= 2**63:
            continue
        if any(v is not None and v.lower() not in ("true", "false") for v in (f[8], f[9])):
            continue
        if any(v is not None and (not INT.match(v) or abs(int(v)) >= 2**31) for v in (f[10], f[11], f[12], f[13], f[15])):
            continue
        if any(v is not None and not DEC.match(v) for v in (f[16], f[17])):
            continue
        good[(file_name, line_no)] = (int(f[0]), f[1], f[2], f[5], f[7], None if f[8] is None else f[8].lower() == "true")
    return good


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_python_parse(spark, scale, scratch_dir):
    lines = read_table(spark, data_dir(scale), "feed_lines")
    want = _brute_force([(r.file_name, r.line_no, r.line) for r in lines.collect()])
    good, bad = ingest.ingest_lines(lines, scratch_dir)
    got = {
        (r.file_name, r.line_no): (r.incident_id, r.case_number, r.date_text, r.primary_type, r.location_description, r.arrest)
        for r in good.collect()
    }
    assert got == want
    total = lines.count()
    files = lines.select("file_name").distinct().count()
    assert good.count() + bad.count() + files == total


def test_inline_lines(spark, scratch_dir):
    header = feed.HEADER_LINE
    # made-up export lines for the test
    rows = [
        ("f.csv", 1, header),
        ("f.csv", 2, '7,AB1234567,01/02/2020 12:05:00 AM,001XX N A ST,0110,THEFT,"X ""q"", y","A, B, C",TRUE,false,111,1,2,3,06,2020,41.5,-87.6\r'),
        ("f.csv", 3, ""),
        ("f.csv", 4, "8,AB1,junk,B,0110,THEFT,D,L,Y,N,111,1,2,3,06,2020,41.5,-87.6"),
        ("f.csv", 5, '9,AB1,junk,B,0110,THEFT,"unbalanced,L,true,false,111,1,2,3,06,2020,41.5,-87.6'),
        ("f.csv", 6, "10,AB1,junk,B,0110,THEFT,D,L,true,false,111,1,2,3,06,2020,41.5,-87.6,extra"),
        ("f.csv", 7, "11,,,,,,,,,,,,,,,,,"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    good, bad = ingest.ingest_lines(lines, scratch_dir)
    g = {r.line_no: r for r in good.collect()}
    assert sorted(g) == [2, 7]
    r = g[2]
    assert (r.incident_id, r.description, r.location_description, r.arrest, r.domestic) == (7, 'X "q", y', "A, B, C", True, False)
    assert (r.hour, r.label, r.domestic_str, r.year) == (0, 1, "false", 2020)
    assert g[7].case_number is None and g[7].arrest is None and g[7].label is None
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {3: "empty", 4: "bad_flag", 5: "malformed_record", 6: "malformed_record"}
    audit = feed.file_audit(feed.classify_lines(lines)).first()
    assert (audit.lines, audit.header_ok, audit.empty, audit.good, audit.bad) == (7, True, 1, 2, 3)


def _key_rows(df):
    return sorted(tuple(r) for r in df.select("file_name", "line_no", "incident_id", "date_text").collect())


def test_resume_equals_uninterrupted(spark, scratch_dir):
    lines = read_table(spark, data_dir("sf0.1"), "feed_lines")
    once = ingest.resumable_ingest(spark, lines, scratch_dir + "/once")
    target = scratch_dir + "/resumed"

    class Stop(Exception):
        pass

    def crash():
        raise Stop

    # first run commits a part and stops; second crashes after writing but before committing
    ingest.resumable_ingest(spark, lines, target, rows_per_commit=lines.count() // 3, stop_after_commits=1)
    with pytest.raises(Stop):
        ingest.resumable_ingest(spark, lines, target, rows_per_commit=lines.count() // 3, before_commit=crash)
    final = ingest.resumable_ingest(spark, lines, target, rows_per_commit=lines.count() // 3)
    again = ingest.resumable_ingest(spark, lines, target, rows_per_commit=lines.count() // 3)
    assert _key_rows(final) == _key_rows(once) == _key_rows(again)
    assert final.count() == final.select("file_name", "line_no").distinct().count()
    q = ingest.committed_quarantine(spark, target)
    assert q.count() == q.select("file_name", "line_no").distinct().count()


def test_export_csv_file_round_trip(spark, scratch_dir):
    from blotter.sources.csv_files import read_export_csv

    # made-up export file for the test
    text = "\n".join(
        [
            feed.HEADER_LINE,
            '7,AB1234567,01/02/2020 12:05:00 AM,001XX N A ST,0110,THEFT,"X ""q"", y","A, B, C",true,false,111,1,2,3,06,2020,41.5,-87.6',
            "007,AB7654321,01/02/2020 12:05:00 PM,002XX N B ST,0110,BATTERY,D,STREET,false,true,,,,,08B,,,\r",
            "  ",
            "",
            '8,AB,junk,B,0110,THEFT,"open,L,true,false,1,1,1,1,06,2020,41.5,-87.6',
            "9,AB,junk,B,0110,THEFT,D,L,Y,false,1,1,1,1,06,2020,41.5,-87.6\r",
        ]
    )
    path = scratch_dir + "/export.csv"
    with open(path, "w") as fh:
        fh.write(text + "\n")
    found = read_export_csv(spark, path).collect()
    bad = [r for r in found if r.corrupt_record]
    assert sorted(r.corrupt_record[:2] for r in bad) == ["8,", "9,"] and not any(r.corrupt_record.endswith("\r") for r in bad)
    assert all(v is None for r in bad for c, v in r.asDict().items() if c not in ("file_name", "corrupt_record"))
    rows = sorted((r for r in found if not r.corrupt_record), key=lambda r: r.case_number)
    assert rows[0].incident_id == 7 and rows[0].description == 'X "q", y' and rows[0].location_description == "A, B, C"
    assert rows[0].arrest is True and rows[0].longitude == -87.6
    assert rows[1].incident_id == 7 and rows[1].beat is None and rows[1].domestic is True


def test_no_record_is_taken_for_a_header(spark, scratch_dir):
    from blotter.sources.csv_files import read_export_csv

    record = "{},AB,01/02/2020 12:05:00 AM,B,0110,THEFT,D,L,true,false,1,1,1,1,06,2020,41.5,-87.6"
    starts = {"blank": "", "spaces": "  ", "header": feed.HEADER_LINE, "other": "made up for the test"}
    for i, (name, first) in enumerate(starts.items()):
        with open(f"{scratch_dir}/{name}.csv", "w") as fh:
            fh.write("\n".join([first, *[record.format(10 * i + k) for k in range(3)], feed.HEADER_LINE]) + "\n")
    for size in ("128m", "100"):  # whole files, and files read in many parts
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found = read_export_csv(spark, scratch_dir).collect()
        assert sorted(r.incident_id for r in found if not r.corrupt_record) == [10 * i + k for i in range(4) for k in range(3)]
        assert [r.corrupt_record for r in found if r.corrupt_record] == [feed.HEADER_LINE] * 4
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_restart_reads_the_range_of_new_files(spark, scratch_dir):
    from blotter.plans.commits import CommitLog

    table = f"{scratch_dir}/lines.parquet"
    spark.range(1000).selectExpr("format_string('f%03d', id DIV 10) AS file_name", "id AS line_no", "'x' AS line").write.parquet(table)
    lines, log = spark.read.parquet(table), CommitLog(spark, f"{scratch_dir}/out")

    def write(part, folder):
        part.write.parquet(folder("lines"))
        return ["lines"]

    log.commit(lines.where("file_name NOT IN ('f050', 'f052')"), "file_name", write)
    (left,) = log.pending(lines, "file_name")
    assert {r[0] for r in left.select("file_name").distinct().collect()} == {"f050", "f052"} and left.count() == 20
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(file_name,f050)" in plan and "LessThanOrEqual(file_name,f052)" in plan
    parts = [sorted({r[0] for r in p.collect()}) for p in log.pending(lines, "file_name", rows_per_commit=10)]
    assert parts == [["f050"], ["f052"]]
