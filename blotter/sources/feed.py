"""Raw CSV export lines: structural checks, typed parsing and a per-line classification.

Exports arrive as text lines ``(file_name, line_no, line)``; line 1 of each file is its header.
A record is good when it has exactly the 18 header fields (a double-quoted field may hold
commas, ``""`` inside it stands for one quote), its quotes balance, and each typed field is
empty or of its type.  Everything runs as column expressions: a regular expression checks the
structure, ``from_csv`` with a declared all-text schema splits the fields, and typed casts are
guarded by patterns, so no line is inferred and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.dates import parse_event_time

# Field names of the export header, in file order.
EXPORT_FIELDS = (
    "ID", "Case Number", "Date", "Block", "IUCR", "Primary Type", "Description",
    "Location Description", "Arrest", "Domestic", "Beat", "District", "Ward",
    "Community Area", "FBI Code", "Year", "Latitude", "Longitude",
)
HEADER_LINE = ",".join(EXPORT_FIELDS)

# Output column for each export field, in the same order.
FIELD_COLUMNS = (
    "incident_id", "case_number", "date_text", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "year", "latitude", "longitude",
)

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
RECORD_PATTERN = rf"^{_FIELD}(?:,{_FIELD}){{{len(EXPORT_FIELDS) - 1}}}\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
FLAG_PATTERN = r"^(?i:true|false)\z"

_TEXT_SCHEMA = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(len(EXPORT_FIELDS))])
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

INT_FIELDS = ("beat", "district", "ward", "community_area", "year")
DECIMAL_FIELDS = ("latitude", "longitude")
FLAG_FIELDS = ("arrest", "domestic")

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("incident_id", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in FIELD_COLUMNS[1:8]],
        T.StructField("arrest", T.BooleanType()),
        T.StructField("domestic", T.BooleanType()),
        *[T.StructField(c, T.IntegerType()) for c in ("beat", "district", "ward", "community_area")],
        T.StructField("fbi_code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("domestic_str", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Good records and the quarantine as one table, partitioned by ``kind``.
STORED_SCHEMA = T.StructType([*PARSED_SCHEMA.fields, *QUARANTINE_SCHEMA.fields[2:], T.StructField("kind", T.StringType())])


def _empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def _all_match(cols, pattern: str, cast: str | None = None) -> Column:
    ok = F.lit(True)
    for c in cols:
        v = F.col(c)
        check = v.rlike(pattern)
        if cast:
            check = check & v.try_cast(cast).isNotNull()
        ok = ok & (v.isNull() | check)
    return ok


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every input line with ``kind`` ('header', 'empty', 'good', 'bad'), ``reason`` and its text fields.

    A trailing carriage return is removed first.  Line 1 of a file is its header.  The parsed
    fields come out of ``inline``, a generator, so each line is split once however many checks
    read its fields.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = F.from_csv(F.col("text"), _TEXT_SCHEMA.simpleString(), _CSV_OPTIONS)
    split = lines.withColumn("text", text).select(
        "file_name", "line_no", "line", "text",
        F.col("text").rlike(RECORD_PATTERN).alias("_structured"),
        F.inline(F.array(fields)),
    )
    df = split.select(
        "file_name", "line_no", "line", "text", "_structured",
        *[_empty_to_null(F.col(f"f{i}")).alias(c) for i, c in enumerate(FIELD_COLUMNS)],
    )
    id_ok = F.col("incident_id").rlike(INTEGER_PATTERN) & F.col("incident_id").try_cast("bigint").isNotNull()
    df = df.withColumns(
        {
            "_id_ok": F.coalesce(id_ok, F.lit(False)),
            "_flags_ok": _all_match(FLAG_FIELDS, FLAG_PATTERN),
            "_ints_ok": _all_match(INT_FIELDS, INTEGER_PATTERN, "int"),
            "_decimals_ok": _all_match(DECIMAL_FIELDS, DECIMAL_PATTERN, "double"),
        }
    )
    reason = (
        F.when(F.col("line_no") == 1, F.lit(None).cast("string"))
        .when(F.col("text") == F.lit(""), F.lit("empty"))
        .when(~F.col("_structured"), F.lit("malformed_record"))
        .when(~F.col("_id_ok"), F.lit("bad_id"))
        .when(~F.col("_flags_ok"), F.lit("bad_flag"))
        .when(~F.col("_ints_ok"), F.lit("bad_integer"))
        .when(~F.col("_decimals_ok"), F.lit("bad_decimal"))
    )
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("text") == F.lit(""), F.lit("empty"))
        .when(
            F.col("_structured") & F.col("_id_ok") & F.col("_flags_ok") & F.col("_ints_ok") & F.col("_decimals_ok"),
            F.lit("good"),
        )
        .otherwise(F.lit("bad"))
    )
    return df.withColumns({"reason": reason, "kind": kind}).drop(
        "_structured", "_id_ok", "_flags_ok", "_ints_ok", "_decimals_ok"
    )


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line but headers once: ``kind``, typed incident columns, the original text and ``reason``.

    Incident columns mean something where ``kind`` is good; lines of any other kind are the
    quarantine.
    """
    # Headers are left out by their number: a condition on ``kind`` would make Spark check every line twice.
    typed = classify_lines(lines.where(~F.col("line_no").eqNullSafe(1))).select(
        "kind",
        "file_name",
        "line_no",
        F.col("incident_id").try_cast("bigint").alias("incident_id"),
        *FIELD_COLUMNS[1:8],
        *[(F.lower(F.col(c)) == F.lit("true")).alias(c) for c in FLAG_FIELDS],
        *[F.col(c).try_cast("int").alias(c) for c in ("beat", "district", "ward", "community_area")],
        "fbi_code",
        F.col("year").try_cast("int").alias("year"),
        *[F.col(c).try_cast("double").alias(c) for c in DECIMAL_FIELDS],
        F.when(F.col("kind") != "good", F.col("line")).alias("line"),
        "reason",
    )
    return (
        typed.withColumn("event_time", parse_event_time("date_text"))
        .withColumn("hour", F.hour("event_time"))
        .withColumn("label", F.col("arrest").cast("int"))
        .withColumn("domestic_str", F.col("domestic").cast("string"))
        .select(*STORED_SCHEMA.names)
    )


def good_records(stored: DataFrame) -> DataFrame:
    """Prepared incident rows of stored :func:`parsed_lines`."""
    return stored.where(F.col("kind") == "good").select(*PARSED_SCHEMA.names)


def quarantined(stored: DataFrame) -> DataFrame:
    """Empty and bad lines with file name, line number, original text and reason."""
    return stored.where(F.col("kind") != "good").select(*QUARANTINE_SCHEMA.names)


def file_audit(classified: DataFrame) -> DataFrame:
    """Per file: lines, header check, empty, good and bad line counts."""
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(
            F.bool_or(F.when(F.col("line_no") == 1, F.col("text") == F.lit(HEADER_LINE))), F.lit(False)
        ).alias("header_ok"),
        F.count_if(F.col("kind") == "empty").alias("empty"),
        F.count_if(F.col("kind") == "good").alias("good"),
        F.count_if(F.col("kind") == "bad").alias("bad"),
    )
