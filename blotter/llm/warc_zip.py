"""Web archives packed in ZIP files, written by tasks and read back by byte ranges.

An archive holds one WARC file, each record compressed on its own, and an index with the place of
every record.  Both are stored in the ZIP file as they are.  So a reader only needs the directory
at the end of the ZIP file and the index to read any record by its range; nothing is unpacked.

Archives lie in a folder that all executors reach, on any store that pyarrow can open.  A task that
runs again writes another archive, and only those of finished tasks are listed in the result.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import stored
from blotter.plans.common import output_dir

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/index.cdxj"
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
SPAN_BYTES = 4 << 20
SPANS_A_TASK = 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# ZIP structures: signature, layout after it, and the number that means "see the ZIP64 field".
END_OF_DIRECTORY = b"PK\x05\x06", struct.Struct("<4H2LH")
ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<LQL")
ZIP64_END = b"PK\x06\x06", struct.Struct("<Q2H2L4Q")
DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<6H3L5H2L")
LOCAL_ENTRY = b"PK\x03\x04", struct.Struct("<5H3L2H")
IN_ZIP64, ZIP64_FIELD = 0xFFFFFFFF, 1


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record: a response, or a revisit of page ``refers_to`` without the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="/:?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "X-Page-ID": page_id,
        "X-Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def parsed(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of an uncompressed record."""

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def records_in(data: bytes) -> Iterator[bytes]:
    """Uncompressed records of consecutive compressed ones."""
    while data:
        unpacker = zlib.decompressobj(wbits=31)
        yield unpacker.decompress(data)
        data = unpacker.unused_data


class Archive:
    """Members of a ZIP file, found through its directory and read by range."""

    def __init__(self, file, size: int):
        self.file = file
        at, entries = self._directory(size)
        self.members: dict[str, tuple[int, int, int]] = {}
        position = 0
        while position < len(entries):
            position = self._entry(entries, position, at)

    def read(self, offset: int, length: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(length)

    def _directory(self, size: int) -> tuple[int, bytes]:
        """Where the central directory lies, and its bytes."""
        start = max(0, size - (1 << 16) - 42)
        tail = self.read(start, size - start)
        if (at := tail.rfind(END_OF_DIRECTORY[0])) < 0:
            raise ValueError("not a ZIP file: it has no end-of-directory record")
        *_, length, offset, _ = END_OF_DIRECTORY[1].unpack_from(tail, at + 4)
        if at >= 20 and tail[at - 20 : at - 16] == ZIP64_LOCATOR[0]:
            _, end, _ = ZIP64_LOCATOR[1].unpack_from(tail, at - 16)
            *_, length, offset = ZIP64_END[1].unpack(self.read(end + 4, ZIP64_END[1].size))
        return offset, self.read(offset, length)

    def _entry(self, entries: bytes, at: int, directory: int) -> int:
        """Note one member; where the next entry starts."""
        if entries[at : at + 4] != DIRECTORY_ENTRY[0]:
            raise ValueError(f"damaged ZIP directory at byte {directory + at}")
        (_, _, _, method, _, _, _, packed, size, n_name, n_extra, n_comment, _, _, _, offset) = DIRECTORY_ENTRY[1].unpack_from(
            entries, at + 4
        )
        name_at = at + 4 + DIRECTORY_ENTRY[1].size
        extra = entries[name_at + n_name : name_at + n_name + n_extra]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<2H", extra)
            if kind == ZIP64_FIELD:  # holds only the numbers that didn't fit, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                size, packed, offset = (next(wide) if x == IN_ZIP64 else x for x in (size, packed, offset))
            extra = extra[4 + length :]
        self.members[entries[name_at : name_at + n_name].decode()] = method, size, offset
        return name_at + n_name + n_extra + n_comment

    def place(self, name: str) -> tuple[int, int]:
        """Offset and length of a stored member's bytes."""
        method, size, offset = self.members[name]
        if method != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed and can't be read by range")
        local = self.read(offset, 4 + LOCAL_ENTRY[1].size)
        n_name, n_extra = LOCAL_ENTRY[1].unpack_from(local, 4)[-2:]
        return offset + len(local) + n_name + n_extra, size


def opened(path: str):
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record per row of ``pages`` and return the ``path`` of each archive.

    Of rows with equal payloads of at least 100 bytes the one with the smallest id is a response
    and the others revisit it; a null id counts as the largest.  A null page is an empty one.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in source for row in zip(*(column.to_pylist() for column in batch.columns)))
        row = next(rows, None)
        while row is not None:
            path, index, size = f"{folder}/{uuid.uuid4().hex}.wacz", io.BytesIO(), 0
            store, inner = fs.FileSystem.from_uri(path)
            with store.open_output_stream(inner) as out, zipfile.ZipFile(out, "w") as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and size < ARCHIVE_BYTES:
                        data = record(*row, date)
                        index.write(json.dumps({"id": row[0], "offset": size, "length": len(data)}).encode() + b"\n")
                        size += member.write(data)
                        row = next(rows, None)
                archive.writestr(INDEX, index.getvalue())
            yield pa.RecordBatch.from_pydict({"path": [path]})

    payload = F.coalesce(html_col, F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    repeated = (
        rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    # Both sides are plain exchanges, so Spark can split the rows of a payload that many pages share.
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    records = rows.join(stored(repeated, "warc"), "digest", "left").select("id", "url", "payload", "digest", refers_to)
    store, inner = fs.FileSystem.from_uri(folder)
    store.create_dir(inner)
    return stored(records.mapInArrow(batches, "path string"), "warc")


def spans_of(path: str) -> Iterator[tuple[int, int]]:
    """Offset and length of runs of records in an archive, of about ``SPAN_BYTES`` each."""
    with opened(path) as file:
        archive = Archive(file, file.size())
        start, _ = archive.place(RECORDS)
        first = end = 0
        for line in archive.read(*archive.place(INDEX)).splitlines():
            entry = json.loads(line)
            if end - first >= SPAN_BYTES:
                yield start + first, end - first
                first = end
            end = entry["offset"] + entry["length"]
        if end > first:
            yield start + first, end - first


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives at ``path``: one row with its fields and payload each.

    Length and digest of a response are those of the payload read; a revisit has no payload and
    names those of the page that it refers to.
    """

    def spans(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found = [(path, *span) for path in batch.column("path").to_pylist() for span in spans_of(path)]
            yield pa.RecordBatch.from_pylist([dict(zip(("path", "offset", "length"), x)) for x in found], span_schema)

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for span in batch.to_pylist():
                with opened(span["path"]) as file:
                    file.seek(span["offset"])
                    found = [row(*parsed(data)) for data in records_in(file.read(span["length"]))]
                yield pa.RecordBatch.from_pylist(found, row_schema)

    span_schema = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
    row_schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("payload", pa.binary()),
        ]
    )
    # The rows are tiny but what they name is not, so their number decides how many tasks there are.
    one_each = archives.repartition(max(1, archives.count()), "path")
    places = stored(one_each.mapInArrow(spans, "path string, offset long, length long"), "warc")
    return places.repartition(max(1, places.count() // SPANS_A_TASK), "path", "offset").mapInArrow(
        rows,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary",
    )


def row(warc: dict[str, str], http: dict[str, str], payload: bytes) -> dict:
    number = {k: int(warc[k]) if k in warc else None for k in ("X-Page-ID", "X-Refers-To-Page-ID")}
    declared = re.sub("^sha256:", "", warc["WARC-Payload-Digest"])
    response = warc["WARC-Type"] == "response"
    digest = hashlib.sha256(payload).hexdigest() if response else declared
    if digest != declared:
        raise ValueError(f"the payload of page {number['X-Page-ID']} doesn't match its digest")
    return {
        "page_id": number["X-Page-ID"],
        "url": warc.get("WARC-Target-URI"),
        "record_type": warc["WARC-Type"],
        "refers_to": number["X-Refers-To-Page-ID"],
        "payload_bytes": len(payload) if response else int(http["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if response else None,
    }


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives below the shared checkpoint folder."""
    return output_dir(pages.sparkSession, "archives")
