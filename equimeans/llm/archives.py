"""Web archives packaged as ZIP files, written and read in place.

A package holds stored (uncompressed) members: ``archive/data.warc.gz``, in
which every record is compressed on its own, and ``indexes/records.idx``, a line
``offset length`` for each record. A reader takes the members' places from the
ZIP directories and fetches ranges of records without unpacking anything.
"""

from __future__ import annotations

import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import accumulate, chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equimeans.llm.staging import stage
from equimeans.shipping import ship_package

#: Bytes of compressed records fetched at once.
RANGE_BYTES = 4 << 20

_INDEX, _ARCHIVE = "indexes/records.idx", "archive/data.warc.gz"


def with_revisits(pages: DataFrame, least: int = 1000) -> DataFrame:
    """Decide which pages are archived whole and which only refer to an equal one.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Of pages with equal
    payloads of at least ``least`` bytes, that with the largest ``page_id`` is
    archived; the others refer to it. Returns ``page_id, url, payload,
    payload_digest`` (SHA-1) and ``refers_to``. A null html is an empty payload.
    Rows that repeat a ``page_id`` are all archived or all refer to another.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha1("payload"))
    digests = pages.where((F.octet_length("payload") >= least) & F.col("page_id").isNotNull()).select("page_id", "payload_digest")
    copied = digests.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    copied = copied.where("least < refers_to").drop("least")
    revisits = digests.join(copied, "payload_digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()
    return pages.join(revisits, "page_id", "left")


def write_packages(records: DataFrame, folder: str) -> DataFrame:
    """Write rows of ``with_revisits`` as packages in a shared ``folder``; returns their ``path`` and ``records``.

    Each task writes one package under a new name. Packages of tasks that failed
    are not among the returned ones.
    """
    ship_package(records.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        path = f"{folder}/{uuid.uuid4().hex}.zip"
        store, name = _store(path)
        store.create_dir(name.rpartition("/")[0], recursive=True)
        index, at = [], 0
        with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
                for row in chain([first], rows):
                    record = _compressed(_record(row))
                    archive.write(record)
                    index.append(f"{at} {len(record)}\n")
                    at += len(record)
            with package.open(_INDEX, "w", force_zip64=True) as listed:
                listed.write("".join(index).encode())
        yield pa.record_batch({"path": pa.array([path]), "records": pa.array([len(index)], pa.int64())})

    return stage(records.mapInArrow(write, "path string, records long"), "packages")


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path in it; Hadoop's names for S3 mean S3."""
    scheme, colon, rest = path.partition("://")
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}{colon}{rest}")


def _compressed(data: bytes) -> bytes:
    return zlib.compress(data, 6, 31)


def _record(row: dict) -> bytes:
    """A response or revisit record; a revisit has the page's HTTP header but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n".encode()
    block = http if row["refers_to"] is not None else http + row["payload"]
    url = "".join(c if " " < c else f"%{ord(c):02X}" for c in row["url"] or "urn:unknown")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if row['refers_to'] is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{row['page_id']}>",
        f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if row["refers_to"] is not None:
        headers += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
        ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def locate(source: pa.NativeFile) -> tuple[int, list[tuple[int, int]]]:
    """Where a package's archive begins, and the offset and length of each record in it.

    The members come from the ZIP's central directory, ZIP64 fields included;
    each one's data begins behind its own header.
    """
    with zipfile.ZipFile(source) as package:
        member = package.getinfo(_ARCHIVE)
        if member.compress_type != zipfile.ZIP_STORED:
            raise ValueError(f"{_ARCHIVE} must be stored, not compressed")
        lines = package.read(_INDEX).split(b"\n")[:-1]
    source.seek(member.header_offset)
    name, extra = struct.unpack("<26x2H", source.read(30))
    return member.header_offset + 30 + name + extra, [tuple(map(int, line.split())) for line in lines]


def read_packages(packages: DataFrame) -> DataFrame:
    """Read every record of the packages at ``path``.

    Returns ``record_id``, ``record_type``, ``url``, ``payload`` (null in a
    revisit), ``payload_bytes`` and ``payload_digest`` of the full payload, and
    ``refers_to``. Large packages are read by many tasks, a range each.
    """
    ship_package(packages.sparkSession)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = _store(path)
                with store.open_input_file(name) as source:
                    start, records = locate(source)
                cut: dict[int, list[int]] = {}
                for offset, length in records:
                    cut.setdefault(offset // RANGE_BYTES, []).append(length)
                sizes = list(cut.values())
                starts = list(accumulate(map(sum, sizes), initial=start))[:-1]
                yield pa.record_batch(
                    {
                        "path": pa.array([path] * len(sizes), pa.string()),
                        "start": pa.array(starts, pa.int64()),
                        "sizes": pa.array(sizes, pa.list_(pa.int64())),
                    }
                )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, name = _store(part["path"])
                with store.open_input_file(name) as source:
                    data = source.read_at(sum(part["sizes"]), part["start"])
                at, rows = 0, []
                for size in part["sizes"]:
                    rows.append(parse_record(zlib.decompress(data[at : at + size], 31)))
                    at += size
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    found = packages.select("path").mapInArrow(ranges, "path string, start long, sizes array<long>")
    return found.repartition(F.col("path"), F.col("start")).mapInArrow(
        fetch,
        "record_id string, record_type string, url string, payload binary, payload_bytes long, "
        "payload_digest string, refers_to string",
    )


_RECORD = pa.schema(
    {
        "record_id": pa.string(), "record_type": pa.string(), "url": pa.string(), "payload": pa.binary(),
        "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.string(),
    }
)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _colon, value in pairs}


def parse_record(data: bytes) -> dict:
    """A record's fields, as ``read_packages`` returns them."""
    head, _end, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _end, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    revisit = warc["warc-type"] == "revisit"
    return {
        "record_id": warc["warc-record-id"].strip("<>"),
        "record_type": warc["warc-type"],
        "url": warc["warc-target-uri"],
        "payload": None if revisit else payload,
        "payload_bytes": int(_headers(http)["content-length"]) if revisit else len(payload),
        "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:"),
        "refers_to": warc["warc-refers-to"].strip("<>") if revisit else None,
    }
