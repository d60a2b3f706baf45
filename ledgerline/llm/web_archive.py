"""Writes pages as WARC archives with an index, and reads selected records back by byte range.

Every record is a gzip member of its own. The index has its file, offset, length, URL and payload
digest, so a reader opens only the files it needs, and fetches neighbouring records in one read.
Archives are written and read by the tasks themselves, through any file system that pyarrow knows.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import written

# Shorter payloads are stored each time: a reference would take about as much room.
LEAST_SHARED = 100
# Records with a smaller gap between them are fetched together, up to the size of one read.
GAP, READ = 1 << 16, 1 << 24
_END = b"\r\n"
_PROFILE = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, url string, file string, offset long, length long, payload_digest string"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; Hadoop writes local ones with a single slash."""
    local = folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder if local == folder and "://" in folder else "file:///" + local.lstrip("/"))


def _head(lines: dict[bytes, bytes | None], first: bytes) -> bytes:
    return _END.join([first, *(name + b": " + value for name, value in lines.items() if value is not None)]) + 2 * _END


def _name(page_id: int | None) -> bytes:
    return b"<urn:page:%s>" % (b"" if page_id is None else str(page_id).encode())


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One uncompressed record. A revisit keeps the HTTP head, with the payload's length, and no payload."""
    revisit = refers_to is not None
    block = _head({b"Content-Type": b"text/html; charset=utf-8", b"Content-Length": str(len(payload)).encode()}, b"HTTP/1.1 200 OK")
    block += b"" if revisit else payload
    return _head(
        {
            b"WARC-Type": b"revisit" if revisit else b"response",
            b"WARC-Record-ID": _name(page_id),
            b"WARC-Date": date.encode(),
            b"WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]").encode(),
            b"WARC-Payload-Digest": b"sha256:" + digest.encode(),
            b"WARC-Refers-To": _name(refers_to) if revisit else None,
            b"WARC-Profile": _PROFILE if revisit else None,
            b"Content-Type": b"application/http; msgtype=response",
            b"Content-Length": str(len(block)).encode(),
        },
        b"WARC/1.1",
    ) + block + 2 * _END


def parsed(data: bytes) -> tuple[int | None, str, int | None, int, str, bytes | None]:
    """Page, record type, page referred to, payload length and digest, and payload of a record."""
    head, block = data.split(2 * _END, 1)
    fields = dict(line.split(b": ", 1) for line in head.split(_END)[1:])
    http, payload = block[: int(fields[b"Content-Length"])].split(2 * _END, 1)
    length = int(dict(line.split(b": ", 1) for line in http.split(_END)[1:])[b"Content-Length"])
    page, source = (int(text) if text else None for text in (fields.get(n, b"<urn:page:>")[10:-1] for n in (b"WARC-Record-ID", b"WARC-Refers-To")))
    digest = fields[b"WARC-Payload-Digest"].removeprefix(b"sha256:").decode()
    if source is None and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"the payload of page {page} doesn't match its digest")
    return page, fields[b"WARC-Type"].decode(), source, length, digest, None if source is not None else payload


def _with_sources(pages: DataFrame) -> DataFrame:
    """Each page with its payload, digest and, for a repeated payload, the page that stores it."""
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = written(
        rows.where(F.octet_length("payload") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    return rows.join(first, "digest", "left").select("page_id", "url", "payload", "digest", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to new archives in ``folder``; returns their index.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest ``page_id`` stores
    it and the others refer to it. Rows that repeat that ``page_id``, and rows without one, store
    theirs too. Null html is an empty payload. Each attempt of a task writes a file of its own, and
    the index lists those of finished tasks only, so a lost executor leaves no broken reference.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        name, offset = f"{uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, payload, digest, refers_to in zip(*batch.columns, strict=True):
                    page, url, digest = page_id.as_py(), url.as_py(), digest.as_py()
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = packer.compress(record(page, url, payload.as_py(), digest, refers_to.as_py(), date)) + packer.flush()
                    out.write(member)
                    rows.append({"page_id": page, "url": url, "file": name, "offset": offset, "length": len(member), "payload_digest": digest})
                    offset += len(member)
                yield pa.RecordBatch.from_pylist(rows, _schema(_INDEX))

    return written(_with_sources(pages).mapInArrow(write, _INDEX))


def _schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in columns.split(", "))])


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name; payloads are checked against their digests.

    Rows are sorted by file and offset, and records close to each other are fetched in one read.
    ``html`` is null for revisits.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        for batch in batches:
            for group in _reads(batch.to_pylist()):
                start, end = group[0]["offset"], max(r["offset"] + r["length"] for r in group)
                with store.open_input_file(f"{path}/{group[0]['file']}") as file:
                    data = file.read_at(end - start, start)
                rows = []
                for r in group:
                    at = r["offset"] - start
                    page, kind, source, length, digest, payload = parsed(zlib.decompress(data[at : at + r["length"]], 31))
                    html = None if payload is None else payload.decode()
                    rows.append({"page_id": page, "url": r["url"], "record_type": kind, "refers_to": source, "payload_bytes": length, "payload_digest": digest, "html": html})
                yield pa.RecordBatch.from_pylist(rows, _schema(_RECORD))

    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = index.select("file", "offset", "length", "url").repartitionByRange(parts, "file", "offset")
    return chosen.sortWithinPartitions("file", "offset").mapInArrow(fetch, _RECORD)


def _reads(rows: list[dict]) -> Iterator[list[dict]]:
    """Sorted index rows in groups that one read fetches."""
    group: list[dict] = []
    for row in rows:
        if group and (
            row["file"] != group[0]["file"]
            or row["offset"] - group[-1]["offset"] - group[-1]["length"] > GAP
            or row["offset"] + row["length"] - group[0]["offset"] > READ
        ):
            yield group
            group = []
        group.append(row)
    if group:
        yield group
