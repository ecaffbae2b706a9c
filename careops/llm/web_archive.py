"""WARC archives with an index: write once, then read chosen records by byte range.

Writing returns the index first: file, offset, length, URL and digest of every
record. Reading takes any selection of index rows, sorts it by place and joins
neighbouring ranges into few larger reads. Each record is a gzip member of its
own, so any of them can be read alone with common tools.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.session import materialize, scratch_path

#: An archive of this size is closed and the next one begun.
ARCHIVE_BYTES = 1 << 30
#: Ranges this close are read together, up to the size of one read; a task reads one stretch of an archive.
GAP, READ_BYTES, STRETCH = 64 << 10, 8 << 20, 64 << 20

INDEX = "page_id long, url string, payload_digest string, payload_bytes long, record_type string, refers_to long, file string, offset long, length long"
RECORD = "page_id long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_id(run: uuid.UUID, page_id: int | None, digest: str) -> str:
    """Id of the response that holds a page, the same for all who know the page and its payload; random without a page."""
    return f"<urn:uuid:{uuid.uuid4() if page_id is None else uuid.uuid5(run, f'{page_id} {digest}')}>"


def _record(run: uuid.UUID, date: str, page_id: int | None, url: str | None, kind: str, digest: str, size: int, refers_to: int | None, payload: bytes) -> bytes:
    """One WARC record with the HTTP response in its block; a revisit leaves the payload out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block += payload if kind == "response" else b""
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {_record_id(run, page_id if kind == 'response' else None, digest)}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    head += [f"WARC-Target-URI: {re.sub(r'\s', '%20', url or '')}"] * bool(url)
    head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_record_id(run, refers_to, digest)}", f"Refers-To-Page: {refers_to}"] * (kind == "revisit")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) to new archives in ``folder``; return their index.

    Of rows with the same payload of at least ``revisit_bytes`` bytes, those with
    the smallest ``page_id`` are responses and the others revisits of it. A null
    html is an empty payload. A row with a null ``page_id`` revisits a payload
    that a numbered page has and is a response otherwise. Revisits name the record
    id of their response; rows that repeat both ``page_id`` and payload are one
    capture and share their id. All records are dated with the time of the call. ``folder`` must be one
    that all executors share; a task that is run again writes new archives, and
    the index names only those of finished tasks.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    first = rows.groupBy("sha1").agg(F.min("page_id").alias("first"))
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id")) & (F.octet_length("html") >= revisit_bytes)
    rows = rows.join(first, "sha1").select("page_id", "url", F.when(~F.coalesce(revisit, F.lit(False)), F.col("html")).alias("html"), F.octet_length("html").cast("long").alias("size"), "sha1", F.when(revisit, F.col("first")).alias("refers_to"))

    run, date = uuid.uuid4(), datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                found = []
                for row in batch.to_pylist():
                    if out is None or offset >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    kind = "response" if row["html"] is not None else "revisit"
                    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                    data = _record(run, date, row["page_id"], row["url"], kind, digest, row["size"], row["refers_to"], (row["html"] or "").encode("utf-8"))
                    out.write(data)
                    found.append((row["page_id"], row["url"], digest, row["size"], kind, row["refers_to"], f"{folder}/{name}", offset, len(data)))
                    offset += len(data)
                columns = list(zip(*found)) or [()] * 9
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in INDEX.split(", ")])
        finally:
            if out is not None:
                out.close()

    return materialize(rows.mapInArrow(write, INDEX), "archive_index")


def _ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Rows sorted by place, grouped into reads."""
    group: list[dict] = []
    for row in rows:
        if group and (row["file"] != group[0]["file"] or row["offset"] > group[-1]["offset"] + group[-1]["length"] + GAP or row["offset"] + row["length"] - group[0]["offset"] > READ_BYTES):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def _parse(page_id: int | None, data: bytes) -> tuple:
    """A row of ``RECORD``; size and digest of a response are taken from its payload, those of a revisit from its header."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return page_id, None, size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), "revisit", int(fields["Refers-To-Page"])
    return page_id, payload, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response", None


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index``, any selection of index rows, names: ids, payload (null for revisits) and header facts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _ranges(batch.to_pylist()):
                start, end = group[0]["offset"], group[-1]["offset"] + group[-1]["length"]
                name = group[0]["file"]
                store, path = fs.FileSystem.from_uri(name) if "://" in name or name.startswith("file:") else (fs.LocalFileSystem(), name)
                with store.open_input_file(path) as archive:
                    data = archive.read_at(end - start, start)
                columns = zip(*(_parse(row["page_id"], data[row["offset"] - start : row["offset"] - start + row["length"]]) for row in group))
                kinds = [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in RECORD.split(", ")])

    placed = index.select("page_id", "file", "offset", "length").repartition("file", F.floor(F.col("offset") / STRETCH))
    return placed.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read all records back and report size, digest and kind of each."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return read_records(write_archives(pages, scratch_path(spark, "archives"))).drop("payload")
