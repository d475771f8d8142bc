"""Web archives: write pages as WARC records with an index, and read chosen records by byte range.

The index comes first: while the archives are written, every record's file, offset, length, URL and
payload digest go to a table. Readers choose rows of that table, sort them by place, join ranges
that lie close together into one read, and cut the records out of it.

Pages with equal payloads are stored once. The one with the largest id is a ``response``; the others
are ``revisit`` records that name it and have no body.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.tables import stored
from trisketch.storage import fresh_folder

FILE_BYTES = 1 << 28
READ_GAP = 1 << 16
READ_BYTES = 1 << 23
BLOCK_BYTES = 1 << 20
TASK_BYTES = 1 << 23
WRITTEN_AT = "2024-01-01T00:00:00Z"

INDEX = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()),
                   ("record_type", pa.string()), ("file", pa.string()), ("offset", pa.int64()),
                   ("length", pa.int64())])
RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64())])


def _record(page_id: int | None, url: str | None, payload: bytes, original: int | None) -> tuple[bytes, str]:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {WRITTEN_AT}",
               f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if original is None:
        body += payload
    else:
        headers += [f"WARC-Refers-To: <urn:page:{original}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 5, mtime=0), digest


def parse_record(data: bytes) -> dict:
    """One record of an archive, as a row of the ``read_records`` result."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    if len(rest) != len(block) + 4:
        raise ValueError(f"record {fields['WARC-Record-ID']} has another length than its header says")
    page = lambda urn: int(urn[len("<urn:page:"):-1]) if urn and urn != "<urn:page:>" else None
    payload = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {"page_id": page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "payload": payload,
            "payload_bytes": int(fields["X-Payload-Length"]), "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": page(fields.get("WARC-Refers-To"))}


def _write_partition(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Archives of one task under names of their own: the index names only those of tasks that ended well."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    out, name, offset = None, "", 0
    try:
        for batch in batches:
            rows = []
            for page_id, url, html, original in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data, digest = _record(page_id, url, (html or "").encode(), original)
                out.write(data)
                rows.append({"page_id": page_id, "url": url, "digest": digest, "file": name, "offset": offset,
                             "record_type": "response" if original is None else "revisit", "length": len(data)})
                offset += len(data)
            yield pa.RecordBatch.from_pylist(rows, schema=INDEX)
    finally:
        if out is not None:
            out.close()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives under ``folder``; returns their index.

    ``folder`` is one that every executor reaches. The index has a row per page: page_id, url,
    digest, record_type, file, offset, length. A null html is an empty payload. Of rows that repeat
    the largest id of their payload, all are responses; a null id counts as smaller than any other.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"),
                        F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("_digest"))
    repeated = stored(rows.groupBy("_digest").agg(F.max("page_id").alias("_last"), F.count("*").alias("_n"))
                      .where("_n > 1").drop("_n"))
    rows = (rows.join(repeated, "_digest", "left")
            .select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("_last")), F.col("_last"))
                    .alias("original")))
    return stored(rows.mapInArrow(
        partial(_write_partition, folder=folder),
        "page_id long, url string, digest string, record_type string, file string, offset long, length long"))


def _read_partition(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    file, name = None, None
    for batch in batches:
        wanted = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True))
        first = 0
        while first < len(wanted):
            where, start, length = wanted[first]
            last, end = first + 1, start + length
            while (last < len(wanted) and wanted[last][0] == where and wanted[last][1] - end <= READ_GAP
                   and wanted[last][1] + wanted[last][2] - start <= READ_BYTES):
                end = max(end, wanted[last][1] + wanted[last][2])
                last += 1
            if where != name:
                if file is not None:
                    file.close()
                file, name = store.open_input_file(f"{root}/{where}"), where
            data = file.read_at(end - start, start)
            yield pa.RecordBatch.from_pylist([parse_record(data[o - start:o - start + n])
                                              for _, o, n in wanted[first:last]], schema=RECORD)
            first = last
    if file is not None:
        file.close()


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of an index name, cut out of as few byte-range reads as their places allow.

    Returns page_id, url, payload (null for a revisit), payload_bytes, payload_digest (base32
    SHA-1), record_type, refers_to. Each payload is checked against its digest.
    """
    tasks = -(-(index.agg(F.sum("length")).first()[0] or 1) // TASK_BYTES)
    places = (index.select("file", "offset", "length")
              .repartition(tasks, "file", F.floor(F.col("offset") / BLOCK_BYTES)).sortWithinPartitions("file", "offset"))
    return places.mapInArrow(
        partial(_read_partition, folder=folder),
        "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
        "record_type string, refers_to long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as archives and read back: digest, size and type of every record."""
    folder = fresh_folder(spark, "archives")
    index = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                              "refers_to", "url")
