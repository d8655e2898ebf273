"""Writing web pages to WARC archives, and reading them back.

The writer is deterministic: the same pages give the same files. Pages are
range-sorted by id into shards, and a shard's file is closed when its
compressed size reaches the limit. A task writes under a temporary name and
moves the finished file to its own; readers take only files that the manifest
lists, which Spark commits when all tasks are done. A lost task is simply run
again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.operators.joins import broadcast_if_small
from hoopline.sources.storage import full_address, new_workspace, worker_file_system

#: Payloads shorter than this are always stored, as a reference saves nothing.
LEAST_REVISIT_BYTES = 1000
_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SAMPLED_IDS = 50_000
#: About what a record takes besides its payload.
_HEADER_BYTES = 500
_MANIFEST = "file string, records long, bytes long"
_RECORDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def write_warc(
    pages: DataFrame, root: str, date: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc), file_bytes: int = 256 << 20, shard_bytes: int = 1 << 30
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under the new folder ``root``.

    Of pages with the same payload of ``LEAST_REVISIT_BYTES`` or more, that
    with the largest id is stored and the others refer to it. A null html is
    an empty payload; repeats of one id and payload are all stored. Files are
    named by shard and number, hold up to about ``file_bytes`` compressed, and
    a shard about ``shard_bytes`` of payload. Returns the manifest: ``file``,
    ``records`` and ``bytes``.
    """
    root = full_address(pages.sparkSession, root)
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")
    ).select("*", F.sha1("html").alias("digest"), F.octet_length("html").cast("long").alias("bytes"))
    stored = rows.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("stored_as"), F.count(F.lit(1)).alias("pages"))
    stored = broadcast_if_small(stored.where("pages > 1").select("digest", "stored_as"))
    rows = rows.join(stored, "digest", "left").withColumn("refers_to", F.when(F.col("stored_as") != F.coalesce("page_id", F.lit(-(2**63))), F.col("stored_as")))
    bounds = _shard_bounds(rows, shard_bytes)
    shard = F.pandas_udf(lambda ids: pd.Series(np.searchsorted(bounds, ids.fillna(-(2**63)).astype("int64"), side="right").astype("int32")), "int")
    written = (
        rows.select(shard("page_id").alias("shard"), "page_id", "url", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"), "digest", "bytes", "refers_to")
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("shard", "page_id", "url", "digest")
        .mapInArrow(_writer(root, date.strftime("%Y-%m-%dT%H:%M:%SZ"), file_bytes), _MANIFEST)
    )
    written.write.parquet(f"{root}/manifest")
    return pages.sparkSession.read.parquet(f"{root}/manifest")


def _shard_bounds(rows: DataFrame, shard_bytes: int) -> np.ndarray:
    """First page ids of all shards but the first, so that shards store about
    the same number of bytes. Stored copies have the largest ids of their group,
    so equal numbers of pages would not do. The ids come from a sample that a
    hash picks, so reruns agree."""
    stored = F.when(F.col("refers_to").isNull(), F.col("bytes")).otherwise(0)
    total = rows.agg(F.count("page_id"), F.sum(stored)).first()
    shards = -(-(total[1] or 0) // shard_bytes)
    if shards < 2 or not total[0]:
        return np.zeros(0, np.int64)
    every = max(1, total[0] // _SAMPLED_IDS)
    sample = rows.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).where("page_id is not null")
    sample = sorted(sample.select("page_id", stored + _HEADER_BYTES).collect())
    ids, sizes = (np.array(x, np.int64) for x in zip(*sample)) if sample else (np.zeros(0, np.int64),) * 2
    # The shard of each sampled page by the bytes before it; a shard starts at its first page.
    shard = (np.cumsum(sizes) - sizes) * shards // max(sizes.sum(), 1)
    return np.unique(ids[1:][shard[1:] != shard[:-1]])


def _record(kind: str, headers: list[tuple[str, str]], block: bytes) -> bytes:
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers), f"WARC-Block-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _page_record(page_id: int | None, url: str | None, html: str | None, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    name = f"{_ID}{'' if page_id is None else page_id}"
    headers = [
        ("WARC-Record-ID", f"<{name}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]|{}") if url else name),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    if refers_to is None:
        return _record("response", headers, block + html.encode())
    return _record("revisit", [*headers, ("WARC-Profile", _PROFILE), ("WARC-Refers-To", f"<{_ID}{refers_to}>")], block)


def _writer(root: str, date: str, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = worker_file_system(root)
        store.create_dir(folder, recursive=True)
        out, name, attempt, shard, number, records, size = None, "", "", None, 0, 0, 0

        def finished() -> pa.RecordBatch:
            out.close()
            store.move(f"{folder}/{attempt}", f"{folder}/{name}")
            return pa.RecordBatch.from_pydict({"file": [name], "records": [records], "bytes": [size]})

        for batch in batches:
            for at, *page in zip(*(column.to_pylist() for column in batch.columns)):
                record = _page_record(*page, date)
                if out is not None and (at != shard or size + len(record) > file_bytes):
                    yield finished()
                    out = None
                if at != shard:
                    shard, number = at, 0
                if out is None:
                    name, records = f"pages-{shard:06d}-{number:04d}.warc.gz", 0
                    attempt, number = f".{name}-{uuid.uuid4().hex}", number + 1
                    out = store.open_output_stream(f"{folder}/{attempt}", compression=None)
                    first = _record("warcinfo", [("WARC-Record-ID", f"<urn:file:{name}>"), ("WARC-Date", date), ("WARC-Filename", name), ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n")
                    out.write(first)
                    size = len(first)
                out.write(record)
                records, size = records + 1, size + len(record)
        if out is not None:
            yield finished()

    return write


def read_warc(spark, root: str, payloads: bool = True) -> DataFrame:
    """The page records of an archive that :func:`write_warc` made.

    Returns ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (of
    the full payload, SHA-1 in hex), ``record_type``, ``refers_to`` and
    ``payload`` (null for revisits, and throughout without ``payloads``). A
    payload that does not match its digest raises an error.
    """
    root = full_address(spark, root)
    manifest = spark.read.parquet(f"{root}/manifest")
    files = max(1, manifest.count())
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return manifest.select("file").repartition(min(files, 10_000), "file").mapInArrow(_reader(root, payloads), schema)


def _parsed(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        headers = {}
        while (line := stream.readline().decode().strip()) != "":
            key, _, value = line.partition(": ")
            headers[key] = value
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def _page_row(headers: dict[str, str], block: bytes, payloads: bool) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind, page = headers["WARC-Type"], headers["WARC-Record-ID"].strip("<>").removeprefix(_ID)
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of page {page} does not match its digest")
    size = int(http.rpartition(b"Content-Length: ")[2])
    url = headers["WARC-Target-URI"]
    refers_to = headers["WARC-Refers-To"].strip("<>").removeprefix(_ID) if kind == "revisit" else None
    return int(page) if page else None, None if url.startswith(_ID) else url, size, digest, kind, refers_to and int(refers_to), payload if payloads and kind == "response" else None


def _reader(root: str, payloads: bool):
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORDS)], schema=_RECORDS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = worker_file_system(root)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{folder}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for headers, block in _parsed(stream):
                        if headers["WARC-Type"] == "warcinfo":
                            continue
                        rows.append(_page_row(headers, block, payloads))
                        held += 100 + (len(block) if payloads else 0)
                        if held > 4 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return read


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Archive every row of ``pages`` in a new folder, and list what the
    archives hold."""
    root = new_workspace(spark, "warc")
    write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), root, file_bytes=8 << 20, shard_bytes=64 << 20)
    return read_warc(spark, root, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
