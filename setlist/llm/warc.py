"""WARC archives with a two-level capture index.

Pages are written as gzipped WARC records, one member each, so a record can be read by its byte range.
Equal payloads are stored once: one capture is the ``response``, the others are ``revisit`` records that
refer to it.

The index sorts captures by a key that starts with the reversed host (``org,example,www)/path``), which
keeps the pages of a site together. Sorted lines are stored in compressed blocks; a sparse directory
holds the first key of each. A lookup finds its block by binary search in the directory, unpacks it,
and finds its line by binary search again, then reads just the record's bytes.

Archive files are written from the tasks through Arrow's file systems, to the shared folder that the
caller names. A repeated task writes a new file; only files named in the stored captures count.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CAPTURES = "key string, page_id long, file string, offset long, length long"
_RECORDS = "page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
_MOST_BLOCKS = 200_000  # bounds the directory; blocks grow beyond it


def _plain(key: str) -> str:
    """The key without characters that sort below the space that ends it in the index."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda found: f"%{ord(found[0]):02X}", re.sub(r"\s", "+", key))


def sort_key(url: str | None) -> str:
    """Reversed host, then path and query, without scheme, user and fragment. Text that is no URL
    sorts as a path without host; null as an empty one. White space reads ``+``, other control
    characters are percent-encoded."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or ""), parts.port
    except ValueError:
        return _plain(")" + (url or ""))
    port = f":{port}" if port and port not in (80, 443) else ""
    query = f"?{parts.query}" if parts.query else ""
    return _plain(f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}")


def _files(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder) if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, page_id: int, url: str | None, date: str, payload: bytes, refers_to: int | None) -> bytes:
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\r\n]', ' ', url or '')}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
    ]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    body = http + payload
    if kind == "revisit":
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
        body = http
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def _parse(data: bytes) -> tuple:
    record = zlib.decompress(data, 31)
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    number = lambda name: int(fields[name][len("<urn:page:") : -1]) if name in fields else None
    kind = fields["WARC-Type"]
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and digest(payload) != stated:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return number("WARC-Record-ID"), kind, stated, None if kind == "revisit" else len(payload), number("WARC-Refers-To"), payload


def write(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``(page_id, url, html)`` as archives and index under ``folder``; returns the captures.

    Null html is an empty payload. Of captures with equal payloads of at least ``least_bytes`` bytes the
    one with the largest page_id is the response. Rows with a null page_id have no name in an archive
    and are left out; a repeated page_id keeps its row with the greatest url and html.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).where("page_id IS NOT NULL")
    rows = rows.groupBy("page_id").agg(F.max(F.struct("url", "html")).alias("row")).select("page_id", "row.*")
    keyed = rows.withColumn("sha", F.sha1(F.col("html").cast("binary")))
    newest = keyed.where(F.octet_length("html") >= least_bytes).groupBy("sha").agg(F.max("page_id").alias("response"))
    system, root = _files(folder)
    system.create_dir(f"{root}/archives", recursive=True)

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name, offset, out = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz", 0, None
        target, path = _files(folder)
        for batch in batches:
            captures = []
            for page_id, url, html, response in zip(*(batch.column(c) for c in ("page_id", "url", "html", "response"))):
                page_id, url, response = page_id.as_py(), url.as_py(), response.as_py()
                kind = "response" if response is None or response == page_id else "revisit"
                record = _record(kind, page_id, url, date, html.as_py().encode(), response)
                out = out or target.open_output_stream(f"{path}/archives/{name}", compression=None)
                out.write(record)
                captures.append((sort_key(url), page_id, name, offset, len(record)))
                offset += len(record)
            yield _table(captures, _CAPTURES)
        if out:
            out.close()

    # The html is shuffled once, by page; which capture a page refers to is found on narrow rows.
    refers = keyed.select("page_id", "sha").join(newest, "sha").select("page_id", "response")
    joined = rows.join(refers, "page_id", "left").select("page_id", "url", "html", "response")
    joined.mapInArrow(archive, _CAPTURES).write.parquet(f"{folder}/captures")
    captures = spark.read.parquet(f"{folder}/captures")
    _write_index(captures, folder)
    return captures


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _write_index(captures: DataFrame, folder: str, lines: int = 3_000) -> None:
    lines = max(lines, -(-captures.count() // _MOST_BLOCKS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[str] = []
        for batch in batches:
            waiting += [f"{r['key']} {r['page_id']:020d} " + json.dumps([r["file"], r["offset"], r["length"]]) for r in batch.to_pylist()]
            while len(waiting) >= lines:
                yield block(waiting[:lines])
                waiting = waiting[lines:]
        if waiting:
            yield block(waiting)

    def block(part: list[str]) -> pa.RecordBatch:
        return _table([(part[0].rsplit(" [", 1)[0], zlib.compress("\n".join(part).encode()))], "first string, lines binary")

    ordered = captures.select("key", "page_id", "file", "offset", "length").repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    ordered.mapInArrow(pack, "first string, lines binary").write.parquet(f"{folder}/index")


def find(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """The captures under ``folder`` of each sort key in ``keys`` (column ``key``)."""
    index = spark.read.parquet(f"{folder}/index")
    directory = sorted((row["first"] for row in index.select("first").toLocalIterator()), key=str.encode)
    shared = spark.sparkContext.broadcast([first.encode() for first in directory])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = shared.value
        for batch in batches:
            rows = []
            for key in batch.column("key").to_pylist():
                start = (key + " ").encode()
                low, high = max(0, bisect_right(firsts, start) - 1), bisect_right(firsts, start + b"~")
                rows += [(firsts[k].decode(), key) for k in range(low, high)]
            yield _table(rows, "first string, key string")

    def search(wanted: pa.Table, block: pa.Table) -> pa.Table:
        rows = []
        for packed in block.column("lines").to_pylist() if wanted.num_rows else []:
            lines = zlib.decompress(packed).split(b"\n")
            for key in wanted.column("key").to_pylist():
                start = (key + " ").encode()
                for line in lines[bisect_left(lines, start) :]:
                    if not line.startswith(start):
                        break
                    page_id, place = line[len(start) :].split(b" ", 1)
                    rows.append((key, int(page_id), *json.loads(place)))
        return pa.Table.from_batches([_table(rows, _CAPTURES)])

    routed = keys.select("key").distinct().mapInArrow(route, "first string, key string")
    return routed.groupBy("first").cogroup(index.groupBy("first")).applyInArrow(search, _CAPTURES)


def read(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of ``captures``, each read by its byte range and checked against its digest:
    ``page_id, record_type, payload_digest, payload_bytes, refers_to, payload``. Revisits have no payload
    of their own."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _files(folder)
        name, source = None, None
        for batch in batches:
            records = []
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if file != name:
                    if source:
                        source.close()
                    name, source = file, system.open_input_file(f"{path}/archives/{file}")
                source.seek(offset)
                record = _parse(source.read(length))
                records.append(record if payloads else (*record[:-1], None))
            yield _table(records, _RECORDS)

    ordered = captures.select("file", "offset", "length").repartition("file").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(fetch, _RECORDS)


def key_of(pages: DataFrame) -> DataFrame:
    """Sort keys of the column ``url``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _table([(sort_key(url),) for url in batch.column("url").to_pylist()], "key string")

    return pages.select(F.col("url").cast("string")).mapInArrow(run, "key string")
