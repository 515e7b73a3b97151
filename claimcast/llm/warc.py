"""Writing crawled pages to WARC archives and reading them back."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm.common import stored
from claimcast.session import num_buckets, scratch_path, ship_package
from claimcast.sources.tables import read_table

# Payloads below this size are written out even if they repeat.
MIN_REVISIT = 1000
# An archive file is closed once it holds this many compressed bytes.
FILE_BYTES = 256 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "temporary string, file string, records long, bytes long"


def _digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _record(page: int | None, url: str | None, date: str, sha1: bytes, length: int, payload: bytes | None, refers_to: int | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http + (payload or b"")
    fields = [
        ("WARC-Type", "revisit" if payload is None else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page is None else page}>"),
        ("WARC-Date", date),
        # Characters that would end the header line are escaped.
        *([("WARC-Target-URI", quote(url, safe="!#$&'()*+,/:;=?@[]~%"))] if url else []),
        ("WARC-Payload-Digest", _digest(sha1)),
        ("WARC-Block-Digest", _digest(hashlib.sha1(block).digest())),
        *([("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)] if payload is None else []),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _parsed(stream: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record, one gzip member in memory at a time."""
    data = b""
    while data := data or stream.read(1 << 20):
        member, out = zlib.decompressobj(31), []
        while not member.eof:
            if not data and not (data := stream.read(1 << 20)):
                raise ValueError("archive ends inside a record")
            out.append(member.decompress(data))
            data = member.unused_data
        head, _, rest = b"".join(out).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, rest[: int(headers["Content-Length"])]


def _order(page: int | None, sha1: bytes) -> tuple[bool, int, bytes]:
    """Place of a record in the archives; null ids come first."""
    return page is not None, page or 0, bytes(sha1)


def _range_starts(keys: DataFrame, ranges: int) -> list[tuple[bool, int, bytes]]:
    """First places of about equally many records each, at most ``ranges`` of them, in order."""
    spread = keys.repartitionByRange(ranges, "page_id", "sha1").groupBy(F.spark_partition_id())
    return sorted(_order(*r[1]) for r in spread.agg(F.min(F.struct("page_id", "sha1"))).collect())


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit: int = MIN_REVISIT, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files below ``folder``.

    Of records with equal payloads of at least ``min_revisit`` bytes, that of the
    largest page id is a response and the others revisit it.  The ids alone are range-sorted
    first, which gives the splitters; then every record is compressed once, sent to its
    range, sorted there and written in that order to files
    ``part-<range>-<number>.warc.gz``, a new one whenever ``file_bytes`` is reached.
    ``date`` stands in every record, so equal input gives equal files.

    Files get temporary names until all are written and listed in the manifest, a
    table below ``folder`` that names the files of successful tasks only; then they are
    renamed.  What a lost task left behind keeps its temporary name and is in no
    manifest.  Returns the manifest.  ``folder`` must be reachable from all executors.

    A null html counts as empty, a null url is left out, a null id sorts first.  Rows
    that repeat id and payload are all responses or all revisits.  An empty table
    gives no files and an empty manifest.  Further columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.unhex(F.sha1(html)).alias("sha1"))
    keys = stored(rows.select("page_id", "sha1", F.length("html").alias("size")), "payloads")
    ranges = num_buckets(spark)
    starts = _range_starts(keys, ranges)
    seen = keys.filter(F.col("size") >= min_revisit).select("page_id", "sha1")
    first = seen.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = (
        seen.join(first, "sha1")
        .filter(~F.col("page_id").eqNullSafe(F.col("refers_to")))
        .select("page_id", "sha1", F.lit(0).alias("kind"), "refers_to", F.lit(None).cast("binary").alias("record"), F.lit(None).cast("string").alias("url"), F.lit(0).cast("long").alias("length"))
        .distinct()
    )

    def range_of(page: int | None, sha1: bytes) -> int:
        return max(0, bisect_right(starts, _order(page, sha1)) - 1)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = zip(batch.column("page_id").to_pylist(), batch.column("sha1").to_pylist())
            numbers = pa.array([range_of(*i) for i in ids], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, numbers], names=[*batch.schema.names, "range"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, url, payload, sha1 in zip(*batch.columns):
                page, url, payload, sha1 = page.as_py(), url.as_py(), payload.as_py(), sha1.as_py()
                record = _record(page, url, date, sha1, len(payload), payload, None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([page], pa.int64()), pa.array([sha1]), pa.array([1], pa.int32()), pa.array([None], pa.int64()), pa.array([record]), pa.array([url], pa.string()), pa.array([len(payload)], pa.int64()), pa.array([range_of(page, sha1)], pa.int32())],
                    names=["page_id", "sha1", "kind", "refers_to", "record", "url", "length", "range"],
                )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, base = fs.FileSystem.from_uri(folder)
        part, attempt, number = TaskContext.get().partitionId(), uuid.uuid4().hex, 0
        out, records, verdict = None, 0, None

        def close() -> pa.RecordBatch:
            size = out.tell()
            out.close()
            name = f"part-{part:05d}-{number:05d}.warc.gz"
            return pa.RecordBatch.from_pylist(
                [{"temporary": f".{name}.{attempt}", "file": name, "records": records, "bytes": size}]
            )

        for batch in batches:
            for page, sha1, kind, refers_to, record, url, length, _ in zip(*batch.columns):
                # A page that revisits another is preceded by a row that says so.
                if kind.as_py() == 0:
                    verdict = page, sha1, refers_to.as_py()
                    continue
                record = record.as_py()
                if verdict and verdict[:2] == (page, sha1):
                    record = _record(page.as_py(), url.as_py(), date, sha1.as_py(), length.as_py(), None, verdict[2])
                if out is None:
                    out = store.open_output_stream(f"{base}/.part-{part:05d}-{number:05d}.warc.gz.{attempt}", compression=None)
                out.write(record)
                records += 1
                if out.tell() >= file_bytes:
                    yield close()
                    out, records, number = None, 0, number + 1
        if out is not None:
            yield close()

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                # A repeated attempt finds the file renamed already.
                if store.get_file_info(f"{base}/{row['temporary']}").type != fs.FileType.NotFound:
                    store.move(f"{base}/{row['temporary']}", f"{base}/{row['file']}")
            yield batch

    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    columns = "page_id long, sha1 binary, kind int, refers_to long, record binary, url string, length long, range int"
    packed = rows.mapInArrow(pack, columns).unionByName(revisits.mapInArrow(dealt, columns))
    order = ["page_id", "sha1", "kind"]
    written = packed.repartitionById(ranges, F.col("range")).sortWithinPartitions(*order).mapInArrow(write, MANIFEST)
    written.write.parquet(f"{folder}/written")
    spark.read.parquet(f"{folder}/written").mapInArrow(commit, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records of the files in the manifest of ``folder``.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``
    (hexadecimal SHA-1), ``refers_to`` and ``payload`` (null for revisits, and for all
    records without ``payloads``).  Size and digest are those of the full payload also for
    revisits.  A response whose payload does not match its digest raises an error.
    """
    ship_package(spark)

    def number(text: str | None) -> int | None:
        found = re.search(r"-?\d+", text or "")
        return found and int(found[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for file in batch.column(0):
                rows, held = [], 0
                for head, block in _parsed(store.open_input_stream(f"{base}/{file.as_py()}", compression=None)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:"))
                    response = head["WARC-Type"] == "response"
                    if response and hashlib.sha1(payload).digest() != digest:
                        raise ValueError(f"{file}: damaged payload of {head['WARC-Record-ID']}")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    held += len(payload) if payloads else 0
                    rows.append({
                        "page_id": number(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI"), "record_type": head["WARC-Type"],
                        "payload_bytes": size, "payload_digest": digest.hex(), "refers_to": number(head.get("WARC-Refers-To")),
                        "payload": payload if payloads and response else None,
                    })
                    if len(rows) == 4096 or held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(num_buckets(spark)).mapInArrow(
        run, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back."""
    folder = scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), folder, "1970-01-01T00:00:00Z")
    return read_archives(spark, folder, payloads=False).drop("payload")
