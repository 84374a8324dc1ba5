"""Write web pages to WARC archives with payload deduplication, and read archives into DataFrames.

Tasks stream the files through PyArrow, which needs its own access to their file system.
"""

from __future__ import annotations

import io
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, nullif, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from tilth.llm.joins import attach
from tilth.llm.texts import encode_utf8
from tilth.llm.warc_format import Record, compute_digest, encode_record, read_records
from tilth.schema import BIGINT, STRING, struct
from tilth.sources.file_tasks import connect
from tilth.storage.location import Location
from tilth.storage.parquet import parquet_writer
from tilth.storage.scratch import stage

MANIFEST_SCHEMA = struct(path=STRING, records=BIGINT, size=BIGINT)
RECORD_SCHEMA = struct(
    path=STRING,
    offset=BIGINT,
    record_type=STRING,
    record_id=STRING,
    refers_to_record=STRING,
    url=STRING,
    date=STRING,
    page_id=BIGINT,
    refers_to=BIGINT,
    payload=BinaryType(),
    payload_bytes=BIGINT,
    payload_digest=STRING,
    problem=STRING,
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 512


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per page to a folder and return the manifest: ``path``, ``records`` and ``size``.

    Among pages with identical payloads, the one with the smallest ``page_id`` is written as a response and the rest
    as header-only revisits that refer to it. Every row produces a record, so duplicate rows of the original page are
    each written as a response. A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and
    a null ``page_id`` sorts last. Whitespace, control characters and non-ASCII text in URLs are percent-encoded.

    Each task attempt writes its own files, and the manifest, stored under ``_manifest``, lists only those from
    committed attempts. Always read via the manifest, since a lost executor may leave orphaned files. Nothing is
    overwritten, and the write fails if the folder already has a manifest.

    Args:
        pages: ``page_id``, ``url`` and ``html``; other columns are ignored.
        folder: The output folder.
        min_revisit_bytes: Minimum payload size to deduplicate. Smaller payloads are always stored in full.
        archive_bytes: The compressed size at which a task rolls over to a new file.
        captured_at: The capture timestamp of the records. Defaults to the current time.
    """
    spark = pages.sparkSession
    target = Location(spark, folder)
    folder_uri = target.uri
    manifest = (target / "_manifest").path
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    capture_id = uuid.uuid4()
    schema = to_arrow_schema(MANIFEST_SCHEMA)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        members = (
            _encode_page(page, capture_id, date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for first in members:
            yield pa.RecordBatch.from_pylist(
                [_write_file(chain([first], members), folder_uri, archive_bytes)],
                schema,
            )

    target.make_folder()
    parquet_writer(
        _with_revisit_references(pages, min_revisit_bytes).mapInArrow(
            write, MANIFEST_SCHEMA
        )
    ).save(manifest)
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the folder's manifest, falling back to the ``path`` and ``size`` of every ``*.warc.gz`` under it."""
    manifest = Location(spark, folder) / "_manifest"
    if manifest.exists():
        return spark.read.schema(MANIFEST_SCHEMA).parquet((manifest / "*.parquet").path)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup="true"
    )
    return reader.load(folder).select("path", col("length").alias("size"))


def read_warc(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read the archives listed in the ``path`` column, returning one ``RECORD_SCHEMA`` row per record.

    Each file is read sequentially by its own task, and every declared digest is verified. ``payload_bytes`` and
    ``payload_digest`` describe the full payload, even for a revisit, whose ``payload`` is empty. ``page_id`` and
    ``refers_to`` are null in archives from other writers. Null and duplicate paths are ignored.

    Args:
        archives: Fully qualified paths, as returned by :func:`write_warc` or :func:`list_archives`.
        strict: If true, a corrupt record fails the job. Otherwise, emit a row with ``problem`` set and continue.
    """
    schema = to_arrow_schema(RECORD_SCHEMA)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in _read_file(path, strict):
                rows.append(row)
                buffered_bytes += len(row["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("path").dropna().distinct()
    return paths.repartition(max(paths.count(), 1)).mapInArrow(read, RECORD_SCHEMA)


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload`` and ``refers_to``, which is the original page's ID for a revisit."""
    # Deduplicate on SHA-256. SHA-1 is vulnerable to collision attacks, so it is only used as the archive's checksum.
    content_hash = unhex(sha2(encode_utf8("html"), 256)).alias("content")
    hashed_pages = pages.select(
        "page_id", "url", encode_utf8("html").alias("payload"), content_hash
    )
    groups = hashed_pages.where(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    groups = groups.agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    ).where(col("copies") > 1)
    joined = attach(hashed_pages, stage(groups, "payloads"), "content", "copies")
    return joined.select(
        "page_id",
        "url",
        "payload",
        nullif(col("original"), col("page_id")).alias("refers_to"),
    )


def _encode_page(page: dict, capture_id: uuid.UUID, date: str) -> bytes:
    payload = page["payload"]
    digest = compute_digest(page["payload"])

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(capture_id, f'{page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["refers_to"] is None:
        return encode_record(fields, _HTTP_HEADER % len(payload) + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["refers_to"]),
        "Refers-To-Page-ID": page["refers_to"],
    }
    return encode_record(fields, _HTTP_HEADER % len(payload))


def _write_file(members: Iterator[bytes], folder_uri: str, archive_bytes: int) -> dict:
    """Write gzip members to a temporary file until it reaches ``archive_bytes``, and rename it once complete."""
    uri = f"{folder_uri}/pages-{uuid.uuid4().hex}.warc.gz"
    file_system, path = connect(uri)
    n_records = size = 0
    with file_system.open_output_stream(
        f"{path}.open", compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        for member in members:
            n_records, size = n_records + 1, size + stream.write(member)
            if size >= archive_bytes:
                break
    file_system.move(f"{path}.open", path)
    return {"path": uri, "records": n_records, "size": size}


def _read_file(uri: str, strict: bool) -> Iterator[dict]:
    file_system, path = connect(uri)
    with io.BufferedReader(file_system.open_input_file(path), _BATCH_BYTES) as stream:
        for record in read_records(stream):
            if strict and record.problem:
                raise ValueError(f"{uri} at byte {record.offset}: {record.problem}")
            yield {"path": uri, **_record_to_row(record)}


def _record_to_row(record: Record) -> dict:
    fields, payload = record.fields, record.payload
    size = _parse_long(record.http.get("content-length"))
    digest = fields.get("warc-payload-digest")
    if payload is not None and fields.get("warc-type") != "revisit":
        size = len(payload)
        digest = digest or compute_digest(payload)
    return {
        "offset": record.offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": _parse_long(fields.get("page-id")),
        "refers_to": _parse_long(fields.get("refers-to-page-id")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "problem": record.problem,
    }


def _parse_long(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning None if it is missing, invalid or out of range."""
    try:
        number = int(text or "")
    except ValueError:
        return None
    return number if -(1 << 63) <= number < 1 << 63 else None
