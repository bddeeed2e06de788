"""Read and write WARC 1.1 archives (ISO 28500) on executors, with one gzip member per record.

Folders are paths or URIs that Arrow can open on every executor, such as ``hdfs://`` or ``s3://``.
An *index* has one row per record: its ``archive``, its ``number`` within that archive, and the
``offset``, ``length`` and ``sha256`` of its compressed bytes.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from itertools import batched, groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    octet_length,
    pmod,
    spark_partition_id,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize

_INDEX_SCHEMA = "archive string, number long, offset long, length long, sha256 binary"
_PAGE_SCHEMA = "page_id long, url string"
_PAGE_ID_FIELD = "Page-ID"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_HTTP_NO_CONTENT = b"HTTP/1.1 204 No Content"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 16
_ROWS_PER_BATCH = 256


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, archive_bytes: int = 1 << 30
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new folder as WARC response records.

    Returns the index, with ``page_id`` and ``url``. Each archive holds up to roughly
    ``archive_bytes`` of HTML. It is moved to its final path only when complete, and a retried task
    writes identical bytes.

    Null HTML is stored as a 204 No Content response, and a null id or URL is omitted from the
    header. Control characters and spaces in a URL are percent-encoded. Every row, including
    duplicates, becomes one record regardless of size. Other columns are ignored, and empty input
    produces no archives.
    """
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    )
    total_bytes = pages.agg(F.sum(octet_length("html"))).first()[0] or 0
    num_archives = max(
        total_bytes // archive_bytes + 1, shuffle_partitions(pages.sparkSession)
    )
    # Salt with the partition id to avoid skew from heavily duplicated pages.
    archive_id = pmod(
        xxhash64("page_id", "url", "html", spark_partition_id()), num_archives
    )
    partitioned = pages.withColumn("archive", archive_id.cast("int")).repartitionById(
        num_archives, "archive"
    )
    partitioned = partitioned.sortWithinPartitions("archive", *pages.columns)
    partitioned = partitioned.withColumn(
        "archive", format_string("pages-%06d.warc.gz", "archive")
    )
    warc_date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for archive, archive_pages in groupby(rows, lambda row: row["archive"]):
            yield from _write_archive(f"{folder}/{archive}", archive_pages, warc_date)

    return materialize(
        map_rows(partitioned, write_partition, f"{_INDEX_SCHEMA}, {_PAGE_SCHEMA}"),
        "warc-index",
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``*.warc.gz`` files in a folder, streaming each file in a single task.

    Returns the index, with ``warc_type``, ``page_id``, ``url``, ``html`` and ``error``. ``html`` is
    the HTTP response body, decoded as UTF-8. A gzip member that is not a valid WARC record produces
    a row with ``error`` set. A corrupt gzip stream produces one error row that covers the rest of
    its archive.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    archive_names = files.select(substring_index("path", "/", -1).alias("archive"))

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with open_archive(f"{folder}/{row['archive']}") as file:
                for record_number, (index_entry, content) in enumerate(
                    _iter_gzip_members(file)
                ):
                    yield {
                        **row,
                        "number": record_number,
                        **index_entry,
                        **_parse_page(content),
                    }

    schema = (
        f"{_INDEX_SCHEMA}, warc_type string, {_PAGE_SCHEMA}, html string, error string"
    )
    return map_rows(archive_names, read_partition, schema)


def open_archive(uri: str) -> pa.NativeFile:
    """Open an archive for random-access reads."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition as an iterator of dicts, using small Arrow batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch.slice(start, _ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = transform(
            row for sub_batch in sub_batches for row in sub_batch.to_pylist()
        )
        for output_rows in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null fields and adding the block's digest and length."""
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Length": str(len(block)),
    }
    header_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return (
        "\r\n".join(["WARC/1.1", *header_lines]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def parse_record(content: bytes) -> WarcRecord:
    """Parse exactly one WARC record. Raises ``ValueError`` if it is malformed or truncated."""
    header, _, rest = content.partition(_BLANK_LINE)
    version, *header_lines = header.decode(errors="replace").split("\r\n")
    split_lines = (line.partition(":") for line in header_lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in split_lines}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or length < 0 or rest[length:] != _BLANK_LINE:
        raise ValueError("not a single whole WARC record")
    return WarcRecord(fields, rest[:length])


def _write_archive(uri: str, pages: Iterable[dict], warc_date: str) -> Iterator[dict]:
    file_system, path = FileSystem.from_uri(uri)
    parent_dir, _, file_name = path.rpartition("/")
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}.open"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for record_number, page in enumerate(pages):
            record = _format_response_record(
                page, f"{file_name}/{record_number}", warc_date
            )
            member = zlib.compress(record, level=1, wbits=_GZIP_WBITS)
            location = {
                "number": record_number,
                "offset": file.tell(),
                "length": len(member),
            }
            yield {**page, **location, "sha256": hashlib.sha256(member).digest()}
            file.write(member)
    file_system.move(temp_path, path)


def _format_response_record(page: dict, location: str, warc_date: str) -> bytes:
    page_id = page["page_id"]
    url = page["url"]
    html = page["html"]
    body = (html or "").encode()
    http_header = (
        _HTTP_NO_CONTENT if html is None else _HTTP_HEADER_TEMPLATE % len(body)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {warc_date} {location}').urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": url and "".join(quote(c) if c <= " " else c for c in url),
        _PAGE_ID_FIELD: None if page_id is None else str(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(fields, http_header + _BLANK_LINE + body)


def _iter_gzip_members(file: pa.NativeFile) -> Iterator[tuple[dict, bytes | None]]:
    """Yield each gzip member's index entry and decompressed content (None if corrupt)."""
    offset, size, pending = 0, file.size(), b""
    while offset < size:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        digest = hashlib.sha256()
        parts = []
        is_corrupt, start = False, offset
        while not decompressor.eof and (data := pending or file.read(_READ_BYTES)):
            try:
                parts.append(b"" if is_corrupt else decompressor.decompress(data))
            except zlib.error:
                is_corrupt = True
            pending = decompressor.unused_data
            digest.update(data[: len(data) - len(pending)])
            offset += len(data) - len(pending)
        index_entry = {
            "offset": start,
            "length": offset - start,
            "sha256": digest.digest(),
        }
        yield index_entry, b"".join(parts) if decompressor.eof else None


def _parse_page(content: bytes | None) -> dict:
    if content is None:
        return {"error": "broken gzip stream"}
    try:
        fields, block = parse_record(content)
        page_id = fields.get(_PAGE_ID_FIELD.lower())
        page = {
            "page_id": int(page_id) if page_id else None,
            "url": fields.get("warc-target-uri"),
        }
    except ValueError as error:
        return {"error": str(error)}
    http_header, _, body = block.partition(_BLANK_LINE)
    has_body = fields.get("warc-type") == "response" and not http_header.startswith(
        _HTTP_NO_CONTENT
    )
    html = body.decode(errors="replace") if has_body else None
    return {**page, "warc_type": fields.get("warc-type"), "html": html}
