"""Build WARC 1.1 records (ISO 28500) from pages, parse their fields, and read and write WARC files.

Records are ``head, payload`` rows as in ``archive``. The head holds the WARC header, followed by the HTTP header if
the block is an HTTP message.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    format_string,
    isnull,
    length,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    sha1,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from landfall.llm.archive import ContentArchive, content_address
from landfall.llm.corpus import text_bytes
from landfall.runtime.scratch import materialize
from landfall.runtime.task_files import open_file_system
from landfall.sources.landing import Paths, select_file_metadata, scan_files

_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_BYTES_PER_BATCH = 2**23
_BYTES_PER_READ = 2**22


def sha1_base32(digest_col: str) -> Column:
    """Convert a column of SHA-1 digests from hex to base32, in four 40-bit chunks."""
    chunks = (
        lpad(conv(substring(digest_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(
        concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header with its trailing blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END))


def _target_uri() -> Column:
    """Return the page URL with spaces and control characters percent-encoded, so it cannot corrupt the header."""
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def percent_encode(char: Column) -> Column:
        return when(
            char.rlike(unsafe_pattern), format_string("%%%02X", F.ascii(char))
        ).otherwise(char)

    url = coalesce(nullif("url", lit("")), lit("about:blank"))
    return when(
        url.rlike(unsafe_pattern),
        array_join(transform(split(url, ""), percent_encode), ""),
    ).otherwise(url)


def _build_record_headers(
    captures: DataFrame, date: str, min_revisit_bytes: int
) -> DataFrame:
    """Return ``address, head`` for each capture. Revisits have no payload, so they use the empty payload's address."""
    first_capture = F.min(
        struct(isnull("page_id").alias("no_id"), "page_id", "uri", "record_id")
    ).alias("original")
    by_payload = captures.filter(col("size") >= min_revisit_bytes).groupBy("address")
    originals = materialize(
        by_payload.agg(first_capture, count("*").alias("copies")).filter("copies > 1")
    )
    is_revisit = coalesce(col("record_id") != col("original.record_id"), lit(False))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": date,
            "WARC-Target-URI": col("uri"),
            "WARC-Payload-Digest": concat(lit("sha1:"), sha1_base32("sha1")),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, col("original.record_id")),
            "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
            "WARC-Refers-To-Date": when(is_revisit, date),
            "Page-ID": col("page_id"),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": octet_length(http_header)
            + when(is_revisit, 0).otherwise(col("size")),
        },
    )
    return captures.join(originals, "address", "left").select(
        when(is_revisit, content_address(lit(b"")))
        .otherwise(col("address"))
        .alias("address"),
        concat(warc_header, http_header).cast("binary").alias("head"),
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> ContentArchive:
    """Write one record per ``page_id, url, html`` row to a new archive, dated ``captured_at`` (default: now).

    Among pages with identical HTML of at least ``min_revisit_bytes``, the one with the smallest id becomes a response
    record and the rest become revisit records. Smaller pages are all responses, but their payloads are still
    deduplicated in storage.

    Null HTML is treated as empty, and HTML is never truncated. A null or empty URL becomes ``about:blank``. Null ids
    sort last and ties are broken by URL. Duplicate rows each get a record, and only one is the response. Other
    columns are ignored, and empty input gives an empty archive.
    """
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    pages = pages.select(
        "page_id", _target_uri().alias("uri"), text_bytes("html").alias("payload")
    )
    captures = pages.select(
        "page_id",
        "uri",
        expr("concat('<urn:uuid:', uuid(), '>')").alias("record_id"),
        content_address("payload").alias("address"),
        sha1("payload").alias("sha1"),
        length("payload").cast("bigint").alias("size"),
    )
    archive = ContentArchive(pages.sparkSession, path)
    archive.write(
        _build_record_headers(materialize(captures), date, min_revisit_bytes), pages
    )
    return archive


def header_field(name: str) -> Column:
    """Extract a WARC header field from ``head``, or null if it is missing or empty."""
    header = substring_index(col("head").cast("string"), _BLANK_LINE.decode(), 1)
    return nullif(
        regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        lit(""),
    )


def _find_revisit_targets(responses: DataFrame, revisits: DataFrame) -> DataFrame:
    """Return one ``original_id, refers_to, content`` row per revisited record id, even if responses share the id."""
    referenced_ids = materialize(
        revisits.select(col("original_id").alias("record_id")).distinct()
    )
    first_response = F.min(
        struct(isnull("page_id").alias("no_id"), "page_id", "content")
    ).alias("first")
    targets = (
        responses.join(referenced_ids, "record_id", "left_semi")
        .groupBy("record_id")
        .agg(first_response)
    )
    return materialize(
        targets.selectExpr(
            "record_id AS original_id", "first.page_id AS refers_to", "first.content"
        )
    )


def _resolve_revisits(records: DataFrame, content: Column) -> DataFrame:
    """Parse header fields and compute ``content`` from each payload, using the original's payload for revisits."""
    parsed_records = materialize(
        records.select(
            header_field("Page-ID").try_cast("bigint").alias("page_id"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Record-ID").alias("record_id"),
            header_field("WARC-Refers-To").alias("original_id"),
            content.alias("content"),
        )
    )
    responses = parsed_records.filter("record_type = 'response'")
    revisits = parsed_records.filter("record_type = 'revisit'").drop("content")
    resolved_revisits = revisits.join(
        _find_revisit_targets(responses, revisits), "original_id", "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True)


def index_records(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` for each response or revisit.

    The size and base32 SHA-1 are computed from the payload; a revisit uses the payload of the page it ``refers_to``.
    All three columns are null if that response is missing from the input. Duplicate records each produce a row. If
    several responses share a record id, revisits resolve to the one with the smallest page id.
    """
    payload_metadata = struct(
        length("payload").cast("bigint").alias("size"), sha1("payload").alias("sha1")
    )
    return _resolve_revisits(records, payload_metadata).select(
        "page_id",
        col("content.size").alias("payload_bytes"),
        sha1_base32("content.sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Convert responses and revisits back to ``page_id, url, html`` rows, decoding the payloads as UTF-8."""
    return _resolve_revisits(records, col("payload").cast("string")).selectExpr(
        "page_id", "url", "content AS html"
    )


def write_warc_files(
    records: DataFrame,
    path: str,
    records_per_file: int = 10_000,
    compression: str = "gzip",
) -> None:
    """Write records as WARC files to a new directory. Compression is per file, not per record; ``none`` disables it."""
    serialized = records.select(concat("head", "payload").cast("string"))
    serialized.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression, lineSep=_BLANK_LINE.decode()
    )


def _iter_stream_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        while (
            header.startswith(b"WARC/")
            and not header.endswith(_BLANK_LINE)
            and (line := stream.readline())
        ):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"{path} has a broken WARC record before byte {stream.tell()}"
            )
        if re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header):
            http_header, blank_line, block = block.partition(_BLANK_LINE)
            header += http_header + blank_line
        yield header, block


def _iter_file_records(files: pa.RecordBatch) -> Iterator[tuple[bytes, bytes]]:
    """Yield each file's records, reading from the ``content`` column if present and from ``path`` otherwise."""
    for i, uri in enumerate(files["path"].to_pylist()):
        if "content" in files.schema.names:
            source = pa.BufferReader(files["content"][i].as_buffer())
        else:
            file_system, path = open_file_system(uri)
            source = file_system.open_input_file(path)
        with io.BufferedReader(source, _BYTES_PER_READ) as stream:
            yield from _iter_stream_records(
                gzip.open(stream) if stream.peek(2).startswith(_GZIP_MAGIC) else stream,
                uri,
            )


def _parse_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for files in batches:
        for head, payload in _iter_file_records(files):
            records.append({"head": head, "payload": payload})
            buffered_bytes += len(head) + len(payload)
            if buffered_bytes > _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records)
                records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def read_warc_files(
    spark: SparkSession, path: Paths, through_spark: bool = False
) -> DataFrame:
    """Read plain or gzipped WARC files as ``head, payload`` rows. A malformed record fails the job with its file path.

    Tasks open the files with PyArrow and stream them record by record, so there is no file size limit. For storage
    that only Spark can access, set ``through_spark``; each file is then loaded into memory as stored and must be
    under 2 GB.
    """
    files = select_file_metadata(scan_files(spark, path), "content")
    parser_input = (
        files.select("path", "content") if through_spark else files.select("path")
    )
    return parser_input.mapInArrow(_parse_file_batches, "head binary, payload binary")
