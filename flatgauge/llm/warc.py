"""Read and write web pages as Zstandard-compressed WARC archives."""

import io
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_extract,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatgauge.llm.binary_files import read_binary_files, write_binary_files
from flatgauge.llm.warc_format import (
    EMPTY_EXTENSION_FRAME,
    Record,
    WarcError,
    compress_archive,
    declared_length,
    format_record,
    format_digest,
    read_archive,
)
from flatgauge.operators.groups import salted_join, top_n_per_group
from flatgauge.sources.scratch import stage

# Roll over to a new archive once the uncompressed records reach this size.
ARCHIVE_BYTES = 32 << 20
# Spark loads files up to this size into memory in full. Larger files are streamed through Arrow's file systems.
WHOLE_FILE_BYTES = 64 << 20
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BATCH_BYTES = 8 << 20
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, refers_to string, url string, date string, "
    "content_type string, payload_digest string, payload_bytes long, payload binary, error string"
)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: str = UNKNOWN_DATE,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row (page_id, url, html) to archives in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response record and the rest as revisit records. Rows tied for the largest id are all responses, and null ids
    sort lowest. Null html becomes an empty payload, a null URL becomes ``about:blank``, and invalid URI characters
    are percent-encoded. Extra columns are ignored. Empty input produces a directory that reads back as zero rows.
    """
    payload = coalesce("html", lit("")).cast("binary")
    content_hash = unhex(sha2(payload, 256)).alias("content")
    hashed_pages = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload"), content_hash
    )
    pages_by_hash = hashed_pages.where(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = pages_by_hash.agg(
        F.max("page_id").alias("original_id"), count("*").alias("key_rows")
    )
    records = salted_join(
        hashed_pages,
        originals.where(col("key_rows") > 1),
        "content",
        spread_by="page_id",
    )
    build_fn = partial(_build_archives, date=date, archive_bytes=archive_bytes)
    write_binary_files(
        records.drop("content").mapInArrow(build_fn, "content binary"),
        path,
        EMPTY_EXTENSION_FRAME,
    )


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read WARC archives from a file, directory or glob pattern, returning one row per record.

    ``payload`` is the record block without its HTTP headers. It is null for revisit records, whose ``payload_bytes``
    and ``payload_digest`` describe the referenced payload. A corrupt record fails the job if ``strict`` is set, and
    otherwise becomes a row with only ``archive``, ``offset`` and ``error`` populated.
    """
    files = read_binary_files(spark, path)
    is_small = col("length") <= whole_file_bytes
    files = files.where(is_small).unionByName(
        files.where(~is_small).drop("content"), allowMissingColumns=True
    )
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    return files.mapInArrow(
        partial(_read_archives, strict=strict, schema=to_arrow_schema(schema)), schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in revisit payloads in ``read_warc`` output from a record with the same digest in any archive.

    Revisits with no digest or no matching original keep a null payload. All other rows, including duplicates, pass
    through unchanged. Columns outside the ``read_warc`` schema are dropped.
    """
    records = stage(records.select(*StructType.fromDDL(_RECORD_SCHEMA).names))
    needs_lookup = (
        col("record_type").eqNullSafe("revisit") & col("payload_digest").isNotNull()
    )
    revisits = (
        records.where(needs_lookup)
        .drop("payload")
        .withColumn("place", xxhash64("archive", "offset"))
    )
    digest_counts = revisits.groupBy("payload_digest").agg(count("*").alias("key_rows"))
    candidates = records.dropna(subset=["payload_digest", "payload"])
    originals = top_n_per_group(
        candidates, ["payload_digest"], ["archive", "offset"], 1
    ).select("payload_digest", "payload")
    filled = salted_join(
        revisits,
        originals.join(digest_counts, "payload_digest"),
        "payload_digest",
        spread_by="place",
    )
    return records.where(~needs_lookup).unionByName(filled.drop("place"))


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_warc``, or return null if there is none."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _format_record_id(page_id: int | None) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}>"


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_CHARACTERS),
        "WARC-Payload-Digest": format_digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(original_id),
        }
    http_head = _HTTP_HEAD % len(payload)
    return format_record(headers, http_head if is_revisit else http_head + payload)


def _batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _build_archives(
    batches: Iterator[pa.RecordBatch], date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 256)
        for page in batch.slice(i, 256).to_pylist()
    )
    for records in _batch_by_size(
        (_build_page_record(**page, date=date) for page in pages), len, archive_bytes
    ):
        yield pa.record_batch({"content": [compress_archive(records)]})


def _read_archives(
    batches: Iterator[pa.RecordBatch], strict: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows = _iter_archive_rows(path, content.as_py(), strict)
            for chunk in _batch_by_size(
                rows, lambda row: 512 + len(row.get("payload") or b""), _BATCH_BYTES
            ):
                yield pa.RecordBatch.from_pylist(chunk, schema)


def _iter_archive_rows(
    path: str, content: bytes | None, strict: bool
) -> Iterator[dict]:
    if content is None:
        file_system, file_path = FileSystem.from_uri(quote(path, ":/@"))
        stream = io.BufferedReader(file_system.open_input_file(file_path), 1 << 20)
    else:
        stream = io.BytesIO(content)
    with stream:
        for offset, record in read_archive(stream):
            if isinstance(record, WarcError) and strict:
                raise ValueError(f"{path}, offset {offset}: {record}")
            fields = (
                {"error": str(record)}
                if isinstance(record, WarcError)
                else _extract_record_fields(record)
            )
            yield {"archive": path, "offset": offset, **fields}


def _extract_record_fields(record: Record) -> dict:
    headers = record.headers
    is_revisit = record.headers["warc-type"] == "revisit"
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers["warc-date"],
        "content_type": (record.http_headers or headers).get("content-type"),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload_bytes": (
            declared_length(record.http_headers) if is_revisit else len(record.payload)
        ),
        "payload": None if is_revisit else record.payload,
    }
