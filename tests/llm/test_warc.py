"""Tests for reading and writing WARC archives. The corrupt records and archives are synthetic."""

import io
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from flatgauge.frames import create_local_dataframe
from flatgauge.llm import queries, queries_sql
from flatgauge.llm.warc import parse_page_id, read_warc, resolve_revisits, write_warc
from flatgauge.llm.warc_format import (
    DICTIONARY_MAGIC,
    compress_archive,
    format_record,
    format_digest,
    read_archive,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2030-01-01T00:00:00Z",
}
RECORD = format_record(
    {**HEADERS, "WARC-Block-Digest": format_digest(b"hello")}, b"hello"
)


def read_payloads_or_errors(archive):
    return [
        getattr(record, "payload", None) or str(record)
        for _, record in read_archive(io.BytesIO(archive))
    ]


def test_archived_pages_query_matches_sql(spark, corpus_dir, no_corpus_dir):
    for data_dir in (corpus_dir, no_corpus_dir):
        assert_matches_sql(
            queries.archived_pages(spark, data_dir),
            data_dir,
            queries_sql.ARCHIVED_PAGES,
        )


def test_archives_embed_dictionary_and_support_whole_file_and_streaming_reads(
    spark, tmp_path
):
    pages = [
        (
            i,
            f"https://pages.example/{i}",
            f"<html><p>{generate_text(i, 200)}</p></html>",
        )
        for i in range(400)
    ]
    output_dir = tmp_path / "with space"
    write_warc(
        create_local_dataframe(spark, pages, PAGES_SCHEMA).coalesce(1),
        str(output_dir),
        archive_bytes=300_000,
    )
    for limit in (0, 10**9):
        records_df = read_warc(spark, str(output_dir), whole_file_bytes=limit)
        assert_same_rows(
            records_df.select(
                parse_page_id("record_id"), "url", records_df.payload.cast("string")
            ),
            pages,
        )

    archives = [path.read_bytes() for path in sorted(output_dir.glob("part-*"))]
    magic, size = struct.unpack_from("<II", archives[0])
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archives[0][8 : 8 + size])
    )
    decompressed = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(archives[0], read_across_frames=True)
        .read()
    )
    assert len(archives) > 1 and magic == DICTIONARY_MAGIC
    assert decompressed.count(b"WARC/1.1\r\n") == len(
        read_payloads_or_errors(archives[0])
    )
    assert "ictionary" in read_payloads_or_errors(archives[0][8 + size :])[0]


def test_reads_uncompressed_dictionary_extension_frames_and_frames_without_content_size():
    dictionary = zstandard.train_dictionary(
        2000,
        [
            format_record(HEADERS, generate_text(seed, 40).encode())
            for seed in range(99)
        ],
    )
    frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(RECORD)
    dictionary_frame = (
        struct.pack("<II", DICTIONARY_MAGIC, len(dictionary.as_bytes()))
        + dictionary.as_bytes()
    )
    assert (
        read_payloads_or_errors(
            dictionary_frame + frame + struct.pack("<II", 0x184D2A5F, 2) + b"hi" + frame
        )
        == [b"hello"] * 2
    )


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.1", b"WARC/2.0", "no WARC version line"),
        (b"WARC-Type:", b"WARC Type", "malformed header line"),
        (b"WARC-Record-ID", b"Other", "missing header warc-record-id"),
        (b"resource", b"revisit", "missing header warc-profile"),
        (b"2030-01", b"January", "malformed date"),
        (b"Length: 5", b"Length: 4", "the block does not have the declared length"),
        (b"Length: 5", b"Length: -5", "the block does not have the declared length"),
        (
            b"hello\r\n\r\n",
            b"hello\r\n\r\n" + RECORD,
            "the block does not have the declared length",
        ),
        (b"hello", b"jello", "wrong warc-block-digest"),
        (b"WARC-Type: resource", b"warc-type:\r\n\tresource", b"hello"),
    ],
)
def test_reports_malformed_record_and_continues_reading(old, new, error):
    assert read_payloads_or_errors(
        compress_archive([RECORD.replace(old, new), RECORD])
    ) == [error, b"hello"]


def test_corrupt_frames_raise_in_strict_mode_and_yield_error_rows_otherwise(
    spark, tmp_path
):
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    (tmp_path / "a.warc.zst").write_bytes(
        frame[:-1] + bytes([frame[-1] ^ 1]) + frame + frame[:-9]
    )
    (tmp_path / "b.warc.zst").write_bytes(b"plain text")
    rows = (
        read_warc(spark, str(tmp_path), strict=False)
        .orderBy("archive", "offset")
        .collect()
    )
    assert [row.offset for row in rows] == [
        0,
        len(frame),
        2 * len(frame),
        0,
    ] and "checksum" in rows[0].error
    assert [row.error for row in rows[1:]] == [
        None,
        "the archive is cut off",
        "not a Zstandard frame",
    ]
    with pytest.raises(PythonException, match="b.warc.zst, offset 0"):
        read_warc(spark, str(tmp_path / "b.warc.zst")).collect()


def test_handles_duplicates_nulls_small_payloads_and_conflicting_columns(
    spark, tmp_path
):
    pages = [
        (2, "u", "long"),
        (2, "u", "long"),
        (None, "a b\r\nX: é", "long"),
        (3, None, None),
        (4, "u", ""),
    ]
    write_warc(
        with_conflicting_columns(create_local_dataframe(spark, pages, PAGES_SCHEMA)),
        str(tmp_path / "out"),
        min_revisit_bytes=1,
    )
    records_df = read_warc(spark, str(tmp_path / "out"))
    assert_same_rows(
        records_df.select(
            parse_page_id("record_id"),
            "url",
            "payload_bytes",
            parse_page_id("refers_to"),
        ),
        [
            *[(2, "u", 4, None)] * 2,
            (None, "a%20b%0D%0AX:%20%C3%A9", 4, 2),
            (3, "about:blank", 0, None),
            (4, "u", 0, None),
        ],
    )


def test_resolve_revisits_restores_all_payloads(spark, tmp_path, small_tasks):
    pages = [
        (page_id, None, html)
        for page_id, html in enumerate([None, "", "<p>é</p>", *["<p>hot</p>"] * 100])
    ]
    write_warc(
        create_local_dataframe(spark, pages, PAGES_SCHEMA), str(tmp_path / "archives")
    )
    records_df = read_warc(spark, str(tmp_path / "archives")).selectExpr(
        "*", "1 AS place", "1 AS key_rows", "1 AS _salt"
    )
    resolved_df = resolve_revisits(records_df).select(
        parse_page_id("record_id"), "payload"
    )
    assert_same_rows(
        resolved_df, [(page_id, (html or "").encode()) for page_id, _, html in pages]
    )
    unmatched_df = resolve_revisits(records_df.filter("record_type = 'revisit'"))
    assert_same_rows(unmatched_df.select("payload"), [(None,)] * 100)
    assert resolve_revisits(records_df.limit(0)).isEmpty()
