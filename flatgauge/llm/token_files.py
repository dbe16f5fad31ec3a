"""Read and write corpus token ids as Simple-8b files, which a trainer can memory-map for random access.

File layout (little-endian, 8-byte aligned):

    header     magic, file number, counts (tokens, documents, null document ids, blocks, words), CRC-32 of the body
    body       document ids, per-document token counts, block index, Simple-8b words
    trailer    magic

The corpus is the concatenation of the files in file number order. Documents with a null id come first.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, conv, substring, xxhash64

from flatgauge.llm.arrays import iter_chunks, lengths_to_offsets
from flatgauge.llm.binary_files import read_binary_files, write_binary_files
from flatgauge.llm.simple8b import (
    BLOCK_ENTRY,
    Blocks,
    concat_blocks,
    decode_range,
    encode,
)
from flatgauge.llm.tokenizing import SharedEncoder
from flatgauge.operators.groups import with_running_totals

MAGIC, TRAILER = b"S8BTOK01", b"S8BTOKEN"
FILE_BYTES = 16 << 20

_HEADER_FORMAT = "<8s7q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_IDS_PER_DECODE = 1 << 18
_DOCUMENT_SCHEMA = (
    "file_no long, doc_id long, start long, n_tokens long, ids_crc32 long"
)


class EncodedDocuments(NamedTuple):
    doc_ids: pa.Array
    counts: np.ndarray
    blocks: Blocks


def write_token_files(
    documents: DataFrame,
    path: str,
    end_id: int,
    vocabulary: str | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each text, append ``end_id`` and write the results to a new directory, ordered by ``doc_id``.

    A null or empty text produces only ``end_id``. Null ids sort first. Rows with the same id, including duplicates,
    are all written, ordered by text hash. Files roll over after reaching ``file_bytes``, always at a document
    boundary. Other columns are ignored. An empty input produces a directory that reads back as an empty DataFrame.
    """
    sort_keys = ["doc_id", xxhash64("text")]
    texts_df = documents.select(col("doc_id").cast("long"), "text")
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encoder = SharedEncoder(documents.sparkSession, vocabulary)
    build_files = partial(
        _build_files, encoder=encoder, end_id=end_id, file_bytes=file_bytes
    )
    write_binary_files(
        sorted_df.mapInArrow(build_files, "content binary"), path, TRAILER
    )


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (corpus offset), ``n_tokens``, ``ids_crc32`` and ``ids``.

    The checksum covers the decoded token ids as little-endian 32-bit integers. If ``with_ids`` is false, the ids are
    still decoded but are not returned to Spark. A corrupt file raises an error.
    """
    files_df = read_binary_files(spark, path)
    file_counts_df = files_df.select(
        _header_field(1).alias("file_no"), _header_field(2).alias("n_ids")
    )
    file_offsets_df = with_running_totals(
        file_counts_df, [], ["file_no"], {"ids": col("n_ids")}
    ).select("file_no", "ids_before")
    schema = f"{_DOCUMENT_SCHEMA}, ids array<long>" if with_ids else _DOCUMENT_SCHEMA
    documents = files_df.mapInArrow(
        partial(_read_files, with_ids=with_ids), schema
    ).join(file_offsets_df, "file_no")
    return documents.withColumn("start", col("start") + col("ids_before")).drop(
        "file_no", "ids_before"
    )


def _header_field(field_index: int) -> Column:
    big_endian = concat(
        *(
            substring("content", 8 * field_index + byte_pos, 1)
            for byte_pos in range(8, 0, -1)
        )
    )
    return conv(F.hex(big_endian), 16, 10).try_cast("long")


def _build_files(
    batches: Iterator[pa.RecordBatch],
    encoder: SharedEncoder,
    end_id: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    file_no, chunks = TaskContext.get().partitionId() << 32, []
    for batch in batches:
        for chunk, ids, counts in encoder.get().encode(batch["text"]):
            terminated_ids = np.insert(ids.view(np.uint32), np.cumsum(counts), end_id)
            chunks.append(
                EncodedDocuments(
                    pa.concat_arrays([batch["doc_id"][chunk]]),
                    counts + 1,
                    encode(terminated_ids),
                )
            )
            if (
                sum(
                    chunk.blocks.words.nbytes + 16 * len(chunk.counts)
                    for chunk in chunks
                )
                >= file_bytes
            ):
                yield _serialize_token_file(file_no, chunks)
                file_no, chunks = file_no + 1, []
    if chunks:
        yield _serialize_token_file(file_no, chunks)


def _serialize_token_file(
    file_no: int, chunks: list[EncodedDocuments]
) -> pa.RecordBatch:
    doc_ids = pa.concat_arrays([chunk.doc_ids for chunk in chunks])
    counts = np.concatenate([chunk.counts for chunk in chunks])
    blocks = concat_blocks([chunk.blocks for chunk in chunks])
    body = b"".join(
        [doc_ids.fill_null(0).to_numpy(), counts, blocks.entries, blocks.words]
    )
    header_counts = (
        counts.sum(),
        len(counts),
        doc_ids.null_count,
        len(blocks.entries),
        len(blocks.words),
    )
    return pa.record_batch(
        {
            "content": [
                struct.pack(
                    _HEADER_FORMAT, MAGIC, file_no, *header_counts, zlib.crc32(body)
                )
                + body
            ]
        }
    )


def parse_token_file(content: memoryview) -> tuple[int, EncodedDocuments]:
    """Validate a token file and return its file number and its contents as zero-copy views of ``content``."""
    if (
        len(content) < _HEADER_BYTES
        or content[: len(MAGIC)] != MAGIC
        or content[-len(TRAILER) :] != TRAILER
    ):
        raise ValueError("Not a complete token file")
    _, file_no, _, n_documents, n_null_ids, n_blocks, n_words, checksum = (
        struct.unpack_from(_HEADER_FORMAT, content)
    )
    body = content[_HEADER_BYTES : -len(TRAILER)]
    if zlib.crc32(body) != checksum:
        raise ValueError(f"Token file {file_no} fails its checksum")
    doc_ids, counts = np.frombuffer(body, "<i8", 2 * n_documents).reshape(2, -1)
    entries = np.frombuffer(body, BLOCK_ENTRY, n_blocks, 16 * n_documents)
    words = np.frombuffer(body, "<u8", n_words, 16 * n_documents + entries.nbytes)
    doc_ids = pa.array(doc_ids, mask=np.arange(n_documents) < n_null_ids)
    return file_no, EncodedDocuments(doc_ids, counts, Blocks(entries, words))


def _read_files(
    batches: Iterator[pa.RecordBatch], with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for content in (content for batch in batches for content in batch["content"]):
        file_no, (doc_ids, counts, blocks) = parse_token_file(
            memoryview(content.as_buffer()).cast("B")
        )
        starts = lengths_to_offsets(counts)
        for chunk in iter_chunks(counts, _IDS_PER_DECODE):
            ids = decode_range(blocks, starts[chunk.start], starts[chunk.stop]).astype(
                "<u4"
            )
            offsets = lengths_to_offsets(counts[chunk])
            columns = {
                "file_no": np.full(len(offsets) - 1, file_no),
                "doc_id": doc_ids[chunk],
                "start": starts[chunk],
                "n_tokens": counts[chunk],
                "ids_crc32": [
                    zlib.crc32(ids[start:stop])
                    for start, stop in pairwise(offsets.tolist())
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.astype(np.int64)
                )
            yield pa.record_batch(columns)
