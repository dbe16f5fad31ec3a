"""Exact substring deduplication with suffix arrays.

The suffix array of a full corpus does not fit on one machine, so the corpus is partitioned into many small texts
such that identical windows are always colocated:

1. A window's *anchor* (minimizer) is the minimum hash of its n-grams. Identical windows have identical anchors.
2. Each anchor shared by multiple documents is assigned a *routing group* based on its first occurrence. Windows with
   any other anchor cannot be duplicates. Adjacent anchors in a copied passage share a group, keeping fragments long.
3. The distinct fragments of a group are concatenated into one text. Its suffix array makes identical windows
   adjacent, and all except those from the earliest document are marked as duplicates.
4. A group too large for one text, such as a line found in a third of the corpus, is split across texts and tasks.
   Each suffix array leaves its first occurrence of every window unresolved. These go through a second pass, with
   anchors almost as long as the window to redistribute them. The few groups that are still split are merged directly.

Hashes are only used to route fragments. Duplicates are identified by exact byte comparison.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from flatgauge.frames import union_all
from flatgauge.llm.arrays import (
    to_binary_array,
    iter_chunks,
    sliding_uint64,
    extract_byte_ranges,
    flatten_bytes,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    sliding_window_reduce,
    iter_text_chunks,
)
from flatgauge.llm.rows import (
    document_key,
    get_shuffle_partitions,
    materialize_and_clean_up,
    join_document_results,
)
from flatgauge.llm.spans import bind, find_gaps, merge_spans, span
from flatgauge.llm.suffix_array import build_suffix_arrays
from flatgauge.operators.groups import salted_join
from flatgauge.sources.scratch import stage

MIN_WINDOW, MAX_WINDOW = 8, 1024
# Texts are split into pieces and hash-partitioned into blocks. A block emits each anchor once, even for hot keys.
PIECE_WINDOWS = 1 << 18
BLOCK_BYTES = 4 << 20
# Anchors that first occur in the same byte range of this size share a routing group.
ROUTING_RANGE_BYTES = 256
# Maximum windows per fragment, target bytes per suffix array, and bytes per batch of suffix arrays built together.
FRAGMENT_WINDOWS = 512
TEXT_BYTES = 4096
LOCKSTEP_BYTES = 1_500_000

_HASH_CHUNK_BYTES = 1 << 15
_MAX_DOC_ID = np.iinfo(np.int64).max
# "place" is twice the routing range index within the block, plus 1 if the anchor occurs in several of its pieces.
_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u8"), ("place", "<u2")])
_ROUTE_DTYPE = np.dtype([("anchor", "<u8"), ("home", "<i8")])
_FRAGMENT_SCHEMA = "home long, key string, doc_id long, start int, bytes binary"
_SPAN_RESULT_SCHEMA = "key string, doc_id long, start int, end int, bytes binary"


def remove_repeated_substrings(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that also occurs in a document with a lower id.

    Adds ``removed``, the maximal removed byte spans, and ``kept``, the remaining bytes. ``kept`` is binary because a
    span can end mid-character; use ``make_valid_utf8`` to convert it to text. Substrings never cross document
    boundaries and are matched against the original input. Duplicates within a document, or between rows with the
    same id, are retained. A null id is treated as the highest. Nothing is removed from null, empty or short texts.
    """
    if not MIN_WINDOW <= window <= MAX_WINDOW:
        raise ValueError(f"A window has {MIN_WINDOW} to {MAX_WINDOW} bytes")

    def compute_removed_spans() -> DataFrame:
        spans = collect_list(span(col("start"), col("end")))
        return (
            _find_repeated_spans(_pieces(documents, window), window)
            .groupBy("key")
            .agg(merge_spans(spans).alias("runs"))
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        data = coalesce("text", lit("")).cast("binary")
        kept_bytes = when(result.isNull(), data).otherwise(
            bind(data, partial(_remove_spans, removed=result["runs"]))
        )
        return {"removed": coalesce(result["runs"], array()), "kept": kept_bytes}

    return join_document_results(
        documents,
        materialize_and_clean_up(documents.sparkSession, compute_removed_spans),
        build_output_columns,
    )


def _remove_spans(data: Column, removed: Column) -> Column:
    def extract_gap(gap: Column) -> Column:
        return substring(data, gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        )

    return array_join(
        transform(find_gaps(removed, length(data)), extract_gap), ""
    ).cast("binary")


def _pieces(documents: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping (key, doc_id, start, bytes) pieces so that each window is in exactly one piece."""
    texts_df = documents.filter(octet_length("text") >= window).select(
        document_key().alias("key"),
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("doc_id"),
        col("text").cast("binary").alias("bytes"),
    )
    exploded_df = texts_df.withColumn(
        "start", explode(sequence(lit(0), length("bytes") - window, lit(PIECE_WINDOWS)))
    )
    return exploded_df.withColumn(
        "bytes", substring("bytes", col("start") + 1, PIECE_WINDOWS + window - 1)
    )


def _find_repeated_spans(pieces: DataFrame, window: int) -> DataFrame:
    """Return (key, start, end) spans covering the duplicate windows in ``pieces``."""
    resolved_dfs = []
    for ngram_words in (max(1, window // 16), window // 8):
        fragments_df = stage(
            _find_shared_fragments(pieces, window, ngram_words)
        ).repartitionByRange("home", "key", "start")
        spans_df = stage(
            fragments_df.sortWithinPartitions("home").mapInArrow(
                partial(_find_duplicates_in_batches, window=window), _SPAN_RESULT_SCHEMA
            )
        )
        resolved_dfs.append(
            spans_df.filter(col("bytes").isNull()).select("key", "start", "end")
        )
        pieces = spans_df.filter(col("bytes").isNotNull()).drop("end")
    return union_all([*resolved_dfs, _merge_split_groups(pieces, window)])


def _find_shared_fragments(
    pieces: DataFrame, window: int, ngram_words: int
) -> DataFrame:
    """Return the fragments whose anchors (hashes of ``8 * ngram_words`` bytes) occur in multiple pieces."""
    total_bytes = pieces.agg(F.sum(length("bytes"))).first()[0] or 0
    n_blocks = max(math.ceil(total_bytes / BLOCK_BYTES), get_shuffle_partitions(pieces))
    partitioned_df = pieces.withColumn(
        "block", pmod(xxhash64("key", "start"), lit(n_blocks))
    ).repartition("block")
    blocks = partitioned_df.dropDuplicates(["block", "key", "start"]).groupBy("block")

    occurrences_df = blocks.applyInArrow(
        lambda block: _emit_anchor_occurrences(block, window, ngram_words, n_blocks),
        "bucket long, records binary, sender long",
    )
    routes_df = occurrences_df.groupBy("bucket").applyInArrow(
        _route_shared_anchors, "block long, records binary"
    )
    return blocks.cogroup(routes_df.groupBy("block")).applyInArrow(
        lambda block, packed_routes: _build_fragments(
            block, packed_routes, window, ngram_words
        ),
        _FRAGMENT_SCHEMA,
    )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, ngram_words: int
) -> tuple[np.ndarray, ...]:
    """Return the start, length, anchor and piece index of each run of windows with the same anchor."""
    chunk_runs = []
    for chunk in iter_chunks(np.diff(offsets), _HASH_CHUNK_BYTES):
        chunk_offsets = offsets[chunk.start : chunk.stop + 1]
        ngram_hashes = hash_ngrams(
            mix64(sliding_uint64(data[chunk_offsets[0] : chunk_offsets[-1]]).copy()),
            ngram_words,
            step=8,
        )
        anchors = sliding_window_reduce(
            np.minimum, ngram_hashes, window - 8 * ngram_words + 1
        )
        piece_indices = np.arange(chunk.start, chunk.stop, dtype=np.int32).repeat(
            np.diff(chunk_offsets)
        )[: len(anchors)]
        starts, lengths = find_runs(anchors, piece_indices)
        chunk_runs.append(
            (starts + chunk_offsets[0], lengths, anchors[starts], piece_indices[starts])
        )
    starts, lengths, anchors, piece_indices = map(np.concatenate, zip(*chunk_runs))
    lengths = np.minimum(lengths, offsets[piece_indices + 1] - window + 1 - starts)
    in_bounds = lengths > 0
    return (
        starts[in_bounds],
        lengths[in_bounds],
        anchors[in_bounds],
        piece_indices[in_bounds],
    )


def _pack_by_destination(
    records: np.ndarray, destinations: np.ndarray
) -> list[pa.Array]:
    """Pack fixed-size records into one binary value per destination to reduce the number of shuffled rows."""
    order = destinations.argsort()
    starts, lengths = find_runs(destinations[order])
    packed = to_binary_array(
        records.take(order).view(np.uint8),
        lengths_to_offsets(lengths) * records.itemsize,
    )
    return [pa.array(destinations[order[starts]], pa.int64()), packed]


def _emit_anchor_occurrences(
    block: pa.Table, window: int, ngram_words: int, n_buckets: int
) -> pa.Table:
    """Emit the first occurrence of each distinct anchor in a block, keyed by the anchor's hash bucket."""
    starts, _, anchors, piece_indices = _find_anchor_runs(
        *flatten_bytes(block["bytes"]), window, ngram_words
    )
    order = anchors.argsort()
    anchor_starts, _ = find_runs(anchors[order])
    first_runs = np.minimum.reduceat(order, anchor_starts)
    last_runs = np.maximum.reduceat(order, anchor_starts)
    records = np.empty(len(anchor_starts), _OCCURRENCE_DTYPE)
    records["anchor"] = anchors[first_runs]
    records["place"] = starts[first_runs] // ROUTING_RANGE_BYTES * 2 + (
        piece_indices[first_runs] != piece_indices[last_runs]
    )
    packed_columns = _pack_by_destination(
        records, (records["anchor"] % n_buckets).astype(np.int64)
    )
    return pa.table(
        [*packed_columns, pa.repeat(block["block"][0], len(packed_columns[0]))],
        ["bucket", "records", "sender"],
    )


def _route_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Assign each shared anchor a routing group and emit the route to every block that contains the anchor."""
    data, offsets = flatten_bytes(bucket["records"])
    occurrences = data.view(_OCCURRENCE_DTYPE)
    order = np.ascontiguousarray(occurrences["anchor"]).argsort()
    occurrences = occurrences.take(order)
    source_blocks = (
        bucket["sender"]
        .to_numpy()
        .repeat(np.diff(offsets) // _OCCURRENCE_DTYPE.itemsize)[order]
    )
    starts, lengths = find_runs(occurrences["anchor"])
    group_ids = np.minimum.reduceat(
        source_blocks << 16 | occurrences["place"] >> 1, starts
    ).repeat(lengths)
    is_shared = (lengths > 1).repeat(lengths) | (occurrences["place"] & 1 == 1)
    records = np.empty(is_shared.sum(), _ROUTE_DTYPE)
    records["anchor"], records["home"] = (
        occurrences["anchor"][is_shared],
        group_ids[is_shared],
    )
    return pa.table(
        _pack_by_destination(records, source_blocks[is_shared]), ["block", "records"]
    )


def _build_fragments(
    block: pa.Table, packed_routes: pa.Table, window: int, ngram_words: int
) -> pa.Table:
    """Merge a block's adjacent windows with the same routing group into fragments of bounded length."""
    data, offsets = flatten_bytes(block["bytes"])
    starts, lengths, anchors, piece_indices = _find_anchor_runs(
        data, offsets, window, ngram_words
    )
    routes = flatten_bytes(packed_routes["records"])[0].view(_ROUTE_DTYPE)
    route_indices = (
        pc.index_in(anchors, pa.array(routes["anchor"])).fill_null(-1).to_numpy()
    )
    is_shared = route_indices >= 0
    starts = starts[is_shared]
    lengths = lengths[is_shared]
    piece_indices = piece_indices[is_shared]
    group_ids = routes["home"][route_indices[is_shared]]

    window_offsets = lengths_to_offsets(lengths)
    first_runs, run_counts = find_runs(group_ids, starts - window_offsets[:-1])
    window_counts = window_offsets[first_runs + run_counts] - window_offsets[first_runs]
    fragment_counts = -(-window_counts // FRAGMENT_WINDOWS)
    fragment_offsets = (
        concat_ranges(np.zeros_like(fragment_counts), fragment_counts)
        * FRAGMENT_WINDOWS
    )
    first_runs = first_runs.repeat(fragment_counts)
    window_counts = np.minimum(
        window_counts.repeat(fragment_counts) - fragment_offsets, FRAGMENT_WINDOWS
    )
    starts = starts[first_runs] + fragment_offsets
    piece_indices = piece_indices[first_runs]
    return pa.table(
        {
            "home": mix64(group_ids[first_runs].view(np.uint64)).view(np.int64),
            "key": block["key"].take(piece_indices),
            "doc_id": block["doc_id"].take(piece_indices),
            "start": (
                block["start"].to_numpy()[piece_indices]
                + starts
                - offsets[piece_indices]
            ).astype(np.int32),
            "bytes": extract_byte_ranges(data, starts, window_counts + window - 1),
        }
    )


def _find_duplicates_in_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Mark exact copies of an earlier document's fragment as duplicates, then check the rest with suffix arrays."""
    for batch in batches:
        content_ids = batch["bytes"].dictionary_encode().indices.to_numpy()
        doc_ids = batch["doc_id"].to_numpy()
        min_doc_ids = np.full(len(batch), _MAX_DOC_ID)
        np.minimum.at(min_doc_ids, content_ids, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[content_ids]
        duplicates, distinct = batch.filter(is_duplicate), batch.filter(~is_duplicate)
        span_columns = {
            "end": pc.add(duplicates["start"], pc.binary_length(duplicates["bytes"]))
        }
        span_columns["bytes"] = pa.nulls(len(duplicates), pa.binary())
        yield pa.record_batch(
            {name: duplicates[name] for name in ("key", "doc_id", "start")}
            | span_columns
        )
        for chunk in iter_text_chunks(distinct["bytes"], LOCKSTEP_BYTES):
            yield _classify_fragment_spans(distinct[chunk], window)


def _split_groups_into_texts(
    group_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Partition fragments, sorted by group, into texts. Return text offsets and a mask of fragments in split groups.

    Small groups stay intact and share texts. The first and last groups are always marked as split because they may
    continue in another batch or task.
    """
    group_starts, group_sizes = find_runs(group_ids)
    is_split = offsets[group_starts + group_sizes] - offsets[group_starts] > TEXT_BYTES
    placement_offsets = np.where(
        is_split.repeat(group_sizes),
        offsets[:-1],
        offsets[group_starts].repeat(group_sizes),
    )
    text_starts, _ = find_runs(placement_offsets // TEXT_BYTES)
    is_split[[0, -1]] = True
    return np.append(offsets[text_starts], offsets[-1]), is_split.repeat(group_sizes)


def _classify_fragment_spans(fragments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return duplicate spans (with null ``bytes``) and unresolved spans from split groups (with their ``bytes``)."""
    data, offsets = flatten_bytes(fragments["bytes"])
    text_offsets, is_split = _split_groups_into_texts(
        fragments["home"].to_numpy(), offsets
    )
    fragment_indices = np.arange(len(fragments), dtype=np.int32).repeat(
        np.diff(offsets)
    )
    is_window_start, is_duplicate = np.zeros((2, len(data)), bool)
    is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = True

    order = build_suffix_arrays(data, text_offsets)
    order = order[is_window_start[order]]
    words = sliding_uint64(data).copy()
    is_run_start = np.arange(len(order)) == 0
    for byte_offset in (*range(0, window - 8, 8), window - 8):
        window_words = words[byte_offset:][order]
        is_run_start[1:] |= window_words[1:] != window_words[:-1]
    run_starts = np.flatnonzero(is_run_start)
    doc_ids = fragments["doc_id"].to_numpy()[fragment_indices[order]]
    is_duplicate[order] = doc_ids > np.minimum.reduceat(doc_ids, run_starts).repeat(
        np.diff(run_starts, append=len(order))
    )

    starts, lengths = find_runs(is_window_start, is_duplicate)
    should_emit = (
        is_duplicate[starts]
        | is_window_start[starts] & is_split[fragment_indices[starts]]
    )
    starts = starts[should_emit]
    lengths = lengths[should_emit] + window - 1
    fragment_indices = fragment_indices[starts]
    is_unresolved = ~is_duplicate[starts]
    doc_offsets = (
        fragments["start"].to_numpy()[fragment_indices]
        + starts
        - offsets[fragment_indices]
    )
    return pa.record_batch(
        {
            "key": fragments["key"].take(fragment_indices),
            "doc_id": fragments["doc_id"].take(fragment_indices),
            "start": doc_offsets.astype(np.int32),
            "end": (doc_offsets + lengths).astype(np.int32),
            "bytes": pc.if_else(
                is_unresolved,
                extract_byte_ranges(data, starts, lengths * is_unresolved),
                None,
            ),
        }
    )


def _merge_split_groups(unresolved_df: DataFrame, window: int) -> DataFrame:
    """Return windows that were the first occurrence in their own suffix array but have an earlier one in another."""
    exploded_df = unresolved_df.withColumn(
        "shift", explode(sequence(lit(0), length("bytes") - window))
    )
    windows_df = exploded_df.select(
        "key",
        "doc_id",
        (col("start") + col("shift")).alias("start"),
        substring("bytes", col("shift") + 1, window).alias("window"),
    )
    window_stats_df = windows_df.groupBy("window").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("key_rows")
    )
    joined_df = salted_join(
        windows_df,
        window_stats_df.filter(col("key_rows") > 1),
        "window",
        spread_by="key",
    )
    duplicates_df = joined_df.filter(col("doc_id") > col("first_id"))
    return duplicates_df.select("key", "start", (col("start") + window).alias("end"))
