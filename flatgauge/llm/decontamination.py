"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum word n-gram hash in each window is selected as a fingerprint. A document that shares a full window with a
benchmark item therefore shares a fingerprint with it, at the same offset in the window. Documents and items are joined
on fingerprint, and each match is extended word by word to rule out hash collisions.

A common phrase can be a fingerprint of many items and documents, which skews the join. Such fingerprints are split by
their surrounding windows, so a document joins only to items it shares a window with. Keys that occur in many documents
are salted.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flatgauge.llm.arrays import (
    TokenizedTexts,
    sliding_uint64,
    extract_byte_ranges,
    hash_ngrams,
    mix64,
    sliding_window_reduce,
    split_words,
    iter_text_chunks,
    build_translation_table,
)
from flatgauge.llm.rows import document_key, limit_arrow_batches
from flatgauge.llm.spans import merge_spans, span, total_length
from flatgauge.operators.groups import salted_join_on_keys
from flatgauge.sources.scratch import stage

WINDOW_WORDS, GRAM_WORDS = 10, 5
# Document fingerprints are prefiltered against a fixed-size (4 MiB) bitmap of the benchmark fingerprints.
FILTER_BITS = 1 << 25
# Fingerprints with more benchmark occurrences than this are split as skewed. The value does not affect results.
CROWDED_PLACES = 8

# A word is a run of ASCII letters, digits and non-ASCII characters.
_TRANSLATION_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)
_JOIN_KEY = ["window", "fingerprint"]
_FINGERPRINT_SCHEMA = (
    "window int, fingerprint long, position int, lead int, context binary"
)
_SCAN_RESULT_SCHEMA = (
    f"key string, doc_id long, n_words long, found array<struct<{_FINGERPRINT_SCHEMA}>>"
)


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Report where each document shares ``window`` consecutive words with a benchmark item (item_id, text).

    An item shorter than ``window`` is treated as a single window. Items with no words or null text are ignored. A-Z
    are lowercased. The report contains the document's ``key`` and ``doc_id``, ``n_words``, the maximal runs of matched
    words (``hit_spans``), the matched word count ``n_hit``, the sorted ``item_ids`` and ``contaminated``. Other input
    columns are dropped. Duplicate items count once. An item with a null id still matches but is not listed.
    """
    if not 1 <= gram <= window:
        raise ValueError("A gram has from one word to a whole window")
    limit_arrow_batches(documents.sparkSession)
    item_schema = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, {_FINGERPRINT_SCHEMA}"
    winnow_items = partial(_fingerprint_benchmark_items, window=window, gram=gram)
    items = stage(
        benchmark.select("item_id", "text")
        .mapInArrow(winnow_items, item_schema)
        .drop("position")
        .distinct()
    )
    windows = [row.window for row in items.select("window").distinct().collect()] or [
        window
    ]

    winnow_documents = partial(
        _fingerprint_documents,
        windows=windows,
        gram=gram,
        bitmap=_broadcast_fingerprint_bitmap(items),
    )
    texts = documents.select(
        document_key().alias("key"), col("doc_id").cast("long"), "text"
    )
    fingerprinted = stage(texts.mapInArrow(winnow_documents, _SCAN_RESULT_SCHEMA))

    matches = _extended(
        _join_benchmark_fingerprints(
            fingerprinted.select("key", inline("found")), items
        )
    )
    hits = matches.groupBy("key").agg(
        merge_spans(collect_set("span")).alias("hit_spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    report = fingerprinted.drop("found").join(hits, "key", "left")
    report = report.withColumns(
        {name: coalesce(name, array()) for name in ("hit_spans", "item_ids")}
    )
    return report.withColumns(
        {"n_hit": total_length(col("hit_spans")), "contaminated": size("hit_spans") > 0}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents that share no window with the benchmark, preserving all columns."""
    report = find_benchmark_overlap(
        documents, benchmark, window, min(GRAM_WORDS, window)
    )
    contaminated = stage(report.filter("contaminated").select("key").distinct())
    return documents.join(
        contaminated, document_key() == contaminated["key"], "left_anti"
    )


def winnow(
    words: TokenizedTexts, word_hashes: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and hash of each n-gram with the minimum hash in some window, including ties."""
    gram = min(gram, window)
    hashes = hash_ngrams(word_hashes, gram) | 1
    max_offset = window - gram
    starts = words.windows(window)
    window_minima = np.zeros(len(hashes) + max_offset, np.uint64)
    window_minima[starts + max_offset] = sliding_window_reduce(
        np.minimum, hashes, max_offset + 1
    )[starts]
    selected = np.flatnonzero(
        hashes == sliding_window_reduce(np.maximum, window_minima, max_offset + 1)
    )
    return selected, mix64(hashes[selected])


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """Hash each word from its length and its first and last eight bytes."""
    starts = words.offsets[:-1]
    lengths = np.diff(words.offsets) - 1
    n_bytes = np.minimum(lengths, 8)
    packed = sliding_uint64(words.data)
    unused_bits = (64 - 8 * n_bytes).view(np.uint64)
    head = packed[starts] << unused_bits
    tail = packed[starts + lengths - n_bytes] << unused_bits
    return mix64(mix64(head + lengths.view(np.uint64)) + tail)


def _build_fingerprint_batch(
    words: TokenizedTexts,
    gram_starts: np.ndarray,
    hashes: np.ndarray,
    window: int,
    gram: int,
) -> pa.RecordBatch:
    """Build a batch of fingerprints with the words of all enclosing windows, ``lead`` of which precede the n-gram."""
    text_indices = np.searchsorted(words.firsts, gram_starts, "right") - 1
    start = np.maximum(gram_starts - max(window - gram, 0), words.firsts[text_indices])
    stop = np.minimum(gram_starts + window, words.firsts[text_indices + 1])
    columns = {
        "owner": text_indices,
        "window": np.full(len(gram_starts), window, np.int32),
        "fingerprint": hashes.view(np.int64),
        "position": (gram_starts - words.firsts[text_indices]).astype(np.int32),
        "lead": (gram_starts - start).astype(np.int32),
        "context": extract_byte_ranges(
            words.data,
            words.offsets[start],
            words.offsets[stop] - words.offsets[start] - 1,
        ),
    }
    return pa.record_batch(columns)


def _fingerprint_benchmark_items(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for items in (
        batch[chunk] for batch in batches for chunk in iter_text_chunks(batch["text"])
    ):
        item_windows = np.minimum(
            split_words(items["text"], _TRANSLATION_TABLE).counts, window
        )
        for item_window in np.unique(item_windows[item_windows > 0]).tolist():
            item_group = items.filter(item_windows == item_window)
            words = split_words(item_group["text"], _TRANSLATION_TABLE)
            fingerprints = _build_fingerprint_batch(
                words,
                *winnow(words, hash_words(words), item_window, gram),
                item_window,
                gram,
            )
            yield fingerprints.set_column(
                0, "item_id", item_group["item_id"].take(fingerprints["owner"])
            )


def _broadcast_fingerprint_bitmap(items: DataFrame) -> Broadcast:
    bit_index = col("fingerprint").bitwiseAND(FILTER_BITS - 1).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bitmap_words = (
        items.groupBy(shiftright(bit_index, 6).alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return items.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def _fingerprint_documents(
    batches: Iterator[pa.RecordBatch],
    windows: Sequence[int],
    gram: int,
    bitmap: Broadcast,
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[chunk] for batch in batches for chunk in iter_text_chunks(batch["text"])
    ):
        words = split_words(texts["text"], _TRANSLATION_TABLE)
        window_batches = []
        word_hashes = hash_words(words)
        for window in windows:
            gram_starts, hashes = winnow(words, word_hashes, window, gram)
            bit_indices = hashes & (FILTER_BITS - 1)
            in_bitmap = bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
            window_batches.append(
                _build_fingerprint_batch(
                    words, gram_starts[in_bitmap], hashes[in_bitmap], window, gram
                )
            )
        fingerprints = pa.concat_batches(window_batches).sort_by("owner")
        offsets = np.searchsorted(
            fingerprints["owner"].to_numpy(), np.arange(len(texts) + 1)
        ).astype(np.int32)
        fingerprint_lists = pa.ListArray.from_arrays(
            offsets, fingerprints.drop_columns("owner").to_struct_array()
        )
        yield pa.record_batch(
            {
                "key": texts["key"],
                "doc_id": texts["doc_id"],
                "n_words": words.counts,
                "found": fingerprint_lists,
            }
        )


def _split_skewed_fingerprints(
    fingerprints: DataFrame, skewed_keys: DataFrame
) -> DataFrame:
    """Tokenize each context into ``words`` and split skewed fingerprints into one per window in their context."""

    def build_entry(fingerprint: Column, lead: Column, words: Column) -> Column:
        return struct(
            fingerprint.alias("fingerprint"), lead.alias("lead"), words.alias("words")
        )

    def build_window_entry(start: Column) -> Column:
        lead = col("lead") - start
        words = F.slice("words", start + 1, col("window"))
        return build_entry(xxhash64("fingerprint", lead, words), lead, words)

    flagged = fingerprints.join(skewed_keys, _JOIN_KEY, "left")
    flagged = flagged.withColumn("words", split(col("context").cast("string"), " "))
    per_window = transform(
        sequence(lit(0), size("words") - col("window")), build_window_entry
    )
    unsplit = array(build_entry(col("fingerprint"), col("lead"), col("words")))
    other_columns = fingerprints.drop("fingerprint", "lead", "context").columns
    return flagged.select(
        *other_columns,
        inline(when(col("n_places").isNull(), unsplit).otherwise(per_window)),
    )


def _join_benchmark_fingerprints(found: DataFrame, items: DataFrame) -> DataFrame:
    """Join document fingerprints to the benchmark, returning one row per occurrence (item_id, item_lead, item)."""
    counts = items.groupBy(*_JOIN_KEY).agg(count("*").alias("n_places"))
    skewed_keys = stage(counts.filter(col("n_places") > CROWDED_PLACES))
    doc_rows, item_rows = (
        _split_skewed_fingerprints(side, skewed_keys) for side in (found, items)
    )
    occurrence = struct(
        "item_id", col("lead").alias("item_lead"), col("words").alias("item")
    )
    occurrences = item_rows.groupBy(*_JOIN_KEY).agg(
        collect_set(occurrence).alias("places")
    )
    shared_keys = (
        doc_rows.groupBy(*_JOIN_KEY)
        .agg(count("*").alias("key_rows"))
        .join(occurrences, _JOIN_KEY)
    )
    return salted_join_on_keys(
        doc_rows, shared_keys, _JOIN_KEY, spread_by="key"
    ).select(*doc_rows.columns, inline("places"))


def _extended(hits: DataFrame) -> DataFrame:
    """Extend each hit in both directions and return (key, item_id, span) for those covering at least one window."""

    def count_matching_words(offsets: Column) -> Column:
        def words_match(offset: Column) -> Column:
            is_equal = get("words", col("lead") + offset) == get(
                "item", col("item_lead") + offset
            )
            return coalesce(is_equal, lit(False))

        return (array_position(transform(offsets, words_match), False) - 1).cast("int")

    start = col("position") - count_matching_words(sequence(lit(-1), -col("window")))
    end = col("position") + count_matching_words(sequence(lit(0), col("window")))
    extended = hits.select(
        "key", "item_id", "window", explode(array(span(start, end))).alias("span")
    )
    return extended.filter(col("span.end") - col("span.start") >= col("window")).drop(
        "window"
    )
