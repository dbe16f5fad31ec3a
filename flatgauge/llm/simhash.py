"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, struct
from xxhash import xxh64_intdigest

from flatgauge.llm.arrays import (
    WHITE_SPACE,
    concat_ranges,
    split_words,
    iter_text_chunks,
    build_translation_table,
)
from flatgauge.llm.hamming import find_spanning_edges
from flatgauge.llm.rows import (
    document_key,
    limit_arrow_batches,
    select_documents_by_key,
)
from flatgauge.operators.groups import salted_join
from flatgauge.operators.linking import connected_components
from flatgauge.sources.scratch import stage

SHINGLE_WORDS, MAX_BITS_APART = 4, 4
HASH_SEED = 42

_TRANSLATION_TABLE = build_translation_table(WHITE_SPACE, fold_case=True)


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: a bit is set if it is set in more than half of the XXH64 shingle hashes."""
    words = split_words(texts, _TRANSLATION_TABLE)
    lengths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = concat_ranges(words.firsts[:-1], n_shingles)
    slices = map(
        slice,
        words.offsets[starts].tolist(),
        (words.offsets[starts + lengths.repeat(n_shingles)] - 1).tolist(),
    )
    shingles = map(words.data.tobytes().__getitem__, slices)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    non_empty = np.flatnonzero(n_shingles)
    offsets = (np.cumsum(n_shingles) - n_shingles)[non_empty]
    thresholds = n_shingles[non_empty] // 2
    for bit in range(64):
        fingerprints[non_empty] |= (
            np.add.reduceat(hashes >> bit & 1, offsets) > thresholds
        ).astype(np.uint64) << bit
    return fingerprints


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the SimHash of a text's space-joined word shingles, including duplicates, as a signed long.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``shingle_words`` words is
    treated as a single shingle. Null texts and texts without words have fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        chunk_hashes = [
            compute_simhashes(texts[chunk], shingle_words)
            for chunk in iter_text_chunks(texts, 1 << 18)
        ]
        return pa.array(np.concatenate(chunk_hashes).view(np.int64))

    return simhash(text)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_hamming_distance: int = MAX_BITS_APART,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within ``max_hamming_distance``.

    Returns only each document's ``key``, ``doc_id`` and ``fingerprint``, the lowest id in its component as
    ``component_id`` and that document's key as ``component_key``. Texts without words have fingerprint 0 and are
    linked like any others. ``component_id`` is null only if every id in the component is null.
    """
    limit_arrow_batches(documents.sparkSession)
    columns = [
        document_key().alias("key"),
        "doc_id",
        simhash_fingerprint("text", shingle_words).alias("fingerprint"),
    ]
    fingerprints = stage(documents.select(*columns))
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    grouped = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("key_rows")
        )
    )

    roots = connected_components(
        find_spanning_edges(grouped.select("fingerprint"), max_hamming_distance)
    )
    with_roots = grouped.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = with_roots.filter(col("root").isNotNull() | (col("key_rows") > 1))
    duplicates = stage(duplicates.withColumn("root", coalesce("root", "fingerprint")))
    components = duplicates.groupBy("root").agg(
        F.min("first").alias("leader"), count("*").alias("key_rows")
    )
    canonical_docs = salted_join(
        duplicates, components, "root", spread_by="fingerprint"
    ).select("fingerprint", "leader", "key_rows")

    canonical = coalesce("leader", sort_key)
    return salted_join(
        fingerprints, canonical_docs, "fingerprint", spread_by="key"
    ).select(
        *fingerprints.columns,
        canonical["doc_id"].alias("component_id"),
        canonical["key"].alias("component_key")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_hamming_distance: int = MAX_BITS_APART,
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the lowest id in each near-duplicate cluster."""
    clusters = find_near_duplicates(documents, shingle_words, max_hamming_distance)
    return select_documents_by_key(
        documents, clusters.filter(col("key") == col("component_key"))
    )
