import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from flatgauge.frames import create_local_dataframe
from flatgauge.llm import queries
from flatgauge.llm.hamming import (
    choose_optimal_segments,
    build_segments,
    find_spanning_edges,
)
from flatgauge.llm.simhash import drop_near_duplicates, simhash_fingerprint
from flatgauge.session import scoped_settings
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    read_texts_by_id,
    with_conflicting_columns,
)


def compute_simhash(text):
    words = text.encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_near_duplicate_groups_match_brute_force(spark, corpus_dir, no_corpus_dir):
    fingerprints = {
        doc_id: compute_simhash(text)
        for doc_id, text in read_texts_by_id(corpus_dir).items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    roots = find_connected_components(fingerprints, edges)
    assert len(set(roots.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)
    assert queries.near_duplicate_groups(spark, no_corpus_dir).isEmpty()


def test_single_shingle_fingerprint_matches_xxhash64(spark):
    row = (
        make_documents_df(spark, [" Só\tTWO "])
        .select(simhash_fingerprint("text"), xxhash64(lit("só two")))
        .first()
    )
    assert row[0] == row[1]


@pytest.mark.parametrize("segments", [2, 3, 5])
def test_skewed_buckets_preserve_connectivity_across_arrow_batches(spark, segments):
    rng, values = random.Random(segments), set()
    for cluster_size in [150] + [3] * 60:
        centre = rng.getrandbits(64)
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
            for _ in range(cluster_size)
        }
    values = [value - 2**63 for value in values]
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in values], "fingerprint long"
    )
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        edges = find_spanning_edges(
            fingerprints_df, 4, build_segments(segments, 4), tile_entries=4
        ).collect()
    expected_edges = [
        (a, b) for a, b in combinations(values, 2) if hamming_distance(a, b) <= 4
    ]
    assert find_connected_components(values, edges) == find_connected_components(
        values, expected_edges
    )


def test_edge_count_is_linear_in_cluster_size(spark):
    cluster = [((1 << a) | (1 << b),) for a, b in combinations(range(60), 2)]
    assert (
        len(cluster) - 1
        <= find_spanning_edges(
            create_local_dataframe(spark, cluster, "fingerprint long"), 4
        ).count()
        < 20 * len(cluster)
    )


def test_larger_corpus_uses_fewer_segments():
    assert [
        len(choose_optimal_segments(size, 4)) for size in (10**3, 10**8, 10**11)
    ] == [3, 3, 2]


def test_deduplicates_repeated_rows_null_ids_and_empty_texts(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    texts = [text_a, text_a, text_a, text_b, text_b, text_c, text_c, None, " "]
    ids = [2, 1, 1, None, 1, None, None, 5, 6]
    documents_df = with_conflicting_columns(make_documents_df(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, text_a), (1, text_b), (None, text_c), (5, None)],
    )
