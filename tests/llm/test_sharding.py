import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit

from flatgauge.llm import queries
from flatgauge.llm.sharding import Permutation, assign_shards, write_shards
from flatgauge.session import scoped_settings
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    read_texts_by_id,
    with_conflicting_columns,
)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    positions = Permutation(size, 7).forward(np.arange(size))
    assert (
        sorted(positions)
        == list(Permutation(size, 7).backward(positions))
        == list(range(size))
    )


def test_permutation_shuffles_by_seed_and_supports_large_sizes():
    indices = np.arange(20_000)
    first, second = (
        Permutation(len(indices), seed).forward(indices) for seed in (0, -1)
    )
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    large_permutation = Permutation(2**63 - 1, 1)
    assert list(
        large_permutation.backward(large_permutation.forward(np.array([0, 2**62])))
    ) == [0, 2**62]


def test_shards_are_balanced_contiguous_and_match_permutation(
    spark, corpus_dir, no_corpus_dir
):
    texts = sorted(
        (doc_id, text.encode()) for doc_id, text in read_texts_by_id(corpus_dir).items()
    )
    positions = Permutation(len(texts), 42).forward(np.arange(len(texts))).tolist()
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = queries.document_shards(spark, corpus_dir).collect()
    expected = [
        (
            doc_id,
            len(text) + 8,
            zlib.crc32(text),
            "rows",
            position % 24,
            position // 24,
            None,
        )
        for (doc_id, text), position in zip(texts, positions, strict=True)
    ]
    assert_same_rows(rows, expected)
    sizes = Counter(row.shard for row in rows)
    assert len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }
    assert queries.document_shards(spark, no_corpus_dir).isEmpty()


def test_sharding_with_ties_nulls_and_conflicting_columns_is_independent_of_partitioning(
    spark,
):
    df = with_conflicting_columns(
        make_documents_df(spark, ["a", "a", "b", None, "c"], [1, 1, 1, None, None])
    )
    df = df.withColumn("tags", create_map(lit("k"), "text"))
    columns = ["doc_id", "text", "shard", "slot", "_ticket"]
    baseline, repartitioned = (
        assign_shards(input_df, 2).select(columns).collect()
        for input_df in (df, df.repartition(3))
    )
    assert_same_rows(baseline, repartitioned)
    assert sorted(row[2:] for row in baseline) == sorted(
        (position % 2, position // 2, "mine") for position in range(5)
    )


def test_written_shards_contain_expected_rows_in_slot_order(spark, tmp_path):
    texts = [None, "", *(f"text {i}" for i in range(500))]
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_shards(
            with_conflicting_columns(make_documents_df(spark, texts)),
            str(tmp_path / "full"),
            3,
        )
    for shard in range(3):
        files = sorted((tmp_path / "full" / f"shard={shard}").glob("part-*"))
        written_texts = [
            text
            for file in files
            for text in pq.ParquetFile(file).read()["text"].to_pylist()
        ]
        indices = Permutation(len(texts), 42).backward(np.arange(shard, len(texts), 3))
        assert len(files) > 1 and written_texts == [texts[i] for i in indices]
    write_shards(make_documents_df(spark, []), str(tmp_path / "empty"), 3)
    assert not list((tmp_path / "empty").glob("shard=*"))
