import random

import pytest

from flatgauge.frames import create_local_dataframe
from flatgauge.llm import decontamination, queries, queries_sql
from flatgauge.llm.decontamination import drop_contaminated, find_benchmark_overlap
from flatgauge.session import scoped_settings
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import make_documents_df, with_conflicting_columns, write_corpus

BENCHMARK_WORDS = [f"w{i}" for i in range(30)]


def test_benchmark_overlap_matches_reference_sql(spark, corpus_dir, no_corpus_dir):
    for data_dir in (corpus_dir, no_corpus_dir):
        assert_matches_sql(
            queries.benchmark_overlap(spark, data_dir),
            data_dir,
            queries_sql.BENCHMARK_OVERLAP,
        )


@pytest.mark.parametrize("crowd", [0, decontamination.CROWDED_PLACES, 10**6])
def test_overlap_handles_hash_collisions_saturated_filter_and_shuffle_join(
    spark, sample_dir, tmp_path, monkeypatch, crowd
):
    # The two long words have the same length, prefix and suffix, so their hashes collide.
    rng = random.Random(1)
    words = ["a", "12345678x12345678", "12345678y12345678"]
    documents = [
        {"doc_id": i, "text": " ".join(rng.choices(words, k=rng.randrange(200)))}
        for i in range(80)
    ]
    items = [
        {"item_id": i, "text": " ".join(rng.choices(words, k=i))} for i in range(4, 30)
    ]
    data_dir = write_corpus(sample_dir, tmp_path, documents=documents, benchmark=items)
    monkeypatch.setattr(decontamination, "FILTER_BITS", 64)
    monkeypatch.setattr(decontamination, "CROWDED_PLACES", crowd)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            queries.benchmark_overlap(spark, data_dir),
            data_dir,
            queries_sql.BENCHMARK_OVERLAP,
        )


def test_detects_ten_word_overlaps_but_not_nine_word_overlaps(spark):
    ngrams = [
        BENCHMARK_WORDS[start : start + length]
        for length in (9, 10)
        for start in range(21)
    ]
    df = make_documents_df(
        spark, [" ".join(["before", *ngram, "after"]) for ngram in ngrams]
    )
    benchmark = create_local_dataframe(
        spark, [("quiz", " ".join(BENCHMARK_WORDS))], "item_id string, text string"
    )
    hit = ([{"start": 1, "end": 11}], ["quiz"])
    expected = [
        (doc_id, *(hit if len(ngram) == 10 else ([], [])))
        for doc_id, ngram in enumerate(ngrams)
    ]
    assert_same_rows(
        find_benchmark_overlap(df, benchmark).select("doc_id", "hit_spans", "item_ids"),
        expected,
    )


def test_drop_contaminated_handles_duplicates_null_ids_and_conflicting_columns(spark):
    leaked_text = " ".join(BENCHMARK_WORDS)
    df = with_conflicting_columns(
        make_documents_df(
            spark,
            [leaked_text, leaked_text, "a", "a", leaked_text, None],
            [1, 1, 1, 1, None, None],
        )
    )
    clean_df = drop_contaminated(
        df,
        create_local_dataframe(
            spark, [(None, leaked_text)], "item_id long, text string"
        ),
    )
    assert clean_df.columns == df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"), [(1, "a"), (1, "a"), (None, None)]
    )


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch, small_tasks):
    phrase = "which of the following best describes the role of"
    n_items = 200
    items = [(i, f"{phrase} topic{i}") for i in range(n_items)]
    texts = [f"{phrase} other{i}" for i in range(n_items)] + [
        f"so {phrase} topic7 then"
    ] * n_items
    original_extend = decontamination._extended
    pair_counts = []

    def extend_spy(hits):
        pair_counts.append(hits.count())
        return original_extend(hits)

    monkeypatch.setattr(decontamination, "_extended", extend_spy)
    overlap_df = find_benchmark_overlap(
        make_documents_df(spark, texts),
        create_local_dataframe(spark, items, "item_id long, text string"),
    )
    expected = [
        (doc_id, 0, []) if doc_id < n_items else (doc_id, 10, [7])
        for doc_id in range(len(texts))
    ]
    assert_same_rows(overlap_df.select("doc_id", "n_hit", "item_ids"), expected)
    assert pair_counts == [n_items]
