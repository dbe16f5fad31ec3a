import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatgauge.llm import queries, queries_sql, substring_dedup
from flatgauge.llm.arrays import lengths_to_offsets
from flatgauge.llm.substring_dedup import remove_repeated_substrings
from flatgauge.llm.suffix_array import build_suffix_arrays
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import make_documents_df, generate_text, with_conflicting_columns


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff"])).map(
            b"".join
        ),
        max_size=6,
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    offsets = lengths_to_offsets(np.array([len(text) for text in texts], int))
    expected = [
        start + pos
        for start, text in zip(offsets, texts)
        for _, pos in sorted((text[i:], i) for i in range(len(text)))
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def test_repeated_substrings_query_matches_sql(spark, corpus_dir, no_corpus_dir):
    for data_dir in (corpus_dir, no_corpus_dir):
        assert_matches_sql(
            queries.repeated_substrings(spark, data_dir),
            data_dir,
            queries_sql.REPEATED_SUBSTRINGS,
        )


def test_finds_all_repeats_when_split_across_suffix_arrays(spark, monkeypatch):
    for name, value in {
        "PIECE_WINDOWS": 90,
        "TEXT_BYTES": 64,
        "LOCKSTEP_BYTES": 2000,
        "FRAGMENT_WINDOWS": 7,
    }.items():
        monkeypatch.setattr(substring_dedup, name, value)
    rng, window_size = random.Random(1), 17
    texts = ["".join(rng.choices("aab", k=rng.randrange(200))) for _ in range(150)]
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        windows = [
            text[i : i + window_size] for i in range(len(text) - window_size + 1)
        ]
        removed = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        expected.append(
            (
                doc_id,
                "".join(
                    char for i, char in enumerate(text) if i not in removed
                ).encode(),
            )
        )
        seen.update(windows)
    assert_same_rows(
        remove_repeated_substrings(make_documents_df(spark, texts), window_size).select(
            "doc_id", "kept"
        ),
        expected,
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    first = "x" * 10 + generate_text(1, 20)
    second = generate_text(2, 20)
    documents_df = make_documents_df(
        spark,
        [first, first, second, first, f"{second}!", second],
        [1, 1, 1, None, 2, None],
    )
    result_df = remove_repeated_substrings(with_conflicting_columns(documents_df))
    expected = [(1, first), (1, first), (1, second), (None, ""), (2, "!"), (None, "")]
    assert_same_rows(
        result_df.select("doc_id", "kept", "_found"),
        [(doc_id, text.encode(), "mine") for doc_id, text in expected],
    )


def test_rejects_window_shorter_than_anchor(spark):
    with pytest.raises(ValueError, match="8 to 1024"):
        remove_repeated_substrings(make_documents_df(spark, []), 7)
