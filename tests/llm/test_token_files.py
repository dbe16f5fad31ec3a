import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flatgauge.llm import queries, simple8b, tokenizing
from flatgauge.llm.token_files import (
    parse_token_file,
    read_token_files,
    write_token_files,
)
from flatgauge.llm.tokenizing import TextEncoder, default_vocabulary_path
from flatgauge.session import scoped_settings
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_texts,
    read_texts_by_id,
    with_conflicting_columns,
)

BOUNDARY_VALUES = [
    0,
    1,
    2**15 - 1,
    2**15,
    simple8b.ESCAPE - 1,
    simple8b.ESCAPE,
    2**32 - 1,
    2**60,
    2**64 - 1,
]
RUNS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(BOUNDARY_VALUES) | st.integers(0, 5000),
        st.sampled_from([1, 2, 7, 120, 241, 700]),
    )
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_vocabulary_path())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None)
@given(RUNS_STRATEGY, st.data())
def test_simple8b_round_trip_and_range_decoding(runs, data):
    ids = [value for value, count in runs for _ in range(count)]
    split, start, stop = (data.draw(st.integers(0, len(ids))) for _ in range(3))
    blocks = simple8b.concat_blocks(
        [
            simple8b.encode(np.array(part, np.uint64))
            for part in (ids[:split], ids[split:])
        ]
    )
    assert simple8b.decode(blocks).tolist() == ids
    assert (
        simple8b.decode_range(blocks, start, max(start, stop)).tolist()
        == ids[start:stop]
    )


def test_simple8b_packs_maximum_ids_per_word():
    blocks = simple8b.encode(
        np.array([0] * 240 + [1] * 60 + [5, 2**14, 6, 7] + [2**40, 8], np.uint64)
    )
    assert blocks.words.tolist() == [
        0,
        2 << 60 | 2**60 - 1,
        12 << 60 | 7 << 45 | 6 << 30 | 2**14 << 15 | 5,
        14 << 60 | 8 << 30 | simple8b.ESCAPE,
        2**40,
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.text(" \t\n~'sSA,é́Σ.1 \x1c"), min_size=1, max_size=5
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    [(_, ids, counts)] = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_per_word_encoding_requires_whitespace_and_case_insensitive_tokenizer(encoders):
    encoder, reference = encoders
    assert encoder.works_by_word == (
        reference.encode("A  b.").ids == reference.encode("a b .").ids
    )


def test_stored_token_ids_match_reference_tokenizer(
    spark, tokenizer, corpus_dir, no_corpus_dir
):
    start, expected = 0, []
    for doc_id, text in sorted(read_texts_by_id(corpus_dir).items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_token_ids(spark, corpus_dir), expected)
    assert queries.stored_token_ids(spark, no_corpus_dir).isEmpty()


def test_multi_file_round_trip_with_escapes_duplicates_and_null_ids(
    spark, tokenizer, tmp_path, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_CHUNK_BYTES", 100)
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 500)
    texts = make_edge_case_texts() * 2
    eos_id = 2**32 - 1
    doc_ids = [i // 3 or None for i in range(len(make_edge_case_texts()))] * 2
    documents_df = with_conflicting_columns(make_documents_df(spark, texts, doc_ids))
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(documents_df, str(tmp_path / "out"), eos_id, file_bytes=1)

    stored = read_token_files(spark, str(tmp_path / "out")).orderBy("start").collect()
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, eos_id])
        for doc_id, text in zip(doc_ids, texts, strict=True)
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in stored], expected)
    assert [row.doc_id for row in stored] == sorted(
        doc_ids, key=lambda doc_id: doc_id or 0
    )
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([len(row.ids) for row in stored])[:-1],
    ]

    files = sorted((tmp_path / "out").glob("part-*"))
    corrupted = bytearray(files[-1].read_bytes())
    corrupted[-9] ^= 1
    assert len(files) > 8
    for content, error in ((corrupted, "checksum"), (corrupted[:-1], "Not a complete")):
        with pytest.raises(ValueError, match=error):
            parse_token_file(memoryview(content))
