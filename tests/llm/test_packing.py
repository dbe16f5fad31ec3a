import random
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flatgauge.frames import create_local_dataframe
from flatgauge.llm import queries
from flatgauge.llm.packing import (
    DEFAULT_COSTS,
    pack_best_fit,
    pack_documents,
    pack_lengths,
    build_training_sequences,
)
from flatgauge.llm.tokenizing import default_vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_texts,
    read_texts_by_id,
    with_conflicting_columns,
)

COST_BY_CAPACITY = {4: 5, 10: 10, 20: 24}


def assert_valid_packing(chunks, lengths, capacities):
    """Assert that each token is packed once into minimal bins with no gaps or overlaps, and return the utilization."""
    max_capacity = max(capacities)
    bins = defaultdict(list)
    expected = Counter(
        (doc_id, start, min(max_capacity, n - start))
        for doc_id, n in lengths
        for start in range(0, n or 0, max_capacity)
    )
    assert Counter(chunk[:3] for chunk in chunks) == expected
    for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
        bins[chunk.bin_id].append(chunk)
    for bin_chunks in bins.values():
        *offsets, load = accumulate((chunk.n_tokens for chunk in bin_chunks), initial=0)
        assert [chunk.bin_offset for chunk in bin_chunks] == offsets
        assert {chunk.capacity for chunk in bin_chunks} == {
            min(size for size in capacities if size >= load)
        }
    return sum(chunk.n_tokens for chunk in chunks) / sum(
        bin_chunks[0].capacity for bin_chunks in bins.values()
    )


def test_best_fit_matches_hand_computed_results():
    # Three items of size 6 cost 24 in one size-20 bin, but 30 in size-10 bins. Two of size 5 fill a size-10 bin.
    assert pack_best_fit([6, 6, 6, 5, 5], COST_BY_CAPACITY) == (
        [0, 0, 0, 1, 1],
        [0, 6, 12, 0, 5],
        [20, 10],
    )
    # The size-2 item leaves less free space in the bin holding 8 than in the bin holding 15.
    assert pack_best_fit([15, 8, 2], COST_BY_CAPACITY) == (
        [0, 1, 1],
        [0, 0, 8],
        [20, 10],
    )
    # The size-4 item opens a size-10 bin to fit the remaining items. They go to other bins, so its bin is downsized.
    assert pack_best_fit([17, 17, 4, 3, 3], {**COST_BY_CAPACITY, 4: 6}) == (
        [0, 1, 2, 1, 0],
        [0, 0, 0, 17, 17],
        [20, 20, 4],
    )


@given(st.lists(st.integers(1, 20)).map(lambda sizes: sorted(sizes, reverse=True)))
def test_best_fit_selects_tightest_open_bin_or_cheapest_new_bin(sizes):
    free_space = []
    for i, (size, bin_id) in enumerate(
        zip(sizes, pack_best_fit(sizes, COST_BY_CAPACITY)[0], strict=True)
    ):
        if candidates := [space for space in free_space if space >= size]:
            assert free_space[bin_id] == min(candidates)
        else:
            assert bin_id == len(free_space)
            unit_costs = [
                (
                    COST_BY_CAPACITY[capacity]
                    / min(capacity // size * size, sum(sizes[i:])),
                    capacity,
                )
                for capacity in COST_BY_CAPACITY
                if capacity >= size
            ]
            free_space.append(min(unit_costs)[1])
        free_space[bin_id] -= size


def test_packed_sequences_include_every_token_once(spark, corpus_dir, no_corpus_dir):
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    lengths = [
        (doc_id, len(tokenizer.encode(text)) + 1)
        for doc_id, text in read_texts_by_id(corpus_dir).items()
    ]
    assert (
        assert_valid_packing(
            queries.packed_sequences(spark, corpus_dir).collect(),
            lengths,
            DEFAULT_COSTS,
        )
        > 0.98
    )
    assert queries.packed_sequences(spark, no_corpus_dir).isEmpty()


def test_multi_group_packing_with_ties_and_nulls_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    costs = {16: 18, 32: 34, 64: 66}
    lengths = [
        *((i, rng.randrange(100)) for i in range(2000)),
        *[(5, 20)] * 1000,
        (None, 7),
        (1, None),
        (2, 9999),
    ]
    df = create_local_dataframe(spark, lengths, "doc_id long, n_tokens int")
    baseline, repartitioned = (
        pack_lengths(input_df, costs, 300).collect()
        for input_df in (df, df.repartition(5))
    )
    assert assert_valid_packing(baseline, lengths, costs) > 0.9
    assert_same_rows(baseline, repartitioned)


def test_pack_documents_handles_null_text_and_conflicting_columns(spark):
    packed_df = pack_documents(
        with_conflicting_columns(make_documents_df(spark, [None, ""]))
    )
    assert_same_rows(packed_df, [(0, 0, 1, 0, 512, 0), (1, 0, 1, 0, 512, 1)])


def test_training_sequences_contain_document_tokens_at_packed_offsets(spark):
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    costs = {16: 18, 64: 66}
    eos_id = 49407
    pad_id = -1
    texts = [
        *make_edge_case_texts(),
        "a " * 63,
        "a " * 64,
        "twin",
        "twin",
        "other",
        "nameless",
        "too",
    ]
    doc_ids = [*range(len(texts) - 5), 1, 1, 1, None, None]
    df = with_conflicting_columns(make_documents_df(spark, texts, doc_ids))
    expected = Counter()
    for doc_id, text in zip(doc_ids, texts, strict=True):
        token_ids = (
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_id,
        )
        expected.update(
            (doc_id, start, token_ids[start : start + 64])
            for start in range(0, len(token_ids), 64)
        )

    actual, placements = Counter(), []
    for row in build_training_sequences(df, eos_id, pad_id, costs=costs).collect():
        assert len(row.ids) == row.capacity and row.ids[row.n_tokens :] == [pad_id] * (
            row.capacity - row.n_tokens
        )
        for offset, doc_id, start, n_tokens in row.pieces:
            actual[doc_id, start, tuple(row.ids[offset : offset + n_tokens])] += 1
            placements.append(
                (doc_id, start, n_tokens, row.bin_id, row.capacity, offset)
            )
    assert actual == expected
    assert_same_rows(pack_documents(df, costs=costs), placements)
    assert build_training_sequences(
        make_documents_df(spark, []), eos_id, pad_id
    ).isEmpty()
