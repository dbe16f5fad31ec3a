import random

import pytest

from flatgauge.columns import RETAINED_COLUMNS
from flatgauge.frames import create_local_dataframe
from flatgauge.operators.cleaning import (
    count_duplicates,
    deduplicate_captures,
    replace_missing_tokens,
)
from flatgauge.operators.linking import find_linked_groups
from flatgauge.plans import cleaning
from flatgauge.sources.tables import read_table
from flatgauge.sources.workspace import Workspace
from tests.builders import make_listing, write_tables
from tests.compare import assert_same_rows

KEYS_SCHEMA = "seq bigint, ilan_no bigint, url string"


def test_deduplicates_by_listing_number_before_url(spark):
    rows = [
        (1, 10, "a"),
        (2, 10, "b"),
        (3, 11, "b"),
        (4, 12, "c"),
        (5, None, "d"),
        (6, None, "e"),
        (7, 13, "c"),
    ]
    captures_df = create_local_dataframe(spark, reversed(rows), KEYS_SCHEMA)
    assert_same_rows(
        deduplicate_captures(captures_df).select("seq"), [(1,), (3,), (4,), (5,)]
    )
    assert_same_rows(count_duplicates(captures_df), [(7, 2, 1, 4)])


def test_error_names_missing_column_to_drop(spark, sample_dir, tmp_path):
    listings_df = read_table(spark, sample_dir, "listings").drop("telefon_cep")
    with pytest.raises(ValueError, match="telefon_cep"):
        cleaning.store_cleaned(Workspace(spark, tmp_path), listings_df)
    assert not list(tmp_path.iterdir())


def test_replaces_only_exact_missing_tokens_and_counts_them_once(spark):
    raw_df = create_local_dataframe(
        spark, [("NA", "", None), ("Na", " NA", "Yok")], "a string, b string, c string"
    )
    cleaned_df = replace_missing_tokens(raw_df)
    assert_same_rows(cleaned_df, [(None, None, None, 2), ("Na", " NA", "Yok", 0)])
    assert_same_rows(
        replace_missing_tokens(cleaned_df),
        [(None, None, None, 0), ("Na", " NA", "Yok", 0)],
    )


def test_strict_cleaning_writes_each_row_to_cleaned_or_quarantine_table(
    spark, sample_dir, tmp_path
):
    rows = [make_listing(seq) for seq in range(6)] + [
        make_listing(6, ilan_no=0),
        make_listing(7, net_m2=0),
        make_listing(8, fiyat=10**6),
    ]
    cleaning.clean_listings_strict(
        spark,
        write_tables(sample_dir, tmp_path / "in", listings=rows),
        tmp_path / "out",
    )
    workspace = Workspace(spark, tmp_path / "out")
    cleaned_df = workspace.table("strictly_cleaned").read()
    assert cleaned_df.columns == ["seq", *RETAINED_COLUMNS]
    assert_same_rows(cleaned_df.select("seq"), [(seq,) for seq in range(6)])
    assert_same_rows(
        workspace.table("strict_quarantine")
        .read()
        .select("seq", "outcome", "duplicate_of", "net_m2"),
        [
            (6, "duplicate_ilan_no", 0, 80),
            (7, "missing_field", None, 0),
            (8, "price_outlier", None, 80),
        ],
    )


@pytest.mark.parametrize("beyond_one_task", [False, True])
def test_chain_and_star_graphs_each_form_one_connected_component(
    spark, request, beyond_one_task
):
    if beyond_one_task:
        request.getfixturevalue("small_tasks")
    chain = [(i // 2, f"chain {(i + 1) // 2}") for i in range(240)]
    star = [(1_000 + i, "star") for i in range(100)] + [(None, "star"), (1_000, None)]
    groups = [
        chain,
        star,
        [(5_000, None)] * 3,
        [(None, None)],
        [(None, None)],
        [(6_000, "Star")],
    ]
    ids = iter(random.Random(4).sample(range(10_000), 400))
    groups_with_ids = [[(next(ids), *keys) for keys in group] for group in groups]
    result_df = find_linked_groups(
        create_local_dataframe(
            spark, [row for group in groups_with_ids for row in group], KEYS_SCHEMA
        )
    )
    assert_same_rows(
        result_df,
        [
            (row[0], min(group)[0], len(group))
            for group in groups_with_ids
            for row in group
        ],
    )
