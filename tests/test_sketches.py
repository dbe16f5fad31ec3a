"""Compare approximate and exact statistics on edge-case data and on data large enough to trigger sketch compression."""

import os
from collections import Counter

import pandas as pd
import pytest

from flatgauge.plans import exploration
from flatgauge.plans.cleaning_sql import CLEANED_LISTINGS
from tests.compare import assert_same_rows, query_arrow_table, to_tuples


@pytest.fixture(scope="module", params=["odd", "large"])
def data_dir(request, odd_dir):
    return (
        odd_dir
        if request.param == "odd"
        else os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )


@pytest.fixture(scope="module")
def listings(data_dir):
    return pd.read_parquet(f"{data_dir}/listings.parquet")


def assert_rank_within_tolerance(values, estimate, quantile, tolerance):
    n = values.count()
    assert (values < estimate).sum() <= (quantile + tolerance) * n + 1
    assert (values <= estimate).sum() >= (quantile - tolerance) * n - 1


def test_percentiles_are_within_rank_tolerance(spark, data_dir, listings):
    actual = exploration.approx_percentiles(spark, data_dir).collect()
    assert len(actual) == 36
    for row in actual:
        assert row.n == listings[row.column_name].count()
        assert_rank_within_tolerance(
            listings[row.column_name], row.estimate, row.pct / 100, 0.001
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir, listings):
    actual = exploration.approx_distinct_counts(spark, data_dir).collect()
    assert len(actual) == 28
    for row in actual:
        assert row.n_filled == listings[row.column_name].count()
        assert row.estimate == pytest.approx(
            listings[row.column_name].nunique(), rel=0.05
        )


def test_outlier_counts_are_exact_for_estimated_iqr_fences(spark, data_dir, listings):
    actual = exploration.approx_iqr_outliers(spark, data_dir).collect()
    assert len(actual) == 4
    for row in actual:
        values = listings[row.column_name]
        assert_rank_within_tolerance(values, row.q1, 0.25, 0.001)
        assert_rank_within_tolerance(values, row.q3, 0.75, 0.001)
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        assert (
            row.n_outliers
            == ((values < row.lower_fence) | (values > row.upper_fence)).sum()
        )
        assert row.outlier_pct == pytest.approx(100 * row.n_outliers / len(values))


def test_category_medians_are_within_rank_tolerance(spark, data_dir):
    cleaned = (
        query_arrow_table(data_dir, CLEANED_LISTINGS).to_pandas().dropna(subset="fiyat")
    )
    columns = cleaned.columns.difference(["seq", "fiyat", "net_m2", "banyo_sayisi"])
    groups = {
        (name, label): prices
        for name in columns
        for label, prices in cleaned.groupby(name)["fiyat"]
    }
    actual = exploration.approx_category_medians(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in actual],
        [(*key, len(prices), prices.mean()) for key, prices in groups.items()],
    )
    for row in actual:
        assert_rank_within_tolerance(
            groups[row.column_name, row.category], row.median_estimate, 0.5, 0.005
        )


def test_frequent_values_match_exact_counts_at_one_percent_threshold(
    spark, data_dir, listings
):
    counts = Counter(
        (name, text)
        for name in exploration.FREE_TEXT_COLUMNS
        for text in listings[name].dropna()
    )
    expected = [(*key, n) for key, n in counts.items() if n * 100 >= len(listings)]
    assert expected
    assert_same_rows(exploration.approx_frequent_values(spark, data_dir), expected)


def test_empty_input_still_produces_per_column_summaries(spark, empty_dir):
    assert [
        row[2:] for row in to_tuples(exploration.approx_percentiles(spark, empty_dir))
    ] == [(0, None)] * 36
    assert [
        row[1:]
        for row in to_tuples(exploration.approx_distinct_counts(spark, empty_dir))
    ] == [(0, 0)] * 28
    outliers = to_tuples(exploration.approx_iqr_outliers(spark, empty_dir))
    assert [row[1:] for row in outliers] == [(0, None, None, None, None, 0, None)] * 4
    assert not to_tuples(exploration.approx_frequent_values(spark, empty_dir))
