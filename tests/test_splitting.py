import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, when

from flatgauge.operators import splitting
from flatgauge.plans import splits
from flatgauge.plans.cleaning_sql import CLEANED_LISTINGS
from flatgauge.plans.inputs_sql import PRICED
from flatgauge.plans.splits_sql import SPLIT_BALANCE
from flatgauge.sources.workspace import Workspace
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    query_rows,
    query_arrow_table,
    to_tuples,
)


@pytest.fixture
def rows(spark):
    stratum = when(col("id") % 3 == 0, "hot").when(
        col("id") % 50 > 0, (col("id") % 7).cast("string")
    )
    return spark.range(2_003).select(
        (col("id") * 101).alias("seq"), stratum.alias("place")
    )


def test_quotas_use_largest_remainder_method():
    sizes = [210, 186, 179, 147, 146, 111, 86, 55, 24, 23, 20, 20, 18, 12, 10, 8, 3]
    quotas = splitting.allocate_train_quotas(
        {f"{index:02d}": size for index, size in enumerate(sizes)}
    )
    assert list(quotas.values()) == [
        168,
        149,
        143,
        118,
        117,
        89,
        69,
        44,
        19,
        18,
        16,
        16,
        14,
        10,
        8,
        6,
        2,
    ]
    assert splitting.allocate_train_quotas({"b": 1, "a": 1}) == {"a": 1, "b": 0}


@given(st.dictionaries(st.text(), st.integers(1, 10**13), min_size=1))
def test_quotas_are_exact_and_proportional(sizes):
    quotas = splitting.allocate_train_quotas(sizes)
    n = sum(sizes.values())
    n_train = n - (n + 4) // 5
    assert sum(quotas.values()) == n_train
    assert all(
        abs(quotas[name] * n - size * n_train) < n for name, size in sizes.items()
    )


def test_split_and_folds_are_independent_of_partitioning_and_boundary_margin(
    rows, monkeypatch
):
    def assign_split_and_folds(df):
        return to_tuples(
            splitting.with_folds(splitting.stratified_split(df, col("place")))
        )

    expected = assign_split_and_folds(rows)
    monkeypatch.setattr(splitting, "BORDER_MARGIN", 0)
    assert_same_rows(
        assign_split_and_folds(rows.repartition(5).sortWithinPartitions(desc("seq"))),
        expected,
    )


def test_split_fold_and_row_order_are_uncorrelated(rows):
    assigned_df = splitting.with_folds(splitting.stratified_split(rows, col("place")))
    assignments = assigned_df.select(
        "seq", "fold", (col("split") == "test").cast("int")
    ).toPandas()
    assert (assignments.corr().abs() > 0.1).to_numpy().sum() == 3


@pytest.mark.parametrize(
    ("n", "sizes"),
    [(0, []), (3, [1, 1, 1]), (11, [3, 2, 2, 2, 2]), (1_006, [202] + [201] * 4)],
)
def test_remainder_rows_are_assigned_to_first_folds(spark, n, sizes):
    counts_df = splitting.with_folds(spark.range(n).toDF("seq")).groupBy("fold").count()
    assert_same_rows(counts_df, enumerate(sizes, 1))


def test_null_labels_form_a_single_stratum(spark):
    split_df = splitting.stratified_split(
        spark.range(6).toDF("seq"), lit(None).cast("string")
    )
    assert_same_rows(
        split_df.groupBy("stratum", "split").count(),
        [(None, "train", 4), (None, "test", 2)],
    )


def test_split_requires_neighbourhood_column(spark):
    with pytest.raises(ValueError, match="mahalle"):
        splits.split_by_neighbourhood(spark.range(1).toDF("seq"))


def test_train_test_tables_and_reports_match_split_of_priced_rows(
    spark, sample_dir, tmp_path
):
    assignments = splits.split_train_test(spark, sample_dir, tmp_path).collect()
    workspace = Workspace(spark, tmp_path)
    priced = query_arrow_table(sample_dir, PRICED)
    for split_name in ("train", "test"):
        ids = {row.seq for row in assignments if row.split == split_name}
        stored_df = workspace.table(split_name).read().select(priced.column_names)
        assert_same_rows(stored_df, [row for row in to_tuples(priced) if row[0] in ids])
    assert_matches_sql(
        workspace.reports("split_balance").read().drop("run_id"),
        sample_dir,
        SPLIT_BALANCE,
    )

    values_by_seq = {
        seq: tuple(values) for seq, *values in query_rows(sample_dir, CLEANED_LISTINGS)
    }
    train_values = {
        values_by_seq[row.seq] for row in assignments if row.split == "train"
    }
    leakage_counts = Counter(
        row.stratum
        for row in assignments
        if row.split == "test" and values_by_seq[row.seq] in train_values
    )
    actual_df = (
        splits.split_twin_leakage(spark, sample_dir)
        .select("stratum", "n_leaked")
        .where("n_leaked > 0")
    )
    assert leakage_counts and dict(to_tuples(actual_df)) == leakage_counts


def test_every_priced_listing_is_assigned_to_one_fold(spark, odd_dir):
    folds = to_tuples(splits.assign_folds(spark, odd_dir))
    assert_same_rows(
        [row[:1] for row in folds], query_rows(odd_dir, f"SELECT seq FROM ({PRICED})")
    )
    assert [
        size for _, size in sorted(Counter(fold for _, fold in folds).items())
    ] == splitting.fold_sizes(len(folds))


def test_stable_folds_are_balanced_and_unchanged_by_new_rows(
    spark, sample_dir, odd_dir
):
    before, after = (
        dict(to_tuples(splits.assign_stable_folds(spark, data_dir)))
        for data_dir in (sample_dir, odd_dir)
    )
    assert before.items() < after.items()
    sizes, n = Counter(before.values()), len(before)
    assert all(abs(sizes[fold] - n / 5) <= 2 * math.sqrt(n) + 1 for fold in range(1, 6))
