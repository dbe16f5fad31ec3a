import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from flatgauge.frames import collect_bounded, create_local_dataframe
from flatgauge.functions import stats
from flatgauge.operators import distribution as dist
from flatgauge.operators import groups
from tests.compare import assert_same_rows


@pytest.fixture
def rows():
    """Return (key, position, number) tuples with nulls and a hot key on about half of the rows."""
    rng = random.Random(3)
    keys = ["hot"] * 5 + ["a", "b", "c", "", None]
    return [
        (rng.choice(keys), position * 997, rng.choice([None, 0.0, rng.gauss(0, 9)]))
        for position in range(400)
    ]


@pytest.fixture
def frame(spark, rows):
    return create_local_dataframe(
        spark, rows, "key string, position int, number double"
    )


def group_by_key(rows):
    return [[row for row in rows if row[0] == key] for key in {row[0] for row in rows}]


@pytest.mark.usefixtures("small_tasks")
def test_ranks_are_consecutive_across_partitions(rows, frame):
    expected = [
        (*row, rank)
        for group in group_by_key(rows)
        for rank, row in enumerate(reversed(group), 1)
    ]
    assert_same_rows(groups.with_rank(frame, ["key"], [desc("position")]), expected)


@pytest.mark.usefixtures("small_tasks")
def test_salting_does_not_drop_or_duplicate_rows(rows, frame):
    expected = [(*row, group[0][1]) for group in group_by_key(rows) for row in group]
    assert_same_rows(
        groups.with_group_minimum(frame, "key", "position", "first"), expected
    )


def test_preceding_minimum_propagates_across_blocks(rows, frame):
    def null_safe_min(a, b):
        return min((value for value in (a, b) if value is not None), default=None)

    expected = [
        (*row, preceding_min)
        for group in group_by_key([row for row in rows if row[0] is not None])
        for row, preceding_min in zip(
            group,
            accumulate([None] + [row[2] for row in group], null_safe_min),
            strict=False,
        )
    ]
    actual_df = groups.with_preceding_minimum(
        frame.dropna(subset=["key"]), "key", "position", "number", "lowest"
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.usefixtures("small_tasks")
def test_percentiles_of_partitioned_groups_match_numpy(rows, frame):
    pcts = (0, 1, 33, 50, 99, 100)
    expected = [
        (
            group[0][0],
            pct,
            float(np.percentile([row[2] for row in group if row[2] is not None], pct)),
        )
        for group in group_by_key(rows)
        for pct in pcts
    ]
    assert_same_rows(
        dist.Distribution.of(frame, ["key"], col("number")).percentiles(pcts), expected
    )


@pytest.mark.parametrize("offset", [0, 10**12])
def test_moments_are_numerically_stable_at_large_offsets(spark, offset):
    df = create_local_dataframe(
        spark, [(offset + value,) for value in (1, 2, 3, 4, 10)], "x bigint"
    )
    moments_df = dist.Distribution.of_column(df, "x").summarise(
        std=dist.sample_std(),
        skewness=dist.skewness(),
        kurtosis=dist.kurtosis(),
        corrected_skewness=stats.corrected_skewness(
            dist.skewness(), dist.count_values()
        ),
        corrected_kurtosis=stats.corrected_kurtosis(
            dist.kurtosis(), dist.count_values()
        ),
    )
    assert_same_rows(
        moments_df,
        [("x", 12.5**0.5, 1.1384199576606164, -0.212, 1.697056274847714, 3.152)],
    )


def test_outlier_values_are_listed_for_at_most_ten_outliers(spark):
    records = [
        (str(n), value)
        for n in (0, 10, 11)
        for value in [1] * 60 + [9, -4] * (n // 2) + [9] * (n % 2)
    ]
    actual_df = dist.Distribution.of(
        create_local_dataframe(spark, records, "key string, x bigint"),
        ["key"],
        col("x"),
    ).outliers()
    assert_same_rows(
        actual_df.select("lower_fence", "upper_fence", "n_outliers", "outlier_values"),
        [(1.0, 1.0, 0, None), (1.0, 1.0, 10, [-4, 9]), (1.0, 1.0, 11, None)],
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="more than 3 ids"):
        collect_bounded(spark.range(4), 3, "ids")
