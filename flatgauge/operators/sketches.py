"""Approximate statistics from fixed-size, mergeable sketches, for tables too large for exact value counts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from flatgauge.frames import aggregate_columns, explode_records, create_local_dataframe
from flatgauge.functions import stats
from flatgauge.functions.text import column_named
from flatgauge.session import scoped_settings
from flatgauge.sources.scratch import stage

# A quantile's rank error is at most n / accuracy.
QUANTILE_ACCURACY = 5_000
GROUP_QUANTILE_ACCURACY = 1_000
# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# Each partition produces one sketch and a single task merges them, so coalesce to at most this many partitions.
MAX_SUMMARIES = 10_000
# By default, a task holds sketches for only 128 groups before falling back to sort-based aggregation.
SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512"
}


def estimate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = stats.REPORT_PERCENTILES,
) -> DataFrame:
    """Return approximate percentiles as (column_name, pct, n, estimate) rows."""

    def build_sketch(value: Column) -> dict[str, Column]:
        estimates = percentile_approx(
            value.cast("double"), [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
        )
        return {"n": count(value), "estimates": estimates}

    exploded_estimates = explode_records(
        {"pct": lit(pct), "estimate": col("estimates")[index]}
        for index, pct in enumerate(percentiles)
    )
    sketches = aggregate_columns(df.coalesce(MAX_SUMMARIES), columns, build_sketch)
    return sketches.select("column_name", "n", exploded_estimates).select(
        "column_name", "pct", "n", "estimate"
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts as (column_name, n_filled, estimate) rows, merging partition sketches in two stages."""

    def build_sketch(name: str) -> Column:
        value = column_named(name)
        # Hash first so that the sketch accepts any data type and does not ignore empty strings.
        registers = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), HLL_REGISTER_BITS
        )
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("n"),
            registers.alias("registers"),
        )

    partition_groups = df.coalesce(MAX_SUMMARIES).groupBy(
        spark_partition_id() % math.isqrt(MAX_SUMMARIES)
    )
    sketches = partition_groups.agg(
        array(*map(build_sketch, columns)).alias("sketches")
    ).select(inline("sketches"))
    defaults_df = create_local_dataframe(
        df.sparkSession,
        [(name, 0, None) for name in columns],
        sketches.schema.toNullable(),
    )
    return (
        sketches.union(defaults_df)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_filled"),
            hll_sketch_estimate(hll_union_agg("registers")).alias("estimate"),
        )
    )


def estimate_category_medians(
    df: DataFrame, columns: Sequence[str], value_col: str
) -> DataFrame:
    """Return (column_name, category, n, mean, median_estimate) rows for the non-null values of ``value_col``."""
    non_null_df = df.coalesce(MAX_SUMMARIES).dropna(subset=[value_col])
    long_df = non_null_df.unpivot(value_col, list(columns), "column_name", "category")
    median = percentile_approx(
        col(value_col).cast("double"), 0.5, GROUP_QUANTILE_ACCURACY
    )
    by_category = long_df.dropna(subset=["category"]).groupBy("column_name", "category")
    medians = by_category.agg(
        count("*").alias("n"),
        avg(value_col).alias("mean"),
        median.alias("median_estimate"),
    )
    with scoped_settings(df.sparkSession, SKETCH_AGGREGATION_CONF):
        return stage(medians)


def estimate_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's quartiles in one scan, then count values outside the IQR fences exactly in a second."""
    quartile_rows = estimate_percentiles(df, columns, (25, 75)).collect()
    quartiles = {
        (row.column_name, row.pct): lit(row.estimate).cast("double")
        for row in quartile_rows
    }
    metric_structs = []
    for name in columns:
        value = column_named(name)
        q1 = quartiles[name, 25]
        q3 = quartiles[name, 75]
        fences = stats.fences(q1, q3)
        n_outliers = count_if(
            (value < fences["lower_fence"]) | (value > fences["upper_fence"])
        )
        metrics = {
            "column_name": lit(name),
            "n": count(value),
            "q1": q1,
            "q3": q3,
            **fences,
        }
        metrics |= {
            "n_outliers": n_outliers,
            "outlier_pct": stats.percent(n_outliers, count("*")),
        }
        metric_structs.append(struct(*stats.alias_columns(metrics)))
    return df.agg(array(*metric_structs).alias("lines")).select(inline("lines"))


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_pct: float = 1.0
) -> DataFrame:
    """Return (column_name, frequent_value, n) for string values that occur in at least ``min_pct`` percent of rows.

    A Misra-Gries sketch yields at most 200 / min_pct candidates per column, with no false negatives. A
    second scan counts only the candidates, which avoids shuffling the long tail of rare values.
    """
    n_rows = df.count()
    renamed_df = df.select(*map(column_named, columns)).toDF(
        *map("c{}".format, range(len(columns)))
    )
    frequent_items = (
        renamed_df.coalesce(MAX_SUMMARIES)
        .freqItems(renamed_df.columns, min_pct / 200)
        .first()
    )
    pairs = [
        (name, value)
        for name, values in zip(columns, frequent_items, strict=True)
        for value in values
    ]
    candidates = create_local_dataframe(
        df.sparkSession, pairs, "column_name string, frequent_value string"
    )
    long_df = df.select(
        explode_records(
            {"column_name": lit(name), "frequent_value": column_named(name)}
            for name in columns
        )
    )
    counts = (
        long_df.join(broadcast(candidates), candidates.columns)
        .groupBy(*candidates.columns)
        .count()
    )
    return counts.filter(col("count") * 100 >= min_pct * n_rows).withColumnRenamed(
        "count", "n"
    )
