"""Pearson correlations with pairwise deletion of nulls, which MLlib's ``Correlation`` does not support."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from flatgauge.frames import create_local_dataframe, union_all
from flatgauge.functions import stats
from flatgauge.functions.text import column_named
from flatgauge.operators.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Columns per block. A task holds matrices for two blocks, so wider tables need one pass per pair of blocks.
BLOCK_COLUMNS = 500

_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "square_a",
    "square_b",
    "cross",
    "low_a",
    "low_b",
    "high_a",
    "high_b",
)
_MOMENTS_SCHEMA = "a long, b long, " + ", ".join(f"{name} double" for name in _MOMENTS)


def correlate_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return (column_a, column_b, n, r) for a small number of column pairs, using a single aggregation."""
    pair_structs = []
    for name_a, name_b in pairs:
        # Sort the names so that (a, b) and (b, a) share aggregates and give bit-identical results.
        a, b = map(column_named, sorted((name_a, name_b)))
        r = (
            when(stats.has_variance(a), 1.0)
            if name_a == name_b
            else stats.pearson(a, b)
        )
        fields = {
            "column_a": lit(name_a),
            "column_b": lit(name_b),
            "n": stats.pair_count(a, b),
            "r": r,
        }
        pair_structs.append(struct(*stats.alias_columns(fields)))
    return df.agg(array(*pair_structs).alias("cells")).select(inline("cells"))


def correlate_all(df: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Return (column_a, column_b, n, r) for every pair of named expressions, with column_a < column_b.

    Thousands of aggregates would overwhelm code generation. Instead, each partition computes the moments of all
    pairs with matrix products, and Spark merges them per pair. The input rows are not shuffled.
    """
    names = sorted(expressions)
    moment_dfs = []
    for left_block, right_block in combinations_with_replacement(
        batched(range(len(names)), BLOCK_COLUMNS), 2
    ):
        indices = sorted({*left_block, *right_block})
        numeric_df = df.select(
            *(
                expressions[names[index]].cast("double").alias(f"c{index}")
                for index in indices
            )
        )
        block_moments = numeric_df.mapInArrow(
            partial(_partition_moments, np.array(indices)), _MOMENTS_SCHEMA
        )
        moment_dfs.append(
            block_moments.filter(
                (col("a") <= left_block[-1]) & (col("b") >= right_block[0])
            )
        )
    moments = union_all(moment_dfs)

    n = col("n")
    window = Window.partitionBy("a", "b")
    mean_deltas = {
        f"gap_{side}": col(f"mean_{side}")
        - F.sum(n * col(f"mean_{side}")).over(window) / F.sum(n).over(window)
        for side in "ab"
    }
    r = try_divide(
        expr("sum(cross + n * gap_a * gap_b)"),
        expr(
            "sqrt(sum(square_a + n * gap_a * gap_a)) * sqrt(sum(square_b + n * gap_b * gap_b))"
        ),
    )
    both_vary = expr("min(low_a) < max(high_a) and min(low_b) < max(high_b)")
    correlations = (
        moments.withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(
            F.sum(n).cast("bigint").alias("n"),
            when(both_vary, stats.clip_correlation(r)).alias("r"),
        )
    )
    pairs = df.sparkSession.range(len(names) - 1).toDF("a")
    pairs = pairs.withColumn("b", explode(sequence(col("a") + 1, lit(len(names) - 1))))
    name_cols = [lit(names)[col(side)].alias(f"column_{side}") for side in "ab"]
    return (
        pairs.join(correlations, ["a", "b"], "left")
        .select(*name_cols, "n", "r")
        .fillna({"n": 0})
    )


def _partition_moments(
    columns: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the count, means, centred sums of products and min/max of each column pair with complete observations.

    Entry [i, j] of each matrix describes column i over the rows where column j is also non-null.
    """
    shift = None
    for batch in batches:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        not_null = ~np.isnan(values)
        n_cols = values.shape[1]
        if shift is None:
            shift = np.full(n_cols, np.nan)
            n, sums, sum_squares, cross_products = np.zeros((4, n_cols, n_cols))
            mins, maxs = np.full((2, n_cols, n_cols), np.nan)
        # Shift each column by its first non-null value to avoid catastrophic cancellation when subtracting sums.
        shift = np.where(
            np.isnan(shift), values[not_null.argmax(axis=0), np.arange(n_cols)], shift
        )
        shifted = np.where(not_null, values - shift, 0.0)
        mask = not_null.astype(float)
        n += mask.T @ mask
        sums += shifted.T @ mask
        sum_squares += (shifted * shifted).T @ mask
        cross_products += shifted.T @ shifted
        # Min and max are only used to detect constant columns, so skip pairs already known to vary.
        for column, needs_check in enumerate((~(mins < maxs)).T):
            subset = values[:, needs_check][not_null[:, column]]
            mins[needs_check, column] = np.fmin(
                mins[needs_check, column], np.fmin.reduce(subset, initial=np.nan)
            )
            maxs[needs_check, column] = np.fmax(
                maxs[needs_check, column], np.fmax.reduce(subset, initial=np.nan)
            )
    if shift is None:
        return

    a, b = np.triu_indices(len(shift), 1)
    observed_pairs = np.flatnonzero(n[a, b])
    a, b = a[observed_pairs], b[observed_pairs]
    count = n[a, b]
    sum_a = sums[a, b]
    sum_b = sums[b, a]
    means = [shift[a] + sum_a / count, shift[b] + sum_b / count]
    centred_sums = [
        sum_squares[a, b] - sum_a * sum_a / count,
        sum_squares[b, a] - sum_b * sum_b / count,
        cross_products[a, b] - sum_a * sum_b / count,
    ]
    extrema = [mins[a, b], mins[b, a], maxs[a, b], maxs[b, a]]
    yield pa.record_batch(
        [columns[a], columns[b], count, *means, *centred_sums, *extrema],
        ["a", "b", *_MOMENTS],
    )


def prune_correlated(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Greedily select features by absolute target correlation, dropping any highly correlated with a selected one.

    Selection is sequential, but needs only the correlation matrix, whose size depends only on the column count.
    """
    corr_df = correlate_all(
        df, {name: column_named(name) for name in (*features, target)}
    )
    corr = {frozenset((row.column_a, row.column_b)): row.r for row in corr_df.collect()}

    def abs_target_corr(feature: str) -> float:
        r_target = corr[frozenset((feature, target))]
        return (
            -1.0 if r_target is None else round(abs(r_target), stats.RANKING_DECIMALS)
        )

    ranked_features = sorted(
        features, key=lambda feature: (-abs_target_corr(feature), feature)
    )
    selected, records = [], []
    for rank, feature in enumerate(ranked_features, 1):
        selected_corrs = (
            (other, corr[frozenset((feature, other))]) for other in selected
        )
        high_corrs = (
            pair
            for pair in selected_corrs
            if abs(pair[1] or 0.0) > stats.HIGH_CORRELATION
        )
        collinear_with, r = next(high_corrs, (None, None))
        if collinear_with is None:
            selected.append(feature)
        records.append(
            (
                feature,
                rank,
                corr[frozenset((feature, target))],
                collinear_with is None,
                collinear_with,
                r,
            )
        )
    schema = "feature string, turn_no int, r_target double, kept boolean, blocked_by string, r_blocker double"
    return create_local_dataframe(df.sparkSession, records, schema)
