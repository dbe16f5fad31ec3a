"""Statistical expressions. Undefined results are null, never NaN, infinity or an error."""

import sys
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    regr_count,
    signum,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

REPORT_PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)
HIGH_CORRELATION = 0.7
IQR_MULTIPLIER = 1.5
# Rank scores at this precision so that floating-point summation order cannot affect tie-breaking.
RANKING_DECIMALS = 9


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Convert ``{name: expression}`` to aliased columns for ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) <= sys.float_info.max, number)


def percent(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator * 100.0, denominator)


def total(counts: Column) -> Column:
    """Aggregate: sum the counts, returning 0 instead of null for empty input."""
    return coalesce(F.sum(counts), lit(0))


def has_variance(values: Column) -> Column:
    """Aggregate: return whether the values are non-constant.

    Variance is unreliable for this, as rounding when merging partial aggregates can leave it above 0.
    """
    return F.min(values) < F.max(values)


def sample_std(values: Column) -> Column:
    """Aggregate: compute the sample standard deviation; exactly 0 if constant, null for fewer than two values."""
    return when(has_variance(values), stddev_samp(values)).when(count(values) > 1, 0.0)


def pair_count(a: Column, b: Column) -> Column:
    """Aggregate: count the rows where both values are non-null."""
    return regr_count(a, b)


def pearson(a: Column, b: Column) -> Column:
    """Aggregate: compute the Pearson correlation over non-null pairs; null if either column is constant over them.

    In ANSI mode, Spark's ``corr`` raises a divide-by-zero error on a constant column.
    """
    x = when(b.isNotNull(), a)
    y = when(a.isNotNull(), b)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_variance(x) & has_variance(y), clip_correlation(r))


def clip_correlation(r: Column) -> Column:
    """Clip a correlation to [-1, 1] to correct for rounding error."""
    return when(F.abs(r) > 1, signum(r)).otherwise(r)


def is_high_correlation(r: Column) -> Column:
    return coalesce(F.abs(r) > HIGH_CORRELATION, lit(False))


def corrected_skewness(skewness: Column, n: Column) -> Column:
    """Apply bias correction to the population skewness of n values. Return 0 for a constant column."""
    n = n.cast("double")
    return when(
        n >= 3, coalesce(try_divide(skewness * sqrt(n * (n - 1)), n - 2), lit(0.0))
    )


def corrected_kurtosis(kurtosis: Column, n: Column) -> Column:
    """Apply bias correction to the population excess kurtosis of n values. Return 0 for a constant column."""
    n = n.cast("double")
    corrected = try_divide((n - 1) * ((n + 1) * kurtosis + 6), (n - 2) * (n - 3))
    return when(n >= 4, coalesce(corrected, lit(0.0)))


def fences(q1: Column, q3: Column) -> dict[str, Column]:
    """Compute the lower and upper outlier fences using the IQR rule."""
    margin = (q3 - q1) * IQR_MULTIPLIER
    return {"lower_fence": q1 - margin, "upper_fence": q3 + margin}


def is_outlier(value: Column) -> Column:
    """Return whether the value is strictly outside the row's IQR fences. A null result is treated as false."""
    return coalesce(
        (value < col("lower_fence")) | (value > col("upper_fence")), lit(False)
    )


def label_by_threshold(
    value: Column, thresholds: Mapping[str, float], default_label: str
) -> Column:
    """Return the first label whose threshold the value exceeds, or ``default_label``. Null input yields null."""
    label = when(value.isNull(), None)
    for name, threshold in thresholds.items():
        label = label.when(value > threshold, name)
    return label.otherwise(default_label)
