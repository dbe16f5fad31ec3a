"""Exact order statistics and moments for groups of any size.

Spark's exact ``percentile`` holds all distinct values of a group in a single task's memory. This module instead
counts rows per distinct value, which allows partial aggregation before the shuffle, then uses running totals to
find each value's rank range within its group. Every statistic is a plain aggregate over that frequency table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from flatgauge.frames import melt
from flatgauge.functions import stats
from flatgauge.operators.groups import (
    salted_join_on_keys,
    with_running_totals_materialized,
)
from flatgauge.session import get_rows_per_task
from flatgauge.sources.scratch import stage

# Outlier values are listed only for groups with at most this many outliers.
MAX_LISTED_OUTLIERS = 10
# Accuracy of the quantile sketch used to bracket percentiles. Its rank error is at most n / accuracy.
BRACKET_ACCURACY = 2_000


def n_rows() -> Column:
    """Return the group's row count, including null values."""
    return F.sum("weight")


def count_where(condition: Column) -> Column:
    return stats.total(when(condition, col("weight")))


def count_values() -> Column:
    return F.max("count_total")


def mean() -> Column:
    return try_divide(F.max("sum_total"), count_values())


def percentile(pct: int) -> Column:
    """Return the value at position (n - 1) * pct / 100, interpolating linearly between adjacent values."""

    def value_at(position: str) -> Column:
        return expr(f"cast(max(if(count_before <= {position}, value, null)) as double)")

    lower_position = f"(count_total - 1) * {pct} div 100"
    lower = value_at(lower_position)
    upper = value_at(f"{lower_position} + 1")
    return lower + (upper - lower) * expr(f"(max(count_total) - 1) * {pct} % 100 / 100")


def quartiles() -> dict[str, Column]:
    return {"q1": percentile(25), "median": percentile(50), "q3": percentile(75)}


def _central_moment(power: int) -> Column:
    """Return the central moment, or null for a constant group, whose deviations would only be rounding error."""
    power_sum = expr(
        f"sum(weight * pow(value - try_divide(sum_total, count_total), {power}))"
    )
    return when(stats.has_variance(col("value")), try_divide(power_sum, count_values()))


def sample_std() -> Column:
    n = count_values()
    return when(
        n > 1, coalesce(sqrt(try_divide(_central_moment(2) * n, n - 1)), lit(0.0))
    )


def skewness() -> Column:
    """Return the population skewness."""
    return try_divide(_central_moment(3), F.pow(_central_moment(2), 1.5))


def kurtosis() -> Column:
    """Return the population excess kurtosis."""
    return try_divide(_central_moment(4), F.pow(_central_moment(2), 2)) - 3


def skewness_and_kurtosis(transformed: Column, shift: Column) -> tuple[Column, Column]:
    """Return the population skewness and excess kurtosis of a transform of ``value``, ignoring nulls.

    Moments are computed in one pass about ``shift`` and then centred. ``shift`` should be a constant near the mean
    to avoid catastrophic cancellation.
    """
    weight = when(transformed.isNotNull(), col("weight"))
    m1, m2, m3, m4 = (
        F.sum(weight * F.pow(transformed - shift, power)) / F.sum(weight)
        for power in range(1, 5)
    )
    variance = when(stats.has_variance(transformed), m2 - m1**2)
    central_m3 = m3 - 3 * m1 * m2 + 2 * m1**3
    central_m4 = m4 - 4 * m1 * m3 + 6 * m1**2 * m2 - 3 * m1**4
    return (
        try_divide(central_m3, variance**1.5),
        try_divide(central_m4, variance**2) - 3,
    )


@dataclass(frozen=True)
class Distribution:
    """A per-group frequency table of a numeric column.

    ``table`` holds the keys, each distinct ``value`` (including null), its row count ``weight``, the count
    of smaller values ``count_before``, and the group's ``count_total`` and ``sum_total`` of non-null values.
    ``size`` is the row count of ``table``.
    """

    keys: list[str]
    table: DataFrame
    size: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        value: Column,
        weight: Column | None = None,
    ) -> "Distribution":
        """Build the distribution in a single scan. ``weight`` is an optional frequency weight for each row."""
        frequency = count("*") if weight is None else F.sum(weight)
        frequencies = stage(
            df.groupBy(*keys, value.alias("value")).agg(frequency.alias("weight"))
        )
        measures = {
            "count": when(col("value").isNotNull(), col("weight")).otherwise(0),
            "sum": col("value").cast("double") * col("weight"),
        }
        n = frequencies.count()
        return cls(
            list(keys),
            with_running_totals_materialized(frequencies, n, keys, ["value"], measures),
            n,
        )

    @classmethod
    def around(
        cls, df: DataFrame, keys: Sequence[str], value: Column, pcts: Sequence[int]
    ) -> "Distribution":
        """Build a compact distribution of continuous values, exact only for counts and the given percentiles.

        A quantile sketch brackets each percentile with a margin wider than its maximum error. Values outside all
        brackets are snapped to the nearest bound below them, or to the lowest bound if there is none, which preserves
        ranks within the brackets. The input is scanned twice.
        """
        values_df = df.select(*keys, value.alias("value"))
        margin = 3 / BRACKET_ACCURACY
        quantiles = [
            min(max(pct / 100 + offset, 0.0), 1.0)
            for pct in pcts
            for offset in (-margin, margin)
        ]
        bounds_df = values_df.groupBy(*keys).agg(
            percentile_approx("value", quantiles, BRACKET_ACCURACY).alias("edges"),
            count("value").alias("key_rows"),
        )
        # Skip small groups, where the margin may be too narrow to include the adjacent value.
        bracketed = salted_join_on_keys(
            values_df,
            bounds_df.filter(col("key_rows") > BRACKET_ACCURACY),
            keys,
            "value",
        )
        original = col("value")
        bounds = [col("edges")[index] for index in range(len(quantiles))]
        in_bracket = coalesce(
            *(
                when(original.between(low, high), original)
                for low, high in batched(bounds, 2)
            )
        )
        snapped = greatest(
            array_min("edges"), *(when(bound <= original, bound) for bound in bounds)
        )
        return cls.of(
            bracketed,
            keys,
            when(original.isNotNull(), coalesce(in_bracket, snapped, original)),
        )

    @classmethod
    def of_column(cls, df: DataFrame, name: str) -> "Distribution":
        """Build a column's distribution as one group keyed by ``column_name``, which exists even for empty input."""
        melted = melt(df, {name: col(name)}, dict(df.dtypes)[name])
        return cls.of(melted, ["column_name"], col("value"), col("weight"))

    def summarise(self, **aggregates: Column) -> DataFrame:
        """Return one row per group, using this module's aggregates or any other aggregate over ``value``."""
        return self.table.groupBy(*self.keys).agg(*stats.alias_columns(aggregates))

    def fences(self) -> DataFrame:
        return self.summarise(**stats.fences(percentile(25), percentile(75)))

    def percentiles(self, pcts: Sequence[int] = stats.REPORT_PERCENTILES) -> DataFrame:
        """Return one (pct, percentile_value) row per group and percentile."""
        points = [
            struct(lit(pct).alias("pct"), percentile(pct).alias("percentile_value"))
            for pct in pcts
        ]
        return self.summarise(points=array(*points)).select(
            *self.keys, inline("points")
        )

    def outliers(self) -> DataFrame:
        """Return each group's n_rows, quartiles, fences, n_outliers and, if outliers are few, their distinct values.

        The keys must not be null.
        """
        # If a group has at most N outliers, they are all among its N lowest and N highest rows.
        is_extreme = (
            least("count_before", col("count_total") - col("count_before") - 1)
            < MAX_LISTED_OUTLIERS
        )
        extremes = sort_array(collect_list(when(is_extreme, col("value"))))
        group_stats = self.summarise(n_rows=n_rows(), **quartiles(), extremes=extremes)
        group_stats = group_stats.withColumns(stats.fences(col("q1"), col("q3")))
        if self.size > get_rows_per_task(group_stats.sparkSession):
            # Staging gives the planner the size of the group statistics, so it can avoid shuffling values by group.
            group_stats = stage(group_stats)
        grouped = self.table.join(group_stats, self.keys).groupBy(*group_stats.columns)
        outlier_counts = grouped.agg(
            count_where(stats.is_outlier(col("value"))).alias("n_outliers")
        )
        values = when(
            col("n_outliers").between(1, MAX_LISTED_OUTLIERS),
            F.filter("extremes", stats.is_outlier),
        )
        return outlier_counts.withColumn("outlier_values", values).drop("extremes")


def fence_literals(distribution: Distribution) -> dict[str, Column]:
    """Return a single-group distribution's outlier fences as literals for ``withColumns``; null if it has no values."""
    row = distribution.fences().first()
    return {
        name: lit(row[name]).cast("double") for name in ("lower_fence", "upper_fence")
    }
