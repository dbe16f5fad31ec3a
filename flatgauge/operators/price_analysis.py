"""Rent analysis: distribution, feature correlations, and the impact of categories and outliers."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    greatest,
    lit,
    log1p,
    min_by,
    struct,
    try_divide,
    try_subtract,
    when,
)

from flatgauge.columns import ENCODED_NUMERIC_COLUMNS, PRICE
from flatgauge.frames import aggregate_columns, create_local_dataframe
from flatgauge.functions import stats
from flatgauge.functions.features import log_price
from flatgauge.operators import distribution as dist
from flatgauge.operators.correlation import correlate_pairs
from flatgauge.operators.groups import with_rank
from flatgauge.operators.one_hot import explode_categories
from flatgauge.operators.reports import Section, build_long_report
from flatgauge.session import run_concurrently

# Exclusive lower bound for each label: on |r| for strength and signal, and on the percentage for outliers.
STRENGTH_THRESHOLDS = {"strong": 0.7, "moderate": 0.4, "weak": 0.2}
SIGNAL_THRESHOLDS = {"strong": 0.4, "moderate": 0.2, "weak": 0.1}
OUTLIER_THRESHOLDS = {"high": 10, "moderate": 5}

SIZE_FEATURES = ("net_m2", "toplam_oda", "banyo_sayisi")


class PriceAnalysis:
    """Rent analyses for encoded listings. Each analysis requires only the columns it reports on."""

    def __init__(self, encoded_df: DataFrame) -> None:
        self.rows = encoded_df

    @cached_property
    def _prices(self) -> dist.Distribution:
        return dist.Distribution.of_column(self.rows, PRICE)

    @cached_property
    def _dummy_impact(self) -> DataFrame:
        prices = dist.Distribution.of(
            explode_categories(self.rows, [PRICE]), ["family", "category"], col(PRICE)
        )
        impact_df = prices.summarise(
            n_rows=dist.n_rows(),
            mean_price=dist.mean(),
            median_price=dist.percentile(50),
        )
        return with_rank(
            impact_df,
            ["family"],
            [desc_nulls_last("mean_price"), "category"],
            prices.size,
        )

    def log_evaluation(self) -> DataFrame:
        """Return one row describing the rent distribution before and after a log transform."""
        value = col("value")
        log_of_mean = log1p(greatest(try_divide("sum_total", "count_total"), lit(0)))
        log_skewness, log_kurtosis = dist.skewness_and_kurtosis(
            log_price(value), log_of_mean
        )
        summary_df = self._prices.summarise(
            n=dist.count_values(),
            mean_price=dist.mean(),
            median_price=dist.percentile(50),
            std_price=dist.sample_std(),
            min_price=F.min(value),
            max_price=F.max(value),
            price_range=try_subtract(F.max(value), F.min(value)),
            skewness=dist.skewness(),
            kurtosis=dist.kurtosis(),
            skew_side=stats.label_by_threshold(dist.skewness(), {"right": 0}, "left"),
            tail_weight=stats.label_by_threshold(
                dist.kurtosis(), {"heavy": 0}, "light"
            ),
            log_skewness=log_skewness,
            log_kurtosis=log_kurtosis,
        )
        skew_gain = F.abs("skewness") - F.abs("log_skewness")
        gain_columns = {
            "skew_gain": skew_gain,
            "kurtosis_gain": F.abs("kurtosis") - F.abs("log_kurtosis"),
            "log_recommended": skew_gain > 0,
        }
        return summary_df.drop("column_name").withColumns(gain_columns)

    def percentiles(self) -> DataFrame:
        return self._prices.percentiles()

    def correlation_signal(
        self, features: Sequence[str] = ENCODED_NUMERIC_COLUMNS
    ) -> DataFrame:
        """Return each feature's correlation with rent, along with its strength, signal class and rank."""
        correlations = correlate_pairs(
            self.rows, [(feature, PRICE) for feature in features]
        )
        sorted_df = correlations.orderBy(
            desc_nulls_last(F.round("r", stats.RANKING_DECIMALS)), "column_a"
        )
        records = [
            (row.column_a, row.n, row.r, rank)
            for rank, row in enumerate(sorted_df.take(len(features)), 1)
        ]
        ranked_df = create_local_dataframe(
            self.rows.sparkSession,
            records,
            "feature string, n bigint, r double, rank_no int",
        )
        return ranked_df.select(
            "feature",
            "n",
            "r",
            stats.label_by_threshold(
                F.abs("r"), STRENGTH_THRESHOLDS, "very_weak"
            ).alias("strength"),
            stats.label_by_threshold(F.abs("r"), SIGNAL_THRESHOLDS, "noise").alias(
                "signal_class"
            ),
            "rank_no",
        )

    def dummy_impact(self) -> DataFrame:
        """Return each one-hot column's row count, mean and median rent, and rank within its family."""
        return self._dummy_impact

    def dummy_spread(self) -> DataFrame:
        """Return the spread of mean rent across the categories of each family."""
        by_category = explode_categories(self.rows, [PRICE]).groupBy(
            "family", "category"
        )
        return _spread_of_means(by_category.agg(avg(PRICE).alias("mean_price")))

    def outlier_impact(self, features: Sequence[str] = SIZE_FEATURES) -> DataFrame:
        """Compare feature means between rent outliers and non-outliers, and report the outliers' effect on rent."""
        price = col(PRICE)
        is_outlier = col("_outlier")
        flagged_df = self.rows.withColumns(dist.fence_literals(self._prices))
        flagged_df = flagged_df.withColumn("_outlier", stats.is_outlier(price))
        outlier_pct = stats.percent(count_if(is_outlier), count("*"))
        overall_metrics = {
            "n_outliers": count_if(is_outlier),
            "outlier_pct": outlier_pct,
            "outlier_min_price": F.min(when(is_outlier, price)),
            "outlier_max_price": F.max(when(is_outlier, price)),
            "mean_price_all": avg(price),
            "mean_price_normal": avg(when(~is_outlier, price)),
            "verdict": stats.label_by_threshold(
                coalesce(outlier_pct, lit(0.0)), OUTLIER_THRESHOLDS, "low"
            ),
        }

        def compare_means(feature: Column) -> dict[str, Column]:
            outlier_mean = avg(when(is_outlier, feature))
            normal_mean = avg(when(~is_outlier, feature))
            diff_pct = stats.percent(outlier_mean - normal_mean, normal_mean)
            return {
                "outlier_mean": outlier_mean,
                "normal_mean": normal_mean,
                "diff_pct": diff_pct,
                **overall_metrics,
            }

        return aggregate_columns(flagged_df, features, compare_means, label="feature")

    def report(self) -> DataFrame:
        """Combine all analyses into one long-format report."""
        spark = self.rows.sparkSession
        run_concurrently(spark, [lambda: self._prices, lambda: self._dummy_impact])
        sections = {
            "price_log_evaluation": Section(self.log_evaluation),
            "numeric_percentiles": Section(self.percentiles, ["column_name", "pct"]),
            "price_correlation_signal": Section(self.correlation_signal, ["feature"]),
            "dummy_price_impact": Section(self.dummy_impact, ["family", "category"]),
            "dummy_price_spread": Section(
                lambda: _spread_of_means(self._dummy_impact), ["family"]
            ),
            "price_outlier_impact": Section(self.outlier_impact, ["feature"]),
        }
        return build_long_report(spark, sections)


def _spread_of_means(category_means: DataFrame) -> DataFrame:
    mean = col("mean_price")
    max_mean, min_mean = F.max(mean), F.min(mean)
    spread_metrics = {
        "n_categories": count("*"),
        "highest_category": min_by("category", struct(-mean, "category")),
        "highest_mean": max_mean,
        "lowest_category": min_by("category", struct(mean, "category")),
        "lowest_mean": min_mean,
        "mean_range": max_mean - min_mean,
        "mean_ratio": try_divide(max_mean, min_mean),
    }
    return (
        category_means.filter(mean.isNotNull())
        .groupBy("family")
        .agg(*stats.alias_columns(spread_metrics))
    )


def price_profile_by(df: DataFrame, group_col: str) -> DataFrame:
    """Compute rent quartiles, outliers, median rent per square metre and rent-area correlation within each group.

    The group key and rent must be non-null. The input is scanned three times.
    """
    price, area = col(PRICE), col("net_m2")
    prices, prices_per_m2 = run_concurrently(
        df.sparkSession,
        [
            lambda: dist.Distribution.of(df, [group_col], price),
            lambda: dist.Distribution.of(
                df, [group_col], when(area > 0, try_divide(price, area))
            ),
        ],
    )
    return (
        prices.outliers()
        .withColumnRenamed("n_rows", "n")
        .join(prices_per_m2.summarise(median_per_m2=dist.percentile(50)), group_col)
        .join(
            df.groupBy(group_col).agg(stats.pearson(price, area).alias("r_area")),
            group_col,
        )
    )
