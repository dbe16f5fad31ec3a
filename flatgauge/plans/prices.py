"""Jobs for exploratory analysis of rents before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from flatgauge.columns import DUMMY_COLUMNS, ENCODED_NUMERIC_COLUMNS, PRICE
from flatgauge.functions import stats
from flatgauge.operators import distribution as dist
from flatgauge.operators.price_analysis import (
    SIZE_FEATURES,
    PriceAnalysis,
    price_profile_by,
)
from flatgauge.operators.trimming import trim_outliers_iteratively
from flatgauge.plans.inputs import load_cleaned_listings, load_encoded_listings
from flatgauge.sources.scratch import leaves_no_scratch, stage
from flatgauge.sources.tables import read_table
from flatgauge.sources.workspace import Workspace


def report_prices(workspace: Workspace, encoded_df: DataFrame) -> DataFrame:
    return workspace.report("model_eda", PriceAnalysis(encoded_df).report())


def _load_price_with_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return load_encoded_listings(spark, data_dir, [PRICE, *columns], keep=[])


@leaves_no_scratch
def model_eda_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Step 5: combine all rent analyses into one long-format table."""
    encoded_df = stage(
        _load_price_with_columns(
            spark, data_dir, *ENCODED_NUMERIC_COLUMNS, *DUMMY_COLUMNS
        )
    )
    return report_prices(Workspace(spark, out_dir), encoded_df)


def price_log_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether a log transform reduces the skewness of the rent."""
    return PriceAnalysis(_load_price_with_columns(spark, data_dir)).log_evaluation()


def price_correlation_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each encoded numeric feature as signal or noise by its correlation with the rent."""
    return PriceAnalysis(
        _load_price_with_columns(spark, data_dir, *ENCODED_NUMERIC_COLUMNS)
    ).correlation_signal()


def dummy_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighbourhoods and heating groups by mean rent, with their exact median rent."""
    return PriceAnalysis(
        _load_price_with_columns(spark, data_dir, *DUMMY_COLUMNS)
    ).dummy_impact()


def dummy_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the highest and lowest mean rents across neighbourhoods and across heating groups."""
    return PriceAnalysis(
        _load_price_with_columns(spark, data_dir, *DUMMY_COLUMNS)
    ).dummy_spread()


def price_outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size features of rent outliers with other listings, and measure their effect on the mean rent."""
    return PriceAnalysis(
        stage(_load_price_with_columns(spark, data_dir, *SIZE_FEATURES))
    ).outlier_impact()


def neighbourhood_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighbourhood's rent quartiles, local outliers and rent per square metre."""
    rents_df = (
        load_cleaned_listings(spark, data_dir)
        .select("mahalle", PRICE, "net_m2")
        .dropna(subset=["mahalle", PRICE])
    )
    return price_profile_by(stage(rents_df), "mahalle")


def rent_changes_since_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighbourhood, compare rents in the training data with the same listings' latest rents in the feed.

    A large median change indicates that the training labels are stale.
    """
    price = col(PRICE)
    recency = struct("tarih", "feed_seq")
    feed_df = read_table(spark, data_dir, "listing_feed").filter(price > 0)
    latest_prices_df = feed_df.groupBy("ilan_no").agg(
        max_by(price, recency).alias("new_price")
    )
    train_df = load_cleaned_listings(spark, data_dir).filter(
        (price > 0) & col("mahalle").isNotNull()
    )
    change_distribution = dist.Distribution.of(
        train_df.join(latest_prices_df, "ilan_no"),
        ["mahalle"],
        stats.percent(col("new_price") - price, price),
    )
    return change_distribution.summarise(
        n_seen_again=dist.n_rows(),
        n_raised=dist.count_where(col("value") > 0),
        n_lowered=dist.count_where(col("value") < 0),
        median_change_pct=dist.percentile(50),
    )


def repeated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each neighbourhood's typical rent range by iteratively removing outliers until none remain."""
    trimmed_df = trim_outliers_iteratively(
        load_cleaned_listings(spark, data_dir), "mahalle", col(PRICE)
    )
    column_renames = {
        "n_passes": "n_rounds",
        "mean": "mean_price",
        "min_value": "min_price",
        "max_value": "max_price",
    }
    return trimmed_df.withColumnsRenamed(column_renames)


JOBS = (
    model_eda_report,
    price_log_evaluation,
    price_correlation_signal,
    dummy_price_impact,
    dummy_price_spread,
    price_outlier_impact,
    neighbourhood_price_profile,
    rent_changes_since_scrape,
    repeated_outlier_trim,
)
