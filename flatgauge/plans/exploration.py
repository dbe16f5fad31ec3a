"""Jobs that profile the raw scrape and the cleaned listings."""

from pyspark.sql import DataFrame, SparkSession

from flatgauge.columns import DROPPED_COLUMNS, MEASURE_COLUMNS, PRICE, ROW_ID
from flatgauge.frames import text_columns
from flatgauge.operators import sketches
from flatgauge.operators.profile import Profile, null_report
from flatgauge.plans.inputs import load_cleaned_listings
from flatgauge.sources.schemas import SCRAPED_SCHEMA
from flatgauge.sources.scratch import leaves_no_scratch, stage
from flatgauge.sources.tables import read_table
from flatgauge.sources.workspace import Workspace

FREE_TEXT_COLUMNS = ("baslik", "ilan_sahibi", "url")


def report_nulls(workspace: Workspace, listings: DataFrame) -> DataFrame:
    return workspace.report("null_analysis", null_report(listings.drop(ROW_ID)))


def report_exploration(workspace: Workspace, cleaned: DataFrame) -> DataFrame:
    return workspace.report("eda", Profile(cleaned.drop(ROW_ID), PRICE).report())


def _load_cleaned_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_cleaned_listings(spark, data_dir).drop(ROW_ID, *DROPPED_COLUMNS)


def null_analysis_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Step 1: count the raw scrape's nulls by column, by row and in total."""
    return report_nulls(
        Workspace(spark, out_dir), read_table(spark, data_dir, "listings")
    )


@leaves_no_scratch
def eda_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Step 3: combine all exploratory statistics for the cleaned listings into one long-format table."""
    return report_exploration(
        Workspace(spark, out_dir), stage(_load_cleaned_columns(spark, data_dir))
    )


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned column's data type, null percentage and distinct count."""
    return Profile(_load_cleaned_columns(spark, data_dir)).overview()


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned table's rows, columns, null cells and exact duplicate rows."""
    return Profile(_load_cleaned_columns(spark, data_dir)).summary()


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for each numeric column."""
    return Profile(_load_cleaned_columns(spark, data_dir)).describe()


def numeric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine exact percentiles, from the 1st to the 99th, for each numeric column."""
    return Profile(_load_cleaned_columns(spark, data_dir)).percentiles()


def iqr_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IQR outliers in each numeric column, and list their values if there are only a few."""
    return Profile(_load_cleaned_columns(spark, data_dir)).outliers()


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the values of each categorical column."""
    return Profile(_load_cleaned_columns(spark, data_dir)).value_counts()


def category_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of each categorical column by mean rent, and include their exact median rent."""
    return Profile(_load_cleaned_columns(spark, data_dir), PRICE).price_impact()


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric columns and flag highly correlated pairs."""
    return Profile(_load_cleaned_columns(spark, data_dir)).correlations()


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the nine percentiles of the raw scrape's measure columns in a single scan."""
    return sketches.estimate_percentiles(
        read_table(spark, data_dir, "listings"), MEASURE_COLUMNS
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scraped column's distinct count in a single scan."""
    return sketches.estimate_distinct_counts(
        read_table(spark, data_dir, "listings"), list(SCRAPED_SCHEMA)
    )


def approx_category_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median rent for each value of each categorical column, using fixed memory per value."""
    cleaned = _load_cleaned_columns(spark, data_dir)
    medians = sketches.estimate_category_medians(cleaned, text_columns(cleaned), PRICE)
    return medians.withColumnRenamed("mean", "mean_price")


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in the raw scrape's measure columns using approximate quartiles."""
    return sketches.estimate_outliers(
        read_table(spark, data_dir, "listings"), MEASURE_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the titles, advertisers and URLs that appear in at least 1% of the raw scrape's rows."""
    frequent = sketches.frequent_values(
        read_table(spark, data_dir, "listings"), FREE_TEXT_COLUMNS
    )
    return frequent.withColumnRenamed("n", "estimate")


JOBS = (
    null_analysis_report,
    eda_report,
    column_overview,
    dataset_summary,
    describe_numeric,
    numeric_percentiles,
    iqr_outlier_summary,
    category_value_counts,
    category_price_impact,
    correlation_matrix,
    approx_percentiles,
    approx_distinct_counts,
    approx_category_medians,
    approx_iqr_outliers,
    approx_frequent_values,
)
