"""Jobs that remove and report on duplicate or invalid captures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from flatgauge.columns import (
    DROPPED_COLUMNS,
    RETAINED_COLUMNS,
    METADATA_COLUMNS,
    PRICE,
    ROW_ID,
)
from flatgauge.frames import drop_columns
from flatgauge.functions import stats
from flatgauge.operators import cleaning
from flatgauge.operators.correlation import correlate_pairs
from flatgauge.operators.incremental import (
    CAPTURE_ID,
    FirstCaptures,
    LatestCaptures,
    feed_to_captures,
    scrape_to_captures,
)
from flatgauge.operators.linking import find_linked_groups
from flatgauge.operators.profile import Profile
from flatgauge.plans.inputs import load_cleaned_listings, read_deduplicated
from flatgauge.session import run_concurrently
from flatgauge.sources.scratch import leaves_no_scratch, stage
from flatgauge.sources.tables import read_table
from flatgauge.sources.workspace import Workspace


def store_cleaned(
    workspace: Workspace, captures: DataFrame, order_by: Sequence[str] = (ROW_ID,)
) -> DataFrame:
    """Write the ``cleaned`` table and the ``cleaning`` report."""
    cleaned = drop_columns(
        cleaning.deduplicate_captures(captures, order_by), DROPPED_COLUMNS
    )
    stored, _ = run_concurrently(
        workspace.spark,
        [
            lambda: workspace.table("cleaned").replace(cleaned),
            lambda: workspace.report(
                "cleaning", _build_cleaning_report(captures, order_by)
            ),
        ],
    )
    return stored


def _build_cleaning_report(
    captures: DataFrame, order_by: Sequence[str] = (ROW_ID,)
) -> DataFrame:
    return cleaning.count_duplicates(captures, order_by).withColumn(
        "dropped_columns", lit(sorted(DROPPED_COLUMNS))
    )


def clean_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Step 2: deduplicate listings, keeping the first capture, and drop columns not useful for predicting rent."""
    return store_cleaned(
        Workspace(spark, out_dir), read_table(spark, data_dir, "listings")
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates removed by listing number and by URL, and list the dropped columns."""
    return _build_cleaning_report(read_table(spark, data_dir, "listings"))


def clean_listings_strict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicates, incomplete listings and rent outliers, and return the outcome for each capture.

    Writes valid rows to ``strictly_cleaned`` and rejected captures, with all columns, to ``strict_quarantine``.
    """
    workspace = Workspace(spark, out_dir)
    listings = read_table(spark, data_dir, "listings")
    outcomes = cleaning.classify_strict_outcomes(listings)
    rejected = stage(outcomes.filter(col("outcome") != "kept"))
    valid = drop_columns(listings, DROPPED_COLUMNS).join(rejected, ROW_ID, "left_anti")
    run_concurrently(
        spark,
        [
            lambda: workspace.table("strictly_cleaned").replace(valid),
            lambda: workspace.table("strict_quarantine").replace(
                rejected.join(listings, ROW_ID)
            ),
        ],
    )
    return outcomes


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listings that remain after cleaning because the flat was reposted."""
    groups = cleaning.find_duplicate_groups(
        load_cleaned_listings(spark, data_dir), RETAINED_COLUMNS
    )
    return groups.select("first_seq", "last_seq", "n_rows", "mahalle", PRICE, "net_m2")


def linked_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group captures into connected components linked by a shared listing number or URL."""
    groups = find_linked_groups(read_table(spark, data_dir, "listings"))
    return groups.withColumn("is_first", col(ROW_ID) == col("group_seq"))


def droppable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the scraped columns and flag those that are metadata, constant or highly correlated with net area."""
    cleaned = stage(load_cleaned_listings(spark, data_dir).drop(ROW_ID))
    area_correlations = correlate_pairs(
        cleaned, [("brut_m2", "net_m2"), ("banyo_sayisi", "net_m2")]
    )
    column_name = col("column_name")
    classification = (
        when(column_name.isin(*METADATA_COLUMNS), "metadata")
        .when(column_name == PRICE, "target")
        .when(col("n_distinct") <= 1, "constant")
        .when(stats.is_high_correlation(col("r")), "correlated")
        .otherwise("keep")
    )
    column_stats = (
        Profile(cleaned)
        .overview()
        .join(area_correlations, column_name == col("column_a"), "left")
    )
    return column_stats.select(
        column_name,
        "n_distinct",
        col("r").alias("r_net_m2"),
        classification.alias("verdict"),
    )


def normalize_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the feed's missing-value tokens, such as "NA" or an empty string, with nulls."""
    return cleaning.replace_missing_tokens(
        read_deduplicated(spark, data_dir, "listing_feed")
    )


def merge_feed_keep_first(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new feed listings into the ``first_captures`` table, initialising it from the scrape if empty."""
    table = FirstCaptures(Workspace(spark, out_dir).versions("tables/first_captures"))
    if table.is_empty():
        table.merge(scrape_to_captures(read_table(spark, data_dir, "listings")))
    table.merge(feed_to_captures(read_table(spark, data_dir, "listing_feed")))
    return table.read().select(*CAPTURE_ID, "ilan_no", *RETAINED_COLUMNS)


@leaves_no_scratch
def upsert_latest_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each listing's latest capture into ``latest_captures``. Late-arriving captures only update its count."""
    table = LatestCaptures(Workspace(spark, out_dir).versions("tables/latest_captures"))
    if table.is_empty():
        table.upsert(scrape_to_captures(read_table(spark, data_dir, "listings")))
    table.upsert(
        feed_to_captures(stage(read_deduplicated(spark, data_dir, "listing_feed")))
    )
    return table.read()


JOBS = (
    clean_listings,
    cleaning_report,
    clean_listings_strict,
    duplicate_listing_groups,
    linked_listing_groups,
    droppable_columns,
    normalize_missing_tokens,
    merge_feed_keep_first,
    upsert_latest_captures,
)
