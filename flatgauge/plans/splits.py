"""Jobs that split listings into train and test sets and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from flatgauge.columns import RETAINED_COLUMNS, PRICE, ROW_ID
from flatgauge.frames import require_columns, union_all
from flatgauge.functions import stats
from flatgauge.operators.one_hot import OneHotLayout, category_column
from flatgauge.operators.splitting import (
    summarise_split,
    hash_fold,
    stratified_split,
    with_folds,
)
from flatgauge.plans.features import store_wide
from flatgauge.plans.inputs import (
    load_cleaned_listings,
    load_engineered_listings,
    filter_priced,
)
from flatgauge.session import run_concurrently
from flatgauge.sources.scratch import stage
from flatgauge.sources.tables import read_table
from flatgauge.sources.workspace import Workspace


def split_by_neighbourhood(engineered: DataFrame) -> DataFrame:
    """Split a materialised table's priced rows, stratified by neighbourhood, adding ``stratum`` and ``split``."""
    require_columns(engineered, ["mahalle_dummy"])
    return stratified_split(filter_priced(engineered), category_column("mahalle"))


def filter_split(split: DataFrame, part: str) -> DataFrame:
    """Return the rows in the "train" or "test" split."""
    return split.filter(col("split") == part).drop("stratum", "split")


def split_listings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, OneHotLayout]:
    """Engineer features and split the listings. The one-hot layout is fitted on all listings, priced or not."""
    engineered = stage(load_engineered_listings(spark, data_dir))
    split, layout = run_concurrently(
        spark,
        [
            lambda: split_by_neighbourhood(engineered),
            lambda: OneHotLayout.fit(engineered),
        ],
    )
    return split, layout


def store_split(workspace: Workspace, split: DataFrame, layout: OneHotLayout) -> None:
    """Write the ``train`` and ``test`` tables and the split balance report."""
    for part in ("train", "test"):
        store_wide(workspace.table(part), filter_split(split, part), layout)
    workspace.report("split_balance", summarise_split(split))


def _stage_priced_ids(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return stage(
        load_cleaned_listings(spark, data_dir)
        .filter(col(PRICE) >= 0)
        .select(ROW_ID, *columns)
    )


def split_train_test(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Step 7: hold out exactly 20% of the priced listings, stratified by neighbourhood."""
    split, layout = split_listings(spark, data_dir)
    store_split(Workspace(spark, out_dir), split, layout)
    return split.select(ROW_ID, "stratum", "split")


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows assigned to the train and test sets for each neighbourhood."""
    return summarise_split(
        stratified_split(_stage_priced_ids(spark, data_dir, "mahalle"), col("mahalle"))
    )


def split_twin_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows with an exact duplicate in the train set. This leakage understates the holdout error.

    The duplicates are flats reposted under a new listing ID and URL, so cleaning cannot detect them.
    """
    split = stratified_split(
        _stage_priced_ids(spark, data_dir, *RETAINED_COLUMNS), col("mahalle")
    )
    is_test = col("split") == "test"
    distinct_flats = split.groupBy("stratum", *RETAINED_COLUMNS).agg(
        count_if(is_test).alias("tested"), bool_or(~is_test).alias("trained")
    )
    n_test = F.sum("tested")
    n_leaked = stats.total(when(col("trained"), col("tested")))
    aggregations = {
        "n_test": n_test,
        "n_leaked": n_leaked,
        "leaked_pct": stats.percent(n_leaked, n_test),
    }
    return distinct_flats.groupBy("stratum").agg(*stats.alias_columns(aggregations))


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the priced listings to five folds of exact size."""
    return with_folds(_stage_priced_ids(spark, data_dir))


def assign_stable_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign folds by hashing the listing ID, so assignments stay stable as new data arrives."""
    listing_ids = union_all(
        read_table(spark, data_dir, name).select("ilan_no")
        for name in ("listings", "listing_feed")
    )
    return (
        listing_ids.filter(col("ilan_no").isNotNull())
        .distinct()
        .withColumn("fold", hash_fold("ilan_no"))
    )


JOBS = (
    split_train_test,
    split_balance,
    split_twin_leakage,
    assign_folds,
    assign_stable_folds,
)
