"""Jobs that encode cleaned listings, and derive and analyse features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from flatgauge.columns import (
    DERIVED_FEATURES,
    DUMMY_COLUMNS,
    RETAINED_COLUMNS,
    SCALAR_FEATURES,
    ROW_ID,
    TARGET,
)
from flatgauge.frames import aggregate_columns, create_local_dataframe, text_columns
from flatgauge.functions import stats
from flatgauge.functions.encoding import room_counts
from flatgauge.models.rent_model import feature_values, model_features
from flatgauge.operators import encoding
from flatgauge.operators.cleaning import deduplicate_captures
from flatgauge.operators.correlation import correlate_all, prune_correlated
from flatgauge.operators.one_hot import OneHotLayout, build_category_table
from flatgauge.operators.profile import basic_statistics
from flatgauge.plans.inputs import (
    NON_DUMMY_COLUMNS,
    load_cleaned_listings,
    load_encoded_listings,
    load_engineered_listings,
    filter_priced,
)
from flatgauge.session import run_concurrently
from flatgauge.sources.lookups import Lookups
from flatgauge.sources.scratch import leaves_no_scratch, stage
from flatgauge.sources.tables import read_table
from flatgauge.sources.workspace import SnapshotTable, Workspace


def store_wide(
    table: SnapshotTable, rows: DataFrame, layout: OneHotLayout
) -> DataFrame:
    """Write rows with their boolean one-hot columns, then read them back without those columns."""
    table.replace(layout.expand(rows))
    return table.read(rows.schema)


def store_categories(workspace: Workspace, encoded_df: DataFrame) -> DataFrame:
    return workspace.table("one_hot_categories").replace(
        build_category_table(encoded_df)
    )


def store_transformed(
    workspace: Workspace,
    cleaned_df: DataFrame,
    lookups: Lookups,
    ids: Sequence[str] = (ROW_ID,),
) -> tuple[DataFrame, OneHotLayout]:
    """Write the ``transformed`` and ``one_hot_categories`` tables, and report unmapped labels and the output schema."""
    encoded_df = encoding.encode(cleaned_df, lookups, keep=ids)
    categories_df, _ = run_concurrently(
        workspace.spark,
        [
            lambda: store_categories(workspace, encoded_df),
            lambda: workspace.report(
                "unmapped_values", encoding.find_unmapped_labels(cleaned_df, lookups)
            ),
        ],
    )
    layout = OneHotLayout.of_categories(categories_df)
    columns = [*encoded_df.dtypes, *((name, "boolean") for name in layout.names)]
    schema_rows = [(position, *column) for position, column in enumerate(columns, 1)]
    workspace.report(
        "transformed_columns",
        create_local_dataframe(
            workspace.spark,
            schema_rows,
            "position int, column_name string, data_type string",
        ),
    )
    return store_wide(workspace.table("transformed"), encoded_df, layout), layout


def store_engineered(
    workspace: Workspace, encoded_df: DataFrame, layout: OneHotLayout
) -> DataFrame:
    """Write the ``engineered`` table and report summary statistics for the added columns."""
    engineered_df = store_wide(
        workspace.table("engineered"), encoding.add_features(encoded_df), layout
    )
    workspace.report("new_features", _added_column_statistics(engineered_df))
    return engineered_df


def _added_column_statistics(engineered_df: DataFrame) -> DataFrame:
    return basic_statistics(engineered_df, [TARGET, *DERIVED_FEATURES]).drop("n")


@leaves_no_scratch
def transform_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Step 4: encode the cleaned listings' labels as numeric, boolean and one-hot columns."""
    cleaned_df = stage(
        load_cleaned_listings(spark, data_dir).select(ROW_ID, *RETAINED_COLUMNS)
    )
    transformed_df, _ = store_transformed(
        Workspace(spark, out_dir), cleaned_df, Lookups(spark, data_dir)
    )
    return transformed_df


@leaves_no_scratch
def engineer_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Step 6: derive the log-rent target and add ratio, floor and age features."""
    encoded_df = stage(load_encoded_listings(spark, data_dir))
    return store_engineered(
        Workspace(spark, out_dir), encoded_df, OneHotLayout.fit(encoded_df)
    )


@leaves_no_scratch
def fit_one_hot_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and store the ordered one-hot categories, so that scoring uses the same columns as training."""
    return store_categories(
        Workspace(spark, out_dir), load_encoded_listings(spark, data_dir, DUMMY_COLUMNS)
    )


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmapped labels as candidates for the lookup tables."""
    return encoding.find_unmapped_labels(
        load_cleaned_listings(spark, data_dir), Lookups(spark, data_dir)
    )


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelt labels, which would go unmapped or get their own one-hot column, to their canonical spelling."""
    cleaned_df = load_cleaned_listings(spark, data_dir).select(*RETAINED_COLUMNS)
    return encoding.find_spelling_variants(cleaned_df, text_columns(cleaned_df))


def parse_room_notation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse X+Y room labels and flag whether each is in the lookup table."""
    label = col("oda_sayisi")
    is_known = coalesce(
        label.isin(list(Lookups(spark, data_dir).room_counts("toplam_oda"))), lit(False)
    )
    parsed_columns = {"raw_label": label, **room_counts(label), "is_known": is_known}
    return load_cleaned_listings(spark, data_dir).select(
        ROW_ID, *stats.alias_columns(parsed_columns)
    )


def documented_floor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return floor features with the highest floors mapped and the ground-floor flag fixed, marking changed rows."""
    return encoding.corrected_floor_features(
        load_cleaned_listings(spark, data_dir), Lookups(spark, data_dir)
    )


def new_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and null count of the target and derived features."""
    return _added_column_statistics(
        load_engineered_listings(spark, data_dir, NON_DUMMY_COLUMNS)
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the target and all model features, including one-hot columns, to identify redundant features."""
    engineered_df = stage(load_engineered_listings(spark, data_dir, keep=[]))
    columns = {
        TARGET: col(TARGET),
        **feature_values(model_features(OneHotLayout.fit(engineered_df))),
    }
    return correlate_all(filter_priced(engineered_df), columns).withColumn(
        "is_high", stats.is_high_correlation(col("r"))
    )


def prune_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select scalar features by target correlation, skipping those collinear with one already selected."""
    return prune_correlated(
        filter_priced(load_engineered_listings(spark, data_dir, NON_DUMMY_COLUMNS)),
        SCALAR_FEATURES,
        TARGET,
    )


@leaves_no_scratch
def union_encoded_scrapes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the separately encoded scrape and feed into the ``stacked`` table, and count values per one-hot column.

    Columns are matched by exact name. A column missing from one source is null in that source's rows.
    """
    lookups = Lookups(spark, data_dir)

    def encode_source(
        origin: str, captures_df: DataFrame
    ) -> tuple[DataFrame, OneHotLayout]:
        encoded_df = stage(encoding.encode(deduplicate_captures(captures_df), lookups))
        return encoded_df.select(lit(origin).alias("origin"), "*"), OneHotLayout.fit(
            encoded_df
        )

    raw_feed_df = read_table(spark, data_dir, "listing_feed").withColumnRenamed(
        "feed_seq", ROW_ID
    )
    (scrape_df, scrape_layout), (feed_df, feed_layout) = run_concurrently(
        spark,
        [
            lambda: encode_source("scrape", read_table(spark, data_dir, "listings")),
            lambda: encode_source("feed", raw_feed_df),
        ],
    )

    def count_values(flag: Column) -> dict[str, Column]:
        n_true = count_if(flag)
        n_non_null = count(flag)
        return {
            "n_true": n_true,
            "n_false": n_non_null - n_true,
            "n_null": count("*") - n_non_null,
        }

    union_df = scrape_layout.expand(scrape_df).unionByName(
        feed_layout.expand(feed_df), allowMissingColumns=True
    )
    stored_df = Workspace(spark, out_dir).table("stacked").replace(union_df)
    aggregated_df = aggregate_columns(
        stored_df, sorted({*scrape_layout.names, *feed_layout.names}), count_values
    )
    counts_df = create_local_dataframe(
        spark, aggregated_df.collect(), aggregated_df.schema
    )
    name = col("column_name")
    found_in = (
        when(~name.isin(feed_layout.names), "scrape")
        .when(~name.isin(scrape_layout.names), "feed")
        .otherwise("both")
    )
    return counts_df.select(
        name, found_in.alias("found_in"), "n_true", "n_false", "n_null"
    )


JOBS = (
    transform_listings,
    engineer_features,
    fit_one_hot_categories,
    unmapped_values,
    label_spelling_variants,
    parse_room_notation,
    documented_floor_features,
    new_feature_stats,
    feature_correlation_matrix,
    prune_correlated_features,
    union_encoded_scrapes,
)
