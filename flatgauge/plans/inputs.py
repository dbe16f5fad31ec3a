"""Input views shared by several jobs. They are evaluated lazily, so unused columns are never read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatgauge.columns import DUMMY_COLUMNS, ENCODED_COLUMNS, ROW_ID, TARGET
from flatgauge.operators.cleaning import deduplicate_captures
from flatgauge.operators.encoding import add_features, encode
from flatgauge.operators.requests import parse_bodies, validate
from flatgauge.sources.lookups import Lookups
from flatgauge.sources.tables import read_table

NON_DUMMY_COLUMNS = tuple(name for name in ENCODED_COLUMNS if name not in DUMMY_COLUMNS)


def load_cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated listings with all scraped columns."""
    return deduplicate_captures(read_table(spark, data_dir, "listings"))


def load_encoded_listings(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ENCODED_COLUMNS,
    keep: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    return encode(
        load_cleaned_listings(spark, data_dir), Lookups(spark, data_dir), columns, keep
    )


def load_engineered_listings(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ENCODED_COLUMNS,
    keep: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    return add_features(load_encoded_listings(spark, data_dir, columns, keep))


def filter_priced(engineered_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null target."""
    return engineered_df.filter(col(TARGET).isNotNull())


def read_deduplicated(
    spark: SparkSession, data_dir: str, table_name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read and deduplicate a table where rows with the same id are identical. ``columns`` must include the id."""
    return read_table(spark, data_dir, table_name).select(*columns).distinct()


def load_validated_requests(
    spark: SparkSession, data_dir: str, options_path: str | None = None
) -> DataFrame:
    parsed_df = parse_bodies(read_deduplicated(spark, data_dir, "price_requests"))
    return validate(parsed_df, Lookups(spark, data_dir, options_path).offered_labels)
