"""Jobs that ingest the scraper's CSV files or export CSV for downstream consumers.

Input files are read from ``csv_dir`` if given, otherwise from the ``scrape_files`` archive table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from flatgauge.columns import RETAINED_COLUMNS, ROW_ID
from flatgauge.plans.cleaning import store_cleaned
from flatgauge.plans.features import store_engineered, store_transformed
from flatgauge.plans.inputs import load_cleaned_listings, filter_priced
from flatgauge.sources import scrape_csv
from flatgauge.sources.csv_export import read_csv, write_csv
from flatgauge.sources.lookups import Lookups
from flatgauge.sources.schemas import SCRAPED_SCHEMA
from flatgauge.sources.scrape_csv import RECORD_POSITION_COLUMNS
from flatgauge.sources.scratch import leaves_no_scratch, scratch_scope, stage
from flatgauge.sources.tables import read_table
from flatgauge.sources.workspace import Workspace


def read_scrape_records(
    spark: SparkSession, data_dir: str, csv_dir: str | None
) -> DataFrame:
    if csv_dir:
        return scrape_csv.with_parsed_fields(
            scrape_csv.read_csv_records(spark, csv_dir)
        )
    return scrape_csv.with_parsed_fields(
        scrape_csv.split_csv_records(read_table(spark, data_dir, "scrape_files"))
    )


def store_ingested(workspace: Workspace, records: DataFrame) -> DataFrame:
    """Write valid records to ``ingested`` and malformed records, with the rejection reason, to ``csv_quarantine``."""
    is_malformed = col("reason").isNotNull()
    with scratch_scope(workspace.spark):
        typed = stage(
            scrape_csv.cast_records(records).withColumn(
                "record", when(is_malformed, col("record"))
            )
        )
        quarantine = typed.filter(is_malformed).select(
            *RECORD_POSITION_COLUMNS, "file_name", "reason", "record"
        )
        workspace.table("csv_quarantine").replace(quarantine)
        return workspace.table("ingested").replace(
            typed.filter(~is_malformed).select(
                *RECORD_POSITION_COLUMNS, *SCRAPED_SCHEMA
            )
        )


def ingest_scrape_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest the scraper's CSV files into a typed table and quarantine malformed records."""
    return store_ingested(
        Workspace(spark, out_dir), read_scrape_records(spark, data_dir, csv_dir)
    )


def infer_csv_column_types(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Infer the column types of each file to detect schema drift."""
    return scrape_csv.infer_column_types(read_scrape_records(spark, data_dir, csv_dir))


@leaves_no_scratch
def csv_to_training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest, clean and encode the scraper's CSV files, engineer features, and return the rows that have a target."""
    records = read_scrape_records(spark, data_dir, csv_dir)
    return store_training_table(
        Workspace(spark, out_dir), records, Lookups(spark, data_dir)
    )


def store_training_table(
    workspace: Workspace, records: DataFrame, lookups: Lookups
) -> DataFrame:
    ingested = store_ingested(workspace, records)
    cleaned = store_cleaned(workspace, ingested, RECORD_POSITION_COLUMNS)
    transformed, layout = store_transformed(
        workspace, cleaned, lookups, RECORD_POSITION_COLUMNS
    )
    return filter_priced(store_engineered(workspace, transformed, layout))


def export_cleaned_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cleaned listings as the new version of ``exports/cleaned_csv``, and read the files back."""
    cleaned = load_cleaned_listings(spark, data_dir).select(ROW_ID, *RETAINED_COLUMNS)
    with Workspace(spark, out_dir).versions("exports/cleaned_csv").new() as export_dir:
        write_csv(cleaned, export_dir)
    return read_csv(spark, export_dir, cleaned.schema)


JOBS = (
    ingest_scrape_csv,
    infer_csv_column_types,
    csv_to_training_table,
    export_cleaned_csv,
)
