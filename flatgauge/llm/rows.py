"""DataFrame helpers for row keys, global row numbering and joining results back to their source rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from flatgauge.functions.text import column_named
from flatgauge.session import scoped_settings
from flatgauge.sources.scratch import new_scratch_path, scratch_scope, stage

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_INDEX_BITS = 33
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def document_key() -> Column:
    """Build a non-null key from the id and text hash, to distinguish documents even with duplicate or null ids."""
    return concat_ws(":", "doc_id", xxhash64(coalesce("text", lit(""))))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while f"_{name}" in existing_names:
        name = f"_{name}"
    return f"_{name}"


def with_derived_columns(
    df: DataFrame, expr: Column, build_columns: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate an expensive expression once per row and add the columns that ``build_columns`` derives from it."""
    temp_col = unique_column_name(df, "value")
    return (
        df.select("*", explode(array(expr)).alias(temp_col))
        .withColumns(dict(build_columns(col(temp_col))))
        .drop(temp_col)
    )


def join_document_results(
    documents: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` and add the columns ``build_columns`` derives from the result struct (null if unmatched).

    ``results`` must have at most one row per ``document_key``, stored in its ``key`` column.
    """
    result_col = unique_column_name(documents, "found")
    packed = results.select(struct("*").alias(result_col))
    joined = documents.join(packed, document_key() == col(result_col)["key"], "left")
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(result_col)


def row_hash(df: DataFrame) -> Column:
    """Hash all hashable columns, for use as a deterministic tiebreaker."""
    columns = [
        column_named(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(*columns, *(column.isNull() for column in columns))


def select_documents_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document row for each ``document_key`` in the ``key`` column of ``keys``."""
    key_col = unique_column_name(documents, "key")
    rank_col = unique_column_name(documents, "rank")
    matched = documents.withColumn(key_col, document_key()).join(
        keys.select(col("key").alias(key_col)), key_col, "left_semi"
    )
    ranked = matched.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(row_hash(documents))),
    )
    return ranked.filter(col(rank_col) == 1).drop(key_col, rank_col)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add zero-based global row numbers in ``order_by`` order and return the DataFrame and its row count.

    Rows are range partitioned, sorted and materialized once, so the numbers are stable after executor loss. Each
    partition is then offset by the total size of the preceding ones, so only one row per partition is broadcast.
    """
    id_col = unique_column_name(df, "ticket")
    offset_col = unique_column_name(df, "shift")
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = stage(ordered.withColumn(id_col, monotonically_increasing_id()))
    partition_id = shiftright(id_col, _ROW_INDEX_BITS)
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets = (
        with_ids.groupBy(partition_id.alias("part"))
        .count()
        .select(struct("part", offset.alias("by")).alias(offset_col))
    )
    row_number = col(offset_col)["by"] + col(id_col).bitwiseAND(
        (1 << _ROW_INDEX_BITS) - 1
    )
    numbered = with_ids.join(
        broadcast(offsets), partition_id == col(offset_col)["part"]
    ).withColumn(output_col, row_number)
    return numbered.drop(id_col, offset_col), with_ids.count()


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables and shuffle files."""
    path = new_scratch_path(spark)
    with scratch_scope(spark), scoped_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MiB, unless the session already configures a size.

    Each batch is held in several off-heap copies, which takes hundreds of megabytes per task at Spark's default size.
    The setting is not restored, because DataFrames are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")
