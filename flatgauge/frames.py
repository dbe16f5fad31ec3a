"""Helpers for reshaping DataFrames and moving small datasets to and from the driver."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StringType, StructType

from flatgauge.functions.stats import alias_columns
from flatgauge.functions.text import column_named


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"The input lacks these columns: {', '.join(missing)}")


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Like ``DataFrame.drop``, but raise on a missing column, since that indicates schema drift."""
    require_columns(df, names)
    return df.drop(*names)


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising instead of truncating if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples. Arrow makes it a local relation that needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that explodes each input row into one output row per record."""
    return inline(array(*(struct(*alias_columns(record)) for record in records)))


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    agg_fn: Callable[[Column], Mapping[str, Column]],
    label: str = "column_name",
) -> DataFrame:
    """Compute the same aggregates for each column in one pass. Return one row per column, even for empty input."""
    if not columns:
        return aggregate_columns(
            df.select(lit(None).alias("none")), ["none"], agg_fn, label
        ).where(lit(False))
    records = [
        struct(lit(name).alias(label), *alias_columns(agg_fn(column_named(name))))
        for name in columns
    ]
    return df.agg(array(*records).alias("records")).select(inline("records"))


def melt(
    df: DataFrame,
    values: Mapping[str, Column],
    value_type: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one (column_name, value, weight) row per cell, with weight 1.

    Each column also gets a null placeholder row with weight 0, so it appears in aggregates even for empty input.
    """
    schema = f"column_name string, value {value_type}, weight int"
    placeholder_df = create_local_dataframe(
        df.sparkSession, [(name, None, 0) for name in values], schema
    )
    cells = explode_records(
        {"column_name": lit(name), "value": value.cast(value_type)}
        for name, value in values.items()
    )
    return df.select(*keep, cells, lit(1).alias("weight")).unionByName(
        placeholder_df, allowMissingColumns=True
    )


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed into the expressions that produced ``df``.

    A pushed-down filter re-evaluates an expression for every reference, which is expensive for text parsing. A
    single-row generator acts as an optimiser barrier without a shuffle.
    """
    return df.select(inline(array(struct("*"))))
