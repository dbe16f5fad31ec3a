"""Unpivot and union result tables with different schemas into one long-format report."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import BooleanType, NumericType, StringType

from flatgauge.frames import union_all
from flatgauge.session import run_concurrently


class Section(NamedTuple):
    """A report section: a function that builds its result table, and up to two key columns."""

    build: Callable[[], DataFrame]
    keys: Sequence[str] = ()


def build_long_report(
    spark: SparkSession, sections: Mapping[str, Section]
) -> DataFrame:
    """Unpivot the sections to one (section, subject, item, metric, metric_value, verdict) row per non-null value.

    ``subject`` and ``item`` hold the row's keys. Numbers go in ``metric_value``, strings and booleans in ``verdict``.
    """
    section_dfs = run_concurrently(
        spark, [section.build for section in sections.values()]
    )
    return union_all(
        _unpivot_section(name, df, section.keys)
        for (name, section), df in zip(sections.items(), section_dfs, strict=True)
    )


def _unpivot_section(
    section_name: str, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    stack_args = []
    for field in df.drop(*keys).schema:
        if isinstance(field.dataType, NumericType):
            stack_args.append(f"'{field.name}', double({field.name}), string(null)")
        elif isinstance(field.dataType, StringType | BooleanType):
            stack_args.append(f"'{field.name}', double(null), string({field.name})")
    stack_expr = expr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) as (metric, metric_value, verdict)"
    )
    subject, item = [col(key).cast("string") for key in keys] + [lit("")] * (
        2 - len(keys)
    )
    long_df = df.select(
        lit(section_name).alias("section"),
        subject.alias("subject"),
        item.alias("item"),
        stack_expr,
    )
    return long_df.dropna(how="all", subset=["metric_value", "verdict"])
