"""Deduplication and removal of invalid rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
)

from flatgauge.columns import PRICE, DEDUP_KEYS, ROW_ID
from flatgauge.frames import require_columns, text_columns
from flatgauge.functions import stats
from flatgauge.functions.text import MISSING_TOKENS, column_named, is_missing_token
from flatgauge.operators.distribution import Distribution, fence_literals
from flatgauge.operators.groups import top_n_per_group, with_group_minimum
from flatgauge.sources.scratch import stage


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. Unlike ``dropDuplicates``, this uses ``order_by`` to choose the row."""
    return top_n_per_group(df, [key], order_by, 1).drop("rank_no")


def deduplicate_captures(
    captures: DataFrame, order_by: Sequence[str] = (ROW_ID,)
) -> DataFrame:
    """Deduplicate by listing number and then by URL, keeping the first capture at each step.

    The order of the two steps affects the result. Null keys are treated as equal.
    """
    require_columns(captures, [*order_by, *DEDUP_KEYS])
    for key in DEDUP_KEYS:
        captures = deduplicate_by_key(captures, key, order_by)
    return captures


def count_duplicates(
    captures: DataFrame, order_by: Sequence[str] = (ROW_ID,)
) -> DataFrame:
    """Return one row counting the captures removed by each step of ``deduplicate_captures``, in a single scan."""
    by_listing = captures.groupBy("ilan_no").agg(
        count("*").alias("captures"), min_by("url", struct(*order_by)).alias("url")
    )
    by_url = by_listing.groupBy("url").agg(
        F.sum("captures").alias("captures"), count("*").alias("numbers")
    )
    rows_in = stats.total(col("captures"))
    n_listings = stats.total(col("numbers"))
    rows_out = count("*")
    return by_url.agg(
        rows_in.alias("rows_in"),
        (rows_in - n_listings).alias("removed_by_ilan_no"),
        (n_listings - rows_out).alias("removed_by_url"),
        rows_out.alias("rows_out"),
    )


def find_duplicate_groups(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and row id range of each group of duplicates on ``columns``."""
    groups = df.groupBy(*columns).agg(
        F.min(ROW_ID).alias("first_seq"),
        F.max(ROW_ID).alias("last_seq"),
        count("*").alias("n_rows"),
    )
    return groups.filter(col("n_rows") > 1)


def replace_missing_tokens(
    df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with null in all text columns, counting them per row in ``n_replaced``."""
    text_cols = {name: column_named(name) for name in text_columns(df)}
    token_flags = transform(
        array(*text_cols.values()), lambda text: is_missing_token(text, tokens)
    )
    is_token = col("_is_token")
    return (
        df.withColumn("_is_token", token_flags)
        .withColumns(
            {
                name: when(~is_token[index], text)
                for index, (name, text) in enumerate(text_cols.items())
            }
        )
        .withColumn("n_replaced", size(F.filter(is_token, lambda flag: flag)))
        .drop("_is_token")
    )


def classify_strict_outcomes(captures: DataFrame) -> DataFrame:
    """Label each capture with its first rejection reason or "kept", and set ``duplicate_of`` for duplicates.

    Only ids, keys and the rent are shuffled.
    """
    is_complete = (
        (col(PRICE) > 0)
        & (col("net_m2") > 0)
        & col("oda_sayisi").isNotNull()
        & col("mahalle").isNotNull()
    )
    remaining = captures.select(
        ROW_ID, *DEDUP_KEYS, when(is_complete, col(PRICE)).alias(PRICE)
    )
    is_duplicate = col("duplicate_of") != col(ROW_ID)
    duplicate_dfs = []
    for key in DEDUP_KEYS:
        with_first_id = stage(
            with_group_minimum(remaining, key, ROW_ID, "duplicate_of").drop(key)
        )
        duplicate_dfs.append(
            with_first_id.filter(is_duplicate).withColumn(
                "outcome", lit(f"duplicate_{key}")
            )
        )
        remaining = with_first_id.filter(~is_duplicate).drop("duplicate_of")

    outcome = (
        when(col(PRICE).isNull(), "missing_field")
        .when(stats.is_outlier(col(PRICE)), "price_outlier")
        .otherwise("kept")
    )
    outcomes = remaining.withColumns(
        fence_literals(Distribution.of_column(remaining, PRICE))
    ).withColumn("outcome", outcome)
    for duplicate_df in duplicate_dfs:
        outcomes = outcomes.unionByName(duplicate_df, allowMissingColumns=True)
    return outcomes.select(ROW_ID, "outcome", "duplicate_of")
