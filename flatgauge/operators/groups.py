"""Per-group joins and window operations that are robust to data skew."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from flatgauge.session import get_rows_per_task
from flatgauge.sources.scratch import stage

# Only the most frequent join keys are salted. A key beyond this limit has under 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 10_000
# Salt buckets per task's worth of rows. Buckets are kept small because they share tasks with other keys.
PIECES_PER_TASK = 100
# Running minimums are computed in blocks of 2 ** 12 positions, so an int position gives at most 2 ** 20 blocks.
POSITION_BLOCK_BITS = 12


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered in ``rank_no``. Null keys form one group.

    Spark optimises the ``row_number`` filter into a map-side group limit that runs before the shuffle,
    so even the largest group sends its reducer at most ``n`` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on identically named columns, treating null keys as equal."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting hot keys to spread them across tasks.

    ``lookup_df`` must hold each key's row count in ``key_rows``. A hot key's rows are salted by hashing
    ``spread_by``, a column that varies within the key, and its lookup row is replicated once per salt value.
    """
    lookup_df = stage(lookup_df)
    bucket_size = math.ceil(get_rows_per_task(df.sparkSession) / PIECES_PER_TASK)
    top_keys = (
        lookup_df.filter(col("key_rows") > bucket_size)
        .orderBy(desc("key_rows"), key)
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys = broadcast(
        top_keys.select(key, ceil(col("key_rows") / bucket_size).alias("_pieces"))
    )
    n_buckets = coalesce("_pieces", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(side_df, hot_keys, [key], "left")
            .withColumn("_salt", salt)
            .drop("_pieces")
        )

    left = add_salt(df, pmod(xxhash64(spread_by), n_buckets))
    right = add_salt(
        lookup_df.drop("key_rows"), explode(sequence(lit(0), n_buckets - 1))
    )
    return null_safe_join(left, right, [key, "_salt"], "left").drop("_salt")


def salted_join_on_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Apply ``salted_join`` with a composite join key."""
    composite_key = struct(*keys)
    keyed_lookup = lookup_df.withColumn("_group", composite_key).drop(*keys)
    return salted_join(
        df.withColumn("_group", composite_key), keyed_lookup, "_group", spread_by
    ).drop("_group")


def with_group_minimum(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the per-key minimum of ``value_col`` as ``output_col``. Null keys form one group."""
    group_mins = df.groupBy(key).agg(
        F.min(value_col).alias(output_col), count("*").alias("key_rows")
    )
    joined = salted_join(
        df, group_mins.filter(col("key_rows") > 1), key, spread_by=value_col
    )
    return joined.withColumn(output_col, coalesce(output_col, value_col))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    max_rows: int | None = None,
) -> DataFrame:
    """Add each measure's sum over the group's preceding rows (``<name>_before``) and all its rows (``<name>_total``).

    ``order_by`` must be unique within a group. Input that fits in one task uses a plain window. Larger input is
    range-partitioned, and each partition's running totals are offset by the totals of the preceding partitions.
    The input is staged and counted first, unless ``max_rows``, an upper bound on its row count, fits in one task.
    """
    rows_per_task = get_rows_per_task(df.sparkSession)
    if max_rows is None or max_rows > rows_per_task:
        df = stage(df)
        max_rows = df.count()
    return with_running_totals_materialized(df, max_rows, keys, order_by, measures)


def with_running_totals_materialized(
    df: DataFrame,
    n_rows: int,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute ``with_running_totals`` for a DataFrame that has a known row count and is cheap to rescan."""
    n_partitions = math.ceil(n_rows / get_rows_per_task(df.sparkSession))
    if n_partitions <= 1:
        return df.withColumns(
            {**_preceding_sums(keys, order_by, measures), **_group_sums(keys, measures)}
        )

    n_partitions = max(n_partitions, df.sparkSession.sparkContext.defaultParallelism)
    staged = stage(
        df.repartitionByRange(n_partitions, *keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    partition_sums = {name: col(f"_{name}") for name in measures}
    offsets = (
        staged.groupBy(*partition_keys)
        .agg(*(F.sum(measure).alias(f"_{name}") for name, measure in measures.items()))
        .withColumns(
            {
                **_preceding_sums(keys, ["_slice"], partition_sums),
                **_group_sums(keys, partition_sums),
            }
        )
        .drop(*partition_sums.values())
    )
    totals = {
        name: col(name) + subtotal
        for name, subtotal in _preceding_sums(
            partition_keys, order_by, measures
        ).items()
    }
    return (
        null_safe_join(staged, offsets, partition_keys, "inner")
        .withColumns(totals)
        .drop("_slice")
    )


def _preceding_sums(
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        f"{name}_before": coalesce(F.sum(measure).over(window), lit(0))
        for name, measure in measures.items()
    }


def _group_sums(
    keys: Sequence[str], measures: Mapping[str, Column]
) -> dict[str, Column]:
    window = Window.partitionBy(*keys)
    return {
        f"{name}_total": F.sum(measure).over(window)
        for name, measure in measures.items()
    }


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    max_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group as ``rank_no``. Scales to groups of any size."""
    running_counts = with_running_totals(df, keys, order_by, {"rows": lit(1)}, max_rows)
    return running_counts.select(
        *df.columns, (col("rows_before") + 1).cast("int").alias("rank_no")
    )


def with_preceding_minimum(
    df: DataFrame, key: str, position_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum of ``value_col`` over the group's preceding rows as ``output_col``.

    Rows are ordered by ``position_col``, which must hold distinct ints within a group. One window runs within
    blocks of positions and another over the block minimums, so neither has to process a whole group.
    """

    def preceding_min(keys: list[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.min(value_col).over(window)

    block_keys = [key, "_block"]
    df = df.withColumn("_block", shiftright(position_col, POSITION_BLOCK_BITS))
    block_mins = df.groupBy(*block_keys).agg(F.min(value_col).alias(value_col))
    preceding_block_mins = block_mins.select(
        *block_keys, preceding_min([key], "_block").alias(output_col)
    )
    running_min = least(col(output_col), preceding_min(block_keys, position_col))
    return (
        df.join(preceding_block_mins, block_keys)
        .withColumn(output_col, running_min)
        .drop("_block")
    )
