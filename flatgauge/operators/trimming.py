"""Iterative outlier removal using the interquartile range (IQR) rule."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from flatgauge.frames import union_all
from flatgauge.functions import stats
from flatgauge.functions.stats import IQR_MULTIPLIER
from flatgauge.operators import distribution as dist
from flatgauge.operators.tasks import pickle_module_by_value
from flatgauge.session import get_rows_per_task
from flatgauge.sources.scratch import stage

pickle_module_by_value(__name__)


def trim_outliers_iteratively(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Apply the IQR rule to each group repeatedly until no outliers remain.

    Returns the key, n_in, n_kept, n_passes (passes that removed rows), the final fences, and the mean, min_value
    and max_value of the retained rows. Rows with a null key or value are excluded.

    The input is scanned once and aggregated into counts per distinct value. Groups whose counts fit in a single
    task run all passes in that task. Larger groups run each pass as a Spark job.
    """
    non_null = df.select(key, value.alias("value")).dropna()
    counts = stage(non_null.groupBy(key, "value").agg(count("*").alias("weight")))
    rows_per_task = get_rows_per_task(df.sparkSession)
    if counts.count() <= rows_per_task:
        return _trim_in_tasks(counts, key)
    large_groups = stage(
        counts.groupBy(key).count().where(col("count") > rows_per_task)
    )
    small_group_results = _trim_in_tasks(
        counts.join(large_groups, key, "left_anti"), key
    )
    return union_all(
        [
            small_group_results,
            *_trim_in_jobs(counts.join(large_groups, key, "left_semi"), key),
        ]
    )


def _trim_in_tasks(counts: DataFrame, key: str) -> DataFrame:
    dtypes = dict(counts.dtypes)
    schema = (
        f"{key} {dtypes[key]}, n_in bigint, n_kept bigint, n_passes int, lower_fence double, upper_fence double, "
        f"mean double, min_value {dtypes['value']}, max_value {dtypes['value']}"
    )
    return counts.groupBy(key).applyInPandas(_trim_group, schema)


def _trim_group(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
    counts = counts.sort_values("value")
    values = counts["value"].to_numpy()
    weights = counts["weight"].to_numpy()
    n_in, n_passes = weights.sum(), 0
    while True:
        cum_weights = weights.cumsum()
        position, remainder = np.divmod((cum_weights[-1] - 1) * np.array([1, 3]), 4)
        low = values[cum_weights.searchsorted(position, side="right")].astype(float)
        high = values[
            cum_weights.searchsorted(position + (remainder > 0), side="right")
        ].astype(float)
        q1, q3 = low + (high - low) * remainder / 4
        lower = q1 - IQR_MULTIPLIER * (q3 - q1)
        upper = q3 + IQR_MULTIPLIER * (q3 - q1)
        is_inlier = (values >= lower) & (values <= upper)
        if is_inlier.all():
            mean = np.average(values.astype(float), weights=weights)
            return pd.DataFrame(
                [
                    (
                        *key,
                        n_in,
                        cum_weights[-1],
                        n_passes,
                        lower,
                        upper,
                        mean,
                        values[0],
                        values[-1],
                    )
                ]
            )
        values = values[is_inlier]
        weights = weights[is_inlier]
        n_passes = n_passes + 1


def _trim_in_jobs(counts: DataFrame, key: str) -> list[DataFrame]:
    """Return one DataFrame of converged groups per pass. Only groups that still have outliers are reprocessed."""
    sizes = counts.groupBy(key).agg(F.sum("weight").alias("n_in"))
    has_outliers = stats.is_outlier(col("min_value")) | stats.is_outlier(
        col("max_value")
    )
    converged = []
    while not counts.isEmpty():
        remaining = dist.Distribution.of(counts, [key], col("value"), col("weight"))
        group_stats = stage(
            remaining.summarise(
                n_kept=dist.n_rows(),
                n_passes=lit(len(converged)),
                **stats.fences(dist.percentile(25), dist.percentile(75)),
                mean=dist.mean(),
                min_value=F.min("value"),
                max_value=F.max("value"),
            )
        )
        converged.append(sizes.join(group_stats.where(~has_outliers), key))
        counts = remaining.table.join(group_stats.where(has_outliers), key).where(
            ~stats.is_outlier(col("value"))
        )
    return converged
