"""Least-squares blending of model predictions, for many runs at once.

Uses a tall-skinny QR decomposition (Demmel, Grigori, Hoemmen and Langou, 2012). Each task reduces its
partition of a run's rows to a small triangular R factor that represents the same least-squares problem.
Factors are merged by stacking and factorizing them again. The predictions are nearly collinear, so the normal
equations would lose half the significant digits and could not reliably detect rank deficiency.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count_distinct,
    floor,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from flatgauge.operators.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Number of partitions per group in the first stage of merging a run's R factors.
MERGE_FAN_IN = 1_000
# If the normalised predictors have a singular value below this tolerance, the blend is not unique.
RANK_TOLERANCE = 1e-11

_FACTOR_COLUMNS = ["run_id", "models", "n_rows", "factor"]
_FACTOR_SCHEMA = (
    "run_id bigint, models array<string>, n_rows bigint, factor array<double>"
)
_BLEND_COLUMNS = [
    "run_id",
    "model_name",
    "weight",
    "intercept",
    "n_rows",
    "model_rmse",
    "blend_rmse",
]
_BLEND_SCHEMA = (
    "run_id bigint, model_name string, weight double, intercept double, n_rows bigint, "
    "model_rmse double, blend_rmse double"
)


def fit_blend_weights(predictions_df: DataFrame) -> DataFrame:
    """Fit a least-squares blend per run, returning each model's weight and RMSE along with the blend's RMSE.

    Expects (run_id, row_no, model_name, y_true, y_pred) and tolerates duplicates. Only rows predicted by all of a
    run's models are used. Runs without a unique solution are omitted.
    """
    model_predictions = sort_array(collect_set(struct("model_name", "y_pred")))
    matrix_df = (
        predictions_df.dropna(subset=["y_pred"])
        .groupBy("run_id", "row_no")
        .agg(model_predictions.alias("votes"), F.min("y_true").alias("y_true"))
        # Range partitioning keeps a small run in one task, where it reduces well, and splits a large one across many.
        .repartitionByRange("run_id", "row_no")
        .sortWithinPartitions("run_id", "row_no")
        .select(
            "run_id",
            col("votes.model_name").alias("models"),
            concat(array(lit(1.0)), "votes.y_pred", array("y_true")).alias("line"),
        )
    )
    # Filter out rows with missing predictions after the reduction, so that a large run does not skew the join.
    factors_df = matrix_df.mapInPandas(_factor_partition, _FACTOR_SCHEMA).withColumns(
        {
            "n_models": size("models"),
            "bundle": floor(spark_partition_id() / MERGE_FAN_IN),
        }
    )
    model_counts_df = predictions_df.groupBy("run_id").agg(
        count_distinct("model_name").cast("int").alias("n_models")
    )
    complete_df = factors_df.join(model_counts_df, ["run_id", "n_models"], "left_semi")
    merged_df = complete_df.groupBy("run_id", "bundle").applyInPandas(
        _merge_factors, _FACTOR_SCHEMA
    )
    return merged_df.groupBy("run_id").applyInPandas(
        _solve_blend_weights, _BLEND_SCHEMA
    )


def _qr_reduce(blocks: list[np.ndarray], n_cols: int) -> np.ndarray:
    return np.linalg.qr(np.concatenate(blocks).reshape(-1, n_cols), mode="r").ravel()


def _factor_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reduce the matrix rows (1, predictions, target) to one R factor per run and model count."""
    factors = {}
    for batch in batches:
        for (run_id, n_cols), group in batch.groupby(
            ["run_id", batch["line"].map(len)]
        ):
            _, _, n_rows, factor = factors.get(
                (run_id, n_cols), (run_id, None, 0, np.empty(0))
            )
            factor = _qr_reduce([factor, *group["line"]], n_cols)
            factors[run_id, n_cols] = (
                run_id,
                group["models"].iloc[0],
                n_rows + len(group),
                factor,
            )
    if factors:
        yield pd.DataFrame(list(factors.values()), columns=_FACTOR_COLUMNS)


def _merge_factors(parts: pd.DataFrame) -> pd.DataFrame:
    run_id = parts["run_id"].iloc[0]
    models = parts["models"].iloc[0]
    factor = _qr_reduce(list(parts["factor"]), len(models) + 2)
    return pd.DataFrame(
        [(run_id, models, parts["n_rows"].sum(), factor)], columns=_FACTOR_COLUMNS
    )


def _solve_blend_weights(parts: pd.DataFrame) -> pd.DataFrame:
    run_id, models, n_rows, factor = _merge_factors(parts).iloc[0]
    factor = factor.reshape(-1, len(models) + 2)
    predictors, target = factor[:, :-1], factor[:, -1]
    norms = np.linalg.norm(predictors, axis=0)
    if not norms.all() or np.linalg.matrix_rank(
        predictors / norms, RANK_TOLERANCE
    ) < len(norms):
        return pd.DataFrame(columns=_BLEND_COLUMNS)

    intercept, *weights = solution = (
        np.linalg.lstsq(predictors / norms, target)[0] / norms
    )
    blend_rmse = np.linalg.norm(predictors @ solution - target) / np.sqrt(n_rows)
    model_rmse = np.linalg.norm(predictors[:, 1:] - target[:, None], axis=0) / np.sqrt(
        n_rows
    )
    values = (
        run_id,
        models,
        weights,
        intercept,
        n_rows,
        model_rmse,
        min(blend_rmse, *model_rmse),
    )
    return pd.DataFrame(dict(zip(_BLEND_COLUMNS, values, strict=True)))
