"""Diagnostics for stored predictions (``y_true``, ``y_pred``) and hyperparameter searches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    get,
    least,
    size,
    sqrt,
    when,
)

from flatgauge.functions import metrics, stats
from flatgauge.operators import distribution as dist
from flatgauge.operators.cleaning import deduplicate_by_key
from flatgauge.operators.groups import (
    salted_join,
    salted_join_on_keys,
    with_preceding_minimum,
    with_rank,
)
from flatgauge.operators.splitting import FOLDS
from flatgauge.sources.scratch import stage

# Logged trials whose scores are within this tolerance are treated as tied.
TIE_TOLERANCE = 1e-9


def metrics_by(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute n, rmse, mae and r2 per group."""
    metric_exprs = metrics.regression_metrics(col("y_true"), col("y_pred"))
    return predictions.groupBy(*keys).agg(
        count("*").alias("n"), *stats.alias_columns(metric_exprs)
    )


def log_and_price_metrics_by(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute n and the metrics on both the log and price scales per group."""
    metric_exprs = metrics.log_and_price_metrics(col("y_true"), col("y_pred"))
    return predictions.groupBy(*keys).agg(
        count("*").alias("n"), *stats.alias_columns(metric_exprs)
    )


def rank_models(fold_metrics: DataFrame) -> DataFrame:
    """Aggregate fold metrics per ``model_name`` and rank the models within each ``run_id`` by mean RMSE."""
    model_metrics = fold_metrics.groupBy("run_id", "model_name").agg(
        count("*").cast("int").alias("n_folds"),
        *stats.alias_columns(metrics.fold_summary())
    )
    ranked = with_rank(
        model_metrics,
        ["run_id"],
        [F.round("mean_rmse", stats.RANKING_DECIMALS), "model_name"],
    )
    return ranked.withColumn("is_best", col("rank_no") == 1)


def summarise_residuals_by(residuals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute n, n_runs, bias, rmse and median_abs_error per group from ``run_id`` and ``residual``."""
    residual = col("residual")
    summary = residuals.groupBy(*keys).agg(
        count("*").alias("n"),
        count_distinct("run_id").alias("n_runs"),
        avg(residual).alias("bias"),
        metrics.rmse(residual).alias("rmse"),
    )
    abs_errors = dist.Distribution.around(residuals, keys, F.abs(residual), [50])
    return summary.join(
        abs_errors.summarise(median_abs_error=dist.percentile(50)), list(keys)
    )


def compute_error_bounds(
    predictions: DataFrame, keys: Sequence[str], low_pct: int, high_pct: int
) -> tuple[DataFrame, ...]:
    """Return the per-group error bounds and the test rows joined to those bounds.

    The bounds hold ``n_oof`` and the ``low`` and ``high`` percentiles of the out-of-fold error (``miss``).
    The input is scanned three times. The join is salted to spread a large group's test rows across tasks.
    """
    oof_df, test_df = (
        predictions.filter(col("eval_set") == name) for name in ("oof", "test")
    )
    errors = dist.Distribution.around(oof_df, keys, col("miss"), [low_pct, high_pct])
    bounds = stage(
        errors.summarise(
            n_oof=dist.n_rows(),
            low=dist.percentile(low_pct),
            high=dist.percentile(high_pct),
        )
    )
    bounds_with_counts = bounds.join(
        test_df.groupBy(*keys).agg(count("*").alias("key_rows")), list(keys)
    )
    return bounds, salted_join_on_keys(
        test_df, bounds_with_counts, keys, spread_by="row_no"
    )


def score_trials(trials: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Replace the ``fold_rmse`` array with its mean and population standard deviation; null unless it has all folds."""
    fold_rmses = [get("fold_rmse", index) for index in range(n_folds)]
    mean = when(
        size("fold_rmse") == n_folds, sum(fold_rmses[1:], fold_rmses[0]) / n_folds
    )
    squared_diffs = [F.pow(rmse - col("mean_rmse"), 2) for rmse in fold_rmses]
    scored = trials.withColumn("mean_rmse", mean)
    return scored.withColumn(
        "std_rmse", sqrt(sum(squared_diffs[1:], squared_diffs[0]) / n_folds)
    ).drop("fold_rmse")


def with_running_best(scored_trials: DataFrame) -> DataFrame:
    """Add each study's ``best_so_far`` and flag trials that improve on all earlier ones in ``is_new_best``."""
    score = col("mean_rmse")
    prev_best = col("_earlier_best")
    is_new_best = score.isNotNull() & (
        prev_best.isNull() | (score < prev_best - TIE_TOLERANCE)
    )
    df = with_preceding_minimum(
        scored_trials, "study_id", "trial", "mean_rmse", "_earlier_best"
    )
    return df.withColumns(
        {"best_so_far": least(score, prev_best), "is_new_best": is_new_best}
    ).drop("_earlier_best")


def select_best_trials(scored_trials: DataFrame) -> DataFrame:
    """Return each study's best trial with its n_trials and n_complete, breaking ties by earliest trial."""
    studies = scored_trials.groupBy("study_id").agg(
        count("*").alias("n_trials"),
        count("mean_rmse").alias("n_complete"),
        F.min("mean_rmse").alias("_best"),
    )
    joined = salted_join(
        scored_trials,
        studies.withColumn("key_rows", col("n_trials")),
        "study_id",
        spread_by="trial",
    )
    best_trials = joined.filter(col("mean_rmse") <= col("_best") + TIE_TOLERANCE).drop(
        "_best"
    )
    return deduplicate_by_key(best_trials, "study_id", ["trial"])
