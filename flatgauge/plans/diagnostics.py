"""Jobs that analyse the saved predictions and trial logs of previous training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expm1, when

from flatgauge.functions import metrics, stats
from flatgauge.operators import evaluation
from flatgauge.operators.blending import fit_blend_weights
from flatgauge.operators.groups import top_n_per_group
from flatgauge.plans.inputs import read_deduplicated
from flatgauge.sources.scratch import leaves_no_scratch, stage
from flatgauge.sources.tables import read_table
from flatgauge.sources.workspace import Workspace

RUN_MODEL_KEYS = ("run_id", "model_name")
TRIAL_SETTINGS = (
    "rounds",
    "learning_rate",
    "tree_depth",
    "row_share",
    "feature_share",
    "leaf_l2",
    "min_leaf_rows",
)
N_WORST_RESIDUALS = 15


def _load_predictions(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    columns = [*RUN_MODEL_KEYS, "row_no", "eval_set", "y_true", "y_pred", *extra]
    predictions = read_deduplicated(spark, data_dir, "saved_predictions", columns)
    return predictions.withColumn("residual", col("y_pred") - col("y_true"))


def _load_oof_predictions(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return _load_predictions(spark, data_dir, *extra).filter(
        (col("eval_set") == "oof") & col("y_pred").isNotNull()
    )


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold metrics for each saved run and model."""
    predictions = _load_oof_predictions(spark, data_dir, "fold").filter(
        col("fold").isNotNull()
    )
    return evaluation.metrics_by(predictions, [*RUN_MODEL_KEYS, "fold"])


def cv_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved run's models by mean cross-validation RMSE."""
    return evaluation.rank_models(fold_metrics(spark, data_dir))


def pooled_prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled metrics for the out-of-fold and hold-out sets, on both the log and price scales."""
    predictions = _load_predictions(spark, data_dir).filter(col("y_pred").isNotNull())
    return evaluation.log_and_price_metrics_by(
        predictions, [*RUN_MODEL_KEYS, "eval_set"]
    )


def generalisation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hold-out RMSE with out-of-fold RMSE for each saved run and model."""
    rmse_exprs = [
        metrics.rmse(when(col("eval_set") == eval_set, col("residual"))).alias(
            f"{eval_set}_rmse"
        )
        for eval_set in ("oof", "test")
    ]
    model_rmse = (
        _load_predictions(spark, data_dir).groupBy(*RUN_MODEL_KEYS).agg(*rmse_exprs)
    )
    return model_rmse.withColumns(
        metrics.generalisation_metrics(col("oof_rmse"), col("test_rmse"))
    )


def oof_residuals_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise out-of-fold bias and error by model and neighbourhood, across all saved runs."""
    predictions = _load_oof_predictions(spark, data_dir, "mahalle").filter(
        col("mahalle").isNotNull()
    )
    residuals = stage(predictions.select(*RUN_MODEL_KEYS, "mahalle", "residual"))
    return evaluation.summarise_residuals_by(residuals, ["model_name", "mahalle"])


def worst_oof_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 out-of-fold rows with the largest absolute residuals for each saved run and model."""
    order_by = [F.abs("residual").desc(), "row_no"]
    worst = top_n_per_group(
        _load_oof_predictions(spark, data_dir, "mahalle"),
        RUN_MODEL_KEYS,
        order_by,
        N_WORST_RESIDUALS,
    )
    return worst.select(
        *RUN_MODEL_KEYS, "rank_no", "row_no", "mahalle", "y_true", "y_pred", "residual"
    )


def rent_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 90% prediction interval from each saved model's out-of-fold errors and measure its coverage.

    ``low_pct`` and ``high_pct`` are the interval bounds, as percentage offsets from the predicted rent.
    ``coverage_pct`` is the percentage of hold-out rows whose actual rent falls within the interval.
    """
    predictions = (
        _load_predictions(spark, data_dir)
        .filter(col("eval_set").isin("oof", "test"))
        .dropna(subset=["y_pred"])
    )
    errors = stage(
        predictions.select(
            *RUN_MODEL_KEYS, "row_no", "eval_set", (-col("residual")).alias("miss")
        )
    )
    bounds, test_errors = evaluation.compute_error_bounds(errors, RUN_MODEL_KEYS, 5, 95)
    n_covered = count_if(col("miss").between(col("low"), col("high")))
    coverage = test_errors.groupBy(*RUN_MODEL_KEYS).agg(
        count("*").alias("n_test"),
        stats.percent(n_covered, count("*")).alias("coverage_pct"),
    )
    pct_bounds = [
        (expm1(bound) * 100).alias(f"{bound}_pct") for bound in ("low", "high")
    ]
    intervals = bounds.select(*RUN_MODEL_KEYS, "n_oof", *pct_bounds)
    return intervals.join(coverage, list(RUN_MODEL_KEYS), "left").fillna({"n_test": 0})


def stack_oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear blend weights for each saved run's models on their out-of-fold predictions."""
    return fit_blend_weights(
        read_table(spark, data_dir, "saved_predictions").filter(
            col("eval_set") == "oof"
        )
    )


def trial_running_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's score, the running best within its study, and whether the trial set a new best."""
    trials = read_deduplicated(
        spark, data_dir, "trial_log", ["study_id", "trial", "fold_rmse"]
    )
    return evaluation.with_running_best(
        evaluation.score_trials(trials).drop("std_rmse")
    )


@leaves_no_scratch
def best_trial_parameters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each logged search's winning settings to the table ``best_trial_parameters``."""
    best_trials = evaluation.select_best_trials(
        evaluation.score_trials(read_deduplicated(spark, data_dir, "trial_log"))
    )
    columns = [
        "study_id",
        "n_trials",
        "n_complete",
        "trial",
        "mean_rmse",
        "std_rmse",
        *TRIAL_SETTINGS,
    ]
    return (
        Workspace(spark, out_dir)
        .table("best_trial_parameters")
        .replace(best_trials.select(columns))
    )


JOBS = (
    fold_metrics,
    cv_model_ranking,
    pooled_prediction_metrics,
    generalisation_check,
    oof_residuals_by_neighbourhood,
    worst_oof_residuals,
    rent_interval_coverage,
    stack_oof_predictions,
    trial_running_best,
    best_trial_parameters,
)
