"""Regression metrics as aggregate expressions, so any number of models and folds can be evaluated in one pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    expm1,
    least,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from flatgauge.functions.stats import has_variance

# Tolerance, in log space, below which hold-out and out-of-fold errors are considered consistent.
GENERALISATION_MARGIN = 0.01


def rmse(error: Column) -> Column:
    return sqrt(avg(error * error))


def regression_metrics(
    actual: Column, predicted: Column, prefix: str = ""
) -> dict[str, Column]:
    """Compute RMSE, MAE and R2. R2 is null for a constant target."""
    error = predicted - actual
    return {
        f"{prefix}rmse": rmse(error),
        # Cap MAE at RMSE: when all errors are equal, floating-point rounding can push it slightly higher.
        f"{prefix}mae": least(avg(F.abs(error)), rmse(error)),
        f"{prefix}r2": when(
            has_variance(actual), 1 - try_divide(avg(error * error), var_pop(actual))
        ),
    }


def log_and_price_metrics(actual: Column, predicted: Column) -> dict[str, Column]:
    """Compute metrics from log rents on both the log scale (``log_``) and the original scale (``price_``)."""
    return {
        **regression_metrics(actual, predicted, "log_"),
        **regression_metrics(expm1(actual), expm1(predicted), "price_"),
    }


def fold_summary() -> dict[str, Column]:
    """Compute unweighted means of per-fold metrics and the population standard deviation of RMSE."""
    return {
        "mean_rmse": avg("rmse"),
        "std_rmse": stddev_pop("rmse"),
        "mean_mae": avg("mae"),
        "mean_r2": avg("r2"),
    }


def generalisation_metrics(oof_rmse: Column, test_rmse: Column) -> dict[str, Column]:
    """Compute and classify the gap between hold-out and out-of-fold RMSE."""
    delta = test_rmse - oof_rmse
    verdict = (
        when(delta.isNull(), "unknown")
        .when(F.abs(delta) < GENERALISATION_MARGIN, "generalises")
        .when(delta > 0, "test_higher")
        .otherwise("test_lower")
    )
    return {"delta": delta, "verdict": verdict}
