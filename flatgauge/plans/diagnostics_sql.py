"""DuckDB reference queries for the diagnostic jobs."""

_PREDICTIONS = "(SELECT DISTINCT *, y_pred - y_true AS residual FROM saved_predictions)"
_OUT_OF_FOLD = f"(FROM {_PREDICTIONS} WHERE eval_set = 'oof' AND y_pred IS NOT NULL)"
_TRIALS = """(
    SELECT DISTINCT *,
           CASE WHEN len(fold_rmse) = 5 AND list_count(fold_rmse) = 5 THEN list_avg(fold_rmse) END AS mean_rmse
    FROM trial_log)"""


def _metrics_sql(actual: str, predicted: str, prefix: str = "") -> str:
    error = f"(({predicted}) - ({actual}))"
    return f"""
        sqrt(avg({error} ** 2)) AS {prefix}rmse, avg(abs({error})) AS {prefix}mae,
        CASE WHEN min({actual}) < max({actual}) THEN 1 - avg({error} ** 2) / var_pop({actual}) END AS {prefix}r2"""


FOLD_METRICS = f"""
SELECT run_id, model_name, fold, count(*) AS n, {_metrics_sql("y_true", "y_pred")}
FROM {_OUT_OF_FOLD} WHERE fold IS NOT NULL GROUP BY run_id, model_name, fold
"""

MODEL_RANKING = f"""
SELECT run_id, model_name, count(*)::INT AS n_folds, avg(rmse) AS mean_rmse, stddev_pop(rmse) AS std_rmse,
       avg(mae) AS mean_mae, avg(r2) AS mean_r2,
       (row_number() OVER (PARTITION BY run_id ORDER BY round(avg(rmse), 9), model_name))::INT AS rank_no,
       rank_no = 1 AS is_best
FROM ({FOLD_METRICS}) GROUP BY run_id, model_name
"""

POOLED_METRICS = f"""
SELECT run_id, model_name, eval_set, count(*) AS n, {_metrics_sql("y_true", "y_pred", "log_")},
       {_metrics_sql("exp(y_true) - 1", "exp(y_pred) - 1", "price_")}
FROM {_PREDICTIONS} WHERE y_pred IS NOT NULL GROUP BY run_id, model_name, eval_set
"""

GENERALISATION = f"""
SELECT run_id, model_name, sqrt(avg(residual ** 2) FILTER (eval_set = 'oof')) AS oof_rmse,
       sqrt(avg(residual ** 2) FILTER (eval_set = 'test')) AS test_rmse, test_rmse - oof_rmse AS delta,
       CASE WHEN delta IS NULL THEN 'unknown' WHEN abs(delta) < 0.01 THEN 'generalises'
            WHEN delta > 0 THEN 'test_higher' ELSE 'test_lower' END AS verdict
FROM {_PREDICTIONS} GROUP BY run_id, model_name
"""

RESIDUALS_BY_NEIGHBOURHOOD = f"""
SELECT model_name, mahalle, count(*) AS n, count(DISTINCT run_id) AS n_runs, avg(residual) AS bias,
       sqrt(avg(residual ** 2)) AS rmse, median(abs(residual)) AS median_abs_error
FROM {_OUT_OF_FOLD} WHERE mahalle IS NOT NULL GROUP BY model_name, mahalle
"""

WORST_RESIDUALS = f"""
SELECT run_id, model_name,
       (row_number() OVER (PARTITION BY run_id, model_name ORDER BY abs(residual) DESC, row_no))::INT AS rank_no,
       row_no, mahalle, y_true, y_pred, residual
FROM {_OUT_OF_FOLD} QUALIFY rank_no <= 15
"""

INTERVAL_COVERAGE = f"""
WITH limits AS (
    SELECT run_id, model_name, count(*) AS n_oof, quantile_cont(-residual, 0.05) AS low,
           quantile_cont(-residual, 0.95) AS high
    FROM {_OUT_OF_FOLD} GROUP BY run_id, model_name)
SELECT run_id, model_name, n_oof, 100 * (exp(low) - 1) AS low_pct, 100 * (exp(high) - 1) AS high_pct,
       count(residual) AS n_test, 100 * avg((-residual BETWEEN low AND high)::INT) AS coverage_pct
FROM limits LEFT JOIN (FROM {_PREDICTIONS} WHERE eval_set = 'test') USING (run_id, model_name)
GROUP BY run_id, model_name, n_oof, low, high
"""

RUNNING_BEST = f"""
SELECT study_id, trial, mean_rmse, min(mean_rmse) OVER (PARTITION BY study_id ORDER BY trial) AS best_so_far,
       (mean_rmse < coalesce(min(mean_rmse) OVER earlier, 'infinity') - 1e-9) IS TRUE AS is_new_best
FROM {_TRIALS}
WINDOW earlier AS (PARTITION BY study_id ORDER BY trial ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

BEST_TRIALS = f"""
SELECT study_id, n_trials, n_complete, trial, mean_rmse, list_stddev_pop(fold_rmse) AS std_rmse,
       rounds, learning_rate, tree_depth, row_share, feature_share, leaf_l2, min_leaf_rows
FROM {_TRIALS}
JOIN (SELECT study_id, count(*) AS n_trials, count(mean_rmse) AS n_complete, min(mean_rmse) AS best
      FROM {_TRIALS} GROUP BY study_id) USING (study_id)
WHERE mean_rmse <= best + 1e-9 QUALIFY trial = min(trial) OVER (PARTITION BY study_id)
"""
