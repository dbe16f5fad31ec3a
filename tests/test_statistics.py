"""Check statistics that have no reference SQL query against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, nanvl

from flatgauge.columns import SCALAR_FEATURES
from flatgauge.frames import create_local_dataframe
from flatgauge.operators.blending import fit_blend_weights
from flatgauge.operators.correlation import correlate_all
from flatgauge.operators.profile import Profile
from flatgauge.plans import diagnostics, features
from flatgauge.plans.inputs_sql import PRICED
from flatgauge.session import scoped_settings
from tests.compare import assert_same_rows, query_arrow_table, to_tuples

PREDICTIONS_SCHEMA = (
    "run_id bigint, row_no bigint, model_name string, y_true double, y_pred double"
)


@pytest.fixture
def small_batches(spark):
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, settings):
        yield


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize("block_columns", [4, 500])
def test_wide_correlations_merge_across_batches_and_partitions(
    spark, monkeypatch, block_columns
):
    monkeypatch.setattr("flatgauge.operators.correlation.BLOCK_COLUMNS", block_columns)
    rng = np.random.default_rng(6)
    x = rng.normal(size=300)
    pdf = pd.DataFrame(
        {
            "x": x,
            "far_from_zero": 1e6 + x + rng.normal(size=300),
            "late": np.where(np.arange(300) > 170, x**2, np.nan),
            "constant_where_late": np.where(np.arange(300) > 170, 0.1, x),
            "early": np.where(np.arange(300) < 100, x**3, np.nan),
            "empty": np.nan,
        }
    )
    df = spark.createDataFrame(pdf)
    actual = correlate_all(df, {name: nanvl(name, lit(None)) for name in pdf})
    corr = pdf.corr().replace(np.nan, None)
    not_null = pdf.notna().astype(int)
    assert_same_rows(
        actual,
        [
            (a, b, int(not_null[a] @ not_null[b]), corr[a][b])
            for a in pdf
            for b in pdf
            if a < b
        ],
    )


def test_pruning_drops_only_features_correlated_with_a_retained_feature(spark, odd_dir):
    corr = (
        query_arrow_table(odd_dir, PRICED)
        .to_pandas()[["fiyat_log", *SCALAR_FEATURES]]
        .astype(float)
        .corr()
    )
    steps = sorted(
        features.prune_correlated_features(spark, odd_dir).collect(),
        key=lambda row: row.turn_no,
    )
    assert [row.feature for row in steps] == list(
        corr["fiyat_log"].abs().sort_values(ascending=False).index[1:]
    )
    assert not all(row.kept for row in steps)
    for index, row in enumerate(steps):
        correlated = [
            other.feature
            for other in steps[:index]
            if other.kept and abs(corr[row.feature][other.feature]) > 0.7
        ]
        assert row.r_target == pytest.approx(corr[row.feature]["fiyat_log"])
        assert (row.kept, row.blocked_by) == (
            not correlated,
            correlated[0] if correlated else None,
        )
        assert row.r_blocker == (
            pytest.approx(corr[row.feature][correlated[0]]) if correlated else None
        )


def fit_least_squares_blends(predictions):
    for run_id, run in predictions.drop_duplicates().groupby("run_id"):
        pivoted = run.pivot(
            index="row_no", columns="model_name", values="y_pred"
        ).dropna()
        target = run.groupby("row_no")["y_true"].min()[pivoted.index]
        design_matrix = np.column_stack([np.ones(len(pivoted)), pivoted])
        if (
            len(pivoted)
            and np.linalg.matrix_rank(design_matrix) == design_matrix.shape[1]
        ):
            coefficients = np.linalg.lstsq(design_matrix, target)[0]
            blend_rmse = np.sqrt(np.mean((design_matrix @ coefficients - target) ** 2))
            for name, weight in zip(pivoted, coefficients[1:], strict=True):
                model_rmse = np.sqrt(np.mean((pivoted[name] - target) ** 2))
                yield run_id, name, weight, coefficients[0], len(
                    pivoted
                ), model_rmse, blend_rmse


def test_saved_run_blends_match_numpy(spark, odd_dir):
    predictions = query_arrow_table(
        odd_dir, "FROM saved_predictions WHERE eval_set = 'oof'"
    ).to_pandas()
    assert_same_rows(
        diagnostics.stack_oof_predictions(spark, odd_dir),
        fit_least_squares_blends(predictions),
    )


@pytest.mark.usefixtures("small_batches")
def test_blending_skips_runs_without_a_unique_solution(spark):
    rng = np.random.default_rng(7)
    rows = []
    for row_no, (y, a, b) in enumerate(
        (10 + rng.normal(size=(200, 1)) + rng.normal(0, 0.01, (200, 3))).tolist()
    ):
        runs = {
            1: {"a": a, "b": b if row_no % 9 else None},
            2: {"a": a, "copy": a},
            3: {"a": a, "constant": 0.1},
            4: {"a": a, "never": None},
            5: {"a": a, "b": b} if row_no < 2 else {},
            6: {"a": a, "b": b} if row_no < 3 else {},
            7: {"zero": 0.0},
        }
        rows += [
            (run_id, row_no, name, y + len(name), value)
            for run_id in runs
            for name, value in runs[run_id].items()
        ]
    predictions_df = create_local_dataframe(spark, rows + rows[:50], PREDICTIONS_SCHEMA)
    actual = to_tuples(fit_blend_weights(predictions_df))
    assert {row[0] for row in actual} == {1, 6}
    assert_same_rows(actual, fit_least_squares_blends(predictions_df.toPandas()))


def test_profile_report_adapts_to_input_schema(spark):
    df = create_local_dataframe(
        spark,
        [(1, "a", True), (2, "b", None)],
        "rooms int, colour string, sold boolean",
    )
    report_keys = {row[:2] for row in to_tuples(Profile(df, price="fiyat").report())}
    assert {
        ("describe_numeric", "rooms"),
        ("category_value_counts", "colour"),
        ("column_overview", "sold"),
    } < report_keys
    assert ("describe_numeric", "sold") not in report_keys
    assert "category_price_impact" not in {section for section, _ in report_keys}
