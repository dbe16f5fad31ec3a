"""Tests for jobs that read stored tables and saved models."""

import json
import shutil
from pathlib import Path

import numpy as np
import pytest

from flatgauge.columns import SCALAR_FEATURES, TARGET
from flatgauge.models.settings import TrainingBudget
from flatgauge.plans import (
    cleaning,
    csv_files,
    diagnostics,
    saved_models,
    serving,
    training,
    workflow,
)
from flatgauge.sources.scratch import get_shared_dir
from flatgauge.sources.workspace import Workspace
from tests.builders import START_TIME, make_request_body, write_lookups, write_tables
from tests.compare import assert_same_rows

TINY_BUDGET = TrainingBudget(rounds=2)


@pytest.fixture(scope="module")
def retrained(spark, sample_dir, tmp_path_factory):
    """Retrain from stored outputs, using an input directory that contains only the lookup tables."""
    out_dir = tmp_path_factory.mktemp("retrained")
    merged = cleaning.merge_feed_keep_first(spark, sample_dir, out_dir).toPandas()
    best_trials = diagnostics.best_trial_parameters(
        spark, sample_dir, out_dir
    ).collect()
    lookups_dir = write_lookups(sample_dir, tmp_path_factory.mktemp("lookups"))
    report = workflow.retrain_from_stored_tables(
        spark, lookups_dir, out_dir, TINY_BUDGET
    ).first()
    return out_dir, merged, max(best_trials), report


def list_files(*folders):
    return {
        path
        for folder in folders
        for path in Path(str(folder).removeprefix("file:")).rglob("*")
        if path.is_file()
    }


def test_retraining_uses_all_merged_rows_and_best_trial_parameters(retrained):
    out_dir, merged, best_trial, report = retrained
    assert all(
        report[name] == best_trial[name]
        for name in ("study_id", "trial", *diagnostics.TRIAL_SETTINGS)
    )
    n_priced = (merged.fiyat >= 0).sum()
    assert (report.n_cleaned, report.n_train, report.n_test) == (
        len(merged),
        n_priced * 4 // 5,
        (n_priced + 4) // 5,
    )
    assert (
        report.rounds_used == 2
        and report.log_r2 > 0.25
        and report.delta == report.log_rmse - report.oof_rmse
    )
    for name, n_fit in (("final", report.n_train), ("production", n_priced)):
        [metadata] = (
            json.loads(path.read_text())
            for path in out_dir.glob(f"models/{name}/*/features.json")
        )
        assert (
            metadata["settings"]["learning_rate"] == best_trial.learning_rate
            and metadata["n_fit"] == n_fit
        )
        neighbourhood_features = [
            feature
            for feature in metadata["features"][len(SCALAR_FEATURES) :]
            if feature.startswith("mahalle_")
        ]
        assert (
            len(metadata["features"]) == report.n_features
            and len(neighbourhood_features) == merged.mahalle.nunique()
        )


def test_retraining_returns_no_rows_without_a_best_trial(spark, retrained):
    assert workflow.retrain_from_stored_tables(
        spark, "unused", retrained[0], study_id=-1
    ).isEmpty()


def test_step_runs_standalone_from_stored_outputs(spark, retrained):
    out_dir, *_, report = retrained
    status_df = workflow.run_step(spark, "unused", out_dir, "evaluate_holdout")
    assert_same_rows(
        status_df, [(12, "evaluate_holdout", "ok", report.n_test, report.log_rmse)]
    )


def test_missing_inputs_are_reported_and_not_created(spark, sample_dir, tmp_path):
    with pytest.raises(workflow.StepFailed, match="tables/engineered"):
        workflow.run_step(spark, sample_dir, tmp_path, "split_train_test")
    missing_inputs = {
        workflow.retrain_from_stored_tables: "tables/best_trial_parameters",
        saved_models.evaluate_saved_models: "models/final",
        serving.score_requests: "models/production",
        serving.score_feed_listings: "models/production",
    }
    for job, name in missing_inputs.items():
        with pytest.raises(FileNotFoundError, match=name):
            job(spark, sample_dir, tmp_path)
    assert not (tmp_path / "models").exists()


def test_holdout_evaluation_rejects_model_trained_on_different_rows(
    spark, sample_dir, retrained
):
    with pytest.raises(ValueError, match="other train rows"):
        training.evaluate_holdout(spark, sample_dir, retrained[0])


def test_saved_models_are_evaluated_on_new_scrape_without_modification(
    spark, sample_dir, retrained
):
    out_dir, merged, _, retrain_report = retrained
    watched_dirs = (
        out_dir / "models",
        out_dir / "tables",
        f"{get_shared_dir(spark)}/flatgauge",
    )
    files_before = list_files(*watched_dirs)
    reports = saved_models.evaluate_saved_models(spark, sample_dir, out_dir).collect()
    assert list_files(*watched_dirs) == files_before and {
        report.model_name for report in reports
    } == {"final", "production"}

    eval_df = csv_files.csv_to_training_table(spark, sample_dir)
    for report in reports:
        model = training.load_model(
            Workspace(spark, out_dir), f"models/{report.model_name}"
        )
        scored = model.predict(eval_df).toPandas()
        has_unseen_category = (
            ~scored[["isinma_dummy", "mahalle_dummy"]]
            .fillna(model.features[0])
            .isin(model.features)
            .all(axis=1)
        )
        assert (
            report[1:5] == (model.n_fit, 2, len(scored), has_unseen_category.sum())
            and report.log_r2 > 0.25
        )
        assert report.log_mae == pytest.approx(
            np.abs(scored.y_pred - scored[TARGET]).mean()
        )
        assert report.oof_rmse == pytest.approx(retrain_report.oof_rmse)


def test_stored_request_options_can_replace_form_options(
    spark, sample_dir, retrained, tmp_path
):
    out_dir, merged, *_ = retrained
    options_df = saved_models.list_request_options(spark, out_dir)
    ordinal_options = {
        (row.field_name, row.position_no): row[1:3]
        for row in options_df.dropna().collect()
    }
    assert len(ordinal_options) == 7 + 7 + 10 and ordinal_options["bina_yasi", 0] == (
        "0–5 yıl",
        0,
    )
    assert ordinal_options["kat_sayisi", 5] == ("26–29 kat", 5) and ordinal_options[
        "bulundugu_kat", 8
    ] == ("30+. kat", 8)
    neighbourhoods = sorted(merged.mahalle.dropna().unique())
    assert_same_rows(
        options_df.where("field_name = 'mahalle'").select(
            "position_no", "option_label"
        ),
        enumerate(neighbourhoods),
    )

    bodies = [
        make_request_body(mahalle=neighbourhoods[-1]),
        make_request_body(mahalle="Nowhere"),
    ]
    requests = [
        {"request_id": index, "received_at": START_TIME, "body_json": body}
        for index, body in enumerate(bodies)
    ]
    data_dir = write_tables(sample_dir, tmp_path, price_requests=requests)
    shutil.rmtree(tmp_path / "form_options.parquet")
    options_path = Workspace(spark, out_dir).table("request_options").current()
    responses_df = serving.score_requests(spark, data_dir, out_dir, options_path)
    assert_same_rows(
        responses_df.select("request_id", "violations"), [(0, []), (1, ["mahalle"])]
    )
