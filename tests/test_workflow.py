from dataclasses import asdict

import pyarrow.parquet as pq
import pytest

from flatgauge import cli
from flatgauge.models.settings import TUNED_SETTINGS, TrainingBudget
from flatgauge.plans import cleaning_sql, inputs_sql, training, workflow
from flatgauge.session import scoped_settings
from flatgauge.sources.lookups import STANDARD_LABELS_KEY, Lookups
from flatgauge.sources.workspace import Workspace
from tests.builders import read_rows
from tests.compare import assert_same_rows, query_rows, query_arrow_table, to_tuples

TINY_BUDGET = TrainingBudget(
    trees=2, forest_depth=3, rounds=1, trials=1, trial_rounds=(2, 2)
)


def read_step_statuses(workspace):
    return sorted(workspace.reports("step_status").read().collect())


def fail(*_):
    raise OSError("disk full")


def test_failed_run_stops_logs_error_and_can_resume(
    spark, odd_dir, tmp_path, monkeypatch
):
    workspace = Workspace(spark, tmp_path, "nightly")
    with monkeypatch.context() as patch, pytest.raises(
        workflow.StepFailed, match="step 11"
    ):
        patch.setattr(training, "save_model", fail)
        workflow.run_all_steps(spark, odd_dir, tmp_path, TINY_BUDGET, "nightly")
    assert [row.status for row in read_step_statuses(workspace)] == ["ok"] * 10 + [
        "failed"
    ]
    assert read_step_statuses(workspace)[-1].error == "OSError: disk full"
    assert not workspace.versions(training.PRODUCTION_MODEL).complete()

    steps = sorted(
        to_tuples(
            workflow.run_all_steps(spark, odd_dir, tmp_path, TINY_BUDGET, "nightly")
        )
    )
    stage_queries = ("FROM listings", inputs_sql.CLEANED, inputs_sql.PRICED)
    raw_count, cleaned_count, priced_count = (
        len(query_rows(odd_dir, sql)) for sql in stage_queries
    )
    train_count = priced_count * 4 // 5
    assert [step[1:3] for step in steps] == [(name, "ok") for name in workflow.STEPS]
    assert [step[3] for step in steps] == [raw_count] * 2 + [cleaned_count] * 4 + [
        priced_count
    ] + [train_count] * 4 + [priced_count - train_count, priced_count]
    assert [step[0] for step in steps if step[4]] == [8, 9, 10, 11, 12]
    assert [row.status for row in read_step_statuses(workspace)] == ["ok"] * 13

    assert len(workspace.table("cleaned").complete()) == 1
    assert workspace.table("oof_predictions").read().count() == train_count
    expected_table = query_arrow_table(odd_dir, inputs_sql.ENGINEERED)
    stored_table = pq.read_table(
        workspace.table("engineered").current(), columns=expected_table.column_names
    )
    assert_same_rows(stored_table, expected_table)
    assert training.load_model(workspace, training.PRODUCTION_MODEL).settings == asdict(
        TINY_BUDGET.limit(TUNED_SETTINGS)
    )
    standalone_metrics = training.evaluate_holdout(
        spark, odd_dir, budget=TINY_BUDGET
    ).first()
    assert [step[4] for step in steps[10:12]] == pytest.approx(
        [standalone_metrics.oof_rmse, standalone_metrics.log_rmse]
    )

    best_trial = workspace.table("tuned_settings").read().first()
    loaded_settings = training.tuned_settings(
        workspace, TrainingBudget(), "tuned_settings", None
    )
    assert (loaded_settings.rounds, loaded_settings.learning_rate) == (
        TINY_BUDGET.trial_rounds[0],
        best_trial.learning_rate,
    )


def test_workflow_runs_with_only_csv_input(spark, sample_dir, tmp_path, monkeypatch):
    largest_csv = max(
        (row["csv_text"] for row in read_rows(sample_dir, "scrape_files")), key=len
    )
    (tmp_path / "rentals.csv").write_bytes(largest_csv.encode())
    monkeypatch.setattr(workflow, "STEPS", ("clean_listings", "transform_listings"))
    with pytest.raises(FileNotFoundError, match=STANDARD_LABELS_KEY):
        Lookups(spark, str(tmp_path)).ordinal_codes("bina_yasi")
    with scoped_settings(spark, {STANDARD_LABELS_KEY: "true"}):
        steps = sorted(
            workflow.run_all_steps(
                spark, str(tmp_path), tmp_path / "out", csv_dir=str(tmp_path)
            ).collect()
        )
    workspace = Workspace(spark, tmp_path / "out")
    assert steps[0].rows_in == workspace.table("ingested").read().count()
    assert (
        steps[1].rows_in
        == pq.read_table(workspace.table("transformed").current()).num_rows
        > 0
    )


def test_cli_runs_job_and_saves_result(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    cli.main(
        [
            "cleaning_report",
            "--data-dir",
            sample_dir,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "result"),
        query_rows(sample_dir, cleaning_sql.CLEANING_REPORT),
    )


def test_cli_requires_out_dir_for_jobs_that_write(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run_all_steps", "--data-dir", "anywhere"])
    assert "--out-dir" in capsys.readouterr().err


def test_cli_parses_training_budget_and_tuned_settings_options():
    command_line = "run_step --step s --data-dir d --out-dir o --trees 5 --forest-depth 6 --rounds 7 --trials 8 --study-id 9"
    arguments = cli.job_arguments(
        cli.build_parser().parse_args([*command_line.split(), "--settings-table", "t"])
    )
    assert arguments.pop("budget") == TrainingBudget(
        trees=5, forest_depth=6, rounds=7, trials=8
    )
    assert arguments == {
        "data_dir": "d",
        "out_dir": "o",
        "step": "s",
        "settings_table": "t",
        "study_id": 9,
    }
