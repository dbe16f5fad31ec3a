"""The 13-step pipeline from the raw scrape to the production model. Steps read stored upstream output."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from flatgauge.columns import RETAINED_COLUMNS, ROW_ID
from flatgauge.frames import create_local_dataframe
from flatgauge.models.rent_model import model_features
from flatgauge.models.search import TRIAL_COLUMNS
from flatgauge.models.settings import FULL_BUDGET, GBTSettings, TrainingBudget
from flatgauge.models.training import TrainingSet, build_training_set
from flatgauge.operators.evaluation import metrics_by
from flatgauge.operators.incremental import CAPTURE_ID, FirstCaptures, with_row_id
from flatgauge.operators.one_hot import OneHotLayout, case_sensitive_session
from flatgauge.plans import (
    cleaning,
    csv_files,
    exploration,
    features,
    prices,
    splits,
    training,
)
from flatgauge.plans.diagnostics import TRIAL_SETTINGS
from flatgauge.sources import files
from flatgauge.sources.lookups import Lookups
from flatgauge.sources.schemas import to_ddl
from flatgauge.sources.scrape_csv import RECORD_POSITION_COLUMNS
from flatgauge.sources.scratch import scratch_scope
from flatgauge.sources.tables import read_table
from flatgauge.sources.workspace import Workspace

log = logging.getLogger(__name__)

STEPS = (
    "null_analysis_report",
    "clean_listings",
    "eda_report",
    "transform_listings",
    "model_eda_report",
    "engineer_features",
    "split_train_test",
    "forest_baseline_cv",
    "compare_model_families",
    "tune_boosted_model",
    "oof_and_final_model",
    "evaluate_holdout",
    "refit_production_model",
)

STATUS_SCHEMA = "step_no int, step_name string, status string, rows_in bigint, rmse double, seconds double, error string"

RETRAINING_STEPS = (
    "transform_listings",
    "engineer_features",
    "split_train_test",
    "oof_and_final_model",
    "evaluate_holdout",
    "refit_production_model",
)
RETRAINING_COLUMNS = {
    "study_id": "bigint",
    **{name: TRIAL_COLUMNS[name] for name in ("trial", *TRIAL_SETTINGS)},
    "rounds_used": "int",
    **dict.fromkeys(("n_cleaned", "n_train", "n_test"), "bigint"),
    "n_features": "int",
    **dict.fromkeys(("oof_rmse", "log_rmse", "log_r2", "delta"), "double"),
    "verdict": "string",
    "fit_rmse": "double",
}


class StepFailed(RuntimeError):
    """Raised when a step fails. Subsequent steps are not run."""


class StepResult(NamedTuple):
    rows_in: int
    rmse: float | None = None


@dataclass
class WorkflowSteps:
    """Pipeline steps, one per method. Each reads stored upstream output, so a run can resume in a new session."""

    workspace: Workspace
    data_dir: str
    budget: TrainingBudget = FULL_BUDGET
    csv_dir: str | None = None
    cleaned_table: str = "cleaned"
    settings_table: str | None = None
    study_id: int | None = None

    @cached_property
    def _listings(self) -> DataFrame:
        spark = self.workspace.spark
        if not self.csv_dir:
            return read_table(spark, self.data_dir, "listings")
        records = csv_files.read_scrape_records(spark, self.data_dir, self.csv_dir)
        ingested = csv_files.store_ingested(self.workspace, records)
        return ingested.withColumn(
            ROW_ID, col("file_no") * 2**31 + col("record_no")
        ).drop(*RECORD_POSITION_COLUMNS)

    @cached_property
    def _layout(self) -> OneHotLayout:
        return OneHotLayout.of_categories(
            self.workspace.table("one_hot_categories").read()
        )

    @cached_property
    def _train_rows(self) -> TrainingSet:
        return build_training_set(self._narrow("train"), model_features(self._layout))

    def _narrow(self, name: str) -> DataFrame:
        """Read a stored wide table, excluding its boolean one-hot columns."""
        table = self.workspace.table(name)
        stored_schema = (
            case_sensitive_session(table.spark).read.parquet(table.current()).schema
        )
        one_hot_columns = set(self._layout.names)
        return table.read(
            StructType(
                [field for field in stored_schema if field.name not in one_hot_columns]
            )
        )

    def _cleaned(self) -> DataFrame:
        """Read the cleaned listings from either a regular table or one incrementally merged from the feed."""
        table = self.workspace.table(self.cleaned_table)
        if not files.exists(table.spark, f"{table.current()}/rows"):
            return table.read()
        return with_row_id(
            FirstCaptures(table).read().select(*CAPTURE_ID, *RETAINED_COLUMNS)
        )

    def _tuned(self) -> GBTSettings:
        return training.tuned_settings(
            self.workspace, self.budget, self.settings_table, self.study_id
        )

    def null_analysis_report(self) -> StepResult:
        exploration.report_nulls(self.workspace, self._listings)
        return StepResult(self._listings.count())

    def clean_listings(self) -> StepResult:
        cleaning.store_cleaned(self.workspace, self._listings)
        return StepResult(self._listings.count())

    def eda_report(self) -> StepResult:
        cleaned = self._cleaned()
        exploration.report_exploration(self.workspace, cleaned.drop(*CAPTURE_ID))
        return StepResult(cleaned.count())

    def transform_listings(self) -> StepResult:
        cleaned = self._cleaned()
        id_columns = [name for name in (ROW_ID, *CAPTURE_ID) if name in cleaned.columns]
        features.store_transformed(
            self.workspace,
            cleaned,
            Lookups(self.workspace.spark, self.data_dir),
            id_columns,
        )
        return StepResult(cleaned.count())

    def model_eda_report(self) -> StepResult:
        transformed = self._narrow("transformed")
        prices.report_prices(self.workspace, transformed)
        return StepResult(transformed.count())

    def engineer_features(self) -> StepResult:
        return StepResult(
            features.store_engineered(
                self.workspace, self._narrow("transformed"), self._layout
            ).count()
        )

    def split_train_test(self) -> StepResult:
        split = splits.split_by_neighbourhood(self._narrow("engineered"))
        splits.store_split(self.workspace, split, self._layout)
        return StepResult(split.count())

    def forest_baseline_cv(self) -> StepResult:
        report = training.report_forest(
            self.workspace, self._train_rows, self.budget.forest()
        )
        return StepResult(self._train_rows.n_rows, report.first().mean_rmse)

    def compare_model_families(self) -> StepResult:
        report = training.report_families(self.workspace, self._train_rows, self.budget)
        return StepResult(
            self._train_rows.n_rows, report.filter("is_best").first().mean_rmse
        )

    def tune_boosted_model(self) -> StepResult:
        trials = training.store_search(self.workspace, self._train_rows, self.budget)
        return StepResult(
            self._train_rows.n_rows, trials.filter("is_winner").first().mean_rmse
        )

    def oof_and_final_model(self) -> StepResult:
        predictions = training.store_oof_and_final(
            self.workspace, self._train_rows, self._tuned()
        )
        return StepResult(
            self._train_rows.n_rows, metrics_by(predictions, []).first().rmse
        )

    def evaluate_holdout(self) -> StepResult:
        report = training.report_holdout(
            self.workspace, self._narrow("train"), self._narrow("test")
        ).first()
        return StepResult(report.n_test, report.log_rmse)

    def refit_production_model(self) -> StepResult:
        train = self._narrow("train")
        test = self._narrow("test")
        report = training.store_production(
            self.workspace, train, test, self._layout, self._tuned()
        )
        return StepResult(report.first().n_total)


def run_steps(steps: WorkflowSteps, step_names: Sequence[str]) -> DataFrame:
    """Run the given steps not yet completed for this run ID, updating the ``step_status`` report after each."""
    workspace = steps.workspace
    spark = steps.workspace.spark
    history = workspace.reports("step_status").read(f"{STATUS_SCHEMA}, run_id string")
    completed = history.filter(
        (col("run_id") == workspace.run_id) & (col("status") == "ok")
    ).drop("run_id")
    status_rows = sorted(completed.collect())
    completed_names = {row.step_name for row in status_rows}

    for step_no, name in enumerate(STEPS, 1):
        if name in completed_names or name not in step_names:
            continue
        log.info("Run %s, step %d: %s", workspace.run_id, step_no, name)
        start_time = time.monotonic()
        try:
            with scratch_scope(spark):
                result = getattr(steps, name)()
        except Exception as error:
            log.exception("Run %s, step %d failed", workspace.run_id, step_no)
            message = f"{type(error).__name__}: {error}"
            status_rows.append(
                (
                    step_no,
                    name,
                    "failed",
                    None,
                    None,
                    time.monotonic() - start_time,
                    message,
                )
            )
            workspace.report(
                "step_status", create_local_dataframe(spark, status_rows, STATUS_SCHEMA)
            )
            raise StepFailed(
                f"Run {workspace.run_id} failed at step {step_no}, {name}. {message}"
            ) from error
        status_rows.append(
            (step_no, name, "ok", *result, time.monotonic() - start_time, None)
        )
        workspace.report(
            "step_status", create_local_dataframe(spark, status_rows, STATUS_SCHEMA)
        )
    return create_local_dataframe(spark, status_rows, STATUS_SCHEMA).drop(
        "seconds", "error"
    )


def run_all_steps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: TrainingBudget = FULL_BUDGET,
    run_id: str | None = None,
    csv_dir: str | None = None,
    settings_table: str | None = None,
) -> DataFrame:
    """Run all 13 steps and return their status. The first failure is logged and raises ``StepFailed``.

    Passing the ``run_id`` of an interrupted run resumes it from its first incomplete step. If ``csv_dir`` is set,
    the scrape is ingested from that directory instead of being read from the ``listings`` table. Steps 11 to 13 use
    ``TUNED_SETTINGS`` by default, or the best hyperparameters from step 10 if ``settings_table="tuned_settings"``.
    """
    steps = WorkflowSteps(
        Workspace(spark, out_dir, run_id),
        data_dir,
        budget,
        csv_dir,
        settings_table=settings_table,
    )
    return run_steps(steps, STEPS)


def run_step(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    step: str,
    budget: TrainingBudget = FULL_BUDGET,
    csv_dir: str | None = None,
    cleaned_table: str = "cleaned",
    settings_table: str | None = None,
    study_id: int | None = None,
) -> DataFrame:
    """Run a single step on the upstream output stored in ``out_dir``, and return its status.

    From step 3 on, only the lookup tables are read from ``data_dir``. If a stored input is missing, the
    ``StepFailed`` message identifies it.
    """
    if step not in STEPS:
        raise ValueError(f"The steps are {', '.join(STEPS)}")
    steps = WorkflowSteps(
        Workspace(spark, out_dir),
        data_dir,
        budget,
        csv_dir,
        cleaned_table,
        settings_table,
        study_id,
    )
    return run_steps(steps, [step])


def retrain_from_stored_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    budget: TrainingBudget = FULL_BUDGET,
    run_id: str | None = None,
    cleaned_table: str = "first_captures",
    settings_table: str = "best_trial_parameters",
    study_id: int | None = None,
) -> DataFrame:
    """Retrain, evaluate and refit for production using a stored cleaned table and a saved best trial.

    Both tables are read from ``out_dir``. They default to the outputs of ``merge_feed_keep_first`` and
    ``best_trial_parameters``; ``cleaned`` and ``tuned_settings`` can be used instead. The ``retraining`` report has
    one row, or is empty if no best trial is found.
    """
    workspace = Workspace(spark, out_dir, run_id)
    report_rows = []
    best_trial = training.load_best_trial(workspace, settings_table, study_id)
    if best_trial:
        steps = WorkflowSteps(
            workspace, data_dir, budget, None, cleaned_table, settings_table, study_id
        )
        first_step = min(run_steps(steps, RETRAINING_STEPS).collect())
        holdout, production = (
            spark.read.parquet(workspace.reports(name).current()).first()
            for name in ("holdout", "production_refit")
        )
        summary = holdout.asDict() | production.asDict() | best_trial.asDict()
        summary |= {"rounds_used": production.rounds, "n_cleaned": first_step.rows_in}
        report_rows.append([summary.get(name) for name in RETRAINING_COLUMNS])
    return workspace.report(
        "retraining",
        create_local_dataframe(spark, report_rows, to_ddl(RETRAINING_COLUMNS)),
    )


JOBS = (run_all_steps, run_step, retrain_from_stored_tables)
