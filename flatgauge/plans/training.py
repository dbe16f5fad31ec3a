"""Jobs that compare, tune, evaluate and save rent models.

These jobs build their input from the raw tables; ``workflow.run_step`` reads stored intermediate tables instead.
Models are trained at full size unless a smaller ``budget`` is given, and every result records the size used.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, desc, lit

from flatgauge.columns import ROW_ID, TARGET
from flatgauge.frames import create_local_dataframe
from flatgauge.functions import metrics, stats
from flatgauge.functions.encoding import map_label
from flatgauge.models.rent_model import RentModel, model_features
from flatgauge.models.search import search, settings_of
from flatgauge.models.settings import (
    FULL_BUDGET,
    TUNED_SETTINGS,
    GBTSettings,
    TrainingBudget,
    ForestSettings,
)
from flatgauge.models.training import (
    TrainingSet,
    count_and_digest,
    cross_validate,
    predict_out_of_fold,
    build_training_set,
)
from flatgauge.operators.evaluation import (
    log_and_price_metrics_by,
    metrics_by,
    rank_models,
)
from flatgauge.operators.one_hot import OneHotLayout
from flatgauge.plans.inputs import filter_priced
from flatgauge.plans.splits import filter_split, split_listings
from flatgauge.session import run_concurrently
from flatgauge.sources.scratch import leaves_no_scratch
from flatgauge.sources.workspace import Workspace

# The final model is fitted on the train set only, allowing holdout evaluation. The production model uses all rows.
FINAL_MODEL = "models/final"
PRODUCTION_MODEL = "models/production"

N_TOP_FEATURES = 15


def save_model(workspace: Workspace, name: str, model: RentModel) -> None:
    with workspace.versions(name).new() as version_dir:
        model.save(workspace.spark, version_dir)


def load_model(workspace: Workspace, name: str) -> RentModel:
    return RentModel.load(workspace.spark, workspace.versions(name).current())


def load_best_trial(
    workspace: Workspace, table_name: str, study_id: int | None = None
) -> Row | None:
    """The winning trial in ``tuned_settings`` or ``best_trial_parameters``: of that study, or of the highest."""
    best_trials = workspace.table(table_name).read()
    if study_id is not None:
        best_trials = best_trials.filter(col("study_id") == study_id)
    return (
        best_trials.orderBy(desc("study_id"))
        if "study_id" in best_trials.columns
        else best_trials
    ).first()


def tuned_settings(
    workspace: Workspace,
    budget: TrainingBudget,
    table_name: str | None,
    study_id: int | None,
) -> GBTSettings:
    """Return the best trial's hyperparameters, or ``TUNED_SETTINGS`` if no table is given, capped by ``budget``."""
    if table_name is None:
        return budget.limit(TUNED_SETTINGS)
    best_trial = load_best_trial(workspace, table_name, study_id)
    if best_trial is None:
        raise LookupError(f"The table {table_name} has no such winner")
    return budget.limit(settings_of(best_trial))


def fit_on_priced(engineered: DataFrame, settings: GBTSettings) -> RentModel:
    data = build_training_set(
        filter_priced(engineered),
        model_features(OneHotLayout.fit(engineered)),
        folds=False,
    )
    return data.fit(settings)


def predict_target(model: RentModel, rows: DataFrame) -> DataFrame:
    return model.predict(rows).withColumnRenamed(TARGET, "y_true")


def top_features(spark: SparkSession, model: RentModel) -> DataFrame:
    ranked = sorted(model.importances().items(), key=lambda item: (-item[1], item[0]))[
        :N_TOP_FEATURES
    ]
    report_rows = [(rank, *item, model.size) for rank, item in enumerate(ranked, 1)]
    return create_local_dataframe(
        spark, report_rows, "rank_no int, feature string, importance double, trees int"
    )


def report_forest(
    workspace: Workspace, data: TrainingSet, forest: ForestSettings
) -> DataFrame:
    """Report the random forest's per-fold metrics, and its top features after a refit on all rows."""
    fold_metrics, model = run_concurrently(
        workspace.spark,
        [lambda: cross_validate({"forest": (data, forest)}), lambda: data.fit(forest)],
    )
    workspace.report("forest_importance", top_features(workspace.spark, model))
    summary = (
        fold_metrics.agg(*stats.alias_columns(metrics.fold_summary())).first().asDict()
    )
    size_columns = {"trees": lit(forest.trees), "max_depth": lit(forest.max_depth)}
    summary_columns = {
        name: lit(value).cast("double") for name, value in summary.items()
    }
    report = fold_metrics.select(
        "fold",
        "n_fit",
        "n_valid",
        *stats.alias_columns(size_columns),
        "rmse",
        "mae",
        "r2",
        *stats.alias_columns(summary_columns),
    )
    return workspace.report("forest_baseline", report)


def report_families(
    workspace: Workspace, data: TrainingSet, budget: TrainingBudget
) -> DataFrame:
    """Report each model family's per-fold metrics and overall rank."""
    families = budget.families()
    fold_metrics = cross_validate(
        {name: (data, settings) for name, settings in families.items()}
    )
    workspace.report("model_family_folds", fold_metrics)
    descriptions = {name: repr(settings) for name, settings in families.items()}
    ranking = rank_models(
        fold_metrics.withColumn("run_id", lit(workspace.run_id))
    ).select(
        "model_name",
        map_label(col("model_name"), descriptions, "string").alias("settings"),
        lit(data.n_rows).cast("bigint").alias("n_rows"),
        *metrics.fold_summary(),
        "rank_no",
        "is_best",
    )
    return workspace.report("model_families", ranking)


def store_search(
    workspace: Workspace, data: TrainingSet, budget: TrainingBudget
) -> DataFrame:
    """Run the hyperparameter search, report all trials and write the best one to ``tuned_settings``."""
    trials = workspace.report("tuning_trials", search(data, budget))
    workspace.table("tuned_settings").replace(
        trials.filter("is_winner").drop("is_new_best", "is_winner")
    )
    return trials


def store_oof_and_final(
    workspace: Workspace, data: TrainingSet, settings: GBTSettings
) -> DataFrame:
    """Write the ``oof_predictions`` table, report its metrics, and save the final model.

    The report row with a null fold holds the metrics over all rows.
    """
    predictions, _ = run_concurrently(
        workspace.spark,
        [
            lambda: workspace.table("oof_predictions").replace(
                predict_out_of_fold(data, settings)
            ),
            lambda: save_model(workspace, FINAL_MODEL, data.fit(settings)),
        ],
    )
    aggregations = {
        "n": count("*"),
        **metrics.regression_metrics(col("y_true"), col("y_pred")),
    }
    workspace.report(
        "oof_metrics",
        predictions.rollup("fold").agg(*stats.alias_columns(aggregations)),
    )
    return predictions


def report_holdout(
    workspace: Workspace, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Evaluate the saved final model on the test set, and compare with the saved out-of-fold predictions.

    Raises ``ValueError`` if the model was not fitted on exactly ``train``, since test rows may have leaked into it.
    """
    model = load_model(workspace, FINAL_MODEL)
    if (model.n_fit, model.rows_digest) != count_and_digest(train):
        raise ValueError(
            f"The model in {workspace.root}/{FINAL_MODEL} was fitted on other train rows"
        )
    oof_metrics = metrics_by(workspace.table("oof_predictions").read(), []).first()
    test_metrics = log_and_price_metrics_by(predict_target(model, test), [])
    report = test_metrics.select(
        lit(oof_metrics.n).cast("bigint").alias("n_train"),
        col("n").alias("n_test"),
        lit(model.size).alias("rounds"),
        *test_metrics.drop("n").columns,
        lit(oof_metrics.rmse).alias("oof_rmse"),
        *stats.alias_columns(
            metrics.generalisation_metrics(lit(oof_metrics.rmse), col("log_rmse"))
        ),
    )
    return workspace.report("holdout", report)


def store_production(
    workspace: Workspace,
    train: DataFrame,
    test: DataFrame,
    layout: OneHotLayout,
    settings: GBTSettings,
) -> DataFrame:
    """Fit and save the production model, then reload it and report its training error."""
    full_dataset = train.unionByName(test, allowMissingColumns=True)
    data = build_training_set(full_dataset, model_features(layout), folds=False)
    save_model(workspace, PRODUCTION_MODEL, data.fit(settings))
    model = load_model(workspace, PRODUCTION_MODEL)
    n_test = test.count()
    fit_metrics = metrics_by(predict_target(model, full_dataset), []).first()
    report_row = (
        fit_metrics.n - n_test,
        n_test,
        fit_metrics.n,
        len(model.features),
        model.size,
        fit_metrics.rmse,
    )
    schema = "n_train bigint, n_test bigint, n_total bigint, n_features int, rounds int, fit_rmse double"
    return workspace.report(
        "production_refit",
        create_local_dataframe(workspace.spark, [report_row], schema),
    )


def load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Load the train split of the listings, with cross-validation folds assigned."""
    split, layout = split_listings(spark, data_dir)
    return build_training_set(filter_split(split, "train"), model_features(layout))


@leaves_no_scratch
def forest_baseline_cv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: TrainingBudget = FULL_BUDGET,
) -> DataFrame:
    """Step 8: cross-validate a random forest as the baseline that other models must beat."""
    data = load_training_set(spark, data_dir)
    return report_forest(Workspace(spark, out_dir), data, budget.forest())


@leaves_no_scratch
def compare_model_families(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: TrainingBudget = FULL_BUDGET,
) -> DataFrame:
    """Step 9: rank three gradient-boosted tree variants and an extra-trees model on the same folds."""
    data = load_training_set(spark, data_dir)
    return report_families(Workspace(spark, out_dir), data, budget)


@leaves_no_scratch
def tune_boosted_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: TrainingBudget = FULL_BUDGET,
) -> DataFrame:
    """Step 10: search for the GBT hyperparameters with the lowest cross-validation error."""
    data = load_training_set(spark, data_dir)
    return store_search(Workspace(spark, out_dir), data, budget)


def oof_and_final_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: TrainingBudget = FULL_BUDGET,
    settings_table: str | None = None,
    study_id: int | None = None,
    prepared: tuple[DataFrame, OneHotLayout] | None = None,
) -> DataFrame:
    """Step 11: generate out-of-fold predictions, and save the model fitted on the full train set.

    The result also includes test rows, with a null fold and prediction. Jobs that run together can reuse one
    ``split_listings`` result by passing it as ``prepared``.
    """
    workspace = Workspace(spark, out_dir)
    settings = tuned_settings(workspace, budget, settings_table, study_id)
    split, layout = prepared or split_listings(spark, data_dir)
    data = build_training_set(filter_split(split, "train"), model_features(layout))
    train = store_oof_and_final(workspace, data, settings).withColumn(
        "split", lit("train")
    )
    test = filter_split(split, "test").select(
        ROW_ID, lit("test").alias("split"), col(TARGET).alias("y_true")
    )
    return train.unionByName(test, allowMissingColumns=True).select(
        ROW_ID,
        "split",
        "fold",
        "y_true",
        col("y_pred").alias("y_pred_oof"),
        lit(settings.rounds).alias("rounds"),
    )


@leaves_no_scratch
def evaluate_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: TrainingBudget = FULL_BUDGET,
) -> DataFrame:
    """Step 12: evaluate the saved final model on the holdout set, and check that it generalises.

    If the output directory has no final model, one is trained first, as in step 11.
    """
    workspace = Workspace(spark, out_dir)
    split, layout = split_listings(spark, data_dir)
    train = filter_split(split, "train")
    test = filter_split(split, "test")
    if not workspace.versions(FINAL_MODEL).exists():
        store_oof_and_final(
            workspace,
            build_training_set(train, model_features(layout)),
            budget.limit(TUNED_SETTINGS),
        )
    return report_holdout(workspace, train, test)


@leaves_no_scratch
def refit_production_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: TrainingBudget = FULL_BUDGET,
    settings_table: str | None = None,
    study_id: int | None = None,
    prepared: tuple[DataFrame, OneHotLayout] | None = None,
) -> DataFrame:
    """Step 13: fit the serving model on the combined train and test sets.

    Jobs that run together can reuse one ``split_listings`` result by passing it as ``prepared``.
    """
    workspace = Workspace(spark, out_dir)
    settings = tuned_settings(workspace, budget, settings_table, study_id)
    split, layout = prepared or split_listings(spark, data_dir)
    return store_production(
        workspace,
        filter_split(split, "train"),
        filter_split(split, "test"),
        layout,
        settings,
    )


JOBS = (
    forest_baseline_cv,
    compare_model_families,
    tune_boosted_model,
    oof_and_final_model,
    evaluate_holdout,
    refit_production_model,
)
