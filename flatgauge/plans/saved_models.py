"""Jobs that evaluate and inspect saved models without retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from flatgauge.columns import DUMMY_COLUMNS
from flatgauge.frames import create_local_dataframe, union_all
from flatgauge.functions import metrics, stats
from flatgauge.models.rent_model import RentModel
from flatgauge.operators.evaluation import metrics_by
from flatgauge.plans.csv_files import read_scrape_records, store_training_table
from flatgauge.plans.training import (
    FINAL_MODEL,
    PRODUCTION_MODEL,
    load_model,
    predict_target,
)
from flatgauge.sources.lookups import Lookups
from flatgauge.sources.schemas import LOOKUP_SCHEMAS, to_ddl
from flatgauge.sources.scratch import leaves_no_scratch
from flatgauge.sources.standard_labels import FORM_LABELS
from flatgauge.sources.workspace import Workspace


@leaves_no_scratch
def evaluate_saved_models(
    spark: SparkSession, data_dir: str, out_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Evaluate the final and production models saved in ``out_dir`` on a new CSV scrape to detect degradation.

    ``n_unseen`` counts the rows with a heating group or neighbourhood that the model has no column for. The scrape's
    tables and quarantined records are written to the ``new_scrape`` directory, separate from the training tables.
    """
    workspace = Workspace(spark, out_dir)
    models = {
        "final": load_model(workspace, FINAL_MODEL),
        "production": load_model(workspace, PRODUCTION_MODEL),
    }
    oof_rmse = lit(
        metrics_by(workspace.table("oof_predictions").read(), []).first().rmse
    ).cast("double")
    scrape_workspace = Workspace(
        spark, f"{workspace.root}/new_scrape", workspace.run_id
    )
    eval_df = store_training_table(
        scrape_workspace,
        read_scrape_records(spark, data_dir, csv_dir),
        Lookups(spark, data_dir),
    )

    def evaluate_model(name: str, model: RentModel) -> DataFrame:
        is_unseen = greatest(
            *(~col(dummy).isin(*model.features) for dummy in DUMMY_COLUMNS)
        )
        agg_exprs = {
            "model_name": lit(name),
            "n_fit": lit(model.n_fit).cast("bigint"),
            "rounds": lit(model.size),
            "n_rows": count("*"),
            "n_unseen": count_if(is_unseen),
            **metrics.log_and_price_metrics(col("y_true"), col("y_pred")),
            "oof_rmse": oof_rmse,
        }
        return predict_target(model, eval_df).agg(*stats.alias_columns(agg_exprs))

    metric_columns = metrics.generalisation_metrics(oof_rmse, col("log_rmse"))
    metric_columns["verdict"] = when(col("n_rows") > 0, metric_columns["verdict"])
    return workspace.report(
        "saved_models",
        union_all(map(evaluate_model, models, models.values())).withColumns(
            metric_columns
        ),
    )


def list_request_options(spark: SparkSession, out_dir: str) -> DataFrame:
    """List the valid request labels and codes for the production model saved in ``out_dir``.

    They are written to the ``request_options`` table, whose path validation and scoring accept as ``options_path``.
    """
    workspace = Workspace(spark, out_dir)
    categories = {
        name: sorted(labels)
        for name, labels in load_model(workspace, PRODUCTION_MODEL).categories.items()
    }
    option_rows = [
        (field, label, position if field in FORM_LABELS else None, position)
        for field, labels in (categories | FORM_LABELS).items()
        for position, label in enumerate(labels)
    ]
    options_df = create_local_dataframe(
        spark,
        option_rows,
        to_ddl(LOOKUP_SCHEMAS["form_options"] | {"position_no": "int"}),
    )
    return workspace.table("request_options").replace(options_df)


JOBS = (evaluate_saved_models, list_request_options)
