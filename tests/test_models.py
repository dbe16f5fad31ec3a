"""Test training job invariants and accuracy on held-out data."""

import inspect
import math
import shutil
from dataclasses import asdict, replace

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from flatgauge.cli import JOBS
from flatgauge.columns import SCALAR_FEATURES, TARGET
from flatgauge.models.rent_model import RentModel, model_features
from flatgauge.models.settings import (
    FULL_BUDGET,
    QUICK_BUDGET,
    TUNED_SETTINGS,
    GBTSettings,
    TrainingBudget,
)
from flatgauge.models.training import predict_out_of_fold, build_training_set
from flatgauge.operators.splitting import fold_sizes
from flatgauge.plans import serving, training
from flatgauge.plans.features_sql import ONE_HOT_CATEGORIES
from flatgauge.plans.inputs_sql import PRICED
from flatgauge.plans.prices_sql import PRICE_CORRELATION_SIGNAL
from flatgauge.plans.serving_sql import PARSED_REQUESTS, REQUEST_VERDICTS
from flatgauge.plans.splits import filter_split, split_listings
from flatgauge.sources.workspace import Workspace
from tests.builders import (
    START_TIME,
    make_feed_row,
    read_rows,
    make_request_body,
    write_tables,
)
from tests.compare import assert_matches_sql, query_rows, query_arrow_table, to_tuples

SMALL_TREES = GBTSettings(rounds=2, tree_depth=3, row_share=0.8, feature_share=0.8)


@pytest.fixture(scope="module")
def target(sample_dir):
    return query_arrow_table(sample_dir, PRICED).to_pandas().set_index("seq")[TARGET]


@pytest.fixture(scope="module")
def n_train(target):
    return len(target) - math.ceil(len(target) / 5)


@pytest.fixture(scope="module")
def train(spark, sample_dir):
    split, layout = split_listings(spark, sample_dir)
    return filter_split(split, "train"), model_features(layout)


@pytest.fixture(scope="module")
def production(spark, sample_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("production")
    return (
        out_dir,
        training.refit_production_model(
            spark, sample_dir, out_dir, QUICK_BUDGET
        ).first(),
    )


@pytest.fixture
def out_dir(production, tmp_path):
    """Return an output directory containing only the production model."""
    shutil.copytree(production[0] / "models", tmp_path / "out/models")
    return tmp_path / "out"


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.mark.usefixtures("spark")
def test_full_budget_does_not_reduce_model_sizes():
    assert FULL_BUDGET.limit(TUNED_SETTINGS).estimator().getMaxIter() == 559
    assert FULL_BUDGET.forest().estimator().getNumTrees() == 300
    assert [
        next(iter(asdict(family).values()))
        for family in FULL_BUDGET.families().values()
    ] == [500, 500, 500, 300]


def test_jobs_default_to_full_budget():
    job_params = [inspect.signature(job).parameters for job in JOBS.values()]
    assert [
        params["budget"].default for params in job_params if "budget" in params
    ] == [FULL_BUDGET] * 14
    assert (
        FULL_BUDGET.forest_depth,
        FULL_BUDGET.forest_leaf_rows,
        FULL_BUDGET.trials,
        FULL_BUDGET.trial_rounds,
    ) == (30, 1, 75, (200, 1000))


def test_model_is_invariant_to_partitioning_and_save_load(spark, train, tmp_path):
    train_df, features = train
    model = build_training_set(train_df, features, folds=False).fit(SMALL_TREES)
    shuffled_df = train_df.repartition(7).sortWithinPartitions(desc("net_m2"))
    build_training_set(shuffled_df, features, folds=False).fit(SMALL_TREES).save(
        spark, str(tmp_path)
    )
    loaded_model = RentModel.load(spark, str(tmp_path))
    assert loaded_model.features == features
    assert sorted(to_tuples(loaded_model.predict(train_df))) == sorted(
        to_tuples(model.predict(train_df))
    )


def test_out_of_fold_predictions_have_no_target_leakage(train):
    training_set = build_training_set(*train)
    corrupted_df = training_set.rows.withColumn(
        "label", when(col("fold") == 2, 99.0).otherwise(col("label"))
    )
    baseline_oof, corrupted_oof = (
        predict_out_of_fold(dataset, SMALL_TREES)
        .toPandas()
        .set_index("seq")
        .sort_index()
        for dataset in (training_set, replace(training_set, rows=corrupted_df))
    )
    assert (
        (baseline_oof.y_pred == corrupted_oof.y_pred) == (baseline_oof.fold == 2)
    ).all()


def test_model_families_are_ranked_by_mean_rmse(spark, sample_dir, n_train, tmp_path):
    ranking = (
        training.compare_model_families(spark, sample_dir, tmp_path, QUICK_BUDGET)
        .toPandas()
        .sort_values("rank_no")
    )
    assert ranking.mean_rmse.is_monotonic_increasing and list(ranking.is_best) == [
        True,
        False,
        False,
        False,
    ]
    assert (ranking.n_rows == n_train).all() and (ranking.mean_r2 > 0.3).all()
    fold_metrics = (
        Workspace(spark, tmp_path).reports("model_family_folds").read().toPandas()
    )
    assert np.allclose(
        fold_metrics.groupby("model_name").rmse.mean()[ranking.model_name],
        ranking.mean_rmse,
    )


def test_tuning_logs_trials_and_saves_best_hyperparameters(
    spark, sample_dir, target, tmp_path
):
    trials = (
        training.tune_boosted_model(spark, sample_dir, tmp_path, QUICK_BUDGET)
        .toPandas()
        .sort_values("trial")
    )
    assert list(trials.trial) == list(range(1, QUICK_BUDGET.trials + 1))
    assert list(trials.is_new_best) == list(
        trials.mean_rmse < trials.mean_rmse.cummin().shift(fill_value=np.inf)
    )
    (best_trial,) = trials[trials.is_winner].itertuples()
    assert best_trial.mean_rmse == trials.mean_rmse.min() < 0.85 * target.std()
    assert (
        Workspace(spark, tmp_path).table("tuned_settings").read().first().learning_rate
        == best_trial.learning_rate
    )


def test_production_model_uses_all_rows_and_features(
    sample_dir, production, target, n_train
):
    _, report = production
    assert (report.n_train, report.n_test, report.n_total) == (
        n_train,
        len(target) - n_train,
        len(target),
    )
    assert report.n_features == len(SCALAR_FEATURES) + len(
        query_rows(sample_dir, ONE_HOT_CATEGORIES)
    )
    assert report.fit_rmse < 0.8 * target.std()


def test_requests_are_scored_once_with_plausible_predictions(
    spark, sample_dir, odd_dir, out_dir, target
):
    serving.score_requests(spark, sample_dir, out_dir)
    responses_df = serving.score_requests(spark, odd_dir, out_dir)
    assert_matches_sql(responses_df.drop("predicted_price"), odd_dir, REQUEST_VERDICTS)
    assert (
        len(Workspace(spark, out_dir).versions(training.PRODUCTION_MODEL).complete())
        == 1
    )

    pdf = responses_df.toPandas().merge(
        query_arrow_table(odd_dir, PARSED_REQUESTS).to_pandas()
    )
    assert (
        (pdf.predicted_price > 0) == pdf.accepted
    ).all() and pdf.predicted_price.count() == pdf.accepted.sum()
    assert 0.5 < pdf.predicted_price.median() / np.expm1(target.median()) < 2
    assert pdf.predicted_price.corr(pdf.net_m2) > 0.3


def test_prediction_is_consistent_across_feed_request_and_jsonl_inputs(
    spark, sample_dir, out_dir, tmp_path
):
    body = make_request_body(
        bina_yasi=1, bulundugu_kat=0, kat_sayisi=0, isinma="Elektrik / Klima"
    )
    listing = make_feed_row(
        -1, mahalle="Özbürbağı", bulundugu_kat="Bodrum Kat", kat_sayisi="4", fiyat=0
    )
    feed = [*read_rows(sample_dir, "listing_feed"), listing]
    requests = [{"request_id": 1, "received_at": START_TIME, "body_json": body}]
    data_dir = write_tables(
        sample_dir, tmp_path, listing_feed=feed, price_requests=requests
    )
    (tmp_path / "requests.jsonl").write_text(
        f"{body}\n{make_request_body(mahalle='Nowhere')}\n"
    )

    scored_pdf = (
        serving.score_feed_listings(spark, data_dir, out_dir)
        .toPandas()
        .set_index("feed_seq")
    )
    assert (
        sorted(scored_pdf.index) == sorted({row["feed_seq"] for row in feed})
        and (scored_pdf.predicted_price > 0).all()
    )
    assert (
        scored_pdf.gap_pct.abs().median() < 30
        and (scored_pdf.gap_pct.notna() == (scored_pdf.fiyat > 0)).all()
    )
    predicted_rent = scored_pdf.predicted_price[-1]
    assert to_tuples(serving.score_requests(spark, data_dir, out_dir)) == [
        (1, True, [], predicted_rent)
    ]
    estimates_df = serving.estimate_rents(
        spark, str(tmp_path / "requests.jsonl"), out_dir
    ).drop("body_json")
    assert to_tuples(estimates_df) == [
        (True, [], predicted_rent),
        (False, ["mahalle"], None),
    ]


def test_training_raises_on_too_few_rows(spark, empty_dir):
    with pytest.raises(ValueError, match="Too few priced listings"):
        training.forest_baseline_cv(spark, empty_dir, budget=TrainingBudget(trees=1))
