"""Test forest training on packed blocks. All rows are synthetic."""

import pytest
from pyspark.ml.regression import RandomForestRegressor

from flatgauge.models import blocks, forest, trees
from flatgauge.models.rent_model import RentModel
from flatgauge.models.settings import ForestSettings
from tests.test_boosting import assert_same_trees, make_features_df


@pytest.fixture(scope="module")
def data(spark):
    return make_features_df(spark, 12_000)


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(trees, "LARGE_ROWS", 0)


def test_packed_forest_matches_mllib_bootstrap_and_trees(
    spark, data, monkeypatch, tmp_path
):
    settings = ForestSettings(trees=3, max_depth=4, min_leaf_rows=20)
    expected = RandomForestRegressor._fit(settings.estimator(), data.rows)
    monkeypatch.setattr(
        RandomForestRegressor,
        "_fit",
        lambda *_: pytest.fail("The rows were not packed"),
    )
    monkeypatch.setattr(blocks, "TASK_ROWS", 4_000)
    monkeypatch.setattr(forest, "MAX_PASS_BYTES", 25_000)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    data.fit(settings).save(spark, str(tmp_path))
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    loaded_model = RentModel.load(spark, str(tmp_path))
    assert loaded_model.size == 3
    assert_same_trees(expected, loaded_model.trees, data.rows)
    assert list(loaded_model.importances().values()) == pytest.approx(
        expected.featureImportances.toArray()
    )


def test_trees_too_deep_for_one_pass_fall_back_to_mllib_at_full_depth(
    data, monkeypatch
):
    monkeypatch.setattr(
        RandomForestRegressor, "_fit", lambda estimator, _: estimator.getMaxDepth()
    )
    assert data.fit(ForestSettings(trees=2)).trees == 30


def test_packed_extra_trees_use_all_rows_and_are_distinct_and_deterministic(
    data, monkeypatch
):
    monkeypatch.setattr(
        RandomForestRegressor,
        "_fit",
        lambda *_: pytest.fail("The rows were not packed"),
    )
    settings = ForestSettings(
        trees=4, max_depth=3, resample_rows=False, feature_share=0.3
    )
    models = [data.fit(settings).trees for _ in range(2)]
    first_trees, second_trees = (
        [tree.toDebugString.partition("\n")[2] for tree in model.trees]
        for model in models
    )
    assert first_trees == second_trees and len(set(first_trees)) == 4
    scored_pdf = models[0].transform(data.rows).select("label", "prediction").toPandas()
    assert scored_pdf.prediction.mean() == pytest.approx(
        scored_pdf.label.mean(), rel=1e-12
    )
    assert (
        scored_pdf.prediction - scored_pdf.label
    ).var() < 0.9 * scored_pdf.label.var()
