"""Tests that boosting on packed blocks produces the same models as MLlib. All rows are synthetic."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from flatgauge.models import blocks, boosting, sampling
from flatgauge.models import trees as growth
from flatgauge.models.rent_model import MISSING_SENTINEL, RentModel
from flatgauge.models.settings import TUNED_SETTINGS, GBTSettings, TrainingBudget
from flatgauge.models.training import (
    TrainingSet,
    cross_validate,
    compute_learning_curve,
    predict_out_of_fold,
)
from flatgauge.sources.scratch import checkpoint

SMALL_TREES = replace(TUNED_SETTINGS, rounds=2, tree_depth=3)


def make_features_df(spark, n_rows):
    """Build a training set with continuous, signed, partially missing and constant features, plus 40 one-hot columns."""

    def hash_bucket(salt, n_buckets):
        return pmod(xxhash64("seq", lit(salt)), lit(n_buckets))

    area = hash_bucket("area", 5000) / 25
    floor = hash_bucket("floor", 12) - 2
    age = hash_bucket("age", 7)
    place = hash_bucket("place", 40)
    features = {
        "area": area,
        "floor": floor,
        "age": when(age > 0, age).otherwise(MISSING_SENTINEL),
        "constant": lit(1),
    }
    features |= {f"place_{index}": place == index for index in range(40)}
    label = (
        9
        + area / 200
        + F.abs(floor) / 20
        - age / 15
        + place % 5 / 4
        + hash_bucket("noise", 10**6) / 10**6
    )
    df = (
        spark.range(0, n_rows, 1, 5)
        .toDF("seq")
        .withColumns({**features, "label": label})
    )
    df = VectorAssembler(inputCols=list(features), outputCol="features").transform(df)
    df = df.select(
        "seq", (col("seq") % 5 + 1).cast("int").alias("fold"), "label", "features"
    )
    return TrainingSet(checkpoint(df), list(features), n_rows, 0)


@pytest.fixture(scope="module")
def data(spark):
    return make_features_df(spark, 12_000)


@pytest.fixture
def both_ways(monkeypatch):
    """Provide a helper that runs a callable with MLlib training, then packed training only, returning both results."""

    def run(action):
        expected = action()
        monkeypatch.setattr(boosting, "MIN_PACKED_ROWS", 0)
        monkeypatch.setattr(
            GBTRegressor, "_fit", lambda *_: pytest.fail("The rows were not packed")
        )
        return expected, action()

    return run


def assert_same_trees(expected, actual, df):
    scored_df = actual.transform(
        expected.transform(df).withColumnRenamed("prediction", "expected")
    )
    assert (
        scored_df.agg(F.max(F.abs(col("prediction") - col("expected")))).first()[0]
        < 1e-9
    )
    assert (actual.totalNumNodes, actual.treeWeights) == (
        expected.totalNumNodes,
        expected.treeWeights,
    )


def test_large_dataset_uses_packed_training_and_matches_mllib(spark, monkeypatch):
    large_data = make_features_df(spark, 100_000)
    settings = replace(TUNED_SETTINGS, rounds=2)
    expected = GBTRegressor._fit(settings.estimator(), large_data.rows)
    monkeypatch.setattr(
        GBTRegressor, "_fit", lambda *_: pytest.fail("The rows were not packed")
    )
    actual = large_data.fit(settings).trees
    assert_same_trees(expected, actual, large_data.rows)
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )


def test_blocks_store_all_rows_in_under_20_bytes_per_row(data, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1)
    df = data.rows.union(data.rows)
    thresholds = sampling.candidate_thresholds(df, 2 * data.n_rows, 64, 42)
    packed_rdd = blocks.packed(
        df, thresholds, sampling.row_sample_mask(8, 0.5, 42), 2 * data.n_rows
    )
    codes, _, residuals, sample_masks = zip(*packed_rdd.collect(), strict=True)
    assert (
        len(residuals) > packed_rdd.getNumPartitions()
        and sum(map(len, residuals)) == 2 * data.n_rows
    )
    assert (
        sum(array.nbytes for array in codes + residuals + sample_masks)
        < 20 * 2 * data.n_rows
    )


def test_deep_tree_split_statistics_are_merged_before_collect(
    data, both_ways, monkeypatch
):
    for name, value in {
        "TASK_ROWS": 1,
        "MAX_COLLECTED_BYTES": 200_000,
        "MERGED_AT_ONCE": 3,
    }.items():
        monkeypatch.setattr(blocks, name, value)
    assert_same_trees(
        *both_ways(
            lambda: data.fit(GBTSettings(1, tree_depth=8, min_leaf_rows=20)).trees
        ),
        data.rows,
    )


def test_checkpointed_fit_does_not_leak_cached_rdds(spark, data, both_ways):
    def fit():
        cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
        trees = (
            replace(TUNED_SETTINGS, rounds=5, tree_depth=1)
            .estimator()
            .setCheckpointInterval(2)
            .fit(data.rows)
        )
        assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
        return trees

    assert_same_trees(*both_ways(fit), data.rows)


def test_packed_learning_curve_matches_mllib(data, both_ways):
    expected, actual = both_ways(
        lambda: np.array(compute_learning_curve(data, SMALL_TREES).collect())
    )
    assert actual == pytest.approx(expected, rel=1e-9)


def test_packed_out_of_fold_predictions_match_mllib(data, both_ways):
    expected, actual = both_ways(
        lambda: np.array(sorted(predict_out_of_fold(data, SMALL_TREES).collect()))
    )
    assert np.allclose(actual, expected, rtol=1e-9, atol=0)


def test_packed_model_save_load_round_trip(spark, data, both_ways, tmp_path):
    expected, actual = both_ways(lambda: data.fit(SMALL_TREES))
    actual.save(spark, str(tmp_path))
    assert_same_trees(
        expected.trees, RentModel.load(spark, str(tmp_path)).trees, data.rows
    )


@pytest.mark.parametrize(
    "kept", [["area", "floor", "place_1", "place_2", "place_3"], ["constant"]]
)
def test_packing_supports_dense_and_sparse_feature_subsets(data, both_ways, kept):
    subset = data.without([name for name in data.features if name not in kept])
    assert_same_trees(*both_ways(lambda: subset.fit(SMALL_TREES).trees), subset.rows)


@pytest.mark.parametrize(
    "family", ["boost_depthwise", "boost_leafwise", "boost_symmetric"]
)
def test_packing_preserves_trees_with_single_row_nodes_for_each_family(
    data, monkeypatch, family
):
    settings = TrainingBudget(family_rounds=2).families()[family]
    expected = data.fit(settings).trees
    monkeypatch.setattr(boosting, "MIN_PACKED_ROWS", 0)
    assert_same_trees(expected, data.fit(settings).trees, data.rows)


def spy_on_calls(monkeypatch, target, name):
    """Patch a function with a spy and return the list that records each call's arguments."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def test_aggregates_only_one_node_per_sibling_pair(data, both_ways, monkeypatch):
    aggregation_calls = spy_on_calls(monkeypatch, growth, "left_sums")
    assert_same_trees(*both_ways(lambda: data.fit(SMALL_TREES).trees), data.rows)
    assert [len(request.nodes) for _, (request,), _ in aggregation_calls] == [
        1,
        1,
        2,
    ] * 2


def compute_fold_scores(candidates):
    return np.array(cross_validate(candidates).drop("model_name").collect())


def test_trials_share_packing_and_aggregation_passes_per_fold(data, monkeypatch):
    trials = {
        "short": (data, GBTSettings(1, 0.1, 3, 0.6, 0.9, 5)),
        "long": (data, replace(SMALL_TREES, tree_depth=2)),
    }
    expected = compute_fold_scores(trials)
    monkeypatch.setattr(growth, "LARGE_ROWS", 0)
    packing_calls = spy_on_calls(monkeypatch, boosting, "packed")
    aggregation_calls = spy_on_calls(monkeypatch, growth, "left_sums")
    assert compute_fold_scores(trials) == pytest.approx(expected, rel=1e-9)
    assert (len(packing_calls), len(aggregation_calls)) == (5, 5 * (3 + 2))


def test_feature_subsets_share_packing_per_fold(data, monkeypatch):
    candidates = {
        str(names): (data.without(names), replace(SMALL_TREES, rounds=1))
        for names in ([], ["area", "place_4"])
    }
    expected = compute_fold_scores(candidates)
    monkeypatch.setattr(growth, "LARGE_ROWS", 0)
    packing_calls = spy_on_calls(monkeypatch, boosting, "packed")
    assert compute_fold_scores(candidates) == pytest.approx(expected, rel=1e-9)
    assert len(packing_calls) == 5


def test_packed_learning_curve_scores_only_held_out_rows(data, monkeypatch):
    monkeypatch.setattr(boosting, "MIN_PACKED_ROWS", 0)
    evaluation_calls = spy_on_calls(
        monkeypatch, GBTRegressionModel, "evaluateEachIteration"
    )
    compute_learning_curve(data, replace(SMALL_TREES, rounds=1, tree_depth=1))
    assert sum(df.count() for _, df, _ in evaluation_calls) == data.n_rows


def test_large_fit_does_not_fall_back_to_mllib_on_single_row_node(spark, monkeypatch):
    small_data = make_features_df(spark, 40)
    settings = GBTSettings(rounds=1, feature_share=0.8)
    monkeypatch.setattr(boosting, "MIN_PACKED_ROWS", 0)
    fallback_calls = spy_on_calls(monkeypatch, GBTRegressor, "_fit")
    small_data.fit(settings)
    assert len(fallback_calls) == 1
    monkeypatch.setattr(growth, "LARGE_ROWS", 0)
    assert (
        small_data.fit(settings).trees.trees[0].depth == settings.tree_depth
        and len(fallback_calls) == 1
    )
