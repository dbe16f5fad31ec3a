"""Gradient boosting that scales to large tables and produces standard MLlib models.

MLlib scans every feature of every row at each tree level, caching about 600 bytes per listing. To avoid this, large
tables are packed into ``blocks`` and aggregated in one Spark job per level. Only the aggregates leave the executors.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from flatgauge.models import sampling, trees
from flatgauge.models.blocks import update_residuals, packed, sum_squared_errors
from flatgauge.models.trees import Splits, Tree, UnknownDraws
from flatgauge.session import run_concurrently

# Below this row count, the overhead of packing and starting Python tasks outweighs the speedup.
MIN_PACKED_ROWS = 100_000


class PackedGBTRegressor(GBTRegressor):
    """``GBTRegressor`` for squared loss on ``features`` and ``label``, without weights or categorical features.

    Trees match MLlib's except where MLlib depends on floating-point rounding: ties between splits of equal gain, and
    whether a pure node consumes a feature subset sample. Training falls back to MLlib on ``UnknownDraws``.
    With at least ``LARGE_ROWS`` rows, such a node consumes a sample like any other right child and training continues.
    """

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        n_rows = dataset.count()
        if n_rows < MIN_PACKED_ROWS:
            return super()._fit(dataset)
        try:
            return fit_gbt_models(dataset, n_rows, [self], [None])[0]
        except UnknownDraws:
            return super()._fit(dataset)


def fit_gbt_models(
    rows: DataFrame,
    n_rows: int,
    estimators: Sequence[GBTRegressor],
    features: Sequence[Sequence[int] | None],
) -> list[GBTRegressionModel]:
    """Fit one model per estimator, packing the rows once and sharing a single pass per tree level.

    All estimators share the same seed and number of bins. Each uses only its ``features`` indices, as if the vectors
    were sliced, or all features if None. A model's ``fit_errors`` holds its training MSE after each boosting round.
    """
    seed = estimators[0].getSeed()
    n_rounds = [estimator.getMaxIter() for estimator in estimators]
    thresholds = sampling.candidate_thresholds(
        rows, n_rows, estimators[0].getMaxBins(), seed
    )
    splits = [Splits.of(thresholds, feature_indices) for feature_indices in features]

    def create_tree(index: int, model_idx: int) -> Tree:
        estimator = estimators[model_idx]
        candidates = splits[model_idx]
        subsets = sampling.sample_feature_subsets(
            candidates.n_features, candidates.subset_size(estimator), seed + index
        )
        allow_fallback = (
            n_rows < trees.LARGE_ROWS and estimator.getFeatureSubsetStrategy() != "all"
        )
        # The first tree fits the labels. Later ones fit the gradient, which is twice the residual.
        return Tree(
            estimator,
            candidates,
            subsets,
            scale=2 if index else 1,
            needs_known_draws=allow_fallback,
        )

    # Put models with the most rounds first, so each keeps its index in the block arrays as others finish.
    model_order = sorted(range(len(estimators)), key=lambda i: -n_rounds[i])
    plan = [
        {i: create_tree(index, i) for i in model_order if index < n_rounds[i]}
        for index in range(max(n_rounds))
    ]
    tree_keys = [
        (index, model_idx)
        for index, round_trees in enumerate(plan)
        for model_idx in round_trees
    ]
    sampling_rates = [
        (index, estimators[model_idx].getSubsamplingRate())
        for index, model_idx in tree_keys
    ]
    blocks = packed(
        rows,
        thresholds,
        array(*sampling.row_random_values(len(plan), seed)),
        n_rows,
        sampling_rates,
    )
    sse = _run_boosting_rounds(
        blocks,
        [list(round_trees.values()) for round_trees in plan],
        estimators[0].getCheckpointInterval(),
    )
    mse_by_tree = dict(zip(tree_keys, (sse / n_rows).tolist(), strict=True))

    def build_model(model_idx: int) -> GBTRegressionModel:
        rounds = range(n_rounds[model_idx])
        ensemble = [plan[i][model_idx] for i in rounds]
        weights = [_tree_weight(estimators[model_idx], i) for i in rounds]
        model = trees.to_mllib_model(
            rows.sparkSession,
            GBTRegressionModel,
            ensemble,
            weights,
            ("maxIter", "stepSize"),
        )
        model.fit_errors = [mse_by_tree[i, model_idx] for i in rounds]
        return model

    return run_concurrently(
        rows.sparkSession, [partial(build_model, i) for i in range(len(estimators))]
    )


def _tree_weight(estimator: GBTRegressor, index: int) -> float:
    return estimator.getStepSize() if index else 1.0


def _run_boosting_rounds(
    blocks: RDD, rounds: Sequence[Sequence[Tree]], checkpoint_interval: int
) -> np.ndarray:
    """Fit each round's trees to the previous round's residuals and return the sum of squared errors after each tree."""

    def build_tree_update(tree: Tree, index: int) -> tuple:
        return tree.routes(), _tree_weight(tree.learner, index) * np.array(
            [node.mean for node in tree.nodes]
        )

    cached_rdds = []
    try:
        for index, round_trees in enumerate(rounds):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if (
                index
                and index % checkpoint_interval == 0
                and blocks.context.getCheckpointDir()
            ):
                blocks.checkpoint()
            trees.grow_trees(blocks, round_trees)
            if index:
                cached_rdds.pop(0).unpersist()
            blocks = update_residuals(
                blocks, [build_tree_update(tree, index) for tree in round_trees]
            )
        return sum_squared_errors(blocks, sum(map(len, rounds)))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
