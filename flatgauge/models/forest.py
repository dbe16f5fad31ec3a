"""Random forest training that scales to large tables and produces standard MLlib models.

As in ``boosting``, Spark aggregates over packed ``blocks`` of all rows. Each pass grows several trees by one level.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame

from flatgauge.models import bootstrap, sampling, trees
from flatgauge.models.blocks import packed, estimate_stats_bytes
from flatgauge.models.trees import Splits, Tree

# Trees are batched so that a task's split statistics for one pass stay within this size.
MAX_PASS_BYTES = 24_000_000


class PackedForestRegressor(RandomForestRegressor):
    """``RandomForestRegressor`` on the ``features`` and ``label`` columns, without weights or categorical features.

    Uses MLlib's thresholds and bootstrap samples, so the trees match MLlib's except where splits tie on gain. Feature
    subsets are seeded separately per tree, because MLlib's sampling order depends on floating-point rounding. If the
    trees are so deep that one level's statistics may not fit in a pass, training falls back to MLlib, which can
    split a level across passes.
    """

    def _fit(self, dataset: DataFrame) -> RandomForestRegressionModel:
        n_rows = dataset.count()
        n_trees = self.getNumTrees()
        if n_rows < trees.LARGE_ROWS:
            return super()._fit(dataset)
        thresholds = sampling.candidate_thresholds(
            dataset, n_rows, self.getMaxBins(), self.getSeed()
        )
        splits = Splits.of(thresholds)
        trees_per_pass = MAX_PASS_BYTES // estimate_stats_bytes(
            2 ** max(self.getMaxDepth() - 2, 0), len(splits.features)
        )
        if not trees_per_pass:
            return super()._fit(dataset)
        forest = [
            Tree(self, splits, self._subsets(splits, tree_index))
            for tree_index in range(n_trees)
        ]
        with ExitStack() as stack:
            blocks = self._cached_blocks(stack, dataset, n_rows, thresholds)
            for start in range(0, n_trees, trees_per_pass):
                trees.grow_trees(blocks, forest[start : start + trees_per_pass], start)
        param_names = ("numTrees", "bootstrap")
        return trees.to_mllib_model(
            dataset.sparkSession,
            RandomForestRegressionModel,
            forest,
            [1.0] * n_trees,
            param_names,
        )

    def _cached_blocks(
        self,
        stack: ExitStack,
        rows: DataFrame,
        n_rows: int,
        thresholds: Sequence[np.ndarray],
    ) -> RDD:
        def persist_scoped(blocks: RDD) -> RDD:
            stack.callback(blocks.unpersist)
            return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)

        sampling_args = self.getNumTrees(), self.getSubsamplingRate(), self.getSeed()
        if not self.getBootstrap():
            return persist_scoped(
                packed(
                    rows, thresholds, sampling.row_sample_mask(*sampling_args), n_rows
                )
            )
        indexed_blocks = persist_scoped(
            packed(rows, thresholds, bootstrap.row_positions(), n_rows)
        )
        return persist_scoped(
            bootstrap.bootstrap_blocks(
                rows.sparkSession, indexed_blocks, *sampling_args
            )
        )

    def _subsets(self, splits: Splits, number: int) -> Iterator[np.ndarray]:
        rng = np.random.default_rng([self.getSeed() % 2**64, number])
        size = splits.subset_size(self)
        while True:
            yield (
                rng.permutation(splits.n_features)[:size]
                if size < splits.n_features
                else np.arange(size)
            )
