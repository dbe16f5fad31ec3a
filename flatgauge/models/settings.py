"""Model families, their hyperparameters, and training budgets that cap model size."""

from dataclasses import dataclass, replace

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from flatgauge.models.boosting import PackedGBTRegressor
from flatgauge.models.forest import PackedForestRegressor
from flatgauge.operators.splitting import SEED

# MLlib's maximum supported depth, used to mean "unpruned".
UNPRUNED_DEPTH = 30
# Limits the candidate thresholds per feature.
MAX_BINS = 64
# Memory for split statistics. More memory lets a forest split more nodes per pass over the data.
FOREST_STATISTICS_MB = 512


def _feature_subset_strategy(fraction: float) -> str:
    return "all" if fraction >= 1 else str(fraction)


@dataclass(frozen=True)
class GBTSettings:
    """Hyperparameters for gradient-boosted trees with squared error loss. MLlib has no L2 penalty on the leaves."""

    rounds: int = 500
    learning_rate: float = 0.05
    tree_depth: int = 6
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 1

    def most_nodes(self, n_rows: int) -> int:
        return 2 * self.rounds * min(2**self.tree_depth, n_rows // self.min_leaf_rows)

    def cached_bytes(self, n_rows: int, n_features: int) -> int:
        """Estimate a large fit's cache size: each row's packed features, residual and sample mask, for two rounds."""
        return n_rows * (n_features + 16 + self.rounds // 4)

    def estimator(self) -> GBTRegressor:
        return PackedGBTRegressor(
            maxIter=self.rounds,
            stepSize=self.learning_rate,
            maxDepth=self.tree_depth,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=_feature_subset_strategy(self.feature_share),
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=MAX_BINS,
            seed=SEED,
        )


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random forest trained on bootstrap samples or random feature subsets."""

    trees: int = 300
    max_depth: int = UNPRUNED_DEPTH
    resample_rows: bool = True
    feature_share: float = 1.0
    min_leaf_rows: int = 1

    def most_nodes(self, n_rows: int) -> int:
        return 2 * self.trees * min(2**self.max_depth, n_rows // self.min_leaf_rows)

    def cached_bytes(self, n_rows: int, n_features: int) -> int:
        """Estimate a fit's cache size: each row's binned features, plus its weight and recent node ids per tree."""
        return n_rows * (4 * n_features + 20 * self.trees + 180)

    def estimator(self) -> RandomForestRegressor:
        return PackedForestRegressor(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            bootstrap=self.resample_rows,
            featureSubsetStrategy=_feature_subset_strategy(self.feature_share),
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=MAX_BINS,
            cacheNodeIds=True,
            maxMemoryInMB=FOREST_STATISTICS_MB,
            seed=SEED,
        )


ModelSettings = GBTSettings | ForestSettings

# Default hyperparameters for training jobs that are not given the results of a search.
TUNED_SETTINGS = GBTSettings(
    rounds=559,
    learning_rate=0.036958,
    tree_depth=5,
    row_share=0.930574,
    feature_share=0.709951,
    min_leaf_rows=9,
)


@dataclass(frozen=True)
class TrainingBudget:
    """Upper limits on model sizes and tuning trials. Row counts are never limited: every fit uses all of its data."""

    trees: int = 300
    forest_depth: int = UNPRUNED_DEPTH
    rounds: int = 1000
    trials: int = 75
    trial_rounds: tuple[int, int] = (200, 1000)
    forest_leaf_rows: int = 1
    family_rounds: int = 500

    def limit(self, settings: GBTSettings) -> GBTSettings:
        return replace(settings, rounds=min(settings.rounds, self.rounds))

    def forest(self) -> ForestSettings:
        return ForestSettings(
            self.trees, self.forest_depth, min_leaf_rows=self.forest_leaf_rows
        )

    def families(self) -> dict[str, ModelSettings]:
        """Return the settings of each model family to compare.

        MLlib only grows trees level by level and has no random thresholds, so three families are approximated:
        depth 5 for 31 leaves, standard trees for symmetric ones, and random feature subsets for extra trees.
        """
        base = self.limit(GBTSettings(rounds=self.family_rounds))
        subsampled = replace(base, row_share=0.8, feature_share=0.8)
        return {
            "boost_depthwise": subsampled,
            "boost_leafwise": replace(subsampled, tree_depth=5),
            "boost_symmetric": base,
            "extra_trees": replace(
                self.forest(), resample_rows=False, feature_share=0.3
            ),
        }


# The default budget for all jobs, and a small one for smoke tests.
FULL_BUDGET = TrainingBudget()
QUICK_BUDGET = TrainingBudget(
    trees=10, forest_depth=8, rounds=10, trials=3, trial_rounds=(4, 8)
)
