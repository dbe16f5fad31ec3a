"""Regression trees that grow level by level from the sums of packed ``blocks``, and end as MLlib models."""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator, Model
from pyspark.sql import SparkSession

from flatgauge.frames import create_local_dataframe
from flatgauge.models.blocks import Request, Routes, left_sums
from flatgauge.sources import files
from flatgauge.sources.scratch import new_scratch_path, scratch_scope

# From this many rows on, MLlib's own learner is too slow to fall back on.
LARGE_ROWS = 250_000
# Figures that agree to this share differ only by rounding.
ROUNDING_TOLERANCE = 1e-12
# Gains come from differences of close means, which lose some digits more.
GAIN_TOLERANCE = 1e-9

TREE_SCHEMA = "treeID int, metadata string, weights double"
NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double,
    leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


class UnknownDraws(Exception):
    """A right child has one row. MLlib's rounding decides if it draws features, and so what later nodes draw."""


@dataclass
class Node:
    """The count, sum and sum of squares of a node's targets and, unless it is a leaf, its split and right child."""

    count: float
    total: float
    squares: float
    gain: float = -1.0
    split: int = -1
    right: int = -1

    @property
    def mean(self) -> float:
        return self.total / max(self.count, 1)

    @property
    def variance(self) -> float:
        return self.squares / max(self.count, 1) - self.mean**2


@dataclass(frozen=True)
class Splits:
    """The feature and threshold of each split of the blocks. A feature that a fit leaves out is -1."""

    features: np.ndarray
    thresholds: np.ndarray
    n_features: int

    @classmethod
    def of(
        cls, thresholds: Sequence[np.ndarray], kept: Sequence[int] | None = None
    ) -> "Splits":
        kept = range(len(thresholds)) if kept is None else kept
        numbers = np.full(len(thresholds), -1)
        numbers[list(kept)] = np.arange(len(kept))
        return cls(
            np.repeat(numbers, [len(cuts) for cuts in thresholds]),
            np.concatenate(thresholds),
            len(kept),
        )

    def subset_size(self, learner: Estimator) -> int:
        strategy = learner.getFeatureSubsetStrategy()
        return (
            self.n_features
            if strategy == "all"
            else math.ceil(float(strategy) * self.n_features)
        )


@dataclass
class Tree:
    """A growing tree. Of two siblings only the smaller is summed; the other has what is left of their parent's sums."""

    learner: Estimator
    splits: Splits
    subsets: Iterator[Sequence[int]]
    scale: int = 1
    needs_known_draws: bool = False
    nodes: list[Node] = field(default_factory=lambda: [Node(0, 0, 0)])
    level: list[int] = field(default_factory=lambda: [0])
    depth: int = 0
    parent_sums: np.ndarray | None = None

    def routes(self) -> Routes:
        right = [max(node.right, index) for index, node in enumerate(self.nodes)]
        return Routes(
            np.array([node.split for node in self.nodes]), np.array(right), self.depth
        )

    def wanted(self) -> list[int]:
        """The nodes whose sums the next level needs."""
        pairs = (
            self.level[start : start + 2] for start in range(0, len(self.level), 2)
        )
        return [min(pair, key=lambda index: self.nodes[index].count) for pair in pairs]

    def add_level(self, found: np.ndarray) -> None:
        """Split the open nodes, given the sums of the ``wanted`` ones."""
        sums = found * self.scale ** np.arange(3).reshape(3, 1, 1)
        if self.depth:
            is_summed = np.isin(self.level, self.wanted())[:, None]
            sums = np.where(
                is_summed,
                sums.repeat(2, axis=1),
                (self.parent_sums - sums).repeat(2, axis=1),
            )
        for index, totals in zip(self.level, sums[:, :, -1].T.tolist(), strict=True):
            self.nodes[index] = Node(*totals)
        parents, children = [], []
        for place, split, gain in self._best_splits(sums):
            node = self.nodes[self.level[place]]
            left = sums[:, place, split]
            node.split, node.gain, node.right = split, gain, len(self.nodes)
            self.nodes += [
                Node(*(sums[:, place, -1] - left).tolist()),
                Node(*left.tolist()),
            ]
            parents.append(place)
            children += [node.right + 1, node.right]
        self.depth += 1
        if self.depth >= self.learner.getMaxDepth():
            parents, children = [], []
        # The node made last draws its features first.
        self.level, self.parent_sums = children[::-1], sums[:, parents[::-1]]

    def _draw_features(self) -> np.ndarray:
        """Per open node and split, how early its feature was drawn; ``n_features`` if it was not."""
        never = self.splits.n_features
        max_depth = self.learner.getMaxDepth()
        turns = np.full((len(self.level), never + 1), never)
        for index, turn in zip(self.level, turns, strict=True):
            node = self.nodes[index]
            is_pure = (
                node.count <= 1 or node.variance <= ROUNDING_TOLERANCE * node.mean**2
            )
            is_left = index % 2 == 0
            if self.depth == max_depth or (is_pure and is_left):
                continue
            if node.count == 1 and self.needs_known_draws:
                raise UnknownDraws
            # MLlib gets a right child's sums by subtraction, so as a rule it draws features even for a pure one.
            subset = next(self.subsets)
            if not is_pure:
                turn[subset] = np.arange(len(subset))
        return turns[:, self.splits.features]

    def _best_splits(self, sums: np.ndarray) -> list[tuple[int, int, float]]:
        """Each node's place, the split that lowers its variance most, and by how much. Ties go to the earlier draw."""
        turns = self._draw_features()
        never = self.splits.n_features
        (n_left, left_total), (n_right, right_total) = (
            sums[:2, :, :-1],
            sums[:2, :, -1:] - sums[:2, :, :-1],
        )
        is_allowed = (
            np.minimum(n_left, n_right) >= self.learner.getMinInstancesPerNode()
        ) & (turns < never)
        gaps = left_total / n_left.clip(1) - right_total / n_right.clip(1)
        gains = is_allowed * n_left * n_right * (gaps / (n_left + n_right).clip(1)) ** 2
        if not gains.any():
            return []
        most = gains.max(axis=1)
        best = np.where(
            gains >= most[:, None] * (1 - GAIN_TOLERANCE), turns, never
        ).argmin(axis=1)
        return [
            (place, best.item(place), most.item(place))
            for place in np.flatnonzero(most).tolist()
        ]


def grow_trees(blocks: RDD, trees: Sequence[Tree], first: int = 0) -> None:
    """Grow the blocks' trees from number ``first`` on, all with one Spark job per level."""
    while growing := {
        number: tree for number, tree in enumerate(trees, first) if tree.level
    }:
        requests = [
            Request(number, tree.routes(), tree.wanted())
            for number, tree in growing.items()
        ]
        found = left_sums(blocks, requests, len(trees[0].splits.features))
        for tree, sums in zip(growing.values(), found, strict=True):
            tree.add_level(sums)


def to_mllib_model(
    spark: SparkSession,
    kind: type[Model],
    trees: Sequence[Tree],
    weights: Sequence[float],
    names: Sequence[str],
) -> Model:
    """Hand the trees and the named settings to MLlib as a saved model, which is its only way to take them."""
    learner, known = trees[0].learner, trees[0].splits
    cuts = zip(known.features.tolist(), known.thresholds.tolist(), strict=True)
    splits = [(feature, [cut], -1) for feature, cut in cuts]

    def metadata(class_name: str, names: Sequence[str] = (), **more: int) -> str:
        params = {
            name: learner.getOrDefault(name)
            for name in ("impurity", "maxDepth", "maxBins", "seed", *names)
        }
        about = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "sparkVersion": spark.version,
            "timestamp": 0,
        }
        return json.dumps(
            {
                **about,
                "uid": learner.uid,
                "paramMap": params,
                "defaultParamMap": {},
                **more,
            }
        )

    def record(index: int, node: Node) -> tuple:
        links = (
            (node.right + 1, node.right, splits[node.split])
            if node.split >= 0
            else (-1, -1, (-1, [], -1))
        )
        sums = [node.count, node.total, node.squares]
        return index, node.mean, node.variance, sums, int(node.count), node.gain, *links

    nodes = [
        (number, record(*entry))
        for number, tree in enumerate(trees)
        for entry in enumerate(tree.nodes)
    ]
    single = metadata("DecisionTreeRegressionModel")
    weighted = [(number, single, weight) for number, weight in enumerate(weights)]
    names = (*names, "subsamplingRate", "featureSubsetStrategy", "minInstancesPerNode")
    whole = metadata(
        kind.__name__, names, numFeatures=known.n_features, numTrees=len(trees)
    )
    tables = {"data": (nodes, NODE_SCHEMA), "treesMetadata": (weighted, TREE_SCHEMA)}
    with scratch_scope(spark):
        folder = new_scratch_path(spark)
        files.write_text(spark, f"{folder}/metadata/part-00000", whole)
        for name, table in tables.items():
            create_local_dataframe(spark, *table).coalesce(1).write.parquet(
                f"{folder}/{name}"
            )
        return kind.read().session(spark).load(folder)
