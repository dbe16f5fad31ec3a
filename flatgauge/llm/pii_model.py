"""Gradient-boosted trees that score candidate PII spans, trained with MLlib and applied as a SQL expression."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    xxhash64,
)

from flatgauge.llm.pii_candidates import find_candidate_spans
from flatgauge.sources.scratch import stage

# Maximum number of labelled texts used for training and calibration.
MAX_EXAMPLES = 8000
# Minimum intersection over union (IoU) with a labelled span of the same kind for a candidate to count as positive.
MIN_OVERLAP = 0.9
CALIBRATION_PERCENT = 25


@dataclass(frozen=True)
class SpanModel:
    """``score_sql`` maps ``one.features`` to a score in [0, 1]. Kinds without a threshold are never selected."""

    score_sql: str
    thresholds: dict[str, float]


def train_span_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_precision: float = 0.98,
    max_iter: int = 10,
    max_depth: int = 7,
    seed: int = 42,
) -> SpanModel:
    """Train the model on labelled rows (text, spans) and calibrate a threshold per kind on a holdout set.

    Samples the ``max_examples`` rows with the lowest hashes. Each threshold is the lowest score of at least 0.5 at
    which holdout precision for that kind reaches ``min_precision``. Null spans are treated as empty. If there are no
    training candidates, the model selects nothing.
    """
    sample_hash = xxhash64(lit(seed), "text")
    sample = stage(
        examples.select(sample_hash.alias("ticket"), "text", "spans")
        .orderBy("ticket")
        .limit(max_examples)
    )
    candidates = sample.select(
        "ticket", "spans", inline(find_candidate_spans(col("text")))
    )
    labelled = stage(
        candidates.withColumn("label", _matches_labelled_span().cast("double")).drop(
            "spans"
        )
    )

    is_holdout = pmod("ticket", lit(100)) < CALIBRATION_PERCENT
    training = labelled.filter(~is_holdout).select(
        "label", array_to_vector("features").alias("features")
    )
    if training.isEmpty():
        return SpanModel("0.0D", {})
    model = GBTClassifier(
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=3,
        seed=seed,
    ).fit(training)
    score_sql = _build_score_sql(model)
    scored = (
        labelled.filter(is_holdout & ~col("base"))
        .alias("one")
        .withColumn("score", expr(score_sql))
    )
    return SpanModel(score_sql, _calibrate_thresholds(scored, min_precision))


def _matches_labelled_span() -> Column:
    def matches(label: Column) -> Column:
        intersection = least("end", label["end"]) - greatest("start", label["start"])
        union = greatest("end", label["end"]) - least("start", label["start"])
        return (label["kind"] == col("kind")) & (intersection >= MIN_OVERLAP * union)

    return coalesce(exists("spans", matches), lit(False))


def _build_score_sql(model: GBTClassificationModel) -> str:
    def tree_to_sql(nodes: Iterator[re.Match]) -> str:
        feature, threshold, prediction = next(nodes).groups()
        if prediction:
            return f"{prediction}D"
        return f"if(one.features[{feature}] <= {threshold}D, {tree_to_sql(nodes)}, {tree_to_sql(nodes)})"

    node_pattern = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
    terms = [
        f"{weight}D * {tree_to_sql(node_pattern.finditer(tree.toDebugString))}"
        for tree, weight in zip(model.trees, model.treeWeights, strict=True)
    ]
    return f"1 / (1 + exp(-2 * ({' + '.join(terms)})))"


def _calibrate_thresholds(scored: DataFrame, min_precision: float) -> dict[str, float]:
    buckets = scored.filter(col("score") >= 0.5).groupBy(
        "kind", (floor(col("score") * 100) / 100).alias("step")
    )
    counts = buckets.agg(F.sum("label").alias("right"), count("*").alias("selected"))
    window = Window.partitionBy("kind").orderBy(desc("step"))
    precisions = counts.withColumn(
        "precision", F.sum("right").over(window) / F.sum("selected").over(window)
    )
    return dict(
        precisions.filter(col("precision") >= min_precision)
        .groupBy("kind")
        .agg(F.min("step"))
        .collect()
    )
