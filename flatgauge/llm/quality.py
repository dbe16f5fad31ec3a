"""Quality filters with risk-controlled cutoffs, based on Angelopoulos et al., "Learn then test", 2021.

Each rule rejects a document when a ratio, such as symbols per word, exceeds a cutoff. A design split of the labelled
documents sets the relative strictness of the rules, giving a sequence of increasingly strict cutoff levels (a ``rung``
is an index into this ``ladder``). On the holdout split, each stratum tests the levels in order until an exact binomial
bound on its false rejection rate exceeds the limit. Fixed-sequence testing needs no correction for the number of
levels; a Bonferroni correction covers the strata. Each stratum uses the passing level with the lowest loss.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from flatgauge.llm.risk import min_required_trials, clopper_pearson_upper_bound
from flatgauge.llm.rows import (
    unique_column_name,
    limit_arrow_batches,
    row_hash,
    with_derived_columns,
)
from flatgauge.llm.text_statistics import COUNT_COLUMNS, text_statistics
from flatgauge.operators.groups import salted_join
from flatgauge.sources.scratch import stage

# Thresholds for the base rules, which apply before the calibrated rules.
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
# Calibrated rules, mapped to the numerator and denominator columns of their ratios.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "letterless_words": ("n_letterless_words", "n_words"),
    "punctuation": ("n_punctuation", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
}
# Broadcast the cutoffs for up to this many strata. Above that, use a join that salts the large strata.
MAX_BROADCAST_STRATA = 50_000

# Level 0 rejects nothing, _DESIGNED_RUNG uses the design cutoffs, and later levels tighten them to half those values.
_DESIGNED_RUNG, _RUNGS = 10, 16
_CALIBRATION_SCHEMA = "rung long, cutoffs array<long>, holdout_good long, holdout_rejected long, rejection_bound double"


@dataclass(frozen=True)
class RiskLimit:
    """Caps the rate of rejected good documents at ``false_rejection``, with joint ``confidence`` across all strata.

    The rate is over distinct good texts that pass the base rules, assuming the labels are a random sample of them.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    design_share: float = 0.25
    # Cost of rejecting a good document relative to keeping a bad one.
    good_weight: float = 4.0

    def __post_init__(self) -> None:
        if not all(
            0 < value < 1
            for value in (self.false_rejection, self.confidence, self.design_share)
        ):
            raise ValueError("Shares must lie strictly between 0 and 1")


def add_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``base_failed``, which flags texts that are null, too short or too repetitive."""

    def build_columns(counts: Column) -> dict[str, Column]:
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        return {
            **{name: counts[name] for name in COUNT_COLUMNS},
            "base_failed": (counts["n_words"] < MIN_WORDS) | is_repetitive,
        }

    limit_arrow_batches(documents.sparkSession)
    return with_derived_columns(documents, text_statistics("text"), build_columns)


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Compute metrics once, calibrate cutoffs on the labelled documents and apply them to all documents.

    Returns only ``doc_id``, the strata columns and the columns added by ``add_quality_metrics`` and ``apply_cutoffs``.
    """
    metrics = stage(_compute_metrics_without_text(documents, strata))
    return apply_cutoffs(
        metrics.drop("text_hash"),
        _calibrate_from_metrics(metrics, labels, strata, limit),
        strata,
    )


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Return the full rows that ``evaluate_quality`` keeps. Texts are not shuffled if the cutoffs are broadcast."""
    row_col = unique_column_name(documents, "row")
    metrics = add_quality_metrics(
        documents.select(struct("*").alias(row_col), "text", *strata)
    )
    evaluated = apply_cutoffs(
        metrics, calibrate_cutoffs(documents, labels, strata, limit), strata
    )
    return evaluated.filter("kept").select(f"{row_col}.*")


def calibrate_cutoffs(
    documents: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Return one row per labelled ``stratum`` with its ``cutoffs`` (percent, in ``RULES`` order) and holdout stats.

    ``labels`` has columns (doc_id, quality), with 1 for good and 0 for bad. Rows with nulls are ignored. Duplicate
    texts count once, as good if any of their labels is good. Null is treated as a regular stratum. Strata with too few
    good labels to establish the bound are ``pooled``, and the guarantee then applies to the pool as a whole.
    """
    return _calibrate_from_metrics(
        _compute_metrics_without_text(documents, strata), labels, strata, limit
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, strata: Sequence[str] = ("lang",)
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. A ratio at its cutoff passes. Strata without cutoffs use only base rules."""
    join_key, cutoffs_col, salt_col = (
        unique_column_name(metrics, name) for name in ("stratum", "limits", "spread")
    )
    keyed = metrics.withColumn(join_key, _stratum_key(strata))
    lookup = cutoffs.select(
        col("stratum").alias(join_key), col("cutoffs").alias(cutoffs_col)
    )
    if lookup.count() <= MAX_BROADCAST_STRATA:
        joined = keyed.join(broadcast(lookup), join_key, "left")
    else:
        lookup_with_counts = (
            keyed.groupBy(join_key)
            .agg(F.count("*").alias("key_rows"))
            .join(lookup, join_key)
        )
        packed = keyed.select(
            join_key, row_hash(metrics).alias(salt_col), struct("*").alias("row")
        )
        joined = salted_join(
            packed, lookup_with_counts, join_key, spread_by=salt_col
        ).select("row.*", cutoffs_col)
    failures = [
        when(_rule_percent(rule) > col(cutoffs_col)[i], rule)
        for i, rule in enumerate(RULES)
    ]
    evaluated = joined.withColumn("failed_rules", array_compact(array(*failures))).drop(
        join_key, cutoffs_col
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def _compute_metrics_without_text(
    documents: DataFrame, strata: Sequence[str]
) -> DataFrame:
    return add_quality_metrics(
        documents.select("doc_id", *strata, "text", xxhash64("text").alias("text_hash"))
    ).drop("text")


def _stratum_key(strata: Sequence[str]) -> Column:
    return to_json(struct(*strata)) if strata else lit("{}")


def _rule_percent(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return least(
        ceil(100 * col(numerator) / greatest(denominator, lit(1))), lit(100)
    ).cast("int")


def _calibrate_from_metrics(
    metrics: DataFrame, labels: DataFrame, strata: Sequence[str], limit: RiskLimit
) -> DataFrame:
    percents = array(*map(_rule_percent, RULES)).alias("percents")
    candidates = metrics.filter(~col("base_failed"))
    candidates = candidates.select(
        "doc_id", _stratum_key(strata).alias("stratum"), "text_hash", percents
    )
    labelled = candidates.join(labels.select("doc_id", "quality").dropna(), "doc_id")
    texts = stage(
        labelled.groupBy("stratum", "text_hash", "percents").agg(
            (F.max("quality") > 0).alias("good")
        )
    )
    in_design_split = pmod("text_hash", lit(1000)) < 1000 * limit.design_share

    cutoff_levels = _build_cutoff_levels(texts.filter(in_design_split), limit)
    counts = stage(
        _count_rejections_by_level(texts.filter(~in_design_split), cutoff_levels)
    )
    # Pooling depends only on stratum sizes, not on observed errors, so it needs no multiple-testing correction.
    min_labels = min_required_trials(
        limit.false_rejection, (1 - limit.confidence) / max(counts.count(), 1)
    )
    has_min_labels = col("holdout_good") >= min_labels
    n_unpooled, n_pooled = counts.agg(
        count_if(has_min_labels), count_if(~has_min_labels)
    ).first()
    alpha = (1 - limit.confidence) / max(n_unpooled + (n_pooled > 0), 1)
    select_level = partial(
        _select_cutoff_level, ladder=cutoff_levels, limit=limit, failure_chance=alpha
    )

    unpooled = counts.filter(has_min_labels).mapInArrow(
        partial(_select_cutoffs_per_stratum, certify=select_level),
        f"stratum string, {_CALIBRATION_SCHEMA}",
    )
    sums = {
        name: array(
            *(coalesce(F.sum(col(name)[level]), lit(0)) for level in range(_RUNGS))
        )
        for name in ("good_rejected", "bad_rejected")
    }
    pool_result = select_level(
        *counts.filter(~has_min_labels)
        .agg(coalesce(F.sum("holdout_good"), lit(0)), *sums.values())
        .first()
    )
    pooled = counts.filter(~has_min_labels).select(
        "stratum", *(lit(value).alias(name) for name, value in pool_result.items())
    )
    return stage(
        unpooled.withColumn("pooled", lit(False)).unionByName(
            pooled.withColumn("pooled", lit(True))
        )
    )


def _build_cutoff_levels(design_split: DataFrame, limit: RiskLimit) -> list[list[int]]:
    """Return the cutoffs for each level. A rule's design cutoff is the median of those that minimize its loss."""
    gains = np.zeros((len(RULES), 102))
    histogram = (
        design_split.select("good", posexplode("percents"))
        .groupBy("pos", "col", "good")
        .count()
    )
    for rule, percent, is_good, count in histogram.collect():
        gains[rule, :percent] += -limit.good_weight * count if is_good else count
    cutoffs_by_rule = []
    for gain in gains:
        best_cutoff = np.median(np.flatnonzero(gain == gain.max()))
        looser_cutoffs = np.linspace(100, best_cutoff, _DESIGNED_RUNG, endpoint=False)
        cutoffs = np.concatenate(
            [
                looser_cutoffs,
                np.linspace(best_cutoff, best_cutoff / 2, _RUNGS - _DESIGNED_RUNG),
            ]
        )
        cutoffs_by_rule.append(cutoffs if gain.max() > 0 else np.full(_RUNGS, 100))
    return np.stack(cutoffs_by_rule, axis=1).astype(int).tolist()


def _count_rejections_by_level(
    holdout: DataFrame, ladder: list[list[int]]
) -> DataFrame:
    """Count each stratum's good texts, and its good and bad texts rejected at each level."""

    def passes_cutoffs(cutoffs: list[int]) -> Column:
        return least(
            *(col("percents")[i] <= cutoff for i, cutoff in enumerate(cutoffs))
        ).cast("int")

    def count_rejected(condition: Column) -> Column:
        return array(
            *(
                count_if(condition & (col("rungs_passed") <= level))
                for level in range(_RUNGS)
            )
        )

    is_good = col("good")
    return (
        holdout.withColumn("rungs_passed", sum(map(passes_cutoffs, ladder)))
        .groupBy("stratum")
        .agg(
            count_if(is_good).alias("holdout_good"),
            count_rejected(is_good).alias("good_rejected"),
            count_rejected(~is_good).alias("bad_rejected"),
        )
    )


def _select_cutoff_level(
    holdout_good: int,
    good_rejected: list[int],
    bad_rejected: list[int],
    ladder: list[list[int]],
    limit: RiskLimit,
    failure_chance: float,
) -> dict:
    bounds = [0.0]
    for errors in good_rejected[1:]:
        bound = clopper_pearson_upper_bound(errors, holdout_good, failure_chance)
        if bound > limit.false_rejection:
            break
        bounds.append(bound)

    def loss(level: int) -> tuple[float, int]:
        return limit.good_weight * good_rejected[level] - bad_rejected[level], abs(
            level - _DESIGNED_RUNG
        )

    level = min(range(len(bounds)), key=loss)
    stats = {
        "holdout_good": holdout_good,
        "holdout_rejected": good_rejected[level],
        "rejection_bound": bounds[level],
    }
    return {"rung": level, "cutoffs": ladder[level], **stats}


def _select_cutoffs_per_stratum(
    batches: Iterator[pa.RecordBatch], certify: partial
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            {"stratum": counts.pop("stratum"), **certify(**counts)}
            for counts in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows)
