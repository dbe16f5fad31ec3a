"""Seeded sampling of split thresholds, rows and features for gradient boosting.

Sampling matches MLlib's, so the same settings and seed give the same model whichever trainer the table size selects.
"""

import struct
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, rand, unwrap_udt

from flatgauge.models.blocks import feature_columns

# Approximate sample size for the quantiles used as candidate thresholds. Trees are still trained on all rows.
THRESHOLD_SAMPLE_ROWS = 10_000


def _to_int32(value: int) -> int:
    return (value + 2**31) % 2**32 - 2**31


def _murmur3(value: int, state: int) -> int:
    def rotate_left(word: int, bits: int) -> int:
        return sum(divmod(word % 2**32 << bits, 2**32))

    for word in struct.unpack("<2I", struct.pack(">q", value)):
        state = (
            rotate_left(state ^ rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        )
    state = state % 2**32 ^ 8
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state


def _xorshift(seed: int) -> Iterator[int]:
    low_bits = _murmur3(seed, 0x3C074A61)
    state = _murmur3(seed, low_bits) << 32 | low_bits
    while True:
        state ^= (state << 21) % 2**64
        state ^= state >> 35
        state ^= (state << 4) % 2**64
        yield state


def _lcg(seed: int) -> Iterator[int]:
    state = seed ^ 0x5DEECE66D
    while True:
        state = (state * 0x5DEECE66D + 11) % 2**48
        yield _to_int32(state >> 16)


def sample_feature_subsets(
    n_features: int, subset_size: int, seed: int
) -> Iterator[list[int]]:
    """Yield a reservoir sample of feature indices for each successive tree node."""
    seeds = _lcg(seed)
    while True:
        subset = list(range(subset_size))
        rng = _xorshift((next(seeds) << 32) + next(seeds))
        for feature in range(subset_size, n_features):
            random_value = ((next(rng) % 2**26 << 27) + next(rng) % 2**27) / 2**53
            if (index := int(random_value * (feature + 1))) < subset_size:
                subset[index] = feature
        yield subset


def row_random_values(rounds: int, seed: int) -> list[Column]:
    """Return a uniform [0, 1) column per boosting round. Rows with a value below the subsampling rate are sampled."""
    return [rand(seed + index + 1) for index in range(rounds)]


def row_sample_mask(rounds: int, fraction: float, seed: int) -> Column:
    """Return a boolean array column indicating whether the row is in each tree's sample."""
    return array(
        *(random_value < fraction for random_value in row_random_values(rounds, seed))
    )


def candidate_thresholds(
    df: DataFrame, n_rows: int, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Return ascending thresholds that divide each feature into approximately equal-frequency bins."""
    spark = df.sparkSession
    features_jdf = df.select("features")._jdf
    fraction = min(1.0, max(THRESHOLD_SAMPLE_ROWS, max_bins**2) / n_rows)
    sampled_rdd = features_jdf.javaRDD().sample(
        False, fraction, _to_int32(next(_xorshift(seed)))
    )
    sampled_df = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, features_jdf.schema()), spark
    )
    columns = feature_columns(
        sampled_df.select(unwrap_udt("features")).toArrow().column(0).combine_chunks()
    )
    return [
        _compute_feature_thresholds(column, fraction * n_rows, max_bins)
        for column in columns
    ]


def _compute_feature_thresholds(
    sample: np.ndarray, expected_size: float, max_bins: int
) -> np.ndarray:
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_size - counts.sum()) > 0.5:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    thresholds = []
    cumulative_counts = np.cumsum(counts).tolist()
    target = stride = expected_size / max_bins
    for midpoint, prev_count, next_count in zip(
        midpoints, cumulative_counts[:-1], cumulative_counts[1:], strict=True
    ):
        if abs(prev_count - target) < abs(next_count - target):
            thresholds.append(midpoint)
            target += stride
    return np.array(thresholds)
