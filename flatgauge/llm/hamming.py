"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments, each indexed in its own hash table. If the sum of the search radii plus the number
of segments exceeds the distance, any two fingerprints within that distance are within the radius in at least one
segment. Each fingerprint therefore probes a small Hamming ball around each of its segments, and the resulting
candidates are verified on all 64 bits.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
)

from flatgauge.frames import union_all
from flatgauge.llm.arrays import (
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from flatgauge.operators.linking import union_find
from flatgauge.sources.scratch import stage

MAX_DISTANCE = 12
# To limit skew, larger buckets are split into tiles of about this many entries and distributed across tasks.
TILE_ENTRIES = 1024

_PAIR_BATCH_SIZE = 1 << 20
# Shuffling one lookup costs about as much as verifying this many candidates.
_LOOKUP_COST = 100


class Segment(NamedTuple):
    shift: int
    bits: int
    radius: int

    def ball(self) -> list[int]:
        """Return the XOR masks that flip up to ``radius`` bits."""
        bit_combinations = (
            bits
            for count in range(self.radius + 1)
            for bits in combinations(range(self.bits), count)
        )
        return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def build_segments(count: int, distance: int) -> list[Segment]:
    """Build near-equal segments with the smallest radii that find every pair. Requires ``count <= distance + 1``."""
    widths = [len(range(index, 64, count)) for index in range(count)]
    radii = [len(range(index, distance + 1, count)) - 1 for index in range(count)]
    return [
        Segment(sum(widths[:index]), widths[index], radii[index])
        for index in range(count)
    ]


def choose_optimal_segments(n_fingerprints: int, distance: int) -> list[Segment]:
    """Choose the segmentation with the lowest estimated cost. Every choice finds the same links.

    Larger inputs favor longer segments and larger radii. Segments stay long enough for a search radius of 1, because
    near-duplicates would skew the buckets of shorter ones.
    """

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            math.comb(segment.bits, n_flips)
            * (_LOOKUP_COST + n_fingerprints / 2**segment.bits)
            for segment in segments
            for n_flips in range(segment.radius + 1)
        )

    return min(
        (
            build_segments(count, distance)
            for count in range(2, max(distance // 2, 1) + 2)
        ),
        key=estimate_cost,
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    distance: int,
    segments: list[Segment] | None = None,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Return edges (a, b) that connect distinct ``fingerprint`` values within ``distance`` of each other.

    The edges give the same connected components as the full set of matching pairs. Instead of emitting every pair, a
    task emits one edge from each fingerprint to the minimum of its local component, so the edge count grows linearly
    with the size of a near-duplicate cluster.
    """
    if not 1 <= distance <= MAX_DISTANCE:
        raise ValueError(f"The distance is 1 to {MAX_DISTANCE} bits")
    entries, lookups = [], []
    for index, segment in enumerate(
        segments or choose_optimal_segments(fingerprints.count(), distance)
    ):
        segment_value = shiftrightunsigned("fingerprint", segment.shift).bitwiseAND(
            (1 << segment.bits) - 1
        )
        table = fingerprints.select(
            "fingerprint", (segment_value + (index << 32)).alias("bucket")
        )
        probe_bucket = col("bucket").bitwiseXOR(col("flips"))
        probes = table.withColumn("flips", explode(lit(np.array(segment.ball()))))
        entries.append(table)
        # Hamming distance is symmetric, so only the higher of two buckets needs to probe the other.
        lookups.append(
            probes.filter(probe_bucket <= col("bucket")).select(
                "fingerprint", probe_bucket.alias("bucket")
            )
        )
    entries, lookups = union_all(entries), union_all(lookups)

    tile_counts = entries.groupBy("bucket").agg(
        ceil(F.count("*") / tile_entries).cast("int").alias("tiles")
    )
    skewed_buckets = stage(tile_counts.filter(col("tiles") > 1))
    n_tiles = coalesce("tiles", lit(1))
    entry_tile = pmod(F.hash("fingerprint"), n_tiles)
    lookup_tiles = explode(sequence(lit(0), n_tiles - 1))
    tiled = union_all(
        side.join(skewed_buckets, "bucket", "left").select(
            "bucket",
            tile.alias("tile"),
            lit(is_lookup).alias("is_lookup"),
            "fingerprint",
        )
        for side, tile, is_lookup in (
            (entries, entry_tile, False),
            (lookups, lookup_tiles, True),
        )
    )
    ordered = tiled.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "is_lookup"
    )
    return ordered.mapInArrow(
        partial(_verify_candidate_pairs, distance=distance), "a long, b long"
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Check the Hamming distance of candidate pairs and yield spanning edges for each batch.

    Each tile's entries must precede its lookups. Only the last tile's entries are carried over to the next batch.
    """
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        values, is_lookup = rows["fingerprint"].to_numpy(), rows["is_lookup"].to_numpy(
            zero_copy_only=False
        )
        starts, lengths = find_runs(rows["bucket"].to_numpy(), rows["tile"].to_numpy())
        n_entries = np.diff(lengths_to_offsets(~is_lookup)[lengths_to_offsets(lengths)])
        carryover = [rows.slice(starts[-1], n_entries[-1])]

        lookups, entry_starts, counts = values[is_lookup], *(
            per_tile.repeat(lengths)[is_lookup] for per_tile in (starts, n_entries)
        )
        edges = np.empty((2, 0), np.int64)
        for chunk in iter_chunks(counts, _PAIR_BATCH_SIZE):
            pairs = np.stack(
                [
                    lookups[chunk].repeat(counts[chunk]),
                    values[concat_ranges(entry_starts[chunk], counts[chunk])],
                ]
            )
            pair_distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            edges = np.stack(
                union_find(
                    np.hstack(
                        [
                            edges,
                            pairs[
                                :, (pair_distances > 0) & (pair_distances <= distance)
                            ],
                        ]
                    )
                )
            )
        yield pa.record_batch(list(edges[:, edges[0] != edges[1]]), ["a", "b"])
