"""Pack training rows into NumPy blocks and aggregate split statistics with Spark for each tree level.

A split is a (feature, threshold) pair; splits are indexed in feature order. Adjacent features are grouped and
dictionary-encoded as one code per row while the block has few distinct bin combinations, so a set of one-hot columns
costs as much as a single column. The encoding is lossless: each code records its direction at every split in its group.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unwrap_udt

from flatgauge.operators.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Coalesce small partitions to about this many rows, where aggregation time matches Python task startup overhead.
TASK_ROWS = 750_000
# Flush a block once its buffered rows reach this many bytes, measured before packing.
BLOCK_BYTES = 40_000_000
# Densify vectors in chunks of about this many values.
DENSE_VALUES = 1_000_000
# Maximum number of distinct bin combinations (codes) per feature group.
MAX_CODES = 1024
# Maximum tree depth whose nodes fit in a single machine word, at one bit per node.
WORD_LEVELS = 6
# While the combined task results exceed this size, merge them in groups before collecting to the driver.
MAX_COLLECTED_BYTES = 16_000_000
MERGED_AT_ONCE = 8


class Block(NamedTuple):
    """Encoded training rows, with row codes and a code-by-split direction matrix for each feature group.

    ``draws`` holds one row of sample weights per tree, as packed bits or signed integer counts.
    ``residuals`` initially holds the labels, then one row of residuals per model being fitted.
    """

    codes: np.ndarray
    goes_left: list[np.ndarray]
    residuals: np.ndarray
    draws: np.ndarray
    errors: tuple[float, ...] = ()

    def residuals_of(self, tree_idx: int) -> np.ndarray:
        return self.residuals[tree_idx] if self.residuals.ndim > 1 else self.residuals

    def draws_of(self, tree_idx: int) -> np.ndarray:
        """Return the number of times each row is sampled for the given tree."""
        weights = self.draws[tree_idx]
        return (
            np.unpackbits(weights, count=self.codes.shape[1])
            if weights.dtype == np.uint8
            else weights
        )


class Routes(NamedTuple):
    """Split index and right child of each tree node. The left child is ``right + 1``; a leaf points to itself."""

    splits: np.ndarray
    right: np.ndarray
    depth: int


class Request(NamedTuple):
    """The nodes of a single tree to compute split statistics for."""

    tree: int
    routes: Routes
    nodes: list[int]


def packed(
    rows: DataFrame,
    thresholds: Sequence[np.ndarray],
    draws_col: Column,
    n_rows: int,
    shares: Sequence[tuple] = (),
) -> RDD:
    """Pack all (features, label) rows into an RDD of blocks. Random draws are evaluated before coalescing.

    If given, ``shares`` holds one (index, fraction) pair per tree. The tree samples the rows whose draw at that index
    is below the fraction.
    """
    n_partitions = rows.rdd.getNumPartitions()
    n_tasks = max(
        2, math.ceil(n_partitions / math.ceil(TASK_ROWS * n_partitions / n_rows))
    )
    coalesced_df = rows.select(
        unwrap_udt("features").alias("vector"), "label", draws_col.alias("draws")
    ).coalesce(n_tasks)
    pickled_df = coalesced_df.mapInArrow(
        partial(_pack_batches, thresholds, shares), "block binary"
    )
    return pickled_df.rdd.map(lambda row: cloudpickle.loads(row.block))


def _pack_batches(
    thresholds: Sequence[np.ndarray],
    shares: Sequence[tuple],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def serialize_block(chunks: list[tuple]) -> pa.RecordBatch:
        bins, labels, draws = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*chunks, strict=True)
        )
        draws = np.packbits(draws, axis=1) if draws.dtype == bool else draws
        block = (*_encode_bins(bins, thresholds), labels, np.ascontiguousarray(draws))
        return pa.record_batch({"block": [cloudpickle.dumps(block)]})

    chunks = []
    for batch in filter(len, batches):
        draws = (
            batch["draws"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
            .T
        )
        draws = np.array(
            [draws[index] < fraction for index, fraction in shares] or draws
        )
        chunks.append(
            (
                _bin_features(batch["vector"], thresholds),
                batch["label"].to_numpy().copy(),
                draws,
            )
        )
        if sum(array.nbytes for chunk in chunks for array in chunk) >= BLOCK_BYTES:
            yield serialize_block(chunks)
            chunks = []
    if chunks:
        yield serialize_block(chunks)


def feature_columns(vectors: pa.StructArray) -> np.ndarray:
    """Convert unwrapped dense or sparse vectors to a dense array of shape (n_features, n_rows)."""
    lengths = vectors.field("values").value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    feature_indices = vectors.field("indices").flatten().to_numpy().astype(np.intp)
    if len(feature_indices) < len(rows):
        sparse_indices = feature_indices
        feature_indices = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
        feature_indices[(vectors.field("type").to_numpy() == 0)[rows]] = sparse_indices
    columns = np.zeros((vectors.field("size")[0].as_py() or lengths[0], len(vectors)))
    columns.ravel()[feature_indices * len(vectors) + rows] = (
        vectors.field("values").flatten().to_numpy()
    )
    return columns


def _bin_features(
    vectors: pa.StructArray, thresholds: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the bin index (the number of thresholds below the value) for each feature and row."""
    bins = np.empty((len(thresholds), len(vectors)), np.uint8)
    chunk_size = math.ceil(DENSE_VALUES / len(thresholds))
    for start in range(0, len(vectors), chunk_size):
        columns = feature_columns(vectors.slice(start, chunk_size))
        if not np.isfinite(columns).all():
            raise ValueError("Features must not be NaN or infinite")
        for feature_bins, column, bin_edges in zip(
            bins[:, start : start + chunk_size], columns, thresholds, strict=True
        ):
            np.add.reduce(
                (column > bin_edges[:, None]).view(np.uint8), axis=0, out=feature_bins
            )
    return bins


def _encode_bins(
    bins: np.ndarray, thresholds: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Dictionary-encode groups of adjacent features, returning each group's row codes and split directions.

    When a feature is added to a group, each existing code is reused for its lowest bin, so rows in bin 0 can be skipped.
    """

    def create_group() -> tuple:
        return (
            np.zeros(bins.shape[1], np.uint16),
            np.empty((1, 0), bool),
            np.array([bins.shape[1]]),
        )

    def try_add_feature(group: tuple, column: np.ndarray, n_bins: int) -> tuple | None:
        (codes, goes_left, code_counts), rows = group, np.flatnonzero(column > 0)
        pair_indices = codes.take(rows).astype(np.intp) * n_bins + column.take(rows)
        counts = np.bincount(pair_indices, minlength=len(code_counts) * n_bins).reshape(
            -1, n_bins
        )
        counts[:, 0] = code_counts - counts.sum(axis=1)
        code_idx, bin_idx = np.nonzero(counts)
        if len(code_idx) > MAX_CODES:
            return None
        sort_order = np.argsort(np.diff(code_idx, prepend=-1) == 0, kind="stable")
        code_idx = code_idx[sort_order]
        bin_idx = bin_idx[sort_order]
        code_lookup = np.zeros(counts.shape, np.uint16)
        code_lookup[code_idx, bin_idx] = np.arange(len(code_idx))
        codes[rows] = code_lookup.take(pair_indices)
        return (
            codes,
            np.hstack([goes_left[code_idx], bin_idx[:, None] <= np.arange(n_bins - 1)]),
            counts[code_idx, bin_idx],
        )

    groups = [create_group()]
    for column, bin_edges in zip(bins, thresholds, strict=True):
        if extended_group := try_add_feature(groups[-1], column, len(bin_edges) + 1):
            groups[-1] = extended_group
        else:
            groups.append(try_add_feature(create_group(), column, len(bin_edges) + 1))
    return np.array([codes for codes, _, _ in groups]), [
        goes_left for _, goes_left, _ in groups
    ]


def _build_split_directions(block: Block) -> np.ndarray:
    """Build a split-by-code matrix where True means go left. The last row is an all-False sentinel for leaves."""
    end_offsets = _group_end_offsets(block)
    directions = np.zeros((end_offsets[-1] + 1, MAX_CODES), bool)
    for end, goes_left in zip(end_offsets, block.goes_left, strict=True):
        directions[end - goes_left.shape[1] : end, : len(goes_left)] = goes_left.T
    return directions


def _group_end_offsets(block: Block) -> np.ndarray:
    return np.cumsum([goes_left.shape[1] for goes_left in block.goes_left])


def _compute_node_bitmasks(
    block: Block, directions: np.ndarray, routing: Routes, nodes: Sequence[int]
) -> np.ndarray:
    """Return a bitmask per row marking which of ``nodes`` it reaches, or 0 if none.

    No node in ``nodes`` may be a descendant of another. Each code masks out the nodes made unreachable by its group's
    splits, so a row needs one lookup per group regardless of node depth. See Lucchese et al., "QuickScorer" (2015).
    """
    subtree_masks = np.zeros(
        len(routing.right), np.min_scalar_type(2 ** len(nodes) - 1)
    )
    subtree_masks[nodes] = 1 << np.arange(len(nodes), dtype=subtree_masks.dtype)
    ancestors = []
    for node in reversed(np.flatnonzero(routing.splits[: max(nodes)] >= 0).tolist()):
        if (
            mask := subtree_masks[routing.right[node]]
            | subtree_masks[routing.right[node] + 1]
        ):
            subtree_masks[node] = mask
            ancestors.append(node)
    splits = routing.splits[ancestors]
    right = routing.right[ancestors][:, None]
    reachable_masks = ~np.where(
        directions[splits], subtree_masks[right], subtree_masks[right + 1]
    )
    groups = np.searchsorted(_group_end_offsets(block), splits, side="right")
    row_masks = np.full(block.codes.shape[1], subtree_masks[0])
    for group in set(groups.tolist()):
        row_masks &= np.bitwise_and.reduce(reachable_masks[groups == group]).take(
            block.codes[group], mode="wrap"
        )
    return row_masks


def _assign_rows_to_nodes(
    block: Block, directions: np.ndarray, routing: Routes, rows: np.ndarray
) -> np.ndarray:
    """Return the leaf node index for each of the given rows.

    The first ``WORD_LEVELS`` levels are resolved by ``_compute_node_bitmasks``; the rest are traversed level by level.
    """
    frontier = np.zeros(1, np.intp)
    for _ in range(min(routing.depth, WORD_LEVELS)):
        frontier = np.concatenate(
            [
                routing.right[frontier],
                routing.right[frontier[routing.splits[frontier] >= 0]] + 1,
            ]
        )
    nodes = frontier.take(
        np.bitwise_count(
            _compute_node_bitmasks(block, directions, routing, frontier).take(rows) - 1
        )
    )
    if routing.depth <= WORD_LEVELS:
        return nodes
    code_offsets = (
        np.searchsorted(_group_end_offsets(block), routing.splits, side="right")
        * block.codes.shape[1]
    )
    children = (
        routing.right.astype(np.min_scalar_type(len(routing.right)))[:, None]
        + directions[routing.splits]
    )
    for _ in range(WORD_LEVELS, routing.depth):
        codes = block.codes.take(code_offsets.take(nodes) + rows)
        nodes *= MAX_CODES
        nodes += codes
        nodes[:] = children.take(nodes)
    return nodes


def _select_sampled_rows(
    block: Block, directions: np.ndarray, request: Request, is_sampled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of sampled rows in the requested nodes, and each row's node position in ``request.nodes``."""
    _, routing, nodes = request
    if len(nodes) <= 2**WORD_LEVELS:
        row_masks = _compute_node_bitmasks(block, directions, routing, nodes)
        rows = np.flatnonzero(is_sampled & (row_masks > 0))
        return rows, np.bitwise_count(row_masks.take(rows) - 1).astype(np.intp)
    rows = np.flatnonzero(is_sampled)
    node_positions = np.full(len(routing.right), -1)
    node_positions[nodes] = np.arange(len(nodes))
    node_positions = node_positions.take(
        _assign_rows_to_nodes(block, directions, routing, rows)
    )
    selected_indices = np.flatnonzero(node_positions >= 0)
    return rows.take(selected_indices), node_positions.take(selected_indices)


def _compute_tree_stats(
    block: Block,
    directions: np.ndarray,
    split_matrices: Sequence[np.ndarray],
    request: Request,
) -> np.ndarray:
    weights = block.draws_of(request.tree)
    left_stats = []
    rows, node_positions = _select_sampled_rows(block, directions, request, weights > 0)
    counts = weights.take(rows).astype(float)
    residuals = block.residuals_of(request.tree).take(rows)
    # Pack the residual and its square into one complex number to accumulate both in a single operation.
    moments = np.empty(len(rows), complex)
    hist_indices = np.empty(len(rows), np.intp)
    np.multiply(counts, residuals, out=moments.real)
    np.multiply(counts, np.square(residuals, out=residuals), out=moments.imag)
    for codes, goes_left in zip(block.codes, split_matrices, strict=True):
        np.multiply(node_positions, len(goes_left), out=hist_indices)
        hist_indices += codes.take(rows, mode="wrap")
        count_hist, moment_hist = (
            np.zeros((len(request.nodes), len(goes_left)), dtype)
            for dtype in (float, complex)
        )
        np.add.at(count_hist.ravel(), hist_indices, counts)
        np.add.at(moment_hist.ravel(), hist_indices, moments)
        histograms = np.array([count_hist, moment_hist.real, moment_hist.imag])
        left_stats.append(histograms @ goes_left)
    return np.concatenate([*left_stats, histograms.sum(axis=2, keepdims=True)], axis=2)


def _compute_block_stats(requests: Sequence[Request], block: Block) -> np.ndarray:
    directions = _build_split_directions(block)
    split_matrices = [goes_left.astype(float) for goes_left in block.goes_left]
    return np.concatenate(
        [
            _compute_tree_stats(block, directions, split_matrices, request)
            for request in requests
        ],
        axis=1,
    )


def estimate_stats_bytes(n_nodes: int, n_splits: int) -> int:
    return 24 * n_nodes * (n_splits + 1)


def left_sums(
    blocks: RDD, requests: Sequence[Request], n_splits: int
) -> list[np.ndarray]:
    """Compute the count, sum and sum of squares of the sampled residuals for each requested node.

    Each node has one entry for the left side of each split, followed by the node total. All requests are computed in a
    single pass over the blocks.
    """
    end_offsets = np.cumsum([len(request.nodes) for request in requests])
    return np.split(
        _total(
            blocks,
            partial(_compute_block_stats, requests),
            estimate_stats_bytes(end_offsets[-1], n_splits),
        ),
        end_offsets[:-1],
        axis=1,
    )


def _total(
    blocks: RDD, compute_stats: Callable[[Block], np.ndarray], n_bytes: int
) -> np.ndarray:
    """Sum per-block statistics in partition order, so the result does not depend on task completion order."""

    def sum_partition(index: int, partition: Iterable[tuple]) -> list[tuple]:
        return [(index, sum(compute_stats(Block(*block)) for block in partition))]

    def sum_in_order(indexed_sums: Iterable[tuple]) -> np.ndarray:
        return sum(
            partial_sum
            for _, partial_sum in sorted(indexed_sums, key=lambda pair: pair[0])
        )

    partial_sums = blocks.mapPartitionsWithIndex(sum_partition)
    while (
        n_partitions := partial_sums.getNumPartitions()
    ) > 1 and n_partitions * n_bytes > MAX_COLLECTED_BYTES:
        grouped_sums = partial_sums.groupBy(
            lambda pair: pair[0] // MERGED_AT_ONCE,
            math.ceil(n_partitions / MERGED_AT_ONCE),
        )
        partial_sums = grouped_sums.mapValues(sum_in_order)
    total = sum_in_order(partial_sums.collect())
    partial_sums.cleanShuffleDependencies()
    return total


def update_residuals(blocks: RDD, trees: Sequence[tuple[Routes, np.ndarray]]) -> RDD:
    """Return the blocks for the next boosting round.

    Subtract leaf predictions from each model's residuals, record the squared errors and drop the used sample weights.
    """

    def update_block(fields: tuple) -> tuple:
        block = Block(*fields)
        directions = _build_split_directions(block)
        rows = np.arange(block.codes.shape[1])
        residuals = np.empty((len(trees), len(rows)))
        for tree_idx, (routing, predictions) in enumerate(trees):
            residuals[tree_idx] = block.residuals_of(tree_idx) - predictions.take(
                _assign_rows_to_nodes(block, directions, routing, rows)
            )
        errors = (*block.errors, *np.square(residuals).sum(axis=1).tolist())
        return (
            block.codes,
            block.goes_left,
            residuals,
            block.draws[len(trees) :],
            errors,
        )

    return blocks.map(update_block)


def sum_squared_errors(blocks: RDD, n_trees: int) -> np.ndarray:
    """Return the sum of squared residuals after each boosted tree, over all rows including unsampled ones."""
    return _total(blocks, lambda block: np.array(block.errors), 8 * n_trees)
