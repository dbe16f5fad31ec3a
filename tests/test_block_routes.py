"""Tests for assigning packed rows to tree nodes. All rows and trees are synthetic."""

import numpy as np
import pytest

from flatgauge.models import blocks

N_FEATURES, N_CUTS, N_ROWS = 6, 7, 3_000


class AccessCountingCodes(np.ndarray):
    visits = 0

    def take(self, *args, **kwargs):
        self.visits += 1
        return np.asarray(self).take(*args, **kwargs)

    def __getitem__(self, group):
        self.visits += 1
        return np.asarray(self)[group]


@pytest.mark.parametrize("depth", [0, 1, 6, 9])
def test_first_six_levels_use_one_lookup_per_group(depth):
    rng = np.random.default_rng(depth)
    bins = rng.integers(N_CUTS + 1, size=(N_FEATURES, N_ROWS), dtype=np.uint8)
    nodes = np.arange(2 ** (depth + 1) - 1)
    is_leaf = (nodes >= 2**depth - 1) | ((nodes == 5) & (depth > 6))
    splits = np.where(is_leaf, -1, rng.integers(N_FEATURES * N_CUTS, size=len(nodes)))
    routing = blocks.Routes(splits, np.where(is_leaf, nodes, 2 * nodes + 1), depth)
    row_indices = np.arange(N_ROWS)
    expected = np.zeros(N_ROWS, int)
    for _ in range(depth):
        feature, threshold = np.divmod(splits[expected], N_CUTS)
        expected = routing.right[expected] + (
            ~is_leaf[expected] & (bins[feature, row_indices] <= threshold)
        )

    codes, goes_left = blocks._encode_bins(bins, [np.arange(N_CUTS)] * N_FEATURES)
    block = blocks.Block(codes.view(AccessCountingCodes), goes_left, None, None)
    assert (
        blocks._assign_rows_to_nodes(
            block, blocks._build_split_directions(block), routing, row_indices
        )
        == expected
    ).all()
    assert block.codes.visits <= len(goes_left) + max(depth - 6, 0)
