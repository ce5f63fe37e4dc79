"""Test that tree traversal tracks rows individually only when they diverge from the block's majority path."""

import numpy as np

from levelcast.models.histograms import LEAF, Level, _build_split_arrays, descend


def test_descend_tracks_only_rows_diverging_from_majority_path():
    bin_codes = np.zeros((2, 1000), np.uint8)
    bin_codes[0, [3, 4, 5]], bin_codes[1, 2:] = 2, 2
    sample_mask = np.arange(1000) != 4
    levels = [
        Level(np.array([0]), np.array([0]), None),
        Level(np.array([1, LEAF]), np.array([0, 1]), None),
    ]
    majority_node, divergent_rows, nodes = descend(
        bin_codes, sample_mask, [_build_split_arrays(level, 2) for level in levels]
    )
    assert majority_node == 1
    assert dict(zip(divergent_rows.tolist(), nodes.tolist(), strict=True)) == {
        0: 0,
        1: 0,
        3: LEAF,
        5: LEAF,
    }
    assert sample_mask.sum() == 999
