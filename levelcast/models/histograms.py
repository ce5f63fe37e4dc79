"""Level-wise training of Gini decision trees, with one Spark job per level across all trees.

Rows are binned once and stored in blocks, at about a byte per feature. In each job the tasks build
class histograms per node, feature and bin, Spark aggregates them by tree, and only the chosen splits
reach the driver. No state is stored per row and tree: the bootstrap sample is regenerated from its
seed, and node membership is recomputed as bitsets from the existing splits.

Only the smaller child of each split is counted. Its sibling's histogram is derived by subtraction
from the parent's, which is materialized between jobs. If a child holds most of a block, the block's
other rows are counted instead and subtracted from the block totals.
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.session import TASK_ROWS
from levelcast.settings import ForestSettings
from levelcast.sources.scratch import materialize, scratch_scope

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = -1

# Sized so that a block's working arrays fit in the CPU cache.
BLOCK_ROWS = 50_000

# As in MLlib, bin edges are quantiles of a sample of at least this many rows. Splits are chosen from all rows.
_EDGE_ROWS = 10_000

# Number of Arrow batches combined into one record per block before the shuffle.
_BATCHES_AT_ONCE = 50

# Maximum histogram cells per task. A level that exceeds this is split across several jobs.
_JOB_CELLS = 40_000_000

# Trees per batch when computing a block's totals, which takes one byte per row and tree.
_TREES_AT_ONCE = 320

# Tree and row batch sizes for building a block's histograms. Larger batches would not fit in the CPU cache.
_TREES_TOGETHER = 16
_ROWS_AT_ONCE = 4096

# Maximum number of bin combinations for features that share a joint histogram.
_JOINT_BINS = 64

# Lookup table from a uniform 16-bit integer to a Poisson(1) bootstrap weight.
_DRAWS = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)
_FIRST_DRAWN = int(np.argmax(_DRAWS > 0))

# Number of bootstrap weights that can be summed in a uint8 without overflow.
_BYTE_TERMS = 255 // int(_DRAWS.max())

_LEVELS = "tree int, feature array<bigint>, last_left array<bigint>, sides array<bigint>, counts binary"

# Per node: split feature, highest code that goes left, and left child index. The right child is the next index.
SplitArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Level:
    """A tree's nodes at one depth. The next level holds the left and right child of each split node, in order.

    ``sides`` counts sampled rows by node, side and class. Bins up to ``last_left`` go left, as do all rows of a leaf.
    """

    feature: np.ndarray
    last_left: np.ndarray
    sides: np.ndarray

    @property
    def children(self) -> np.ndarray:
        """The class counts of the next level's nodes."""
        return self.sides[self.feature != LEAF].reshape(-1, 2)

    @property
    def smaller(self) -> np.ndarray:
        """A mask over the next level that selects the sibling with fewer rows from each pair."""
        sizes = self.children.sum(axis=1).reshape(-1, 2)
        return (sizes.argmin(axis=1, keepdims=True) == [0, 1]).ravel()

    @classmethod
    def joined(cls, levels: Sequence["Level"]) -> "Level":
        """Concatenate levels from several trees into one."""
        return cls(
            *map(
                np.concatenate,
                zip(
                    *((level.feature, level.last_left, level.sides) for level in levels)
                ),
            )
        )


@dataclass(frozen=True)
class Binning:
    """Ascending bin ``edges`` per feature, and the fraction of rows (``shares``) in each bin of the first feature."""

    edges: list[np.ndarray]
    shares: np.ndarray

    @property
    def bins(self) -> int:
        return max(2, *(len(feature_edges) + 1 for feature_edges in self.edges))


def find_binning(
    train_df: DataFrame,
    num_rows: int,
    settings: ForestSettings,
    features: Sequence[str],
) -> Binning:
    """Compute approximately equal-frequency bins from a sample of the training rows."""
    sample_size = max(_EDGE_ROWS, settings.max_bins**2)
    sample_df = train_df.filter(
        f"pmod(xxhash64({settings.seed}, time, station_id), {num_rows}) < {sample_size}"
    )
    edges = []
    columns = [
        column.to_numpy() for column in sample_df.select(*features).toArrow().columns
    ]
    for column in columns:
        values, counts = np.unique(column, return_counts=True)
        midpoints = (values[:-1] + values[1:]) / 2
        cum_counts = np.cumsum(counts)[:-1]
        if len(values) > settings.max_bins:
            edge_indices = [-1]
            # Rebalance the remaining rows after each edge, so that a frequent value takes only one bin.
            for bins_left in range(settings.max_bins, 1, -1):
                num_binned = (
                    cum_counts[edge_indices[-1]] if edge_indices[-1] >= 0 else 0
                )
                index = (
                    np.searchsorted(
                        cum_counts,
                        num_binned + (len(column) - num_binned) / bins_left,
                        "right",
                    )
                    - 1
                )
                edge_indices.append(
                    min(max(index, edge_indices[-1] + 1), len(cum_counts) - 1)
                )
            midpoints = midpoints[np.unique(edge_indices[1:])]
        edges.append(midpoints)
    bin_sizes = np.bincount(np.searchsorted(edges[0], columns[0]), minlength=1) + 1
    return Binning(edges, bin_sizes / bin_sizes.sum())


def grow_trees(
    train_df: DataFrame,
    num_rows: int,
    settings: ForestSettings,
    features: Sequence[str],
    binning: Binning,
) -> list[list[Level]]:
    """Grow each tree on its own bootstrap sample of all ``num_rows`` training rows and return its levels."""
    trees, layout, parents = (
        [[] for _ in range(settings.trees)],
        _HistogramLayout(binning),
        None,
    )
    with scratch_scope():
        blocks = _with_totals(
            _binned_blocks(train_df, num_rows, features, binning), settings, layout
        )
        for _ in range(max(settings.max_depth, 1)):
            jobs, job_cells = [], math.inf
            for tree, levels in enumerate(trees):
                if tree_cells := _histogram_nodes(levels) * layout.cells:
                    if job_cells + tree_cells > _JOB_CELLS:
                        jobs, job_cells = [*jobs, {}], 0
                    jobs[-1][tree] = levels
                    job_cells += tree_cells
            if not jobs:
                break
            parents = reduce(
                DataFrame.union,
                [
                    _grow_next_levels(blocks, parents, job, settings, layout)
                    for job in jobs
                ],
            )
            for tree, *fields in zip(
                *parents.drop("counts").toArrow().columns, strict=True
            ):
                feature, last_left, sides = (
                    field.values.to_numpy() for field in fields
                )
                trees[tree.as_py()].append(
                    Level(feature, last_left, sides.reshape(-1, 2, 2))
                )
    return trees


def impurity(counts: np.ndarray) -> np.ndarray:
    """Return the Gini impurity times the row count, given the two class counts along the last axis."""
    return (
        2.0
        * counts[..., 0]
        * counts[..., 1]
        / np.maximum(counts[..., 0] + counts[..., 1], 1)
    )


def descend(
    codes: np.ndarray,
    row_mask: np.ndarray,
    splits: Sequence[SplitArrays],
    root: int = 0,
) -> tuple[int, np.ndarray, np.ndarray]:
    """Route the rows in ``row_mask`` through a tree, given their feature-major ``codes``.

    Returns the node at the end of the majority path, the indices of the rows that leave that path, and
    their nodes. The majority path is evaluated a whole column at a time, which is far cheaper than row by row.
    """
    majority_node = root
    on_path = row_mask
    num_rows = np.count_nonzero(row_mask)
    exit_depth = np.zeros(len(row_mask), np.min_scalar_type(len(splits)))
    offsets = [0]
    siblings = []
    for feature, last_left, left_child in splits:
        right = codes[feature[majority_node]] > last_left[majority_node]
        right &= on_path
        num_on_path = num_rows - offsets[-1]
        num_right = np.count_nonzero(right)
        side = int(2 * num_right > num_on_path)
        first_child = int(left_child[majority_node])
        on_path = right if side else on_path ^ right
        majority_node = first_child + side
        exit_depth += on_path.view(np.uint8)
        offsets.append(offsets[-1] + min(num_right, num_on_path - num_right))
        siblings.append(first_child + 1 - side)

    [off_path_rows] = (row_mask ^ on_path).nonzero()
    off_path_rows = _gather(
        off_path_rows, _gather(exit_depth, off_path_rows).argsort(kind="stable")
    )
    nodes = np.empty_like(off_path_rows)
    for (feature, last_left, left_child), start, end, sibling in zip(
        splits, offsets, offsets[1:], siblings
    ):
        if start:
            active_nodes = nodes[:start]
            indices = _gather(feature, active_nodes)
            indices *= len(row_mask)
            indices += off_path_rows[:start]
            np.add(
                _gather(left_child, active_nodes),
                _gather(codes, indices) > _gather(last_left, active_nodes),
                out=active_nodes,
            )
        nodes[start:end] = sibling
    return majority_node, off_path_rows, nodes


class _HistogramLayout:
    """The layout of a node's histogram as a flat array of ``cells``, by feature group, bin combination and class.

    Flags have few enough bins to share a group, so a row is counted once for all of them.
    """

    def __init__(self, binning: Binning):
        self.bins = binning.bins
        self.sizes = np.array([len(edges) + 1 for edges in binning.edges])
        self.groups = []
        for feature in self.sizes.argsort(kind="stable").tolist():
            if (
                not self.groups
                or self.sizes[[*self.groups[-1], feature]].prod() > _JOINT_BINS
            ):
                self.groups.append([])
            self.groups[-1].append(feature)
        *self.starts, self.cells = np.cumsum(
            [0, *(2 * self.sizes[group].prod() for group in self.groups)]
        ).tolist()
        self.first_edge = np.cumsum([0, *(self.sizes - 1)])

    def codes(self, binned: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Return each row's histogram cell index for each feature group."""
        codes = np.zeros(
            (len(self.groups), len(target)), np.min_scalar_type(self.cells)
        )
        for group_codes, group in zip(codes, self.groups, strict=True):
            for feature in group:
                group_codes *= int(self.sizes[feature])
                group_codes += binned[feature]
        return np.add(
            (2 * codes + target).T, np.array(self.starts, codes.dtype), order="C"
        )

    def by_feature(self, counts: np.ndarray) -> np.ndarray:
        """Marginalize the joint ``counts`` into an array indexed by feature, node and code (``2 * bin + class``)."""
        marginals = np.zeros((len(self.sizes), len(counts), self.bins, 2), counts.dtype)
        for group, joint in zip(
            self.groups, np.split(counts, self.starts[1:], axis=1), strict=True
        ):
            for feature in group:
                joint = joint.reshape(len(counts), self.sizes[feature], -1, 2)
                marginals[feature, :, : self.sizes[feature]], joint = np.einsum(
                    "nbrc->nbc", joint
                ), joint.sum(axis=1)
        return marginals.reshape(len(self.sizes), len(counts), -1)


class _TreeSplits:
    """The splits of a batch of equal-depth ``trees``, down to the nodes whose histograms are built next."""

    def __init__(self, trees: Mapping[int, Sequence[Level]], layout: _HistogramLayout):
        levels = [
            Level.joined(same_depth) for same_depth in zip(*trees.values(), strict=True)
        ]
        splits = [_build_split_arrays(level, layout.bins) for level in levels]
        # Per node: the index of its split edge across all features, and its left child.
        self.steps = [
            np.int32([layout.first_edge[feature] + last // 2, child])
            for feature, last, child in splits
        ]
        self.trees = list(trees)
        self.counted = levels[-1].smaller if levels else None
        self.nodes = [_histogram_nodes(tree_levels) for tree_levels in trees.values()]
        self.owners = np.repeat(np.arange(len(trees)), self.nodes)


class _Block:
    """A block of rows: their histogram ``codes`` and, for each bin edge, a bitset of the rows ``above`` it."""

    def __init__(self, row: Mapping[str, Any], layout: _HistogramLayout, seed: int):
        self.number = row["block"]
        self.size = row["size"]
        self.layout = layout
        self.seed = seed
        cells = np.frombuffer(
            row["cells"], np.min_scalar_type(layout.bins - 1)
        ).reshape(-1, self.size)
        self.codes = layout.codes(cells[:-1], cells[-1])
        all_edges = (
            np.arange(size - 1, dtype=cells.dtype)[:, None] for size in layout.sizes
        )
        self.above = np.concatenate(
            [_pack_bits(binned > edges) for binned, edges in zip(cells, all_edges)]
        )

    def totals(self, trees: Sequence[int]) -> np.ndarray:
        """Return the bootstrap-weighted histogram of the whole block, by tree and cell."""
        weights = np.stack(
            [_gather(_DRAWS, self._dice(tree)) for tree in trees]
        ).T.copy()
        weight_sums = _sum_draws(weights)
        totals = np.zeros((self.layout.cells, len(trees)), np.int32)
        for codes, group_totals in zip(
            self.codes.T.copy(), np.split(totals, self.layout.starts[1:]), strict=True
        ):
            sizes = np.bincount(codes)
            order = codes.argsort(kind="stable")
            most_frequent_code = sizes.argmax()
            distinct_codes = np.flatnonzero(sizes)
            for code, rows in zip(
                distinct_codes, np.split(order, sizes[distinct_codes].cumsum())
            ):
                if code != most_frequent_code:
                    totals[code] = _sum_draws(weights.take(rows, axis=0))
            totals[most_frequent_code] = weight_sums - group_totals.sum(axis=0)
        return totals.T

    def count(
        self, splits: _TreeSplits, totals: np.ndarray, counts: np.ndarray
    ) -> None:
        """Add this block's histograms for the nodes selected by ``splits`` to ``counts``, by node and cell."""
        if not splits.steps:
            counts += totals
            return
        random_values = np.stack([self._dice(tree) for tree in splits.trees])
        in_bag = _pack_bits(random_values >= _FIRST_DRAWN)
        nodes, members = self._members(splits, in_bag)
        tree_indices = splits.owners[nodes]
        # Counting a node or subtracting its complement gives the same result, so a sample is enough to choose.
        node_sizes, bag_sizes = (
            np.bitwise_count(bitsets[:, ::8]).sum(axis=1)
            for bitsets in (members, in_bag)
        )
        use_complement = 2 * node_sizes > bag_sizes[tree_indices]
        members[use_complement] ^= in_bag[tree_indices[use_complement]]
        counts[nodes[use_complement]] += totals[tree_indices[use_complement]]

        rows, sizes = _set_bits(members)
        weights = _gather(
            _DRAWS,
            _gather(random_values, np.repeat(tree_indices * self.size, sizes) + rows),
        )
        signed_weights = (
            np.repeat(np.where(use_complement, np.int32(-1), np.int32(1)), sizes)
            * weights
        )
        cell_offsets = np.repeat(nodes * self.layout.cells, sizes)
        num_groups = self.codes.shape[1]
        for start in range(0, len(rows), _ROWS_AT_ONCE):
            chunk = slice(start, start + _ROWS_AT_ONCE)
            cells = cell_offsets[chunk].repeat(num_groups)
            cells += self.codes.take(rows[chunk], axis=0, mode="wrap").ravel()
            np.add.at(counts.ravel(), cells, signed_weights[chunk].repeat(num_groups))

    def _members(
        self, splits: _TreeSplits, in_bag: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the histogram index and row bitset of each counted node that ``in_bag`` rows may reach."""
        nodes, members = np.arange(len(in_bag)), in_bag
        for edge, left_child in splits.steps:
            [splitting] = (members.any(axis=1) & (left_child[nodes] != LEAF)).nonzero()
            nodes = nodes[splitting]
            left, right = sides = np.empty(
                (2, len(nodes), in_bag.shape[1]), in_bag.dtype
            )
            members.take(splitting, axis=0, out=left, mode="wrap")
            self.above.take(edge[nodes], axis=0, out=right, mode="wrap")
            right &= left
            left ^= right
            nodes = np.add.outer([0, 1], left_child[nodes]).ravel()
            members = sides.reshape(-1, in_bag.shape[1])
        [counted] = splits.counted[nodes].nonzero()
        return nodes[counted] // 2, members.take(counted, axis=0)

    def _dice(self, tree: int) -> np.ndarray:
        rng = np.random.SFC64([self.seed, 1, tree, self.number])
        return rng.random_raw(self.size // 4 + 1).view(np.uint16)[: self.size]


def _histogram_nodes(levels: Sequence[Level]) -> int:
    """Return the number of histograms to build next: one for the root, then one per split."""
    return len(levels[-1].children) // 2 if levels else 1


def _pack_bits(masks: np.ndarray) -> np.ndarray:
    """Pack each row of ``masks`` into 64-bit words."""
    packed = np.packbits(masks, axis=1)
    words = np.zeros((len(masks), math.ceil(packed.shape[1] / 8)), np.uint64)
    words.view(np.uint8)[:, : packed.shape[1]] = packed
    return words


def _set_bits(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the set bits, row by row, and their count per row. Zero bytes are not unpacked."""
    packed = words.view(np.uint8)
    row_starts = np.arange(len(packed) + 1) * packed.shape[1]
    byte_indices = np.flatnonzero(packed != 0)
    [positions] = np.unpackbits(_gather(packed, byte_indices)).view(bool).nonzero()
    first_bytes = byte_indices.searchsorted(row_starts)
    bit_counts = np.diff(positions.searchsorted(first_bytes << 3))
    byte_indices -= np.repeat(row_starts[:-1], np.diff(first_bytes))
    byte_indices -= np.arange(len(byte_indices))
    positions += _gather(byte_indices << 3, positions >> 3)
    return positions, bit_counts


def _sum_draws(weights: np.ndarray) -> np.ndarray:
    """Sum the bootstrap weights for each tree. Most additions are done in uint8, which is far faster."""
    num_chunks = len(weights) // _BYTE_TERMS
    num_trees = weights.shape[1]
    sums = (
        weights[: num_chunks * _BYTE_TERMS]
        .reshape(_BYTE_TERMS, num_chunks, num_trees)
        .sum(axis=0, dtype=np.uint8)
    )
    return np.concatenate([sums, weights[num_chunks * _BYTE_TERMS :]]).sum(
        axis=0, dtype=np.int32
    )


def _compress_counts(counts: np.ndarray) -> bytes:
    return pa.compress(counts.ravel(), "zstd", asbytes=True)


def _decompress_counts(data: bytes, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(data, np.dtype(kind).itemsize * math.prod(shape), "zstd"), kind
    ).reshape(shape)


def _code_dtype(bins: int) -> np.dtype:
    return np.min_scalar_type(2 * bins - 1)


def _build_split_arrays(level: Level, bins: int) -> SplitArrays:
    """Build a level's split arrays. Leaves route to an appended sentinel node, at index ``LEAF`` in every level."""
    feature = np.append(level.feature, LEAF)
    last_left = np.append(level.last_left, bins - 1)
    left_child = np.where(feature != LEAF, 2 * np.cumsum(feature != LEAF) - 2, LEAF)
    return (
        np.maximum(feature, 0),
        (2 * last_left + 1).astype(_code_dtype(bins)),
        left_child,
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Convert rows to dicts one at a time, since each holds a whole block."""
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )


def _gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take ``values`` at ``indices`` known to be in range, which is faster than bounds-checked indexing."""
    return values.take(indices, mode="wrap")


def _binned_blocks(
    train_df: DataFrame, num_rows: int, features: Sequence[str], binning: Binning
) -> DataFrame:
    """Bin the data into one row per ``block``, grouped by the first feature so that its rows visit the same few nodes.

    A block's rows and their order depend only on the data, so the bootstrap is reproducible.
    """
    dtype = np.min_scalar_type(binning.bins - 1)
    width = len(features) + 1
    row_bytes = dtype.itemsize * width
    blocks_per_bin = binning.shares * math.ceil(num_rows / BLOCK_ROWS)
    first_block = np.cumsum(blocks_per_bin) - blocks_per_bin

    def bin_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        *columns, target, hash_fraction = (
            batch["numbers"].flatten().to_numpy().reshape(-1, width + 1).T.copy()
        )
        binned = [
            (column > edges[:, None]).sum(axis=0, dtype=dtype)
            for column, edges in zip(columns, binning.edges)
        ]
        block_ids = (
            first_block[binned[0]] + hash_fraction * blocks_per_bin[binned[0]]
        ).astype(np.int32)
        return block_ids, np.column_stack([*binned, target.astype(dtype)])

    def build_block_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(map(bin_batch, batches), _BATCHES_AT_ONCE):
            block_ids, cells = map(np.concatenate, zip(*chunk))
            blocks, sizes = np.unique(block_ids, return_counts=True)
            parts = np.split(cells.take(block_ids.argsort(), axis=0), sizes.cumsum())[
                :-1
            ]
            yield pa.record_batch(
                {
                    "block": blocks,
                    "cells": pa.array([part.tobytes() for part in parts], pa.binary()),
                }
            )

    def merge_block_parts(group: pa.Table) -> pa.Table:
        buffer = pa.py_buffer(b"".join(group["cells"].to_pylist()))
        packed = pa.Array.from_buffers(
            pa.binary(row_bytes), buffer.size // row_bytes, [None, buffer]
        ).sort()
        cells = np.frombuffer(packed.buffers()[-1], dtype, len(packed) * width).reshape(
            -1, width
        )
        return pa.table(
            {
                "block": group["block"][:1],
                "size": [len(cells)],
                "cells": [cells.T.tobytes()],
            }
        )

    row_array = F.array(
        *features,
        "target",
        F.expr(f"pmod(xxhash64(station_id, time), {1 << 40}) / {1 << 40}"),
    )
    binned_df = train_df.select(row_array.alias("numbers")).mapInArrow(
        build_block_parts, "block int, cells binary"
    )
    # Every pass inherits this partitioning, so balance it across cores. Hashing so few blocks would cause skew.
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    parts_df = binned_df.repartitionById(
        num_cores * math.ceil(num_rows / (num_cores * TASK_ROWS)), "block"
    )
    return materialize(
        parts_df.groupBy("block").applyInArrow(
            merge_block_parts, "block int, size bigint, cells binary"
        )
    )


def _with_totals(
    blocks: DataFrame, settings: ForestSettings, layout: _HistogramLayout
) -> DataFrame:
    """Add each block's compressed histogram ``totals``, whose size does not depend on the number of rows."""
    trees, seed = range(settings.trees), settings.seed

    def add_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row, layout, seed)
            totals = np.concatenate(
                [block.totals(chunk) for chunk in batched(trees, _TREES_AT_ONCE)]
            )
            yield pa.RecordBatch.from_pylist(
                [row | {"totals": _compress_counts(totals)}]
            )

    return materialize(
        blocks.mapInArrow(
            add_totals, "block bigint, size bigint, cells binary, totals binary"
        )
    )


def _grow_next_levels(
    blocks: DataFrame,
    parents: DataFrame | None,
    trees: Mapping[int, Sequence[Level]],
    settings: ForestSettings,
    layout: _HistogramLayout,
) -> DataFrame:
    """Grow the next level of ``trees``, given their existing levels, in one pass over all rows.

    Each new level is materialized with the ``counts`` of its split nodes, as the ``parents`` of the next pass.
    """
    spark = blocks.sparkSession
    seed = settings.seed
    num_trees = settings.trees
    depth = max(map(len, trees.values()))
    features_per_split = settings.features_per_split
    min_leaf_rows = max(settings.min_leaf_rows, 1) if settings.max_depth else math.inf
    is_last_level = depth + 1 >= settings.max_depth
    split_batches = [
        _TreeSplits(dict(chunk), layout)
        for chunk in batched(trees.items(), _TREES_TOGETHER)
    ]
    counted_nodes = {
        tree: levels[-1].smaller if levels else np.array([True])
        for tree, levels in trees.items()
    }

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = [
            np.zeros((sum(splits.nodes), layout.cells), np.int32)
            for splits in split_batches
        ]
        for row in _rows(batches):
            block = _Block(row, layout, seed)
            totals = _decompress_counts(
                row["totals"], np.int32, num_trees, layout.cells
            )
            for splits, counts in zip(split_batches, histograms):
                block.count(splits, totals[splits.trees], counts)
        for splits, counts in zip(split_batches, histograms):
            parts = [
                _compress_counts(part)
                for part in np.split(counts, np.cumsum(splits.nodes)[:-1])
            ]
            yield pa.record_batch(
                {
                    "tree": np.int32(splits.trees),
                    "counts": parts,
                    "of_parents": [False] * len(parts),
                }
            )

    def choose_splits(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        smaller = counted_nodes[tree]
        smaller_counts, counts = (
            np.zeros((size, layout.cells), np.int64)
            for size in (smaller.sum(), len(smaller))
        )
        for part, is_parent in zip(group["counts"], group["of_parents"].to_pylist()):
            if is_parent:
                counts[~smaller] = _decompress_counts(
                    part.as_py(), np.int64, *smaller_counts.shape
                )
            else:
                smaller_counts += _decompress_counts(
                    part.as_py(), np.int32, *smaller_counts.shape
                )
        counts[smaller] = smaller_counts
        if depth:
            counts[~smaller] -= smaller_counts
        rng = np.random.default_rng([seed, 0, tree, depth])
        candidates = rng.random((len(layout.sizes), len(counts))).argsort(axis=0)[
            :features_per_split
        ]
        level = _best_splits(
            layout.by_feature(counts)[candidates, np.arange(len(counts))],
            candidates,
            min_leaf_rows,
        )
        fields = {name: [values.ravel()] for name, values in vars(level).items()}
        parent_counts = (
            b"" if is_last_level else _compress_counts(counts[level.feature != LEAF])
        )
        return pa.table(
            {"tree": group["tree"][:1], **fields, "counts": [parent_counts]}
        )

    histograms_df = blocks.mapInArrow(
        build_histograms, "tree int, counts binary, of_parents boolean"
    )
    if depth:
        job_parents_df = parents.filter(f"tree IN ({', '.join(map(str, trees))})")
        histograms_df = histograms_df.union(
            job_parents_df.selectExpr("tree", "counts", "true")
        )
    # Choosing splits costs far more than the compressed size suggests, so Spark must not coalesce these partitions.
    histograms_df = histograms_df.repartitionById(
        spark.sparkContext.defaultParallelism, "tree"
    )
    return materialize(
        histograms_df.groupBy("tree").applyInArrow(choose_splits, _LEVELS)
    )


def _best_splits(
    counts: np.ndarray, candidates: np.ndarray, min_leaf_rows: float
) -> Level:
    """Find the split with the largest impurity decrease for each node, from counts by candidate, node and code."""
    nodes = np.arange(counts.shape[1])
    bins = counts.shape[-1] // 2
    left = (
        counts.reshape(-1, len(nodes), bins, 2)
        .cumsum(axis=2)
        .swapaxes(0, 1)
        .reshape(len(nodes), -1, 2)
    )
    total = left[:, -1:]
    right = total - left
    is_valid = (
        np.minimum(left[..., 0] + left[..., 1], right[..., 0] + right[..., 1])
        >= min_leaf_rows
    )
    gain = np.where(is_valid, impurity(total) - impurity(left) - impurity(right), 0)
    should_split = gain.max(axis=1) > 1e-12 * impurity(total[:, 0])
    best = np.where(should_split, gain.argmax(axis=1), bins - 1)
    feature = np.where(should_split, candidates[best // bins, nodes], LEAF).astype(
        np.int64
    )
    return Level(
        feature, best % bins, np.stack([left[nodes, best], right[nodes, best]], axis=1)
    )
