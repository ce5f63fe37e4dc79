"""Test that per-level histograms are built from a small subset of rows and blocks are balanced across cores."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from levelcast.models import histograms
from levelcast.models.histograms import LEAF, Binning, Level

SIZES = (32, 2, 2, 7, 1, 2)
BINNING = Binning(
    [np.arange(size - 1) + 0.5 for size in SIZES], np.full(SIZES[0], 1 / SIZES[0])
)
ROWS = 5003


def make_split_level(split_bin, left_count, right_count):
    return Level(
        np.array([0]),
        np.array([split_bin]),
        np.array([[[left_count, 0], [right_count, 0]]]),
    )


def test_layout_groups_low_cardinality_features():
    assert histograms._HistogramLayout(BINNING).groups == [[4, 1, 2, 5, 3], [0]]


def test_only_smaller_child_of_each_split_is_counted():
    leaf = Level(np.array([LEAF]), np.array([31]), np.array([[[4, 1], [0, 0]]]))
    level = Level.joined([make_split_level(3, 9, 2), leaf, make_split_level(3, 5, 5)])
    assert level.smaller.tolist() == [False, True, True, False]


@pytest.mark.parametrize("sides", [(9, 1), (1, 9)])
def test_skewed_split_builds_exact_histogram_from_few_rows(monkeypatch, sides):
    rng = np.random.default_rng(0)
    layout = histograms._HistogramLayout(BINNING)
    cells = np.array([rng.integers(0, size, ROWS) for size in (*SIZES, 2)], np.uint8)
    block = histograms._Block(
        {"block": 0, "size": ROWS, "cells": cells.tobytes()}, layout, seed=42
    )
    processed_counts = []
    original_set_bits = histograms._set_bits

    def spy_set_bits(words):
        processed_counts.append(np.bitwise_count(words).sum())
        return original_set_bits(words)

    monkeypatch.setattr(histograms, "_set_bits", spy_set_bits)
    monkeypatch.setattr(histograms, "_ROWS_AT_ONCE", 100)
    trees = [3, 8]
    counts = np.zeros((2, layout.cells), np.int32)
    block.count(
        histograms._TreeSplits(
            {tree: [make_split_level(29, *sides)] for tree in trees}, layout
        ),
        block.totals(trees),
        counts,
    )

    assert 0 < sum(processed_counts) < len(trees) * ROWS / 10
    child_mask = (cells[0] > 29) == (sides[1] < sides[0])
    for tree, actual in zip(
        trees, layout.by_feature(counts).swapaxes(0, 1), strict=True
    ):
        bootstrap_counts = histograms._DRAWS[block._dice(tree)] * child_mask
        assert actual.tolist() == [
            np.bincount(2 * bins + cells[-1], bootstrap_counts, 64).tolist()
            for bins in cells[:-1]
        ]


def test_blocks_are_balanced_across_cores_regardless_of_shuffle_partitions(
    spark, spark_setting, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr("levelcast.session.is_local", lambda spark: False)
    monkeypatch.setattr(histograms, "BLOCK_ROWS", 100)
    monkeypatch.setattr(histograms, "_BATCHES_AT_ONCE", 2, raising=False)
    spark_setting("spark.sql.shuffle.partitions", 2 * num_cores + 1)
    spark_setting("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    num_rows = 300 * num_cores
    columns = (
        "'s' AS station_id",
        "timestamp_seconds(id) AS time",
        "int(id % 2) AS target",
        "double(id % 32) AS a",
    )
    binning = Binning(BINNING.edges[:1], BINNING.shares)
    blocks_df = histograms._binned_blocks(
        spark.range(num_rows).selectExpr(*columns), num_rows, ["a"], binning
    )
    partition_ids, sizes = zip(
        *blocks_df.select(F.spark_partition_id(), "size").collect(), strict=True
    )
    assert (
        list(Counter(partition_ids).values()) == [3] * num_cores
        and sum(sizes) == num_rows
    )
