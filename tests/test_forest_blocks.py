"""Test the histogram-based forest for large training sets against a row-level reference implementation."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext

from levelcast.models import histograms
from levelcast.models.forest import LEAF, fit_forest
from levelcast.models.training import Trainer, evaluate_held_out
from levelcast.operators.features import grid_features
from levelcast.operators.labels import label_hazards
from levelcast.settings import ForestSettings
from levelcast.sources.scratch import create_local_df
from tests.builders import at, readings

SETTINGS = ForestSettings(trees=3)
NAMES = ("a", "b", "c", "flag", "constant")
ROWS = 3000


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr("levelcast.models.forest.MLLIB_ROWS", 0)
    monkeypatch.setattr("levelcast.models.forest.RandomForestClassifier", None)
    monkeypatch.setattr(histograms, "BLOCK_ROWS", 700)


@pytest.fixture(scope="module")
def train(spark):
    rng = np.random.default_rng(3)
    values = np.column_stack(
        [rng.integers(0, 200, (ROWS, 3)), rng.random(ROWS) < 0.05, np.ones(ROWS)]
    )
    targets = (rng.random(ROWS) < values[:, 0] / 200).astype(int).tolist()
    rows = [
        ("s", at(5 * n), targets[n], *features)
        for n, features in enumerate(values.tolist())
    ]
    return create_local_df(
        spark,
        rows,
        f"station_id string, time timestamp, target int, {' double, '.join(NAMES)} double",
    )


def gini(targets):
    return 2 * targets.sum() * (1 - targets.mean())


def test_every_split_maximises_gini_gain_on_its_bootstrap_sample(train):
    settings = replace(SETTINGS, features_per_split=len(NAMES))
    fit = fit_forest(train, ROWS, settings, NAMES)
    binning = histograms.find_binning(train, ROWS, settings, NAMES)
    forest = fit.model
    blocks = histograms._binned_blocks(train, ROWS, NAMES, binning).collect()
    binned_rows = np.hstack(
        [
            np.frombuffer(block.cells, np.uint8).reshape(-1, block.size)
            for block in blocks
        ]
    ).T
    expected = [
        (*map(np.searchsorted, binning.edges, row[3:]), row.target)
        for row in train.collect()
    ]
    assert len(blocks) > 1 and sorted(map(tuple, binned_rows)) == sorted(expected)

    def check_subtree(node, rows, depth, impurity_decreases):
        def compute_gain(left_mask):
            can_split = (
                depth < settings.max_depth
                and min(left_mask.sum(), (~left_mask).sum()) >= settings.min_leaf_rows
            )
            return (
                gini(rows[:, -1])
                - gini(rows[left_mask, -1])
                - gini(rows[~left_mask, -1])
                if can_split
                else 0
            )

        best_gain = max(
            compute_gain(bins <= split_bin)
            for bins in rows.T[:-1]
            for split_bin in np.unique(bins)
        )
        assert forest.hazard_share[node] == pytest.approx(rows[:, -1].mean())
        if (feature := forest.feature[node]) == LEAF:
            assert best_gain < 1e-9
            return depth
        left_mask = rows[:, feature] <= binning.edges[feature].tolist().index(
            forest.threshold[node]
        )
        assert best_gain > 0 and compute_gain(left_mask) == pytest.approx(best_gain)
        impurity_decreases[feature] += best_gain
        children = (forest.left[node], rows[left_mask]), (
            forest.right[node],
            rows[~left_mask],
        )
        return max(
            check_subtree(*child, depth + 1, impurity_decreases) for child in children
        )

    impurity_decreases = np.zeros((settings.trees, len(NAMES)))
    for tree, root in enumerate(forest.roots):
        random_bits = [
            np.random.SFC64([settings.seed, 1, tree, block.block])
            .random_raw(ROWS)
            .view(np.uint16)
            for block in blocks
        ]
        bootstrap_counts = np.concatenate(
            [
                histograms._DRAWS[bits[: block.size]]
                for bits, block in zip(random_bits, blocks)
            ]
        )
        assert (bootstrap_counts.mean(), bootstrap_counts.var()) == pytest.approx(
            (1, 1), abs=0.15
        )
        assert (
            check_subtree(
                root,
                np.repeat(binned_rows, bootstrap_counts, axis=0),
                0,
                impurity_decreases[tree],
            )
            == settings.max_depth
        )
    assert fit.importances == pytest.approx(
        (impurity_decreases / impurity_decreases.sum(axis=1, keepdims=True)).mean(
            axis=0
        )
    )
    assert fit.importances[-1] == 0


def test_forest_is_independent_of_parallelism_and_job_size(train, monkeypatch):
    settings = replace(SETTINGS, max_depth=3, max_bins=300)
    baseline = fit_forest(train, ROWS, settings, NAMES)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(histograms, "_JOB_CELLS", 13_000)
    assert (
        fit_forest(train.repartition(3), ROWS, settings, NAMES).model.to_document()
        == baseline.model.to_document()
    )


def test_constant_features_produce_single_leaf_trees(train):
    fit = fit_forest(train, ROWS, SETTINGS, ["constant"])
    assert fit.model.feature.tolist() == [
        LEAF
    ] * SETTINGS.trees and fit.importances == [0]


def test_truncated_forest_matches_shallow_forest_and_deep_forest_learns_signal(spark):
    levels = [
        (f"s{s}", 5 * n, 50 + 30 * np.sin(n / 9 + s))
        for s in range(3)
        for n in range(700)
    ]
    dataset = label_hazards(grid_features(readings(spark, levels)))
    trainer = Trainer.of(dataset)
    shallow_settings = ForestSettings(trees=8, max_depth=2)
    bundles = trainer.fit(
        [replace(shallow_settings, max_depth=4), shallow_settings]
    ) + trainer.fit([shallow_settings])
    deep_metrics, truncated_metrics, shallow_metrics = evaluate_held_out(
        dataset, bundles
    )
    assert (
        truncated_metrics == shallow_metrics
        and deep_metrics["test_roc_auc"] > 0.9
        and deep_metrics["valid_f1"] > 0.5
    )
