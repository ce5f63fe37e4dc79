"""A random forest trained on Spark, stored as flat arrays, and scored in Arrow batches."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields, replace
from itertools import batched
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.columns import FEATURES
from levelcast.models.histograms import (
    BLOCK_ROWS,
    LEAF,
    Level,
    descend,
    find_binning,
    grow_trees,
    impurity,
)
from levelcast.settings import ForestSettings
from levelcast.sources.scratch import checkpoint, scratch_folder

GROVES = 4

# MLlib caches a bootstrap count and a node ID per tree for every row, about 2.5 kB with 300 trees.
MLLIB_ROWS = 200_000
MLLIB_TASKS = 2

# Number of Arrow batches scored together.
SCORED_BATCHES = 20


@dataclass(frozen=True, eq=False)
class ForestModel:
    """The nodes of all trees in parallel arrays, with length bounded by the tree count and depth.

    A row goes to a node's ``left`` child if its ``feature`` is at or below the ``threshold``. A
    leaf has ``feature`` set to ``LEAF`` and predicts its ``hazard_share``.
    """

    name: ClassVar[str] = "random_forest"

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    hazard_share: np.ndarray

    @classmethod
    def from_trees(
        cls, trees: Iterable[Sequence[Mapping[str, Any]]], features: Sequence[str]
    ) -> "ForestModel":
        """Build a forest from per-tree node lists, root first, with children given as indices into the same list."""
        index = {
            None: LEAF,
            **{name: position for position, name in enumerate(features)},
        }
        roots, nodes = [], []
        for tree in trees:
            root = len(nodes)
            roots.append(root)
            for node in tree:
                children = (
                    root + (node["left_child"] or 0),
                    root + (node["right_child"] or 0),
                )
                nodes.append(
                    (
                        index[node["feature"]],
                        node["threshold"] or 0.0,
                        *children,
                        node["probability"] or 0.0,
                    )
                )
        if not roots:
            raise ValueError("a forest needs at least one tree")
        return cls(np.array(roots), *map(np.array, zip(*nodes, strict=True)))

    @classmethod
    def from_mllib(
        cls, spark: SparkSession, grown: RandomForestClassificationModel
    ) -> "ForestModel":
        """Convert a fitted MLlib model. Only its saved format exposes the nodes, numbered from 0 in each tree."""
        folder = scratch_folder(spark, "forest")
        grown.write().save(folder)
        nodes = spark.read.parquet(f"{folder}/data").selectExpr(
            "treeID AS tree",
            "nodeData.id",
            "nodeData.split.featureIndex AS feature",
            "nvl(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            "nodeData.impurityStats[1] / (nodeData.impurityStats[0] + nodeData.impurityStats[1]) AS share",
        )
        sorted_nodes = nodes.toArrow().sort_by(
            [("tree", "ascending"), ("id", "ascending")]
        )
        _, node_id, feature, threshold, left, right, share = (
            column.to_numpy() for column in sorted_nodes.columns
        )
        root = np.arange(len(node_id)) - node_id
        return cls(
            np.unique(root),
            feature.astype(np.int64),
            threshold,
            root + left,
            root + right,
            share,
        )

    @classmethod
    def from_levels(
        cls, levels: Sequence[Level], bin_edges: Sequence[np.ndarray]
    ) -> "ForestModel":
        """Build a single-tree model, converting split bins to thresholds using each feature's ``bin_edges``."""
        counts = np.concatenate(
            [*(level.sides.sum(axis=1) for level in levels), levels[-1].children]
        )
        feature = np.concatenate(
            [
                *(level.feature for level in levels),
                np.full(len(levels[-1].children), LEAF),
            ]
        )
        split_nodes = np.flatnonzero(feature != LEAF)
        edge_offsets = np.cumsum([0, *map(len, bin_edges)])
        split_bins = np.concatenate([level.last_left for level in levels])[split_nodes]
        threshold, (left, right) = np.zeros(len(feature)), np.zeros(
            (2, len(feature)), int
        )
        threshold[split_nodes] = np.concatenate(bin_edges)[
            edge_offsets[feature[split_nodes]] + split_bins
        ]
        left[split_nodes], right[split_nodes] = (
            np.arange(1, len(feature)).reshape(-1, 2).T
        )
        return cls(
            np.array([0]),
            feature,
            threshold,
            left,
            right,
            counts[:, 1] / np.maximum(counts.sum(axis=1), 1),
        )

    @classmethod
    def joined(cls, forests: Sequence["ForestModel"]) -> "ForestModel":
        """Merge the trees of several forests into one model."""
        shifted, offset = [], 0
        for forest in forests:
            links = {
                "roots": forest.roots + offset,
                "left": forest.left + offset,
                "right": forest.right + offset,
            }
            shifted.append(replace(forest, **links))
            offset += len(forest.feature)
        return cls(
            *(
                np.concatenate([getattr(forest, field.name) for forest in shifted])
                for field in fields(cls)
            )
        )

    def probability(self, inputs: Sequence[str]) -> Column:
        """Return each row's hazard probability: its leaf's ``hazard_share`` averaged over all trees."""
        is_split, (bin_edges, ranks) = self.feature != LEAF, self._ranked_thresholds(
            len(inputs)
        )
        # Renumber the nodes with roots first, then adjacent sibling pairs. A leaf is its own left child.
        nodes = np.append(
            self.roots, np.column_stack([self.left, self.right])[is_split]
        )
        first_child = len(self.roots) + 2 * np.cumsum(is_split) - 2
        left_child = np.where(
            is_split[nodes], first_child[nodes], np.arange(len(nodes))
        )
        splits = (np.maximum(self.feature[nodes], 0), ranks[nodes], left_child)
        hazard_share = self.hazard_share[nodes]
        trees = list(
            enumerate(np.maximum.reduceat(self._depths(), self.roots).tolist())
        )
        sort_feature = int(np.bincount(splits[0][: len(trees)]).argmax())

        def bin_features(rows: pa.Array) -> np.ndarray:
            cols = rows.flatten().to_numpy().reshape(-1, len(inputs)).T
            # Map NaN to -inf so it never exceeds a threshold.
            bins = [
                edges.searchsorted(np.fmax(col, -np.inf))
                for edges, col in zip(bin_edges, cols, strict=True)
            ]
            return np.array(bins, splits[1].dtype)

        def score_block(bins: np.ndarray) -> np.ndarray:
            all_rows_mask = np.ones(bins.shape[1], bool)
            total = np.zeros(bins.shape[1])
            for root, height in trees:
                main_leaf, diverging_rows, leaves = descend(
                    bins, all_rows_mask, [splits] * height, root
                )
                tree_scores = np.full(len(total), hazard_share[main_leaf])
                tree_scores[diverging_rows] = hazard_share[leaves]
                total += tree_scores
            return total / len(trees)

        @F.arrow_udf("double")
        def mean_hazard_share(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for group in batched(map(bin_features, batches), SCORED_BATCHES):
                bins = np.hstack(group)
                # Sort by the most common root feature, since rows with similar values tend to share a decision path.
                order = bins[sort_feature].argsort(kind="stable")
                scores = np.empty(bins.shape[1])
                for row_idx in np.array_split(order, len(order) // BLOCK_ROWS + 1):
                    scores[row_idx] = score_block(bins.take(row_idx, axis=1))
                yield from map(
                    pa.array,
                    np.split(
                        scores, np.cumsum([batch.shape[1] for batch in group])[:-1]
                    ),
                )

        return mean_hazard_share(F.array(*map(F.expr, inputs)))

    def cut_at(self, depth: int) -> "ForestModel":
        """Truncate the trees to ``depth``. Trees grow top-down, so this matches the same fit with that depth limit."""
        return replace(
            self, feature=np.where(self._depths() >= depth, LEAF, self.feature)
        )

    def to_document(self) -> dict[str, Any]:
        return {
            field.name: getattr(self, field.name).tolist() for field in fields(self)
        }

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> "ForestModel":
        return cls(*(np.array(document[field.name]) for field in fields(cls)))

    def _ranked_thresholds(
        self, feature_count: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each feature's sorted distinct thresholds and each node's rank among them. Leaves rank last."""
        bin_edges = [
            np.unique(self.threshold[self.feature == feature])
            for feature in range(feature_count)
        ]
        leaf_rank = max(map(len, bin_edges))
        ranks = np.full(len(self.feature), leaf_rank, np.min_scalar_type(leaf_rank))
        for feature, edges in enumerate(bin_edges):
            ranks[self.feature == feature] = edges.searchsorted(
                self.threshold[self.feature == feature]
            )
        return bin_edges, ranks

    def _depths(self) -> np.ndarray:
        """Return the depth of each node, or -1 for unreachable nodes."""
        depths = np.full(len(self.feature), -1)
        level = self.roots
        for depth in range(len(depths) + 1):
            depths[level] = depth
            split_nodes = level[self.feature[level] != LEAF]
            if not len(split_nodes):
                return depths
            level = np.union1d(self.left[split_nodes], self.right[split_nodes])
        raise ValueError("a tree of the forest has a cycle")


@dataclass(frozen=True)
class ForestFit:
    """A fitted forest and its feature ``importances`` (mean decrease in impurity, normalised per tree)."""

    model: ForestModel
    importances: Sequence[float]


def fit_forest(
    train: DataFrame,
    row_count: int,
    settings: ForestSettings = ForestSettings(),
    features: Sequence[str] = FEATURES,
) -> ForestFit:
    """Fit a forest on ``row_count`` training rows with ``station_id``, ``time``, ``target`` and imputed features.

    Uses MLlib up to ``MLLIB_ROWS`` rows, where its cache stays small. Larger inputs are trained from
    binned blocks, which need no cache. The same rows and settings give the same forest on any cluster.
    """
    if 0 < settings.max_rows < row_count:
        train = train.filter(
            f"pmod(xxhash64(station_id, time, {settings.seed}), {row_count}) < {settings.max_rows}"
        )
        row_count = settings.max_rows
    # A mean's low-order bits depend on summation order. Round to float32 so they do not affect the row order.
    f32_max = float(np.finfo(np.float32).max)
    rounded = {
        name: F.expr(f"double(float(least(greatest({name}, -{f32_max}), {f32_max})))")
        for name in features
    }
    if row_count > MLLIB_ROWS:
        return _fit_in_blocks(train.withColumns(rounded), row_count, settings, features)
    return _fit_subforests(train.withColumns(rounded), settings, features)


def _fit_in_blocks(
    train: DataFrame, row_count: int, settings: ForestSettings, features: Sequence[str]
) -> ForestFit:
    binning = find_binning(train, row_count, settings, features)
    trees = grow_trees(train, row_count, settings, features, binning)
    importances = np.zeros(len(features))
    for levels in trees:
        feature = np.concatenate([level.feature for level in levels])
        child_counts = np.concatenate([level.sides for level in levels])[
            feature != LEAF
        ]
        gain = impurity(child_counts.sum(axis=1)) - impurity(child_counts).sum(axis=1)
        importances += np.bincount(feature[feature != LEAF], gain, len(features)) / (
            gain.sum() or 1
        )
    model = ForestModel.joined(
        [ForestModel.from_levels(levels, binning.edges) for levels in trees]
    )
    return ForestFit(model, (importances / (importances.sum() or 1)).tolist())


def _fit_subforests(
    train: DataFrame, settings: ForestSettings, features: Sequence[str]
) -> ForestFit:
    """Fit a few MLlib subforests concurrently, each on all rows, and merge them, since trees are independent.

    One subforest's passes use the idle time between another's, and each task holds statistics for fewer trees.
    """
    spark = train.sparkSession
    tree_counts = [
        len(range(i, settings.trees, GROVES))
        for i in range(min(GROVES, settings.trees))
    ]
    examples = _materialize_examples(train, features)

    def fit_subforest(trees: int, seed: int) -> ForestFit:
        grown = RandomForestClassifier(
            labelCol="target",
            numTrees=trees,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            featureSubsetStrategy=str(settings.features_per_split),
            maxBins=settings.max_bins,
            seed=seed,
            cacheNodeIds=True,
            checkpointInterval=20,
        ).fit(examples)
        return ForestFit(
            ForestModel.from_mllib(spark, grown),
            grown.featureImportances.toArray().tolist(),
        )

    seeds = (
        np.random.SeedSequence(settings.seed).generate_state(len(tree_counts)).tolist()
    )
    with ThreadPoolExecutor(len(tree_counts)) as pool:
        fits = list(
            pool.map(
                inheritable_thread_target(spark)(fit_subforest), tree_counts, seeds
            )
        )
    importances = np.dot(tree_counts, [fit.importances for fit in fits])
    return ForestFit(
        ForestModel.joined([fit.model for fit in fits]),
        (importances / (importances.sum() or 1)).tolist(),
    )


def _materialize_examples(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Checkpoint the training examples once for all subforests, with deterministic partitioning and row order.

    Bootstrap sampling depends on row order, so this makes the fit reproducible, even when tasks are retried.
    """
    # Rows with a similar level visit the same nodes, so sorting by it improves CPU cache locality.
    partitioned_df = train.repartition(MLLIB_TASKS, "station_id", "time")
    sorted_df = partitioned_df.sortWithinPartitions(features[0], "station_id", "time")
    return checkpoint(
        sorted_df.select(
            "target", array_to_vector(F.array(*features)).alias("features")
        )
    )
