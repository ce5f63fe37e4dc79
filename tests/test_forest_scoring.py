"""Test forest scoring with rank-encoded thresholds against a row-by-row tree traversal."""

import math

import numpy as np

from levelcast.models.forest import LEAF, ForestModel
from levelcast.sources.scratch import create_local_df


def node(probability=None, feature=None, threshold=None, left=None, right=None):
    return dict(
        probability=probability,
        feature=feature,
        threshold=threshold,
        left_child=left,
        right_child=right,
    )


def test_single_byte_rank_encoding_matches_raw_value_scoring(spark):
    unbalanced_tree = [
        node(None, "a", 1.0, 4, 1),
        node(None, "b", -2.0, 3, 2),
        node(0.1),
        node(0.2),
        node(0.4),
    ]
    stump = [node(None, "a", 0.0, 1, 2), node(0.03), node(0.9)]
    forest = ForestModel.from_trees([unbalanced_tree, [node(0.7)], stump], ["a", "b"])
    assert forest._ranked_thresholds(2)[1].itemsize == 1

    def traverse_tree(node_id, row):
        while forest.feature[node_id] != LEAF:
            node_id = (
                forest.right[node_id]
                if row[forest.feature[node_id]] > forest.threshold[node_id]
                else forest.left[node_id]
            )
        return forest.hazard_share[node_id]

    values = [-math.inf, -2.0, -0.0, 0.0, 1.0, np.nextafter(1, 2), math.inf, math.nan]
    df = create_local_df(
        spark, [(a, b) for a in values for b in values], "a double, b double"
    ).coalesce(1)
    for *row, score in df.withColumn("score", forest.probability(["a", "b"])).collect():
        assert score == sum(traverse_tree(root, row) for root in forest.roots) / 3
