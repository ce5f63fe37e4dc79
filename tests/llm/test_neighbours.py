"""Tests for the vector index, validated against brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from levelcast.llm.centroids import CentroidGraph, balanced_centroids, squared_distances
from levelcast.llm.neighbours import (
    IndexSettings,
    build_index,
    nearest_neighbours,
    search,
)
from levelcast.llm.queries import similar_embeddings
from levelcast.sources.scratch import create_local_df
from tests.llm.corpora import read_table_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def generate_clustered_vectors(num_rows, seed=0):
    rng = np.random.default_rng(seed)
    return (
        rng.normal(size=(25, 12))[rng.integers(25, size=num_rows)]
        + rng.normal(0, 0.3, (num_rows, 12))
    ).astype("f4")


def neighbours(result_df):
    matches_by_query = defaultdict(list)
    for row in result_df.orderBy("rank").collect():
        assert row.rank == len(matches_by_query[row.query_id]) + 1
        matches_by_query[row.query_id].append((row.score, row.vec_id))
    return matches_by_query


def recall(matches_by_query, vectors):
    """Return recall@10, asserting that each query has ten distinct, sorted non-self matches with exact distances."""
    hits = 0
    for query_id, matches in matches_by_query.items():
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        assert len(set(matches)) == 10 and matches == sorted(matches)
        assert [score for score, _ in matches] == pytest.approx(
            [distances[vec_id] for _, vec_id in matches], rel=1e-12
        )
        hits += len(
            {vec_id for _, vec_id in matches}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / (10 * len(matches_by_query))


def test_centroids_are_allocated_in_proportion_to_cluster_size():
    sample = np.vstack(
        [np.random.default_rng(0).normal(size=(800, 4)), np.full((400, 4), 50.0)]
    )
    assert (balanced_centroids(sample, 30)[:, 0] > 25).sum() == 10


@pytest.mark.parametrize("width", [5, 40, 1000])
def test_graph_search_finds_nearest_centroids(width):
    points = generate_clustered_vectors(500).astype(float)
    beams, distances = CentroidGraph.build(points[:400], 16).search(points[400:], width)
    assert (
        all(len(set(beam)) == min(width, 400) for beam in beams)
        and (np.diff(distances) >= 0).all()
    )
    nearest = squared_distances(points[400:], points[:400]).argmin(axis=1)
    assert np.mean(beams[:, 0] == nearest) >= min(0.8 + width / 200, 1)


def test_few_probes_give_high_recall_despite_duplicate_vectors(spark):
    vectors = generate_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    vectors_df = create_local_df(
        spark, enumerate(vectors.tolist()), SCHEMA
    ).repartition(4)
    index = build_index(vectors_df, IndexSettings(part_rows=64))

    posting_stats = index.postings.selectExpr(
        "count(*)", "min(size(lists))", "max(size(lists))"
    ).first()
    assert tuple(posting_stats) == (3000, 1, 3)
    assert index.recall >= 0.97 and index.router.probes < len(index.list_sizes) / 4
    actual = neighbours(search(index, vectors_df.filter("vec_id % 10 = 0")))
    assert len(actual) == 300 and recall(actual, vectors) >= 0.93
    assert actual[30] == [(0, vec_id) for vec_id in range(0, 30, 3)]


def test_duplicate_vectors_return_exact_neighbours_for_any_k(spark):
    vectors = np.repeat(
        [[1, 0], [0, 2], [3, 3], [-4, 0]], [300, 3, 4, 5], axis=0
    ).astype("f4")
    vectors_df = create_local_df(
        spark, enumerate(vectors.tolist()), SCHEMA
    ).repartition(3)
    index = build_index(vectors_df, IndexSettings(max_lists=1, part_rows=64))
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2) + np.diag(
        [math.inf] * len(vectors)
    )
    for k in (3, 12):
        actual = neighbours(search(index, vectors_df, k))
        expected = np.argsort(distances, axis=1, kind="stable")[:, :k].tolist()
        assert [
            [vec_id for _, vec_id in actual[query_id]]
            for query_id in range(len(vectors))
        ] == expected


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [0, 1]),
        (2, [0, 1]),
        (3, [0, -1]),
        (4, [3e38, 3e38]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 0, 0],
    ]
    df = create_local_df(
        spark, [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 10)], SCHEMA
    )
    df = df.withColumns(dict.fromkeys(["lists", "score", "rank"], F.lit("extra")))
    actual = neighbours(nearest_neighbours(df, df))

    assert {
        query_id: [vec_id for _, vec_id in matches]
        for query_id, matches in actual.items()
    } == {
        1: [2, 3, 4],
        2: [1, 3, 4],
        3: [1, 2, 4],
        4: [1, 2, 3],
    }
    assert nearest_neighbours(
        df.filter("vec_id = 1"), df.filter("vec_id = 1")
    ).isEmpty()
    assert nearest_neighbours(df, df.limit(0)).isEmpty()
    assert nearest_neighbours(df.limit(0), df).columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_similar_embeddings_meets_recall_target(spark, large_dir):
    rows = sorted(
        read_table_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    actual = neighbours(similar_embeddings(spark, large_dir))
    assert sorted(actual) == list(range(0, len(rows), 100))
    assert recall(actual, np.array([row["embedding"] for row in rows])) >= 0.9
