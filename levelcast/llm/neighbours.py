"""Approximate nearest neighbour search over balanced posting lists (SPANN; Chen et al., 2021).

Centroids are fitted on a bounded sample, and each task looks them up by graph search. Each vector is
assigned to its nearest posting list, and boundary vectors are replicated to nearby lists. A query probes
the lists whose centroid distance is within a ratio of the smallest. That ratio and the probe limit are
calibrated at build time, using the recall of sample queries against a brute-force search of all vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.llm.centroids import CentroidGraph, balanced_centroids, squared_distances
from levelcast.llm.tables import store
from levelcast.operators.skew import salted_join
from levelcast.sources.scratch import create_local_df

NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

_POSTINGS_SCHEMA = "vec_id bigint, embedding array<double>, lists array<int>"


@dataclass(frozen=True)
class IndexSettings:
    # The list count is sqrt(vector count), capped at max_lists. Training samples sample_per_list vectors per list.
    max_lists: int = 16_384
    sample_per_list: int = 48
    max_sample_bytes: int = 256 << 20
    # Maximum lists per vector, and their maximum centroid distance as a ratio of the nearest centroid's.
    replicas: int = 3
    boundary_ratio: float = 1.1
    graph_degree: int = 16
    beam_width: int = 16
    # Target rows per partition. Larger lists are split evenly, as are the queries that probe a list.
    part_rows: int = 2048
    # Calibration: number of sample queries, target recall@k, and k.
    recall_queries: int = 200
    recall_target: float = 0.97
    recall_neighbours: int = 10


@dataclass(frozen=True)
class Router:
    """Routes each vector to those of its ``probes`` nearest lists that are within ``ratio`` of the nearest."""

    graph: CentroidGraph
    beam_width: int
    probes: int
    ratio: float
    # Number of vectors per list for which it is the primary (nearest) list.
    residents: np.ndarray

    def lists(self, vectors: np.ndarray, min_candidates: int = 0) -> list[np.ndarray]:
        """Return each vector's list IDs, nearest first, extended as needed to cover ``min_candidates`` vectors."""
        return self._lists(vectors, min_candidates, max(self.beam_width, self.probes))

    def _lists(
        self, vectors: np.ndarray, min_candidates: int, width: int
    ) -> list[np.ndarray]:
        beams, distances = self.graph.search(vectors, width)
        cum_counts = np.cumsum(self.residents[beams], axis=1)
        in_range = (distances / self.ratio <= distances[:, :1]) & (
            np.arange(beams.shape[1]) < self.probes
        )
        selected = [
            beam[mask]
            for beam, mask in zip(
                beams, in_range | (cum_counts - self.residents[beams] < min_candidates)
            )
        ]
        retry_rows = np.flatnonzero(
            cum_counts[:, -1] < min(min_candidates, self.residents.sum())
        )
        for row, list_ids in zip(
            retry_rows,
            (
                self._lists(vectors[retry_rows], min_candidates, 2 * width)
                if len(retry_rows)
                else ()
            ),
        ):
            selected[row] = list_ids
        return selected


@dataclass(frozen=True)
class VectorIndex:
    """Indexed vectors with their posting ``lists``, the list sizes, and the recall measured on sample queries."""

    postings: DataFrame
    list_sizes: np.ndarray
    router: Router
    recall: float
    settings: IndexSettings


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Build an index over ``vectors`` and ``search`` it. Return an empty DataFrame if no vector is valid."""
    index = build_index(vectors, replace(settings, recall_neighbours=k))
    return (
        search(index, queries, k)
        if index
        else create_local_df(vectors.sparkSession, [], NEIGHBOURS_SCHEMA)
    )


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex | None:
    """Index the valid rows of ``vectors(vec_id, embedding)``, or return None if there are none.

    A row is skipped if its ID is null, or if its vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Other columns are ignored.
    """
    dimension_counts_df = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("dimensions"))
        .count()
    )
    if not (
        most_common := dimension_counts_df.orderBy(
            F.desc("count"), "dimensions"
        ).first()
    ):
        return None
    dimensions, num_rows = most_common
    valid_df = _filter_valid_vectors(vectors).filter(F.size("embedding") == dimensions)
    max_lists_by_memory = max(
        settings.max_sample_bytes // (8 * dimensions * settings.sample_per_list), 1
    )
    num_lists = min(math.isqrt(num_rows), settings.max_lists, max_lists_by_memory)
    sample = _embedding_matrix(
        _sample_by_hash(
            valid_df, num_rows, num_lists * settings.sample_per_list, "centroids"
        )
    )
    graph = CentroidGraph.build(
        balanced_centroids(sample, min(num_lists, len(sample))), settings.graph_degree
    )
    list_sizes, primary_counts = np.zeros((2, len(graph.centroids)), np.int64)
    router = Router(
        graph,
        settings.beam_width,
        settings.replicas,
        settings.boundary_ratio,
        primary_counts.copy(),
    )
    postings_df = store(_assign_lists(valid_df, router))
    by_list = postings_df.selectExpr("posexplode(lists) AS (rank, list)").groupBy(
        "list"
    )
    for list_id, size, primary_count in by_list.agg(
        F.count("*"), F.expr("count_if(rank = 0)")
    ).collect():
        list_sizes[list_id], primary_counts[list_id] = size, primary_count
    sample_queries = _sample_by_hash(
        postings_df, num_rows, settings.recall_queries, "recall"
    )
    router, recall = _calibrate_router(
        replace(router, residents=primary_counts), postings_df, sample_queries, settings
    )
    return VectorIndex(postings_df, list_sizes, router, recall, settings)


def search(index: VectorIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each valid row of ``queries(vec_id, embedding)``.

    Results follow ``NEIGHBOURS_SCHEMA`` and exclude the vector with the query's own ID. ``score`` is
    the exact Euclidean distance in double precision, and ties go to the smaller ``vec_id``. Duplicate
    rows count once. Neither side is broadcast, so both may be of any size.
    """
    rows_per_partition = index.settings.part_rows
    dimensions = index.router.graph.centroids.shape[1]
    routed_df = store(
        _assign_lists(
            _filter_valid_vectors(queries).filter(F.size("embedding") == dimensions),
            index.router,
            k + 1,
        )
    )
    candidates_df = _limit_duplicate_vectors(index.postings, k)
    vector_parts = _partitions_per_list(candidates_df, rows_per_partition)
    query_parts = _partitions_per_list(routed_df, rows_per_partition)
    partition_counts = [
        (list_id, vector_parts[list_id], query_parts[list_id])
        for list_id in vector_parts.keys() & query_parts.keys()
    ]
    partition_counts_df = create_local_df(
        queries.sparkSession,
        partition_counts,
        "list int, vector_parts int, query_parts int",
    )

    def group_by_partition_pair(df: DataFrame, side: str, other_side: str):
        """Hash-partition the rows on ``side``, replicate them to each partition of ``other_side``, and group them."""
        return (
            df.selectExpr("vec_id", "embedding", "explode(lists) AS list")
            .join(F.broadcast(partition_counts_df), "list")
            .withColumn(side, F.expr(f"pmod(hash(vec_id), {side}_parts)"))
            .withColumn(
                other_side, F.expr(f"explode(sequence(0, {other_side}_parts - 1))")
            )
            .select("list", "vector", "query", "vec_id", "embedding")
            .groupBy("list", "vector", "query")
        )

    def search_group(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _exact_knn(query_table, candidate_table, k).select(
            ["query_id", "vec_id", "score"]
        )

    cogrouped = group_by_partition_pair(routed_df, "query", "vector").cogroup(
        group_by_partition_pair(candidates_df, "vector", "query")
    )
    matches_df = cogrouped.applyInArrow(
        search_group, "query_id bigint, vec_id bigint, score double"
    )
    return (
        _rank_top_k(matches_df, k)
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )


def _limit_duplicate_vectors(postings: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest IDs per distinct vector to avoid all-pairs comparison of duplicates.

    Identical vectors tie and ties go to the smaller ID, so later duplicates can never reach the top ``k``.
    """
    hashed_df = postings.withColumn("vector", F.xxhash64("embedding"))
    ranked_df = hashed_df.selectExpr(
        "vector",
        "vec_id",
        "dense_rank() OVER (PARTITION BY vector ORDER BY vec_id) AS copy",
    )
    cutoffs_df = store(
        ranked_df.filter(f"copy = {k + 2}").selectExpr(
            "vector", "vec_id AS first_loser"
        )
    )
    if cutoffs_df.isEmpty():
        return postings
    joined_df = salted_join(hashed_df, cutoffs_df, ["vector"], ["vec_id"], "left")
    return store(
        joined_df.filter("first_loser IS NULL OR vec_id < first_loser").select(
            postings.columns
        )
    )


def _partitions_per_list(
    assignments: DataFrame, rows_per_partition: int
) -> dict[int, int]:
    by_list = assignments.selectExpr("explode(lists) AS list").groupBy("list")
    return dict(by_list.agg(F.expr(f"ceil(count(*) / {rows_per_partition})")).collect())


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite_expr = "forall(embedding, x -> nvl(abs(x) < double('inf'), false))"
    return vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    ).filter(
        f"vec_id IS NOT NULL AND {all_finite_expr} AND exists(embedding, x -> x != 0)"
    )


def _sample_by_hash(
    vectors: DataFrame, num_rows: int, size: int, salt: str
) -> pa.Table:
    """Collect the ``size`` rows with the smallest hashes. A loose pre-filter limits the rows each task sends."""
    hashed_df = vectors.select(
        "vec_id",
        "embedding",
        (F.xxhash64(F.lit(salt), "vec_id") / 2.0**64 + 0.5).alias("draw"),
    )
    sample = (
        hashed_df.filter(F.col("draw") <= (1.2 * size + 50) / num_rows)
        .orderBy("draw")
        .limit(size)
        .toArrow()
    )
    return (
        sample if sample.num_rows else hashed_df.orderBy("draw").limit(size).toArrow()
    )


def _assign_lists(
    vectors: DataFrame, router: Router, min_candidates: int = 0
) -> DataFrame:
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "lists",
                pa.array(
                    router.lists(_embedding_matrix(batch), min_candidates),
                    pa.list_(pa.int32()),
                ),
            )

    return vectors.mapInArrow(route, _POSTINGS_SCHEMA)


def _calibrate_router(
    router: Router, postings: DataFrame, queries: pa.Table, settings: IndexSettings
) -> tuple[Router, float]:
    """Relax pruning until the sample queries reach the recall target. Return the router and its measured recall."""
    k = settings.recall_neighbours

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_knn(queries, pa.table(batch), k).to_batches()

    matches_df = postings.mapInArrow(
        brute_force, "vec_id bigint, lists array<int>, query_id bigint, score double"
    )
    if not (
        ground_truth := _rank_top_k(matches_df, k)
        .select("query_id", "vec_id", "lists")
        .distinct()
        .collect()
    ):
        return router, 1.0
    vectors = _embedding_matrix(queries)
    row_by_id = {
        vec_id: row for row, vec_id in enumerate(queries["vec_id"].to_pylist())
    }
    distances = (
        np.sqrt(squared_distances(vectors, router.graph.centroids))
        + np.finfo(np.float32).tiny
    )
    ratios = distances / distances.min(axis=1, keepdims=True)
    ranks = distances.argsort(axis=1).argsort(axis=1) + 1
    min_thresholds = [
        [metric[row_by_id[query_id], lists].min() for metric in (ranks, ratios)]
        for query_id, _, lists in ground_truth
    ]
    miss_rates = (1 - settings.recall_target) * np.array([1, 1 / 2, 1 / 4, 0])
    for probes, ratio in [
        *np.quantile(min_thresholds, 1 - miss_rates, axis=0),
        (len(router.residents), math.inf),
    ]:
        router = replace(router, probes=math.ceil(probes), ratio=float(ratio))
        probed = [set(lists.tolist()) for lists in router.lists(vectors, k + 1)]
        recall = float(
            np.mean(
                [
                    not probed[row_by_id[query_id]].isdisjoint(lists)
                    for query_id, _, lists in ground_truth
                ]
            )
        )
        if recall >= settings.recall_target:
            break
    return router, recall


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` matches. Replicas share a rank, and Spark prunes per task before the shuffle."""
    rank = F.expr("dense_rank() OVER (PARTITION BY query_id ORDER BY score, vec_id)")
    return matches.withColumn("rank", rank).filter(f"rank <= {k}")


def _exact_knn(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest candidates, with ``query_id`` and ``score`` in place of ``embedding``."""
    query_indices = []
    candidate_indices = []
    scores = []
    if queries.num_rows and candidates.num_rows:
        query_vectors = _embedding_matrix(queries)
        candidate_vectors = _embedding_matrix(candidates)
        query_ids = queries["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        approx_sq_dists = squared_distances(query_vectors, candidate_vectors)
        # Widen the shortlist to allow for rounding error, duplicates and self-matches, then re-rank by exact distance.
        kth = min(
            k + len(candidate_ids) - len(np.unique(candidate_ids)),
            len(candidate_ids) - 1,
        )
        cutoffs = np.partition(approx_sq_dists, kth, axis=1)[:, kth] * (
            1 + 1e-9
        ) + 1e-9 * np.square(query_vectors).sum(axis=1)
        for row, (vector, cutoff) in enumerate(zip(query_vectors, cutoffs)):
            shortlist = np.flatnonzero(
                (approx_sq_dists[row] <= cutoff) & (candidate_ids != query_ids[row])
            )
            exact_dists = np.sqrt(
                np.square(candidate_vectors[shortlist] - vector).sum(axis=1)
            )
            nearest = np.lexsort([candidate_ids[shortlist], exact_dists])[: max(kth, k)]
            query_indices += [row] * len(nearest)
            candidate_indices += shortlist[nearest].tolist()
            scores += exact_dists[nearest].tolist()
    matches = candidates.drop_columns("embedding").take(
        pa.array(candidate_indices, pa.int64())
    )
    matches = matches.append_column(
        "query_id", queries["vec_id"].take(pa.array(query_indices, pa.int64()))
    )
    return matches.append_column("score", pa.array(scores, pa.float64()))


def _embedding_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(batch["embedding"]).to_numpy().reshape(batch.num_rows, -1)
