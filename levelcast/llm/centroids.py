"""The in-memory part of a vector index: balanced centroids and a graph for nearest-centroid search."""

import math
from dataclasses import dataclass

import numpy as np

# Number of array elements to process per chunk.
_MAX_CHUNK_ELEMENTS = 1 << 21

_SPLIT_PASSES = 8


def balanced_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Compute the centroids of ``k`` equal-sized clusters using bisecting k-means with balanced splits."""
    if k == 1:
        return sample.mean(axis=0, keepdims=True)
    split_idx = len(sample) * (k // 2) // k
    order = np.arange(len(sample))
    for _ in range(_SPLIT_PASSES):
        split_direction = sample[order[split_idx:]].mean(axis=0) - sample[
            order[:split_idx]
        ].mean(axis=0)
        order = np.argsort(sample @ split_direction, kind="stable")
    halves = (sample[np.sort(order[:split_idx])], k // 2), (
        sample[np.sort(order[split_idx:])],
        k - k // 2,
    )
    return np.vstack([balanced_centroids(*half) for half in halves])


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between rows with one matrix product. Loses precision for close vectors."""
    return np.maximum(
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1),
        0,
    )


@dataclass(frozen=True)
class CentroidGraph:
    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, degree: int) -> "CentroidGraph":
        """Link each centroid to its nearest neighbours, and add skip links at index offsets 1, 2, 4 and so on.

        ``balanced_centroids`` returns clusters in split order, so the skip links cross cluster
        boundaries at every scale and make every centroid reachable.
        """
        num_centroids = len(centroids)
        degree = min(degree, num_centroids - 1)
        nearest = [
            np.argpartition(squared_distances(chunk, centroids), degree, axis=1)[
                :, : degree + 1
            ].copy()
            for chunk in np.array_split(
                centroids,
                math.ceil(num_centroids * num_centroids / _MAX_CHUNK_ELEMENTS),
            )
        ]
        skip_links = (
            np.arange(num_centroids)[:, None]
            + (1 << np.arange(num_centroids.bit_length()))
        ) % num_centroids
        return cls(centroids, np.hstack([np.vstack(nearest), skip_links]))

    def search(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search each vector's ``beam_width`` nearest centroids. Return indices and distances, nearest first."""
        beam_width = min(beam_width, len(self.centroids))
        num_expand = math.ceil(beam_width / 16)
        cost = (
            len(self.centroids) // 8
            + num_expand * self.neighbours.shape[1] * vectors.shape[1]
        )
        chunks = np.array_split(
            vectors,
            np.clip(
                len(vectors) * cost // _MAX_CHUNK_ELEMENTS, 1, max(len(vectors), 1)
            ),
        )
        beams, distances = zip(
            *(self._walk(chunk, beam_width, num_expand) for chunk in chunks)
        )
        return np.vstack(beams), np.vstack(distances)

    def _walk(
        self, vectors: np.ndarray, beam_width: int, num_expand: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched beam search, expanding each beam's best ``num_expand`` centroids per step until none remain."""
        num_centroids = len(self.centroids)
        beam = np.zeros((len(vectors), beam_width), int)
        distances = np.full((len(vectors), beam_width), np.inf)
        expanded = np.ones(beam.shape, bool)
        visited = np.zeros((len(vectors), num_centroids), bool)
        active = np.arange(len(vectors))
        candidates = np.tile(
            np.arange(0, num_centroids, math.isqrt(num_centroids)), (len(vectors), 1)
        )
        while len(active):
            candidates = np.sort(candidates.reshape(len(active), -1), axis=1)
            is_new = ~visited[active[:, None], candidates] & (
                np.diff(candidates, axis=1, prepend=-1) != 0
            )
            visited[active[:, None], candidates] = True
            diffs = (
                vectors[active[np.nonzero(is_new)[0]]]
                - self.centroids[candidates[is_new]]
            )
            new_distances = np.full(candidates.shape, np.inf)
            new_distances[is_new] = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
            best = np.argsort(
                np.hstack([distances[active], new_distances]), axis=1, kind="stable"
            )[:, :beam_width]
            for state, additions in (
                (beam, candidates),
                (distances, new_distances),
                (expanded, ~is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], additions]), best, axis=1
                )
            active = active[~expanded[active].all(axis=1)]
            to_expand = np.argsort(expanded[active], axis=1, kind="stable")[
                :, :num_expand
            ]
            expanded[active[:, None], to_expand] = True
            candidates = self.neighbours[beam[active[:, None], to_expand]]
        return beam, distances
