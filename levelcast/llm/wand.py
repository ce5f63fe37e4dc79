"""An inverted index with block-max WAND search (Ding and Suel, 2011), vectorised across queries.

Blocks are fixed ranges of entry IDs, as in Dimopoulos et al. (2013), so they can be pruned using
only the block maxima. The search is exact: it returns every entry that scores at or above the
threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from levelcast.llm.arrays import split_by_budget, concat_ranges

# Entries per block. A term's postings in a block are stored as a one-byte bitmask.
BLOCK = 4

# Target number of cursors per batch.
_CURSORS = 1 << 17

# Prevents floating-point error in summed upper bounds from pruning an entry right at the threshold.
_SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by term and entry. A run holds the postings of one term in one block."""

    weights: np.ndarray
    run_block: np.ndarray
    run_entries: np.ndarray
    run_max: np.ndarray
    run_end: np.ndarray
    term_runs: np.ndarray
    term_max: np.ndarray

    @classmethod
    def build(
        cls, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray
    ) -> "BlockMaxIndex":
        """Build an index from distinct (term, entry) pairs with zero-based IDs and positive weights."""
        order = np.lexsort([entries, terms])
        terms, (blocks, offsets), weights = (
            terms[order],
            np.divmod(entries[order], BLOCK),
            weights[order],
        )
        starts = np.flatnonzero(
            (np.diff(terms, prepend=-1) != 0) | (np.diff(blocks, prepend=-1) != 0)
        )
        run_max = np.maximum.reduceat(weights, starts)
        term_runs = np.searchsorted(terms[starts], np.arange(terms[-1] + 2))
        term_max = np.zeros(terms[-1] + 1)
        np.maximum.at(term_max, terms[starts], run_max)
        run_entries = np.add.reduceat(1 << offsets, starts).astype(np.uint8)
        run_end = np.append(starts[1:], len(terms))
        return cls(
            weights, blocks[starts], run_entries, run_max, run_end, term_runs, term_max
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (query, entry, score) matches, given distinct (query, term) pairs sorted by query."""
        is_candidate = (
            np.bincount(queries, self.term_max[terms])[queries]
            >= threshold - _SCORE_TOLERANCE
        )
        queries = queries[is_candidate]
        terms = terms[is_candidate]
        first_run = self.term_runs[terms]
        run_counts = np.diff(self.term_runs)[terms]
        block_count = int(self.run_block.max()) + 1
        for start, stop in split_by_budget(
            np.bincount(queries, run_counts).astype(np.int64) + block_count, _CURSORS
        ):
            batch = slice(*np.searchsorted(queries, [start, stop]))
            runs = concat_ranges(first_run[batch], run_counts[batch])
            pair_ids = (
                np.repeat((queries[batch] - start) * block_count, run_counts[batch])
                + self.run_block[runs]
            )
            for pair_id, offset, score in self._walk(pair_ids, runs, threshold):
                yield start + pair_id // block_count, pair_id % block_count * BLOCK + offset, score

    def _walk(
        self, pair_ids: np.ndarray, runs: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run WAND for each (query, block) pair. A cursor is a bitmask of the remaining postings in its run."""
        is_candidate = (
            np.bincount(pair_ids, self.run_max[runs]) >= threshold - _SCORE_TOLERANCE
        )
        candidate_pairs = np.flatnonzero(is_candidate)
        candidate_idx = np.flatnonzero(is_candidate[pair_ids])
        pair_ids = (np.cumsum(is_candidate) - 1)[pair_ids[candidate_idx]]
        runs = runs[candidate_idx]
        cursors = self.run_entries[runs]
        while len(runs):
            # The pivot is the first entry where the cursors' cumulative upper bound reaches the threshold.
            positions = np.bitwise_count(~cursors & (cursors - 1))
            bounds = np.bincount(
                pair_ids * BLOCK + positions,
                self.run_max[runs],
                len(candidate_pairs) * BLOCK,
            )
            pivot = (
                bounds.reshape(-1, BLOCK).cumsum(axis=1) < threshold - _SCORE_TOLERANCE
            ).sum(axis=1)
            pivot_bit = (1 << pivot).astype(np.uint8)[pair_ids]
            cursors &= ~(pivot_bit - 1)
            at_pivot = np.flatnonzero(cursors & pivot_bit != 0)
            postings = self.run_end[runs[at_pivot]] - np.bitwise_count(
                cursors[at_pivot]
            )
            scores = np.bincount(
                pair_ids[at_pivot], self.weights[postings], len(candidate_pairs)
            )
            matches = np.flatnonzero(scores >= threshold)
            yield candidate_pairs[matches], pivot[matches], scores[matches]
            cursors &= ~pivot_bit
            active = np.flatnonzero(cursors != 0)
            pair_ids = pair_ids[active]
            runs = runs[active]
            cursors = cursors[active]
