"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact Hamming distance search.

Distinct fingerprints are bucketed into cells by population count (popcount), and cells are split into
tiles. Flipping a bit changes a popcount by one, so tile pairs whose popcounts differ by more than the
radius cannot match and are pruned. The remaining pairs are compared exhaustively with XOR and popcount.
Larger corpora split the fingerprint into more segments, each with its own popcount, which prunes more
pairs without changing the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.llm.arrays import lengths_to_offsets, owners, concat_ranges
from levelcast.llm.components import EDGES_SCHEMA, connected_components, spanning_edges
from levelcast.llm.tables import Scratch, store
from levelcast.llm.words import Words, split_on_whitespace, text_chunks
from levelcast.operators.skew import salted_join

# Beyond these limits, more segments would overflow the cell id or replicate each tile too many times.
_MAX_SEGMENTS = 20
_MAX_NEIGHBOUR_CELLS = 1024


@dataclass(frozen=True)
class SimHashSettings:
    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    tile_rows: int = 512


def compute_fingerprints(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each document's full ``text``.

    A bit is set if it is set in the XXH64 hash of more than half of the text's word shingles, including
    duplicates. A text shorter than the shingle size is a single shingle. Null or blank text has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, 1 << 20):
            shingles, counts = _shingles(
                split_on_whitespace(chunk["text"]), settings.shingle_words
            )
            fingerprints = _majority_bits(_xxh64(shingles, settings.seed), counts)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "fingerprint": fingerprints}
            )

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts.mapInArrow(fingerprint_batches, "doc_id bigint, fingerprint bigint")


def near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every document; see ``group_fingerprints``.

    Null and blank texts form one group. Other columns are ignored, and empty input returns an empty result.
    """
    return group_fingerprints(compute_fingerprints(documents, settings), settings)


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each near-duplicate group, preserving all columns."""
    canonical_ids = (
        near_duplicate_groups(documents, settings)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    return documents.join(
        canonical_ids, documents["doc_id"] == canonical_ids["doc_id"], "left_semi"
    )


def group_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add ``component_id``: the smallest ``doc_id`` reachable through edges of Hamming distance at most ``radius``.

    Rows with a null ``doc_id`` are dropped, and duplicate rows are preserved. Fingerprints are
    deduplicated before comparison, so exact duplicates add no extra comparisons.
    """
    fingerprints = store(
        fingerprints.select("doc_id", "fingerprint").filter("doc_id IS NOT NULL")
    )
    with Scratch() as scratch:
        nodes = scratch.store(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        roots = connected_components(
            _find_near_duplicate_edges(nodes, settings, scratch)
        )
        groups = store(
            nodes.join(roots, "node", "left").selectExpr(
                "fingerprint", "nvl(target, node) AS component_id"
            )
        )
    return salted_join(fingerprints, groups, ["fingerprint"], ["doc_id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def _find_near_duplicate_edges(
    nodes: DataFrame, settings: SimHashSettings, scratch: Scratch
) -> DataFrame:
    """Return spanning edges that connect all nodes within the radius. Nodes with equal popcounts share a cell."""
    widths = _segment_widths(nodes.count(), settings)
    bucketed_nodes = nodes.withColumn("cell", F.expr(_cell_id(widths)))
    cells = scratch.store(
        bucketed_nodes.groupBy("cell").agg(
            F.expr(f"ceil(count(*) / {settings.tile_rows}) AS tiles")
        )
    )
    tiles = scratch.store(
        salted_join(bucketed_nodes, cells, ["cell"], ["fingerprint"])
        .groupBy("cell", F.expr("pmod(xxhash64(fingerprint), tiles) AS tile"))
        .agg(F.expr("collect_list(struct(fingerprint, node)) AS members"))
    )
    neighbour_offsets = F.lit(_neighbour_cell_offsets(widths, settings.radius)).cast(
        "array<bigint>"
    )
    tile_pairs = (
        cells.withColumn("step", F.explode(neighbour_offsets))
        .withColumn("other_cell", F.expr("cell + step"))
        .join(cells.toDF("other_cell", "other_tiles"), "other_cell")
        .withColumn("tile", F.expr("explode(sequence(0, tiles - 1))"))
        .join(tiles, ["cell", "tile"])
        .withColumn(
            "other_tile",
            F.expr("explode(sequence(if(step = 0, tile, 0), other_tiles - 1))"),
        )
        .join(
            tiles.toDF("other_cell", "other_tile", "others"),
            ["other_cell", "other_tile"],
        )
    )
    return tile_pairs.select("members", "others").mapInArrow(
        partial(_compare_tiles, settings.radius), EDGES_SCHEMA
    )


def _segment_widths(num_nodes: int, settings: SimHashSettings) -> list[int]:
    """Return the bit widths of the finest segmentation in which a typical cell still fills at least half a tile."""
    widths = [64]
    for num_segments in range(2, _MAX_SEGMENTS + 1):
        candidate_widths = [
            (64 + position) // num_segments for position in range(num_segments)
        ]
        collision_probability = math.prod(
            math.comb(2 * width, width) / 4**width for width in candidate_widths
        )
        if 2 * num_nodes * collision_probability < settings.tile_rows:
            break
        if (
            len(_neighbour_cell_offsets(candidate_widths, settings.radius))
            > _MAX_NEIGHBOUR_CELLS
        ):
            break
        widths = candidate_widths
    return widths


def _place_values(widths: list[int]) -> list[int]:
    return [
        math.prod(width + 1 for width in widths[:position])
        for position in range(len(widths))
    ]


def _cell_id(widths: list[int]) -> str:
    """Build a SQL expression that encodes the segment popcounts as one mixed-radix integer."""
    return " + ".join(
        f"bit_count(shiftleft(shiftrightunsigned(fingerprint, {start}), {64 - width})) * {value}L"
        for start, width, value in zip(
            lengths_to_offsets(widths), widths, _place_values(widths)
        )
    )


def _neighbour_cell_offsets(widths: list[int], radius: int) -> list[int]:
    """Return the non-negative cell id offsets reachable by flipping at most ``radius`` bits."""
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * value
            for offset in offsets
            for value in _place_values(widths)
            for sign in (1, -1)
        }
    return sorted(offset for offset in offsets if offset >= 0)


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_matching_pairs() -> Iterator[np.ndarray]:
        for batch in batches:
            for (fingerprints, nodes), (other_fingerprints, other_nodes) in zip(
                _iter_tiles(batch["members"]), _iter_tiles(batch["others"])
            ):
                matches = np.flatnonzero(
                    np.bitwise_count(fingerprints[:, None] ^ other_fingerprints)
                    <= radius
                )
                if len(matches):
                    yield np.stack(
                        [
                            nodes[matches // len(other_fingerprints)],
                            other_nodes[matches % len(other_fingerprints)],
                        ]
                    )

    return spanning_edges(iter_matching_pairs())


def _iter_tiles(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    fingerprints, nodes = (field.to_numpy() for field in column.values.flatten())
    offsets = column.offsets.to_numpy()
    return (
        (fingerprints[start:stop].view(np.uint64), nodes[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    )


def _shingles(
    words: Words, shingle_size: int
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return all word shingles and the shingle count for each text."""
    lengths = np.minimum(words.counts, shingle_size)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    lengths = np.repeat(lengths, counts)
    shingle_words = words.values.take(
        concat_ranges(concat_ranges(words.offsets[:-1], counts), lengths)
    )
    return Words(shingle_words, lengths_to_offsets(lengths)).joined(), counts


def _xxh64(shingles: pa.LargeBinaryArray, seed: int) -> np.ndarray:
    digests = map(
        xxhash.xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(seed)
    )
    return np.fromiter(digests, np.uint64, len(shingles))


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text, return the bits set in more than half of its hashes. Votes are counted one byte at a time."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    histogram_offsets = owners(counts) * 256
    votes = [
        np.bincount(histogram_offsets + byte, minlength=len(counts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(votes) > counts[:, None], axis=1)
        .view(np.int64)
        .ravel()
    )
