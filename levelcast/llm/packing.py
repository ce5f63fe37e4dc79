"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Packing is global across the corpus. The histogram of piece lengths determines which lengths share a
sequence (see ``complements``), and each piece is assigned a slot by its rank among pieces of equal length.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.llm.arrays import lengths_to_offsets, owners, concat_ranges
from levelcast.llm.complements import PackingPattern, packing_patterns
from levelcast.llm.tables import number_rows, store, unpack_row, pack_row
from levelcast.llm.tokenizing import TokenizerFile
from levelcast.llm.words import text_chunks
from levelcast.sources.scratch import create_local_df

ID_TYPE = np.dtype("<u4")

_SLOTS_SCHEMA = "slot_length long, first_rank long, end_rank long, each long, first_sequence long, first_offset long"

# Minimum partition count and approximate maximum partition size for ranking pieces of equal length.
_MIN_PARTITIONS = 32
_PIECES_PER_PARTITION = 100_000


@dataclass(frozen=True)
class PackingSettings:
    capacity: int = 2048
    end_id: int = 0
    tokenizer_path: str | None = None


def pack_documents(
    documents: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Split documents with ``split_into_pieces``, then add ``sequence_id`` and ``offset`` with ``assign_sequences``."""
    return assign_sequences(split_into_pieces(documents, settings), settings)


def split_into_pieces(
    documents: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize and split documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds token IDs as little-endian uint32. The full ``text`` is tokenized and ``end_id`` is
    appended, so a null or empty text yields only ``end_id``. Documents over the capacity are split into
    full pieces, with the remainder first. Each row is a separate document, even if its ID is null or
    duplicated. Other columns are ignored.
    """
    tokenizer = TokenizerFile.read(settings.tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in text_chunks(batches, 4 << 20):
            encoder = encoder or tokenizer.encoder()
            token_ids, offsets = encoder.encode(chunk["text"])
            ids_with_eos = np.insert(token_ids, offsets[1:], settings.end_id).astype(
                ID_TYPE, copy=False
            )
            yield _build_piece_batch(
                chunk["doc_id"], ids_with_eos, np.diff(offsets) + 1, settings.capacity
            )
        del encoder
        pa.default_memory_pool().release_unused()

    texts_df = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts_df.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def assign_sequences(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Add a contiguous, zero-based ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Existing columns with these two names are overwritten; all others are preserved. Empty input gives empty output.
    """
    pieces = store(pieces)
    histogram = dict(pieces.groupBy("length").count().collect())
    slots_df = create_local_df(
        pieces.sparkSession,
        _generate_slots(packing_patterns(histogram, settings.capacity)),
        _SLOTS_SCHEMA,
    )
    num_partitions = max(
        math.ceil(max(histogram.values(), default=0) / _PIECES_PER_PARTITION),
        _MIN_PARTITIONS,
    )
    salted_df = pieces.select(
        pack_row(pieces),
        "length",
        F.expr(f"pmod(xxhash64(doc_id, piece), {num_partitions}) AS part"),
    )
    order_by = ", ".join(
        f"row.{name}" for name in ("doc_id", "piece", "ids") if name in pieces.columns
    )
    ranked_df = number_rows(salted_df, ["length"], order_by, "rank")
    return unpack_row(
        ranked_df.join(
            F.broadcast(slots_df),
            F.expr("length = slot_length AND rank >= first_rank AND rank < end_rank"),
        ),
        sequence_id=F.expr("first_sequence + (rank - first_rank) DIV each"),
        offset=F.expr("first_offset + (rank - first_rank) % each * length"),
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = owners(piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(end - start) * ID_TYPE.itemsize),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(piece_idx), buffers
            ).cast(pa.binary()),
        }
    )


def _generate_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks for each length in each pattern. The row count depends only on the capacity."""
    next_rank, first_sequence = Counter(), 0
    for piece_counts, num_sequences in patterns:
        first_offset = 0
        for length, count in piece_counts.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_sequences, count, first_sequence, first_offset
            next_rank[length] += count * num_sequences
            first_offset += count * length
        first_sequence += num_sequences
