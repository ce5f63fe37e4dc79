"""Compact encoding for shuffling one record per token at a few bytes each.

A Spark row per token would be larger than the source text. Instead, each task packs its records into
one compressed block per shard, and Spark shuffles and stores one row per block. Records are the
columns of an int64 matrix: key fields first, followed by any value fields. Values are stored as
byte-swapped doubles, so whole-number counts encode as small integers.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from levelcast.llm.arrays import (
    gather,
    hash_fields,
    lengths_to_offsets,
    sort_hashes,
    stable_argsort,
    value_counts,
)

BLOCKS_SCHEMA = "shard int, records binary, kind int"

# Bounded-size (kind, records) chunks, in ascending order of kind.
Parts = Iterator[tuple[int, np.ndarray]]

_RECORDS_PER_PART = 1 << 18

# Block header: field count, record count, and whether the first field is delta-encoded.
_HEADER_FORMAT = "<2i?"

# Each integer is stored as a lead byte (high bits) and a low byte. Lead bytes at or above this
# threshold indicate an additional middle byte, stored later in the block.
_WIDE_LEAD = 224

# Sentinel for integers that overflow the three-byte encoding. These are stored separately as full int64s.
_LONG = (255 - _WIDE_LEAD) << 16


def encode_records(keys: Iterable[np.ndarray], *values: np.ndarray) -> np.ndarray:
    return np.vstack(
        [
            *keys,
            *(
                np.asarray(value, np.float64).view(np.int64).byteswap()
                for value in values
            ),
        ]
    )


def decode_floats(field: np.ndarray) -> np.ndarray:
    return field.byteswap().view(np.float64)


def sum_by_key(records: np.ndarray, num_key_fields: int) -> np.ndarray:
    """Sum the value fields, returning one record per key. Single-field keys are returned in ascending order."""
    keys = records[:num_key_fields]
    order, hashes = sort_hashes(keys[0] if num_key_fields == 1 else hash_fields(keys))
    is_first = np.ones(len(order), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:])
    sums = gather(records, order.compress(is_first))
    duplicate_positions = np.flatnonzero(~is_first)
    group_ids = duplicate_positions - np.arange(1, len(duplicate_positions) + 1)
    duplicate_indices = gather(order, duplicate_positions)
    for total, field in zip(
        sums[num_key_fields:], records[num_key_fields:], strict=True
    ):
        np.add.at(
            total.byteswap(inplace=True).view(np.float64),
            group_ids,
            decode_floats(gather(field, duplicate_indices)),
        )
        total.byteswap(inplace=True)
    return sums


def sum_parts_by_key(parts: Iterable[np.ndarray], num_key_fields: int) -> np.ndarray:
    """Apply ``sum_by_key`` incrementally, so memory scales with the distinct keys. Requires at least one part."""
    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(pending.shape[1] for pending in buffer[1:]) > max(
            buffer[0].shape[1], 4 * _RECORDS_PER_PART
        ):
            buffer = [sum_by_key(np.hstack(buffer), num_key_fields)]
    return sum_by_key(np.hstack(buffer), num_key_fields)


def partition_records(
    kind: int, records: np.ndarray, shards: np.ndarray | int
) -> pa.RecordBatch:
    """Partition records by shard and serialize them into one ``BLOCKS_SCHEMA`` row per shard."""
    sorted_records = (
        gather(records, stable_argsort(shards)) if np.ndim(shards) else records
    )
    shard_ids, counts = value_counts(
        np.broadcast_to(shards, records.shape[1]).astype(np.int32)
    )
    offsets = lengths_to_offsets(counts).tolist()
    blocks = [
        _serialize_records(sorted_records[:, start:stop])
        for start, stop in zip(offsets, offsets[1:])
    ]
    return pa.record_batch(
        {
            "shard": shard_ids,
            "records": pa.array(blocks, pa.binary()),
            "kind": np.full(len(blocks), kind, np.int32),
        }
    )


def map_shards(
    blocks: DataFrame,
    func: Callable[[int, Parts], Iterator[pa.RecordBatch]],
    schema: str = BLOCKS_SCHEMA,
) -> DataFrame:
    """Repartition blocks by shard and stream each shard's records through ``func``."""
    return map_blocks(
        blocks.repartition("shard").sortWithinPartitions("shard", "kind"), func, schema
    )


def map_blocks(
    blocks: DataFrame,
    func: Callable[[int, Parts], Iterator[pa.RecordBatch]],
    schema: str = BLOCKS_SCHEMA,
) -> DataFrame:
    """Stream each run of consecutive blocks with the same shard through ``func``, without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["shard"].to_pylist(), batch["kind"].to_pylist(), batch["records"]
            )
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            yield from func(shard, _parts(shard_rows))

    return blocks.mapInArrow(process_partition, schema)


def collect_records(blocks: DataFrame, num_fields: int) -> np.ndarray:
    """Collect blocks to the driver as one record matrix. Use only when the input is known to be small."""
    collected = [
        _deserialize_records(row.records) for row in blocks.select("records").collect()
    ]
    return np.hstack([np.zeros((num_fields, 0), np.int64), *collected])


def _parts(rows: Iterable[tuple]) -> Parts:
    for kind, kind_rows in groupby(rows, itemgetter(1)):
        buffer, num_records = [], 0
        for _, _, block in kind_rows:
            buffer.append(_deserialize_records(block.as_buffer()))
            num_records += buffer[-1].shape[1]
            if num_records >= _RECORDS_PER_PART:
                yield kind, np.hstack(buffer)
                buffer, num_records = [], 0
        if buffer:
            yield kind, np.hstack(buffer)


def _serialize_records(records: np.ndarray) -> bytes:
    """Serialize records into a zstd-compressed block.

    Most values are small, so each field's lead and low bytes compress best as separate byte planes.
    """
    values = records.flatten()
    deltas = np.diff(records[0])
    is_delta_encoded = 2 * np.count_nonzero(deltas.view(np.uint64) < 1 << 8) > len(
        deltas
    )
    if is_delta_encoded:
        values[1 : records.shape[1]] = deltas
    clamped = np.minimum(values.view(np.uint64), _LONG).astype(np.uint32)
    lead_bytes = np.minimum(clamped >> 8, (clamped >> 16) + _WIDE_LEAD).astype(np.uint8)
    [wide_indices] = (lead_bytes >= _WIDE_LEAD).nonzero()
    wide_values = gather(clamped, wide_indices)
    middle_bytes = (wide_values.compress(wide_values < _LONG) >> 8).astype(np.uint8)
    overflow_indices = wide_indices.compress(wide_values == _LONG)
    byte_planes = (
        *lead_bytes.reshape(records.shape),
        *clamped.astype(np.uint8).reshape(records.shape),
    )
    compressed = [
        pa.compress(section, "zstd", asbytes=True)
        for section in (*byte_planes, middle_bytes, gather(values, overflow_indices))
    ]
    sizes = struct.pack(f"<{len(compressed)}i", *map(len, compressed))
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, *records.shape, is_delta_encoded),
            sizes,
            *compressed,
        ]
    )


def _deserialize_records(block: bytes | pa.Buffer) -> np.ndarray:
    (num_fields, num_records, is_delta_encoded), header_size = struct.unpack_from(
        _HEADER_FORMAT, block
    ), struct.calcsize(_HEADER_FORMAT)
    sizes = struct.unpack_from(f"<{2 * num_fields + 2}i", block, header_size)
    sections = (
        block[start:stop]
        for start, stop in pairwise(
            accumulate(sizes, initial=header_size + 4 * len(sizes))
        )
    )

    def decompress_next(size: int) -> np.ndarray:
        return np.frombuffer(
            pa.decompress(next(sections), size, "zstd", asbytes=True), np.uint8
        )

    lead_bytes, low_bytes = np.concatenate(
        [decompress_next(num_records) for _ in range(2 * num_fields)]
    ).reshape(2, -1)
    values = (lead_bytes.astype(np.uint16) << 8 | low_bytes).astype(np.int64)
    [wide_indices] = (lead_bytes >= _WIDE_LEAD).nonzero()
    wide_values = (gather(lead_bytes, wide_indices) - _WIDE_LEAD).astype(
        np.int32
    ) << 16 | gather(low_bytes, wide_indices)
    [three_byte_indices], overflow_indices = (
        wide_values < _LONG
    ).nonzero(), wide_indices.compress(wide_values == _LONG)
    values[gather(wide_indices, three_byte_indices)] = (
        gather(wide_values, three_byte_indices)
        | decompress_next(len(three_byte_indices)).astype(np.int64) << 8
    )
    values[overflow_indices] = decompress_next(8 * len(overflow_indices)).view(np.int64)
    if is_delta_encoded:
        np.cumsum(values[:num_records], out=values[:num_records])
    return values.reshape(num_fields, num_records)
