"""Cutting a batch of texts into words inside a task, without making a Python object for each."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from levelcast.llm.arrays import (
    hash_fields,
    lengths_to_offsets,
    owners,
    split_by_budget,
)

# How much text a task works on at once. A longer text is taken whole.
CHUNK_BYTES = 2 << 20

# What a row costs besides its text, so that empty texts fill a chunk too.
_ROW_BYTES = 256

WHITE_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class Words:
    """The words of several texts: those of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.LargeBinaryArray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        return owners(self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: the sum of those of its eight-byte parts, each with the length that is left."""
        data, offsets = utf8_buffers(self.values)
        sizes = np.diff(offsets)
        parts = (sizes + 7) >> 3
        first_parts = lengths_to_offsets(parts)
        starts = np.repeat(offsets[:-1] - 8 * first_parts[:-1], parts) + np.arange(
            0, 8 * first_parts[-1], 8
        )
        left = np.repeat(offsets[1:], parts) - starts
        eight_bytes_at = np.ndarray(
            len(data) + 1, "<i8", np.append(data, np.zeros(8, np.uint8)), strides=1
        )
        values = eight_bytes_at[starts] << np.maximum(64 - 8 * left, 0)
        return np.diff(
            lengths_to_offsets(hash_fields(values[None], hash_fields(left[None])))[
                first_parts
            ]
        )

    def joined(self) -> pa.LargeBinaryArray:
        """Each text's words with single spaces between them."""
        space = pa.scalar(" ", self.values.type)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(self.offsets, self.values), space
        )


def byte_classes(separators: str, symbols: str = "") -> bytes:
    """The class of each byte for ``split_words``: 0 separates, 2 makes words of symbols, and 1 is the rest."""
    return bytes(
        0 if chr(byte) in separators else 2 if chr(byte) in symbols else 1
        for byte in range(256)
    )


_NOT_ALPHANUMERIC = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_WHITE_SPACE_CLASSES = byte_classes(WHITE_SPACE)
_ALPHANUMERIC_CLASSES = byte_classes(_NOT_ALPHANUMERIC)
_ALPHABETIC_CLASSES = byte_classes(_NOT_ALPHANUMERIC + string.digits)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Whatever stands between ASCII white space, with A-Z in lower case."""
    return split_words(pc.ascii_lower(texts), _WHITE_SPACE_CLASSES)


def extract_words(texts: pa.Array, digits: bool = True) -> Words:
    """The runs of letters of any script, and of digits if wanted, in lower case."""
    other_marks = (
        r"[^\x00-\x7f\p{L}\p{M}\p{N}]" if digits else r"[^\x00-\x7f\p{L}\p{M}]"
    )
    blanked = pc.replace_substring_regex(pc.utf8_lower(texts), other_marks, " ")
    return split_words(
        blanked, _ALPHANUMERIC_CLASSES if digits else _ALPHABETIC_CLASSES
    )


def split_words(texts: pa.Array, classes: bytes) -> Words:
    """The runs of bytes of one class, without the separators. A null text has none."""
    data, offsets = utf8_buffers(texts)
    kinds = np.frombuffer(data.tobytes().translate(classes), np.uint8)
    runs, starts = split_bytes(data, offsets, kinds[1:] != kinds[:-1])
    wanted = kinds[starts] != 0
    return Words(runs.filter(wanted), np.searchsorted(starts[wanted], offsets))


def split_bytes(
    data: np.ndarray, offsets: np.ndarray, cut_after: np.ndarray
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Cut between the texts and after the marked bytes. Returns the parts and where they start."""
    is_edge = np.ones(len(data) + 1, bool)
    is_edge[1:-1] = cut_after
    is_edge[offsets] = True
    edges = np.flatnonzero(is_edge)
    buffers = [None, pa.py_buffer(edges), pa.py_buffer(data)]
    return (
        pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, buffers),
        edges[:-1],
    )


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them. A null text is empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive rows with about ``chunk_bytes`` of text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    return (slice(start, stop) for start, stop in split_by_budget(sizes, chunk_bytes))


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in batches that are bounded by the size of their column ``text``, not by their number."""
    for batch in batches:
        yield from (batch[rows] for rows in text_slices(batch["text"], chunk_bytes))
        # A worker outlives its task, and Arrow would keep for it all the memory that it has ever used.
        pa.default_memory_pool().release_unused()
