"""List station files and read CSV records by byte range using PyArrow file systems.

Spark's file listing skips empty files and names that start with an underscore, and its readers
support either file splitting or multiline quoted fields, but not both.
"""

import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import Any
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILES_SCHEMA = "path string, file_name string, size bigint, is_part boolean"

# A quoted field still open after this many bytes is treated as truncated, and its line as a separate record.
MAX_QUOTED_BYTES = 1 << 20

_CELL = rb'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_WELL_FORMED_RECORD = re.compile(_CELL + rb"(?:," + _CELL + rb")*+(?=[\r\n]|\Z)")

# Matches a Spark part file under a folder named after its station file.
_PART = re.compile(
    r"(?P<escaped>file_name=)?(?P<name>[^/]+)(/part=[^/]*)?/part-\d{5,}[^/]*"
)

# Matches Hadoop success markers and checksum files.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")

_CR, _LF = b"\r\n"


def resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and a path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)([^:]+):(//[^/]*)?(.*)", path
    ).groups()
    return pyarrow.fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{authority or '//'}{quote(uri_path)}"
    )


def find_files(folder: str, suffix: str, depth: int = 0) -> Iterator[dict[str, Any]]:
    """Yield ``FILES_SCHEMA`` rows for the station files ``depth`` levels below the fully qualified ``folder``."""
    file_system, base_path = resolve_filesystem(folder)
    for info in file_system.get_file_info(
        pyarrow.fs.FileSelector(base_path, allow_not_found=True, recursive=True)
    ):
        relative_path = info.path[len(base_path) :].lstrip("/")
        name = "/".join(relative_path.split("/")[depth:])
        if part_match := _PART.fullmatch(name):
            name = (
                unquote(part_match["name"])
                if part_match["escaped"]
                else part_match["name"]
            )
        elif "/" in name or not name or _METADATA_FILE_PATTERN.fullmatch(name):
            continue
        if info.is_file and name.endswith(suffix):
            yield {
                "path": f"{folder}/{relative_path}",
                "file_name": name,
                "size": info.size,
                "is_part": bool(part_match),
            }


def read_records_in_range(
    path: str,
    start: int,
    stop: int,
    is_part: bool,
    overlap_bytes: int = MAX_QUOTED_BYTES,
) -> pa.Array:
    """Return the records that start within a byte range as a binary array, without line terminators.

    In a plain file, LF, CRLF and CR terminate a record, except inside a quoted field of a well-formed
    record. Part files contain one record per LF-terminated line.
    """
    file_system, file_path = resolve_filesystem(path)
    offset = max(start - overlap_bytes, 0)
    with file_system.open_input_file(file_path) as file:
        size = file.size()
        data = file.read_at(min(stop + overlap_bytes, size) - offset, offset)
        while offset + len(data) < size and not re.compile(
            rb"\n" if is_part else rb"[\r\n]"
        ).search(data, stop - offset):
            data += file.read_at(len(data), offset + len(data))
    starts, ends = _find_line_offsets(data, is_part)
    bom_size = len(BOM_UTF8) if not offset and data.startswith(BOM_UTF8) else 0
    if not is_part:
        starts, ends = _merge_quoted_lines(data, starts, ends, bom_size)
    in_range = (starts >= start - offset) & (starts < min(stop - offset, len(data)))
    bounds = np.append(
        np.column_stack([np.maximum(starts[in_range], bom_size), ends[in_range]]),
        len(data),
    ).astype(np.int32)
    segments = pa.BinaryArray.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )
    return segments.take(np.arange(0, len(segments), 2))


def _find_line_offsets(data: bytes, only_lf: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each line, excluding its terminator."""
    byte_values = np.frombuffer(data, np.uint8)
    lf_offsets = np.flatnonzero(byte_values == _LF)
    cr_offsets = np.flatnonzero(byte_values == _CR)
    bare_cr_offsets = (
        cr_offsets[:0] if only_lf else cr_offsets[~np.isin(cr_offsets + 1, lf_offsets)]
    )
    line_breaks = np.sort(np.concatenate([lf_offsets, bare_cr_offsets]))
    ends = np.sort(
        np.concatenate(
            [lf_offsets - np.isin(lf_offsets - 1, cr_offsets), bare_cr_offsets]
        )
    )
    return np.append(0, line_breaks + 1), np.append(ends, len(data))


def _merge_quoted_lines(
    data: bytes, starts: np.ndarray, ends: np.ndarray, bom_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each line that has an unclosed quote with its continuation lines, if the record is well formed."""
    quote_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) == ord('"'))
    is_continuation = np.zeros(len(starts) + 1, bool)
    for line_index in np.flatnonzero(
        (np.searchsorted(quote_offsets, ends) - np.searchsorted(quote_offsets, starts))
        % 2
    ):
        if not is_continuation[line_index] and (
            match := _WELL_FORMED_RECORD.match(data, max(starts[line_index], bom_size))
        ):
            is_continuation[line_index + 1 : np.searchsorted(starts, match.end())] = (
                True
            )
    return starts[~is_continuation[:-1]], ends[~is_continuation[1:]]
