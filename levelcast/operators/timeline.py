"""Rank the distinct timestamps of a grid without sorting or shuffling its rows."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.functions.sql import floor_div
from levelcast.functions.time import EPOCH, bin_index

# Number of bits in a Spark bitmap.
_PAGE_MINUTES = 32768


class Timeline:
    """Sorted distinct timestamps stored as bitmaps, one bit per minute (64 kB per year regardless of row count)."""

    def __init__(self, pages: Mapping[int, bytes] | None = None):
        self._pages = [
            (page, bitmap, int.from_bytes(bitmap).bit_count())
            for page, bitmap in sorted((pages or {}).items())
        ]

    def __len__(self) -> int:
        return sum(count for _, _, count in self._pages)

    def at(self, rank: int) -> datetime | None:
        """Return the timestamp at zero-based ``rank``, or None if it is past the end."""
        for page, bitmap, count in self._pages:
            if rank < count:
                minute_offsets = np.flatnonzero(
                    np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
                )
                return EPOCH + timedelta(
                    minutes=page * _PAGE_MINUTES + int(minute_offsets[rank])
                )
            rank -= count
        return None


def collect_timelines(df: DataFrame, keys: Sequence[str]) -> dict[tuple, Timeline]:
    """Collect a timeline per group of low-cardinality ``keys``. ``time`` must hold bin starts (whole minutes)."""
    minutes = df.selectExpr(*keys, f"{bin_index('time', 1)} AS minute")
    bitmaps = minutes.groupBy(
        *keys, F.expr(f"{floor_div('minute', _PAGE_MINUTES)} AS page")
    ).agg(F.expr(f"bitmap_construct_agg(pmod(minute, {_PAGE_MINUTES}))"))
    pages_by_group = defaultdict(dict)
    for *group, page, bitmap in bitmaps.collect():
        pages_by_group[tuple(group)][page] = bytes(bitmap)
    return defaultdict(
        Timeline, {group: Timeline(pages) for group, pages in pages_by_group.items()}
    )


def collect_timeline(df: DataFrame) -> Timeline:
    """Collect a single timeline for all rows of ``df``."""
    return collect_timelines(df, ())[()]
