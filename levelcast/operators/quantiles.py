"""Compute exact quantiles and distribution profiles without loading a large series into one task.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module uses
iterative histogram refinement for large series instead: each pass counts the values per bucket, and
the next subdivides only the buckets that contain a target rank. Only counts are shuffled, and two
passes are usually enough.

Quantiles are interpolated linearly at position ``q * (count - 1)``. Values must be finite or null,
and deterministic across passes: read them from a table, not from a live source or a recomputed average.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelcast.columns import schema_ddl
from levelcast.functions.sql import (
    UP_TO_CURRENT_ROW,
    WHOLE_PARTITION,
    double,
    finite_or_null,
    over,
)
from levelcast.operators.skew import HOT_ROWS, MAX_HOT_KEYS, find_hot_keys
from levelcast.sources.scratch import materialize, create_local_df

PROFILE_QUANTILES = {"p01": 0.01, "p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}
PROFILE_COLUMNS = ("count", "min", *PROFILE_QUANTILES, "max", "mean", "std")
PROFILE_SCHEMA = f"count bigint, {schema_ddl(PROFILE_COLUMNS[1:], 'double')}"

# The first pass uses log-scale buckets because the scale of the values is unknown.
_INITIAL_BUCKET_EXPR = "floor(signum(value) * log1p(abs(value)) * 64)"

# Number of buckets that each later pass divides among the unresolved ranges.
HISTOGRAM_BUCKETS = 1 << 18


@dataclass(frozen=True)
class _ValueRange:
    """A range of ``count`` values in a series, from ``low`` to ``high``, preceded by ``below`` smaller values."""

    series: int
    low: float
    high: float
    below: int
    count: int


def unpivot_to_series(
    df: DataFrame, columns: Sequence[str], first: int | str = 0
) -> DataFrame:
    """Unpivot ``columns`` to (``series``, ``value``) rows. IDs start at ``first``, an integer or SQL expression."""
    array_args = ", ".join(f"double({column})" for column in columns)
    exploded = df.selectExpr(
        f"{first} AS first", f"posexplode(array({array_args})) AS (position, value)"
    )
    return exploded.selectExpr("first + position AS series", "value")


def compute_series_quantiles(
    values: DataFrame, quantiles: Sequence[float], num_buckets: int = HISTOGRAM_BUCKETS
) -> dict[int, list[float]]:
    """Compute quantiles for a few large series, given as (``series``, ``value``) rows.

    Series without values are omitted from the result.
    """
    values = values.filter(f"{finite_or_null('value')} IS NOT NULL")
    histograms = _collect_histograms(
        values.selectExpr(
            "series AS part", f"{_INITIAL_BUCKET_EXPR} AS bucket", "value"
        )
    )
    positions, rank_ranges = {}, {}
    for series, histogram in histograms.items():
        ranges = _histogram_to_ranges(series, 0, histogram)
        positions[series] = [
            q * (ranges[-1].below + ranges[-1].count - 1) for q in quantiles
        ]
        for rank in {
            round_fn(position)
            for position in positions[series]
            for round_fn in (math.floor, math.ceil)
        }:
            rank_ranges[series, rank] = _find_range_for_rank(ranges, rank)

    while unresolved := {r for r in rank_ranges.values() if r.low < r.high}:
        subranges = _subdivide_ranges(values, list(unresolved), num_buckets)
        rank_ranges = {
            key: _find_range_for_rank(subranges.get(r, [r]), key[1])
            for key, r in rank_ranges.items()
        }

    def interpolate_at(series: int, position: float) -> float:
        low = rank_ranges[series, math.floor(position)].low
        high = rank_ranges[series, math.ceil(position)].low
        return min(high, low + (high - low) * (position % 1))

    return {
        series: [interpolate_at(series, position) for position in targets]
        for series, targets in positions.items()
    }


def compute_column_quantile(
    df: DataFrame, columns: Sequence[str], quantile: float
) -> list[float | None]:
    """Return the given quantile for each column, or None for a column without values."""
    series_quantiles = compute_series_quantiles(
        unpivot_to_series(df, columns), [quantile]
    )
    return [series_quantiles.get(series, [None])[0] for series in range(len(columns))]


def compute_grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    hot_key_threshold: int = HOT_ROWS,
) -> DataFrame:
    """Return ``value_count`` and each named quantile for every group with non-null values.

    Regular groups are sorted in parallel, while hot keys use histogram refinement. If the hot key
    limit is reached, the remaining groups use a range-partitioned sort. Keys must not be null.
    """
    keys = list(keys)
    values = df.selectExpr(*keys, f"double({column}) AS value").filter(
        "value IS NOT NULL"
    )
    hot_keys = find_hot_keys(values, keys, hot_key_threshold)
    if hot_keys is None:
        return _compute_quantiles_by_sort(values, keys, quantiles)
    hot_values = values.join(F.broadcast(hot_keys), keys).selectExpr(
        "hot_key AS series", "value"
    )
    series_quantiles = compute_series_quantiles(hot_values, list(quantiles.values()))
    schema = ", ".join(["hot_key bigint", *(f"{name} double" for name in quantiles)])
    hot_quantiles = create_local_df(
        df.sparkSession,
        [(series, *stats) for series, stats in series_quantiles.items()],
        schema,
    )
    quantile_fn = (
        _compute_quantiles_by_sort
        if len(series_quantiles) < MAX_HOT_KEYS
        else _compute_quantiles_by_range
    )
    other_groups = quantile_fn(
        values.join(F.broadcast(hot_keys), keys, "left_anti"), keys, quantiles
    )
    hot_groups = hot_keys.join(hot_quantiles, "hot_key").selectExpr(
        *keys, "group_rows AS value_count", *quantiles
    )
    return other_groups.unionByName(hot_groups)


def summary_stat_exprs(column: str) -> list[Column]:
    """Return aggregate expressions for ``count``, ``min``, ``max``, ``mean`` and ``std`` (sample)."""
    functions = {
        "count": "count",
        "min": "min",
        "max": "max",
        "mean": "avg",
        "std": "stddev_samp",
    }
    return [
        F.expr(f"{function}({column}) AS {name}")
        for name, function in functions.items()
    ]


def describe(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute exact summary statistics for ``column`` per group. All-null groups are kept with count 0."""
    stats = df.groupBy(*keys).agg(*summary_stat_exprs(column))
    quantiles = compute_grouped_quantiles(df, keys, column, PROFILE_QUANTILES)
    return stats.join(quantiles, list(keys), "left").select(*keys, *PROFILE_COLUMNS)


def describe_series(values: DataFrame, num_series: int) -> list[dict[str, float]]:
    """Compute exact summary statistics for each series ID below ``num_series``. Empty series have only a count."""
    stats = {
        row.series: row.asDict()
        for row in values.groupBy("series").agg(*summary_stat_exprs("value")).collect()
    }
    quantiles = compute_series_quantiles(values, list(PROFILE_QUANTILES.values()))
    profiles = {
        series: stats[series]
        | dict(zip(PROFILE_QUANTILES, quantiles[series], strict=True))
        for series in quantiles
    }
    return [profiles.get(series, {"count": 0}) for series in range(num_series)]


def _compute_quantiles_by_sort(
    values: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    ranked = values.selectExpr(
        *keys,
        "value",
        f"coalesce(lead(value) {over(keys, 'value')}, value) AS next_value",
        f"row_number() {over(keys, 'value')} - 1 AS rank",
        f"count(*) {over(keys, 'value', WHOLE_PARTITION)} - 1 AS last_rank",
    )

    def build_quantile_expr(name: str, quantile: float) -> Column:
        position = f"{double(quantile)} * last_rank"
        interpolated = (
            f"least(next_value, value + (next_value - value) * ({position} - rank))"
        )
        return F.expr(
            f"max(if(rank = floor({position}), {interpolated}, NULL)) AS {name}"
        )

    quantile_exprs = [
        build_quantile_expr(name, quantile) for name, quantile in quantiles.items()
    ]
    return ranked.groupBy(*keys).agg(F.expr("count(*) AS value_count"), *quantile_exprs)


def _compute_quantiles_by_range(
    values: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles by range-partitioning distinct values and offsetting ranks by earlier partitions' counts."""
    value_counts = values.groupBy(*keys, "value").agg(F.expr("count(*) AS copies"))
    partitioned = materialize(
        value_counts.repartitionByRange(*keys, "value").withColumn(
            "part", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "part"]
    partition_sizes = partitioned.groupBy(*partition_keys).agg(
        F.expr("sum(copies) AS size")
    )
    offsets = partition_sizes.selectExpr(
        *partition_keys,
        f"sum(size) {over(keys, 'part', UP_TO_CURRENT_ROW)} - size AS earlier",
        f"sum(size) {over(keys, 'part', WHOLE_PARTITION)} AS value_count",
    )
    last_rank = f"earlier + sum(copies) {over(partition_keys, 'value', UP_TO_CURRENT_ROW)} - 1 AS last_rank"

    def build_quantile_expr(name: str, quantile: float) -> Column:
        position = f"{double(quantile)} * (value_count - 1)"
        low, high = (
            f"min(if(last_rank >= {round_fn}({position}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(
            f"least({high}, {low} + ({high} - {low}) * ({position} % 1)) AS {name}"
        )

    quantile_exprs = [
        build_quantile_expr(name, quantile) for name, quantile in quantiles.items()
    ]
    return (
        partitioned.join(offsets, partition_keys)
        .selectExpr("*", last_rank)
        .groupBy(*keys, "value_count")
        .agg(*quantile_exprs)
    )


def _collect_histograms(
    bucketed: DataFrame,
) -> dict[int, list[tuple[float, float, int]]]:
    """Collect the min, max and count of every non-empty ``bucket``, keyed by ``part``."""
    bucket_stats = bucketed.groupBy("part", "bucket").agg(
        F.min("value"), F.max("value"), F.count("value")
    )
    histograms = defaultdict(list)
    for part, _, low, high, count in bucket_stats.collect():
        histograms[part].append((low, high, count))
    return histograms


def _histogram_to_ranges(
    series: int, rank_offset: int, histogram: Sequence[tuple[float, float, int]]
) -> list[_ValueRange]:
    ranges = []
    for low, high, count in sorted(histogram):
        ranges.append(_ValueRange(series, low, high, rank_offset, count))
        rank_offset += count
    return ranges


def _find_range_for_rank(ranges: Sequence[_ValueRange], rank: int) -> _ValueRange:
    return ranges[bisect_right(ranges, rank, key=lambda r: r.below) - 1]


def _subdivide_ranges(
    values: DataFrame, ranges: Sequence[_ValueRange], num_buckets: int
) -> dict[_ValueRange, list[_ValueRange]]:
    """Split each range into equal-width buckets, or one bucket per distinct value if it has few enough values."""
    buckets_per_range = max(2, num_buckets // len(ranges))
    bounds = create_local_df(
        values.sparkSession,
        [
            (i, r.series, r.low, r.high, r.count <= buckets_per_range)
            for i, r in enumerate(ranges)
        ],
        "part int, series int, low double, high double, few boolean",
    )
    in_range = values.join(F.broadcast(bounds), "series").filter(
        "value >= low AND value <= high"
    )
    bucket_expr = (
        f"if(few, value, floor((value - low) / (high - low) * {buckets_per_range}))"
    )
    histograms = _collect_histograms(
        in_range.selectExpr("part", f"{bucket_expr} AS bucket", "value")
    )
    return {
        r: _histogram_to_ranges(r.series, r.below, histograms[i])
        for i, r in enumerate(ranges)
    }
