"""Interpolation and feature expressions shared by training and all scoring jobs."""

from collections.abc import Sequence
from itertools import combinations

from levelcast.functions.time import utc_hour, utc_weekday

LAGS = (1, 3, 6)
MAX_LAG = max(LAGS)


def observed_point(measure: str) -> str:
    """Return a ``(bin, value)`` struct, or null if the measure is null."""
    return f"if({measure} IS NULL, NULL, named_struct('bin', bin, 'value', {measure}))"


def interpolate(bin_idx: str, left: str, right: str) -> str:
    """Linearly interpolate between two observed points at ``bin_idx``. If only one exists, use its value."""
    slope = f"({right}.value - {left}.value) / ({right}.bin - {left}.bin)"
    interpolated = f"if({bin_idx} = {left}.bin, {left}.value, {left}.value + {slope} * ({bin_idx} - {left}.bin))"
    return f"coalesce({interpolated}, {left}.value, {right}.value)"


def level_features(history: Sequence[str]) -> list[str]:
    """Build the eleven level features from a row's recent levels, ordered newest first.

    Rolling statistics ignore nulls. Lags beyond ``history`` fall back to its oldest entry.
    """
    current = history[0]
    lagged = {lag: history[min(lag, len(history) - 1)] for lag in LAGS}
    return [
        f"{current} AS level_signal",
        *(f"{level} AS level_lag_{lag}" for lag, level in lagged.items()),
        *(f"{current} - {level} AS level_diff_{lag}" for lag, level in lagged.items()),
        f"{_mean(history[:3])} AS level_roll_mean_3",
        f"{_mean(history[:6])} AS level_roll_mean_6",
        f"greatest({', '.join(history[:6])}) AS level_roll_max_6",
        f"{_sample_stddev(history[:3])} AS level_roll_std_3",
    ]


def calendar_features(timestamp: str) -> list[str]:
    return [
        f"{utc_hour(timestamp)} AS hour",
        f"{utc_weekday(timestamp)} AS day_of_week",
    ]


def _count(values: Sequence[str]) -> str:
    return "(" + " + ".join(f"int({value} IS NOT NULL)" for value in values) + ")"


def _total(values: Sequence[str]) -> str:
    return (
        "(" + " + ".join(f"coalesce({value}, 0D)" for value in reversed(values)) + ")"
    )


def _mean(values: Sequence[str]) -> str:
    return f"try_divide({_total(values)}, {_count(values)})"


def _sample_stddev(values: Sequence[str]) -> str:
    # Pairwise squared differences give exactly 0 for a constant series, regardless of its magnitude.
    squared_diffs = [f"({a} - {b}) * ({a} - {b})" for a, b in combinations(values, 2)]
    return f"sqrt(try_divide({_total(squared_diffs)}, {_count(values)} * ({_count(values)} - 1)))"
