"""Split a grid chronologically and label each bin by whether a hazard follows it."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.columns import CALENDAR_FEATURES, FEATURES, FLAGS
from levelcast.functions.risk import hazard_label, meets_threshold
from levelcast.functions.sql import double
from levelcast.functions.time import instant
from levelcast.operators.quantiles import (
    compute_column_quantile,
    compute_grouped_quantiles,
)
from levelcast.operators.resample import STATION_KEYS
from levelcast.operators.skew import lookup_join
from levelcast.operators.timeline import Timeline, collect_timeline
from levelcast.settings import DatasetSettings
from levelcast.sources.scratch import materialize

SPLITS = ("train", "valid", "test")
HOLDOUT_SPLITS = ("valid", "test")

HAS_OUTCOME = "level_signal IS NOT NULL AND future_level IS NOT NULL"


@dataclass(frozen=True)
class LabelledDataset:
    """A time grid with hazard labels and split assignments.

    ``rows`` holds the bins with a known outcome, plus their ``target`` and ``split``. ``grid`` holds
    all bins. ``threshold`` is None if the training split is empty. ``source_files`` is the number of
    input station files, if the dataset was loaded from files.
    """

    rows: DataFrame
    grid: DataFrame
    threshold: float | None
    settings: DatasetSettings
    source_files: int = 0

    @property
    def train(self) -> DataFrame:
        return self.rows.where("split = 'train'")

    @property
    def held_out(self) -> DataFrame:
        return self.rows.where("split != 'train'")


def get_split_boundaries(
    times: Timeline, settings: DatasetSettings = DatasetSettings()
) -> list[datetime | None]:
    """Return the start timestamps of the validation and test splits."""
    return [
        times.at(int(len(times) * fraction))
        for fraction in (settings.train_end, settings.valid_end)
    ]


def split_case_sql(valid_start: str, test_start: str) -> str:
    return f"CASE WHEN time < {valid_start} THEN 'train' WHEN time < {test_start} THEN 'valid' ELSE 'test' END"


def split_by_time(
    grid: DataFrame, settings: DatasetSettings = DatasetSettings()
) -> DataFrame:
    """Keep the bins with a known outcome and assign ``split`` by rank among their distinct timestamps."""
    outcomes = grid.where(HAS_OUTCOME)
    return outcomes.withColumn(
        "split",
        F.expr(
            split_case_sql(
                *map(
                    instant, get_split_boundaries(collect_timeline(outcomes), settings)
                )
            )
        ),
    )


def label_hazards(
    grid: DataFrame,
    settings: DatasetSettings = DatasetSettings(),
    compact: bool = False,
) -> LabelledDataset:
    """Split a grid, compute one threshold from the training levels of all stations, and label the bins.

    The grid is materialized once. Set ``compact`` to reduce disk usage at the cost of speed.
    """
    grid = materialize(grid, compact)
    split_df = split_by_time(grid, settings)
    [threshold] = compute_column_quantile(
        split_df.where("split = 'train'"), ["level_signal"], settings.hazard_percentile
    )
    target_expr = f"{hazard_label('future_level', double(threshold))} AS target"
    return LabelledDataset(
        split_df.selectExpr(*grid.columns, target_expr, "split"),
        grid,
        threshold,
        settings,
    )


def count_hazards(dataset: LabelledDataset) -> DataFrame:
    """Compute the bin count, hazard count, hazard rate and time range per station and split."""
    agg_exprs = (
        "count(*) AS bins",
        "sum(target) AS hazards",
        "sum(target) / count(*) AS hazard_rate",
        "min(time) AS first_time",
        "max(time) AS last_time",
    )
    return dataset.rows.groupBy("station_id", "split").agg(*map(F.expr, agg_exprs))


def summarise_splits(dataset: LabelledDataset) -> DataFrame:
    """Return each split's distinct timestamp count, time range, row and hazard counts, and hazard threshold."""
    agg_exprs = (
        "count(DISTINCT time) AS times",
        "min(time) AS first_time",
        "max(time) AS last_time",
        "count(*) AS bins",
        "sum(target) AS hazards",
        f"{double(dataset.threshold)} AS hazard_threshold",
    )
    return dataset.rows.groupBy("split").agg(*map(F.expr, agg_exprs))


def feature_medians(
    train_df: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[float, ...]:
    """Compute the exact median of each feature, defaulting to 0 if it has no non-null values."""
    discrete_cols = [name for name in features if name in (*FLAGS, *CALENDAR_FEATURES)]
    continuous_cols = [name for name in features if name not in discrete_cols]
    with ThreadPoolExecutor(1) as pool:
        discrete_future = pool.submit(
            inheritable_thread_target(train_df.sparkSession)(_compute_discrete_medians),
            train_df,
            discrete_cols,
        )
        medians = (
            dict(
                zip(
                    continuous_cols,
                    compute_column_quantile(train_df, continuous_cols, 0.5),
                    strict=True,
                )
            )
            if continuous_cols
            else {}
        )
        medians |= discrete_future.result()
    return tuple(medians.get(name) or 0.0 for name in features)


def impute_features(
    rows: DataFrame, medians: Sequence[float], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Cast features to double and impute nulls with medians; ``filled_features`` counts imputed values per row."""
    return rows.selectExpr(
        *(name for name in rows.columns if name not in features),
        *(
            f"coalesce(double({name}), {double(median)}) AS {name}"
            for name, median in zip(features, medians, strict=True)
        ),
        f"{' + '.join(f'int({name} IS NULL)' for name in features)} AS filled_features",
    )


def summarise_imputation(dataset: LabelledDataset) -> DataFrame:
    """Return each feature's training median and the number of rows imputed with it across all splits."""
    fill_values = zip(FEATURES, feature_medians(dataset.train), strict=True)
    stack_args = ", ".join(
        f"'{name}', {double(median)}, count_if({name} IS NULL)"
        for name, median in fill_values
    )
    return dataset.rows.selectExpr(
        f"stack({len(FEATURES)}, {stack_args}) AS (feature, fill_value, filled_rows)"
    )


def with_station_threshold(dataset: LabelledDataset) -> DataFrame:
    """Add the per-station ``own_threshold`` and ``own_target``; both are null for stations with no training rows."""
    quantiles = {"own_threshold": dataset.settings.hazard_percentile}
    train_thresholds = compute_grouped_quantiles(
        dataset.train, STATION_KEYS, "level_signal", quantiles
    ).drop("value_count")
    thresholds = materialize(
        dataset.rows.select("station_id")
        .distinct()
        .join(train_thresholds, "station_id", "left")
    )
    joined = lookup_join(dataset.rows, thresholds, STATION_KEYS)
    return joined.withColumn(
        "own_target", F.expr(f"int({meets_threshold('future_level', 'own_threshold')})")
    )


def compare_thresholds(dataset: LabelledDataset) -> DataFrame:
    """Compare each station's threshold with the pooled threshold, including the hazard count under each."""
    agg_exprs = (
        "count(*) AS bins",
        "count_if(split = 'train') AS train_bins",
        "max(own_threshold) AS own_threshold",
        f"{double(dataset.threshold)} AS pooled_threshold",
        "sum(own_target) AS own_hazards",
        "sum(target) AS pooled_hazards",
    )
    return (
        with_station_threshold(dataset)
        .groupBy("station_id")
        .agg(*map(F.expr, agg_exprs))
    )


def _compute_discrete_medians(
    rows: DataFrame, names: Sequence[str]
) -> dict[str, float]:
    """Compute medians of low-cardinality columns (flags, hours, weekdays) from a single grouped count."""
    value_counts = rows.groupBy(*names).count().toArrow().to_pandas()
    medians = {}
    for name in names:
        cum_counts = value_counts.groupby(name)["count"].sum().cumsum()
        if len(cum_counts):
            median_indices = np.searchsorted(
                cum_counts,
                [(cum_counts.iloc[-1] + 1) // 2, cum_counts.iloc[-1] // 2 + 1],
            )
            medians[name] = float(cum_counts.index.to_numpy()[median_indices].mean())
    return medians
