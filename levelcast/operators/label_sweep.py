"""Compute hazard thresholds and class balance across a grid of labelling parameters."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.columns import MEASURES
from levelcast.functions.risk import meets_threshold
from levelcast.functions.sql import over
from levelcast.functions.time import bin_start
from levelcast.operators.labels import (
    HAS_OUTCOME,
    SPLITS,
    split_case_sql,
    get_split_boundaries,
)
from levelcast.operators.quantiles import compute_series_quantiles
from levelcast.operators.resample import (
    STATION_KEYS,
    BlockSpec,
    bin_readings,
    fill_grid,
)
from levelcast.operators.timeline import collect_timelines
from levelcast.sources.scratch import materialize, create_local_df


@dataclass(frozen=True)
class LabelParamGrid:
    """Labelling parameter values to sweep."""

    signals: Sequence[str] = MEASURES
    step_minutes: Sequence[int] = (5, 15)
    horizon_steps: Sequence[int] = (3, 6, 12)
    hazard_percents: Sequence[int] = (90, 95)

    @property
    def series(self) -> list[tuple[int, str, int]]:
        """The (step, signal, horizon) combinations that need separate rows; percentiles only affect labels."""
        return list(product(self.step_minutes, self.signals, self.horizon_steps))


def sweep_label_settings(
    readings: DataFrame, param_grid: LabelParamGrid = LabelParamGrid()
) -> DataFrame:
    """Compute the threshold and per-split row and hazard counts for every combination in ``param_grid``.

    One time grid is built per bin size, and all combinations share each subsequent pass over it.
    """
    spark = readings.sparkSession
    outcomes = _build_sweep_outcomes(readings, param_grid)

    boundary_rows = [
        (series, *get_split_boundaries(times))
        for (series,), times in collect_timelines(outcomes, ["series"]).items()
    ]
    boundaries = create_local_df(
        spark, boundary_rows, "series int, valid_start timestamp, test_start timestamp"
    )
    split_df = outcomes.join(F.broadcast(boundaries), "series").withColumn(
        "split", F.expr(split_case_sql("valid_start", "test_start"))
    )

    train_df = split_df.filter("split = 'train'").selectExpr(
        "series", "level_signal AS value"
    )
    thresholds = compute_series_quantiles(
        train_df, [percent / 100 for percent in param_grid.hazard_percents]
    )
    combinations = create_local_df(
        spark,
        [
            (
                series,
                signal,
                step,
                horizon,
                percent,
                thresholds[series][i] if series in thresholds else None,
            )
            for series, (step, signal, horizon) in enumerate(param_grid.series)
            for i, percent in enumerate(param_grid.hazard_percents)
        ],
        "series int, signal string, step_minutes int, horizon_steps int, hazard_percent int, hazard_threshold double",
    )

    is_hazard = meets_threshold("future_level", "hazard_threshold")
    count_conditions = {
        **{f"{name}_rows": f"split = '{name}'" for name in SPLITS},
        **{f"{name}_hazards": f"split = '{name}' AND {is_hazard}" for name in SPLITS},
    }
    keys = ["series", "hazard_percent"]
    counts = (
        split_df.join(F.broadcast(combinations), "series")
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    return (
        combinations.join(counts, keys, "left")
        .fillna(0, list(count_conditions))
        .select(*combinations.columns[1:], *count_conditions)
    )


def _build_sweep_outcomes(readings: DataFrame, param_grid: LabelParamGrid) -> DataFrame:
    """Build ``series``, ``time``, ``level_signal`` and ``future_level`` rows for every series in the sweep."""
    signal_horizons = list(product(param_grid.signals, param_grid.horizon_steps))
    blocks = BlockSpec(ahead=max(param_grid.horizon_steps))
    window = over([*STATION_KEYS, "block"], "bin")
    grids = []
    for step_index, step_minutes in enumerate(param_grid.step_minutes):
        grid = fill_grid(
            bin_readings(readings, param_grid.signals, (), step_minutes),
            param_grid.signals,
            blocks=blocks,
        )
        shifted = grid.selectExpr(
            "*",
            f"{step_index * len(signal_horizons)} AS first_series",
            f"{bin_start('bin', step_minutes)} AS time",
            *(
                f"lead({signal}, {steps}) {window} AS {signal}_{steps}"
                for signal, steps in signal_horizons
            ),
        )
        grids.append(
            shifted.filter(blocks.owns_bin).drop(*STATION_KEYS, "block", "bin")
        )
    stack_args = ", ".join(
        f"first_series + {i}, {signal}, {signal}_{steps}"
        for i, (signal, steps) in enumerate(signal_horizons)
    )
    unpivot_expr = f"stack({len(signal_horizons)}, {stack_args}) AS (series, level_signal, future_level)"
    return (
        materialize(reduce(DataFrame.union, grids))
        .selectExpr("time", unpivot_expr)
        .filter(HAS_OUTCOME)
    )
