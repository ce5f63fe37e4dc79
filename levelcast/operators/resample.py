"""Resample irregular readings to a regular, gap-filled time grid.

No step sorts a whole series in one task. Readings are first reduced to bins with map-side
aggregation, and the bins are partitioned into time blocks. Interpolation can span gaps of any length,
so each block also receives the nearest bins outside it, found using one summary row per block.
The blocks can then be processed independently, regardless of the length or density of a series.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.columns import ALL_FLAGS, MEASURES
from levelcast.functions.levels import interpolate, observed_point
from levelcast.functions.sql import (
    UP_TO_CURRENT_ROW,
    WHOLE_PARTITION,
    finite_or_null,
    floor_div,
    over,
)
from levelcast.functions.time import bin_index, bin_start
from levelcast.session import get_shuffle_partitions
from levelcast.settings import STEP_MINUTES

STATION_KEYS = ("station_id",)

# Two weeks of five-minute bins. With its overlap, a block fits Spark's in-memory window buffer.
BLOCK_BINS = 4032


@dataclass(frozen=True)
class BlockSpec:
    """Layout for blocks of ``size`` bins, each overlapping ``back`` earlier and ``ahead`` later bins.

    The overlap allows lags and leads to be computed within a block without another shuffle. If
    ``changes`` names a column that counts new readings per bin, only the blocks they can affect are built.
    ``total_bins`` is the estimated grid size, used to choose enough partitions to sort in memory.
    """

    size: int = BLOCK_BINS
    back: int = 0
    ahead: int = 0
    changes: str | None = None
    total_bins: int = 0

    def start(self, block: str = "block") -> str:
        return f"(({block}) * {self.size} - {self.back})"

    def stop(self, block: str = "block") -> str:
        return f"(({block} + 1) * {self.size} + {self.ahead})"

    @property
    def holding_bin(self) -> str:
        """SQL expression for the array of blocks whose range contains the bin."""
        first = floor_div(f"bin - {self.ahead}", self.size)
        last = floor_div(f"bin + {self.back}", self.size)
        return f"sequence({first}, {last})"

    @property
    def owns_bin(self) -> str:
        """SQL predicate that is false for bins replicated into a block as overlap."""
        return f"block = {floor_div('bin', self.size)}"


def bin_readings(
    readings: DataFrame,
    measures: Sequence[str] = MEASURES,
    flags: Sequence[str] = ALL_FLAGS,
    step_minutes: int = STEP_MINUTES,
    keys: Sequence[str] = STATION_KEYS,
    counts: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate readings to one row per series and non-empty ``bin``.

    Each measure is the mean of its finite values, and each flag is 1 if set on any reading.
    ``counts`` lists additional aggregates, such as ``count(*) AS readings``. If ``tasks`` is given,
    rows are shuffled into that many partitions before aggregation to spread the bins evenly.
    """
    aggregates = [
        *counts,
        *(f"avg({finite_or_null(measure)}) AS {measure}" for measure in measures),
        *(f"max(if({flag} = 1, 1, 0)) AS {flag}" for flag in flags),
    ]
    binned = readings.filter("time IS NOT NULL").withColumn(
        "bin", F.expr(bin_index("time", step_minutes))
    )
    partitioned = binned.repartition(tasks, *keys, "bin") if tasks else binned
    return partitioned.groupBy(*keys, "bin").agg(*map(F.expr, aggregates))


def build_grid_segments(
    bins: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = STATION_KEYS,
    blocks: BlockSpec = BlockSpec(),
) -> DataFrame:
    """Build a compact grid with one row for each non-empty ``bin`` and its trailing gap, per ``block``.

    A row covers the bins from ``start`` to ``stop`` (exclusive). For each measure, ``<measure>_before``
    and ``<measure>_after`` are the observed points used to interpolate those bins.
    """
    block_keys = [*keys, "block"]
    window = over(block_keys, "bin")
    running_window = over(block_keys, "bin", UP_TO_CURRENT_ROW)
    block_filter = (
        f"max({blocks.changes}) {over(block_keys, 'bin', WHOLE_PARTITION)} > 0"
        if blocks.changes
        else "true"
    )
    segments = _with_neighbours(bins, measures, keys, blocks).selectExpr(
        "*",
        f"greatest(bin, {blocks.start()}) AS start",
        f"least(coalesce(lead(bin) {window}, bin + 1), {blocks.stop()}) AS stop",
        f"{block_filter} AS wanted",
        *(
            f"last({observed_point(measure)}) IGNORE NULLS {running_window} AS {measure}_before"
            for measure in measures
        ),
        *(
            f"lead({observed_point(measure)}) IGNORE NULLS {window} AS {measure}_after"
            for measure in measures
        ),
    )
    return segments.filter("wanted AND start < stop").drop("wanted")


def fill_grid(
    bins: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = STATION_KEYS,
    blocks: BlockSpec = BlockSpec(),
) -> DataFrame:
    """Fill the gaps between each series' first and last ``bin``, partitioned by ``keys`` and ``block``.

    Measures are interpolated linearly, and take the nearest value at either end. All other columns
    are treated as counts or flags and set to 0 in the added bins.
    """
    other_cols = [
        name for name in bins.columns if name not in (*keys, "bin", *measures)
    ]
    exploded = build_grid_segments(bins, measures, keys, blocks).selectExpr(
        "*", "explode(sequence(start, stop - 1)) AS filled"
    )
    return exploded.selectExpr(
        *keys,
        "block",
        "filled AS bin",
        *(
            f"{interpolate('filled', f'{measure}_before', f'{measure}_after')} AS {measure}"
            for measure in measures
        ),
        *(f"if(filled = bin, {name}, 0) AS {name}" for name in other_cols),
    )


def resample_to_grid(
    readings: DataFrame, step_minutes: int = STEP_MINUTES, block_bins: int = BLOCK_BINS
) -> DataFrame:
    """Resample readings to exactly one row per station and bin, with all measures and flags."""
    grid = fill_grid(
        bin_readings(readings, step_minutes=step_minutes),
        MEASURES,
        blocks=BlockSpec(block_bins),
    )
    return grid.selectExpr(
        "station_id", f"{bin_start('bin', step_minutes)} AS time", *MEASURES, *ALL_FLAGS
    )


def _with_neighbours(
    bins: DataFrame, measures: Sequence[str], keys: Sequence[str], blocks: BlockSpec
) -> DataFrame:
    """Assign bins to blocks, adding the nearest bin and nearest non-null value of each measure on both sides.

    A block that falls entirely within a gap contains only these neighbours.
    """
    assigned_bins = bins.selectExpr("*", f"explode({blocks.holding_bin}) AS block")
    other_cols = [
        name for name in bins.columns if name not in (*keys, "bin", *measures)
    ]
    boundary_cols = ["bin", *measures]

    def build_boundary_expr(agg_fn: str, column: str, condition: str) -> str:
        """Build SQL for the first or last matching bin where ``column`` is non-null, using sort-free aggregates."""
        bin_expr = f"if({column} IS NOT NULL AND {condition}, bin, NULL)"
        field_exprs = {
            "bin": f"{agg_fn}({bin_expr})",
            **dict.fromkeys(measures, "double(NULL)"),
        }
        # A neighbour's flags are never used, but pruning them here would make Spark scan and bin twice.
        field_exprs |= {name: f"max({name})" for name in other_cols}
        field_exprs |= {
            name: f"{agg_fn}_by({name}, {bin_expr})"
            for name in (column, blocks.changes)
            if name
        }
        fields = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
        return f"if({agg_fn}({bin_expr}) IS NULL, NULL, struct({fields}))"

    # Find each block's candidate neighbours for later and earlier blocks, excluding bins already in their range.
    before_next = f"bin < {blocks.start('block + 1')}"
    after_previous = f"bin >= {blocks.stop('block - 1')}"
    boundaries = assigned_bins.groupBy(*keys, "block").agg(
        *(
            F.expr(
                f"{build_boundary_expr('max', column, before_next)} AS last_{column}"
            )
            for column in boundary_cols
        ),
        *(
            F.expr(
                f"{build_boundary_expr('min', column, after_previous)} AS first_{column}"
            )
            for column in boundary_cols
        ),
    )

    # Replicate each non-empty block's summary row to the empty blocks that follow it.
    window = over(keys, "block")
    covered_blocks = boundaries.selectExpr(
        "*",
        f"coalesce(lead(block) {window} - 1, block) AS last_covered",
        *(
            f"lag(last_{column}) IGNORE NULLS {window} AS earlier_{column}"
            for column in boundary_cols
        ),
        *(
            f"lead(first_{column}) IGNORE NULLS {window} AS later_{column}"
            for column in boundary_cols
        ),
    ).selectExpr("*", "explode(sequence(block, last_covered)) AS covered")

    neighbour_exprs = ", ".join(
        f"coalesce(if(covered > block, last_{column}, NULL), earlier_{column}), later_{column}"
        for column in boundary_cols
    )
    neighbours = covered_blocks.selectExpr(
        *keys, "covered AS block", f"inline(array({neighbour_exprs}))"
    )
    padded = assigned_bins.unionByName(neighbours.filter("bin IS NOT NULL"))
    # Set the partition count explicitly: Spark would size it from these few rows and fill decades of bins in one task.
    return padded.repartition(
        get_shuffle_partitions(bins.sparkSession, blocks.total_bins), *keys, "block"
    )
