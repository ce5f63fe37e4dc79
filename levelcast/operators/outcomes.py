"""Join predictions to the levels observed afterwards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.functions.risk import decision_label, meets_threshold
from levelcast.functions.sql import UP_TO_CURRENT_ROW, double, finite_or_null, over
from levelcast.functions.time import bin_index, bin_start, plus_minutes
from levelcast.operators.metrics import (
    CONFUSION_CELLS,
    confusion_count_exprs,
    rate_exprs,
)
from levelcast.operators.predictions import with_provenance
from levelcast.settings import STEP_MINUTES

# Join keys for an observation period: the interval starting at a sensor's predicted hazard time.
PERIOD_KEYS = ["station_id", "predicted_hazard_ts"]


def to_reading_sums(readings: DataFrame) -> DataFrame:
    """Convert valid sensor readings to ``station_id``, ``time``, a ``readings`` count and a ``total``."""
    return readings.selectExpr(
        "string(sensor_id) AS station_id",
        "time_stamp AS time",
        "1L AS readings",
        f"{finite_or_null('raw_value')} AS total",
    ).dropna()


def compute_bin_levels(
    reading_sums: DataFrame,
    minutes: int = STEP_MINUTES,
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute ``readings`` and ``observed_level`` for every grid-aligned period that has readings."""
    period_start = F.expr(
        f"{bin_start(bin_index('time', minutes), minutes)} AS predicted_hazard_ts"
    )
    return _aggregate_mean_levels(
        _repartition_by_period(
            reading_sums.withColumn("predicted_hazard_ts", period_start), num_partitions
        )
    )


def with_observed_levels(
    predictions: DataFrame, reading_sums: DataFrame, minutes: int = STEP_MINUTES
) -> DataFrame:
    """Add the ``readings`` count and mean ``observed_level`` over the ``minutes`` from ``predicted_hazard_ts``.

    Both are null for periods with no readings. Readings are always aggregated before the join.
    """
    periods = predictions.select(PERIOD_KEYS)
    is_aligned = f"predicted_hazard_ts = {bin_start(bin_index('predicted_hazard_ts', minutes), minutes)}"
    if periods.filter(f"NOT {is_aligned}").isEmpty():
        return predictions.join(
            compute_bin_levels(reading_sums, minutes), PERIOD_KEYS, "left"
        )
    return predictions.join(
        _compute_unaligned_levels(periods.distinct(), reading_sums, minutes),
        PERIOD_KEYS,
        "left",
    )


def backtest(
    predictions: DataFrame,
    readings: DataFrame,
    threshold: float | None,
    minutes: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``observed_level`` and the actual ``hazard`` label to grid-aligned predictions.

    Uses ``num_partitions`` partitions if given, otherwise the session's shuffle partition count.
    """
    observed = _repartition_by_period(predictions, num_partitions).join(
        compute_bin_levels(to_reading_sums(readings), minutes, num_partitions),
        PERIOD_KEYS,
        "left",
    )
    return observed.withColumn(
        "hazard", F.expr(f"int({meets_threshold('observed_level', double(threshold))})")
    )


def evaluate_stored_predictions(
    predictions: DataFrame, readings: DataFrame
) -> DataFrame:
    """Evaluate stored predictions per model version, using each prediction's own hazard threshold."""
    grouped = with_provenance(
        predictions, "model_version", "station_id", "hazard_threshold"
    ).groupBy(
        "model_version",
        *PERIOD_KEYS,
        F.expr(
            f"{finite_or_null('try_cast(hazard_threshold AS double)')} AS threshold"
        ),
        F.expr(f"{decision_label('risk_score')} AS alarm"),
    )
    observed = with_observed_levels(
        grouped.agg(F.expr("count(*) AS copies")), to_reading_sums(readings)
    )
    labelled = observed.withColumn(
        "hazard", F.expr(f"int({meets_threshold('observed_level', 'threshold')})")
    )
    counts = labelled.groupBy("model_version").agg(
        F.expr("sum(copies) AS predictions"),
        *confusion_count_exprs("hazard", "alarm", weight="copies"),
    )
    return counts.selectExpr(
        "model_version",
        "predictions",
        f"{' + '.join(CONFUSION_CELLS)} AS judged",
        *CONFUSION_CELLS,
        *rate_exprs("precision", "recall", "f1_score"),
    )


def _compute_unaligned_levels(
    periods: DataFrame, reading_sums: DataFrame, minutes: int
) -> DataFrame:
    """Compute mean levels for periods that may not be aligned to the grid.

    An unaligned period spans two adjacent bins. Start and end marker rows are sorted with the readings
    in their bins, and each takes the running sums for the part of its bin that lies inside the period.
    """
    period_end = plus_minutes("predicted_hazard_ts", minutes)
    markers = periods.selectExpr(
        *PERIOD_KEYS,
        f"stack(2, 'start', predicted_hazard_ts, 'end', {period_end}) AS (edge, time)",
    )
    agg_exprs = (F.expr("sum(readings) AS readings"), F.expr("sum(total) AS total"))
    sums_by_time = reading_sums.groupBy("station_id", "time").agg(*agg_exprs)
    partition_keys = ["station_id", "bin"]
    preceding_window = over(partition_keys, "time, edge NULLS LAST", UP_TO_CURRENT_ROW)
    following_window = over(
        partition_keys, "time DESC, edge NULLS FIRST", UP_TO_CURRENT_ROW
    )
    merged = markers.unionByName(sums_by_time, allowMissingColumns=True).withColumn(
        "bin", F.expr(bin_index("time", minutes))
    )
    partial_sums = merged.selectExpr(
        *PERIOD_KEYS,
        *(
            f"if(edge = 'start', sum({name}) {following_window}, sum({name}) {preceding_window}) AS {name}"
            for name in ("readings", "total")
        ),
    )
    return _aggregate_mean_levels(
        partial_sums.filter("predicted_hazard_ts IS NOT NULL AND readings IS NOT NULL")
    )


def _repartition_by_period(df: DataFrame, num_partitions: int | None) -> DataFrame:
    return df.repartition(num_partitions, *PERIOD_KEYS) if num_partitions else df


def _aggregate_mean_levels(reading_sums: DataFrame) -> DataFrame:
    return reading_sums.groupBy(PERIOD_KEYS).agg(
        F.expr("sum(readings) AS readings"),
        F.expr("sum(total) / sum(readings) AS observed_level"),
    )
