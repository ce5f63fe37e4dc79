"""Time-window deduplication for a time-ordered stream of predictions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.columns import PREDICTION_SCHEMA
from levelcast.functions.time import MICROS_PER_MINUTE, MINUTES_PER_HOUR, bin_index
from levelcast.sources.scratch import materialize
from levelcast.streaming.job import MergingJob, get_batch_tag

_LOCATION_TIME = ["location_id", "time_stamp"]


class DuplicateSuppression(MergingJob):
    """Drops a prediction if one was kept for the same location up to ``window_minutes`` earlier.

    Dropped predictions never suppress others, and those with the same timestamp do not suppress each other.
    Kept predictions are appended unchanged to ``kept``, and ``blocked`` counts the suppressed ones per kept
    timestamp. The only state needed between batches is one timestamp per location.
    """

    def __init__(self, spark: SparkSession, folder: str, window_minutes: int = 5):
        super().__init__(spark, folder)
        self.window_minutes = window_minutes
        hour_expr = bin_index("time_stamp", MINUTES_PER_HOUR)
        self.kept = self._history("kept", PREDICTION_SCHEMA, hour_expr)
        self.blocked = self._history(
            "blocked",
            "location_id bigint, time_stamp timestamp, suppressed bigint",
            hour_expr,
        )
        self.last_kept = self._table(
            "last_kept", "location_id bigint, time_stamp timestamp", ["location_id"]
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # ``last_kept`` is written last, so a commit there means that a replayed batch already completed.
        if self.last_kept.has_commit(get_batch_tag(batch_id)):
            return
        timestamps_df = materialize(
            self._decide(
                batch_df.groupBy(_LOCATION_TIME).agg(F.expr("count(*) AS predictions"))
            )
        )
        suppressed_df = timestamps_df.filter("kept_at < time_stamp")
        deduplicated_df = self.kept.write(
            batch_df.join(suppressed_df, _LOCATION_TIME, "left_anti"), batch_id
        )
        suppressed_groups = suppressed_df.groupBy(
            "location_id", F.col("kept_at").alias("time_stamp")
        )
        self.blocked.write(
            suppressed_groups.agg(F.expr("sum(predictions) AS suppressed")), batch_id
        )
        latest_df = timestamps_df.groupBy("location_id").agg(
            F.expr("max(kept_at) AS time_stamp")
        )
        self.last_kept.upsert(
            latest_df.join(deduplicated_df, "location_id", "left_semi"),
            get_batch_tag(batch_id),
        )

    def result(self) -> DataFrame:
        """Return the prediction count, maximum risk score and suppressed count per location and kept timestamp."""
        combined_df = self.kept.read().unionByName(
            self.blocked.read(), allowMissingColumns=True
        )
        return combined_df.groupBy(_LOCATION_TIME).agg(
            F.expr("count_if(suppressed IS NULL) AS predictions"),
            F.expr("max(risk_score) AS max_risk_score"),
            F.expr("nvl(sum(suppressed), 0) AS suppressed"),
        )

    def _decide(self, timestamps_df: DataFrame) -> DataFrame:
        """Return each location's timestamps from its last kept one onwards, with a ``kept_at`` column.

        ``kept_at`` is the row's own timestamp if it is kept, otherwise the timestamp that suppresses it.
        """
        state_df = self.last_kept.read()
        joined_df = timestamps_df.join(
            state_df.toDF("location_id", "last_kept"), "location_id", "left"
        )
        new_df = joined_df.filter("(time_stamp <= last_kept) IS NOT TRUE").select(
            timestamps_df.columns
        )
        micros_df = new_df.union(state_df.selectExpr("*", "0L")).withColumn(
            "time_stamp", F.unix_micros("time_stamp")
        )
        sorted_df = micros_df.repartition("location_id").sortWithinPartitions(
            _LOCATION_TIME
        )
        schema = (
            "location_id bigint, time_stamp bigint, predictions bigint, kept_at bigint"
        )
        result_df = sorted_df.mapInArrow(
            _make_suppression_mapper(self.window_minutes * MICROS_PER_MINUTE), schema
        )
        return result_df.withColumns(
            {name: F.timestamp_micros(name) for name in ("time_stamp", "kept_at")}
        )


def _make_suppression_mapper(window_micros: int) -> Callable:
    """Return a ``mapInArrow`` function that adds ``kept_at`` to rows sorted by location and time.

    For each row, a binary search finds the next row outside its suppression window. Pointer doubling
    then marks every kept row, which avoids looping over rows or locations.
    """

    def add_kept_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_kept = np.zeros((2, 0), np.int64)
        for batch in batches:
            keys = np.hstack(
                [
                    last_kept,
                    [batch["location_id"].to_numpy(), batch["time_stamp"].to_numpy()],
                ]
            )
            location_deltas, time_deltas = np.diff(keys, prepend=keys[:, :1])
            time_offsets = np.cumsum(
                np.where(
                    location_deltas != 0,
                    window_micros + 1,
                    np.minimum(time_deltas, window_micros + 1),
                )
            )
            next_index = np.append(
                np.searchsorted(
                    time_offsets, time_offsets + window_micros, side="right"
                ),
                len(time_offsets),
            )
            is_kept = np.arange(len(next_index)) == 0
            while next_index[0] < len(time_offsets):
                is_kept[next_index[is_kept]] = True
                next_index = next_index[next_index]
            kept_index = np.maximum.accumulate(
                np.arange(len(time_offsets)) * is_kept[:-1]
            )[last_kept.shape[1] :]
            last_kept = keys[:, kept_index[-1:]]
            yield batch.append_column("kept_at", pa.array(keys[1, kept_index]))

    return add_kept_at
