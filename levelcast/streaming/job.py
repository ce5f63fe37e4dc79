"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from levelcast.sources.history import HistoryTable
from levelcast.sources.scratch import scratch_scope
from levelcast.sources.table import Table


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one shared ``folder``.

    When restarted on the same folder, it resumes without losing or double-counting rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Return a writer for the input streams, ready for a trigger and ``start()``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the input processed so far."""

    def _checkpointed(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )


class MergingJob(StreamJob):
    """A job that merges each micro-batch into tables.

    Sensor clocks can run ahead or reset to 1970, and one bad timestamp could advance a watermark past all
    other rows. These jobs therefore keep their state in tables and accept arbitrarily late data. State
    that grows over time goes in a ``HistoryTable``, where a batch reads and writes only the partitions
    it needs. Every write is tagged with its batch ID, which makes batch replays idempotent.
    """

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self._checkpointed(self.prepare(*streams))
            .outputMode("update")
            .foreachBatch(self._on_batch)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the tables."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.merge(batch_df, batch_id)

    def _table(self, name: str, schema: str, keys: Sequence[str] = ()) -> Table:
        # Upserts slow every read until they are compacted; appends only add files.
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            keys,
            compact_after=16 if keys else 256,
        )

    def _history(
        self,
        name: str,
        schema: str,
        partition_expr: str,
        keys: Sequence[str] = (),
        **options,
    ) -> HistoryTable:
        return HistoryTable(
            self.spark, f"{self.folder}/{name}", schema, partition_expr, keys, **options
        )


def get_batch_tag(batch_id: int) -> str:
    """Return the tag that identifies a batch's commits."""
    return f"batch_{batch_id}"
