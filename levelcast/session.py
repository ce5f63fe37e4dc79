"""SparkSession configuration tuned for these jobs. Results do not depend on these settings."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow small partitions: parsing and scoring are CPU-heavy relative to their shuffle size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A single job generates more classes than the default cache size of 100, and micro-batches reuse them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, making them slower than running without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # No watermark evicts streaming state, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Target rows per sort or aggregation task, used when the row count is known in advance.
TASK_ROWS = 1_000_000


def build_session(
    app_name: str = "levelcast",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULTS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession, max_rows: int = 0) -> int:
    """Return the configured shuffle partition count, capped at the default parallelism in local mode.

    The count is raised if needed so that ``max_rows`` rows average at most ``TASK_ROWS`` per task.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    base_partitions = (
        min(configured, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else configured
    )
    return max(base_partitions, math.ceil(max_rows / TASK_ROWS))
