"""Capture Spark query plans and row counts for a code block, including queries that materialize intermediate tables."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    plans: list[str] = field(default_factory=list)
    rows_read: int = 0
    rows_written: int = 0


@contextmanager
def recorded(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Record the block's SQL executions. The yielded metrics are populated only when the block exits."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    metrics = ExecutionMetrics()
    first_execution_id = get_latest_execution_id() + 1
    yield metrics
    for execution_id in range(first_execution_id, get_latest_execution_id() + 1):
        if not status_store.execution(execution_id).isDefined():
            continue
        nodes, metric_values = as_java(
            status_store.planGraph(execution_id).allNodes()
        ), status_store.executionMetrics(execution_id)
        metrics.plans.append("\n".join(node.desc() for node in nodes))
        for node in nodes:
            if node.name().startswith("Scan parquet"):
                metrics.rows_read += _get_output_row_count(node, metric_values)
            elif node.name().startswith("Execute InsertInto"):
                metrics.rows_written += _get_output_row_count(node, metric_values)


def _get_output_row_count(node, metric_values) -> int:
    accumulator_id = re.search(
        r"number of output rows,(\d+)", node.metrics().mkString(";")
    )[1]
    count_match = re.search(
        rf"(?:^|;){accumulator_id} -> ([\d,]+)", metric_values.mkString(";")
    )
    return int(count_match[1].replace(",", "")) if count_match else 0
