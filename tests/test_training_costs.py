"""Test that station file reads use every core and that forest scoring batches similar rows together."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from levelcast.models import forest
from levelcast.models.forest import LEAF, ForestModel
from levelcast.models.histograms import descend
from levelcast.sources.csv_records import FILES_SCHEMA
from levelcast.sources.scratch import create_local_df
from levelcast.sources.station_files import read_lines

STUMP = ForestModel(
    *map(
        np.array,
        ([0], [1, LEAF, LEAF], [0.5, 0, 0], [1, 0, 0], [2, 0, 0], [0, 0.25, 0.75]),
    )
)


@pytest.mark.parametrize(("split_bytes", "waves"), [(1 << 20, 1), (90_000, 2)])
def test_read_lines_partition_count_is_multiple_of_core_count(
    spark, tmp_path, split_bytes, waves
):
    cores = spark.sparkContext.defaultParallelism
    path = tmp_path / "north.csv"
    size = path.write_text(("x" * 999 + "\n") * 400 * cores + "x")
    lines = read_lines(
        create_local_df(spark, [(path.as_uri(), path.name, size, False)], FILES_SCHEMA),
        split_bytes,
    )
    assert lines.rdd.getNumPartitions() == waves * cores
    assert lines.count() == 400 * cores + 1


def test_tree_traversal_groups_similar_rows_across_batches(spark, monkeypatch):
    batches = [pa.array([[0.0, float(row % 2)] for row in range(10)])] * 4
    diverged_counts = []

    def descend_spy(*args):
        result = descend(*args)
        diverged_counts.append(len(result[1]))
        return result

    monkeypatch.setattr(forest, "descend", descend_spy)
    monkeypatch.setattr(forest, "BLOCK_ROWS", 30)
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda score_fn: lambda column: list(
            score_fn(iter(batches))
        ),
    )
    assert [
        batch_scores.to_pylist() for batch_scores in STUMP.probability(["a", "b"])
    ] == [[0.25, 0.75] * 5] * 4
    assert diverged_counts == [0, 0]


def test_scores_from_each_forest_align_with_input_rows(spark, spark_setting):
    spark_setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(0, 500, 1, 2).selectExpr(
        "double(id % 2) AS a", "double(pmod(hash(id), 2)) AS b"
    )
    scored = df.select(
        "*", STUMP.probability(["b", "a"]), STUMP.probability(["a", "b"])
    ).collect()
    assert len(scored) == 500
    assert all(
        (score_a, score_b) == (0.25 + a / 2, 0.25 + b / 2)
        for a, b, score_a, score_b in scored
    )
