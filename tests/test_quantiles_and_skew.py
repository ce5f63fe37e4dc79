import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from levelcast.operators.quantiles import (
    compute_column_quantile,
    describe,
    compute_grouped_quantiles,
    compute_series_quantiles,
)
from levelcast.operators.skew import (
    MAX_HOT_KEYS,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from levelcast.sources.scratch import create_local_df
from tests.builders import records
from tests.comparison import assert_same_rows
from tests.executions import recorded

QUANTILES = [0, 0.01, 0.5, 0.9, 1]

RNG = np.random.default_rng(3)

DISTRIBUTIONS = {
    "spread": RNG.normal(0, 50, 3000),
    "narrow": 1000 + RNG.random(3000) * 1e-9,
    "stuck": np.append(np.full(2000, 77.5), RNG.normal(77.5, 1e-6, 1000)),
    "many scales": RNG.choice([-1, 1], 500) * 10.0 ** RNG.uniform(-12, 300, 500),
    "signed zeros": np.array([0.0, -0.0, 0.0, 5e-324, -5e-324]),
    "single": np.array([4.0]),
}


def make_series_df(spark, arrays):
    rows = [
        (series, value)
        for series, values in enumerate(arrays)
        for value in [*map(float, values), None]
    ]
    return create_local_df(spark, rows, "series int, value double")


@pytest.mark.parametrize("buckets", [256, 2**18])
def test_histogram_search_returns_exact_quantiles(spark, buckets):
    actual = compute_series_quantiles(
        make_series_df(spark, [*DISTRIBUTIONS.values(), []]), QUANTILES, buckets
    )
    assert sorted(actual) == list(range(len(DISTRIBUTIONS)))
    for series, values in enumerate(DISTRIBUTIONS.values()):
        np.testing.assert_allclose(
            actual[series], np.quantile(values, QUANTILES), rtol=1e-14, atol=1e-320
        )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e12, 1e12), min_size=1, max_size=40), st.floats(0, 1))
def test_column_quantile_matches_numpy(spark, values, quantile):
    [actual] = compute_column_quantile(
        make_series_df(spark, [values]), ["value"], quantile
    )
    assert actual == pytest.approx(
        np.quantile(values, quantile), abs=max(map(abs, values)) * 1e-14
    )


@pytest.mark.parametrize("hot_rows", [0, 1000, 10**6])
def test_grouped_quantiles_are_independent_of_hot_key_threshold(spark, hot_rows):
    named_quantiles = {f"q{i}": quantile for i, quantile in enumerate(QUANTILES)}
    rows = records(
        compute_grouped_quantiles(
            make_series_df(spark, DISTRIBUTIONS.values()),
            ["series"],
            "value",
            named_quantiles,
            hot_rows,
        ),
        "series",
    )
    for row, values in zip(rows, DISTRIBUTIONS.values(), strict=True):
        assert row["value_count"] == len(values)
        np.testing.assert_allclose(
            [row[name] for name in named_quantiles],
            np.quantile(values, QUANTILES),
            rtol=1e-14,
            atol=1e-320,
        )


def test_grouped_quantiles_use_range_partitioning_above_max_hot_keys(
    spark, spark_setting
):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    groups = [
        RNG.normal(0, 3, 39).round(),
        RNG.normal(0, 3, 30),
        [4],
        *[np.arange(40) % 3] * MAX_HOT_KEYS,
    ]
    named_quantiles = {f"q{i}": quantile for i, quantile in enumerate(QUANTILES)}
    with recorded(spark) as executions:
        rows = records(
            compute_grouped_quantiles(
                make_series_df(spark, groups), ["series"], "value", named_quantiles, 5
            ),
            "series",
        )

    assert [row["value_count"] for row in rows] == list(map(len, groups))
    expected = [np.quantile(values, QUANTILES) for values in groups]
    np.testing.assert_allclose(
        [[row[name] for name in named_quantiles] for row in rows], expected, rtol=1e-14
    )
    assert any("rangepartitioning" in plan for plan in executions.plans)
    assert not any("row_number" in plan for plan in executions.plans)


def test_describe_computes_summary_statistics(spark):
    full, single, empty = records(
        describe(make_series_df(spark, [range(1, 11), [3], []]), ["series"], "value"),
        "series",
    )
    assert list(full.values())[1:] == pytest.approx(
        [10, 1, 1.09, 1.9, 5.5, 9.1, 9.91, 10, 5.5, 3.027650]
    )
    assert (single["p99"], single["std"]) == (3, None)
    assert list(empty.values())[1:] == [0, *[None] * 9]


@pytest.mark.parametrize("hot_rows", [50, 10**6])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(spark, hot_rows):
    facts_df = spark.range(300).selectExpr(
        "CASE WHEN id < 100 THEN 7 WHEN id > 110 THEN id % 40 END AS key", "id"
    )
    lookup_df = spark.range(5, 30).selectExpr("id AS key", "id * 2 AS doubled")
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"], broadcast_rows=3, hot_rows=hot_rows),
        facts_df.join(lookup_df, "key"),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, spark_setting, how
):
    spark_setting("spark.sql.adaptive.enabled", "false")
    facts_df = spark.range(900).selectExpr(
        "CASE WHEN id < 400 THEN 7 WHEN id > 410 THEN id % 40 END AS key", "id"
    )
    lookup_df = spark.range(5, 30).selectExpr("id AS key", "id * 2 AS doubled")
    joined_df = salted_join(facts_df, lookup_df, ["key"], ["id"], how, hot_rows=12)

    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 7")
        .groupBy("task")
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 150


def test_find_hot_keys_returns_keys_above_threshold(spark):
    df = spark.range(100).selectExpr("if(id < 40, -1, id % 10) AS key")
    assert records(find_hot_keys(df, ["key"], 6)) == [
        {"key": -1, "group_rows": 40, "hot_key": 0}
    ]
    assert find_hot_keys(df, ["key"], 40) is None
