"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from levelcast.sources.data_folder import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def sql_to_pandas(query: str, data_dir: str) -> pd.DataFrame:
    return run_sql(query, data_dir).to_pandas()


def spark_to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas with timezone-naive UTC timestamps, matching ``sql_to_pandas``."""
    return _to_normalized_arrow(df).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match. Floating-point values are compared within ``tolerance``."""
    actual, expected = _sort_table(_to_normalized_arrow(actual)), _sort_table(
        _to_normalized_arrow(expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            actual_values = actual[name].to_numpy()
            expected_values = expected[name].to_numpy()
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            raise AssertionError(
                next(
                    f"{name}: {left} != {right}"
                    for left, right in row_pairs
                    if left[name] != right[name]
                )
            )


def _to_normalized_arrow(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    # Add a small offset so that values with few decimal places do not fall on a rounding boundary.
    float_keys = [
        pc.round(pc.add(column, 1.234e-7), 5)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        [*exact_keys, *float_keys],
        names=[str(index) for index in range(table.num_columns)],
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
