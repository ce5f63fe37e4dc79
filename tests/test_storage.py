"""Tests for tables, CSV snapshots, scratch space and table maintenance jobs."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from levelcast.operators.features import grid_features
from levelcast.plans import maintenance
from levelcast.queries.snapshot import Snapshot
from levelcast.settings import RiskBands
from levelcast.sources.csv import MAX_UNSPLIT_BYTES, read_csv, write_csv
from levelcast.sources.files import SharedPath
from levelcast.sources.history import HistoryTable
from levelcast.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    get_shared_root,
    create_local_df,
)
from levelcast.sources.table import Table
from tests.builders import at, collect_column, readings, records, make_predictions_df
from tests.comparison import assert_same_rows

SCHEMA = "key bigint, value string"


def rows(spark, *pairs):
    return create_local_df(spark, pairs, SCHEMA)


def content(table):
    return [(row["key"], row["value"]) for row in records(table.read(), "key", "value")]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA, ["key"], compact_after=3)


def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, table):
    assert content(table) == []
    table.overwrite(rows(spark, (1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d")))
    table.upsert(
        rows(spark, (2, "x"), (2, "x"), (3, None), (4, "y")),
        remove_where="value IS NULL",
    )
    table.append(rows(spark, (2, "z")))
    assert content(table) == [
        (1, "a"),
        (1, "a"),
        (2, "x"),
        (2, "x"),
        (2, "z"),
        (4, "y"),
    ]
    assert collect_column(table.read_appended(), "value") == ["z"]


def test_tagged_commit_is_idempotent(spark, table):
    for value in "ab":
        table.append(rows(spark, (1, value)), tag="batch_0")
    assert content(table) == [(1, "a")]
    assert table.has_commit("batch_0") and not table.has_commit("batch_1")


@pytest.mark.parametrize("change", ["append", "overwrite", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, table, change):
    table.overwrite(rows(spark, (1, "a")))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "id AS key", "if(id = 7, raise_error('stopped'), 'new') AS value"
    )
    with pytest.raises(Exception, match="stopped"):
        getattr(table, change)(failing_df)
    assert content(table) == [(1, "a")]


def test_read_ignores_uncommitted_files(spark, table, tmp_path):
    table.append(rows(spark, (1, "a")))
    part_file = max((tmp_path / "a table").glob("*/part-*"))
    uncommitted_dir = tmp_path / "a table" / "append-0a"
    uncommitted_dir.mkdir()
    (uncommitted_dir / part_file.name).write_bytes(part_file.read_bytes())
    table.append(rows(spark, (2, "b")))
    assert content(table) == [(1, "a"), (2, "b")]


def test_read_rejects_plain_parquet_directory(spark, table, tmp_path):
    rows(spark, (1, "a")).write.parquet(str(tmp_path / "a table"))
    with pytest.raises(ValueError, match="plain Parquet"):
        table.read()


def test_compaction_preserves_rows_and_deletes_only_own_commits(spark, table, tmp_path):
    Table(spark, str(tmp_path / "a table"), SCHEMA).overwrite(
        rows(spark, (-1, "earlier run"))
    )
    for i in range(7):
        table.upsert(rows(spark, (i % 2, str(i))))
    assert content(table) == [(-1, "earlier run"), (0, "6"), (1, "5")]
    versions = sorted(
        int(commit_file.read_text())
        for commit_file in (tmp_path / "a table").glob("*/_commit.json")
    )
    assert versions == [1, 5, 6, 7, 8, 9, 10]


def test_compaction_preserves_concurrent_writes(spark, table, tmp_path):
    other_writer = Table(
        spark, str(tmp_path / "a table"), SCHEMA, ["key"], compact_after=None
    )
    table.overwrite(rows(spark, (1, "a"), (1, "a"), (2, "b")))
    compacted_df = table.read().distinct()
    other_writer.append(rows(spark, (3, "c")))
    other_writer.upsert(rows(spark, (2, "x")))
    table.overwrite(compacted_df)
    assert content(other_writer) == [(1, "a"), (2, "x"), (3, "c")]


def test_concurrent_appends_preserve_all_rows(spark, table, tmp_path):
    def append_row(key):
        Table(spark, str(tmp_path / "a table"), SCHEMA, compact_after=5).append(
            rows(spark, (key, "a"))
        )

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(append_row, range(18)))
    assert content(table) == [(key, "a") for key in range(18)]


def test_append_and_read_do_not_list_earlier_commits(spark, table, monkeypatch):
    table.append(rows(spark, (1, "a")), tag="first")
    table.overwrite(table.read())
    patterns, glob = [], SharedPath.glob
    monkeypatch.setattr(
        SharedPath,
        "glob",
        lambda folder, pattern: patterns.append(pattern) or glob(folder, pattern),
    )
    table.append(rows(spark, (2, "b")))
    assert (len(content(table)), patterns) == (2, [])
    assert table.has_commit("first") and patterns == ["first/*/_commit.json"]


def test_history_table_replays_batches_and_compacts_only_hot_partitions(
    spark, tmp_path
):
    history = HistoryTable(
        spark, str(tmp_path), SCHEMA, "floor(key / 10)", ["key"], compact_after=3
    )
    history.write(rows(spark, (-1, "quiet"), (11, "0"), (12, "0")), 0)
    for batch_id in (1, 1, 2, 2, 3):
        history.write(rows(spark, (11, str(batch_id))), batch_id)

    assert content(history) == [(-1, "quiet"), (11, "3"), (12, "0")]
    assert collect_column(history.read([1, 5], before=2), "value", "key") == ["1", "0"]
    assert (
        history.periods(),
        len(history.read([1]).inputFiles()),
        history.read([]).count(),
    ) == ([-1, 1], 2, 0)
    assert [path.parts[-3] for path in tmp_path.glob("*/*/whole=1")] == ["period=1"]


@pytest.mark.parametrize("whole_bytes", [MAX_UNSPLIT_BYTES, 10])
def test_csv_round_trip_is_exact(spark, tmp_path, whole_bytes):
    schema = "name string, time timestamp, value double"
    names = [
        "007",
        " padded ",
        'a, "b"',
        "",
        None,
        "two\nlines",
        "back\\",
        '{"k": "v"}',
        "#1",
        "水",
    ]
    original_df = create_local_df(
        spark, [(name, at("00:00:00.000001"), 0.1 + 0.2) for name in names], schema
    )
    write_csv(original_df, str(tmp_path / "csv"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "csv"), schema, whole_bytes),
        original_df,
        tolerance=0,
    )


def test_large_multiline_csv_is_split_across_partitions(spark, tmp_path):
    path = tmp_path / "export 100%.csv"
    path.write_text(
        "id,a.note\n\n" + "".join(f'{i},"first\nsecond {i}"\n' for i in range(8000))
    )
    unsplit_df, split_df = (
        read_csv(spark, str(path), whole_bytes=limit)
        for limit in (MAX_UNSPLIT_BYTES, 10)
    )

    expected = sorted((str(i), f"first\nsecond {i}") for i in range(8000))
    split_rows = split_df.withColumn("task", F.spark_partition_id()).collect()
    assert (
        sorted(row[:2] for row in split_rows)
        == sorted(unsplit_df.collect())
        == expected
    )
    assert (
        split_df.columns == unsplit_df.columns
        and len({row.task for row in split_rows}) > 1
    )


def test_scratch_space_uses_shared_root_and_is_deleted_on_scope_exit(spark):
    assert scratch_folder(spark, "example").startswith(
        str(SharedPath(spark, get_shared_root(spark)))
    )
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_df = materialize(spark.range(3))
    assert SharedPath(spark, outer_df.inputFiles()[0]).exists()
    assert not SharedPath(spark, inner_df.inputFiles()[0]).exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_stub = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(spark_stub)


def test_refresh_rewrites_only_days_affected_by_late_readings(spark, tmp_path):
    on_time = [
        (station, minute, float(minute % 97))
        for station in "ab"
        for minute in range(0, 5 * 1440, 60)
    ]
    late = [("a", 2 * 1440 + 700, 500.0), ("a", -30, 1.0)]
    readings_df = readings(spark, on_time + late).withColumn(
        "late", F.col("reading_id") >= len(on_time)
    )
    table = maintenance.feature_table(spark, str(tmp_path))
    maintenance.store_features(table, readings_df.filter("NOT late"))

    for _ in range(2):
        maintenance.refresh_features(table, readings_df)
        assert_same_rows(table.read().drop("late_readings"), grid_features(readings_df))
    rewritten = records(spark.read.parquet(*map(str, tmp_path.glob("upsert-*"))))
    assert {(row["station_id"], row["time"].day) for row in rewritten} == {
        ("a", 31),
        ("a", 1),
        ("a", 3),
    }


def test_incremental_refresh_matches_full_recompute_across_gaps_and_day_boundaries(
    spark, tmp_path
):
    days = [0, 1, 2, 5, 6, 9, 10, 11, 20, 21, 22, 23, 30, 31, 32, 33, 34, 35, 40]
    minutes = {"early": 2, "evening": 1438}
    on_time = [
        (station, 1440 * day + minute, day % 4 or None)
        for station, minute in minutes.items()
        for day in days
    ]
    late = [(station, 1440 * 15 + minute, 50.0) for station, minute in minutes.items()]
    readings_df = readings(spark, on_time + late).withColumn(
        "late", F.col("reading_id") >= len(on_time)
    )
    table = maintenance.feature_table(spark, str(tmp_path))
    maintenance.store_features(table, readings_df.filter("NOT late"))
    maintenance.refresh_features(table, readings_df)
    assert_same_rows(table.read().drop("late_readings"), grid_features(readings_df))


def test_prediction_compaction_and_rebanding_are_idempotent(spark, awkward_dir):
    table = Snapshot(spark, awkward_dir).prediction_copy()
    original = table.read().toArrow()
    bands = RiskBands(0.1, 0.2)

    assert (
        not maintenance.reband_predictions(table, bands)
        .filter("old_level != new_level")
        .isEmpty()
    )
    assert_same_rows(
        table.read().drop("risk_level"), original.drop_columns("risk_level")
    )
    assert (
        maintenance.reband_predictions(table, bands)
        .filter("old_level != new_level")
        .isEmpty()
    )

    copy_counts = collect_column(maintenance.compact_predictions(table), "copies")
    assert (sum(copy_counts), len(copy_counts)) == (
        original.num_rows,
        table.read().count(),
    )
    assert collect_column(maintenance.compact_predictions(table), "copies") == [
        1
    ] * len(copy_counts)


def test_location_risk_upsert_ignores_stale_predictions(spark, tmp_path):
    table = maintenance.location_risk_table(spark, str(tmp_path))
    maintenance.store_location_risk(
        table,
        make_predictions_df(
            spark, [(1, at(10), 0.1), (1, at(5), 0.9), (2, at(10), 0.5)]
        ),
    )
    updates_df = make_predictions_df(
        spark, [(1, at(10), 0.7), (1, at(10), 0.2), (2, at(5), 0.9), (3, at(0), 0.4)]
    )

    maintenance.upsert_location_risk(table, updates_df)
    merged = [
        (row["risk_score"], row["previous_level"], row["action"])
        for row in records(table.read(), "location_id")
    ]
    assert merged == [
        (0.7, "low", "updated"),
        (0.5, "medium", "kept"),
        (0.4, None, "inserted"),
    ]
    maintenance.upsert_location_risk(table, updates_df)
    assert collect_column(table.read(), "risk_score", "location_id") == [0.7, 0.5, 0.4]
