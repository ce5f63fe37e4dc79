"""Test that the live training dataset is stored compressed, since it is many times larger than the raw readings."""

import gzip
import math
from datetime import timedelta

import pytest

from levelcast.plans.outputs import TRAINING_DATASET
from levelcast.queries import live, training
from levelcast.queries.snapshot import EXPORTED_AT, Snapshot
from levelcast.sources.csv import read_csv
from tests.builders import records, table


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sensors")
    levels = [
        (
            1,
            EXPORTED_AT - timedelta(minutes=10 * n),
            round(50 + 30 * math.sin(n / 9), 1),
        )
        for n in range(500)
    ]
    tables = {
        "sensor": [(1, 1, 1)],
        "sensor_type": [(1, "Ultrasonic")],
        "sensor_node": [(1, 7)],
    }
    for name, rows in {**tables, "sensor_reading": levels}.items():
        table(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def assert_compressed_csv(folder):
    compressed_parts = [part.read_bytes() for part in folder.glob("part-*")]
    decompressed_parts = [gzip.decompress(part) for part in compressed_parts]
    assert all(
        part.startswith(b"station_id,location_id,time,") for part in decompressed_parts
    )
    assert 2 * sum(map(len, compressed_parts)) < sum(map(len, decompressed_parts))


def test_saved_dataset_is_compressed_and_round_trips(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(Snapshot, "scratch", lambda _, purpose: str(tmp_path / purpose))
    dataset_df = live.live_training_dataset(spark, data_dir)
    assert_compressed_csv(tmp_path / "dataset")
    assert records(
        read_csv(spark, str(tmp_path / "dataset"), dataset_df.schema.toDDL()), "time"
    ) == records(dataset_df, "time")


def test_reports_read_compressed_dataset_after_retraining(spark, data_dir, tmp_path):
    [report] = records(
        training.retrain_live_then_report(spark, data_dir, work_dir=str(tmp_path))
    )
    assert_compressed_csv(tmp_path / TRAINING_DATASET)
    assert (report["training_count"], report["train_rows"], report["test_rows"]) == (
        993,
        695,
        149,
    )
