"""Tests that the backtest task count scales with fleet size, keeping per-task memory bounded."""

import re

from levelcast.operators.sensors import Schedule
from levelcast.plans.live_scoring import LiveJob
from levelcast.settings import LiveSettings
from tests.builders import at, fleet, model_folder, records, table
from tests.executions import recorded


def test_task_count_scales_with_bin_count_without_changing_results(
    spark, tmp_path, monkeypatch
):
    readings_df = table(
        spark,
        "sensor_reading",
        [(s, at(5 * n), float(s + n)) for s in range(4) for n in range(60)],
    )
    sensors = fleet(spark, [(s, 1, 1) for s in range(4)], [(1, 7)])
    job = LiveJob(
        readings_df,
        sensors,
        model_folder(spark, tmp_path / "model"),
        str(tmp_path),
        LiveSettings(at(240)),
    )
    schedule = Schedule(at(60), at(240), 60)
    baseline_rows = records(job.backtest(schedule), "run_time", "station_id")

    monkeypatch.setattr("levelcast.session.TASK_ROWS", 50)
    with recorded(spark) as executions:
        repartitioned_rows = records(job.backtest(schedule), "run_time", "station_id")
    assert len(baseline_rows) == 16 and repartitioned_rows == baseline_rows
    assert set(
        re.findall(
            r"hashpartitioning\(station_id.*?, (\d+)\)", "\n".join(executions.plans)
        )
    ) == {"11"}
