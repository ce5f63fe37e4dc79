"""Check that rescoring scales its partition count with history size to keep per-task memory bounded."""

import re

from levelcast.operators.rescoring import rescore
from levelcast.settings import LiveSettings
from tests.builders import at, make_level_bundle, records, table
from tests.executions import recorded


def test_partition_count_scales_with_row_count_without_changing_results(
    spark, monkeypatch
):
    readings_df = table(
        spark,
        "sensor_reading",
        [(s, at(5 * n), float(s + n)) for s in range(4) for n in range(60)],
    )
    predictions_df = table(
        spark,
        "prediction",
        [(7, at(100), 0.1, "low", at(130), f'{{"station_id": "{s}"}}') for s in (1, 9)],
    )
    baseline = records(
        rescore(predictions_df, readings_df, make_level_bundle(), LiveSettings()),
        "station_id",
    )

    monkeypatch.setattr("levelcast.session.TASK_ROWS", 24)
    with recorded(spark) as executions:
        repartitioned = records(
            rescore(predictions_df, readings_df, make_level_bundle(), LiveSettings()),
            "station_id",
        )
    assert [row["readings"] for row in baseline] == [
        21,
        0,
    ] and repartitioned == baseline
    shuffles = re.findall(
        r"hashpartitioning\(station_id#\d+, (bin|block)#\d+L, (\d+)\)",
        "\n".join(executions.plans),
    )
    assert set(shuffles) == {("bin", "10"), ("block", "26")}
