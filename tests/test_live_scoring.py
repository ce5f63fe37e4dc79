import json
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError

from levelcast.operators.predictions import with_provenance
from levelcast.operators.reading_audit import get_invalid_readings, validate_readings
from levelcast.operators.sensors import (
    Schedule,
    summarise_run,
    classify_sensor_outcomes,
)
from levelcast.plans.live_scoring import LiveJob, RunCounts
from levelcast.plans.maintenance import prediction_table
from levelcast.settings import DatasetSettings, LiveSettings, RiskBands
from levelcast.sources.csv import read_csv
from levelcast.sources.database import SensorDatabase, embedded_database
from tests.builders import (
    at,
    collect_column,
    fleet,
    make_level_bundle,
    model_folder,
    records,
    make_predictions_df,
    table,
)
from tests.comparison import assert_same_rows

# Sensor ID -> (type ID, node location ID, reading times). Sensor 7 has no node.
SENSORS = {
    1: (1, 100, ["11:30", "12:00"]),
    2: (2, 100, ["11:30", "12:00"]),
    3: (1, 200, ["11:30", "12:00"]),
    4: (1, None, ["11:30", "12:00"]),
    5: (1, 300, ["11:35", "12:00"]),
    6: (3, 300, ["11:30", "12:00"]),
    7: (1, None, ["11:30", "12:00"]),
    8: (1, 400, ["09:00", "09:30"]),
    9: (1, 500, ["06:01:59", "12:00"]),
}


@pytest.fixture
def job(spark, tmp_path):
    reading_rows = [
        (sensor, at(time), 100.0)
        for sensor, (_, _, times) in SENSORS.items()
        for time in times
    ]
    sensors = [(sensor, type_id, sensor) for sensor, (type_id, _, _) in SENSORS.items()]
    nodes = [
        (sensor, location)
        for sensor, (_, location, _) in SENSORS.items()
        if sensor != 7
    ]
    tables = table(spark, "sensor_reading", reading_rows), fleet(spark, sensors, nodes)
    return LiveJob(
        *tables,
        model_folder(spark, tmp_path / "model"),
        str(tmp_path / "out"),
        LiveSettings(at("12:02")),
    )


@pytest.fixture
def earlier(spark):
    return make_predictions_df(
        spark, [(100, at("11:56:59"), 0.1), (200, at("11:57"), 0.1)]
    )


@pytest.fixture
def store(spark, earlier, tmp_path):
    predictions = prediction_table(spark, str(tmp_path / "prediction"))
    predictions.overwrite(earlier)
    return predictions


@pytest.fixture
def database(spark, job, earlier):
    tables = {
        "sensor": job.fleet.sensors,
        "sensor_type": job.fleet.types,
        "sensor_node": job.fleet.nodes,
    }
    with embedded_database(spark) as db:
        for name, df in {
            **tables,
            "sensor_reading": job.readings,
            "prediction": earlier,
        }.items():
            df.write.jdbc(db.url, name)
        yield db


def stations(predictions_df):
    return collect_column(
        with_provenance(predictions_df, "station_id").dropna(), "station_id"
    )


def test_run_and_rerun_write_predictions_log_and_preview(spark, job, store):
    first_run = job.run(store)
    assert first_run.counts == RunCounts(
        fetched_rows=13, fetched_stations=7, built_stations=5, kept=3
    )
    assert stations(store.read()) == ["1", "2", "8"]

    job.run(store)
    assert stations(store.read()) == ["1", "2", "8", "8"]
    assert collect_column(job.read_log(), "station_id") == ["1", "2", "8", "8"]
    assert job.read_log().select("logged_at").distinct().count() == 2

    preview = records(read_csv(spark, f"{job.output_dir}/live_preview"), "station_id")
    assert [row["station_id"] for row in preview] == ["1", "2", "3", "4", "8"]
    assert preview[0]["predicted_hazard_ts"] == "2024-01-01T12:30:00.000000Z"
    assert json.loads(preview[0]["meta_json"]) == {
        "model_name": "logistic_regression",
        "model_version": "phase1_v1",
        "phase": "hardware_level_only",
        "main_signal": "level",
        "hazard_threshold": 100.0,
        "prediction_horizon_minutes": 30,
        "station_id": "1",
        "sensor_type": "Ultrasonic",
    }


def test_sensor_outcomes_are_classified_and_summarised(job, earlier):
    outcomes_df = classify_sensor_outcomes(
        job.readings, job.fleet, earlier, job.settings
    )
    assert collect_column(outcomes_df, "outcome", "sensor_id") == [
        *("inserted", "inserted", "suppressed", "no_location", "short_history"),
        *("other_type", "no_node", "inserted", "short_history"),
    ]
    assert list(summarise_run(outcomes_df).first()) == [13, 7, 5, 2, 1, 1, 3]
    assert list(summarise_run(outcomes_df.limit(0)).first()) == [0] * 7


def test_run_applies_job_and_bundle_settings(spark, job, store, tmp_path):
    bundle = make_level_bundle(
        settings=DatasetSettings(step_minutes=1, horizon_steps=10)
    )
    model_folder(
        spark,
        job.model_dir,
        replace(bundle, metadata=replace(bundle.metadata, hazard_threshold=None)),
    )
    settings = replace(
        job.settings,
        type_pattern="RAIN",
        bands=RiskBands(0.1, 0.2),
        model_version="it's v2",
        save_preview=False,
    )

    [prediction] = records(replace(job, settings=settings).run(store).kept)
    assert (
        prediction["station_id"],
        prediction["risk_level"],
        prediction["predicted_hazard_ts"],
    ) == ("6", "high", at("12:10"))
    assert (
        json.loads(prediction["meta_json"]).items()
        >= {"model_version": "it's v2", "hazard_threshold": None}.items()
    )
    assert not (tmp_path / "out/live_preview").exists()


@pytest.mark.parametrize("condition", ["false", "sensor_id = 5"])
def test_run_writes_no_output_without_stations_to_score(
    job, store, tmp_path, condition
):
    run = replace(job, readings=job.readings.filter(condition)).run(store)
    assert (run.counts.built_stations, run.kept.count(), job.read_log().count()) == (
        0,
        0,
        0,
    )
    assert not (tmp_path / "out").exists()
    assert len(list((tmp_path / "prediction").glob("*-*"))) == 1


def test_predictions_are_logged_when_insert_fails(job, store, monkeypatch):
    def fail_append(df):
        raise OSError("stopped")

    monkeypatch.setattr(store, "append", fail_append)
    with pytest.raises(OSError, match="stopped"):
        job.run(store)
    assert (job.read_log().count(), stations(store.read())) == (3, [])


def test_interrupted_catch_up_resumes_at_first_incomplete_run(
    spark, job, store, earlier, tmp_path
):
    schedule = Schedule(at("11:58"), at("12:06"), every_minutes=4)
    uninterrupted_store = prediction_table(spark, str(tmp_path / "other"))
    uninterrupted_store.overwrite(earlier)

    job.catch_up(store, replace(schedule, last=at("12:02")))
    assert_same_rows(
        job.catch_up(store, schedule), job.catch_up(uninterrupted_store, schedule)
    )
    assert stations(store.read()) == ["1", "1", "2", "2", "3", "8", "8", "8"]


def test_database_run_matches_file_based_run(job, store, database):
    database_job = LiveJob.from_database(
        database, job.model_dir, job.output_dir, job.settings
    )
    for _ in range(2):
        assert database_job.run(database.predictions()).counts == job.run(store).counts
    assert_same_rows(database.predictions().read(), store.read())


def test_lookback_filter_is_pushed_down_to_database(job, database, capsys):
    database.readings(job.settings.lookback_start, job.settings.clock).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(time_stamp" in plan and "numPartitions=8" in plan


def test_database_filters_readings_by_sensor_type(job, database):
    readings_by_pattern = {
        pattern: database.readings(at(0), at("12:02"), pattern)
        for pattern in ("ULTRA", "rain", "radar")
    }
    assert set(collect_column(readings_by_pattern["ULTRA"], "sensor_id")) == set(
        SENSORS
    ) - {6}
    assert (
        set(collect_column(readings_by_pattern["rain"], "sensor_id")),
        readings_by_pattern["radar"].count(),
    ) == ({6}, 0)


def test_catch_up_and_backtest_read_full_schedule_range_from_database(
    spark, job, database, tmp_path
):
    late_job = replace(job, settings=LiveSettings(at("23:00")))
    database_job = LiveJob.from_database(
        database, late_job.model_dir, late_job.output_dir, late_job.settings
    )
    schedule = Schedule(at("09:30"), at("12:00"), every_minutes=150)
    results = [
        live_job.catch_up(
            prediction_table(spark, f"{tmp_path}/{id(live_job)}"), schedule
        )
        for live_job in (database_job, late_job)
    ]

    assert_same_rows(*results)
    assert stations(results[0]) == ["1", "2", "3", "8", "8", "9"]
    assert_same_rows(database_job.backtest(schedule), late_job.backtest(schedule))


def test_postgresql_insert_casts_meta_json_to_jsonb(spark):
    quoted_columns = {"location_id": '"location_id"', "meta_json": '"meta_json"'}
    # Placeholder JDBC URL; no connection is opened.
    statement = (
        SensorDatabase(spark, "jdbc:postgresql://db.invalid/sensors")
        .predictions()
        .insert_statement(quoted_columns, "s")
    )
    assert statement == (
        'INSERT INTO prediction ("location_id", "meta_json") '
        'SELECT DISTINCT "location_id", CAST("meta_json" AS jsonb) FROM s'
    )


def test_validation_classifies_each_reading_once_and_clean_rows_revalidate(spark, job):
    rows = (
        [(1, at(0), value) for value in (5.0, 5.0, 6.0, None)]
        + [(2, at(0), 1.0)] * 25_001
        + [(None, None, None)]
    )
    validated_df = validate_readings(
        table(spark, "sensor_reading", rows), job.fleet.sensors, at(0)
    )
    invalid_counts = dict(
        get_invalid_readings(validated_df).groupBy("verdict").count().collect()
    )

    assert invalid_counts == {
        "conflict": 2,
        "repeat": 25_001,
        "no_value": 1,
        "unknown_sensor": 1,
    }
    revalidated_df = validate_readings(
        validated_df.filter("verdict = 'clean'"), job.fleet.sensors, at(0)
    )
    assert [
        (row["sensor_id"], row["verdict"], row["copies"])
        for row in records(revalidated_df)
    ] == [(2, "clean", 1)]


def test_sensor_table_uses_partitioned_jdbc_read(job, database):
    sensors_df = database.fleet().sensors
    assert_same_rows(sensors_df, job.fleet.sensors)
    assert (
        sensors_df.selectExpr("spark_partition_id()").distinct().count()
        == database.connections
    )


def test_database_insert_is_atomic(spark, database, earlier):
    with database.connect() as connection:
        connection.createStatement().executeUpdate(
            'ALTER TABLE prediction ADD CHECK ("location_id" < 900)'
        )
    with pytest.raises(Py4JJavaError, match="check constraint"):
        database.predictions().append(
            make_predictions_df(
                spark, [(n, at(0), 0.5) for n in range(880, 901)]
            ).repartition(4)
        )

    assert_same_rows(database.predictions().read(), earlier)
    assert (
        database.table("sys.systables", "tablename string")
        .filter("tablename LIKE '%STAGING%'")
        .isEmpty()
    )


def test_database_requires_url(spark):
    with pytest.raises(ValueError, match="address"):
        SensorDatabase(spark, None)
