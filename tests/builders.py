"""Builders for small, synthetic test inputs."""

from datetime import UTC, datetime, timedelta

from levelcast.columns import FEATURES, PREDICTION_SCHEMA
from levelcast.models.bundle import ModelBundle, ModelMetadata
from levelcast.models.logistic import LogisticModel
from levelcast.operators.sensors import Fleet
from levelcast.settings import DatasetSettings
from levelcast.sources.data_folder import SCHEMAS
from levelcast.sources.model_store import ModelStore
from levelcast.sources.scratch import create_local_df

MONDAY = datetime(2024, 1, 1, tzinfo=UTC)

HEADER = "time,raw_value,value_no_err,man_remove,ffill,stamp,outbound,frozen,outlier,depth_s,level"


def at(time_of_day: str | float) -> datetime:
    """Return a timestamp on ``MONDAY`` from ``HH:MM[:SS]`` or minutes since midnight."""
    if isinstance(time_of_day, str):
        return datetime.fromisoformat(f"2024-01-01T{time_of_day}+00:00")
    return MONDAY + timedelta(minutes=time_of_day)


def line(time: str, level: object, outlier: str = "FALSE") -> str:
    """Build a CSV row matching ``HEADER``."""
    return f"{time},1,1,FALSE,FALSE,FALSE,FALSE,FALSE,{outlier},1,{level}"


def records(df, *sort_cols) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return (df.orderBy(*sort_cols) if sort_cols else df).toArrow().to_pylist()


def collect_column(df, name, *sort_cols) -> list:
    return [row[name] for row in records(df, *(sort_cols or [name]))]


def readings(spark, rows):
    """Create a station readings DataFrame from dictionaries or (station, minute, level) tuples."""
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else {"station_id": row[0], "time": at(row[1]), "level": row[2]}
        )
        for row in rows
    ]
    return create_local_df(
        spark,
        [{"reading_id": n, **row} for n, row in enumerate(row_dicts)],
        SCHEMAS["station_readings"],
    )


def table(spark, name, rows):
    return create_local_df(spark, rows, SCHEMAS[name])


def fleet(spark, sensors, nodes):
    sensor_types = [(1, "Ultrasonic"), (2, "ULTRASONIC level"), (3, "Rain gauge")]
    return Fleet(
        table(spark, "sensor", sensors),
        table(spark, "sensor_type", sensor_types),
        table(spark, "sensor_node", nodes),
    )


def make_predictions_df(spark, rows):
    """Create a DataFrame of stored predictions from (location, time, score) tuples."""
    predictions = [
        (location, time, score, "low", time + timedelta(minutes=30), "{}")
        for location, time, score in rows
    ]
    return create_local_df(spark, predictions, PREDICTION_SCHEMA)


def make_level_bundle(
    threshold: float = 100.0, settings: DatasetSettings = DatasetSettings()
) -> ModelBundle:
    """Build a model bundle that uses only the current level and predicts 0.5 at ``threshold``."""
    model = LogisticModel([0.125] + [0.0] * (len(FEATURES) - 1), -0.125 * threshold)
    return ModelBundle(
        model,
        [50.0] * len(FEATURES),
        ModelMetadata.of_training(model.name, settings, threshold, 1),
    )


def model_folder(spark, model_dir, bundle=None) -> str:
    ModelStore(spark, str(model_dir)).save(bundle or make_level_bundle())
    return str(model_dir)


def run_micro_batch(job, *batches):
    """Run the next micro-batch of a streaming ``job``, given one DataFrame per input stream."""
    input_streams = []
    for index, batch_df in enumerate(batches):
        input_dir = f"{job.folder}/inbox{index}"
        batch_df.coalesce(1).write.mode("append").parquet(input_dir)
        input_streams.append(
            job.spark.readStream.schema(batch_df.schema).parquet(input_dir)
        )
    job.writer(*input_streams).trigger(availableNow=True).start().awaitTermination()
    return job.result()
