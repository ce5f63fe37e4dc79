"""Read a folder of Parquet tables, each named ``<table>.parquet``."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from levelcast.columns import PREDICTION_SCHEMA, READINGS_SCHEMA, SENSOR_SCHEMAS
from levelcast.models.bundle import ModelBundle, ModelMetadata
from levelcast.models.forest import ForestModel
from levelcast.models.logistic import LogisticModel
from levelcast.operators.sensors import Fleet

SCHEMAS = {
    **SENSOR_SCHEMAS,
    "prediction": PREDICTION_SCHEMA,
    "station_lines": "file_name string, line_no bigint, line_text string",
    "station_readings": f"reading_id bigint, {READINGS_SCHEMA}",
    "model_bundle": (
        "bundle_name string, main_signal string, resample_rule string, prediction_horizon_steps int, "
        "prediction_horizon_minutes int, hazard_percentile double, hazard_threshold double, "
        "feature_columns array<string>, best_model_name string, num_csv_files int, "
        "medians array<double>, weights array<double>, intercept double"
    ),
    "model_tree": (
        "tree_id bigint, bundle_name string, nodes "
        "array<struct<feature: string, threshold: double, left_child: int, right_child: int, probability: double>>"
    ),
}


@dataclass(frozen=True)
class DataFolder:
    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def fleet(self) -> Fleet:
        return Fleet(
            self.table("sensor"), self.table("sensor_type"), self.table("sensor_node")
        )

    def bundle(self, name: str) -> ModelBundle:
        """Load a model bundle from the ``model_bundle`` and ``model_tree`` tables."""
        rows = self.table("model_bundle").filter(F.col("bundle_name") == name).collect()
        if not rows:
            raise FileNotFoundError(f"no model named {name!r} in {self.path}")
        return self._as_bundle(rows[0])

    def bundles(self) -> dict[str, ModelBundle]:
        """Load all model bundles, keyed by name."""
        return {
            row.bundle_name: self._as_bundle(row)
            for row in self.table("model_bundle").collect()
        }

    def _as_bundle(self, row: Row) -> ModelBundle:
        metadata = ModelMetadata(*(row[field.name] for field in fields(ModelMetadata)))
        if row.best_model_name != ForestModel.name:
            return ModelBundle(
                LogisticModel(row.weights, row.intercept), row.medians, metadata
            )
        trees = (
            self.table("model_tree")
            .filter(F.col("bundle_name") == row.bundle_name)
            .toArrow()
            .sort_by("tree_id")
        )
        forest = ForestModel.from_trees(trees["nodes"].to_pylist(), row.feature_columns)
        return ModelBundle(forest, row.medians, metadata)
