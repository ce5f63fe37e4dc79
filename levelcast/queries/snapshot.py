"""Query inputs from a data folder containing a point-in-time snapshot of all tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from levelcast.operators.features import grid_features, grid_levels
from levelcast.operators.labels import HAS_OUTCOME, LabelledDataset, label_hazards
from levelcast.operators.quantiles import compute_column_quantile
from levelcast.operators.sensors import (
    bin_live_readings,
    live_features,
    get_live_readings,
)
from levelcast.plans.live_scoring import LiveJob
from levelcast.plans.maintenance import prediction_table
from levelcast.settings import LiveSettings
from levelcast.sources.data_folder import DataFolder
from levelcast.sources.model_store import ModelStore
from levelcast.sources.scratch import materialize, scratch_folder
from levelcast.sources.station_files import write_station_files
from levelcast.sources.table import Table

# Export time of the sensor tables, used as the default ``clock`` for time-dependent queries.
EXPORTED_AT = datetime(2025, 3, 12, 12, tzinfo=UTC)

# Bundle names of the served model and the random forest.
SERVED_MODEL = "current"
FOREST_MODEL = "forest"


class Snapshot(DataFolder):
    """Builds job inputs from the data folder's tables."""

    def scratch(self, purpose: str) -> str:
        return scratch_folder(self.spark, purpose)

    def station_folder(self) -> str:
        """Write the ``station_lines`` table as station files in a scratch folder and return its path."""
        folder = self.scratch("stations")
        write_station_files(self.table("station_lines"), folder)
        return folder

    def model_folder(self, name: str = SERVED_MODEL) -> str:
        """Save the model bundle ``name`` to a scratch folder for serving and return its path."""
        folder = self.scratch("model")
        ModelStore(self.spark, folder).save(self.bundle(name))
        return folder

    def prediction_copy(self, where: str = "true") -> Table:
        """Return a writable copy of the stored predictions matching ``where``."""
        table = prediction_table(self.spark, self.scratch("prediction"))
        table.overwrite(self.table("prediction").filter(where))
        return table

    def dataset(self) -> LabelledDataset:
        """Return the resampled, labelled station readings with all features."""
        return label_hazards(grid_features(self.table("station_readings")))

    def labelled_levels(self) -> LabelledDataset:
        """Return the resampled, labelled station readings with levels only."""
        return label_hazards(grid_levels(self.table("station_readings")))

    def training_median(self) -> float | None:
        """Return the median level of the labelled bins across all splits."""
        levels_df = (
            grid_levels(self.table("station_readings"))
            .filter(HAS_OUTCOME)
            .select("level_signal")
        )
        return compute_column_quantile(materialize(levels_df), ["level_signal"], 0.5)[0]

    def live_features(self, clock: datetime) -> DataFrame:
        return live_features(
            bin_live_readings(
                get_live_readings(
                    self.table("sensor_reading"), self.fleet(), LiveSettings(clock)
                )
            )
        )

    def live_job(
        self,
        clock: datetime,
        model_dir: str | None = None,
        output_dir: str | None = None,
    ) -> LiveJob:
        model_dir = model_dir or self.model_folder()
        output_dir = output_dir or self.scratch("live")
        return LiveJob(
            self.table("sensor_reading"),
            self.fleet(),
            model_dir,
            output_dir,
            LiveSettings(clock),
        )
