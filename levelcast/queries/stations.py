"""Resampling, feature, label and data quality queries on the station readings."""

from pyspark.sql import DataFrame, SparkSession

from levelcast.columns import FLAGS
from levelcast.functions.sql import double
from levelcast.operators import features, labels, quality, spans
from levelcast.operators.label_sweep import sweep_label_settings
from levelcast.operators.resample import resample_to_grid
from levelcast.plans import maintenance, training
from levelcast.queries.snapshot import Snapshot
from levelcast.sources.scratch import materialize


def station_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station to a gap-free five-minute grid, interpolating measures and preserving flags."""
    return resample_to_grid(_load_station_readings(spark, data_dir))


def grid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 19 features for each station bin, along with the level 30 minutes later."""
    return features.grid_features(_load_station_readings(spark, data_dir))


def hazard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chronological split and hazard label for each bin with a known outcome."""
    dataset = Snapshot(spark, data_dir).labelled_levels()
    threshold_expr = f"{double(dataset.threshold)} AS hazard_threshold"
    return dataset.rows.selectExpr(
        "station_id",
        "time",
        "level_signal",
        "future_level",
        "split",
        threshold_expr,
        "target",
    )


def hazard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bins followed by a hazardous level 30 minutes later, per station and split."""
    return labels.count_hazards(Snapshot(spark, data_dir).labelled_levels())


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix, casting features to double and imputing nulls with training-split medians."""
    snapshot = Snapshot(spark, data_dir)
    return training.build_feature_matrix(snapshot.dataset(), snapshot.scratch("matrix"))


def tail_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one feature row per station from its last six raw readings, as in file scoring."""
    return features.build_file_features(_load_station_readings(spark, data_dir)).drop(
        "oldest_time"
    )


def station_signal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure's distribution per station, to help select a signal and detect scale mismatches."""
    return quality.profile_signals(_load_station_readings(spark, data_dir))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in each station's grid where the level is gap-filled rather than measured."""
    return spans.find_outages(_load_station_readings(spark, data_dir))


def daily_station_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage, duplicate and late-arriving rows, missing levels and quality flags per station and day."""
    return quality.compute_daily_quality(_load_station_readings(spark, data_dir))


def hazard_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous intervals in which a station's level is at or above the hazard threshold."""
    dataset = Snapshot(spark, data_dir).labelled_levels()
    return spans.hazard_episodes(dataset.grid, dataset.threshold)


def label_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threshold and class balance for each combination of signal, bin size, horizon and percentile."""
    return sweep_label_settings(_load_station_readings(spark, data_dir))


def station_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-station hazard thresholds and compare their labels with those from the pooled threshold."""
    return labels.compare_thresholds(Snapshot(spark, data_dir).labelled_levels())


def refresh_grid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature table from on-time readings, then refresh it to include late-arriving readings."""
    snapshot = Snapshot(spark, data_dir)
    timestamped_df = snapshot.table("station_readings").filter("time IS NOT NULL")
    readings_df = materialize(
        quality.flag_late_readings(timestamped_df).select(
            "station_id", "time", "level", *FLAGS, "late"
        )
    )
    table = maintenance.feature_table(spark, snapshot.scratch("features"))
    maintenance.store_features(table, readings_df.filter("NOT late"))
    maintenance.refresh_features(table, readings_df)
    return table.read()


def _load_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).table("station_readings")
