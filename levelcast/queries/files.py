"""The folder of station files: auditing it, ingesting it, and building the training dataset from it."""

from pyspark.sql import DataFrame, SparkSession

from levelcast.columns import DATASET_SCHEMA, READINGS_SCHEMA
from levelcast.operators.station_lines import audit_files, extract_file_headers
from levelcast.plans import ingest, maintenance, training
from levelcast.plans.outputs import COMBINED_READINGS, TRAINING_DATASET
from levelcast.queries.snapshot import Snapshot
from levelcast.sources.csv import read_csv


def ingest_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid station files and read the cleaned readings back from the combined CSV."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = snapshot.scratch("ingest")
    ingest.ingest_station_files(spark, snapshot.station_folder(), output_dir)
    return read_csv(spark, f"{output_dir}/{COMBINED_READINGS}", READINGS_SCHEMA)


def build_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features, labels and splits from the station files and read back the saved dataset."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = snapshot.scratch("dataset")
    training.build_training_dataset(spark, snapshot.station_folder(), output_dir)
    return read_csv(spark, f"{output_dir}/{TRAINING_DATASET}", DATASET_SCHEMA)


def station_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's validation status, missing columns and valid row count before ingestion."""
    lines_df = Snapshot(spark, data_dir).table("station_lines")
    return audit_files(lines_df, extract_file_headers(lines_df))


def cell_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, blank and invalid cells per station and column. Cleaning silently discards invalid values."""
    snapshot = Snapshot(spark, data_dir)
    return ingest.audit_and_quarantine(
        snapshot.table("station_lines"), snapshot.scratch("audit")
    )


def merge_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the station files into the readings table twice to simulate a retry, and return the result."""
    snapshot = Snapshot(spark, data_dir)
    table = maintenance.readings_table(spark, snapshot.scratch("readings"))
    maintenance.store_readings(table, snapshot.table("station_readings"))
    batch = ingest.read_station_folder(
        spark, snapshot.station_folder(), snapshot.scratch("delivery")
    )
    maintenance.upsert_readings(table, batch.readings)
    maintenance.upsert_readings(table, batch.readings)
    return table.read()
