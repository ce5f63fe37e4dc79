"""Read, validate and clean a directory of station files."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.columns import ALL_FLAGS, READINGS_SCHEMA
from levelcast.operators.skew import lookup_join
from levelcast.operators.station_lines import (
    FILE_SUFFIX,
    audit_cells,
    clean_readings,
    dropped_lines,
    extract_file_headers,
    parse_headers,
)
from levelcast.plans.outputs import COMBINED_READINGS, QUARANTINED_LINES, REJECTED_FILES
from levelcast.settings import IngestSettings
from levelcast.sources.csv import read_csv, write_csv
from levelcast.sources.scratch import materialize
from levelcast.sources.station_files import list_files, read_headers, read_lines

log = logging.getLogger(__name__)

# Maximum rejected files named in a warning or error. The rest are only counted; the written report lists them all.
_MAX_REPORTED_FILES = 10

# A parsed header takes up to 400 bytes, so this caps the broadcast at 100 MB.
_MAX_BROADCAST_HEADERS = 250_000


@dataclass(frozen=True)
class IngestResult:
    """Clean ``readings``, the count of accepted ``files``, and the ``rejected`` files with their missing columns."""

    readings: DataFrame
    files: int
    rejected: DataFrame
    rejected_files: int

    def complain(self, strict: bool = False) -> None:
        """Log a warning if any files were rejected, or raise ValueError instead when ``strict`` is set."""
        if not self.rejected_files:
            return
        reported = self.rejected.orderBy("file_name").take(_MAX_REPORTED_FILES)
        errors = [f"{row.file_name} lacks {row.missing_columns}" for row in reported]
        truncation_note = (
            [f"and {self.rejected_files - len(reported)} more"]
            if self.rejected_files > len(reported)
            else []
        )
        message = f"{self.rejected_files} rejected station files: {'; '.join(errors + truncation_note)}"
        if strict:
            raise ValueError(message)
        log.warning(message)


def load_valid_files(
    files: DataFrame, settings: IngestSettings = IngestSettings()
) -> IngestResult:
    """Load and clean the listed files that have all required columns. Empty files count as missing every column."""
    headers = materialize(parse_headers(read_headers(files)))
    count_exprs = (
        f"count(DISTINCT if(status = '{status}', file_name, NULL))"
        for status in ("accepted", "rejected")
    )
    header_count, accepted_count, rejected_count = headers.selectExpr(
        "count(*)", *count_exprs
    ).first()
    rejected = (
        headers.filter("status = 'rejected'")
        .select("file_name", "missing_columns")
        .distinct()
    )
    accepted = headers.filter("status = 'accepted'").select(
        "source", "station_id", "positions", "has_frozen_high"
    )
    lines = lookup_join(
        read_lines(files), accepted, ["source"], header_count, _MAX_BROADCAST_HEADERS
    )
    return IngestResult(
        clean_readings(lines, settings.time_formats),
        accepted_count,
        rejected,
        rejected_count,
    )


def read_station_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: IngestSettings = IngestSettings(),
) -> IngestResult:
    """Read each station file using its own header. Rejections are written to ``output_dir``, even in strict mode."""
    result = load_valid_files(list_files(spark, input_dir), settings)
    write_csv(result.rejected, f"{output_dir}/{REJECTED_FILES}")
    result.complain(settings.strict)
    return replace(result, readings=materialize(result.readings))


def ingest_station_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: IngestSettings = IngestSettings(),
) -> IngestResult:
    """Save the readings of all station files as one table, ordered by station and time."""
    result = read_station_folder(spark, input_dir, output_dir, settings)
    # The last sort key lets Spark spread rows with the same timestamp (e.g. from a stuck clock) across tasks.
    sorted_readings = result.readings.withColumn(
        "source", F.spark_partition_id()
    ).orderBy("station_id", "time", "source")
    write_csv(sorted_readings.drop("source"), f"{output_dir}/{COMBINED_READINGS}")
    return result


def ingest_with_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: IngestSettings = IngestSettings(),
) -> DataFrame:
    """Ingest a directory and return the status and saved-reading statistics of every file, accepted or not."""
    ingest_station_files(spark, input_dir, output_dir, settings)
    saved_readings = read_csv(
        spark, f"{output_dir}/{COMBINED_READINGS}", READINGS_SCHEMA
    )
    file_stats = saved_readings.groupBy(
        F.concat("station_id", F.lit(FILE_SUFFIX)).alias("file_name")
    ).agg(
        F.expr("count(*) AS kept_rows"),
        F.expr("count(level) AS level_count"),
        F.expr("avg(level) AS mean_level"),
        F.expr(f"count_if(1 IN ({', '.join(ALL_FLAGS)})) AS flagged_rows"),
    )
    headers = parse_headers(read_headers(list_files(spark, input_dir, suffix="")))
    file_statuses = headers.select("file_name", "status", "missing_columns").distinct()
    return file_statuses.join(file_stats, "file_name", "left").fillna(
        0, ["kept_rows", "level_count", "flagged_rows"]
    )


def audit_and_quarantine(
    numbered_lines: DataFrame,
    output_dir: str,
    settings: IngestSettings = IngestSettings(),
) -> DataFrame:
    """Quarantine the lines that cleaning drops and return counts of valid, blank and invalid cells."""
    headers = extract_file_headers(numbered_lines)
    write_csv(
        dropped_lines(numbered_lines, headers, settings.time_formats),
        f"{output_dir}/{QUARANTINED_LINES}",
    )
    return audit_cells(numbered_lines, headers, settings.time_formats)
