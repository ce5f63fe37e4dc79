"""Read and write a folder with one CSV file per station as raw text records.

A station file is either a plain file, ``north.csv``, or a folder of Spark part files with headers,
named ``north.csv`` or ``file_name=north.csv``. The file listing is a DataFrame, and tasks read
byte ranges of the listed files, so large files are read in parallel.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.functions.sql import BEFORE_CURRENT_ROW, floor_div, over
from levelcast.operators.skew import lookup_join
from levelcast.operators.station_lines import FILE_SUFFIX
from levelcast.session import get_shuffle_partitions
from levelcast.sources.arrivals import StationFileArrivals
from levelcast.sources.csv_records import (
    FILES_SCHEMA,
    find_files,
    read_records_in_range,
)
from levelcast.sources.files import SharedPath
from levelcast.sources.scratch import materialize, create_local_df

PART_LINES = 200_000

# Maximum split size, and the estimated cost of opening a file.
SPLIT_BYTES = 32 << 20
_OPEN_COST_BYTES = 64 << 10

# Initial read size for a file's header.
_HEADER_BYTES = 8 << 10

# Lines identify their file by this hash instead of the full path.
_SOURCE = "xxhash64(path) AS source"


def list_files(
    spark: SparkSession, folder: str, suffix: str = FILE_SUFFIX
) -> DataFrame:
    """List the ``path``, ``file_name`` and ``size`` of every station file or part file, including hidden files."""
    files = list(find_files(SharedPath(spark, folder).qualified(), suffix))
    if not files:
        raise FileNotFoundError(f"no CSV file in {folder}")
    return create_local_df(spark, files, FILES_SCHEMA)


def watch_files(
    spark: SparkSession, folder: str, journal_path: str, depth: int = 0
) -> DataFrame:
    """Stream the ``list_files`` listing for files ``depth`` levels below ``folder``.

    Files must appear atomically. Discovered files are recorded under ``journal_path``.
    """
    spark.dataSource.register(StationFileArrivals)
    folder, journal_path = (
        SharedPath(spark, path).qualified() for path in (folder, journal_path)
    )
    reader = spark.readStream.format(StationFileArrivals.name())
    return reader.load(
        folder=folder, suffix=FILE_SUFFIX, depth=depth, journal=journal_path
    )


def read_headers(files_df: DataFrame) -> DataFrame:
    """Return the ``source``, ``file_name`` and ``header`` of each listed file, reading only its first bytes."""

    def read_header_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_records = (
                read_records_in_range(row["path"], 0, 1, row["is_part"], _HEADER_BYTES)
                for row in batch.to_pylist()
            )
            headers = pa.array(
                [b"".join(records.to_pylist()) for records in first_records],
                pa.binary(),
            )
            yield batch.select(["source", "file_name"]).append_column("header", headers)

    repartitioned_df = files_df.selectExpr("*", _SOURCE).repartition(
        get_shuffle_partitions(files_df.sparkSession), "source"
    )
    headers_df = repartitioned_df.mapInArrow(
        read_header_batches, "source bigint, file_name string, header binary"
    )
    return headers_df.withColumn("header", F.col("header").cast("string"))


def read_lines(files_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read each record as ``line_text``, with its ``source``, ``split_start`` and ``position`` within the split."""

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            lines = read_records_in_range(
                split["path"],
                split["split_start"],
                split["split_stop"],
                split["is_part"],
            )
            split_columns = {
                name: pa.repeat(split[name], len(lines))
                for name in ("source", "split_start")
            }
            yield pa.record_batch(
                {**split_columns, "position": np.arange(len(lines)), "line_text": lines}
            )

    cost = files_df.selectExpr(f"nvl(sum(size + {_OPEN_COST_BYTES}), 1)").first()[0]
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    stride = min(split_bytes, max(math.ceil(cost / (4 * cores)), _OPEN_COST_BYTES))
    splits_df = files_df.filter("size > 0").selectExpr(
        "*", _SOURCE, f"explode(sequence(0, size - 1, {stride})) AS split_start"
    )
    ranges_df = splits_df.withColumn("split_stop", F.col("split_start") + stride)
    # Align the task count with the core count so that a leftover task does not run while the other cores sit idle.
    repartitioned_df = ranges_df.repartition(
        min(math.ceil(cost / stride), cores * math.ceil(cost / (4 * stride * cores)))
    )
    lines_df = repartitioned_df.mapInArrow(
        read_splits,
        "source bigint, split_start bigint, position bigint, line_text binary",
    )
    return lines_df.withColumn("line_text", F.col("line_text").cast("string"))


def number_lines(files_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the listed files as ``file_name``, ``line_no`` and ``line_text`` without sorting their records.

    Lines are numbered within each split, then offset by the line counts of the preceding splits. An
    empty file yields one empty line.
    """
    split_keys = ["source", "split_start"]
    lines_df = materialize(read_lines(files_df, split_bytes))
    counts_df = (
        lines_df.groupBy(*split_keys)
        .count()
        .join(files_df.selectExpr("path", "file_name", _SOURCE), "source")
    )
    file_window = over(["file_name"], "path, split_start")
    flagged_df = counts_df.selectExpr(
        "*",
        f"int(split_start = 0 AND row_number() {file_window} > 1) AS repeated_header",
    )
    offset_sql = f"sum(count - repeated_header) {over(['file_name'], 'path, split_start', BEFORE_CURRENT_ROW)}"
    offsets_df = flagged_df.selectExpr(
        *split_keys,
        "file_name",
        "repeated_header AS first",
        f"nvl({offset_sql}, 0) AS earlier",
    )
    joined_df = lookup_join(lines_df, materialize(offsets_df), split_keys).filter(
        "position >= first"
    )
    empty_files_df = (
        files_df.groupBy("file_name")
        .agg(F.sum("size").alias("size"))
        .filter("size = 0")
    )
    return joined_df.selectExpr(
        "file_name", "earlier + position - first + 1 AS line_no", "line_text"
    ).union(empty_files_df.selectExpr("file_name", "1", "''"))


def write_station_files(
    numbered_lines_df: DataFrame,
    folder: str,
    subfolders: Sequence[str] = (),
    part_lines: int = PART_LINES,
) -> None:
    """Write a DataFrame of ``file_name``, ``line_no`` and ``line_text`` as station files.

    Large files are written in parallel as part files that each start with the header. ``subfolders``
    lists additional partition columns, which produce one subfolder per value.
    """
    partition_cols = [*subfolders, "file_name", "part"]
    lines_df = numbered_lines_df.selectExpr(
        "*", f"{floor_div('line_no', part_lines)} AS part"
    )
    first_lines_df = lines_df.groupBy(*partition_cols).agg(
        F.expr("min(struct(line_no, line_text)) AS own")
    )
    headers_df = first_lines_df.selectExpr(
        "*", f"first(own) {over(['file_name'], 'part')} AS header"
    )
    part_headers_df = headers_df.filter("own.line_no > header.line_no").select(
        *partition_cols, "header.*"
    )
    sorted_df = (
        lines_df.unionByName(part_headers_df)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
    )
    sorted_df.drop("line_no").write.partitionBy(*partition_cols).text(folder)
