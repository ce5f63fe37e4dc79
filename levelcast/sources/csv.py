"""CSV I/O with headers that round-trips microsecond timestamps, padded IDs, quotes and JSON."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.functions.sql import quoted
from levelcast.sources.files import SharedPath
from levelcast.sources.station_files import read_headers, read_lines

# Maximum file size for a single task to read. Compressed files are never split, regardless of size.
MAX_UNSPLIT_BYTES = 256 << 20
_COMPRESSED = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"

_DIALECT = {"header": "true", "escape": '"', "timeZone": "UTC"}

_WRITE_OPTIONS = {
    **_DIALECT,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}

# The fastest compression level already shrinks numeric data by two thirds.
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Use a null sentinel that never occurs in the data, so an empty field is null but a quoted "" is an empty string.
_READ_OPTIONS = {**_DIALECT, "nullValue": "\uffff"}


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Overwrite ``path`` with CSV part files, gzipped as ``.csv.gz`` if ``compressed`` is set."""
    df.write.mode("overwrite").options(
        **_WRITE_OPTIONS, **(_GZIP if compressed else {})
    ).csv(path)


def append_csv(df: DataFrame, path: str) -> None:
    df.write.mode("append").options(**_WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    whole_bytes: int = MAX_UNSPLIT_BYTES,
) -> DataFrame:
    """Read a CSV file or a folder of part files. Without ``schema``, all columns are strings.

    All part files must have the same header, and quoted fields may contain line breaks. Spark cannot
    split multiline CSV, so if an uncompressed file exceeds ``whole_bytes``, the input is read by byte range.
    """
    source = SharedPath(spark, path).require("CSV input")
    unsplit_df = spark.read.options(**_READ_OPTIONS).csv(
        path, schema, multiLine=True, enforceSchema=not source.is_folder()
    )
    if source.total_size() <= whole_bytes:
        return unsplit_df
    listing_df = spark.read.format("binaryFile").load(path)
    files_df = listing_df.selectExpr(
        "path", "path AS file_name", "length AS size", "false AS is_part"
    )
    max_file_size, any_compressed = files_df.select(
        F.max("size"), F.bool_or(F.col("path").rlike(_COMPRESSED))
    ).first()
    if any_compressed or (max_file_size or 0) <= whole_bytes:
        return unsplit_df
    if read_headers(files_df).select("header").distinct().count() > 1:
        raise ValueError(f"the parts of {path} have different headers")
    records_df = read_lines(files_df).filter(
        "(split_start > 0 OR position > 0) AND line_text != ''"
    )
    schema_ddl = ", ".join(
        f"{quoted(name)} {dtype}" for name, dtype in unsplit_df.dtypes
    )
    return records_df.select(
        F.inline(F.array(F.from_csv("line_text", schema_ddl, _READ_OPTIONS)))
    )


def require_columns(df: DataFrame, columns: Sequence[str], description: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{description} lacks the columns: {', '.join(missing)}")
