"""Read corpus tables and materialise intermediate results in storage that survives executor loss."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.functions.sql import BEFORE_CURRENT_ROW, over, quoted
from levelcast.sources.files import ScratchFolder, SharedPath
from levelcast.sources.scratch import create_scratch_folder

# Keep row groups small: rows can be wide, and readers load a whole row group into memory.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# By default, Spark sends Python workers batches of up to 64 MB, and both the JVM and the worker hold off-heap copies.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20

# A file up to this size is usually a single row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across all cores if it is a single small file."""
    documents = read_table(spark, data_dir, "documents")
    path = SharedPath(spark, f"{data_dir}/documents.parquet")
    if path.is_folder() or path.size() > _ROW_GROUP_BYTES:
        return documents
    return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python for the rest of the session, unless a limit is already set."""
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


def store(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rows`` once, into a table under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _write(df, create_scratch_folder(df.sparkSession, "table"), partition_by)


class Scratch:
    """Context manager that tracks one step's intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, ScratchFolder]] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.keep_only()

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        folder = create_scratch_folder(df.sparkSession, "step")
        self._tables.append((_write(df, folder, partition_by), folder))
        return self._tables[-1][0]

    def keep_only(self, *tables_to_keep: DataFrame) -> None:
        """Immediately delete all tracked tables except ``tables_to_keep``."""
        tables, self._tables = self._tables, []
        for table, folder in tables:
            if any(table is other for other in tables_to_keep):
                self._tables.append((table, folder))
            else:
                folder.remove()


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(quoted, df.columns)).alias("row")


def unpack_row(packed_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Unpack the ``row`` struct. Each of ``new_columns`` replaces the column of the same name, or is appended."""
    names = packed_df.schema["row"].dataType.names
    columns = [
        new_columns.pop(name.lower(), F.col("row")[name]).alias(name) for name in names
    ]
    return packed_df.select(
        *columns, *(column.alias(name) for name, column in new_columns.items())
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, output_col: str
) -> DataFrame:
    """Add a zero-based row number within each key, ordered by the ``part`` column and then by ``order_by``.

    To handle skewed keys, each task sorts one partition of a key and offsets its row numbers by the
    row count of the preceding partitions. ``df`` is read twice and should be materialised. Keys must not be null.
    """
    partition_cols = [*keys, "part"]
    offset_expr = f"coalesce(sum(count) {over(keys, 'part', BEFORE_CURRENT_ROW)}, 0) AS earlier_rows"
    offsets = (
        df.groupBy(*partition_cols).count().selectExpr(*partition_cols, offset_expr)
    )
    row_number = F.expr(
        f"earlier_rows + row_number() {over(partition_cols, order_by)} - 1"
    )
    return (
        df.join(offsets, partition_cols)
        .withColumn(output_col, row_number)
        .drop("part", "earlier_rows")
    )


def _write(
    df: DataFrame, folder: ScratchFolder, partition_by: Sequence[str]
) -> DataFrame:
    spark = df.sparkSession
    limit_arrow_batch_size(spark)
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(
            str(folder), partitionBy=list(partition_by) or None
        )
    return spark.read.schema(df.schema).parquet(str(folder))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup.

    Shuffle files are never reread once a table is written, so there is no need to wait for garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
