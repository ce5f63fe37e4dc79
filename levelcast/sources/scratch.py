"""Persist intermediate results to shared storage and build small DataFrames from local data."""

import tempfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from levelcast.sources.files import ScratchFolder

# Derived doubles rarely repeat, so dictionary encoding takes a fifth of the write time and saves nothing over LZ4.
_FAST_PARQUET = {"compression": "lz4_raw", "parquet.enable.dictionary": "false"}
_COMPACT_PARQUET = {
    **_FAST_PARQUET,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_application_folders: dict[str, str] = {}
_scoped_folders: ContextVar[list[ScratchFolder]] = ContextVar("scoped_folders")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_folder = ScratchFolder(
        spark, Path(tempfile.gettempdir()).as_uri(), "levelcast"
    )
    temp_folder.remove_on_exit()
    sc.setCheckpointDir(str(temp_folder))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Return a new shared folder that is deleted when the application or the enclosing ``scratch_scope`` exits."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        parent = ScratchFolder(spark, get_shared_root(spark), "levelcast")
        parent.remove_on_exit()
        _application_folders[app_id] = str(parent)
    folder = ScratchFolder(spark, _application_folders[app_id], prefix)
    _scoped_folders.get([]).append(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return the path of a new folder from ``create_scratch_folder``."""
    return str(create_scratch_folder(spark, prefix))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so long-running streams do not leak storage."""
    created_folders: list[ScratchFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    The result is written to shared storage as Parquet, so later reads benefit from column pruning,
    Spark has size statistics for join planning, and losing an executor causes no recomputation.
    Setting ``compact`` uses zstd compression, which saves disk space but is slightly slower.
    """
    path = scratch_folder(df.sparkSession, "table")
    df.write.options(**(_COMPACT_PARQUET if compact else _FAST_PARQUET)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage like ``materialize``, but preserve partitioning and row order."""
    sc = df.sparkSession.sparkContext
    root = get_shared_root(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame with its rows embedded in the query plan, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
