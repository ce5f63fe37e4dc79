"""Replay historical data through streaming jobs in batches, for backfills or to test restart recovery."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.functions.sql import double
from levelcast.sources.files import SharedPath
from levelcast.sources.scratch import scratch_folder
from levelcast.sources.station_files import watch_files, write_station_files
from levelcast.streaming.job import StreamJob

BATCHES = 3

STORED_ORDER = "monotonically_increasing_id()"


@dataclass(frozen=True)
class Feed:
    """A file source that moves one whole batch at a time from ``staged`` into the folder that ``stream`` reads."""

    staged: SharedPath
    inbox: SharedPath
    stream: DataFrame

    @classmethod
    def of_rows(
        cls, df: DataFrame, arrival_expr: str = STORED_ORDER, batches: int = BATCHES
    ) -> "Feed":
        """Stage ``df`` in roughly equal batches, in ascending order of the numeric ``arrival_expr``."""
        staging_dir, input_dir = cls._folders(df)
        arrival_df = df.withColumn("arrival", F.expr(f"double({arrival_expr})"))
        boundaries = arrival_df.approxQuantile(
            "arrival", [i / batches for i in range(1, batches)], 0.01
        )
        batch_expr = " + ".join(
            [
                "0",
                *(
                    f"int((arrival > {double(boundary)}) IS TRUE)"
                    for boundary in boundaries
                ),
            ]
        )
        arrival_df.selectExpr(*df.columns, f"{batch_expr} AS batch").write.partitionBy(
            "batch"
        ).parquet(str(staging_dir))
        reader = df.sparkSession.readStream.schema(df.schema)
        return cls(
            staging_dir,
            input_dir,
            reader.parquet(str(input_dir), recursiveFileLookup=True),
        )

    @classmethod
    def of_station_files(cls, lines_df: DataFrame, batches: int = BATCHES) -> "Feed":
        """Stage numbered lines as station files, assigning each file to a single batch."""
        staging_dir, input_dir = cls._folders(lines_df)
        batched_df = lines_df.withColumn(
            "batch", F.expr(f"pmod(xxhash64(file_name), {batches})")
        )
        write_station_files(batched_df, str(staging_dir), subfolders=["batch"])
        spark = lines_df.sparkSession
        return cls(
            staging_dir,
            input_dir,
            watch_files(
                spark, str(input_dir), scratch_folder(spark, "arrivals"), depth=1
            ),
        )

    def release(self, batch_index: int) -> None:
        batch_dir = self.staged / f"batch={batch_index}"
        if batch_dir.exists():
            batch_dir.move_to(self.inbox / f"batch-{batch_index}")

    @staticmethod
    def _folders(df: DataFrame) -> tuple[SharedPath, SharedPath]:
        folder = SharedPath(df.sparkSession, scratch_folder(df.sparkSession, "feed"))
        (folder / "inbox").make_folder()
        return folder / "staged", folder / "inbox"


def run_batches(
    jobs: Sequence[StreamJob], feeds: Sequence[Feed], batches: Iterable[int]
) -> None:
    """Run ``jobs`` concurrently on ``feeds``, process ``batches`` one at a time, then stop the queries."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.writer(*(feed.stream for feed in feeds)).start())
            stack.callback(queries[-1].stop)
        for batch_index in batches:
            for feed in feeds:
                feed.release(batch_index)
            for query in queries:
                query.processAllAvailable()


def replay(
    job_factory: Callable[[], StreamJob], *feeds: Feed, batches: int = BATCHES
) -> DataFrame:
    """Run a job over all batches, stopping halfway and resuming from the checkpoint with a new instance."""
    midpoint = (batches + 1) // 2
    for batch_range in (range(midpoint), range(midpoint, batches)):
        run_batches([job_factory()], feeds, batch_range)
    return job_factory().result()
