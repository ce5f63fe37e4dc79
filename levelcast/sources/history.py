"""Stream history stored as partitioned Parquet, so each micro-batch accesses only the periods it needs."""

import re
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from levelcast.sources.files import SharedPath
from levelcast.sources.scratch import materialize, create_local_df

_PARTITIONS = "period bigint, batch bigint, whole int"
_PARTITION = re.compile(r".*/period=(-?\d+)/batch=(\d+)/whole=([01])")


class HistoryTable:
    """A table partitioned by ``period``, a numeric SQL expression such as the day, and by batch ID.

    If ``keys`` are given, writes are upserts, and the keys must determine the period. A replayed batch
    overwrites its own partitions. Once a period has ``compact_after`` partitions, that period is
    compacted into one snapshot partition (``whole=1``), and readers skip the older ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        period: str,
        keys: Sequence[str] = (),
        compact_after: int | None = 16,
    ):
        self.spark = spark
        self.period = period
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._schema = schema
        self._folder = SharedPath(spark, path)
        self._compact_after = compact_after

    def periods(self) -> list[int]:
        return sorted(
            int(path.rpartition("=")[2]) for path in self._folder.glob("period=*")
        )

    def read(
        self, periods: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``periods`` and to batch IDs less than ``before``."""
        paths = [
            path
            for period_paths in self._partitions(periods, before).values()
            for path in period_paths
        ]
        if not paths:
            return create_local_df(self.spark, [], self._schema)
        reader = self.spark.read.schema(f"{self._schema}, {_PARTITIONS}").option(
            "basePath", str(self._folder)
        )
        df = reader.parquet(*paths)
        if self.keys:
            batch_rank = F.expr(
                f"rank() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY batch DESC)"
            )
            df = df.withColumn("age", batch_rank).filter("age = 1")
        return df.select(self.columns)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return its rows with their lineage truncated."""
        df = materialize(df.select(self.columns).to(StructType.fromDDL(self._schema)))
        self._write(df, batch_id, whole=0)
        if self._compact_after and batch_id + 1 >= self._compact_after:
            partitions = self._partitions(
                distinct_values(df, self.period), batch_id + 1
            )
            if periods_to_compact := [
                period
                for period, paths in partitions.items()
                if len(paths) >= self._compact_after
            ]:
                self._write(
                    materialize(self.read(periods_to_compact, batch_id + 1)),
                    batch_id,
                    whole=1,
                )
        return df

    def _write(self, df: DataFrame, batch_id: int, whole: int) -> None:
        output_df = df.selectExpr(
            "*", f"{self.period} AS period", f"{batch_id} AS batch", f"{whole} AS whole"
        )
        writer = output_df.hint("rebalance", "period").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(str(self._folder), "overwrite", ["period", "batch", "whole"])

    def _partitions(
        self, periods: Collection[int] | None, before: int | None
    ) -> dict[int, list[str]]:
        """Return the partition paths for each period, starting from its latest snapshot if it has one."""
        period_glob = "*" if periods is None else f"{{{','.join(map(str, periods))}}}"
        matches = map(
            _PARTITION.fullmatch,
            self._folder.glob(f"period={period_glob}/batch=*/whole=*"),
        )
        paths_by_period = defaultdict(list)
        for period, batch_id, is_snapshot, path in sorted(
            (*map(int, match.groups()), match[0]) for match in matches
        ):
            if before is None or batch_id < before:
                paths_by_period[period] = (
                    [path] if is_snapshot else [*paths_by_period[period], path]
                )
        return paths_by_period


def distinct_values(df: DataFrame, period_expr: str) -> list[int]:
    """Return the sorted, distinct, non-null periods produced by a SQL expression or generator.

    The number of calendar periods is bounded, so they are safe to collect.
    """
    return sorted(
        period for (period,) in df.selectExpr(period_expr).dropna().distinct().collect()
    )
