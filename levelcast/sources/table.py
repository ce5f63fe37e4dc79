"""A Parquet table with atomic append, upsert and overwrite, so jobs can be interrupted safely."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from levelcast.sources.commits import Commit, CommitLog, ConflictError
from levelcast.sources.files import ScratchFolder, SharedPath
from levelcast.sources.scratch import create_local_df

SNAPSHOT = "snapshot"
APPEND = "append"
UPSERT = "upsert"


class Table:
    """A table stored as a sequence of atomic commits.

    Upserts are merge-on-read: they write only their own rows, and readers drop the superseded ones.
    After ``compact_after`` appends and upserts, the table is compacted into one snapshot. Writes with
    a ``tag`` are idempotent, so a restarted job can safely retry them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        compact_after: int | None = 16,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, _removed boolean, _commit string"
        self._log = CommitLog(SharedPath(spark, path))
        self._compact_after = compact_after
        self._written: dict[Commit, ScratchFolder] = {}
        self._last_read: list[Commit] | None = None

    def read(self) -> DataFrame:
        """Read the current table state. The result stays valid until the table has been rewritten twice."""
        self._last_read = commits = self._current_commits()
        df = self._scan(commits)
        if upserts := [commit for commit in commits[1:] if commit.kind == UPSERT]:
            commit_position = F.array_position(
                F.lit([commit.subfolder for commit in commits]), F.col("_commit")
            )
            latest_upserts_df = (
                self._scan(upserts)
                .groupBy(self.keys)
                .agg(F.max(commit_position).alias("_replaced_in"))
            )
            df = df.join(latest_upserts_df, self.keys, "left").filter(
                commit_position >= F.expr("nvl(_replaced_in, 0)")
            )
        return df.filter("NOT _removed").select(self.columns)

    def has_commit(self, tag: str) -> bool:
        return self._log.tagged(tag) is not None

    def read_commit(self, tag: str) -> DataFrame:
        """Read the rows written by the commit with the given ``tag``."""
        commit = self._log.tagged(tag)
        return (
            self._scan([commit] if commit else [])
            .filter("NOT _removed")
            .select(self.columns)
        )

    def read_appended(self) -> DataFrame:
        """Read the rows appended since the last snapshot."""
        return self._scan(
            [commit for commit in self._current_commits() if commit.kind == APPEND]
        ).select(self.columns)

    def append(self, df: DataFrame, tag: str = "") -> None:
        self._add(df, APPEND, tag)

    def upsert(self, df: DataFrame, tag: str = "", remove_where: str = "false") -> None:
        """Replace all existing rows for each key in ``df``. Keys must not be null.

        A row matching ``remove_where`` is a tombstone: it deletes its key's existing rows and is hidden from reads.
        """
        if not self.keys:
            raise ValueError("a table without keys cannot be upserted into")
        self._add(df, UPSERT, tag, remove_where)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table, preserving commits from other writers since this instance's last ``read``.

        This makes it safe to derive ``df`` from this table. If another writer has rewritten the table
        in the meantime, raise ``ConflictError`` and leave the table unchanged.
        """
        known_commits = set(
            self._current_commits() if self._last_read is None else self._last_read
        ) | set(self._written)

        def reconcile_commits(
            snapshot: Commit, active_commits: list[Commit]
        ) -> list[Commit]:
            concurrent_commits = [
                commit for commit in active_commits if commit not in known_commits
            ]
            if any(commit.kind == SNAPSHOT for commit in concurrent_commits):
                raise ConflictError(
                    f"{self._log.folder} was rewritten by another writer; read it again"
                )
            return [snapshot, *concurrent_commits]

        commit_folder = self._write(df, SNAPSHOT)
        snapshot = self._log.publish(SNAPSHOT, commit_folder, reconcile_commits)
        # Retain the previous version for active readers, and delete older commits written by this instance.
        for commit in set(self._written) - set(self._log.in_force(snapshot.number - 1)):
            self._written.pop(commit).remove()
        self._written[snapshot] = commit_folder

    def _add(
        self, df: DataFrame, kind: str, tag: str, remove_where: str = "false"
    ) -> None:
        if tag and self.has_commit(tag):
            return
        commit_folder = self._write(df, kind, tag, remove_where)
        self._written[
            self._log.publish(
                kind, commit_folder, lambda commit, active: [*active, commit]
            )
        ] = commit_folder
        num_deltas = sum(commit.kind != SNAPSHOT for commit in self._current_commits())
        if self._compact_after and num_deltas >= self._compact_after:
            # A conflict means another writer has already compacted the table.
            with suppress(ConflictError):
                self.overwrite(self.read())

    def _current_commits(self) -> list[Commit]:
        commits = self._log.in_force()
        if not commits and self._log.folder.glob("*.parquet"):
            raise ValueError(
                f"{self._log.folder} holds plain Parquet files; copy their rows into a new table folder"
            )
        return commits

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return create_local_df(self.spark, [], self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(
            *map(self._log.path, commits)
        )

    def _write(
        self, df: DataFrame, kind: str, tag: str = "", remove_where: str = "false"
    ) -> ScratchFolder:
        commit_folder = self._log.begin(kind, tag)
        output_df = df.selectExpr(
            *self.columns, f"({remove_where}) IS TRUE AS _removed"
        )
        output_df = output_df.withColumn(
            "_commit", F.lit(self._log.subfolder(commit_folder))
        )
        output_df.to(StructType.fromDDL(self._stored_schema)).write.parquet(
            str(commit_folder)
        )
        return commit_folder
