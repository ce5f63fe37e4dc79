"""A streaming source that emits one row per new station file in a directory."""

import json
import sys
from collections.abc import Iterator

import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from levelcast.sources.csv_records import FILES_SCHEMA, find_files, resolve_filesystem

# Pickle by value: Spark runs data sources in separate processes that may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class StationFileArrivals(DataSource):
    """Streaming data source that discovers new station files.

    The ``folder``, ``suffix`` and ``depth`` options are passed to ``find_files``. ``journal`` is
    a shared directory for the log of discovered files.
    """

    def schema(self) -> str:
        return FILES_SCHEMA

    def streamReader(self, schema) -> "_Reader":
        options = self.options
        return _Reader(
            options["folder"],
            options["suffix"],
            int(options["depth"]),
            options["journal"],
        )


class _Reader(DataSourceStreamReader):
    """Stream reader that appends a journal entry whenever a poll finds new files. The offset is the entry count."""

    def __init__(self, folder: str, suffix: str, depth: int, journal: str):
        self.watched = folder, suffix, depth
        self.journal = journal
        self.pages = 0
        self.seen: set[str] = set()

    def initialOffset(self) -> dict:
        return {"pages": 0}

    def latestOffset(self) -> dict:
        file_system, journal = resolve_filesystem(self.journal)
        self._catch_up(file_system, journal)
        if new_files := [
            file for file in find_files(*self.watched) if file["path"] not in self.seen
        ]:
            file_system.create_dir(journal)
            with file_system.open_output_stream(f"{journal}/unfinished") as stream:
                stream.write(json.dumps(new_files).encode())
            file_system.move(f"{journal}/unfinished", f"{journal}/{self.pages}.json")
            self._catch_up(file_system, journal)
        return {"pages": self.pages}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(range(start["pages"], end["pages"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return (
            tuple(file.values())
            for entry_index in partition.value
            for file in self._page(entry_index)
        )

    def _catch_up(self, file_system: pyarrow.fs.FileSystem, journal: str) -> None:
        while file_system.get_file_info(f"{journal}/{self.pages}.json").is_file:
            self.seen.update(file["path"] for file in self._page(self.pages))
            self.pages += 1

    def _page(self, entry_index: int) -> list[dict]:
        file_system, journal = resolve_filesystem(self.journal)
        with file_system.open_input_stream(f"{journal}/{entry_index}.json") as stream:
            return json.loads(stream.read())
