"""Parquet tables with exactly-once updates for incremental and streaming jobs.

Data folders are immutable. A numbered commit file lists each table's folders and the batches
already applied. It is published with a single rename, so a job that fails before committing leaves
no changes visible to readers. A store supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starlens.concurrency import run_concurrently
from starlens.sources.files import Folder, new_run_id
from starlens.sources.workspace import new_work_folder

# Number of folders in a generation that triggers compaction into one next-generation folder.
COMPACT_AFTER = 16


class _TableManifest(TypedDict):
    """A table's schema and a mapping of its data folders to their compaction generations."""

    schema: dict
    parts: dict[str, int]


class _Commit(TypedDict):
    """The contents of a commit file. ``applied`` maps each source to its last applied batch ID."""

    number: int
    tables: dict[str, _TableManifest]
    applied: dict[str, int]


class Snapshot:
    """A read-only view of a store's tables as of one commit."""

    def __init__(
        self, spark: SparkSession, folder: Folder, tables: dict[str, _TableManifest]
    ):
        self._spark = spark
        self._folder = folder
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table."""
        if name not in self:
            raise LookupError(f"{self._folder.path} holds no table {name!r}")
        return self._read_parts(name, self._tables[name]["parts"])

    def _read_parts(self, name: str, parts: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        return self._spark.read.schema(schema).parquet(
            *(self._folder / part for part in parts)
        )


class Update(Snapshot):
    """A transaction that commits atomically. Reads within it include its uncommitted writes."""

    def __init__(self, spark: SparkSession, folder: Folder, commit: _Commit):
        super().__init__(spark, folder, commit["tables"])
        self._applied = commit["applied"]

    def mark_applied(self, source: str, batch_id: int = 0) -> None:
        """Record that this transaction applies the given batch from the source."""
        self._applied[source] = batch_id

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the written rows."""
        return self._write_part(name, df, generation=0)

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Append to multiple tables concurrently."""
        tasks = {name: partial(self.append, name, df) for name, df in tables.items()}
        return run_concurrently(self._spark, tasks)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the written rows."""
        self._tables.pop(name, None)
        return self.append(name, df)

    def compact(
        self, name: str, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Merge a table's newest folders, applying ``transform``, if they reach ``COMPACT_AFTER``.

        Older, larger folders are compacted only when their own generation reaches the threshold,
        which limits write amplification. ``transform`` therefore sees only a subset of the rows.
        """
        parts, generation = self._tables[name]["parts"], 0
        while (
            len(to_compact := [part for part in parts if parts[part] == generation])
            >= COMPACT_AFTER
        ):
            generation += 1
            self._write_part(
                name, transform(self._read_parts(name, to_compact)), generation
            )
            for part in to_compact:
                del parts[part]

    def _write_part(self, name: str, df: DataFrame, generation: int) -> DataFrame:
        part = f"{name}/{new_run_id()}"
        df.write.parquet(self._folder / part)
        manifest = self._tables.setdefault(
            name, {"schema": df.schema.jsonValue(), "parts": {}}
        )
        manifest["parts"][part] = generation
        return self._read_parts(name, [part])


class TableStore:
    """A folder of tables with a commit log that tracks applied batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the store has at least one commit."""
        return self.folder.exists(_get_commit_path(1))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the tables as of the latest commit."""
        return Snapshot(self.spark, self.folder, self._latest_commit()["tables"])

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    def initialise(self, tables: Mapping[str, DataFrame]) -> None:
        """Seed the store with the given tables, skipping any that already exist."""
        snapshot = self.snapshot()
        missing_tables = {
            name: df for name, df in tables.items() if name not in snapshot
        }
        if missing_tables:
            with self.update() as update:
                update.append_all(missing_tables)

    def has_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether this batch, or a later one from the same source, has been committed."""
        return self._latest_commit()["applied"].get(source, -1) >= batch_id

    @contextmanager
    def update(self, source: str | None = None, batch_id: int = 0) -> Iterator[Update]:
        """Open a transaction and commit its changes and source batch ID unless the block raises."""
        commit = self._latest_commit()
        update = Update(self.spark, self.folder, commit)
        yield update
        commit["number"] += 1
        if source is not None:
            update.mark_applied(source, batch_id)
        temp_path = f"_drafts/{new_run_id()}.json"
        self.folder.write_text(temp_path, json.dumps(commit))
        self.folder.rename(temp_path, _get_commit_path(commit["number"]))

    def _latest_commit(self) -> _Commit:
        """Load the latest commit. Numbers are contiguous, so binary search avoids listing files."""

        def is_missing(commit_number: int) -> bool:
            return not self.folder.exists(_get_commit_path(commit_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        commit_number = bisect_left(range(1, upper_bound), True, key=is_missing)
        if commit_number == 0:
            return {"number": 0, "tables": {}, "applied": {}}
        return json.loads(self.folder.read_text(_get_commit_path(commit_number)))


def open_store(spark: SparkSession, path: str | None) -> TableStore:
    """Open the store at ``path``, or a new store on shared storage if no path is given."""
    return TableStore(spark, path or new_work_folder(spark, "store"))


def _get_commit_path(commit_number: int) -> str:
    return f"_commits/{commit_number:010d}.json"
