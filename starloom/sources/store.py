"""Versioned Parquet tables with atomic commits.

Parquet cannot be updated in place, and a failed overwrite destroys the table. Instead, each write
goes to a new folder, and a numbered JSON commit file then lists the folders that make up each
table. Readers see the previous version until that file exists. Job progress is stored in the same
file, so data and progress stay consistent after an interruption.

    <root>/<table>/<version>/part-*.parquet
    <root>/_commits/00000001.json

Nothing is overwritten or deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starloom.model import LOAD_FOLDERS, Table
from starloom.runtime import run_concurrently, scratch_folder, create_small_df
from starloom.sources.files import Folder

Folders = Mapping[Table, list[str]]


@dataclass(frozen=True)
class Commit:
    """A manifest of each table's folders and the writer's progress.

    While a load is committing tables one at a time, `resume_from` holds the version that the load
    started from.
    """

    tables: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)
    resume_from: int | None = None


class TableStore:
    """The tables under `root`, as of the latest commit or an earlier `version`."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._commits = Folder(spark, f"{self.root}/_commits")
        self.version = self._newest_version() if version is None else version
        self._head = self._read_commit(self.version)

    @property
    def progress(self) -> Mapping[str, Any]:
        return self._head.progress

    def has(self, table: Table) -> bool:
        return table.name in self._head.tables

    def folders(self, table: Table) -> list[str]:
        if not self.has(table):
            raise LookupError(f"There is no table {table.name} in {self.root}")
        return list(self._head.tables[table.name])

    def ensure(self, *tables: Table, seed_dir: str | None = None) -> TableStore:
        """Create any missing tables, leaving existing ones unchanged.

        New tables are empty or seeded from the dataset in `seed_dir`. Seed files are referenced
        rather than copied, so they must stay in place.
        """
        missing = [table for table in tables if not self.has(table)]
        if missing:
            self.commit(
                {
                    t: locate_table(self.spark, seed_dir, t) if seed_dir else []
                    for t in missing
                }
            )
        return self

    def read(self, table: Table, folders: list[str] | None = None) -> DataFrame:
        """Read a table's committed rows, or the rows in `folders` if given."""
        return read_folders(
            self.spark, table, self.folders(table) if folders is None else folders
        )

    def new_folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}/{_folder_prefix(self.version + 1)}{uuid.uuid4().hex[:8]}"

    def write(self, table: Table, df: DataFrame) -> list[str]:
        """Write `df` to a new folder, which readers do not see until it is passed to `commit`."""
        folder = self.new_folder(table)
        df.selectExpr(*table.columns).write.partitionBy(*table.partition_by).parquet(
            folder
        )
        return [folder]

    def append(self, table: Table, df: DataFrame) -> list[str]:
        """Like `write`, but return the table's committed folders along with the new one."""
        return self._head.tables.get(table.name, []) + self.write(table, df)

    def write_all(self, tables: Mapping[Table, DataFrame]) -> dict[Table, list[str]]:
        """Write several tables concurrently without committing them."""
        return run_concurrently(
            self.spark, {t: partial(self.write, t, tables[t]) for t in tables}
        )

    def commit(self, folders: Folders, **progress: Any) -> None:
        """Atomically commit the given folders as the contents of their tables."""
        self._publish(folders, progress, resume_from=None)

    def commit_in_order(self, folders: Folders, **progress: Any) -> None:
        """Commit tables one at a time. Only the final commit records the progress."""
        start_version = self.version
        for table in list(folders)[:-1]:
            self._publish({table: folders[table]}, {}, resume_from=start_version)
        self.commit(folders, **progress)

    def undo_unfinished(self) -> None:
        """Roll back an interrupted `commit_in_order`, if any, to the version it started from."""
        if self._head.resume_from is not None:
            self._append_commit(self._read_commit(self._head.resume_from))

    def save(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace a table's contents with `df` and return the committed table."""
        self.commit({table: self.write(table, df)})
        return self.read(table)

    def obsolete_folders(self, keep_commits: int = 10) -> list[str]:
        """List old folders unreferenced by the last `keep_commits` commits, for retention cleanup.

        These hold old versions and the output of incomplete writes. Call this only when no load is
        running, since a load may still commit what it has written.
        """
        min_version = max(self.version - keep_commits + 1, 1)
        commits = [
            self._read_commit(version)
            for version in range(min_version, self.version + 1)
        ]
        commits += [self._read_commit(c.resume_from) for c in commits if c.resume_from]
        referenced = [
            path
            for commit in commits
            for paths in commit.tables.values()
            for path in paths
        ]
        candidates = [
            f"{self.root}/{table}/{name}"
            for table in self._head.tables
            for name in Folder(self.spark, f"{self.root}/{table}").names()
            if _folder_prefix(0) < name < _folder_prefix(min_version)
        ]
        return [
            folder
            for folder in candidates
            if not any(p.startswith(folder) for p in referenced)
        ]

    def _publish(
        self, folders: Folders, progress: dict[str, Any], resume_from: int | None
    ) -> None:
        tables = self._head.tables | {
            table.name: paths for table, paths in folders.items()
        }
        self._append_commit(Commit(tables, self._head.progress | progress, resume_from))

    def _append_commit(self, commit: Commit) -> None:
        self._commits.create_text(
            _commit_name(self.version + 1), json.dumps(asdict(commit))
        )
        self.version += 1
        self._head = commit

    def _read_commit(self, version: int) -> Commit:
        if version == 0:
            return Commit()
        return Commit(**json.loads(self._commits.read_text(_commit_name(version))))

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._commits.has(_commit_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def _commit_name(version: int) -> str:
    return f"{version:08d}.json"


def _folder_prefix(version: int) -> str:
    return f"v{version:08d}-"


def locate_table(spark: SparkSession, data_dir: str, table: Table) -> list[str]:
    """Return a table's paths in a daily load's store, falling back to `<table>.parquet`."""
    for folder, tables in LOAD_FOLDERS.items():
        if any(table.name == load_table.name for load_table in tables):
            store = TableStore(spark, f"{data_dir}/{folder}")
            if store.has(table):
                return store.folders(table)
    return [f"{data_dir}/{table.name}.parquet"]


def read_folders(spark: SparkSession, table: Table, folders: list[str]) -> DataFrame:
    """Read folders with the table's declared schema. Return an empty DataFrame if there are none."""
    if not folders:
        return create_small_df(spark, [], table.schema)
    reader = spark.read.schema(table.schema)
    if not table.partition_by:
        return reader.parquet(*folders)
    # Partition discovery supports only one base path, so read each folder separately.
    return reduce(DataFrame.union, map(reader.parquet, folders)).select(table.columns)


def open_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """Open the store at `root`, or a new one in shared scratch space if no root is given."""
    return TableStore(spark, root or scratch_folder(spark, "store"))
