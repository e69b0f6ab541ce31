"""Versioned Parquet tables under one root folder, replaced atomically so they stay readable.

Spark's overwrite mode deletes a table before writing the new one, so an interrupted job loses both
and a merge cannot read the table it replaces. Instead, each write goes to a new versioned folder:

    <root>/<table>/write=000007-full-<run id>/      full overwrite
    <root>/<table>/write=000008-more-<run id>/      append
    <root>/<table>/write=000009-patch-<run id>/     partition overwrite

A write is committed only once its folder contains a `_FINISHED` marker. A table with a bigint
column named `part` is partitioned by it. Nothing is deleted; `superseded` lists the folders that a
retention job may expire. Each table supports only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ladinglab.concurrency import map_concurrently
from ladinglab.sources import files
from ladinglab.sources.scratch import new_scratch_path

PARTITION_COLUMN = "part"

_COMMIT_MARKER = "_FINISHED"
_SCHEMA_FILE = "_schema.json"
_VALID_NAME_PATTERN = re.compile(r"\w[\w.-]*", re.ASCII)
_WRITE_FOLDER_PATTERN = re.compile(r"write=(\d+)-(full|more|patch)-(.*)")
_PARTITION_FOLDER_PATTERN = re.compile(rf"{PARTITION_COLUMN}=(-?\d+)")

Check = Callable[[DataFrame], None]


class Write(NamedTuple):
    """One attempt to write a table."""

    number: int
    kind: str
    run_id: str
    path: str

    def folder(self, partition_id: int) -> str:
        """Return the path of a partition within this write."""
        return f"{self.path}/{PARTITION_COLUMN}={partition_id}"


def get_partition_ids(df: DataFrame) -> list[int]:
    """Return the sorted distinct values of the partition column in `df`."""
    return sorted(
        partition_id
        for (partition_id,) in df.select(PARTITION_COLUMN).distinct().collect()
    )


def _validate_name(name: str) -> str:
    if not _VALID_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} may hold only letters, digits, '_', '.' and '-'.")
    return name


class Warehouse:
    """The stored tables of one deployment, on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, root: str, run_id: str = "") -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.run_id = run_id and _validate_name(run_id)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in the cluster's shared folder, for a one-off job."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def for_run(self, run_id: str) -> "Warehouse":
        """Return a warehouse over the same tables that writes each at most once under `run_id`.

        Retries are idempotent: a restarted run skips the writes it has already committed.
        """
        return Warehouse(self.spark, self.root, run_id)

    def last_write(self, table: str) -> Write | None:
        """Return the table's latest committed write, if any."""
        return next(filter(self._is_finished, reversed(self._writes(table))), None)

    def exists(self, table: str) -> bool:
        """Return whether the table has a committed write."""
        return self.last_write(table) is not None

    def has_written(self, table: str) -> bool:
        """Return whether the table's latest committed write belongs to this run."""
        latest_write = self.last_write(table)
        return bool(latest_write and self.run_id and latest_write.run_id == self.run_id)

    def parts(self, table: str) -> list[tuple[int, Write]]:
        """Return the (partition id, write) pairs that hold a partitioned table's current rows."""
        return self._current_parts(self._live(table))

    def superseded(self, table: str) -> list[str]:
        """List the folders that later writes have made obsolete."""
        live_writes = self._live(table)
        current_partitions = set(self._current_parts(live_writes))
        obsolete_paths = [
            write.path
            for write in self._writes(table)
            if live_writes and write.number < live_writes[0].number
        ]
        written_partitions = {
            (partition_id, write)
            for write in live_writes
            for partition_id in self._parts_in(write)
        }
        return obsolete_paths + [
            write.folder(partition_id)
            for partition_id, write in sorted(written_partitions - current_partitions)
        ]

    def read(self, table: str, parts: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table, or only partitions `parts`, unaffected by later writes."""
        if not (live_writes := self._live(table)):
            raise FileNotFoundError(f"There is no table {table!r} in {self.root}.")
        return self._scan(live_writes, parts)

    def replace(
        self, table: str, df: DataFrame, check: Check | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows.

        `check` validates the written rows before the commit and aborts it by raising.
        """
        return self._write(table, df, "full", check)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return the appended rows as stored."""
        return self._write(table, df, "more")

    def patch(
        self,
        table: str,
        df: DataFrame,
        parts: Collection[int],
        check: Check | None = None,
    ) -> DataFrame:
        """Overwrite the partitions in `parts`; those with no rows in `df` become empty."""
        return self._write(table, df, "patch", check, parts)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite independent tables using concurrent Spark jobs."""
        stored_dfs = map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )
        return dict(zip(tables, stored_dfs, strict=True))

    def _write(
        self,
        table: str,
        df: DataFrame,
        kind: str,
        check: Check | None = None,
        parts: Collection[int] = (),
    ) -> DataFrame:
        if self.has_written(table):
            return self._scan([self.last_write(table)])
        version = max((write.number for write in self._writes(table)), default=0) + 1
        path = f"{self.root}/{table}/write={version:06}-{kind}-{self.run_id}"
        write = Write(version, kind, self.run_id, path)
        if PARTITION_COLUMN in df.columns:
            # Rebalance to avoid small files while still spreading large partitions across tasks.
            df.hint("rebalance", PARTITION_COLUMN).write.parquet(
                path, partitionBy=PARTITION_COLUMN
            )
        else:
            df.write.parquet(path)
        for partition_id in parts:
            files.make_folder(self.spark, write.folder(partition_id))
        files.write_bytes(
            self.spark, f"{path}/{_SCHEMA_FILE}", df.schema.json().encode()
        )
        stored_df = self._scan([write])
        if check:
            check(stored_df)
        self._finish(path)
        return stored_df

    def _scan(
        self, writes: list[Write], parts: Collection[int] | None = None
    ) -> DataFrame:
        latest_path = writes[-1].path
        schema = StructType.fromJson(
            json.loads(files.read_bytes(self.spark, f"{latest_path}/{_SCHEMA_FILE}"))
        )
        reader = self.spark.read.schema(schema)
        if PARTITION_COLUMN not in schema.names:
            return reader.parquet(*(write.path for write in writes))
        current_partitions = self._current_parts(writes)
        folders = [
            write.folder(partition_id)
            for partition_id, write in current_partitions
            if parts is None or partition_id in parts
        ]
        df = (
            reader.option("basePath", latest_path.rpartition("/")[0])
            .parquet(*folders)
            .drop("write")
        )
        return df if parts is None else df.filter(F.col(PARTITION_COLUMN).isin(*parts))

    def _finish(self, path: str) -> None:
        files.write_bytes(self.spark, f"{path}/{_COMMIT_MARKER}", b"")

    def _is_finished(self, write: Write) -> bool:
        return files.exists(self.spark, f"{write.path}/{_COMMIT_MARKER}")

    def _writes(self, table: str) -> list[Write]:
        """List all write attempts for the table, oldest first."""
        folder = f"{self.root}/{_validate_name(table)}"
        matches = filter(
            None,
            map(_WRITE_FOLDER_PATTERN.fullmatch, files.list_folder(self.spark, folder)),
        )
        return sorted(Write(int(m[1]), m[2], m[3], f"{folder}/{m[0]}") for m in matches)

    def _live(self, table: str) -> list[Write]:
        """Return the latest committed full overwrite and the committed writes after it."""
        live_writes = []
        for write in filter(self._is_finished, reversed(self._writes(table))):
            live_writes.append(write)
            if write.kind == "full":
                break
        return live_writes[::-1]

    def _parts_in(self, write: Write) -> list[int]:
        matches = map(
            _PARTITION_FOLDER_PATTERN.fullmatch,
            files.list_folder(self.spark, write.path),
        )
        return sorted(int(m[1]) for m in matches if m)

    def _current_parts(self, writes: list[Write]) -> list[tuple[int, Write]]:
        current_partitions, overwritten_ids = [], set()
        for write in reversed(writes):
            partition_ids = self._parts_in(write)
            current_partitions += [
                (partition_id, write)
                for partition_id in partition_ids
                if partition_id not in overwritten_ids
            ]
            if write.kind == "patch":
                overwritten_ids.update(partition_ids)
        return current_partitions
