"""Parquet tables with idempotent replace, append and upsert operations.

Each write goes to a new subfolder and is then published by a small commit file. Readers therefore
never see a partial write, a failed job leaves the table unchanged, and nothing is ever overwritten
or deleted. A table supports only one writer at a time.

The latest file in `_commits` lists the live folders, and other tools can read it too. The table is
`data` merged on read with `changes`: the latest change to a key determines that key's rows.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.errors import InputError
from tillbook.functions.text import Sql, quoted
from tillbook.operators.sieve import is_small_key_set, matching, split_by_bloom_filter
from tillbook.storage import files
from tillbook.storage.journal import Journal
from tillbook.storage.workspace import NO_SUCCESS_MARKER_OPTIONS

# A partition is compacted after this many upserts to keep reads cheap.
MAX_PENDING_UPSERTS = 16

# Concurrent partition writers per task before it falls back to sorting, unless set in the session.
_MAX_OPEN_WRITERS = "16"
_MAX_OPEN_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_COMMITS_FOLDER = "_commits"
_WRITE_ID_COL = "write_id"


@dataclass(frozen=True)
class Partitioning:
    """A partition `column` whose `value` expression yields plain text from the key alone."""

    column: str
    value: Sql

    @classmethod
    def by_month(cls, day: str) -> "Partitioning":
        return cls("month", f"substr(string({day}), 1, 7)")


@dataclass(frozen=True)
class StoredTable:
    """A table stored at `path`. Supports upserts if it has a `key`, and appends otherwise."""

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partitioning: Partitioning | None = None

    def exists(self) -> bool:
        return self._commits.latest() is not None

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        If `near` is given, the read is pruned to the partitions that its keys belong to.
        """
        return self._rows_of(self._commit_near(near))

    def read_matching(self, keys: DataFrame, *on: str) -> DataFrame:
        """Read rows matching `keys` on the columns `on`, which must be part of `key` if it is set.

        Non-matching rows are filtered out during the scan, before pending upserts are applied.
        """
        return self._rows_of(
            self._commit_near(keys), lambda df: matching(df, keys, *on)
        )

    def read_last_batch(self) -> DataFrame:
        """Read the rows added by the latest `append`."""
        commit = self._commit_near(None)
        return self._rows_of(commit | {"data": commit.get("batch", [])})

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows` and return the new snapshot."""
        self._commits.add({**_empty_commit(rows), "data": self._write(rows)})
        return self.read()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a streaming micro-batch. A replay of the last committed batch is skipped."""
        if self.key:
            raise ValueError("A table with a key takes upserts, not appends")
        commit = self._commits.latest() or _empty_commit(rows)
        if commit.get("batch_id") != batch_id:
            batch_folders = self._write(rows)
            data_folders = commit["data"] + batch_folders
            self._commits.add(
                commit
                | {"data": data_folders, "batch_id": batch_id, "batch": batch_folders}
            )

    def upsert(self, rows: DataFrame, cleared: DataFrame | None = None) -> None:
        """Replace all existing rows whose key appears in `rows` or `cleared` with `rows`.

        A key may have multiple rows. Only the delta is written, and the operation is idempotent.
        """
        if not self.key:
            raise ValueError("A table needs a key to take upserts")
        commit = self._commits.latest()
        if commit is None:
            self._commits.add({**_empty_commit(rows), "data": self._write(rows)})
            return
        changes = rows.withColumn("_cleared", F.lit(False))
        if cleared is not None:
            tombstones = cleared.select(*self.key, F.lit(True).alias("_cleared"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        commit["changes"] += self._write(changes, gathered=True)
        self._commits.add(commit)
        pending_counts = Counter(map(_parse_partition, commit["changes"]))
        if partitions_to_compact := {
            name
            for name, count in pending_counts.items()
            if count >= MAX_PENDING_UPSERTS
        }:
            self._compact(commit, partitions_to_compact)

    def live_folders(self) -> dict[str, list[str]]:
        """Return the `data` and `changes` folders referenced by the latest commit."""
        commit = self._commits.latest() or {}
        return {
            kind: [files.join(self.path, folder) for folder in commit.get(kind, [])]
            for kind in ("data", "changes")
        }

    def superseded_folders(self) -> list[str]:
        """Return subfolders not referenced by the latest commit, for retention cleanup."""
        live_paths = {path for paths in self.live_folders().values() for path in paths}
        write_folders = [
            name
            for name in files.children(self.spark, self.path)
            if name != _COMMITS_FOLDER
        ]
        paths = [
            files.join(self.path, folder)
            for write_folder in write_folders
            for folder in self._folders_of(write_folder)
        ]
        return [path for path in paths if path not in live_paths]

    @property
    def _commits(self) -> Journal:
        return Journal(self.spark, files.join(self.path, _COMMITS_FOLDER))

    def _commit_near(self, near: DataFrame | None) -> dict:
        commit = self._commits.latest()
        if commit is None:
            raise InputError(f"No table has been saved at {self.path}")
        if near is None or not self.partitioning:
            return commit
        partition_values = near.selectExpr(self.partitioning.value).distinct().collect()
        return _prune_commit_to_partitions(
            commit,
            {f"{self.partitioning.column}={value}" for (value,) in partition_values},
        )

    def _compact(self, commit: dict, partitions: Collection[str]) -> None:
        other_partitions = set(
            map(_parse_partition, commit["data"] + commit["changes"])
        ).difference(partitions)
        new_commit = _prune_commit_to_partitions(commit, other_partitions)
        new_commit["data"] += self._write(
            self._rows_of(_prune_commit_to_partitions(commit, partitions)),
            gathered=True,
        )
        self._commits.add(new_commit)

    def _write(self, rows: DataFrame, gathered: bool = False) -> list[str]:
        """Write `rows` to a new subfolder and return the folders that contain them.

        Rows are written without a shuffle unless `gathered` is set, which rebalances a partitioned
        write to produce fewer files.
        """
        write_folder = (
            f"{_WRITE_ID_COL}={len(self._commits):09d}-{uuid.uuid4().hex[:12]}"
        )
        writer = rows.write
        if self.partitioning:
            column = self.partitioning.column
            value = F.expr(self.partitioning.value)
            if rows.sparkSession.conf.get(_MAX_OPEN_WRITERS_CONF, None) is None:
                rows.sparkSession.conf.set(_MAX_OPEN_WRITERS_CONF, _MAX_OPEN_WRITERS)
            output_df = rows.withColumn(column, value)
            output_df = output_df.hint("rebalance", column) if gathered else output_df
            writer = output_df.write.partitionBy(column)
        writer.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
            files.join(self.path, write_folder)
        )
        return self._folders_of(write_folder)

    def _folders_of(self, write_folder: str) -> list[str]:
        if not self.partitioning:
            return [write_folder]
        names = files.children(self.spark, files.join(self.path, write_folder))
        return [f"{write_folder}/{name}" for name in names if "=" in name]

    def _rows_of(
        self, commit: dict, row_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        base_df = self._scan(commit["data"], commit["schema"]).drop(_WRITE_ID_COL)
        base_df = row_filter(base_df) if row_filter else base_df
        if not commit["changes"]:
            return base_df
        changes = self._scan(commit["changes"], commit["schema"], _cleared="boolean")
        changed_keys = changes.select(*self.key)
        if len(commit["changes"]) > len(set(map(_parse_partition, commit["changes"]))):
            latest_writes = changes.groupBy(*self.key).agg(
                F.max(_WRITE_ID_COL).alias(_WRITE_ID_COL)
            )
            changes = _filter_by_keys(changes, latest_writes, "left_semi")
        if is_small_key_set(changed_keys):
            unchanged_df = _filter_by_keys(
                base_df, F.broadcast(changed_keys.distinct()), "left_anti"
            )
        elif row_filter:
            unchanged_df = _filter_by_keys(
                base_df, changed_keys.distinct(), "left_anti"
            )
        else:
            candidates, unmatched_df = split_by_bloom_filter(
                base_df, changed_keys, self.key
            )
            # Use an outer join, since the optimizer would push an anti-join below the Bloom filter.
            flagged_df = _filter_by_keys(
                candidates, changed_keys.distinct(), "left", _changed=F.lit(True)
            )
            false_positives = flagged_df.where("_changed IS NULL").select(
                *map(quoted, base_df.columns)
            )
            unchanged_df = unmatched_df.union(false_positives)
        upserted_df = changes.where("NOT _cleared").drop(_WRITE_ID_COL, "_cleared")
        return unchanged_df.unionByName(
            row_filter(upserted_df) if row_filter else upserted_df
        )

    def _scan(
        self, folders: list[str], schema: dict, **extra_columns: str
    ) -> DataFrame:
        read_schema = StructType.fromJson(schema)
        for name, data_type in {**extra_columns, _WRITE_ID_COL: "string"}.items():
            read_schema.add(name, data_type)
        paths = [
            files.literal_pattern(files.join(self.path, folder)) for folder in folders
        ]
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.select(*map(quoted, read_schema.names))


def _empty_commit(rows: DataFrame) -> dict:
    return {"data": [], "changes": [], "schema": rows.schema.jsonValue()}


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _prune_commit_to_partitions(commit: dict, partitions: Collection[str]) -> dict:
    """Return a copy of `commit` restricted to the given partitions."""
    return commit | {
        kind: [
            folder for folder in commit[kind] if _parse_partition(folder) in partitions
        ]
        for kind in ("data", "changes")
    }


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str, **marker_columns: Column
) -> DataFrame:
    aliased_keys = keys.toDF(*[f"_wanted_{name}" for name in keys.columns])
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys.columns
    ]
    return rows.join(
        aliased_keys.withColumns(marker_columns), reduce(and_, join_conditions), how
    )
