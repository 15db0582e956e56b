"""The shared work folder, named by `spark.checkpoint.dir`.

Intermediate results are written there as Parquet. They survive the loss of any executor, and each
later step reads only the columns that it needs. They are removed once no plan refers to them.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, partial
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.errors import SettingsError
from tillbook.operators.sizing import MEBIBYTE, stored_within
from tillbook.session import is_local_session
from tillbook.storage import files

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Skip the _SUCCESS marker file for writes whose completion is recorded elsewhere.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_SINGLE_TASK_MAX_BYTES = 2 * MEBIBYTE


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local_session(spark):
        raise SettingsError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return context.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    if output_dir is not None:
        return str(output_dir)
    return files.join(
        get_shared_folder(spark), "tillbook", "output", f"{job_name}-{uuid.uuid4().hex}"
    )


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new Parquet table and return that table."""
    if files.exists(rows.sparkSession, path):
        raise SettingsError(f"{path} already exists; choose another output folder")
    rows.write.parquet(path)
    return _read_saved(rows, path)


def save_unless_empty(rows: DataFrame, path: str) -> DataFrame:
    """Like `save`, but write nothing to `path` if `rows` is empty. Computes `rows` only once."""
    staging_path = new_scratch_path(rows.sparkSession)
    staged_df = save(rows, staging_path)
    if staged_df.isEmpty():
        return staged_df
    moved = files.move(rows.sparkSession, staging_path, path)
    return _read_saved(rows, path) if moved else save(staged_df, path)


def _read_saved(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(
        files.literal_pattern(path)
    )


def _get_scratch_folder(spark: SparkSession) -> files.TemporaryFolder:
    return files.TemporaryFolder(
        spark, files.join(get_shared_folder(spark), "tillbook", "scratch")
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path in the shared directory that is cleaned up on application exit."""
    return files.join(_get_scratch_folder(spark).path, "rows")


class _IntermediateRegistry:
    """Track the temporary directories created by `materialize` in this application.

    Every plan that reads a materialized table references its file index, so the directory can be
    deleted once the JVM garbage-collects that index. Spark finds unused shuffle files the same way.
    """

    def __init__(self, context: SparkContext):
        self._references = context._jvm.java.lang.ref
        self._collected = self._references.ReferenceQueue()
        self._by_index: dict[Any, files.TemporaryFolder] = {}
        self._lock = threading.Lock()
        self.by_table: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = (
            WeakKeyDictionary()
        )

    def track(self, df: DataFrame, folder: files.TemporaryFolder) -> None:
        file_index = df._jdf.queryExecution().analyzed().relation().location()
        with self._lock:
            self._by_index[
                self._references.WeakReference(file_index, self._collected)
            ] = folder
            self.by_table[df] = folder

    def remove_unused(self) -> None:
        with self._lock:
            while (reference := self._collected.poll()) is not None:
                self._by_index.pop(reference).remove()


_get_intermediates = cache(_IntermediateRegistry)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to temporary Parquet files for reuse, truncating the lineage.

    The files are retained while any DataFrame derived from the result is alive. An RDD reference
    does not retain them.
    """
    registry = _get_intermediates(rows.sparkSession.sparkContext)
    registry.remove_unused()
    folder = _get_scratch_folder(rows.sparkSession)
    path = files.join(folder.path, "rows")
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    materialized_df = _read_saved(rows, path)
    registry.track(materialized_df, folder)
    return materialized_df


def measure(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result along with the requested aggregate metrics.

    Metrics are computed from the written files rather than with an `Observation`: once a session
    has used one, Spark can no longer send models fitted in that session to the executors.
    """
    df = materialize(rows)
    source_df = df.coalesce(1) if stored_within(df, _SINGLE_TASK_MAX_BYTES) else df
    (metrics_row,) = source_df.agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    ).collect()
    return df, metrics_row.asDict()


def discard(df: DataFrame) -> None:
    """Delete the files of a large `materialize` result immediately. It must not be read again."""
    _get_intermediates(df.sparkSession.sparkContext).by_table.pop(df).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def save_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Save each table under its name in `folder`."""
    return map_tables(tables, lambda name, rows: save(rows, files.join(folder, name)))


def materialize_all(tables: Mapping[Key, DataFrame]) -> dict[Key, DataFrame]:
    return map_tables(tables, lambda _, rows: materialize(rows))


def map_tables(
    tables: Mapping[Key, DataFrame], action: Callable[[Key, DataFrame], Result]
) -> dict[Key, Result]:
    """Run `action(name, df)` concurrently for all tables and return the results by name."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    actions = [partial(action, name, df) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, *actions)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so small jobs do not leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
