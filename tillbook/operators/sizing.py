"""Planning heuristics based on a table's size on disk. None of them triggers a Spark job."""

from pyspark.sql import DataFrame

MEBIBYTE = 1 << 20

_SPLIT_BYTES_PER_CORE = 2 * MEBIBYTE

# Input size on disk that a single task may aggregate in memory.
AGGREGATION_BYTES_PER_TASK = 8 * MEBIBYTE


def get_input_bytes(df: DataFrame) -> int | None:
    """Return the input size of `df` from Spark's file index, or None if it scans no files."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    file_indexes = {
        scan.relation().location()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    }
    return sum(index.sizeInBytes() for index in file_indexes) if file_indexes else None


def stored_within(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the input files of `df` are known to total at most `max_bytes`."""
    size_bytes = get_input_bytes(df)
    return size_bytes is not None and size_bytes <= max_bytes


def estimate_aggregation_tasks(df: DataFrame) -> int:
    """Return a task count that keeps the input per task bounded as the table grows."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, (get_input_bytes(df) or 0) // AGGREGATION_BYTES_PER_TASK)


def repartition_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Repartition across all cores if `df` is too small to yield an input split per core.

    Use before expensive per-row work. Large tables are returned unchanged. The size of a stream
    cannot be measured, so streaming callers pass `size_bytes`.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    max_bytes = cores * _SPLIT_BYTES_PER_CORE
    is_small = (
        stored_within(df, max_bytes) if size_bytes is None else size_bytes <= max_bytes
    )
    return df.repartition(cores) if is_small else df
