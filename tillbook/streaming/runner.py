"""Read input tables as streams and write streaming results to stored tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.errors import InputError
from tillbook.operators.key_groups import is_large, split_duplicate_candidates
from tillbook.operators.sieve import BLOOM_FILTER_KEYS, split_by_bloom_filter
from tillbook.operators.sizing import MEBIBYTE, repartition_if_small
from tillbook.session import is_local_session
from tillbook.sources.tables import find_table_path, read_feed, require_columns
from tillbook.storage import files
from tillbook.storage.stored_table import StoredTable
from tillbook.storage.workspace import materialize

# Input bytes per core in each micro-batch. Limits how much is reprocessed after a failure.
BATCH_BYTES_PER_CORE = 128 * MEBIBYTE

# A stream that rescans its history on every batch processes a backlog in at most roughly this many
# batches, which keeps the total work linear in the input size.
LOOKBACK_BATCHES = 4

# Prefiltering on a batch's keys is worthwhile if the batch has at most this fraction of all rows.
_MAX_CANDIDATE_FRACTION = 0.1

# State grows with the data, so store it off-heap in RocksDB unless the session overrides this.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], None]

# The defaults are set on the shared session only while a query starts and copies the config.
_QUERY_START_LOCK = Lock()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    looks_back: bool = False,
) -> DataFrame:
    """Read a table's Parquet files as a stream with an explicit schema."""
    path = find_table_path(spark, data_dir, name)
    if not path.endswith(".parquet"):
        raise InputError(f"Streams read Parquet, but the table {name} is {path}")
    input_bytes = files.size(spark, path)
    if input_bytes:
        require_columns(read_feed(spark, data_dir, name), schema.names, name)
    pattern = files.literal_pattern(path)
    if not files.is_folder(spark, path):
        # The streaming file source accepts a single file only through a glob pattern.
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    if looks_back:
        batch_bytes = max(batch_bytes, input_bytes // LOOKBACK_BATCHES)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return repartition_if_small(reader.parquet(pattern), input_bytes)


def read_batch(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read the files currently available to the table's stream as a batch DataFrame."""
    return spark.read.schema(schema).parquet(
        files.literal_pattern(find_table_path(spark, data_dir, name))
    )


def run_available_now(
    folder: str, streams: Mapping[str, tuple[DataFrame, BatchHandler]]
) -> None:
    """Run the named streams until all available files have been processed.

    Each handler receives the new or updated rows of a micro-batch. A batch may be replayed after
    a failure.
    """
    queries = []
    try:
        for name, (stream_df, handler) in streams.items():
            writer = stream_df.writeStream.outputMode("update").trigger(
                availableNow=True
            )
            writer = writer.option(
                "checkpointLocation", files.join(folder, "checkpoints", name)
            )
            with _QUERY_START_LOCK, _use_state_defaults(stream_df.sparkSession):
                queries.append(writer.foreachBatch(handler).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def upsert_aggregate(
    changes: DataFrame,
    folder: str,
    name: str,
    key: list[str],
    aggregate_duplicates: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into the table `name` and return that table.

    Per-key state is expensive when most keys occur only once. In that case, pass unaggregated rows
    and an `aggregate_duplicates` function that aggregates all rows of a key. It must return nothing
    for a key with a single row. The input history is then stored in the table `arrivals/<name>`.
    """
    target_table = StoredTable(changes.sparkSession, files.join(folder, name), key)
    history_table = StoredTable(
        changes.sparkSession, files.join(folder, "arrivals", name)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if aggregate_duplicates:
            if batch_id and not history_table.exists():
                raise InputError(
                    f"{history_table.path} lacks the earlier rows; use a new output folder"
                )
            history_table.append(batch_df, batch_id)
            batch_df = aggregate_duplicates(
                get_duplicate_candidates(history_table, key)
            )
        target_table.upsert(batch_df)

    run_available_now(folder, {name: (changes, process_batch)})
    return read_or_empty(
        target_table,
        (aggregate_duplicates(changes) if aggregate_duplicates else changes).schema,
    )


def get_duplicate_candidates(history_table: StoredTable, key: list[str]) -> DataFrame:
    """Return the full history of each duplicate key in the latest batch. May include other keys."""
    df = history_table.read()
    batch_df = history_table.read_last_batch()
    if is_large(df) and batch_df.count() <= min(
        BLOOM_FILTER_KEYS, _MAX_CANDIDATE_FRACTION * df.count()
    ):
        df = materialize(split_by_bloom_filter(df, batch_df, key)[0])
    return materialize(split_duplicate_candidates(df, key)[0]) if is_large(df) else df


def read_or_empty(table: StoredTable, schema: StructType | str) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if it does not exist yet."""
    return table.read() if table.exists() else table.spark.createDataFrame([], schema)


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    defaults = dict(STATE_DEFAULTS)
    if is_local_session(spark):
        # Each shuffle partition has its own state store and is never coalesced, so the default
        # of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
