"""Detect duplicate and conflicting rows per key with a single, skew-aware shuffle.

`partition_by_key` shuffles a table once. Window functions then reuse that partitioning to find
duplicates and conflicting versions.

Keys can be heavily skewed, e.g. when a till sends a blank id or the same line a billion times. Hot
keys are detected by sampling. Their rows are distributed by a full-row hash, and their counts come
from a separate aggregation. Only keys that appear heavily duplicated are scanned a second time, to
pre-aggregate their duplicates before the shuffle. Sampling affects the plan, never the result.

In a large table, most keys are unique. `split_by_key` identifies them by counting key hashes, so
their rows skip the shuffle, sorts and windows.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillbook.functions.text import Sql, quoted
from tillbook.operators.sieve import split_by_bloom_filter
from tillbook.operators.sizing import (
    MEBIBYTE,
    estimate_aggregation_tasks,
    get_input_bytes,
    stored_within,
)
from tillbook.operators.stacking import union_by_name
from tillbook.storage.workspace import materialize

# Number of input rows that a row represents. Greater than 1 only for pre-aggregated duplicates.
LINE_COUNT_COL = "_lines"

# A key is hot if it has at least this many rows and at least this share of an average partition.
CROWDED_ROWS = 5_000
HOT_KEY_SHARE = 0.5
SAMPLE_FRACTION = 0.01

# Only the most frequent keys get skew handling, which bounds the collect and broadcast sizes.
# Any other key then accounts for less than 1 / MAX_HOT_KEYS of the table.
MAX_HOT_KEYS = 20_000

# Above this size on disk, finding duplicate keys first is cheaper than shuffling all rows.
LARGE_TABLE_BYTES = 16 * MEBIBYTE

_IS_UNIQUE_COL = "_alone"
_GROUP_COL = "_group"
_IS_HOT_COL = "_crowded"
_MIN_SKEW_CHECK_BYTES = MEBIBYTE // 4
_FAN_OUT = 10_000
_MAX_PROBE_COLUMNS = 4


def partition_by_key(
    rows: DataFrame, key: Sequence[Sql], are_repeats: bool = False
) -> DataFrame:
    """Partition `rows` for `with_duplicate_flag` and `with_key_count`, and add `LINE_COUNT_COL`.

    Set `are_repeats` for duplicate candidates to force the skew check: they compress so well that
    even a tiny file may contain a hot key.
    """
    hashed = rows.selectExpr(
        "*", f"xxhash64({', '.join(key)}) AS {_GROUP_COL}", f"1L AS {LINE_COUNT_COL}"
    )
    skip_skew_check = not are_repeats and stored_within(rows, _MIN_SKEW_CHECK_BYTES)
    probe_columns = [quoted(name) for name in rows.columns[:_MAX_PROBE_COLUMNS]]
    hot_groups = (
        []
        if skip_skew_check
        else find_hot_keys(hashed, _GROUP_COL, probe_columns).collect()
    )
    if not hot_groups:
        return hashed.repartition(_GROUP_COL)

    row_struct = F.struct(*map(quoted, rows.columns))
    pre_agg_groups = [group for group in hot_groups if group.is_flooded]
    partition_key = F.when(_is_in_groups(hot_groups), F.xxhash64(row_struct)).otherwise(
        F.col(_GROUP_COL)
    )
    keyed = hashed.where(~_is_in_groups(pre_agg_groups)).withColumns(
        {_IS_HOT_COL: _is_in_groups(hot_groups), _GROUP_COL: partition_key}
    )
    if pre_agg_groups:
        line_counts_sql = f"explode(array(1L, count - 1)) AS {LINE_COUNT_COL}"
        keyed = keyed.unionByName(
            hashed.where(_is_in_groups(pre_agg_groups))
            .groupBy(row_struct.alias("content"))
            .count()
            .selectExpr(
                "content.*", f"xxhash64(content) AS {_GROUP_COL}", line_counts_sql
            )
            .where(f"{LINE_COUNT_COL} > 0")
            .withColumn(_IS_HOT_COL, F.lit(True))
        )
    # Making the flag depend on the partition id blocks predicate pushdown through the shuffle, so
    # the hot key counts reuse that shuffle instead of rescanning the table.
    is_hot_after_shuffle = F.col(_IS_HOT_COL) & (F.spark_partition_id() >= 0)
    return keyed.repartition(_GROUP_COL).withColumn(_IS_HOT_COL, is_hot_after_shuffle)


def is_large(rows: DataFrame) -> bool:
    """Return whether the input files of `rows` are known to exceed `LARGE_TABLE_BYTES`."""
    return (get_input_bytes(rows) or 0) > LARGE_TABLE_BYTES


def split_by_key(rows: DataFrame, key: Sequence[Sql]) -> list[DataFrame]:
    """Partition like `partition_by_key`, but return splits with disjoint keys.

    In a large table, rows whose key is known to be unique skip the shuffle.
    """
    if not is_large(rows):
        return [partition_by_key(rows, key)]
    candidates, unique_rows = split_duplicate_candidates(rows, key)
    partitioned = partition_by_key(materialize(candidates), key, are_repeats=True)
    return [
        partitioned,
        unique_rows.selectExpr("*", f"1L {LINE_COUNT_COL}", f"true {_IS_UNIQUE_COL}"),
    ]


def union_splits(splits: Iterable[DataFrame]) -> DataFrame:
    """Union the splits from `split_by_key` back into one DataFrame."""
    return union_by_name(splits).drop(_IS_UNIQUE_COL)


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[Sql]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key may be duplicated and those whose key is definitely unique."""
    hashed = rows.selectExpr("*", f"xxhash64({', '.join(key)}) AS _key_hash")
    duplicate_hashes = materialize(
        count_by_row(hashed.select("_key_hash")).where("count > 1").drop("count")
    )
    candidates, unique_rows = split_by_bloom_filter(
        hashed, duplicate_hashes, ["_key_hash"]
    )
    return candidates.drop("_key_hash"), unique_rows.drop("_key_hash")


def drop_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Return the distinct rows. For a large table, only duplicate candidates are shuffled."""
    if not is_large(rows):
        return rows.distinct()
    candidates, unique_rows = split_duplicate_candidates(
        rows, list(map(quoted, rows.columns))
    )
    return unique_rows.union(candidates.distinct())


def count_by_row(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its `count`. Intended for narrow, high-cardinality data.

    Map-side aggregation of such data would fill task memory without shrinking the shuffle, so it
    is used only for hot keys.
    """
    columns = list(map(quoted, rows.columns))
    hashed = rows.withColumn(_GROUP_COL, F.xxhash64(*columns))
    is_hot = _is_in_groups(find_hot_keys(hashed, _GROUP_COL).collect())
    non_hot = (
        hashed.where(~is_hot)
        .select(columns)
        .repartition(estimate_aggregation_tasks(rows), *columns)
    )
    return (
        non_hot.groupBy(columns)
        .count()
        .union(hashed.where(is_hot).groupBy(columns).count())
    )


def _is_in_groups(groups: Sequence[Row]) -> Column:
    in_list = ", ".join(f"{group[_GROUP_COL]}L" for group in groups)
    return F.expr(f"{_GROUP_COL} IN ({in_list})" if groups else "false")


def find_hot_keys(
    rows: DataFrame, column: str, probe_columns: Sequence[Sql] = ()
) -> DataFrame:
    """Return up to `MAX_HOT_KEYS` values of `column` that would skew a shuffle partition.

    Each has a sample-based `estimated_rows` and an `is_flooded` flag, which is true if the key
    would still be hot after splitting it by the values of `probe_columns`.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variant_sql = f"xxhash64({', '.join([column, *probe_columns])}) AS variant"
    sample = rows.selectExpr(column, variant_sql).sample(SAMPLE_FRACTION, seed=0)
    key_counts = (
        sample.groupBy(column, "variant")
        .count()
        .rollup(column)
        .agg(
            F.expr(f"sum(count) / {SAMPLE_FRACTION}D AS estimated_rows"),
            F.expr(f"max(count) / {SAMPLE_FRACTION}D AS largest_variant"),
            F.grouping(column).alias("is_total"),
        )
    )
    candidates = key_counts.where(f"estimated_rows >= {CROWDED_ROWS}").orderBy(
        F.desc("estimated_rows")
    )
    total_sql = "max(estimated_rows) OVER (PARTITION BY spark_partition_id())"
    threshold = F.expr(
        f"greatest({CROWDED_ROWS}, {total_sql} * {HOT_KEY_SHARE} / {num_partitions})"
    )
    return (
        candidates.limit(MAX_HOT_KEYS + 1)
        .withColumn("too_many", threshold)
        .where("is_total = 0 AND estimated_rows >= too_many")
        .selectExpr(
            column, "estimated_rows", "largest_variant >= too_many AS is_flooded"
        )
    )


def with_duplicate_flag(
    gathered: DataFrame, columns: Sequence[str], name: str
) -> DataFrame:
    """Add boolean column `name`, true for all but one row in each set of duplicates on `columns`."""
    if _IS_UNIQUE_COL in gathered.columns:
        return gathered.withColumn(name, F.lit(False))
    window_sql = f"PARTITION BY {_window_partition_sql(gathered, columns)} ORDER BY {LINE_COUNT_COL}"
    return gathered.withColumn(name, F.expr(f"row_number() OVER ({window_sql}) > 1"))


def with_key_count(
    gathered: DataFrame, key: Sequence[str], condition: Sql, name: str
) -> DataFrame:
    """Add column `name` with the number of input lines per key that satisfy `condition`."""
    if _IS_UNIQUE_COL in gathered.columns:
        # Depending on the partition id blocks predicate pushdown, which would repeat upstream work.
        row_count_sql = (
            f"IF(spark_partition_id() >= 0 AND ({condition}), {LINE_COUNT_COL}, 0)"
        )
        return gathered.withColumn(name, F.expr(row_count_sql))
    count_sql = f"sum(IF({condition}, {LINE_COUNT_COL}, 0))"
    window_count = F.expr(
        f"{count_sql} OVER (PARTITION BY {_window_partition_sql(gathered, key)})"
    )
    counted = gathered.withColumn(name, window_count)
    if _IS_HOT_COL not in gathered.columns:
        return counted
    hot_groups = gathered.where(_IS_HOT_COL).groupBy(*key)
    hot_key_counts = hot_groups.agg(F.expr(f"{count_sql} AS _total"))
    return (
        counted.join(F.broadcast(hot_key_counts), list(key), "left")
        .withColumn(name, F.coalesce("_total", name))
        .drop("_total")
    )


def _window_partition_sql(gathered: DataFrame, columns: Sequence[str]) -> Sql:
    partition_columns = [
        name for name in (_GROUP_COL, _IS_HOT_COL) if name in gathered.columns
    ]
    return ", ".join(map(quoted, [*partition_columns, *columns]))


def drop_group_column(gathered: DataFrame) -> DataFrame:
    """Drop the partition hash column, which is only used for windowing and is expensive to store."""
    return gathered.drop(_GROUP_COL)


def explode_by_line_count(gathered: DataFrame, *columns: Sql) -> DataFrame:
    """Select `columns` and repeat each row `LINE_COUNT_COL` times.

    Large counts are first split into chunks and repartitioned to balance the work across tasks.
    """
    if _IS_HOT_COL not in gathered.columns:
        return gathered.selectExpr(*columns)
    cores = gathered.sparkSession.sparkContext.defaultParallelism
    chunks = _split_line_counts(
        _split_line_counts(gathered.selectExpr(*columns, LINE_COUNT_COL), _FAN_OUT**2),
        _FAN_OUT,
    )
    return _split_line_counts(chunks.repartition(cores), 1).drop(LINE_COUNT_COL)


def _split_line_counts(rows: DataFrame, size: int) -> DataFrame:
    return (
        rows.withColumn(
            "_start", F.expr(f"explode(sequence(0L, {LINE_COUNT_COL} - 1, {size}))")
        )
        .withColumn(LINE_COUNT_COL, F.expr(f"least({LINE_COUNT_COL} - _start, {size})"))
        .drop("_start")
    )
