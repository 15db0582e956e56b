"""Global ordering and ranking operations that avoid sorting a large table in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.sizing import MEBIBYTE, stored_within
from tillbook.storage.workspace import materialize

# Tables up to this size are sorted in a single task; larger ones are range-partitioned.
SINGLE_TASK_BYTES = 2 * MEBIBYTE

_RANGE_COL = "_range"
_NUMBER_BITS = 63
_BLOCK_BITS = 16
_TOP_N_SALT_BUCKETS = 32


def with_greatest_before(
    rows: DataFrame, number: str, value: str, name: str
) -> DataFrame:
    """Add column `name` with the maximum `value` over all rows with a smaller `number`.

    `number` must be a unique, non-negative integer; rows where it is null are dropped. If `value`
    is a struct whose first field is that number, the result is the last preceding non-null value,
    so this can serve as a global lag or as-of lookup.

    Numbers are bucketed into blocks of 2^16, which bounds the window partition size. The maximum
    preceding each block is computed recursively from the per-block maxima.
    """
    numbered = materialize(rows).where(F.isnotnull(number))
    if stored_within(numbered, SINGLE_TASK_BYTES):
        coalesced = numbered.coalesce(1).withColumn(_RANGE_COL, F.spark_partition_id())
        return coalesced.withColumn(
            name, F.max(value).over(_preceding_rows_window(_RANGE_COL, number))
        ).drop(_RANGE_COL)
    return _with_preceding_max(numbered, number, value, name, _NUMBER_BITS)


def _with_preceding_max(
    rows: DataFrame, number: str, value: str, name: str, bits: int
) -> DataFrame:
    block_col = f"_block_{bits}"
    carry_col = f"_carried_{bits}"
    bucketed = rows.withColumn(block_col, F.shiftright(number, _BLOCK_BITS))
    with_local_max = bucketed.withColumn(
        name, F.max(value).over(_preceding_rows_window(block_col, number))
    )
    if bits <= _BLOCK_BITS:
        return with_local_max.drop(block_col)
    block_maxima = bucketed.groupBy(block_col).agg(F.max(value).alias(value))
    preceding_maxima = _with_preceding_max(
        block_maxima, block_col, value, carry_col, bits - _BLOCK_BITS
    )
    return (
        with_local_max.join(
            preceding_maxima.select(block_col, carry_col), block_col, "left"
        )
        .withColumn(name, F.greatest(name, carry_col))
        .drop(block_col, carry_col)
    )


def _preceding_rows_window(partition_col: str, number: str) -> WindowSpec:
    return (
        Window.partitionBy(partition_col)
        .orderBy(number)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition if the input files are small, to group and sort without a shuffle."""
    return rows.coalesce(1) if stored_within(rows, SINGLE_TASK_BYTES) else rows


def sort_rows(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    return coalesce_if_small(rows).orderBy(*order_by)


def with_global_row_numbers(
    rows: DataFrame, orderings: Mapping[str, Sequence[Column | str]], kind: str = "int"
) -> DataFrame:
    """Add a 1-based global row number column of type `kind` for each total order in `orderings`."""
    rows = materialize(rows)
    if stored_within(rows, SINGLE_TASK_BYTES):
        coalesced = rows.coalesce(1).withColumn(_RANGE_COL, F.spark_partition_id())
        row_numbers = {
            name: _row_number_in_range(order_by).cast(kind)
            for name, order_by in orderings.items()
        }
        return coalesced.withColumns(row_numbers).drop(_RANGE_COL)
    for name, order_by in orderings.items():
        rows = _with_row_number_by_range(rows, order_by, name).withColumn(
            name, F.col(name).cast(kind)
        )
    return rows


def _with_row_number_by_range(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    # Range boundaries are sampled, so materialize to ensure both branches see the same partitions.
    partitioned = materialize(
        rows.repartitionByRange(*order_by).withColumn(
            _RANGE_COL, F.spark_partition_id()
        )
    )
    offset = F.sum("count").over(Window.orderBy(_RANGE_COL)) - F.col("count")
    range_offsets = (
        partitioned.groupBy(_RANGE_COL).count().select(_RANGE_COL, offset.alias(name))
    )
    return (
        partitioned.join(F.broadcast(range_offsets), _RANGE_COL)
        .withColumn(name, F.col(name) + _row_number_in_range(order_by))
        .drop(_RANGE_COL)
    )


def _row_number_in_range(order_by: Sequence[Column | str]) -> Column:
    return F.row_number().over(Window.partitionBy(_RANGE_COL).orderBy(*order_by))


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    id_col: str,
    n: Column | int,
) -> DataFrame:
    """Return the top `n` rows per group with their `rank`. Ties are broken by ascending `id_col`.

    For a constant `n`, Spark applies the group limit before the shuffle. It cannot when `n` is a
    column, so the limit is first applied within salt buckets.
    """

    def take_top_n(df: DataFrame, *keys: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by, id_col))
        return df.withColumn("rank", rank).where(F.col("rank") <= n)

    if isinstance(n, Column):
        rows = take_top_n(
            rows, *group_cols, F.pmod(F.xxhash64(id_col), F.lit(_TOP_N_SALT_BUCKETS))
        )
    return take_top_n(rows, *group_cols)
