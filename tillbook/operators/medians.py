"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.storage.workspace import materialize

_BINS_PER_DOUBLING = 256


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the row count (`lines`) and `median` of `value_col` per group. Values must be positive.

    Spark's built-in median processes a whole group in one task. This uses a histogram to locate the
    narrow bins containing the two middle ranks, and sorts only the distinct values in those bins.
    """
    value_counts = materialize(df.groupBy(*group_cols, value_col).count())
    binned = value_counts.withColumn(
        "bin", F.floor(F.log2(value_col) * _BINS_PER_DOUBLING)
    )
    group_window = Window.partitionBy(*group_cols)
    histogram = (
        binned.groupBy(*group_cols, "bin")
        .agg(F.sum("count").alias("in_bin"))
        .withColumn("lines", F.sum("in_bin").over(group_window))
        .withColumn(
            "below", F.sum("in_bin").over(group_window.orderBy("bin")) - F.col("in_bin")
        )
    )
    median_bins = histogram.selectExpr(
        "*", "posexplode(array((lines + 1) div 2, lines div 2 + 1)) AS (side, place)"
    ).where("place > below AND place <= below + in_bin")

    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols, "side").orderBy(value_col)
    )
    return (
        binned.join(median_bins, [*group_cols, "bin"])
        .withColumn("last_place", F.col("below") + cumulative_count)
        .where("place > last_place - count AND place <= last_place")
        .groupBy(*group_cols, "lines")
        .agg(F.sum(F.col(value_col) / 2).alias("median"))
    )
