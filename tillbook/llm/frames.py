"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.lookup import materialize_for_join
from tillbook.operators.sizing import MEBIBYTE
from tillbook.session import add_package_to_worker_path

ARROW_BATCH_BYTES = 4 * MEBIBYTE

_BATCH_SIZE_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Sampling first filters the input to about this multiple of the requested sample size.
_OVERSAMPLING_FACTOR = 1.5


def configure_arrow_batches(df: DataFrame) -> DataFrame:
    """Configure the session of `df` for passing full documents to Python, and return `df`.

    If the session has no Arrow batch size limit, set one that keeps worker memory usage low.
    """
    spark = df.sparkSession
    add_package_to_worker_path(spark)
    if spark.conf.get(_BATCH_SIZE_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_SIZE_CONF_KEY, str(ARROW_BATCH_BYTES))
    return df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def attach(
    df: DataFrame, lookup_df: DataFrame, name: str, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join `lookup_df` on `join_keys`, adding the matched row (or null) as the struct `name`.

    The join is null-safe. Nesting the lookup columns avoids name collisions with those of `df`.
    """
    conditions = [
        F.col(name)[column].eqNullSafe(value) for column, value in join_keys.items()
    ]
    return df.join(
        lookup_df.select(F.struct("*").alias(name)), reduce(and_, conditions), "left"
    )


def with_struct_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Add `fields` of `struct` as columns, computing the struct once."""
    temp_col = unique_column_name(df, "result")
    columns = {field: F.col(temp_col)[field] for field in fields}
    return df.withColumn(temp_col, struct).withColumns(columns).drop(temp_col)


def unit_hash(*columns: Column | str) -> Column:
    """Hash `columns` deterministically to a number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, size: int, by: str, per: str | None = None
) -> DataFrame:
    """Sample at most `size` rows with distinct values of `by`, overall or for each value of `per`.

    The rows with the smallest hashes are selected, so the sample is deterministic and duplicates
    count once. The input is filtered to somewhat more than `size` rows before the shuffle.
    """
    hashed_df = df.select(unit_hash(by).alias("draw"), F.struct("*").alias("row"))
    fraction = (
        _OVERSAMPLING_FACTOR * (size + 10) / (F.approx_count_distinct("draw") + 1)
    ).alias("share")
    if per is None:
        sampled_df = hashed_df.where(
            F.col("draw") < hashed_df.agg(fraction).first().share
        )
        return (
            sampled_df.dropDuplicates(["draw"])
            .orderBy("draw")
            .limit(size)
            .select("row.*")
        )

    stratum = F.col("row")[per]
    fractions_df = materialize_for_join(
        hashed_df.groupBy(stratum.alias("stratum")).agg(fraction)
    )
    sampled_df = attach(hashed_df, fractions_df, "quota", {"stratum": stratum}).where(
        "draw < quota.share"
    )
    row_number = F.row_number().over(Window.partitionBy("quota").orderBy("draw"))
    ranked_df = sampled_df.dropDuplicates(["quota", "draw"]).withColumn(
        "place", row_number
    )
    return ranked_df.where(F.col("place") <= size).select("row.*")
