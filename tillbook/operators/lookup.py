"""Enrich a large table with lookup joins against a master table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import quoted
from tillbook.operators.key_groups import find_hot_keys
from tillbook.operators.sizing import MEBIBYTE, stored_within
from tillbook.storage.workspace import materialize, measure

# Maximum compressed size for broadcasting a master table.
BROADCAST_BYTES = 16 * MEBIBYTE

# Derived tables compress far better than master tables, so their row count is capped as well.
BROADCAST_ROWS = 500_000

# Larger master tables use a shuffle join, with each hot key salted into buckets of this many rows.
ROWS_PER_SALT_BUCKET = 2_500
MAX_SALT_BUCKETS = 20_000


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared folder and add a hint for joining to a larger table.

    A small result is broadcast. Otherwise it uses a sort-merge join with a plain shuffle on both
    sides, the plan shape that adaptive query execution needs to split skewed partitions.
    """
    table, metrics = measure(rows, rows_written=F.count("*"))
    is_small = metrics["rows_written"] <= BROADCAST_ROWS and stored_within(
        table, BROADCAST_BYTES
    )
    return F.broadcast(table) if is_small else table.hint("merge")


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per `key`, broadcast if it is known to be small."""

    records: DataFrame
    key: str
    is_small: bool = False

    @classmethod
    def measured(cls, records: DataFrame, key: str, source: DataFrame) -> "Lookup":
        """Create a lookup from a subset of the stored table `source`, whose size is an upper bound."""
        return cls(records, key, stored_within(source, BROADCAST_BYTES))

    def attach(self, rows: DataFrame, prefix: str, origin: DataFrame) -> DataFrame:
        """Left join the lookup columns onto `rows`, named with `prefix`. Unmatched rows get nulls.

        `origin` is the table that `rows` was derived from, which is cheaper to sample for hot keys.
        For a stream, it is the files that were available when the stream started.
        """
        records = self.records.toDF(*[prefix + name for name in self.records.columns])
        join_condition = F.expr(f"{self.key} = {prefix}{self.key}")
        if self.is_small:
            return rows.join(F.broadcast(records), join_condition, "left")

        bucket_count_sql = f"least(ceil(estimated_rows / {ROWS_PER_SALT_BUCKET}), {MAX_SALT_BUCKETS}) AS _slices"
        keys = origin.selectExpr(f"coalesce(string({self.key}), '') AS _key")
        hot_keys = materialize(
            find_hot_keys(keys, "_key").selectExpr("_key", bucket_count_sql)
        )
        salt = F.pmod(F.xxhash64(*map(quoted, origin.columns)), "_slices")
        salted = _with_salt_bucket_count(rows, self.key, hot_keys).withColumn(
            "_salt", salt
        )
        replicated = _with_salt_bucket_count(
            records, prefix + self.key, hot_keys
        ).selectExpr(*records.columns, "explode(sequence(0, _slices - 1)) AS _copy")
        # Force a sort-merge join: Spark's size estimate ignores the replication, so it might broadcast.
        joined = salted.join(
            replicated.hint("merge"), join_condition & F.expr("_salt = _copy"), "left"
        )
        return joined.drop("_slices", "_salt", "_copy")


def _with_salt_bucket_count(
    rows: DataFrame, key: str, hot_keys: DataFrame
) -> DataFrame:
    joined = rows.join(F.broadcast(hot_keys), F.expr(f"{key} = _key"), "left")
    return joined.drop("_key").withColumn(
        "_slices", F.expr("coalesce(bigint(_slices), 1)")
    )
