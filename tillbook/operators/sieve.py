"""Join a large table to a much smaller one without shuffling rows that cannot match.

A key set too large to broadcast still fits in a Bloom filter of bounded size. Only rows that pass
the filter reach the exact join, so a false positive shuffles an extra row but never changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import quoted
from tillbook.operators.sizing import MEBIBYTE, stored_within

# Key sets with input files up to this size are broadcast directly.
FEW_KEYS_BYTES = MEBIBYTE

# Blocked Bloom filter: each non-empty block is a row of 64-bit words, and a key sets one bit in each
# word of its block. It holds at most 16 MB, with a false positive rate of about 1% at 13 million keys.
BLOCKS = 1 << 18
BLOOM_FILTER_KEYS = 13_000_000
_BLOOM_WORD_MASKS = {
    f"_word_{i}": f"shiftleft(1L, int((_hash >> {6 * i}) & 63))" for i in range(8)
}


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches of `keys` on the columns `on`.

    The comparison is null-safe.
    """
    key_hash = F.xxhash64(
        *[F.col(quoted(name)).cast(rows.schema[name].dataType) for name in on]
    )
    block = F.expr(f"pmod(xxhash64(_hash), {BLOCKS})")
    bloom_filter = (
        keys.select(key_hash.alias("_hash"))
        .withColumn("_block", block)
        .repartition("_block")
        .groupBy("_block")
        .agg(
            *[
                F.expr(f"bit_or({mask}) AS {word}")
                for word, mask in _BLOOM_WORD_MASKS.items()
            ]
        )
    )
    might_contain = " AND ".join(
        f"(coalesce({word}, 0) & {mask}) != 0"
        for word, mask in _BLOOM_WORD_MASKS.items()
    )
    probed = rows.withColumn("_hash", key_hash).join(
        F.broadcast(bloom_filter), block == F.col("_block"), "left"
    )
    columns = list(map(quoted, rows.columns))
    return probed.where(might_contain).select(columns), probed.where(
        f"NOT ({might_contain})"
    ).select(columns)


def is_small_key_set(keys: DataFrame) -> bool:
    """Return whether the input files of `keys` are small enough to skip the Bloom filter."""
    return stored_within(keys, FEW_KEYS_BYTES)


def matching(rows: DataFrame, keys: DataFrame, *on: str) -> DataFrame:
    """Semi-join `rows` to `keys`."""
    if is_small_key_set(keys):
        return rows.join(F.broadcast(keys), list(on), "left_semi")
    # The partition id predicate stops Spark from pushing the semi-join below the Bloom filter.
    candidates = split_by_bloom_filter(rows, keys, on)[0].where(
        F.spark_partition_id() >= 0
    )
    return candidates.join(keys, list(on), "left_semi")


def not_matching(rows: DataFrame, keys: DataFrame, *on: str) -> DataFrame:
    """Anti-join `rows` to `keys`. May scan `rows` twice."""
    if is_small_key_set(keys):
        return rows.join(F.broadcast(keys), list(on), "left_anti")
    match_flags = keys.select(*on).distinct().withColumn("_matched", F.lit(True))
    return (
        with_matches(rows, match_flags, *on).where("_matched IS NULL").drop("_matched")
    )


def with_matches(rows: DataFrame, records: DataFrame, *on: str) -> DataFrame:
    """Left join `rows` to `records`. May scan `rows` twice."""
    if is_small_key_set(records):
        return rows.join(F.broadcast(records), list(on), "left")
    candidates, unmatched = split_by_bloom_filter(rows, records, on)
    return candidates.join(records, list(on), "left").unionByName(
        unmatched, allowMissingColumns=True
    )
