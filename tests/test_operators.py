"""Tests for the skew-resistant operators against simple in-memory reference implementations."""

import random
import statistics
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_tuples
from tillbook.operators import key_groups, ordering
from tillbook.operators.medians import exact_medians


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_running_max_propagates_across_block_boundaries_at_every_level(spark):
    rng = random.Random(2)
    boundaries = {0, 2**63 - 1} | {
        2**bits + offset for bits in (16, 32, 48) for offset in (-1, 0, 1)
    }
    numbers = sorted(
        boundaries | {rng.getrandbits(rng.randrange(1, 64)) for _ in range(400)}
    )
    values = [
        rng.choice([None, None, i + rng.randrange(9)]) for i in range(len(numbers))
    ]
    running_max = accumulate(
        [None, *values], lambda acc, x: x if acc is None else max(acc, x or 0)
    )

    df = table(spark, number=[*numbers, None], value=[*values, 10**9])
    result_df = ordering.with_greatest_before(df, "number", "value", "before")

    assert collect_tuples(result_df, "number", "before") == list(
        zip(numbers, running_max)
    )


@pytest.mark.parametrize(
    "single_task_bytes", [0, 2**30], ids=["by ranges", "in one task"]
)
def test_global_row_numbers_follow_each_sort_order(
    spark, monkeypatch, single_task_bytes
):
    monkeypatch.setattr(ordering, "SINGLE_TASK_BYTES", single_task_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr("id", "id * 7 % 11 AS score")

    result_df = ordering.with_global_row_numbers(
        df, {"by_id": ["id"], "by_score": [F.desc("score"), "id"]}
    )

    ids_by_score_desc = sorted(range(500), key=lambda id: (-(id * 7 % 11), id))
    expected = [(id, id + 1, ids_by_score_desc.index(id) + 1) for id in range(500)]
    assert collect_tuples(result_df, "id", "by_id", "by_score") == expected


def test_top_n_per_group_supports_per_group_limit(spark):
    df = spark.range(900).selectExpr(
        "id", "id % 3 AS team", "id % 3 * 40 AS n", "id % 5 AS score"
    )
    result_df = ordering.top_n_per_group(
        df, ["team"], [F.desc("score")], "id", F.col("n")
    )
    expected = [
        (team, rank + 1, id)
        for team in range(3)
        for rank, id in enumerate(
            sorted(range(team, 900, 3), key=lambda id: -(id % 5))[: team * 40]
        )
    ]
    assert collect_tuples(result_df, "team", "rank", "id") == expected


def test_medians_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "single": [4.0],
        "far apart": [1e-300, 1e308],
        "all equal": [2.5] * 6,
        "one bin": [1000 + rng.random() / 1e6 for _ in range(50)],
        "repeats": [float(rng.randrange(1, 9)) for _ in range(301)],
    }
    pairs = [(name, value) for name, values in groups.items() for value in values]
    df = table(spark, **dict(zip(["name", "value"], map(list, zip(*pairs)))))

    actual = collect_tuples(
        exact_medians(df, ["name"], "value"), "name", "lines", "median"
    )

    assert actual == sorted(
        (name, len(values), statistics.median(values))
        for name, values in groups.items()
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data with duplicate flags and per-key counts.

    One third of the input rows are identical, one third are distinct rows sharing a hot key,
    and the rest are duplicate pairs.
    """
    df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'copied' WHEN 1 THEN 'shared' ELSE string(id div 6) END AS key",
        "IF(id % 3 = 1, string(id), '') AS payload",
    )
    partitioned_df = key_groups.partition_by_key(df, ["key"])
    flagged_df = key_groups.with_duplicate_flag(
        partitioned_df, ["key", "payload"], "surplus"
    )
    return key_groups.with_key_count(flagged_df, ["key"], "NOT surplus", "versions")


def test_hot_key_counts_include_all_rows(skewed):
    grouped = skewed.groupBy(
        F.regexp_replace("key", "[0-9]+", "pair").alias("kind"), "surplus", "versions"
    )
    assert collect_tuples(
        grouped.agg(F.sum(key_groups.LINE_COUNT_COL).alias("lines"))
    ) == [
        ("copied", False, 1, 1),
        ("copied", True, 1, 29_999),
        ("pair", False, 1, 15_000),
        ("pair", True, 1, 15_000),
        ("shared", False, 30_000, 30_000),
    ]


def test_hot_keys_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(80_000).selectExpr(
        "'' AS key", "IF(id % 2 = 0, '', string(id)) AS payload"
    )
    assert max_partition_size(key_groups.partition_by_key(df, ["key"])) < 6_000


def test_explode_by_line_count_spreads_duplicates_across_partitions(skewed):
    exploded_df = key_groups.explode_by_line_count(
        skewed.where("key = 'copied'"), "key"
    )
    assert exploded_df.count() == 30_000
    assert max_partition_size(exploded_df) < 30_000
