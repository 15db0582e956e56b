"""Approximate non-additive metrics (distinct counts, quantiles) using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.facts.requery import day_is_selected
from tillbook.facts.requests import Selections, load_selections
from tillbook.functions.calendar import week_start
from tillbook.functions.parsing import parse_date
from tillbook.schemas import TRANSACTIONS
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.tables import read_text
from tillbook.storage import files
from tillbook.storage.stored_table import StoredTable
from tillbook.storage.workspace import resolve_output_folder, run_concurrently

# 2^14 HyperLogLog registers: at most 16 kB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the category's row count.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

CANDIDATE_GRAINS = {
    "store_article_day": ("store_id", "article_id", "day"),
    "store_article_week": ("store_id", "article_id", "week"),
    "store_article": ("store_id", "article_id"),
    "store_day": ("store_id", "day"),
    "article_day": ("article_id", "day"),
}


def build_customer_sketches(sales: DataFrame) -> DataFrame:
    """Compute total and walk-in transaction counts and a customer HLL sketch per store and day."""
    return sales.groupBy("store_id", "day").agg(
        F.expr("count(*) AS transactions"),
        F.expr("count_if(customer_id IS NULL) AS walk_in_transactions"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
    )


def estimate_customers_per_request(
    sketches: DataFrame, selections: Selections
) -> DataFrame:
    """Estimate distinct customers per request by merging the sketches of its stores and days."""
    merge_aggs = [
        F.sum("transactions").alias("transactions"),
        F.sum("walk_in_transactions").alias("walk_in_transactions"),
        F.hll_union_agg("customers").alias("customers"),
    ]
    estimates = (
        selections.with_totals(sketches, ["day"], merge_aggs)
        .where(day_is_selected())
        .groupBy("request_id")
        .agg(*merge_aggs)
        .withColumn("customers", F.hll_sketch_estimate("customers"))
    )
    return selections.ids.join(estimates, "request_id", "left").fillna(0)


def approx_customers_per_request(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save customer sketches and use them to estimate distinct customers per valid request."""
    chain = Chain(spark, data_dir, settings)
    path = files.join(
        resolve_output_folder(spark, "cube", output_dir), "facts", "customers"
    )
    table = StoredTable(spark, path, ("store_id", "day"))
    sketches, selections = run_concurrently(
        spark,
        lambda: table.replace(build_customer_sketches(chain.sales)),
        lambda: load_selections(chain),
    )
    return estimate_customers_per_request(sketches, selections)


def approx_line_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return min, max and approximate quantiles of line revenue per category for outlier thresholds."""
    percentiles = F.percentile_approx(
        "revenue", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        Chain(spark, data_dir, settings)
        .sales.groupBy("category")
        .agg(
            F.expr("count(*) AS transactions"),
            F.min("revenue").alias("min_revenue"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("revenue").alias("max_revenue"),
        )
    )


def approx_fact_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate grain's row count and compression in one scan of raw transactions."""
    transactions = (
        read_text(spark, data_dir, TRANSACTIONS)
        .withColumn("day", F.expr(parse_date("sale_date")))
        .where("day IS NOT NULL")
        .withColumn("week", week_start("day"))
    )
    hashed_keys = transactions.select(
        *[
            F.xxhash64(*key_columns).alias(name)
            for name, key_columns in CANDIDATE_GRAINS.items()
        ]
    )
    cardinality_aggs = [
        F.hll_sketch_estimate(F.hll_sketch_agg(name, SKETCH_BITS)).alias(name)
        for name in CANDIDATE_GRAINS
    ]
    return (
        hashed_keys.agg(F.expr("count(*) AS lines"), *cardinality_aggs)
        .unpivot("lines", list(CANDIDATE_GRAINS), "grain", "estimate")
        .selectExpr("grain", "lines", "least(estimate, lines) AS fact_rows")
        .withColumn("compression", F.try_divide("lines", "fact_rows"))
    )
