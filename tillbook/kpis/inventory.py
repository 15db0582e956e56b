"""Inventory turnover, and reconciliation of inventory snapshots with till sales.

A snapshot covers the seven days starting on its date. Each store counts a different sample of
articles every week, so weeks are never chained, split or prorated, and turnover takes both sales
and stock from the snapshots.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.functions.calendar import date_literal, week_end, week_start
from tillbook.functions.money import total
from tillbook.kpis.sales import STORE_LABEL_COLUMNS, with_labels
from tillbook.operators.sieve import is_small_key_set, split_by_bloom_filter
from tillbook.schemas import TABLES
from tillbook.settings import DEFAULT_SETTINGS, WINTER_REVIEW_SETTINGS, Settings
from tillbook.storage.workspace import materialize

# Stock counts as unsold after this many days without a sale.
UNSOLD_DAYS = 28

WINTER_ALL_STORES = replace(WINTER_REVIEW_SETTINGS, regions=())


def aggregate_weekly_inventory(snapshots: DataFrame) -> DataFrame:
    """Compute COGS and average inventory value per store and snapshot date, at purchase prices."""
    avg_stock = "(opening_stock / 2 + closing_stock / 2)"
    return snapshots.groupBy("store_id", F.col("snapshot_date").alias("week")).agg(
        total("sold_qty * purchase_price").alias("cogs"),
        total(f"{avg_stock} * purchase_price").alias("inventory_value"),
    )


def turnover(weekly_inventory: DataFrame, *group_cols: str) -> DataFrame:
    """Compute turnover per store as COGS over average weekly inventory value (not annualised)."""
    return (
        weekly_inventory.groupBy(*group_cols, "store_id")
        .agg(
            F.expr("count(*) AS weeks"),
            total("cogs").alias("cogs"),
            (total("inventory_value") / F.count("*")).alias("avg_inventory_value"),
        )
        .withColumn("turnover", F.try_divide("cogs", "avg_inventory_value"))
    )


def reconcile(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare snapshot and till units sold per store and snapshot date, for the counted articles.

    Sales weeks start on Monday, so a snapshot dated on another day matches no sales.
    """
    snapshot_units = snapshots.selectExpr(
        "store_id", "snapshot_date AS week", "article_id", "sold_qty", "0L AS units"
    )
    sales_units = sales.select(
        "store_id", week_start("day"), "article_id", F.lit(None), "units"
    )
    # Unlike a join, a union and groupBy partially aggregates a best seller's rows before the shuffle.
    per_article = (
        snapshot_units.union(sales_units)
        .groupBy("store_id", "week", "article_id")
        .agg(F.sum("sold_qty").alias("sold_qty"), F.sum("units").alias("units"))
        .where("sold_qty IS NOT NULL")
    )
    return per_article.groupBy("store_id", "week").agg(
        F.expr("count(*) AS articles"),
        F.expr("sum(sold_qty) AS inventory_sold_qty"),
        F.expr("sum(units) AS transaction_units"),
        F.expr("sum(units) - sum(sold_qty) AS difference"),
    )


def reconcile_materialized(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """Run `reconcile` on snapshots that are cheap to read twice.

    For large key sets, a Bloom filter prunes sales of articles that were not counted in that week
    before the shuffle.
    """
    if is_small_key_set(snapshots):
        return reconcile(snapshots, sales)
    snapshot_keys = snapshots.selectExpr(
        "store_id", "article_id", "snapshot_date AS week"
    )
    candidates, _ = split_by_bloom_filter(
        sales.withColumn("week", week_start("day")),
        snapshot_keys,
        snapshot_keys.columns,
    )
    return reconcile(snapshots, candidates)


def inventory_turnover_by_store(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute inventory turnover per store; null for a store with no stock."""
    chain = Chain(spark, data_dir, settings)
    return with_labels(
        turnover(aggregate_weekly_inventory(chain.snapshots)),
        chain.stores,
        STORE_LABEL_COLUMNS,
    )


def turnover_whole_weeks(
    spark: SparkSession, data_dir: str, settings: Settings = WINTER_ALL_STORES
) -> DataFrame:
    """Compute turnover over the complete weeks in a date range, and report the period covered."""
    weekly_inventory = materialize(
        aggregate_weekly_inventory(Chain(spark, data_dir, settings).snapshots)
    )
    week_count, first_week, last_week = weekly_inventory.agg(
        F.count_distinct("week"), F.min("week"), F.max("week")
    ).first()
    return turnover(weekly_inventory).withColumns(
        {
            "weeks_used": F.lit(week_count).cast("bigint"),
            "period_start": date_literal(first_week),
            "period_end": week_end(date_literal(last_week)),
        }
    )


def turnover_weeks(
    spark: SparkSession, data_dir: str, settings: Settings = WINTER_ALL_STORES
) -> DataFrame:
    """List the complete weeks used for a date range's turnover, with store and snapshot counts."""
    snapshots = Chain(spark, data_dir, settings).snapshots
    period_cols = [
        F.col("snapshot_date").alias("week"),
        week_end("snapshot_date").alias("week_end"),
    ]
    return snapshots.groupBy(*period_cols).agg(
        F.expr("count(DISTINCT store_id) AS stores"), F.expr("count(*) AS snapshots")
    )


def sales_vs_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile units sold between snapshots and tills for the same articles and weeks."""
    chain = Chain(spark, data_dir, settings).open(*TABLES)
    return reconcile(chain.snapshots, chain.sales)


def unsold_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find stock on hand with no sales in the four weeks ending with its latest snapshot week.

    The bottom rankings miss this stock because they only include articles with sales.
    """
    chain = Chain(spark, data_dir, settings).open(*TABLES)
    join_keys = ["store_id", "article_id"]
    on_hand = (
        chain.snapshots.groupBy(*join_keys)
        .agg(
            F.expr("max(snapshot_date) AS snapshot_date"),
            F.expr("max_by(closing_stock, snapshot_date) AS closing_stock"),
            F.expr(
                "max_by(closing_stock * purchase_price, snapshot_date) AS stock_value"
            ),
        )
        .where("closing_stock > 0")
    )
    window_end = week_end("snapshot_date")
    return (
        on_hand.join(
            chain.sales.select(*join_keys, "day").distinct(), join_keys, "left"
        )
        .groupBy(*on_hand.columns)
        .agg(F.max(F.when(F.col("day") <= window_end, F.col("day"))).alias("last_sale"))
        .where(
            F.isnull("last_sale") | (F.datediff(window_end, "last_sale") >= UNSOLD_DAYS)
        )
    )
