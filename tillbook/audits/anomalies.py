"""Anomaly detection for rows that pass validation and count towards every KPI but need review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.functions.calendar import date_literal
from tillbook.functions.money import Total, exceeds, total
from tillbook.schemas import INVENTORY
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.storage.workspace import materialize
from tillbook.validation.trade_rules import (
    EXPECTED_CLOSING,
    StockImbalance,
    is_price_outlier,
)

CANDIDATE_TOLERANCES = (0.05, 0.1, 0.25, 0.5, 1.0)
Z_SCORE_THRESHOLD = 3

_PRICE_COLUMNS = ("selling_price", "recommended_selling_price")

# Prevents floating-point summation order from pushing a z-score exactly at the threshold over it.
_Z_SCORE_EPSILON = 1e-10


def price_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return sales whose price deviates from the recommended price by more than the tolerance."""
    sales_df = Chain(spark, data_dir, settings).sales
    return sales_df.where(
        is_price_outlier(*_PRICE_COLUMNS, settings.price_tolerance)
    ).selectExpr(
        "transaction_id",
        "sale_date",
        "store_id",
        "article_id",
        *_PRICE_COLUMNS,
        "selling_price / recommended_selling_price - 1 AS deviation",
        "IF(selling_price > recommended_selling_price, 'above', 'below') AS direction",
    )


def price_tolerance_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the sales each candidate price tolerance would flag, per category, in one pass."""
    tolerance_structs = []
    for tolerance in CANDIDATE_TOLERANCES:
        is_outlier = is_price_outlier(*_PRICE_COLUMNS, tolerance)
        metrics = {
            "tolerance": F.lit(tolerance),
            "flagged": F.expr(f"count_if({is_outlier})"),
            "flagged_share": F.expr(f"count_if({is_outlier}) / count(*)"),
            "flagged_revenue": total(f"IF({is_outlier}, revenue, 0)"),
        }
        tolerance_structs.append(
            F.struct(*[value.alias(name) for name, value in metrics.items()])
        )
    by_category = Chain(spark, data_dir, settings).sales.groupBy("category")
    return by_category.agg(F.array(*tolerance_structs).alias("trials")).select(
        "category", F.inline("trials")
    )


def price_zscore_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return sales priced more than three standard deviations from their article's mean price.

    Unlike `price_outliers`, this does not depend on the master data price being correct.
    """
    sales_df = Chain(spark, data_dir, settings).sales
    prices_df = materialize(
        sales_df.select("transaction_id", "article_id", "selling_price")
    )
    price_stats_df = prices_df.groupBy("article_id").agg(
        F.avg("selling_price").alias("mean_price"),
        F.stddev_samp("selling_price").alias("price_stddev"),
        F.expr("min(selling_price) < max(selling_price) AS varies"),
    )
    # Materializing gives the stats a known size, so Spark can broadcast them and avoid a shuffle.
    z_score = "try_divide(selling_price - mean_price, price_stddev) AS z_score"
    return (
        prices_df.join(materialize(price_stats_df.where("varies")), "article_id")
        .selectExpr(*prices_df.columns, "mean_price", "price_stddev", z_score)
        .where(
            (F.abs("z_score") > Z_SCORE_THRESHOLD + _Z_SCORE_EPSILON)
            & ~F.isnan("z_score")
        )
    )


def below_cost_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the loss on below-cost sales by article and first matching cause."""
    cost_plus_discount = "purchase_price + selling_price * (discount_pct / 100)"
    cause = f"""CASE
        WHEN recommended_selling_price < purchase_price THEN 'list_price'
        WHEN {exceeds("purchase_price", "selling_price")} THEN 'till_price'
        ELSE 'discount'
    END AS cause"""
    return (
        Chain(spark, data_dir, settings)
        .sales.where(exceeds(cost_plus_discount, "selling_price"))
        .groupBy("article_id", F.expr(cause))
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr("sum(quantity) AS units"),
            F.expr("count(DISTINCT store_id) AS stores"),
            (Total.of("cost") - Total.of("revenue")).value.alias("loss"),
        )
    )


def sales_before_opening(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return stores with sales before their recorded opening date, and the affected revenue."""
    is_before_opening = "sale_date < opening_date"
    return (
        Chain(spark, data_dir, settings)
        .sales.groupBy("store_id", "opening_date")
        .agg(
            F.min("sale_date").alias("first_sale"),
            F.expr(f"count_if({is_before_opening}) AS early_transactions"),
            total(f"IF({is_before_opening}, revenue, 0)").alias("early_revenue"),
            F.expr(f"count_if({is_before_opening}) / count(*) AS early_share"),
        )
        .where("early_transactions > 0")
    )


def missing_store_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return date ranges with no sales between a store's first sale and the chain's last sale."""
    store_days_df = materialize(
        Chain(spark, data_dir, settings).sales.select("store_id", "day").distinct()
    )
    last_day = date_literal(store_days_df.agg(F.max("day")).first()[0])
    next_day = F.lead("day").over(Window.partitionBy("store_id").orderBy("day"))
    return (
        store_days_df.select(
            "store_id",
            F.date_add("day", 1).alias("gap_start"),
            F.coalesce(F.date_sub(next_day, 1), last_day).alias("gap_end"),
        )
        .withColumn("days", F.datediff("gap_end", "gap_start") + 1)
        .withColumn("still_open", F.col("gap_end") == last_day)
        .where("days > 0")
    )


def stock_imbalances(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return snapshots whose stock does not reconcile, with expected and actual closing stock."""
    rule = StockImbalance(INVENTORY)
    snapshots_df = Chain(spark, data_dir, settings).snapshots
    return snapshots_df.where(rule.verdict().flag).selectExpr(
        *INVENTORY.key,
        f"try_cast({EXPECTED_CLOSING} AS BIGINT) AS expected_closing",
        "closing_stock",
        f"try_cast(closing_stock - {EXPECTED_CLOSING} AS BIGINT) AS difference",
        f"{rule.reason()} AS reason",
    )
