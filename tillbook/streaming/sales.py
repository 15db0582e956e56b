"""Streaming aggregates and alerts over incoming transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.kpis.sales import ADDITIVE_MEASURES, summarise
from tillbook.operators.stacking import union_by_name
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.storage.workspace import resolve_output_folder
from tillbook.streaming.checks import accepted_sales, first_arrivals
from tillbook.streaming.runner import upsert_aggregate
from tillbook.validation.trade_rules import is_price_outlier

ALERT_WINDOW_DAYS = 7


def stream_daily_store_sales(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update revenue and margin per store and sale date, deduplicating resent rows.

    The totals are provisional because they include every conflicting version of a transaction id.
    """
    key = ["store_id", "day"]
    sales_df = first_arrivals(
        accepted_sales(Chain(spark, data_dir, settings)), *key, *ADDITIVE_MEASURES
    )
    folder = resolve_output_folder(spark, "daily_store_sales", output_dir)
    return upsert_aggregate(summarise(sales_df, *key), folder, "daily_store_sales", key)


def stream_key_conflicts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of transaction ids that have two or more accepted `versions`."""
    sales_df = accepted_sales(Chain(spark, data_dir, settings), looks_back=True)
    lines_df = sales_df.select("transaction_id", "version", "revenue")
    folder = resolve_output_folder(spark, "key_conflicts", output_dir)
    return upsert_aggregate(
        lines_df, folder, "key_conflicts", ["transaction_id"], _find_key_conflicts
    )


def _find_key_conflicts(sales: DataFrame) -> DataFrame:
    versions_df = first_arrivals(sales, "transaction_id").withColumn(
        "is_version", F.lit(True)
    )
    lines_df = sales.select(
        "transaction_id", "revenue", F.lit(False).alias("is_version")
    )
    transaction_stats_df = (
        union_by_name([versions_df, lines_df])
        .groupBy("transaction_id")
        .agg(
            F.expr("count_if(is_version) AS versions"),
            F.expr("count_if(NOT is_version) AS lines"),
            F.min("revenue").alias("min_revenue"),
            F.max("revenue").alias("max_revenue"),
        )
    )
    return transaction_stats_df.where("versions > 1")


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of the seven-day sliding windows in which a store had a price outlier."""
    outlier_condition = is_price_outlier(
        "selling_price", "recommended_selling_price", settings.price_tolerance
    )
    window_starts = F.array(
        *[F.date_sub("day", offset) for offset in range(ALERT_WINDOW_DAYS)]
    )
    key = ["store_id", "window_start"]
    alerts_df = (
        accepted_sales(Chain(spark, data_dir, settings))
        .selectExpr("store_id", "day", f"{outlier_condition} AS is_outlier")
        .withColumn("window_start", F.explode(window_starts))
        .groupBy(*key)
        .agg(F.expr("count(*) AS lines"), F.expr("count_if(is_outlier) AS outliers"))
        .where("outliers > 0")
        .withColumn("outlier_share", F.expr("outliers / lines"))
    )
    return upsert_aggregate(
        alerts_df,
        resolve_output_folder(spark, "price_alerts", output_dir),
        "price_alerts",
        key,
    )
