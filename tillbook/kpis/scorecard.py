"""Store scorecard that combines all KPIs into one row per store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.functions.money import total
from tillbook.kpis.inventory import aggregate_weekly_inventory, reconcile, turnover
from tillbook.kpis.returns import summarise_returns
from tillbook.kpis.sales import summarise
from tillbook.schemas import INVENTORY, TRANSACTIONS
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.storage.workspace import materialize


def store_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return sales, revenue per sq ft, returns, turnover and stock variance for each clean store."""
    chain = Chain(spark, data_dir, settings).keep(TRANSACTIONS, INVENTORY)
    sales, snapshots = chain.sales, chain.snapshots
    store_returns = summarise_returns(chain.returns, "store_id")
    reconciled_by_store = reconcile(snapshots, sales).groupBy("store_id")
    scorecard = chain.stores.select("store_id", "region", "store_type", "area_sqft")
    for kpi_df in (
        summarise(sales, "store_id").select("store_id", "revenue", "gross_margin_pct"),
        store_returns.select("store_id", F.col("value").alias("return_value")),
        turnover(aggregate_weekly_inventory(snapshots)).select("store_id", "turnover"),
        reconciled_by_store.agg(F.sum("difference").alias("stock_difference")),
    ):
        scorecard = scorecard.join(kpi_df, "store_id", "left")
    scorecard = materialize(scorecard.fillna(0, ["revenue", "return_value"]))
    region_totals = scorecard.groupBy("region").agg(
        total("revenue").alias("region_revenue")
    )
    return scorecard.join(region_totals, "region").selectExpr(
        "store_id",
        "region",
        "store_type",
        "revenue",
        "gross_margin_pct",
        "revenue / area_sqft AS revenue_per_sqft",
        "try_divide(revenue, region_revenue) AS region_share",
        "return_value",
        "turnover",
        "stock_difference",
    )
