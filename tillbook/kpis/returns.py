"""Possible returns: transaction lines rejected for a quantity of 0 or less.

They carry no reference to a sale, so they are reported alongside revenue and never deducted from it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.functions.money import line_value, total
from tillbook.operators.lookup import materialize_for_join
from tillbook.operators.sieve import matching
from tillbook.schemas import TRANSACTIONS
from tillbook.settings import DEFAULT_SETTINGS, Settings

_PURCHASE_JOIN_KEYS = ["store_id", "article_id", "customer_id"]


def summarise_returns(returns: DataFrame, *dimensions: Column | str) -> DataFrame:
    """Aggregate count, units and value of possible returns. Always one row without `dimensions`."""
    return returns.groupBy(*dimensions).agg(
        F.expr("count(*) AS transactions"),
        F.expr("coalesce(sum(abs(quantity)), 0) AS units"),
        total(line_value("abs(quantity)")).alias("value"),
    )


def match_returns(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """As-of join each negative line to the customer's latest purchase of that article at that store.

    Purchases are filtered to keys that occur in the returns and aggregated to one row per day
    before sorting. This limits each window partition to one row per day, even for a skewed key
    such as a house card that appears on a third of all lines.
    """
    returns = returns.where("quantity < 0")
    return_keys = materialize_for_join(
        returns.where("customer_id IS NOT NULL").select(*_PURCHASE_JOIN_KEYS).distinct()
    )
    sales = matching(sales, return_keys, *_PURCHASE_JOIN_KEYS)
    daily_keys = [*_PURCHASE_JOIN_KEYS, "sale_date"]
    events = sales.select(*daily_keys, "transaction_id").union(
        returns.select(*daily_keys, F.lit(None))
    )
    daily_events = (
        events.where("customer_id IS NOT NULL")
        .groupBy(*daily_keys)
        .agg(
            F.expr("max(transaction_id) AS id"),
            F.expr("any(transaction_id IS NULL) AS asked"),
        )
    )
    sale = F.expr("IF(id IS NULL, NULL, struct(id, sale_date AS day))")
    date_window = Window.partitionBy(*_PURCHASE_JOIN_KEYS).orderBy("sale_date")
    matches = daily_events.withColumn(
        "sale", F.last(sale, ignorenulls=True).over(date_window)
    ).where("asked")
    return returns.join(matches, daily_keys, "left").selectExpr(
        "transaction_id AS return_id",
        "sale_date AS return_date",
        "store_id",
        "article_id",
        "abs(quantity) AS units",
        "sale.id AS sale_id",
        "datediff(sale_date, sale.day) AS days_since_sale",
    )


def possible_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise the possible returns at stores that passed validation in a single row."""
    return summarise_returns(Chain(spark, data_dir, settings).returns)


def returns_matched_to_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match each possible return to its most likely sale. Lines with no customer id stay unmatched."""
    chain = Chain(spark, data_dir, settings).keep(TRANSACTIONS)
    return match_returns(chain.returns, chain.sales)
