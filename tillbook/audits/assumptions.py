"""Audits that check the assumptions behind the validation rules and KPIs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.functions.money import KURUS, LIRA, Total
from tillbook.functions.parsing import (
    DAY_FIRST_DATE_PATTERN,
    matches_pattern,
    parse_decimal,
)
from tillbook.operators.key_groups import drop_duplicate_rows
from tillbook.operators.medians import exact_medians
from tillbook.schemas import TABLES, TRANSACTIONS
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.tables import read_text


def day_first_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per raw store id, whether dates that end in the year are in day-first format.

    A component above 12 cannot be a month, so it determines the field order.
    """
    year_last_df = read_text(spark, data_dir, TRANSACTIONS).where(
        matches_pattern("sale_date", DAY_FIRST_DATE_PATTERN)
    )
    counts_df = year_last_df.groupBy("store_id").agg(
        F.expr("count(*) AS lines"),
        F.expr("count_if(substr(sale_date, 1, 2) > '12') AS first_above_12"),
        F.expr("count_if(substr(sale_date, 4, 2) > '12') AS second_above_12"),
    )
    verdict = """CASE
        WHEN first_above_12 > 0 AND second_above_12 > 0 THEN 'mixed'
        WHEN first_above_12 > 0 THEN 'day_first'
        WHEN second_above_12 > 0 THEN 'month_first'
        ELSE 'ambiguous'
    END"""
    return counts_df.withColumn("verdict", F.expr(verdict))


def currency_unit_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KRS/TRY median price ratio per article sold in both. It should be near 100."""
    transactions_df = read_text(spark, data_dir, TRANSACTIONS).where(
        F.col("currency").isin(LIRA, KURUS)
    )
    prices_df = drop_duplicate_rows(transactions_df).withColumn(
        "price", F.expr(parse_decimal("selling_price"))
    )
    medians_df = exact_medians(
        prices_df.where("price > 0"), ["article_id", "currency"], "price"
    )
    currency_aggs = [
        F.expr(
            f"max({name}) FILTER (WHERE currency = '{currency}') AS {currency.lower()}_{name}"
        )
        for name in ("lines", "median")
        for currency in (LIRA, KURUS)
    ]
    return (
        medians_df.groupBy("article_id")
        .agg(*currency_aggs)
        .withColumn("ratio", F.expr("krs_median / try_median"))
        .where("ratio IS NOT NULL")
    )


def stock_carryover_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure, per store, how often an article's closing stock matches its opening 7 days later.

    A low match rate means the snapshots are independent samples, so stock must not be carried
    forward between weeks.
    """
    date_window = Window.partitionBy("store_id", "article_id").orderBy(
        F.unix_date("snapshot_date")
    )
    gap = F.col("opening_stock") - F.max("closing_stock").over(
        date_window.rangeBetween(-7, -7)
    )
    return (
        Chain(spark, data_dir, settings)
        .snapshots.withColumn("gap", gap)
        .groupBy("store_id")
        .agg(
            F.expr("count(gap) AS pairs"),
            F.expr("count_if(gap = 0) AS matching_pairs"),
            F.expr("coalesce(sum(gap), 0) AS net_gap"),
            F.expr("coalesce(sum(abs(gap)), 0) AS absolute_gap"),
        )
        .withColumn("match_rate", F.try_divide("matching_pairs", "pairs"))
    )


def inventory_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure, per store, the articles and revenue covered by the sampled inventory snapshots."""
    chain = Chain(spark, data_dir, settings).open(*TABLES)
    key_columns = ["store_id", "article_id"]
    combined_df = chain.sales.selectExpr(
        *key_columns, "revenue", "true AS is_sale"
    ).union(chain.snapshots.selectExpr(*key_columns, "0D", "false"))
    store_articles_df = combined_df.groupBy(*key_columns).agg(
        F.expr("any(is_sale) AS sold"),
        F.expr("any(NOT is_sale) AS sampled"),
        Total.of("revenue").value.alias("article_revenue"),
    )
    revenue = Total.of("article_revenue")
    covered_revenue = Total.of("IF(sampled, article_revenue, 0)")
    return store_articles_df.groupBy("store_id").agg(
        F.expr("count_if(sold AND sampled) AS sold_and_sampled"),
        F.expr("count_if(NOT sampled) AS sold_only"),
        F.expr("count_if(NOT sold) AS sampled_only"),
        revenue.value.alias("revenue"),
        covered_revenue.value.alias("covered_revenue"),
        covered_revenue.share_of(revenue).alias("covered_share"),
    )
