"""Revenue and gross margin at any grain.

Revenue is net of discounts, and cost uses the purchase price from the master data. Flagged sales
are included, and possible returns are not subtracted.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.functions.calendar import month_label, week_start
from tillbook.functions.money import Total, bulk_total, total
from tillbook.operators.ordering import with_global_row_numbers
from tillbook.schemas import TRANSACTIONS
from tillbook.settings import DEFAULT_SETTINGS, WINTER_REVIEW_SETTINGS, Settings

ADDITIVE_MEASURES = ("transactions", "units", "revenue", "cost")
MEASURES = (*ADDITIVE_MEASURES, "gross_margin", "gross_margin_pct")
STORE_LABEL_COLUMNS = ("store_id", "store_name", "region")
ARTICLE_LABEL_COLUMNS = ("article_id", "article_name", "category")


def additive_measure_aggs(
    sum_money: Callable[[str], Column] = bulk_total,
) -> list[Column]:
    """Return aggregate expressions for the four additive measures, which can be re-aggregated."""
    return [
        F.sum("transactions").alias("transactions"),
        F.sum("units").alias("units"),
        sum_money("revenue").alias("revenue"),
        sum_money("cost").alias("cost"),
    ]


def measure_aggs() -> list[Column]:
    """Return aggregate expressions for all six `MEASURES`.

    `gross_margin_pct` is a fraction, and is null when there is no revenue.
    """
    revenue = Total.of("revenue")
    margin = revenue - Total.of("cost")
    return [
        *additive_measure_aggs(total),
        margin.value.alias("gross_margin"),
        margin.share_of(revenue).alias("gross_margin_pct"),
    ]


def pre_aggregate(sales: DataFrame, *dimensions: Column | str) -> DataFrame:
    """Pre-aggregate sale lines or facts. The result can replace them in any coarser-grained KPI."""
    return sales.groupBy(*dimensions).agg(*additive_measure_aggs())


def summarise(sales: DataFrame, *dimensions: Column | str) -> DataFrame:
    """Aggregate `MEASURES` by `dimensions`. Empty input yields no rows, not even a grand total."""
    return sales.groupBy(*dimensions).agg(*measure_aggs()).where("transactions > 0")


def with_labels(
    totals: DataFrame, master: DataFrame, label_cols: tuple[str, ...]
) -> DataFrame:
    """Prepend `label_cols` from a master table to `totals`. The first label column is the join key."""
    return master.select(*label_cols).join(totals, label_cols[0])


def with_ranks(totals: DataFrame, id_col: str) -> DataFrame:
    """Add `revenue_rank` and `margin_rank`, without gaps or ties."""
    by_revenue = [F.desc("revenue"), id_col]
    by_margin = [F.desc_nulls_last("gross_margin_pct"), *by_revenue]
    return with_global_row_numbers(
        totals, {"revenue_rank": by_revenue, "margin_rank": by_margin}
    )


def summarise_by_store(sales: DataFrame, stores: DataFrame) -> DataFrame:
    return with_ranks(
        with_labels(summarise(sales, "store_id"), stores, STORE_LABEL_COLUMNS),
        "store_id",
    )


def summarise_by_category(sales: DataFrame) -> DataFrame:
    return with_ranks(summarise(sales, "category"), "category")


def summarise_by_article(sales: DataFrame, articles: DataFrame) -> DataFrame:
    return with_labels(summarise(sales, "article_id"), articles, ARTICLE_LABEL_COLUMNS)


def summarise_by_period(sales: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate the measures by `grain` (day, week, month) and `period` in a single pass."""
    period_by_grain = F.create_map(
        F.lit("day"),
        F.col("day").cast("string"),
        F.lit("week"),
        week_start("day").cast("string"),
        F.lit("month"),
        month_label("day"),
    )
    daily_totals = pre_aggregate(sales, *dimensions, "day")
    exploded_df = daily_totals.select(
        "*", F.explode(period_by_grain).alias("grain", "period")
    )
    return summarise(exploded_df, *dimensions, "grain", "period")


def enrich_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return clean sales with monetary amounts, calendar periods, and store and article attributes."""
    return Chain(spark, data_dir, settings).sales.selectExpr(
        "transaction_id",
        *STORE_LABEL_COLUMNS,
        *ARTICLE_LABEL_COLUMNS,
        "sub_category",
        "brand",
        "quantity",
        "revenue",
        "cost",
        "revenue - cost AS gross_margin",
        "day",
        "week",
        "month",
    )


def selected_sales(
    spark: SparkSession, data_dir: str, settings: Settings = WINTER_REVIEW_SETTINGS
) -> DataFrame:
    """Return clean sales filtered to the selected stores, regions and dates, for drill-down."""
    return Chain(spark, data_dir, settings).sales.select(
        *TRANSACTIONS.columns, "region", "revenue"
    )


def sales_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return chain-wide revenue, cost and gross margin: one row, or none if there are no sales."""
    return summarise(Chain(spark, data_dir, settings).sales)


def sales_by_store(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank stores with sales by revenue and by gross margin percentage."""
    chain = Chain(spark, data_dir, settings)
    return summarise_by_store(chain.sales, chain.stores)


def sales_by_category(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank categories with sales by revenue and by gross margin percentage."""
    return summarise_by_category(Chain(spark, data_dir, settings).sales)


def sales_by_period(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily, weekly and monthly sales. Weeks are labelled by their Monday and never split."""
    return summarise_by_period(Chain(spark, data_dir, settings).sales)


def sales_by_article(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return revenue and margin for every article sold. This is the base table for all rankings."""
    chain = Chain(spark, data_dir, settings)
    return summarise_by_article(chain.sales, chain.articles)


def weekly_store_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return weekly revenue per store with week-over-week growth and a four-week moving average.

    Missing weeks between a store's first and last sale are filled with 0.
    """
    sales = Chain(spark, data_dir, settings).sales
    weekly_revenue = sales.groupBy("store_id", "week").agg(
        total("revenue").alias("revenue")
    )
    store_window = Window.partitionBy("store_id").orderBy("week")
    gap_filled_df = (
        weekly_revenue.withColumn(
            "days_to_next", F.datediff(F.lead("week").over(store_window), "week")
        )
        .withColumn(
            "later", F.expr("explode(sequence(0, coalesce(days_to_next, 7) - 7, 7))")
        )
        .withColumn("week", F.date_add("week", "later"))
        .selectExpr("store_id", "week", "IF(later = 0, revenue, 0) AS revenue")
    )
    previous_revenue = F.lag("revenue").over(store_window)
    return gap_filled_df.withColumns(
        {
            "previous_revenue": previous_revenue,
            "growth": F.try_divide("revenue", previous_revenue) - 1,
            "average_4_weeks": F.avg("revenue").over(store_window.rowsBetween(-3, 0)),
        }
    )
