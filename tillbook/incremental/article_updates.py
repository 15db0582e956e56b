"""Process the article updates feed to maintain the master and derive historical purchase prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.functions.calendar import month_label
from tillbook.functions.money import Total
from tillbook.functions.parsing import parse_decimal
from tillbook.functions.text import Sql, message
from tillbook.kpis.sales import pre_aggregate
from tillbook.operators.stacking import union_by_name
from tillbook.schemas import ARTICLES, DECIMAL
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.tables import read_feed
from tillbook.storage import files
from tillbook.storage.stored_table import StoredTable
from tillbook.storage.workspace import resolve_output_folder, run_concurrently

UPDATES_FEED = "article_updates"

_PRICE_COLUMNS = ARTICLES.columns_of(DECIMAL)
_ATTRIBUTE_COLUMNS = [name for name in ARTICLES.columns if name not in ARTICLES.key]
_EFFECTIVE_ORDER = "struct(changed_at, update_id)"


def split_updates(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate and split updates into valid (with parsed prices) and invalid (with a `reason`)."""
    price_checks = " ".join(
        f"WHEN ({parse_decimal(name)} > 0) IS NOT TRUE THEN {_price_error_message(name)}"
        for name in _PRICE_COLUMNS
    )
    id_check = "WHEN coalesce(article_id, '') = '' THEN 'article_id is missing'"
    reason_expr = f"CASE {id_check} {price_checks} END"
    validated = feed.distinct().withColumn("reason", F.expr(reason_expr))
    parsed_prices = {name: F.expr(parse_decimal(name)) for name in _PRICE_COLUMNS}
    valid = validated.where("reason IS NULL").drop("reason").withColumns(parsed_prices)
    return valid, validated.where("reason IS NOT NULL")


def _price_error_message(column: str) -> Sql:
    return message(
        f"{column} must be a number above 0, got '%s'", f"coalesce({column}, '')"
    )


def apply_article_updates(articles: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply valid `updates` and return the final state of the affected articles.

    Applying updates in order leaves each column at its last non-null value, so one aggregation
    gives the same result.
    """
    latest_values = [
        F.expr(
            f"max_by({name}, IF({name} IS NULL, NULL, {_EFFECTIVE_ORDER})) AS new_{name}"
        )
        for name in _ATTRIBUTE_COLUMNS
    ]
    merged_updates = updates.groupBy("article_id").agg(
        *latest_values,
        F.expr("count(*) AS updates"),
        F.expr(f"max({_EFFECTIVE_ORDER}).update_id AS last_update_id"),
    )
    return (
        merged_updates.join(articles.select(*ARTICLES.columns), "article_id", "left")
        .selectExpr(
            "article_id",
            *[f"coalesce(new_{name}, {name}) AS {name}" for name in _ATTRIBUTE_COLUMNS],
            "updates",
            "last_update_id",
        )
        .fillna("")
    )


def upsert_article_master(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the feed into the article master under `output_dir`, and return the updated master.

    The master is initialised from the clean articles. All valid updates are retained, so
    late-arriving updates are applied in the correct order and redelivery is idempotent.
    """
    folder = resolve_output_folder(spark, ARTICLES.name, output_dir)
    master = StoredTable(
        spark, files.join(folder, "clean", ARTICLES.name), ARTICLES.key
    )
    history = StoredTable(
        spark, files.join(folder, "clean", UPDATES_FEED), ["update_id"]
    )
    quarantine = StoredTable(
        spark, files.join(folder, "quarantine", UPDATES_FEED), ["update_id"]
    )

    def initialise_master() -> None:
        if not master.exists():
            articles = Chain(spark, data_dir, settings).articles
            initial_rows = articles.selectExpr(
                "*", "0L AS updates", "bigint(NULL) AS last_update_id"
            )
            master.replace(initial_rows)

    valid, invalid = split_updates(read_feed(spark, data_dir, UPDATES_FEED))
    run_concurrently(
        spark,
        initialise_master,
        lambda: history.upsert(valid),
        lambda: quarantine.upsert(invalid),
    )
    affected_history = history.read().join(valid, "article_id", "left_semi")
    master.upsert(apply_article_updates(master.read(), affected_history))
    return master.read()


def join_effective_prices(sales: DataFrame, updates: DataFrame) -> DataFrame:
    """As-of join daily article sales to the `price` set by the latest update before that day.

    Both sides are pre-aggregated by day, so even a best seller's window partition is bounded by
    the number of days.
    """
    effective_date = F.date_add(F.to_date("changed_at"), 1).alias("day")
    prices = updates.groupBy("article_id", effective_date).agg(
        F.expr(f"max_by(purchase_price, {_EFFECTIVE_ORDER}) AS price")
    )
    daily_sales = pre_aggregate(sales, "article_id", "category", "day")
    timeline = union_by_name([daily_sales, prices])
    prices_first_window = Window.partitionBy("article_id").orderBy(
        "day", F.isnull("price")
    )
    effective_price = F.last("price", ignorenulls=True).over(prices_first_window)
    return timeline.withColumn("price", effective_price).where(
        "transactions IS NOT NULL"
    )


def margin_at_historical_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute margin per category and month, using the purchase price in effect on each sale date."""
    valid, _ = split_updates(read_feed(spark, data_dir, UPDATES_FEED))
    revenue = Total.of("revenue")
    historical_cost = Total.of("coalesce(units * price, cost)")
    return (
        join_effective_prices(Chain(spark, data_dir, settings).sales, valid)
        .groupBy("category", month_label("day").alias("month"))
        .agg(
            F.expr("sum(transactions) AS transactions"),
            F.expr("sum(IF(price IS NULL, 0, transactions)) AS recosted_transactions"),
            revenue.value.alias("revenue"),
            Total.of("cost").value.alias("cost"),
            historical_cost.value.alias("historical_cost"),
            (revenue - historical_cost)
            .share_of(revenue)
            .alias("historical_margin_pct"),
        )
    )
