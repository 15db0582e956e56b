"""Query the fact tables for many saved report requests in one batch.

The queries use the same KPI functions as a run on the raw tables, so the results match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.facts.cube import Cube, build_cube
from tillbook.facts.requests import Selections, load_selections
from tillbook.functions.calendar import in_range, whole_week_in_range
from tillbook.functions.money import total
from tillbook.kpis.inventory import turnover
from tillbook.kpis.rankings import RANKING_SUMMARY_COLUMNS, rank_articles
from tillbook.kpis.sales import (
    MEASURES,
    pre_aggregate,
    additive_measure_aggs,
    summarise_by_period,
    measure_aggs,
    summarise,
)
from tillbook.operators.stacking import union_by_name
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.storage.workspace import materialize, run_concurrently


def day_is_selected() -> Column:
    return in_range("day", F.col("first_day"), F.col("last_day"))


def week_is_selected() -> Column:
    return whole_week_in_range("week", F.col("first_day"), F.col("last_day"))


def query_totals(cube: Cube, selections: Selections) -> DataFrame:
    """Return one row of sales and return totals per request, even if it matches no data."""
    sales = (
        selections.with_rows(
            pre_aggregate(selections.within_reach(cube["sales"]), "store_id", "day")
        )
        .where(day_is_selected())
        .groupBy("request_id")
        .agg(F.count_distinct("store_id").alias("stores"), *measure_aggs())
    )
    returns = (
        selections.with_rows(cube["returns"])
        .where(day_is_selected())
        .groupBy("request_id")
        .agg(
            F.sum("transactions").alias("return_lines"),
            total("value").alias("return_value"),
        )
    )
    totals = selections.ids.join(sales, "request_id", "left").join(
        returns, "request_id", "left"
    )
    return totals.fillna(
        0, [name for name in totals.columns if name != "gross_margin_pct"]
    )


def query_breakdowns(cube: Cube, selections: Selections) -> DataFrame:
    """Aggregate measures by request, `dimension` (store, category or period) and `member`."""
    sales_with_category = selections.within_reach(cube["sales"]).join(
        cube["articles"], "article_id"
    )
    facts = materialize(
        pre_aggregate(sales_with_category, "store_id", "category", "day")
    )
    store_days = selections.with_rows(pre_aggregate(facts, "store_id", "day")).where(
        day_is_selected()
    )
    category_days = selections.with_totals(
        facts, ["category", "day"], additive_measure_aggs()
    ).where(day_is_selected())
    breakdowns = [
        summarise(
            store_days, "request_id", F.lit("store").alias("dimension"), "store_id"
        ),
        summarise(
            category_days,
            "request_id",
            F.lit("category").alias("dimension"),
            "category",
        ),
        summarise_by_period(category_days, "request_id"),
    ]
    return union_by_name(
        df.toDF("request_id", "dimension", "member", *MEASURES) for df in breakdowns
    )


def query_rankings(cube: Cube, selections: Selections) -> DataFrame:
    """Return the six article rankings per request, using its `top_n` and minimum unit threshold."""
    sales = selections.within_reach(cube["sales"])
    article_days = selections.with_totals(
        sales, ["article_id", "day"], additive_measure_aggs()
    )
    option_columns = ["top_n", "min_units_for_margin_pct"]
    totals = summarise(
        article_days.where(day_is_selected()),
        "request_id",
        *option_columns,
        "article_id"
    )
    ranked_df = rank_articles(totals, *map(F.col, option_columns), per=["request_id"])
    return ranked_df.select("request_id", *RANKING_SUMMARY_COLUMNS)


def query_turnover(cube: Cube, selections: Selections) -> DataFrame:
    """Compute inventory turnover per request and store, over the full weeks in its date range."""
    return turnover(
        selections.with_rows(cube["inventory"]).where(week_is_selected()), "request_id"
    )


def query_reconciliation(cube: Cube, selections: Selections) -> DataFrame:
    """Return the inventory-to-sales reconciliation for each request's stores and full weeks."""
    store_weeks = selections.with_rows(cube["reconcile"]).where(week_is_selected())
    return store_weeks.select("request_id", *cube["reconcile"].columns)


def _save_facts(
    chain: Chain, folder: str | None, names: Sequence[str]
) -> tuple[Cube, Selections]:
    cube, selections = run_concurrently(
        chain.spark,
        lambda: build_cube(chain, folder, names),
        lambda: load_selections(chain),
    )
    return cube, selections


def requery_headlines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the fact tables and query sales and return totals for each valid request."""
    chain = Chain(spark, data_dir, settings)
    return query_totals(*_save_facts(chain, output_dir, ["sales", "returns"]))


def requery_breakdowns(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the fact tables and query sales by store, category and period for each valid request."""
    chain = Chain(spark, data_dir, settings)
    return query_breakdowns(*_save_facts(chain, output_dir, ["sales", "articles"]))


def requery_rankings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the fact tables and query article rankings for each valid request."""
    return query_rankings(
        *_save_facts(Chain(spark, data_dir, settings), output_dir, ["sales"])
    )


def requery_turnover(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the fact tables and query inventory turnover for each valid request."""
    return query_turnover(
        *_save_facts(Chain(spark, data_dir, settings), output_dir, ["inventory"])
    )


def requery_reconcile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the fact tables and query the inventory-to-sales reconciliation for each valid request."""
    chain = Chain(spark, data_dir, settings)
    return query_reconciliation(*_save_facts(chain, output_dir, ["reconcile"]))
