"""Top and bottom article rankings by revenue, margin in lira and margin percentage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.kpis.sales import (
    ARTICLE_LABEL_COLUMNS,
    MEASURES,
    summarise_by_article,
    summarise,
)
from tillbook.operators.ordering import top_n_per_group
from tillbook.settings import DEFAULT_SETTINGS, Settings

# Ascending sort expression for each ranking.
RANKING_SORT_KEYS = {
    "top_by_revenue": "-revenue",
    "bottom_by_revenue": "revenue",
    "top_by_margin_try": "-gross_margin",
    "bottom_by_margin_try": "gross_margin",
    "top_by_margin_pct": "-gross_margin_pct",
    "bottom_by_margin_pct": "gross_margin_pct",
}

RANKING_SUMMARY_COLUMNS = (
    "list_name",
    "rank",
    "article_id",
    "units",
    "revenue",
    "gross_margin",
    "gross_margin_pct",
)


def rank_articles(
    totals: DataFrame,
    top_n: Column | int,
    min_units: Column | int,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute the six `RANKING_SORT_KEYS` rankings from article totals in one pass, grouped by `per`.

    The margin percentage rankings require at least `min_units` sold, because low-volume articles
    would otherwise dominate. In both top and bottom rankings, nulls sort last and ties are broken
    by higher revenue and then by lower id.
    """
    stack_args = ", ".join(
        f"'{name}', {sort_key}" for name, sort_key in RANKING_SORT_KEYS.items()
    )
    unpivoted = totals.selectExpr(
        "*", f"stack({len(RANKING_SORT_KEYS)}, {stack_args}) AS (list_name, score)"
    )
    is_pct_ranking = F.col("list_name").endswith("margin_pct")
    eligible = unpivoted.where(~is_pct_ranking | (F.col("units") >= min_units))
    sort_order = [F.asc_nulls_last("score"), F.desc("revenue")]
    return top_n_per_group(
        eligible, [*per, "list_name"], sort_order, "article_id", top_n
    ).drop("score")


def build_rankings(article_totals: DataFrame, settings: Settings) -> DataFrame:
    """Build the six chain-wide rankings from the output of `summarise_by_article`."""
    ranked = rank_articles(
        article_totals, settings.top_n, settings.min_units_for_margin_pct
    )
    return ranked.select("list_name", "rank", *ARTICLE_LABEL_COLUMNS, *MEASURES)


def article_rankings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the six top and bottom rankings across all selected sales."""
    chain = Chain(spark, data_dir, settings)
    return build_rankings(summarise_by_article(chain.sales, chain.articles), settings)


def article_rankings_per_store(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the six rankings for each store. The minimum units threshold applies per store."""
    totals = summarise(Chain(spark, data_dir, settings).sales, "store_id", "article_id")
    ranked = rank_articles(
        totals, settings.top_n, settings.min_units_for_margin_pct, ["store_id"]
    )
    return ranked.select("store_id", *RANKING_SUMMARY_COLUMNS)
