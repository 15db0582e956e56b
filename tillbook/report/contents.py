"""Report tables, independent of the output format."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.facts.cube import Cube
from tillbook.functions.calendar import whole_week_in_range
from tillbook.functions.money import total
from tillbook.kpis import sales as sales_kpis
from tillbook.kpis.inventory import turnover
from tillbook.kpis.rankings import RANKING_SORT_KEYS, build_rankings
from tillbook.kpis.sales import additive_measure_aggs
from tillbook.operators.ordering import sort_rows, coalesce_if_small
from tillbook.settings import Settings
from tillbook.storage.workspace import measure, run_concurrently
from tillbook.validation.accounts import Accounts


@dataclass(frozen=True)
class Kpis:
    """The 15 KPI `tables` for a selection, in report order, and the names of the `empty` ones."""

    tables: Mapping[str, DataFrame]
    empty: frozenset[str]
    sale_lines: int

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def with_rows(self) -> dict[str, DataFrame]:
        """Return the non-empty KPI tables, keyed by name relative to the report folder."""
        return {
            f"kpis/{name}": df
            for name, df in self.tables.items()
            if name not in self.empty
        }


@dataclass(frozen=True)
class Report:
    """The report data passed to each writer.

    Attributes:
        accounts: Validation counts for the full input, regardless of the selection.
        review: Non-empty quarantine and issue tables, also for the full input.
        kpis: The 15 KPI tables for the selection.
        facts: The seven persisted fact tables for the selection.
    """

    spark: SparkSession
    settings: Settings
    started_at: datetime
    accounts: Accounts
    review: Mapping[str, DataFrame]
    kpis: Kpis
    facts: Cube

    def tables(self) -> dict[str, DataFrame]:
        """Return all non-empty tables, keyed by name relative to the report folder."""
        return {
            **self.review,
            **self.kpis.with_rows(),
            "data_quality": self.accounts.rule_table(self.spark),
            "row_counts": self.accounts.row_table(self.spark),
        }


def build_kpi_tables(facts: Cube, settings: Settings) -> Kpis:
    """Build the KPI tables from a cube, aggregating sales by store, article and day in one pass."""
    grains = ["store_id", "article_id", "day"]
    grouped_sales = facts["sales"].groupingSets([[grain] for grain in grains], *grains)
    line_count = F.expr("coalesce(sum(IF(day IS NULL, 0, transactions)), 0)")
    totals_df, sales_metrics = measure(
        grouped_sales.agg(*additive_measure_aggs()), lines=line_count
    )
    totals_df = coalesce_if_small(totals_df)
    store_totals_df, article_totals_df, day_totals_df = (
        totals_df.where(F.isnotnull(grain)) for grain in grains
    )

    by_article_df = sales_kpis.summarise_by_article(
        article_totals_df, facts["articles"]
    )
    ranking_counts = {
        name: F.count_if(F.col("list_name") == name) for name in RANKING_SORT_KEYS
    }
    by_store_df, by_category_df, (rankings_df, ranking_counts), is_inventory_empty = (
        run_concurrently(
            totals_df.sparkSession,
            lambda: sales_kpis.summarise_by_store(store_totals_df, facts["stores"]),
            lambda: sales_kpis.summarise_by_category(by_article_df),
            lambda: measure(build_rankings(by_article_df, settings), **ranking_counts),
            facts["reconcile"].isEmpty,
        )
    )
    periods_df = sales_kpis.summarise_by_period(day_totals_df)
    sales_tables = {
        "summary": sales_kpis.summarise(periods_df.where("grain = 'day'")),
        "sales_by_store": sort_rows(by_store_df, "revenue_rank"),
        **{
            f"sales_by_{grain}": _select_trend(periods_df, grain)
            for grain in ("month", "week", "day")
        },
        "sales_by_category": sort_rows(by_category_df, "revenue_rank"),
        **{name: _select_ranked_list(rankings_df, name) for name in RANKING_SORT_KEYS},
    }
    is_week_in_range = whole_week_in_range("week", settings.date_from, settings.date_to)
    turnover_df = sales_kpis.with_labels(
        turnover(facts["inventory"].where(is_week_in_range)),
        facts["stores"],
        sales_kpis.STORE_LABEL_COLUMNS,
    )
    inventory_tables = {
        "inventory_turnover_by_store": sort_rows(
            turnover_df, F.desc("turnover"), "store_id"
        ),
        "sales_vs_inventory": sort_rows(facts["reconcile"], "store_id", "week"),
    }
    returns_df = facts["returns"].agg(
        F.expr("coalesce(sum(transactions), 0) AS transactions"),
        F.expr("coalesce(sum(units), 0) AS units"),
        total("value").alias("value"),
    )
    empty_names = {name for name in RANKING_SORT_KEYS if not ranking_counts[name]}
    empty_names.update(
        () if sales_metrics["lines"] else sales_tables,
        inventory_tables if is_inventory_empty else (),
    )
    tables = {**sales_tables, **inventory_tables, "possible_returns": returns_df}
    return Kpis(tables, frozenset(empty_names), sales_metrics["lines"])


def _select_ranked_list(rankings_df: DataFrame, name: str) -> DataFrame:
    return sort_rows(
        rankings_df.where(F.col("list_name") == name).drop("list_name"), "rank"
    )


def _select_trend(periods_df: DataFrame, grain: str) -> DataFrame:
    trend_df = periods_df.where(F.col("grain") == grain).drop("grain")
    return sort_rows(trend_df.withColumnRenamed("period", grain), grain)
