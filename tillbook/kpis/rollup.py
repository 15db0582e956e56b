"""Sales rollup over every combination of region, category and month, with exact distinct counts."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.functions.text import Sql
from tillbook.kpis.sales import ADDITIVE_MEASURES, MEASURES, pre_aggregate, measure_aggs
from tillbook.operators.lookup import materialize_for_join
from tillbook.operators.ordering import with_global_row_numbers
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.storage.workspace import materialize

DIMENSIONS = ("region", "category", "month")


def roll_up(sales: DataFrame) -> DataFrame:
    """Compute the measures and distinct `stores` and `customers` for each subset of `DIMENSIONS`.

    A plain CUBE with two distinct counts would shuffle every sale 24 times, so rows are first
    pre-aggregated per store and per customer. A customer has at most one entry per region, category
    and month, and is counted once in each numbered cube cell that those entries map to.
    """
    sales = materialize(
        sales.select(*DIMENSIONS, "store_id", "customer_id", *ADDITIVE_MEASURES)
    )
    store_totals = materialize(pre_aggregate(sales, *DIMENSIONS, "store_id"))
    cell_totals = with_global_row_numbers(
        _explode_grouping_sets(store_totals)
        .groupBy("cell")
        .agg(*measure_aggs(), F.count_distinct("store_id").alias("stores")),
        {"number": ["cell"]},
    )
    cell_lookup = materialize_for_join(
        _explode_grouping_sets(store_totals.select(*DIMENSIONS).distinct())
        .join(cell_totals, "cell")
        .groupBy(*[F.col(name).alias(f"_{name}") for name in DIMENSIONS])
        .agg(F.collect_list("number").alias("numbers"))
    )
    customer_counts = (
        sales.where("customer_id IS NOT NULL")
        .join(
            cell_lookup,
            F.expr(" AND ".join(f"{name} <=> _{name}" for name in DIMENSIONS)),
        )
        .groupBy("customer_id")
        .agg(F.collect_set("numbers").alias("visits"))
        .selectExpr("explode(array_distinct(flatten(visits))) AS number")
        .groupBy("number")
        .agg(F.count("*").alias("customers"))
    )
    return cell_totals.join(customer_counts, "number", "left").selectExpr(
        "cell.*", *MEASURES, "stores", "coalesce(customers, 0) AS customers"
    )


def _explode_grouping_sets(df: DataFrame) -> DataFrame:
    sizes = range(len(DIMENSIONS) + 1)
    cells = [
        _cell(subset) for size in sizes for subset in combinations(DIMENSIONS, size)
    ]
    return df.selectExpr("*", f"explode(array({', '.join(cells)})) AS cell")


def _cell(grouping_set: tuple[str, ...]) -> Sql:
    fields = [
        f"{name if name in grouping_set else 'string(NULL)'} AS {name}"
        for name in DIMENSIONS
    ]
    return (
        f"struct('{'+'.join(grouping_set) or 'total'}' AS grain, {', '.join(fields)})"
    )


def sales_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all subtotals by region, category and month. Columns outside a row's `grain` are null."""
    return roll_up(Chain(spark, data_dir, settings).sales)
