"""Build and save the seven fact tables.

All measures are additive and unrounded, so aggregating any subset of stores and days gives the
same results as a run with that selection.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.functions.calendar import month_label, week_end, week_start
from tillbook.functions.money import total
from tillbook.kpis.inventory import (
    aggregate_weekly_inventory,
    reconcile,
    reconcile_materialized,
)
from tillbook.kpis.returns import summarise_returns
from tillbook.kpis.sales import (
    ARTICLE_LABEL_COLUMNS,
    STORE_LABEL_COLUMNS,
    pre_aggregate,
)
from tillbook.operators.key_groups import is_large
from tillbook.operators.stacking import union_by_name
from tillbook.schemas import TABLES
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.storage import files
from tillbook.storage.stored_table import Partitioning, StoredTable
from tillbook.storage.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
)

# Fact tables by name.
Cube = Mapping[str, DataFrame]

# Key columns used to replace each fact table's rows during a refresh.
REFRESH_KEYS = {
    "sales": ("store_id", "day"),
    "periods_by_day": ("day",),
    "inventory": ("store_id", "week"),
    "reconcile": ("store_id", "week"),
    "returns": ("store_id", "day"),
    "stores": ("store_id",),
    "articles": ("article_id",),
}
FACT_NAMES = tuple(REFRESH_KEYS)

# The measure summed as a control total to check each fact table for completeness.
CONTROL_MEASURES = {
    "sales": "revenue",
    "inventory": "cogs",
    "reconcile": "inventory_sold_qty",
    "returns": "value",
}


def build_sales_facts(sales: DataFrame) -> DataFrame:
    """Aggregate sales by store, article and day, and add the `month` partition column."""
    grain = ["store_id", "article_id", "day"]
    month = month_label("day").alias("month")
    return pre_aggregate(sales, *grain).select(
        *grain, "units", "revenue", "cost", "transactions", month
    )


def periods_by_day(sales: DataFrame) -> DataFrame:
    """Map each distinct sale date to its week and month."""
    days = sales.select("day").distinct()
    return days.withColumns({"week": week_start("day"), "month": month_label("day")})


def build_returns_facts(returns: DataFrame) -> DataFrame:
    """Aggregate possible returns by store and day."""
    return summarise_returns(returns, "store_id", F.col("sale_date").alias("day"))


def _build_reconciliation_facts(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    if not is_large(sales):
        return reconcile(snapshots, sales)
    sold_quantities = materialize(
        snapshots.select("store_id", "article_id", "snapshot_date", "sold_qty")
    )
    return reconcile_materialized(sold_quantities, sales)


# Builder for each fact table. Each takes the chain and the fact tables saved so far.
_FACT_BUILDERS: dict[str, Callable[[Chain, Cube], DataFrame]] = {
    "sales": lambda chain, _: build_sales_facts(chain.sales),
    "periods_by_day": lambda _, cube: periods_by_day(cube["sales"]),
    "inventory": lambda chain, _: aggregate_weekly_inventory(
        chain.snapshots_of_all_dates
    ),
    "reconcile": lambda chain, cube: _build_reconciliation_facts(
        chain.snapshots, cube["sales"]
    ),
    "returns": lambda chain, _: build_returns_facts(chain.returns),
    "stores": lambda chain, _: chain.stores.select(*STORE_LABEL_COLUMNS),
    "articles": lambda chain, _: chain.articles.select(*ARTICLE_LABEL_COLUMNS),
}
_SALES_DEPENDENT_FACTS = {"periods_by_day", "reconcile"}


def fact_table(spark: SparkSession, folder: str, name: str) -> StoredTable:
    partitioning = Partitioning.by_month("day") if name == "sales" else None
    return StoredTable(
        spark, files.join(folder, "facts", name), REFRESH_KEYS[name], partitioning
    )


def build_cube(
    chain: Chain, folder: str | None = None, names: Sequence[str] = FACT_NAMES
) -> Cube:
    """Build the named fact tables, overwrite them under `folder`/facts, and return them."""
    folder = resolve_output_folder(chain.spark, "cube", folder)
    cube: dict[str, DataFrame] = {}

    def build_table(name: str) -> None:
        cube[name] = fact_table(chain.spark, folder, name).replace(
            _FACT_BUILDERS[name](chain, cube)
        )
        if name == "sales":
            build_tables(_SALES_DEPENDENT_FACTS.intersection(names))

    def build_tables(table_names: set[str]) -> None:
        run_concurrently(
            chain.spark, *[partial(build_table, name) for name in sorted(table_names)]
        )

    build_tables(
        {"sales" if name in _SALES_DEPENDENT_FACTS else name for name in names}
    )
    return cube


def load_cube(
    spark: SparkSession, folder: str, names: Sequence[str] = FACT_NAMES
) -> Cube:
    """Load the fact tables that `build_cube` or a report run saved under `folder`."""
    return {name: fact_table(spark, folder, name).read() for name in names}


def get_date_bounds(cube: Cube) -> DataFrame:
    """Return one row with the selectable date range and the `origin` for encoded day offsets.

    `last_day` extends to the end of the last inventory week, so the widest selection includes that
    full week. `origin` is no later than the Monday of the first sale's week. All values are null
    if there are no sales.
    """
    date_ranges = union_by_name(
        [
            cube["sales"].selectExpr("day AS first", "day AS last", "day AS sold"),
            cube["returns"].selectExpr("day AS first", "day AS last"),
            cube["inventory"].select(
                F.col("week").alias("first"), week_end("week").alias("last")
            ),
        ]
    )
    bounds = {
        "origin": F.least(F.min("first"), week_start(F.min("sold"))),
        "first_day": F.min("first"),
        "last_day": F.max("last"),
    }
    has_sales = F.count("sold") > 0
    return date_ranges.agg(
        *[F.when(has_sales, day).alias(name) for name, day in bounds.items()]
    )


def fact_cube_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save all seven fact tables and return the row count and control total of each."""

    def compute_control_totals(name: str, df: DataFrame) -> DataFrame:
        measure = CONTROL_MEASURES.get(name)
        return df.agg(
            F.lit(name).alias("fact_table"),
            F.expr("count(*) AS row_count"),
            (total(measure) if measure else F.lit(None).cast("double")).alias(
                "control_total"
            ),
        )

    cube = build_cube(Chain(spark, data_dir, settings), output_dir)
    return union_by_name(
        compute_control_totals(name, cube[name]) for name in FACT_NAMES
    )


def facts_sales(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save and return the clean sales per store, article and day."""
    cube = build_cube(Chain(spark, data_dir, settings), output_dir, ["sales"])
    return cube["sales"].drop("month")


def facts_inventory_weeks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save and return cost of goods sold and stock value per store and week, over all dates."""
    return build_cube(Chain(spark, data_dir, settings), output_dir, ["inventory"])[
        "inventory"
    ]


def facts_returns(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save and return the possible returns per store and day."""
    return build_cube(Chain(spark, data_dir, settings), output_dir, ["returns"])[
        "returns"
    ]


def facts_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a lookup from sale date to week and month, so clients need not derive them."""
    return periods_by_day(Chain(spark, data_dir, settings).sales)


def facts_date_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the date bounds of the fact tables without building them."""
    chain = Chain(spark, data_dir, settings).open(*TABLES)
    return get_date_bounds(
        {
            "sales": chain.sales,
            "returns": chain.returns.selectExpr("sale_date AS day"),
            "inventory": chain.snapshots_of_all_dates.selectExpr(
                "snapshot_date AS week"
            ),
        }
    )
