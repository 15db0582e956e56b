"""Validate one input table, return its clean rows and write the rows that need manual review.

Each job fails on a missing column, checks that raw = clean + rejected, and writes
`quarantine/<table>` and `issues/<table>` under its output directory, unless they would be empty.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.chain import Chain
from tillbook.schemas import ARTICLES, INVENTORY, STORES, TRANSACTIONS, Table
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.storage.workspace import resolve_output_folder
from tillbook.validation.accounts import Accounts
from tillbook.validation.review import build_review_tables
from tillbook.validation.rule import Rule
from tillbook.validation.trade_rules import CostAbovePrice, StockImbalance
from tillbook.validation.value_rules import FlagFutureDate


def clean_table(
    chain: Chain, table: Table, output_dir: str | None = None, **flags: type[Rule]
) -> DataFrame:
    """Validate `table` and return its clean rows, with a boolean column per entry of `flags`."""
    validation_counts = Accounts.of(chain.keep(table), [table])
    folder = resolve_output_folder(chain.spark, f"validate_{table.label}", output_dir)
    build_review_tables(chain, validation_counts, [table], folder)
    ledger = chain.ledger(table)
    flag_exprs = [
        f"{ledger.flagged_by(rule_type)} AS {name}" for name, rule_type in flags.items()
    ]
    return ledger.clean(*flag_exprs).select(*table.columns, *flags)


def validate_stores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return clean stores. `opens_in_future` flags an opening date after the run date."""
    chain = Chain(spark, data_dir, settings)
    return clean_table(chain, STORES, output_dir, opens_in_future=FlagFutureDate)


def validate_articles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return clean articles. `cost_above_price` flags those whose cost exceeds the list price."""
    chain = Chain(spark, data_dir, settings)
    return clean_table(chain, ARTICLES, output_dir, cost_above_price=CostAbovePrice)


def validate_transactions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return clean, typed sales in lira, deduplicated by id and with verifiable errors fixed."""
    return clean_table(Chain(spark, data_dir, settings), TRANSACTIONS, output_dir)


def validate_inventory(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return clean stock snapshots. `imbalanced` flags those whose movements do not reconcile."""
    chain = Chain(spark, data_dir, settings)
    return clean_table(chain, INVENTORY, output_dir, imbalanced=StockImbalance)
