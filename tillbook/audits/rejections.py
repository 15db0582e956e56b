"""Audits of the revenue impact and root causes of rejected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.functions.money import KURUS, LIRA, kurus_to_lira, line_value, total
from tillbook.functions.text import literal
from tillbook.operators.key_groups import LINE_COUNT_COL
from tillbook.operators.stacking import union_by_name
from tillbook.schemas import (
    INVENTORY,
    MASTER_TABLES,
    STORES,
    TABLES,
    TRANSACTIONS,
    Table,
)
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.tables import cast_to_strings
from tillbook.validation.ledger import Ledger, count_rows_where
from tillbook.validation.rule import NOT_REJECTED, REJECTED_AT, Rule, master_column
from tillbook.validation.structure_rules import KeyConflict, ForeignKey

_LINE_COUNT_EXPR = f"{count_rows_where('true')} AS lines"
_IS_KNOWN_STORE = f"{master_column(STORES, 'store_id')} IS NOT NULL"


def revenue_bridge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the row count and amount per rejecting rule, alongside the `CLEAN` revenue.

    A row has an amount if its numeric fields parse and its currency is known. Signs are preserved.
    """
    ledger = Chain(spark, data_dir, settings).ledger(TRANSACTIONS)
    price = f"""CASE currency
        WHEN {literal(LIRA)} THEN selling_price
        WHEN {literal(KURUS)} THEN {kurus_to_lira("selling_price")}
    END"""
    outcome = f"coalesce({ledger.rejecting_rule}, 'CLEAN') AS outcome"
    return (
        ledger.rows.withColumn("_value", F.expr(line_value(price=price)))
        .groupBy(REJECTED_AT)
        .agg(
            F.expr(_LINE_COUNT_EXPR),
            F.expr(f"{count_rows_where('_value IS NOT NULL')} AS priced_lines"),
            total(f"_value * {LINE_COUNT_COL}").alias("amount"),
        )
        .selectExpr(outcome, "lines", "priced_lines", "amount")
    )


def quality_by_store(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise transaction validation outcomes and the top rejecting rule per raw store id."""
    ledger = Chain(spark, data_dir, settings).ledger(TRANSACTIONS)
    known_store = F.expr(f"{_IS_KNOWN_STORE} AS known_store")
    per_outcome_df = ledger.rows.groupBy("store_id", known_store, REJECTED_AT).agg(
        F.expr(_LINE_COUNT_EXPR),
        F.expr(f"{count_rows_where(ledger.fixed_by(Rule))} AS fixed_rows"),
        F.expr(f"{count_rows_where(ledger.flagged_by(Rule))} AS flagged_rows"),
    )
    rule_sort_key = f"IF({NOT_REJECTED}, NULL, struct(-lines, {REJECTED_AT}))"
    per_store_df = per_outcome_df.groupBy("store_id", "known_store").agg(
        F.expr("sum(lines) AS raw"),
        F.expr(f"sum(IF({NOT_REJECTED}, lines, 0)) AS clean"),
        F.expr(f"sum(IF({NOT_REJECTED}, 0, lines)) AS rejected"),
        F.expr("sum(fixed_rows) AS fixed_rows"),
        F.expr("sum(flagged_rows) AS flagged_rows"),
        F.expr(f"min_by({REJECTED_AT}, {rule_sort_key}) AS {REJECTED_AT}"),
    )
    return per_store_df.selectExpr(
        "*", "rejected / raw AS reject_rate", f"{ledger.rejecting_rule} AS main_rule_id"
    ).drop(REJECTED_AT)


def unknown_references(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return unmatched store and article ids, and whether the master row is absent or rejected."""
    chain = Chain(spark, data_dir, settings).open(*TABLES)
    unmatched_df = union_by_name(
        _aggregate_unmatched_keys(chain.ledger(table))
        for table in (TRANSACTIONS, INVENTORY)
    )
    master_ids_df = union_by_name(
        _get_raw_master_ids(chain.raw(master), master) for master in MASTER_TABLES
    )
    cause = "IF(delivered, 'rejected_master', 'absent') AS cause"
    return unmatched_df.join(
        master_ids_df, ["column_name", "missing_id"], "left"
    ).selectExpr("table_name", "column_name", "missing_id", cause, "lines")


def _aggregate_unmatched_keys(ledger: Ledger) -> DataFrame:
    return (
        ledger.rows.where(ledger.rejected_by(ForeignKey))
        .groupBy(
            F.expr(f"IF({_IS_KNOWN_STORE}, 'article_id', 'store_id') AS column_name"),
            F.expr(f"IF({_IS_KNOWN_STORE}, article_id, store_id) AS missing_id"),
        )
        .agg(F.expr(_LINE_COUNT_EXPR))
        .withColumn("table_name", F.lit(ledger.table.name))
    )


def _get_raw_master_ids(raw_df: DataFrame, master: Table) -> DataFrame:
    (key,) = master.key
    ids_df = cast_to_strings(raw_df.select(key)).distinct()
    return ids_df.selectExpr(
        f"'{key}' AS column_name", f"{key} AS missing_id", "true AS delivered"
    )


def key_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the keys, across all tables, rejected for having conflicting valid `versions`."""
    chain = Chain(spark, data_dir, settings).open(*TABLES)

    def find_conflicts(table: Table) -> DataFrame:
        ledger = chain.ledger(table)
        key = F.expr(ledger.key_values).alias("key_values")
        return (
            ledger.rows.where(ledger.rejected_by(KeyConflict))
            .groupBy(F.lit(table.name).alias("table_name"), key)
            .agg(F.expr(f"{count_rows_where('true')} AS versions"))
        )

    return union_by_name(map(find_conflicts, TABLES))
