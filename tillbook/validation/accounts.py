"""Compute validation metrics and reconcile row counts: raw = clean + rejected."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.errors import RowCountMismatchError
from tillbook.operators.stacking import union_by_name
from tillbook.schemas import TABLES, Table
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.storage import files
from tillbook.storage.workspace import resolve_output_folder, save, run_concurrently

_HAS_FINDINGS = "fixed + rejected + flagged > 0"


class RuleCounts(NamedTuple):
    """Outcome counts for the raw rows evaluated by one rule."""

    rule_id: str
    position: int
    table_name: str
    severity: str
    description: str
    fixed: int
    rejected: int
    flagged: int
    rows_in: int
    rows_out: int


class RowCounts(NamedTuple):
    """Raw, clean and rejected row counts for one table."""

    table_name: str
    raw: int
    clean: int
    rejected: int


def get_rule_counts(chain: Chain, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Return a `RuleCounts` row for each rule of `tables`, with a 1-based `position`."""
    chain.open(*tables)
    outcome_dfs, position_offset = [], 0
    for table in tables:
        ledger = chain.ledger(table)
        outcome_dfs.append(
            ledger.outcomes().withColumn("position", F.col("step") + position_offset)
        )
        position_offset += len(ledger.rules)
    counts_df = union_by_name(outcome_dfs).withColumn(
        "rejected", F.expr("rows_in - rows_out")
    )
    return counts_df.select(*RuleCounts._fields)


@dataclass(frozen=True)
class Accounts:
    """Validation counts per rule and per table. Construction fails if they do not reconcile."""

    rules: list[RuleCounts]
    tables: list[RowCounts]

    def __post_init__(self) -> None:
        for counts in self.tables:
            if counts.raw != counts.clean + counts.rejected:
                raise RowCountMismatchError(f"Rows are unaccounted for: {counts}")

    @classmethod
    def of(cls, chain: Chain, tables: Sequence[Table] = TABLES) -> "Accounts":
        """Collect rule outcomes from the ledgers and count the raw rows independently."""
        count_actions = [partial(chain.raw_count, table) for table in tables]
        outcomes, *raw_counts = run_concurrently(
            chain.spark, get_rule_counts(chain, tables).collect, *count_actions
        )
        rule_counts = sorted(
            map(RuleCounts._make, outcomes), key=lambda rule: rule.position
        )
        return cls(
            rule_counts,
            [
                _get_row_counts(table, count, rule_counts)
                for table, count in zip(tables, raw_counts)
            ],
        )

    def rows(self, table: Table) -> RowCounts:
        return next(counts for counts in self.tables if counts.table_name == table.name)

    def flags(self, table: Table) -> int:
        return sum(rule.flagged for rule in self.rules if rule.table_name == table.name)

    def rule_table(self, spark: SparkSession) -> DataFrame:
        return _to_dataframe(spark, self.rules).drop("rows_in", "rows_out")

    def row_table(self, spark: SparkSession) -> DataFrame:
        return _to_dataframe(spark, self.tables)


def _get_row_counts(
    table: Table, raw_count: int, rule_counts: list[RuleCounts]
) -> RowCounts:
    table_rules = [rule for rule in rule_counts if rule.table_name == table.name]
    return RowCounts(
        table.name,
        raw_count,
        table_rules[-1].rows_out,
        sum(rule.rejected for rule in table_rules),
    )


def _to_dataframe(
    spark: SparkSession, records: Sequence[RuleCounts | RowCounts]
) -> DataFrame:
    arrow_table = pa.Table.from_pylist([record._asdict() for record in records])
    return spark.createDataFrame(arrow_table).coalesce(1)


def rule_outcomes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the number of rows each rule fixed, rejected and flagged.

    Counts are based on each rule's input, so a fix counts even if a later rule rejects the row.
    """
    outcomes_df = get_rule_counts(Chain(spark, data_dir, settings)).drop(
        "rows_in", "rows_out"
    )
    return save(
        outcomes_df,
        files.join(resolve_output_folder(spark, "quality", output_dir), "data_quality"),
    )


def row_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the raw, clean and rejected row counts for each input table."""
    counts_df = Accounts.of(Chain(spark, data_dir, settings)).row_table(spark)
    return save(
        counts_df,
        files.join(resolve_output_folder(spark, "quality", output_dir), "row_counts"),
    )


def quality_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with validation totals, ids of rules with findings and a count of the rest."""
    outcomes_df = get_rule_counts(Chain(spark, data_dir, settings))
    sum_exprs = [F.sum(name).alias(name) for name in ("fixed", "rejected", "flagged")]
    finding_expr = f"IF({_HAS_FINDINGS}, struct(position, rule_id), NULL)"
    table_totals_df = outcomes_df.groupBy("table_name").agg(
        F.max("rows_in").alias("raw"),
        F.min("rows_out").alias("clean"),
        *sum_exprs,
        F.expr(f"collect_list({finding_expr}) AS findings"),
        F.expr(f"count_if(NOT {_HAS_FINDINGS}) AS quiet_checks"),
    )
    return table_totals_df.agg(
        F.sum("raw").alias("raw"),
        F.sum("clean").alias("clean"),
        *sum_exprs,
        F.expr("sort_array(flatten(collect_list(findings))).rule_id AS findings"),
        F.expr("int(sum(quiet_checks)) AS quiet_checks"),
    )


def quality_findings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rules with findings, each with the fraction of its input rows that it rejected."""
    findings_df = get_rule_counts(Chain(spark, data_dir, settings)).where(_HAS_FINDINGS)
    return findings_df.withColumn("reject_rate", F.expr("rejected / rows_in")).drop(
        "description"
    )
