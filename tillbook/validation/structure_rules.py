"""Deduplication, key uniqueness and referential integrity rules."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.functions.text import Sql, literal, message
from tillbook.operators.key_groups import with_key_count, with_duplicate_flag
from tillbook.schemas import Table
from tillbook.validation.rule import (
    NOT_REJECTED,
    RuleContext,
    Rule,
    RuleOutcome,
    master_column,
    raw_text_column,
)


class ExactDuplicate(Rule):
    """Deduplicate on all raw columns, keeping one row and rejecting its duplicates."""

    name = "exact_copy"
    description = (
        "Of rows that are equal in every column, one stays and the others are rejected."
    )
    compares_rows = True

    def with_evidence(self, df: DataFrame, context: RuleContext) -> DataFrame:
        raw_columns = [raw_text_column(df, column) for column in context.columns]
        return with_duplicate_flag(df, raw_columns, "_surplus")

    def verdict(self) -> RuleOutcome:
        return RuleOutcome(reject="_surplus")

    def reason(self) -> Sql:
        return literal("exact copy of an earlier row")


class KeyConflict(Rule):
    """Reject all remaining rows that share a key, since the correct one cannot be determined.

    Running this after the row-level checks keeps a valid row if all others with its key are invalid.
    """

    name = "key_conflict"
    compares_rows = True

    @property
    def description(self) -> str:
        return f"If several valid rows share {', '.join(self.table.key)}, all are rejected."

    def with_evidence(self, df: DataFrame, context: RuleContext) -> DataFrame:
        return with_key_count(df, self.table.key, NOT_REJECTED, "_versions")

    def verdict(self) -> RuleOutcome:
        return RuleOutcome(reject="_versions > 1")

    def reason(self) -> Sql:
        key_columns = self.table.key
        return message(
            f"{'/'.join(key_columns)} '%s' appears on %d rows with different values",
            f"concat_ws('/', {', '.join(f'string({column})' for column in key_columns)})",
            "_versions",
        )


@dataclass(frozen=True)
class ForeignKey(Rule):
    """Reject rows with no matching clean record in `master`, so master rejections cascade."""

    master: Table

    @property
    def column(self) -> str:
        return self.master.key[0]

    @property
    def name(self) -> str:
        return f"{self.column}_unknown"

    @property
    def description(self) -> str:
        return f"{self.column} must belong to a clean row of {self.master.name}."

    def with_evidence(self, df: DataFrame, context: RuleContext) -> DataFrame:
        return context.with_master(df, self.master)

    def verdict(self) -> RuleOutcome:
        return RuleOutcome(reject=f"{master_column(self.master, self.column)} IS NULL")

    def reason(self) -> Sql:
        return message(
            f"{self.column} '%s' not found in {self.master.name}", self.column
        )
