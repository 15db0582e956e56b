"""Base classes for data quality rules. Subclass `Rule` to add a custom check."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import Sql, literal
from tillbook.operators.lookup import Lookup
from tillbook.schemas import Table

FIX, REJECT, FLAG = "fix", "reject", "flag"

# Position of the rule that rejected the row; null if the row has not been rejected.
REJECTED_AT = "_rejected_at"
NOT_REJECTED = f"({REJECTED_AT} IS NULL)"


def as_delivered(column: str) -> str:
    """Return the column name used to preserve the raw text of `column` after conversion or repair."""
    return f"_raw_{column}"


def raw_text_column(df: DataFrame, column: str) -> str:
    """Return the name of the raw copy of `column` if `df` has one, otherwise `column` itself."""
    return as_delivered(column) if as_delivered(column) in df.columns else column


def master_column(master: Table, column: str) -> str:
    """Return the prefixed name of a master table column after the lookup join."""
    return f"_{master.name}_{column}"


@dataclass(frozen=True)
class RuleOutcome:
    """The conditions under which a rule rejects, fixes or flags a row. Null is treated as false.

    `repairs` maps columns to their new values in fixed rows. Rejection takes precedence over fixing
    and flagging.
    """

    reject: Sql | None = None
    fix: Sql | None = None
    flag: Sql | None = None
    repairs: Mapping[str, Sql] = field(default_factory=dict)


@dataclass(frozen=True)
class RuleContext:
    """Data available to a rule in addition to the current row.

    Attributes:
        raw: The raw input rows.
        master: Returns a lookup of the clean rows of a master table.
        population: Returns the full table as input to a given rule. Rejected rows are included but
            fail `NOT_REJECTED`; duplicates may not be marked as rejected yet.
        at_rest: The raw rows as a batch DataFrame for sampling, since a stream cannot be sampled.
        passed: Available once the full table's results are materialized. Returns the rows that a
            rule neither fixed nor rejected, limited to the columns that no later rule modifies.
            These rows need no parsing.
    """

    raw: DataFrame
    master: Callable[[Table], Lookup]
    population: Callable[["Rule"], DataFrame]
    at_rest: DataFrame
    passed: Callable[["Rule"], DataFrame] | None = None

    @property
    def columns(self) -> list[str]:
        """The columns of the raw table, including any extra columns."""
        return self.raw.columns

    def with_master(self, df: DataFrame, master: Table) -> DataFrame:
        """Join each row to its master record (see `master_column`), unless already joined."""
        if master_column(master, master.key[0]) in df.columns:
            return df
        return self.master(master).attach(
            df, master_column(master, ""), origin=self.at_rest
        )


@dataclass(frozen=True)
class Rule(ABC):
    """A data quality check on a single table, defined with Spark SQL expressions."""

    table: Table

    severity: ClassVar[str] = REJECT

    # Whether the rule compares rows with the same table key, which requires a shuffle.
    compares_rows: ClassVar[bool] = False

    @property
    def rule_id(self) -> str:
        return f"{self.table.label}_{self.name}".upper()

    @property
    @abstractmethod
    def name(self) -> str:
        """The rule ID without its table prefix."""

    @property
    @abstractmethod
    def description(self) -> str:
        """The rule description shown in the data quality table."""

    def conversions(self) -> Mapping[str, Sql]:
        """Return the type conversions, by column, to apply before evaluating the rule."""
        return {}

    def with_evidence(self, df: DataFrame, context: RuleContext) -> DataFrame:
        """Add columns the rule needs from other rows or tables. Must not drop or duplicate rows."""
        return df

    @abstractmethod
    def verdict(self) -> RuleOutcome:
        """Return the rule's reject, fix and flag conditions, along with any repairs."""

    def reason(self) -> Sql:
        """Return an expression describing why this rule rejected or flagged a row."""
        return literal(self.description)

    def explain_flags(self, flagged_df: DataFrame, context: RuleContext) -> DataFrame:
        """Add `reason` and any detail columns to the rows flagged by this rule."""
        return flagged_df.withColumn("reason", F.expr(self.reason()))
