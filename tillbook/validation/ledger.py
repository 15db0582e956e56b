"""Row-level validation results, from which clean rows, quarantine, issues and counts are derived."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import Sql, literal, quoted
from tillbook.operators.key_groups import (
    LINE_COUNT_COL,
    explode_by_line_count,
    drop_group_column,
)
from tillbook.operators.stacking import union_by_name
from tillbook.schemas import MASTER_TABLES, Table
from tillbook.storage.workspace import materialize
from tillbook.validation.rule import (
    NOT_REJECTED,
    REJECTED_AT,
    RuleContext,
    Rule,
    as_delivered,
    master_column,
    raw_text_column,
)


def fixed_at(position: int) -> str:
    """Return the name of the column indicating whether the rule at `position` fixed the row."""
    return f"_fixed_{position}"


def flagged_at(position: int) -> str:
    """Return the name of the row snapshot column for the rule at `position` (null if unflagged)."""
    return f"_flagged_{position}"


def count_rows_where(condition: Sql) -> Sql:
    """Build an aggregate expression that counts a ledger's raw rows matching `condition`."""
    return f"coalesce(sum(IF({condition}, {LINE_COUNT_COL}, 0)), 0)"


@dataclass(frozen=True)
class Ledger:
    """All raw rows of a table, annotated with their validation results.

    In `rows`, the source columns hold the typed values. A rejected row retains the values it had at
    the time of rejection.
    """

    table: Table
    rules: tuple[Rule, ...]
    context: RuleContext
    rows: DataFrame
    is_stored: bool = False

    def clean(self, *extra_exprs: Sql) -> DataFrame:
        """Return the valid rows, with type conversions and fixes applied."""
        return self.rows.where(NOT_REJECTED).selectExpr(
            *map(quoted, self.context.columns), *extra_exprs
        )

    def quarantine(self, *extra_exprs: Sql) -> DataFrame:
        """Return each rejected raw row with its raw text, rejecting rule ID and reason."""
        reasons = {
            position: rule.reason()
            for position, rule in enumerate(self.rules)
            if rule.verdict().reject
        }
        return explode_by_line_count(
            self.rows.where(f"NOT {NOT_REJECTED}"),
            *[
                f"{self.raw_text(name)} AS {quoted(name)}"
                for name in self.context.columns
            ],
            f"{self.rejecting_rule} AS rule_id",
            f"{_case_by_rejecting_rule(reasons)} AS reason",
            *extra_exprs,
        )

    def issues(self) -> DataFrame:
        """Return one row per flag, with the row's values when flagged, the reason and the rule ID.

        Flags are retained even if a later rule rejects the row. With multiple flagging rules, the
        flagged rows are materialized eagerly to avoid rerunning validation for each rule.
        """
        positions, ledger = self._positions_with(flagged_at), self
        if len(positions) > 1:
            ledger = replace(self, rows=self.rows.where(self.flagged_by(Rule))).stored()
        issue_dfs = [ledger._issues_at(position) for position in positions]
        return (
            union_by_name(issue_dfs)
            if issue_dfs
            else self.clean("'' AS reason", "'' AS rule_id").limit(0)
        )

    def outcomes(self) -> DataFrame:
        """Return input, output, fixed and flagged raw row counts per rule, numbered by `step`."""
        count_exprs = [self._counts_at(position) for position in range(len(self.rules))]
        counts_df = self.rows.selectExpr(f"array({', '.join(count_exprs)}) AS rules")
        return counts_df.selectExpr("inline(rules)")

    def slimmed(self) -> "Ledger":
        """Return a copy without master columns, keeping raw text only for rejected or flagged rows."""
        needs_raw_text = f"NOT {NOT_REJECTED} OR {self.flagged_by(Rule)}"
        raw_columns = set(map(as_delivered, self.context.columns)) & set(
            self.rows.columns
        )
        master_columns = [
            master_column(master, name)
            for master in MASTER_TABLES
            for name in master.columns
        ]
        raw_exprs = {
            name: F.expr(f"IF({needs_raw_text}, {name}, NULL)") for name in raw_columns
        }
        return replace(
            self,
            rows=drop_group_column(self.rows)
            .drop(*master_columns)
            .withColumns(raw_exprs),
        )

    def stored(self) -> "Ledger":
        """Materialize the `slimmed` ledger so that multiple views can reuse it."""
        if self.is_stored:
            return self
        return replace(self, rows=materialize(self.slimmed().rows), is_stored=True)

    def stored_whole(self) -> "Ledger":
        """Materialize a full-table ledger and set `context.passed` so rules can explain flags."""
        ledger = self.stored()
        if ledger.context.passed:
            return ledger
        return replace(
            ledger, context=replace(ledger.context, passed=ledger._passed_unchanged)
        )

    def raw_text(self, column: str) -> Sql:
        """Return an expression for the raw text of a source column."""
        return quoted(raw_text_column(self.rows, column))

    @property
    def key_values(self) -> Sql:
        """The row's key as an array of strings."""
        return f"array({', '.join(f'string({column})' for column in self.table.key)})"

    @property
    def rejecting_rule(self) -> Sql:
        """The ID of the rule that rejected the row; null for a clean row."""
        return _case_by_rejecting_rule(
            {i: literal(rule.rule_id) for i, rule in enumerate(self.rules)}
        )

    def rejected_by(self, rule_type: type[Rule]) -> Sql:
        return _any_of(
            f"{REJECTED_AT} <=> {position}"
            for position in self._positions_of(rule_type)
        )

    def reached(self, rule_type: type[Rule]) -> Sql:
        """Build a predicate for rows not yet rejected before a rule of `rule_type` ran."""
        return _any_of(map(_reached_rule, self._positions_of(rule_type)))

    def passed(self, rule_type: type[Rule]) -> Sql:
        """Build a predicate for rows still not rejected after a rule of `rule_type` ran."""
        return _any_of(
            _reached_rule(position + 1) for position in self._positions_of(rule_type)
        )

    def fixed_by(self, rule_type: type[Rule]) -> Sql:
        return _any_of(map(fixed_at, self._positions_with(fixed_at, rule_type)))

    def flagged_by(self, rule_type: type[Rule]) -> Sql:
        return _any_of(
            f"{flagged_at(i)} IS NOT NULL"
            for i in self._positions_with(flagged_at, rule_type)
        )

    def _positions_of(self, rule_type: type[Rule]) -> list[int]:
        return [
            position
            for position, rule in enumerate(self.rules)
            if isinstance(rule, rule_type)
        ]

    def _positions_with(
        self, column_name_fn: Callable[[int], str], rule_type: type[Rule] = Rule
    ) -> list[int]:
        return [
            i
            for i in self._positions_of(rule_type)
            if column_name_fn(i) in self.rows.columns
        ]

    def _passed_unchanged(self, rule: Rule) -> DataFrame:
        position = self.rules.index(rule)
        later_rules = self.rules[position + 1 :]
        changed_columns = {
            name
            for r in later_rules
            for name in (*r.conversions(), *r.verdict().repairs)
        }
        unchanged_columns = [
            quoted(name) for name in self.context.columns if name not in changed_columns
        ]
        is_fixed = fixed_at(position) if rule.verdict().fix else "false"
        passed_df = self.rows.where(f"{_reached_rule(position + 1)} AND NOT {is_fixed}")
        return passed_df.selectExpr(*unchanged_columns, f"int(NULL) AS {REJECTED_AT}")

    def _issues_at(self, position: int) -> DataFrame:
        rule = self.rules[position]
        snapshot_column = flagged_at(position)
        flagged_df = self.rows.where(f"{snapshot_column} IS NOT NULL").withColumns(
            {name: F.expr(f"{snapshot_column}.{name}") for name in self.table.columns}
        )
        issues_df = rule.explain_flags(flagged_df, self.context)
        source_columns = self.context.columns
        added_columns = [
            name
            for name in issues_df.columns
            if name not in source_columns and name[0] != "_"
        ]
        return issues_df.selectExpr(
            *map(quoted, source_columns + added_columns),
            f"{literal(rule.rule_id)} AS rule_id",
        )

    def _counts_at(self, position: int) -> Sql:
        rule = self.rules[position]
        outcome = rule.verdict()
        is_flagged = f"{flagged_at(position)} IS NOT NULL"
        return f"""named_struct(
            'table_name', {literal(self.table.name)},
            'step', {position + 1},
            'rule_id', {literal(rule.rule_id)},
            'severity', {literal(rule.severity)},
            'description', {literal(rule.description)},
            'rows_in', {count_rows_where(_reached_rule(position))},
            'rows_out', {count_rows_where(_reached_rule(position + 1))},
            'fixed', {count_rows_where(fixed_at(position)) if outcome.fix else "0L"},
            'flagged', {count_rows_where(is_flagged) if outcome.flag else "0L"}
        )"""


def _reached_rule(position: int) -> Sql:
    return f"({NOT_REJECTED} OR {REJECTED_AT} >= {position})"


def _any_of(conditions: Iterable[Sql]) -> Sql:
    return f"({' OR '.join(conditions) or 'false'})"


def _case_by_rejecting_rule(exprs_by_position: Mapping[int, Sql]) -> Sql:
    branches = " ".join(
        f"WHEN {position} THEN {expr}" for position, expr in exprs_by_position.items()
    )
    return f"CASE {REJECTED_AT} {branches} END" if exprs_by_position else "string(NULL)"
