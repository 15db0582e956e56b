"""Apply validation rules to a table in order.

Rules never drop rows. Each records its outcome in a single DataFrame, the ledger, so a table is
shuffled once regardless of the number of rules, and no rows can be lost between rules.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.errors import InputError, SettingsError
from tillbook.functions.parsing import parse_as
from tillbook.functions.text import Sql
from tillbook.operators.key_groups import (
    LINE_COUNT_COL,
    partition_by_key,
    union_splits,
    split_by_key,
)
from tillbook.operators.lookup import Lookup
from tillbook.schemas import Table
from tillbook.sources.tables import cast_to_strings, conform_to_schema
from tillbook.validation.future_dates import RepairFutureDate
from tillbook.validation.ledger import Ledger, fixed_at, flagged_at
from tillbook.validation.rule import (
    NOT_REJECTED,
    REJECTED_AT,
    RuleContext,
    Rule,
    as_delivered,
)
from tillbook.validation.structure_rules import ExactDuplicate, KeyConflict

# These only compare input rows that share a key, so they can run on each split independently.
_EVIDENCE_BY_KEY = {
    rule_type.with_evidence
    for rule_type in (Rule, ExactDuplicate, KeyConflict, RepairFutureDate)
}

_ANY_PARTITIONS = 1 << 20


def _raise_missing_master(table: Table) -> Lookup:
    raise InputError(
        f"A rule needs the clean rows of {table.name}, but none were given"
    )


def validate(
    raw_df: DataFrame,
    table: Table,
    rules: Sequence[Rule],
    get_master: Callable[[Table], Lookup] = _raise_missing_master,
    whole_table: DataFrame | None = None,
) -> Ledger:
    """Apply the `rules` that belong to `table` to its raw rows.

    Args:
        raw_df: Raw input rows. May be a streaming DataFrame if all rules are row-level.
        table: The declared columns and key. A missing column raises `InputError`.
        rules: The rules in order. A rejection is attributed to the first rule that rejects the row.
        get_master: Returns the clean rows of a master table, for rules that perform lookups.
        whole_table: The full table, if `raw_df` is a stream or a subset. Rules that depend on
            the entire input use it to see every row.
    """
    raw_df = conform_to_schema(raw_df, table)
    full_df = raw_df if whole_table is None else conform_to_schema(whole_table, table)
    table_rules = tuple(rule for rule in rules if rule.table is table)
    if not table_rules:
        raise SettingsError(f"There are no rules for the table {table.name}")

    def get_population(rule: Rule) -> DataFrame:
        preceding_rules = table_rules[: table_rules.index(rule)]
        shuffle_free_rules = [
            other for other in preceding_rules if not isinstance(other, ExactDuplicate)
        ]
        return _annotate(full_df, table, shuffle_free_rules, context)

    context = RuleContext(
        raw_df, get_master, get_population, full_df if raw_df.isStreaming else raw_df
    )
    return Ledger(
        table, table_rules, context, _annotate(raw_df, table, table_rules, context)
    )


def resume_validation(
    ledger: Ledger, rules: Sequence[Rule], get_master: Callable[[Table], Lookup]
) -> Ledger:
    """Apply additional `rules` to a ledger. They may use only the row itself and master tables."""
    context = replace(ledger.context, master=get_master)
    df = _apply_rules(ledger.rows, rules, context, start=len(ledger.rules))
    return replace(ledger, rules=(*ledger.rules, *rules), context=context, rows=df)


def _annotate(
    raw_df: DataFrame, table: Table, rules: Sequence[Rule], context: RuleContext
) -> DataFrame:
    df = cast_to_strings(raw_df)
    key_exprs = [parse_as(table.types[name], name) for name in table.key]
    cross_row_end = _last_true_position([rule.compares_rows for rule in rules])
    if not cross_row_end:
        splits = [_assign(df, {LINE_COUNT_COL: "1L"})]
    elif all(
        type(rule).with_evidence in _EVIDENCE_BY_KEY for rule in rules[:cross_row_end]
    ):
        splits = split_by_key(df, key_exprs)
    else:
        splits = [partition_by_key(df, key_exprs)]
    splits = [_assign(split, {REJECTED_AT: "int(NULL)"}) for split in splits]
    cast_end = _last_true_position(
        [bool(rule.conversions()) for rule in rules[:cross_row_end]]
    )
    splits = [_apply_rules(split, rules[:cast_end], context) for split in splits]
    if len(splits) > 1:
        # This coalesce merges no partitions; it only forces a whole-stage codegen boundary. Without
        # a window between them, parsing and validation would generate a single method too large
        # for the JVM to compile.
        splits = [split.coalesce(_ANY_PARTITIONS) for split in splits]
    df = union_splits(
        _apply_rules(split, rules[cast_end:cross_row_end], context, start=cast_end)
        for split in splits
    )
    return _apply_rules(df, rules[cross_row_end:], context, start=cross_row_end)


def _last_true_position(mask: Sequence[bool]) -> int:
    return max(
        (position for position, is_true in enumerate(mask, 1) if is_true), default=0
    )


def _apply_rules(
    df: DataFrame, rules: Sequence[Rule], context: RuleContext, start: int = 0
) -> DataFrame:
    for position, rule in enumerate(rules, start):
        df = rule.with_evidence(_overwrite_columns(df, rule.conversions()), context)
        df = _record_outcome(df, rule, position)
    return df


def _record_outcome(df: DataFrame, rule: Rule, position: int) -> DataFrame:
    outcome = rule.verdict()
    fixed_col = fixed_at(position)
    flagged_col = flagged_at(position)
    is_accepted = f"{NOT_REJECTED} AND ({outcome.reject or 'false'}) IS NOT TRUE"
    status_exprs = {}
    if outcome.reject:
        status_exprs[REJECTED_AT] = (
            f"coalesce({REJECTED_AT}, IF({outcome.reject}, {position}, NULL))"
        )
    if outcome.fix:
        status_exprs[fixed_col] = f"{is_accepted} AND ({outcome.fix}) IS TRUE"
    if outcome.flag:
        status_exprs[flagged_col] = f"{is_accepted} AND ({outcome.flag}) IS TRUE"
    repair_exprs = {
        name: f"IF({fixed_col}, {value}, {name})"
        for name, value in outcome.repairs.items()
    }
    df = _overwrite_columns(_assign(df, status_exprs), repair_exprs)
    if outcome.flag:
        row_snapshot = f"struct({', '.join(rule.table.columns)})"
        df = _assign(df, {flagged_col: f"IF({flagged_col}, {row_snapshot}, NULL)"})
    return df


def _overwrite_columns(df: DataFrame, exprs: Mapping[str, Sql]) -> DataFrame:
    """Overwrite source columns, backing up their raw values on the first overwrite."""
    backup_cols = {
        as_delivered(name): name
        for name in exprs
        if as_delivered(name) not in df.columns
    }
    return _assign(df, {**backup_cols, **exprs})


def _assign(df: DataFrame, exprs: Mapping[str, Sql]) -> DataFrame:
    return (
        df.withColumns({name: F.expr(sql) for name, sql in exprs.items()})
        if exprs
        else df
    )
