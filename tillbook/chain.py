"""Lazily load and validate a store chain's input tables. Every batch job starts here."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cached_property, partial
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.calendar import (
    in_range,
    month_label,
    week_start,
    whole_week_in_range,
)
from tillbook.functions.money import line_value
from tillbook.functions.parsing import parse_integer
from tillbook.functions.text import Sql
from tillbook.operators.key_groups import is_large, drop_group_column
from tillbook.operators.lookup import Lookup
from tillbook.schemas import (
    ARTICLES,
    INVENTORY,
    MASTER_TABLES,
    STORES,
    TABLES,
    TRANSACTIONS,
    Table,
)
from tillbook.selection import at_selected_stores, check_selection
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.tables import (
    conform_to_schema,
    stage_input_table,
    find_table_path,
)
from tillbook.storage.workspace import materialize, run_concurrently
from tillbook.validation.engine import resume_validation, validate
from tillbook.validation.ledger import Ledger
from tillbook.validation.rule import NOT_REJECTED, Rule, master_column
from tillbook.validation.rulebook import get_rules_through, build_standard_rules
from tillbook.validation.structure_rules import ForeignKey
from tillbook.validation.trade_rules import QuantityNotPositive

# Names of the input tables that hold a later full export of each master table.
REISSUED_MASTERS = {STORES: "stores_reissued", ARTICLES: "articles_reissued"}


class Chain:
    """The four input tables of a data directory and their validated views.

    Tables are loaded on first use, and the views are lazy. Validation always covers the full
    input; the filters in `settings` apply afterwards, to `stores`, `sales`, `returns` and
    `snapshots`. Call `keep` to materialize validation before computing many results from one chain.

    `substitutes` overrides input tables with DataFrames or other table names in the directory.
    An unknown store or region raises immediately, or on first use if `fail_early` is false.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        rules: Sequence[Rule] | None = None,
        substitutes: Mapping[Table, str | DataFrame] | None = None,
        fail_early: bool = True,
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)
        self.settings = settings
        self.rules = build_standard_rules(settings) if rules is None else list(rules)
        self.has_standard_rules = self.rules == build_standard_rules(settings)
        self.substitutes = dict(substitutes or {})
        self._raw: dict[Table, DataFrame] = {}
        self._raw_counts: dict[Table, int] = {}
        self._ledgers: dict[Table, Ledger] = {}
        self._locks = {table: RLock() for table in TABLES}
        self._selection_is_unchecked = bool(settings.stores or settings.regions)
        if fail_early:
            self.check_selection()

    def substituting(self, substitutes: Mapping[Table, str | DataFrame]) -> "Chain":
        """Return a new chain with the given input tables overridden."""
        return Chain(
            self.spark,
            self.data_dir,
            self.settings,
            self.rules,
            self.substitutes | substitutes,
        )

    def with_settings(self, settings: Settings, fail_early: bool = True) -> "Chain":
        """Return a chain over the same tables, using `settings` and their standard rules.

        Validation ignores the selection, so materialized ledgers are reused unless the rules differ.
        """
        new_chain = Chain(
            self.spark, self.data_dir, settings, None, self.substitutes, fail_early
        )
        if new_chain.rules == self.rules:
            stored_ledgers = {
                table: ledger
                for table, ledger in self._ledgers.items()
                if ledger.is_stored
            }
            new_chain._ledgers.update(stored_ledgers)
            new_chain._raw.update({table: self.raw(table) for table in stored_ledgers})
        return new_chain

    def check_selection(self) -> None:
        """Raise if a selected store or region is not found in the clean store master."""
        with self._locks[STORES]:
            if self._selection_is_unchecked:
                self._plan(STORES)
                check_selection(self._ledgers[STORES].clean(), self.settings)
                self._selection_is_unchecked = False

    @property
    def at_selected_stores(self) -> Column:
        """Filter condition matching rows in the selected stores and regions."""
        self.check_selection()
        return at_selected_stores(self.settings)

    def input_paths(self) -> dict[str, str]:
        """Return the path of each table read from the data directory, keyed by table name."""
        return {
            table.name: self._path(table)
            for table in TABLES
            if not isinstance(self.substitutes.get(table), DataFrame)
        }

    def raw(self, table: Table) -> DataFrame:
        """Return a table's raw rows, before validation."""
        with self._locks[table]:
            if table not in self._raw:
                substitute = self.substitutes.get(table)
                if isinstance(substitute, DataFrame):
                    self._raw[table] = conform_to_schema(substitute, table)
                else:
                    self._raw[table] = stage_input_table(
                        self.spark, self._path(table), table
                    )
            return self._raw[table]

    def raw_count(self, table: Table) -> int:
        """Return a table's raw row count."""
        if table not in self._raw_counts:
            self._raw_counts[table] = self.raw(table).count()
        return self._raw_counts[table]

    def ledger(self, table: Table) -> Ledger:
        """Return the ledger holding the validation result of every row in a table."""
        return self.open(table)._ledgers[table]

    def open(self, *tables: Table) -> "Chain":
        """Load `tables` and their master tables and plan their validation, concurrently for speed."""
        foreign_keys = [rule for rule in self.rules if isinstance(rule, ForeignKey)]
        masters = [rule.master for rule in foreign_keys if rule.table in tables]
        pending = [table for table in {*masters, *tables} if table not in self._ledgers]
        run_concurrently(self.spark, *[partial(self._plan, table) for table in pending])
        return self

    def keep(self, *tables: Table) -> "Chain":
        """Validate `tables` eagerly and materialize the results in the shared workspace for reuse."""
        self.open(*tables)
        stored_ledgers = run_concurrently(
            self.spark, *[self._ledgers[table].stored_whole for table in tables]
        )
        self._ledgers.update(zip(tables, stored_ledgers))
        return self

    def keep_beside(self, substitutes: Mapping[Table, str | DataFrame]) -> "Chain":
        """Like `substituting`, but optimized for callers that will fully validate both chains.

        If both use the same transactions and the standard rules, the rules that do not depend on
        a master table run eagerly, once for both chains.
        """
        new_chain = self.substituting(substitutes)
        if TRANSACTIONS in substitutes or not self.has_standard_rules:
            return new_chain
        rules = [rule for rule in self.rules if rule.table is TRANSACTIONS]
        shared_rules = get_rules_through(ForeignKey, TRANSACTIONS, rules)[:-1]

        def apply_shared_rules() -> Ledger:
            ledger = validate(self.raw(TRANSACTIONS), TRANSACTIONS, shared_rules)
            return replace(
                ledger, rows=materialize(drop_group_column(ledger.rows)), is_stored=True
            )

        shared_ledger, *chains = run_concurrently(
            self.spark,
            apply_shared_rules,
            partial(self.keep, *MASTER_TABLES),
            partial(new_chain.keep, *MASTER_TABLES),
        )
        for chain in chains:
            ledger = resume_validation(
                shared_ledger, rules[len(shared_rules) :], chain.master
            )
            chain._ledgers[TRANSACTIONS] = ledger.slimmed()
        return new_chain

    def master(self, table: Table) -> Lookup:
        """Return a master table's clean rows as a lookup for joins."""
        clean_df = self.ledger(table).clean().select(*table.columns)
        return Lookup.measured(clean_df, table.key[0], source=self.raw(table))

    @property
    def stores(self) -> DataFrame:
        """The selected clean stores."""
        clean_df = self.ledger(STORES).clean().select(*STORES.columns)
        return clean_df.where(self.at_selected_stores)

    @property
    def articles(self) -> DataFrame:
        """The clean articles."""
        return self.ledger(ARTICLES).clean().select(*ARTICLES.columns)

    @property
    def sales(self) -> DataFrame:
        """The selected clean sales, enriched with store, article, measure and period columns."""
        sales = join_masters(self.ledger(TRANSACTIONS), NOT_REJECTED, *MASTER_TABLES)
        return with_measures_and_periods(self.select_lines(sales))

    @property
    def returns(self) -> DataFrame:
        """The selected possible returns: lines at clean stores rejected for non-positive quantity."""
        ledger = self._ledgers.get(TRANSACTIONS)
        if ledger is None or not ledger.is_stored:
            ledger = self._ledger_for_returns
        return_lines = join_masters(
            ledger, ledger.rejected_by(QuantityNotPositive), STORES
        )
        return self.select_lines(return_lines)

    @property
    def snapshots_of_all_dates(self) -> DataFrame:
        """The selected stores' clean inventory snapshots, with store and article columns."""
        snapshots = join_masters(self.ledger(INVENTORY), NOT_REJECTED, *MASTER_TABLES)
        return snapshots.where(self.at_selected_stores)

    @property
    def snapshots(self) -> DataFrame:
        """The selected stores' clean snapshots whose full week is within the selected date range."""
        return self.select_snapshots(
            join_masters(self.ledger(INVENTORY), NOT_REJECTED, *MASTER_TABLES)
        )

    def select_lines(self, lines: DataFrame) -> DataFrame:
        """Filter transaction lines to the selected stores and dates. Requires a `region` column."""
        in_date_range = in_range(
            "sale_date", self.settings.date_from, self.settings.date_to
        )
        return lines.where(in_date_range & self.at_selected_stores)

    def select_snapshots(self, snapshots: DataFrame) -> DataFrame:
        """Filter snapshots to the selected stores and full weeks. Requires a `region` column."""
        settings = self.settings
        in_date_range = whole_week_in_range(
            "snapshot_date", settings.date_from, settings.date_to
        )
        return snapshots.where(in_date_range & self.at_selected_stores)

    def _path(self, table: Table) -> str:
        candidate_names = (
            [self.substitutes[table]]
            if table in self.substitutes
            else [table.name, table.label]
        )
        return find_table_path(self.spark, self.data_dir, *candidate_names)

    def _plan(self, table: Table) -> None:
        with self._locks[table]:
            if table not in self._ledgers:
                self._ledgers[table] = validate(
                    self.raw(table), table, self.rules, self.master
                )

    @cached_property
    def _ledger_for_returns(self) -> Ledger:
        """Ledger for returns. With standard rules, only lines with quantity <= 0 need a shuffle."""
        if not self.has_standard_rules:
            return self.ledger(TRANSACTIONS)
        raw_df = self.raw(TRANSACTIONS)
        candidates = raw_df.where(f"{parse_integer('string(quantity)')} <= 0")
        candidates = materialize(candidates) if is_large(raw_df) else candidates
        rules = get_rules_through(QuantityNotPositive, TRANSACTIONS, self.rules)
        return validate(
            candidates, TRANSACTIONS, rules, self.master, whole_table=raw_df
        )


def join_masters(
    ledger: Ledger, condition: Sql, *masters: Table, extra: Sequence[Sql] = ()
) -> DataFrame:
    """Filter the ledger's rows by `condition` and inner join them to the clean `masters`."""
    df, attributes = ledger.rows.where(condition), []
    for master in masters:
        df = ledger.context.with_master(df, master)
        df = df.where(f"{master_column(master, master.key[0])} IS NOT NULL")
        non_key_columns = [name for name in master.columns if name not in master.key]
        attributes += [
            f"{master_column(master, name)} AS {name}" for name in non_key_columns
        ]
    return df.selectExpr(*ledger.table.columns, *attributes, *extra)


def with_measures_and_periods(sales: DataFrame) -> DataFrame:
    """Add `revenue`, `cost`, `day`, `week` and `month` to sales that have a `purchase_price`.

    Also add `transactions` (1 per line) and `units` (the quantity), so that sales lines and
    pre-aggregated facts have the same measure columns and every KPI accepts either.
    """
    return sales.withColumns(
        {
            "transactions": F.expr("1L"),
            "units": F.col("quantity"),
            "revenue": F.expr(line_value()),
            "cost": F.expr("quantity * purchase_price"),
            "day": F.col("sale_date"),
            "week": week_start("sale_date"),
            "month": month_label("sale_date"),
        }
    )
