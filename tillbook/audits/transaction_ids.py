"""Transaction id audits for duplicates, sequence gaps, date repairs and injected batches."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.functions.parsing import id_number, parse_date
from tillbook.functions.text import literal
from tillbook.operators.key_groups import with_key_count
from tillbook.operators.ordering import with_greatest_before
from tillbook.operators.sizing import repartition_if_small
from tillbook.operators.stacking import union_by_name
from tillbook.schemas import TRANSACTIONS
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.tables import read_text
from tillbook.storage.workspace import materialize, run_concurrently
from tillbook.validation.engine import validate
from tillbook.validation.future_dates import (
    DONOR_ID,
    INFERRED_DATE,
    UNORDERED,
    RepairFutureDate,
)
from tillbook.validation.ledger import count_rows_where
from tillbook.validation.rule import NOT_REJECTED, REJECTED_AT, Rule
from tillbook.validation.rulebook import get_rules_through, build_standard_rules
from tillbook.validation.structure_rules import ExactDuplicate, KeyConflict
from tillbook.validation.value_rules import ParseDate

# The default run date, and a later one at which many incorrect dates are no longer in the future.
RUN_DATES = (DEFAULT_SETTINGS.as_of, date(2027, 12, 31))


def repair_future_dates(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Return the repair outcome of each future-dated transaction, for each run date.

    The outcome is `repaired`, `no_earlier_id`, or `unordered` if ids are not in date order.
    `donor_id` is the transaction the date was imputed from.
    """
    raw_df = Chain(spark, data_dir).raw(TRANSACTIONS)
    rules = get_rules_through(
        ParseDate, TRANSACTIONS, build_standard_rules(DEFAULT_SETTINGS)
    )
    row_rules = [rule for rule in rules if not rule.compares_rows]
    raw_future_df = raw_df.where(
        f"{parse_date('string(sale_date)')} > {literal(min(run_dates))}"
    )

    def validate_dates(df: DataFrame, rules_to_apply: list[Rule]) -> DataFrame:
        ledger = validate(df, TRANSACTIONS, rules_to_apply)
        return materialize(
            ledger.rows.select("transaction_id", "sale_date", REJECTED_AT)
        )

    # Duplicate donors do not affect the result, so only future rows are shuffled to deduplicate.
    future_df, all_rows_df = run_concurrently(
        spark,
        lambda: validate_dates(raw_future_df, rules),
        lambda: validate_dates(raw_df, row_rules),
    )
    repair_tasks = [
        partial(
            _evaluate_date_repairs, future_df.where(NOT_REJECTED), all_rows_df, as_of
        )
        for as_of in run_dates
    ]
    return union_by_name(run_concurrently(spark, *repair_tasks))


def _evaluate_date_repairs(
    candidates: DataFrame, everything: DataFrame, as_of: date
) -> DataFrame:
    rule = RepairFutureDate(TRANSACTIONS, as_of)
    future_df = materialize(
        rule.with_inferred_date(candidates.where(rule.is_future), everything)
    )
    is_repaired = f"{INFERRED_DATE} IS NOT NULL"
    if future_df.where(is_repaired).isEmpty():
        future_df = future_df.withColumn(DONOR_ID, F.lit(None).cast("string"))
    else:
        future_df = rule.with_donor_id(future_df, everything)
    return future_df.selectExpr(
        f"{literal(as_of)} AS as_of",
        "transaction_id",
        "sale_date AS original_date",
        f"IF({is_repaired}, 'repaired', IF({UNORDERED}, 'unordered', 'no_earlier_id')) AS outcome",
        f"{INFERRED_DATE} AS repaired_date",
        f"IF({is_repaired}, {DONOR_ID}, NULL) AS donor_id",
    )


def read_numbered_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return `id_number`, `day` and `columns` for every raw transaction.

    `id_number` is null unless both the id and the date parse.
    """
    raw_df = read_text(spark, data_dir, TRANSACTIONS).select(
        "transaction_id", "sale_date", *columns
    )
    parsed_df = repartition_if_small(raw_df).selectExpr(
        "*",
        f"{id_number('transaction_id')} AS number",
        f"{parse_date('sale_date')} AS day",
    )
    return parsed_df.selectExpr(
        "IF(day IS NULL, NULL, number) AS id_number", "day", *columns
    )


def id_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps and out-of-order dates in the transaction number sequence."""
    per_number_df = (
        read_numbered_lines(spark, data_dir)
        .groupBy("id_number")
        .agg(
            F.expr("min(day) AS first_date"),
            F.expr("struct(id_number, max(day) AS day) AS last"),
        )
    )
    return (
        with_greatest_before(per_number_df, "id_number", "last", "previous")
        .selectExpr(
            "id_number",
            "previous.id_number AS previous_number",
            "id_number - previous.id_number - 1 AS skipped",
            "first_date",
            "previous.day AS previous_last_date",
            "first_date < previous.day AS date_falls",
        )
        .where("skipped > 0 OR date_falls")
    )


def repeated_id_diagnosis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each duplicate id as `copy`, `sign_flip` or `conflict`, and list differing columns.

    An id passes validation if it has exactly one valid version (`valid_versions`).
    """
    rules = get_rules_through(KeyConflict, TRANSACTIONS, build_standard_rules(settings))
    ledger = validate(Chain(spark, data_dir).raw(TRANSACTIONS), TRANSACTIONS, rules)
    duplicates_df = with_key_count(
        ledger.rows, TRANSACTIONS.key, "true", "lines"
    ).where("lines > 1")
    differing_columns = ", ".join(
        f"IF(min({ledger.raw_text(name)}) < max({ledger.raw_text(name)}), '{name}', NULL)"
        for name in TRANSACTIONS.columns
    )
    quantities_cancel = (
        "every(quantity IS NOT NULL) AND try_add(min(quantity), max(quantity)) = 0"
    )
    per_id_df = duplicates_df.groupBy("transaction_id", "lines").agg(
        F.expr(f"{count_rows_where(ledger.passed(ExactDuplicate))} AS versions"),
        F.expr(f"array_compact(array({differing_columns})) AS differing_columns"),
        F.expr(f"{quantities_cancel} AND max(quantity) > 0 AS opposite"),
        F.expr(f"{count_rows_where(ledger.reached(KeyConflict))} AS valid_versions"),
    )
    kind = """CASE
        WHEN versions = 1 THEN 'copy'
        WHEN versions = 2 AND differing_columns = array('quantity') AND opposite THEN 'sign_flip'
        ELSE 'conflict'
    END AS kind"""
    return per_id_df.selectExpr(
        "transaction_id",
        "lines",
        "versions",
        "differing_columns",
        kind,
        "valid_versions",
    )
