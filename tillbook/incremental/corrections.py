"""Apply back-office corrections to faulty transactions and restate the figures."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.functions.calendar import month_label
from tillbook.functions.money import line_value, total
from tillbook.incremental.sales_store import ID, SalesStore, as_raw_rows
from tillbook.operators.sieve import with_matches
from tillbook.schemas import TRANSACTIONS
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.tables import read_feed
from tillbook.storage.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
)

CORRECTIONS_FEED = "transaction_corrections"

_ORDER_COLUMNS = ("reviewed_at", "correction_id")
_IGNORE_REASON_EXPR = """CASE
    WHEN (decision IN ('replace', 'void')) IS NOT TRUE THEN 'decision is neither replace nor void'
    WHEN coalesce(transaction_id, '') = '' THEN 'transaction_id is missing'
END"""


def merge_corrections(store: SalesStore, corrections: DataFrame) -> DataFrame:
    """Merge corrections into the store's raw rows, and return the latest decision per affected id.

    The latest decision for an id deletes all its raw rows, and a `replace` inserts its own row
    instead. Decisions are persisted, so a late-arriving older one cannot override a newer one.
    Invalid corrections are quarantined with a reason. The caller must then pass the returned ids
    to `store.settle`.
    """
    validated = corrections.withColumn("reason", F.expr(_IGNORE_REASON_EXPR))
    invalid = validated.where("reason IS NOT NULL").distinct()
    valid = validated.where("reason IS NULL").select(
        *_ORDER_COLUMNS, "decision", *TRANSACTIONS.columns
    )
    if store.decisions.exists():
        previous_decisions = store.decisions.read(near=valid).join(
            valid, ID, "left_semi"
        )
        valid = valid.unionByName(previous_decisions)
    latest = F.max_by(F.struct(*valid.columns), F.struct(*_ORDER_COLUMNS)).alias(
        "latest"
    )
    decisions = materialize(valid.groupBy(ID).agg(latest).select("latest.*"))
    replacements = as_raw_rows(decisions.where("decision = 'replace'"))
    run_concurrently(
        store.spark,
        partial(
            store.table(f"quarantine/{CORRECTIONS_FEED}", "correction_id").upsert,
            invalid,
        ),
        partial(store.decisions.upsert, decisions),
        partial(store.raw.upsert, replacements, cleared=decisions),
    )
    return decisions


def build_restatement(
    before: DataFrame, after: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Compare transaction counts and revenue per store and month, before and after corrections."""
    decision_by_id = decisions.select(ID, "decision")
    flagged = with_matches(after, decision_by_id, ID).withColumn(
        "is_after", F.lit(True)
    )
    combined = flagged.unionByName(
        before.withColumn("is_after", F.lit(False)), allowMissingColumns=True
    )
    return (
        combined.withColumn("revenue", F.expr(line_value()))
        .groupBy("store_id", month_label("sale_date").alias("month"))
        .agg(
            F.expr("count_if(NOT is_after) AS transactions_before"),
            F.expr("count_if(is_after) AS transactions_after"),
            F.expr("count(decision) AS corrected_transactions"),
            total("IF(is_after, 0, revenue)").alias("revenue_before"),
            total("IF(is_after, revenue, 0)").alias("revenue_after"),
        )
    )


def replay_corrections(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply corrections to the stored transactions, and report the change per store and month.

    The sales store under `output_dir` is created on first use. Replaying is idempotent.
    """
    folder = resolve_output_folder(spark, "sales", output_dir)
    store = SalesStore.open(Chain(spark, data_dir, settings), folder)
    before = store.clean.read()
    decisions = merge_corrections(store, read_feed(spark, data_dir, CORRECTIONS_FEED))
    store.settle(decisions)
    return build_restatement(before, store.clean.read(), decisions)
