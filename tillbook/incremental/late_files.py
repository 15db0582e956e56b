"""Merge late-arriving files from offline tills into the stored sales and facts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.incremental.sales_store import ID, Revision, SalesStore
from tillbook.operators.lookup import materialize_for_join
from tillbook.operators.sieve import matching, not_matching, with_matches
from tillbook.operators.stacking import union_by_name
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.till_files import (
    TILL_FILES,
    inspect_files,
    read_deliveries,
    records_of,
    refused_files,
)
from tillbook.storage.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
)

ALL_TILL_FEEDS = (TILL_FILES, "recent_till_files")

# A file's id is unique only within its feed.
_FILE_KEY = ["feed", "file_id"]

# Primary key of each fact table that till files can change.
_FACT_KEYS = {
    "sales": ["store_id", "article_id", "day"],
    "returns": ["store_id", "day"],
    "reconcile": ["store_id", "week"],
    "periods_by_day": ["day"],
}
_FACT_COLUMNS = """
    fact_table store_id article_id day week month transactions units revenue cost value articles
    inventory_sold_qty transaction_units difference change
""".split()


def ingest_files(
    store: SalesStore, feeds: Sequence[str], *extra_ids: DataFrame
) -> Revision:
    """Ingest the feeds' new, valid files into the sales store, and quarantine invalid files.

    Already ingested files are skipped, and retrying a partially ingested file overwrites its rows.
    Records whose id already has a correction decision are dropped. `extra_ids`, the ids affected
    by another feed, are reprocessed in the same pass.
    """
    deliveries = union_by_name(
        read_deliveries(store.spark, store.chain.data_dir, feed).withColumn(
            "feed", F.lit(feed)
        )
        for feed in feeds
    )
    ingestion_log = store.table(f"taken_in/{TILL_FILES}", *_FILE_KEY)
    quarantine = store.table(f"quarantine/{TILL_FILES}", *_FILE_KEY)
    if ingestion_log.exists():
        deliveries = deliveries.join(ingestion_log.read(), _FILE_KEY, "left_anti")
    inspected = inspect_files(deliveries)
    new_files = deliveries.select(*_FILE_KEY)
    late_records, _ = run_concurrently(
        store.spark,
        lambda: materialize(records_of(inspected, "feed").drop("record_number")),
        lambda: quarantine.upsert(refused_files(inspected, "feed")),
    )
    if store.decisions.exists():
        late_records = materialize(
            late_records.join(store.decisions.read(near=late_records), ID, "left_anti")
        )
    affected_ids = materialize_for_join(late_records.select(ID).distinct())
    existing_records = store.raw.read_matching(affected_ids, ID).join(
        new_files, _FILE_KEY, "left_anti"
    )
    store.raw.upsert(existing_records.unionByName(late_records))
    revision = store.settle(affected_ids, *extra_ids)
    ingestion_log.upsert(new_files)
    return revision


def merge_late_sales(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the delivered files into the stored sales, and return each sale with its change type.

    The `change` is `inserted`, `updated`, `unchanged` or `removed`; a sale is removed when a second
    valid version of its id arrives. The sales store under `output_dir` is created on first use.
    """
    folder = resolve_output_folder(spark, "sales", output_dir)
    store = SalesStore.open(Chain(spark, data_dir, settings), folder)
    changes = ingest_files(store, [TILL_FILES]).changes

    current = with_matches(store.clean.read(), changes.select(ID, "change"), ID)
    removed = changes.where("after IS NULL").select("before.*", "change")
    value_cols = [
        "sale_date",
        "store_id",
        "article_id",
        "quantity",
        "selling_price",
        "discount_pct",
    ]
    combined = current.fillna({"change": "unchanged"}).unionByName(removed)
    return combined.select(ID, "change", *value_cols)


def refresh_facts_incrementally(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the stored sales facts from the delivered files, and return the full table.

    `refreshed` flags the rows of the recomputed store-days; no other rows are rewritten.
    """
    folder = resolve_output_folder(spark, "sales", output_dir)
    store = SalesStore.open(Chain(spark, data_dir, settings), folder)
    store.save_facts("sales")
    store_days = materialize_for_join(ingest_files(store, [TILL_FILES]).store_days)

    facts = store.facts["sales"].read().drop("month")
    flagged = with_matches(
        facts, store_days.selectExpr("*", "true refreshed"), *store_days.columns
    )
    return flagged.select(*facts.columns, "refreshed").fillna({"refreshed": False})


def refresh_all_facts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    feeds: Sequence[str] = ALL_TILL_FEEDS,
) -> DataFrame:
    """Refresh the stored sales, returns, reconcile and period facts from all till files.

    Returns every row of the refreshed tables, labelled `inserted`, `updated` or `unchanged`.
    """
    folder = resolve_output_folder(spark, "sales", output_dir)
    store = SalesStore.open(Chain(spark, data_dir, settings), folder)
    store.save_facts()
    previous_facts = {name: store.facts[name].read() for name in _FACT_KEYS}
    store_days = materialize_for_join(ingest_files(store, feeds).store_days)

    def diff_fact_table(name: str) -> DataFrame:
        key = _FACT_KEYS[name]
        before = previous_facts[name]
        after = store.facts[name].read()
        if name != "sales":
            return _diff_rows(before, after, key)
        # Only diff the refreshed store-days; no other sales rows were rewritten.
        match_args = (store_days, *store_days.columns)
        unchanged = not_matching(after, *match_args).withColumn(
            "change", F.lit("unchanged")
        )
        diff = _diff_rows(
            matching(before, *match_args), matching(after, *match_args), key
        )
        return diff.unionByName(unchanged).drop("month")

    tables = [
        diff_fact_table(name).withColumn("fact_table", F.lit(name))
        for name in _FACT_KEYS
    ]
    return union_by_name(tables).select(*_FACT_COLUMNS)


def _diff_rows(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    previous_rows = before.select(*key, F.struct(*after.columns).alias("earlier"))
    is_unchanged = F.col("earlier") == F.struct(*after.columns)
    change_type = (
        F.when(is_unchanged, "unchanged")
        .when(~is_unchanged, "updated")
        .otherwise("inserted")
    )
    return (
        after.join(previous_rows, key, "left")
        .withColumn("change", change_type)
        .drop("earlier")
    )
