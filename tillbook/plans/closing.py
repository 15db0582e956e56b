"""Period close: apply all incremental feeds to the stored data and republish the KPIs."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.chain import Chain
from tillbook.facts.cube import load_cube
from tillbook.incremental.article_updates import UPDATES_FEED, upsert_article_master
from tillbook.incremental.corrections import CORRECTIONS_FEED, merge_corrections
from tillbook.incremental.late_files import ingest_files
from tillbook.incremental.sales_store import SalesStore
from tillbook.kpis.sales import pre_aggregate, summarise
from tillbook.report.contents import build_kpi_tables
from tillbook.report.manifest import write_manifest
from tillbook.report.writers import write_tables
from tillbook.schemas import ARTICLES
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.csv_files import write_csv
from tillbook.sources.fingerprints import compute_fingerprints
from tillbook.sources.tables import find_table_path, read_feed
from tillbook.sources.till_files import TILL_FILES
from tillbook.storage import files
from tillbook.storage.attempts import begin_attempt
from tillbook.storage.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
)

FEEDS = (TILL_FILES, CORRECTIONS_FEED, UPDATES_FEED)


def close_with_all_feeds(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply late-arriving files, corrections and article updates, and return the closing metrics.

    Metrics are grouped by store, month and category, with each sale valued at its article's final
    price. The sales store under `output_dir` is created on first use, and each close adds a numbered
    report under `closings`. The result is independent of delivery order and of how deliveries are
    batched across closes.
    """
    started_at = datetime.now(timezone.utc)
    folder = resolve_output_folder(spark, "sales", output_dir)
    chain = Chain(spark, data_dir, settings)
    paths = chain.input_paths() | {
        feed: find_table_path(spark, data_dir, feed) for feed in FEEDS
    }

    def run_initial_load() -> None:
        initial_store = SalesStore(chain, folder)
        initial_store.fill_if_new()
        initial_store.save_facts()

    _, articles, fingerprints = run_concurrently(
        spark,
        run_initial_load,
        partial(upsert_article_master, spark, data_dir, settings, folder),
        lambda: compute_fingerprints(spark, paths).collect(),
    )
    closing_chain = chain.substituting(
        {ARTICLES: materialize(articles.select(*ARTICLES.columns))}
    )
    store = SalesStore(closing_chain, folder)
    resolved_corrections = merge_corrections(
        store, read_feed(spark, data_dir, CORRECTIONS_FEED)
    )
    ingest_files(store, [TILL_FILES], resolved_corrections)

    facts = load_cube(spark, folder)
    _, report_dir = begin_attempt(spark, files.join(folder, "closings"))
    outputs = write_tables(
        build_kpi_tables(facts, settings).with_rows(), report_dir, "csv", write_csv
    )
    write_manifest(
        closing_chain,
        report_dir,
        started_at,
        fingerprints,
        outputs,
        folder,
        feeds=FEEDS,
    )
    sales = pre_aggregate(facts["sales"], "store_id", "month", "article_id")
    return summarise(
        sales.join(facts["articles"], "article_id"), "store_id", "month", "category"
    )
