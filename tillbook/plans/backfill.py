"""Resumable backfill of monthly store reports. An attempt can be interrupted at any point.

Layout of the backfill folder:

    attempts/<n>.json            the months targeted by attempt n
    figures/<digest>/            validated metrics for all months, keyed by input and settings
    <month>/attempt-<n>/         a monthly report, committed once it contains `_manifest.json`
    published/<n>.json           the current folder of each month, after each successful attempt

A restart on the same input reuses the stored metrics and skips validation. If the input has
changed, it is revalidated and only the months whose metrics changed are rewritten.
"""

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.functions.calendar import month_label, week_end
from tillbook.functions.checksums import checksum
from tillbook.kpis.inventory import aggregate_weekly_inventory, turnover
from tillbook.kpis.sales import summarise
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.fingerprints import compute_fingerprints
from tillbook.storage import files
from tillbook.storage.attempts import attempt_folder, find_last_finished_attempt
from tillbook.storage.journal import Journal
from tillbook.storage.stored_table import StoredTable
from tillbook.storage.workspace import resolve_output_folder

MONTH_MANIFEST = "_manifest.json"

_REPORT_SCHEMA = """
    month string, store_id string, transactions bigint, units bigint, revenue double, cost double,
    gross_margin double, gross_margin_pct double, turnover double, attempt int
"""


def monthly_store_figures(chain: Chain) -> DataFrame:
    """Compute sales and inventory turnover per month and store.

    Turnover only includes weeks that fall entirely within the month.
    """
    weekly_inventory = aggregate_weekly_inventory(chain.snapshots).withColumn(
        "month", month_label("week")
    )
    full_weeks = weekly_inventory.where(F.col("month") == month_label(week_end("week")))
    monthly_turnover = turnover(full_weeks, "month").select(
        "month", "store_id", "turnover"
    )
    sales = summarise(chain.sales, "month", "store_id")
    return sales.join(monthly_turnover, ["month", "store_id"], "left")


def backfill_months(
    chain: Chain, folder: str, max_months: int | None = None
) -> list[str]:
    """Run one attempt: write missing or stale months, oldest first, and return the months written.

    `max_months` limits how many this attempt writes; the next attempt resumes from there.
    """
    spark = chain.spark
    settings = chain.settings.to_mapping()
    digest = _compute_input_digest(chain)
    metrics_table = StoredTable(spark, files.join(folder, "figures", digest))
    if not metrics_table.exists():
        metrics_table.replace(
            monthly_store_figures(chain).sortWithinPartitions("month")
        )
    metrics = metrics_table.read()

    checksums = dict(
        sorted(metrics.groupBy("month").agg(checksum(*metrics.columns)).collect())
    )
    attempt = _open_attempt_journal(spark, folder).add(list(checksums))

    def is_up_to_date(month: str) -> bool:
        path = _find_finished_report(spark, folder, month)
        manifest = (
            files.read_json(spark, files.join(path, MONTH_MANIFEST)) if path else {}
        )
        return (
            manifest.get("checksum") == checksums[month]
            and manifest.get("settings") == settings
        )

    pending_months = [month for month in checksums if not is_up_to_date(month)][
        :max_months
    ]
    for month in pending_months:
        path = attempt_folder(files.join(folder, month), attempt)
        report = metrics.where(F.col("month") == month).withColumn(
            "attempt", F.lit(attempt)
        )
        report.write.parquet(path)
        manifest = {
            "inputs": digest,
            "settings": settings,
            "checksum": checksums[month],
        }
        files.write_json(
            spark, files.join(path, MONTH_MANIFEST), {"month": month, **manifest}
        )
    current_paths = {
        month: _find_finished_report(spark, folder, month) for month in checksums
    }
    Journal(spark, files.join(folder, "published")).add(current_paths)
    return pending_months


def read_monthly_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest committed report for each month listed by the most recent attempt."""
    months = _open_attempt_journal(spark, folder).latest() or []
    paths = filter(
        None, (_find_finished_report(spark, folder, month) for month in months)
    )
    return spark.read.schema(_REPORT_SCHEMA).parquet(*map(files.literal_pattern, paths))


def _open_attempt_journal(spark: SparkSession, folder: str) -> Journal:
    return Journal(spark, files.join(folder, "attempts"))


def _find_finished_report(spark: SparkSession, folder: str, month: str) -> str | None:
    return find_last_finished_attempt(spark, files.join(folder, month), MONTH_MANIFEST)


def _compute_input_digest(chain: Chain) -> str:
    """Return a digest of the input file contents, settings and validation rules."""
    fingerprints = compute_fingerprints(chain.spark, chain.input_paths())
    (input_checksum,) = fingerprints.agg(checksum("table_name", "sha256")).first()
    payload = json.dumps(
        [input_checksum, chain.settings.to_mapping(), repr(chain.rules)]
    )
    return hashlib.sha256(payload.encode()).hexdigest()


def resumable_monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    trial_months: int = 2,
) -> DataFrame:
    """Backfill the earliest `trial_months`, resume with the rest, and return the reports."""
    folder = resolve_output_folder(spark, "backfill", output_dir)
    backfill_months(Chain(spark, data_dir, settings), folder, max_months=trial_months)
    backfill_months(Chain(spark, data_dir, settings), folder)
    return read_monthly_reports(spark, folder)
