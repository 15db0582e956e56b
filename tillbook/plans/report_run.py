"""End-to-end report job: load, validate, filter, build facts and KPIs, and write a report folder."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.errors import TillbookError
from tillbook.facts.cube import Cube, build_cube
from tillbook.kpis.sales import MEASURES, measure_aggs
from tillbook.operators.stacking import union_by_name
from tillbook.report.contents import Kpis, Report, build_kpi_tables
from tillbook.report.manifest import write_manifest
from tillbook.report.page import write_page
from tillbook.report.published import PublishedReport
from tillbook.report.run_log import RunLog, read_log
from tillbook.report.writers import Writer, write_csv_tables
from tillbook.schemas import TABLES, TRANSACTIONS
from tillbook.settings import DEFAULT_SETTINGS, WINTER_REVIEW_SETTINGS, Settings
from tillbook.sources.fingerprints import compute_fingerprints
from tillbook.storage.attempts import begin_attempt
from tillbook.storage.workspace import resolve_output_folder, run_concurrently
from tillbook.validation.accounts import Accounts
from tillbook.validation.review import build_review_tables

# Recovery scenario: a full report, a run that fails on an unknown store, then the regional review.
RECOVERY_TEST_SETTINGS = (
    DEFAULT_SETTINGS,
    replace(DEFAULT_SETTINGS, stores=("no such store",)),
    WINTER_REVIEW_SETTINGS,
)


@dataclass(frozen=True)
class ReportRun:
    """The result of a completed run: attempt number, subfolder, report and output paths."""

    attempt: int
    folder: str
    report: Report
    outputs: list[str]


def run_report(
    chain: Chain,
    output_dir: str | None = None,
    writers: Sequence[Writer] = (write_csv_tables, write_page),
) -> ReportRun:
    """Write the report outputs, fact tables, manifest and log for the chain's filtered data.

    Each table is validated once, in full. A filter that matches no sales is not an error. The folder
    may contain earlier attempts; the last completed one stays current until this one writes its manifest.
    """
    spark = chain.spark
    started_at = datetime.now(timezone.utc)
    input_paths = chain.input_paths()
    root = resolve_output_folder(spark, "report", output_dir)
    attempt, folder = begin_attempt(spark, root)

    with RunLog(spark, root, attempt) as log:
        *_, fingerprints = run_concurrently(
            spark,
            partial(_load_inputs, chain, log),
            partial(chain.keep, *TABLES),
            lambda: compute_fingerprints(spark, input_paths).collect(),
        )
        quality_results, kpis_and_cube = run_concurrently(
            spark,
            partial(_run_quality_checks, chain, log),
            partial(_compute_kpis_and_cube, chain, folder),
        )
        report = Report(
            spark, chain.settings, started_at, *quality_results, *kpis_and_cube
        )
        clean_count = report.accounts.rows(TRANSACTIONS).clean
        log.count("filter", TRANSACTIONS.name, clean_count, report.kpis.sale_lines)
        log.flush()

        paths_by_writer = run_concurrently(
            spark, *[partial(write, report, folder) for write in writers]
        )
        outputs = [path for paths in paths_by_writer for path in paths]
        row_counts = [counts._asdict() for counts in report.accounts.tables]
        write_manifest(
            chain,
            folder,
            started_at,
            fingerprints,
            outputs,
            folder,
            row_counts=row_counts,
        )
        log.note("write", f"Wrote {len(outputs)} outputs to {folder}", outputs=outputs)
    return ReportRun(attempt, folder, report, outputs)


def _load_inputs(chain: Chain, log: RunLog) -> None:
    counts = run_concurrently(
        chain.spark, *[partial(chain.raw_count, table) for table in TABLES]
    )
    for table, row_count in zip(TABLES, counts):
        log.count("load", table.name, row_count, row_count)
    log.flush()


def _run_quality_checks(
    chain: Chain, log: RunLog
) -> tuple[Accounts, dict[str, DataFrame]]:
    validation_counts = Accounts.of(chain)
    log.count_validation(validation_counts)
    log.flush()
    return validation_counts, build_review_tables(chain, validation_counts, TABLES)


def _compute_kpis_and_cube(chain: Chain, folder: str) -> tuple[Kpis, Cube]:
    chain.check_selection()
    facts = build_cube(chain, folder)
    return build_kpi_tables(facts, chain.settings), facts


def full_report_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the report as CSV, then read back each table and return its record count."""
    run = run_report(Chain(spark, data_dir, settings), output_dir, [write_csv_tables])
    return PublishedReport(spark, run.folder).record_counts()


def selected_report_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = WINTER_REVIEW_SETTINGS,
    output_dir: str | None = None,
    writers: Sequence[Writer] = (write_csv_tables,),
) -> DataFrame:
    """Write a report filtered by store, region and date, and return its summary metrics.

    `raw_rows` and `rejected_rows` still refer to the unfiltered input.
    """
    report = run_report(Chain(spark, data_dir, settings), output_dir, writers).report
    counts = {
        "turnover_weeks": report.facts["reconcile"].select("week").distinct().count(),
        "raw_rows": sum(table.raw for table in report.accounts.tables),
        "rejected_rows": sum(table.rejected for table in report.accounts.tables),
    }
    return (
        report.kpis["sales_by_store"]
        .agg(F.expr("count(*) AS stores"), *measure_aggs())
        .fillna(0, ["transactions", "units"])
        .select(
            "stores",
            *MEASURES,
            F.lit(report.kpis["possible_returns"].first().value).alias("return_value"),
            *[
                F.lit(count).cast("bigint").alias(name)
                for name, count in counts.items()
            ],
        )
    )


def run_event_log(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = WINTER_REVIEW_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a report and return the logged input and output row counts for each stage."""
    folder = resolve_output_folder(spark, "report", output_dir)
    run = run_report(Chain(spark, data_dir, settings), folder, [write_csv_tables])
    events = read_log(spark, folder).where(
        f"position IS NOT NULL AND attempt = {run.attempt}"
    )
    return events.select(
        "position", "stage", "subject", "rows_in", "rows_out", "message"
    )


def rerun_report_in_place(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    attempts: Sequence[Settings] = RECOVERY_TEST_SETTINGS,
) -> DataFrame:
    """Run several reports into one folder and summarise the current report after each attempt.

    An attempt that raises `TillbookError` is marked `failed` and leaves the current report
    unchanged. Attempts with the same rules reuse the validation results.
    """
    folder = resolve_output_folder(spark, "report", output_dir)
    summaries = []
    chain = Chain(spark, data_dir)
    for attempt, settings in enumerate(attempts, 1):
        try:
            chain = chain.with_settings(settings, fail_early=False)
            run_report(chain, folder, [write_csv_tables])
            status = "completed"
        except TillbookError:
            status = "failed"
        current_report = PublishedReport.current(spark, folder)
        event_count = read_log(spark, folder).where("position IS NOT NULL").count()
        table_stats = current_report.record_counts().join(
            current_report.revenues(), "output_name", "left"
        )
        summaries.append(
            table_stats.selectExpr(
                f"{attempt} AS attempt",
                f"'{status}' AS status",
                "*",
                f"{event_count}L AS logged_events",
            )
        )
    return union_by_name(summaries)
