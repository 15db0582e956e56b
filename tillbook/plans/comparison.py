"""Compare two reports to find restated KPIs and data quality counts."""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import REISSUED_MASTERS, Chain
from tillbook.kpis.sales import MEASURES
from tillbook.operators.stacking import union_by_name
from tillbook.plans.report_run import run_report
from tillbook.report.published import PublishedReport
from tillbook.report.writers import write_csv_tables
from tillbook.schemas import Table
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.storage import files
from tillbook.storage.attempts import begin_attempt
from tillbook.storage.workspace import resolve_output_folder, save, run_concurrently

DIFFERENCES_FILE = "manifest_differences.json"

# A value counts as changed if the difference exceeds both tolerances.
ABSOLUTE_TOLERANCE = 1e-5
RELATIVE_TOLERANCE = 1e-9

# Tables to compare: name -> (dimension member column, period column, measure columns).
_COMPARISON_SPECS = {
    "data_quality": ("rule_id", None, ("fixed", "rejected", "flagged")),
    "row_counts": ("table_name", None, ("raw", "clean", "rejected")),
    "kpis/summary": (None, None, MEASURES),
    "kpis/sales_by_store": ("store_id", None, MEASURES),
    "kpis/sales_by_category": ("category", None, MEASURES),
    **{
        f"kpis/sales_by_{grain}": (None, grain, MEASURES)
        for grain in ("month", "week", "day")
    },
    "kpis/inventory_turnover_by_store": (
        "store_id",
        None,
        ("weeks", "cogs", "avg_inventory_value", "turnover"),
    ),
    "kpis/sales_vs_inventory": (
        "store_id",
        "week",
        ("articles", "inventory_sold_qty", "transaction_units", "difference"),
    ),
    "kpis/possible_returns": (None, None, ("transactions", "units", "value")),
}
_KEY_COLUMNS = ("output_name", "member", "period", "measure")
_CHANGE_TYPE_SQL = f"""CASE
    WHEN NOT any(NOT is_after) THEN 'added'
    WHEN NOT any(is_after) THEN 'dropped'
    WHEN count(value) = 1 THEN 'changed'
    WHEN min(value) < max(value) AND max(value) - min(value)
        > greatest({ABSOLUTE_TOLERANCE}, {RELATIVE_TOLERANCE} * max(abs(value))) THEN 'changed'
    ELSE 'unchanged'
END AS change"""


def compare_reports(before: PublishedReport, after: PublishedReport) -> DataFrame:
    """Return the old value, new value and `change` type for each measure of every row in either report."""
    unpivot_tasks = [
        partial(_unpivot_measures, report, name, is_after)
        for report, is_after in ((before, False), (after, True))
        for name in report.table_names
        if name in _COMPARISON_SPECS
    ]
    return (
        union_by_name(run_concurrently(before.spark, *unpivot_tasks))
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.expr("max(IF(is_after, NULL, value)) AS value_before"),
            F.expr("max(IF(is_after, value, NULL)) AS value_after"),
            F.expr(_CHANGE_TYPE_SQL),
        )
    )


def _unpivot_measures(report: PublishedReport, name: str, is_after: bool) -> DataFrame:
    member_col, period_col, measures = _COMPARISON_SPECS[name]
    stack_args = ", ".join(
        f"'{measure}', try_cast({measure} AS DOUBLE)" for measure in measures
    )
    return report.table(name).selectExpr(
        f"'{name}' AS output_name",
        f"string({member_col or 'NULL'}) AS member",
        f"string({period_col or 'NULL'}) AS period",
        f"stack({len(measures)}, {stack_args}) AS (measure, value)",
        f"{is_after} AS is_after",
    )


def manifest_differences(
    before: PublishedReport, after: PublishedReport
) -> dict[str, dict]:
    """Return the `settings` and per-table `inputs` digests that differ between two reports."""

    def extract_metadata(report: PublishedReport) -> dict[str, dict]:
        digests = defaultdict(list)
        for entry in sorted(
            report.manifest["input_files"], key=lambda entry: entry["sha256"]
        ):
            digests[entry["table_name"]].append(entry["sha256"])
        return {"settings": report.manifest["settings"], "inputs": digests}

    old = extract_metadata(before)
    new = extract_metadata(after)
    return {
        section: {
            name: {"before": old[section].get(name), "after": new[section].get(name)}
            for name in sorted({*old[section], *new[section]})
            if old[section].get(name) != new[section].get(name)
        }
        for section in old
    }


def compare_report_runs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    substitutes: Mapping[Table, str] = REISSUED_MASTERS,
) -> DataFrame:
    """Run the report on the original and the reissued master data, and write the comparison."""
    folder = resolve_output_folder(spark, "comparison", output_dir)
    chain = Chain(spark, data_dir, settings)

    def publish(name: str, source: Chain) -> PublishedReport:
        run = run_report(source, files.join(folder, name), [write_csv_tables])
        return PublishedReport(spark, run.folder)

    reports = run_concurrently(
        spark,
        partial(publish, "before", chain),
        partial(publish, "after", chain.keep_beside(substitutes)),
    )
    _, attempt_dir = begin_attempt(spark, files.join(folder, "comparison"))
    comparison = save(
        compare_reports(*reports), files.join(attempt_dir, "figures.parquet")
    )
    files.write_json(
        spark, files.join(attempt_dir, DIFFERENCES_FILE), manifest_differences(*reports)
    )
    return comparison
