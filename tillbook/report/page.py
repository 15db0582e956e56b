"""Write the report as an offline HTML page that can be filtered by store, region and date.

All tables are embedded in the page and render without JavaScript. The page script computes filtered
figures from fact data in a sibling folder, whose grain does not depend on the size of the chain.
"""

import json
from collections.abc import Iterable, Sequence
from html import escape
from importlib.resources import files as package_files
from string import Template

from tillbook.report import page_facts
from tillbook.report.contents import Report
from tillbook.report.page_tables import (
    FIELDS,
    NO_SALES_MESSAGE,
    SECTIONS,
    render_table_lines,
)
from tillbook.settings import Settings
from tillbook.storage import files
from tillbook.storage.workspace import new_scratch_path, run_concurrently
from tillbook.validation.accounts import Accounts, RowCounts, RuleCounts

PAGE_FILE = "report.html"


def write_page(report: Report, folder: str) -> list[str]:
    """Write `report.html` and, if there are sales, its fact data folder."""
    has_sales = report.kpis.sale_lines > 0
    staging_path = new_scratch_path(report.spark)
    scripts, tiles, _ = run_concurrently(
        report.spark,
        lambda: (
            page_facts.write_fact_scripts(report.facts, folder) if has_sales else []
        ),
        lambda: _render_tiles(report) if has_sales else f"<p>{NO_SALES_MESSAGE}</p>",
        lambda: render_table_lines(report.kpis).write.text(staging_path),
    )
    header, footer = _render_page_shell(report, tiles, scripts)
    files.merge_part_files(
        report.spark, files.join(folder, PAGE_FILE), header, staging_path, footer
    )
    return [PAGE_FILE, page_facts.FACT_FOLDER] if has_sales else [PAGE_FILE]


def _render_page_shell(report: Report, tiles: str, scripts: list[str]) -> list[str]:
    """Render the HTML that goes before and after the KPI tables."""
    assets = package_files("tillbook.report")
    options = {
        **report.settings.to_mapping(),
        "columns": page_facts.COLUMNS_BY_TABLE,
        "stores_per_block": page_facts.STORES_PER_BLOCK,
        "scripts": scripts,
        "fields": FIELDS,
        "sections": [section._asdict() for section in SECTIONS],
    }
    context = {
        "selection": escape(_describe_selection(report.settings)),
        "started_at": f"{report.started_at:%Y-%m-%d %H:%M} UTC",
        "tiles": tiles,
        "quality": _render_quality_totals(report.accounts),
        "row_counts": _render_table(report.accounts.tables, RowCounts._fields),
        **_render_findings(report.accounts.rules),
        # Escape "<" so that a value cannot close the enclosing script tag.
        "options": json.dumps(options).replace("<", r"\u003c"),
        "script": assets.joinpath("page.js").read_text(encoding="utf-8"),
    }
    template_parts = (
        assets.joinpath("page.html").read_text(encoding="utf-8").split("$rows\n")
    )
    return [Template(part).substitute(context) for part in template_parts]


def _describe_selection(settings: Settings) -> str:
    stores = ", ".join(settings.stores) or "All stores"
    regions = ", ".join(settings.regions) or "all regions"
    start = settings.date_from or "the first sale"
    end = settings.date_to or "the last"
    return f"{stores} in {regions}, from {start} to {end}"


def _render_tiles(report: Report) -> str:
    summary = report.kpis["summary"].first()
    returns = report.kpis["possible_returns"].first()
    margin_pct = summary.gross_margin_pct
    metrics = {
        "Revenue, TRY": f"{summary.revenue:,.0f}",
        "Gross margin, TRY": f"{summary.gross_margin:,.0f}",
        "Margin share": "n/a" if margin_pct is None else f"{margin_pct:,.2%}",
        "Sale lines": f"{summary.transactions:,}",
        "Units": f"{summary.units:,}",
        "Possible returns, TRY": f"{returns.value:,.0f}",
    }
    return "".join(
        f"<div><dt>{label}</dt><dd>{text}</dd></div>" for label, text in metrics.items()
    )


def _render_quality_totals(validation_counts: Accounts) -> str:
    records_by_metric = dict.fromkeys(["raw", "clean"], validation_counts.tables)
    records_by_metric |= dict.fromkeys(
        ["fixed", "rejected", "flagged"], validation_counts.rules
    )
    rows = [
        f'\n<tr class="quality"><td class="text member">{metric}</td>'
        f'<td class="count value">{sum(getattr(record, metric) for record in records):,}</td></tr>'
        for metric, records in records_by_metric.items()
    ]
    header = '<thead><tr><th>Rows</th><th class="count">Total</th></tr></thead>'
    return f"<table>{header}<tbody>{''.join(rows)}\n</tbody></table>"


def _render_findings(rules: Sequence[RuleCounts]) -> dict[str, str]:
    triggered_rules = [
        rule for rule in rules if rule.fixed or rule.rejected or rule.flagged
    ]
    return {
        "findings": _render_table(
            triggered_rules, ["rule_id", "description", "fixed", "rejected", "flagged"]
        ),
        "quiet_checks": str(len(rules) - len(triggered_rules)),
    }


def _render_table(
    records: Iterable[RuleCounts | RowCounts], columns: Sequence[str]
) -> str:
    """Render records as an HTML table whose last three columns are counts."""
    css_classes = ["text"] * (len(columns) - 3) + ["count"] * 3
    titles = [name.replace("_", " ").capitalize() for name in columns]
    header = "".join(
        f'<th class="{css_class}">{title}</th>'
        for css_class, title in zip(css_classes, titles)
    )
    rows = [
        "".join(_cell(getattr(record, name)) for name in columns) for record in records
    ]
    body = "".join(f"<tr>{cells}</tr>" for cells in rows)
    return f"<table><thead><tr>{header}</tr></thead><tbody>{body}</tbody></table>"


def _cell(value: int | str) -> str:
    if isinstance(value, int):
        return f'<td class="count">{value:,}</td>'
    return f"<td>{escape(value)}</td>"
