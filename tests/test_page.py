"""Tests for the HTML report.

The page must be complete without JavaScript, and client-side filtering must match a report run
with the same selection.
"""

import html
import json
import re
import shutil
import subprocess
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from tests.comparing import run_reference_sql, column, records, collect_tuples
from tillbook.chain import Chain
from tillbook.plans.report_run import run_report
from tillbook.report import page_facts
from tillbook.report.page import write_page
from tillbook.settings import DEFAULT_SETTINGS, WINTER_REVIEW_SETTINGS

requires_node = pytest.mark.skipif(
    not shutil.which("node"), reason="the page's script needs Node.js"
)


@pytest.fixture(scope="module")
def published(spark, awkward_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(page_facts, "STORES_PER_BLOCK", 2)
        return publish_report(spark, awkward_dir, DEFAULT_SETTINGS)


def publish_report(spark, data_dir, settings):
    run = run_report(Chain(spark, data_dir, settings), writers=[write_page])
    return Path(run.folder.removeprefix("file:"))


def read_report_html(report_dir):
    return (report_dir / "report.html").read_text(encoding="utf-8")


def render_selection(report_dir, settings):
    """Run the page's script with the selection in `settings` and return the rendered output."""
    harness_path = Path(__file__).with_name("page_harness.js")
    command = ["node", harness_path, report_dir, json.dumps(settings.to_mapping())]
    return json.loads(subprocess.check_output(command, timeout=60))


def cells(markup):
    """Return a flat list of the section name and value of each KPI table cell, in order."""
    parsed_cells = []
    for section, row in re.findall(
        r'<tr class="(?!quality)(\w+)">(.*?)</tr>', markup, re.DOTALL
    ):
        for css_class, text in re.findall(r'<td class="(\w+)[^>]*>([^<]*)', row):
            is_text = css_class == "text" or text == "n/a"
            parsed_cells += [
                section,
                html.unescape(text) if is_text else float(re.sub("[,%]", "", text)),
            ]
    return parsed_cells


def assert_matches_report(rendered, report_dir):
    # Allow a tolerance because Spark and JavaScript may round ties differently.
    assert cells(rendered["sections"]) == [
        cell if isinstance(cell, str) else pytest.approx(cell, rel=1e-9, abs=0.011)
        for cell in cells(read_report_html(report_dir))
    ]
    assert rendered["tiles"] in read_report_html(report_dir)


def test_page_works_offline_and_escapes_closing_script_tags(published):
    page = read_report_html(published)
    assert "http" not in page
    assert page.count("</script>") == page.count("<script") == 2
    assert "TRANSACTIONS_KEY_CONFLICT" in page


@requires_node
def test_unfiltered_render_matches_static_page(published):
    assert_matches_report(render_selection(published, DEFAULT_SETTINGS), published)


@requires_node
def test_region_filter_applies_to_kpis_and_store_options(spark, published, awkward_dir):
    rendered = render_selection(published, WINTER_REVIEW_SETTINGS)
    assert_matches_report(
        rendered, publish_report(spark, awkward_dir, WINTER_REVIEW_SETTINGS)
    )
    assert rendered["offered"] == column(
        Chain(spark, awkward_dir, WINTER_REVIEW_SETTINGS).stores, "store_id"
    )


@requires_node
def test_store_and_date_filter_recomputes_rankings_and_loads_few_files(
    spark, published, awkward_dir
):
    busiest_store_week = max(
        run_reference_sql(awkward_dir, "sales_vs_inventory"),
        key=lambda row: (bool(row["store_id"]), row["transaction_units"]),
    )
    start_date = busiest_store_week["week"]
    settings = replace(
        DEFAULT_SETTINGS,
        stores=[busiest_store_week["store_id"]],
        date_from=start_date,
        date_to=start_date + timedelta(13),
    )

    rendered = render_selection(published, settings)

    assert_matches_report(rendered, publish_report(spark, awkward_dir, settings))
    assert {"top_by_revenue", "turnover"} <= set(cells(rendered["sections"]))
    assert (
        len({path.split("/")[2] for path in rendered["loaded"]}) == 1
        and len(rendered["loaded"]) <= 2
    )
