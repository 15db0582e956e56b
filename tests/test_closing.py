"""Tests that facts match a full rebuild after late files, master data updates and a close."""

from datetime import datetime
from pathlib import Path

from tests.builders import (
    article,
    create_data_dir,
    append_tables,
    sale,
    snapshot,
    till_file,
)
from tests.comparing import column, records, run_sql, collect_tuples
from tillbook.incremental.late_files import refresh_all_facts
from tillbook.plans.closing import close_with_all_feeds
from tillbook.report.published import PublishedReport
from tillbook.schemas import TABLES

SQL_DEFINITION_NAMES = {
    "sales": "facts_sales",
    "returns": "facts_returns",
    "reconcile": "sales_vs_inventory",
    "periods_by_day": "facts_periods",
    "inventory": "facts_inventory_weeks",
}


def copy_input_tables(data_dir, parent_dir, **overrides):
    """Copy the input tables of a data directory, replacing those given in `overrides`."""
    source_tables = {
        table.name: run_sql(data_dir, f"FROM {table.name}") for table in TABLES
    }
    return create_data_dir(parent_dir, **source_tables | overrides)


def test_refresh_reports_change_type_for_each_fact_row(spark, tmp_path):
    return_row = sale("T2", quantity="-1")
    data_dir = create_data_dir(
        tmp_path,
        pos_transactions=[sale("T1"), return_row, sale("T5", "2024-03-20")],
        inventory=[snapshot()],
        till_files=[till_file(1, [sale("T1", quantity="2"), return_row])],
        recent_till_files=[
            till_file(1, [sale("T3", quantity="-2"), sale("T6", "2024-04-01")])
        ],
    )

    def refresh():
        facts_df = refresh_all_facts(spark, data_dir, output_dir=tmp_path / "out")
        return collect_tuples(
            facts_df.selectExpr(
                "fact_table", "string(day)", "coalesce(units, difference)", "change"
            )
        )

    expected = [
        ("periods_by_day", "2024-03-20", None, "unchanged"),
        ("periods_by_day", "2024-04-01", None, "inserted"),
        ("reconcile", None, -3, "updated"),
        ("returns", "2024-03-04", 3, "updated"),
        ("sales", "2024-03-20", 1, "unchanged"),
        ("sales", "2024-04-01", 1, "inserted"),
    ]
    assert refresh() == expected
    assert refresh() == [(*row[:3], "unchanged") for row in expected]


def test_successive_closes_are_independent_of_feed_arrival_order(spark, tmp_path):
    def make_correction(correction_id, day, decision, row):
        return row | {
            "correction_id": correction_id,
            "reviewed_at": datetime(2024, 4, day),
            "decision": decision,
        }

    def make_update(update_id, day, row):
        return row | {"update_id": update_id, "changed_at": datetime(2024, 3, day)}

    transactions = [sale("T1"), sale("T2", article_id="A2")]
    first_batch = {
        "transaction_corrections": [
            make_correction(1, 9, "replace", sale("T1", quantity="5")),
            make_correction(2, 9, "void", sale("T3")),
        ],
        "article_updates": [make_update(1, 9, article("A1", purchase_price="80"))],
    }
    second_batch = {
        "till_files": [till_file(1, [sale("T3"), sale("T4", "2024-04-02")])],
        "transaction_corrections": [
            make_correction(3, 1, "replace", sale("T1", quantity="2"))
        ],
        "article_updates": [
            make_update(2, 1, article("A1", purchase_price="1")),
            make_update(3, 1, article("A2", category=None)),
        ],
    }
    output_dir = tmp_path / "out"
    for name, feeds in (("first", first_batch), ("second", second_batch)):
        data_dir = create_data_dir(
            tmp_path / name, pos_transactions=transactions, **feeds
        )
        metrics_df = close_with_all_feeds(spark, data_dir, output_dir=output_dir)

    expected = [
        ("S1", "2024-03", "", 1, 1, 100, 60, 40, 0.4),
        ("S1", "2024-03", "Drinks", 1, 5, 500, 400, 100, 0.2),
        ("S1", "2024-04", "Drinks", 1, 1, 100, 80, 20, 0.2),
    ]
    assert collect_tuples(metrics_df) == expected
    assert (
        collect_tuples(
            close_with_all_feeds(
                spark, append_tables(data_dir, **first_batch), output_dir=output_dir
            )
        )
        == expected
    )
    report = PublishedReport.current(spark, output_dir / "closings")
    assert column(report.table("kpis/summary"), "revenue") == ["700.0"]
    assert report.manifest["feeds"] == [
        "till_files",
        "transaction_corrections",
        "article_updates",
    ]
