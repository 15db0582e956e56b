"""Tests that a backfill resumes after interruption and reprocesses only what has changed."""

from dataclasses import replace

import pytest

from tests.builders import create_data_dir, append_tables, sale
from tests.comparing import column, collect_tuples
from tillbook.chain import Chain
from tillbook.plans import backfill
from tillbook.plans.backfill import backfill_months, read_monthly_reports
from tillbook.settings import DEFAULT_SETTINGS

MONTHS = ["2024-01", "2024-02", "2024-03"]


@pytest.fixture
def folder(tmp_path):
    sales = [sale(f"T{i}0", f"{month}-15") for i, month in enumerate(MONTHS)]
    return create_data_dir(tmp_path, pos_transactions=sales)


def test_resume_replaces_partially_written_month_without_revalidating(
    spark, folder, tmp_path, monkeypatch
):
    output_dir = f"{tmp_path}/out"
    original_write_json = backfill.files.write_json

    def fail_on_february(spark, path, value):
        if "2024-02" in path:
            raise OSError("lost the cluster")
        original_write_json(spark, path, value)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(backfill.files, "write_json", fail_on_february)
        backfill_months(Chain(spark, folder), output_dir)
    assert column(read_monthly_reports(spark, output_dir), "month") == MONTHS[:1]

    monkeypatch.delattr(backfill, "monthly_store_figures")
    assert backfill_months(Chain(spark, folder), output_dir) == MONTHS[1:]
    assert backfill_months(Chain(spark, folder), output_dir) == []
    reports_df = read_monthly_reports(spark, output_dir)
    assert collect_tuples(reports_df, "month", "attempt") == list(
        zip(MONTHS, [1, 2, 2])
    )


def test_changed_input_or_settings_invalidate_completed_months(spark, folder, tmp_path):
    output_dir = f"{tmp_path}/out"
    backfill_months(Chain(spark, folder), output_dir)

    # Add a February sale and a conflicting duplicate that invalidates the only March sale.
    append_tables(
        folder, pos_transactions=[sale("T11", "2024-02-16"), sale("T20", "2024-03-16")]
    )

    assert backfill_months(Chain(spark, folder), output_dir) == ["2024-02"]
    reports_df = read_monthly_reports(spark, output_dir)
    assert collect_tuples(reports_df, "month", "transactions") == list(
        zip(MONTHS, [1, 2])
    )
    assert (
        backfill_months(
            Chain(spark, folder, replace(DEFAULT_SETTINGS, top_n=3)), output_dir
        )
        == MONTHS[:2]
    )
