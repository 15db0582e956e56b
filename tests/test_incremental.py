"""Tests that incremental jobs match a full revalidation and are idempotent."""

from datetime import date, datetime

import pytest

from tests.builders import create_data_dir, sale, till_file
from tests.comparing import (
    assert_same_rows,
    run_reference_sql,
    column,
    records,
    run_sql,
    collect_tuples,
)
from tests.plain_csv import reference_parse_till_file
from tillbook.incremental.article_updates import upsert_article_master
from tillbook.incremental.corrections import replay_corrections
from tillbook.incremental.late_files import (
    merge_late_sales,
    refresh_facts_incrementally,
)
from tillbook.storage.stored_table import StoredTable

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "empty_dir"]
)


def copy_with_transactions(data_dir, parent_dir, transactions):
    """Create a data directory with the master data of `data_dir` and the given transactions."""
    master_tables = {
        name: run_sql(data_dir, f"FROM {name}") for name in ("stores", "articles")
    }
    return create_data_dir(parent_dir, pos_transactions=transactions, **master_tables)


def copy_with_late_files(data_dir, parent_dir):
    csv_texts = [
        file_row["csv_text"] for file_row in run_sql(data_dir, "FROM till_files")
    ]
    late_rows = [
        row for text in csv_texts for row in reference_parse_till_file(text)[1]
    ]
    return copy_with_transactions(
        data_dir, parent_dir, run_sql(data_dir, "FROM pos_transactions") + late_rows
    )


def get_clean_rows_by_id(data_dir):
    return {
        row["transaction_id"]: row
        for row in run_reference_sql(data_dir, "validate_transactions")
    }


@parametrize_datasets
def test_incremental_refresh_matches_full_rebuild(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    merged_dir = copy_with_late_files(data_dir, tmp_path)
    before = get_clean_rows_by_id(data_dir)
    after = get_clean_rows_by_id(merged_dir)
    changed_store_days = {
        (row["store_id"], row["sale_date"])
        for key, row in [*before.items(), *after.items()]
        if before.get(key) != after.get(key)
    }
    expected = [
        fact | {"refreshed": (fact["store_id"], fact["day"]) in changed_store_days}
        for fact in run_reference_sql(merged_dir, "facts_sales")
    ]
    assert_same_rows(records(refresh_facts_incrementally(spark, data_dir)), expected)


def test_replay_corrections_is_idempotent(spark, tmp_path):
    review_fields = {
        "correction_id": 1,
        "reviewed_at": datetime(2024, 4, 1),
        "decision": "replace",
    }
    corrections = [
        sale(quantity="2") | review_fields,
        sale() | review_fields | {"correction_id": 2, "decision": "maybe"},
    ]
    data_dir = create_data_dir(
        tmp_path,
        pos_transactions=[sale(quantity="x")],
        transaction_corrections=corrections,
    )
    output_dir = tmp_path / "out"

    assert collect_tuples(
        replay_corrections(spark, data_dir, output_dir=output_dir)
    ) == [("S1", "2024-03", 0, 1, 1, 0, 200)]
    assert collect_tuples(
        replay_corrections(spark, data_dir, output_dir=output_dir)
    ) == [("S1", "2024-03", 1, 1, 1, 200, 200)]
    quarantine_table = StoredTable(
        spark, f"{output_dir}/quarantine/transaction_corrections", ["correction_id"]
    )
    assert column(quarantine_table.read(), "decision") == ["maybe"]


def test_reprocessing_ingested_file_does_not_restore_voided_transaction(
    spark, tmp_path
):
    void_correction = {
        "correction_id": 1,
        "reviewed_at": datetime(2024, 4, 1),
        "decision": "void",
    }
    data_dir = create_data_dir(
        tmp_path,
        till_files=[till_file(1, [sale("T1"), sale("T2")])],
        transaction_corrections=[void_correction | {"transaction_id": "T2"}],
    )
    merge_late_sales(spark, data_dir, output_dir=tmp_path)
    replay_corrections(spark, data_dir, output_dir=tmp_path)
    assert column(
        merge_late_sales(spark, data_dir, output_dir=tmp_path), "transaction_id"
    ) == ["T1"]


def test_late_arriving_article_update_is_applied_in_event_time_order(spark, tmp_path):
    def make_update(update_id, day, purchase_price, **overrides):
        prices = {"purchase_price": purchase_price, "recommended_selling_price": "90"}
        return {
            "update_id": update_id,
            "changed_at": datetime(2024, 3, day),
            "article_id": "A1",
            **prices,
            **overrides,
        }

    def run_upsert(batch_name, updates):
        master_df = upsert_article_master(
            spark,
            create_data_dir(tmp_path / batch_name, article_updates=updates),
            output_dir=tmp_path,
        )
        return collect_tuples(
            master_df,
            "article_name",
            "brand",
            "purchase_price",
            "updates",
            "last_update_id",
        )

    newer = make_update(1, 9, "70", brand="New")
    older = make_update(2, 5, "65", brand="Old", article_name="Tea")
    assert run_upsert("first", [newer, make_update(3, 20, "0")]) == [
        ("Green Tea", "New", 70, 1, 1)
    ]
    assert run_upsert("second", [older]) == [("Tea", "New", 70, 2, 1)]
    assert run_upsert("again", [older, newer, newer]) == [("Tea", "New", 70, 2, 1)]
    quarantine_table = StoredTable(
        spark, f"{tmp_path}/quarantine/article_updates", ["update_id"]
    )
    assert column(quarantine_table.read(), "reason") == [
        "purchase_price must be a number above 0, got '0'"
    ]
