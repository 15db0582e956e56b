"""Tests for streaming key conflict detection, which compares only stored rows with repeated IDs."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import create_data_dir, append_tables, sale
from tests.comparing import assert_same_rows, run_reference_sql, records, collect_tuples
from tillbook.operators import key_groups
from tillbook.schemas import TRANSACTIONS
from tillbook.storage.stored_table import StoredTable
from tillbook.streaming import runner
from tillbook.streaming.sales import stream_key_conflicts


@pytest.fixture
def large(spark, monkeypatch):
    """Return the session with the size threshold lowered so all but tiny tables count as large."""
    monkeypatch.setattr(key_groups, "LARGE_TABLE_BYTES", 6_000)
    return spark


def test_conflicts_are_detected_across_restarts_without_per_id_state(large, tmp_path):
    initial_rows = [
        *(sale(f"T{i}") for i in range(2_000)),
        sale("T1"),
        sale("T2", quantity="2"),
    ]
    data_dir = create_data_dir(tmp_path, pos_transactions=[*initial_rows, sale(None)])
    initial_conflicts_df = stream_key_conflicts(
        large, data_dir, output_dir=tmp_path / "out"
    )
    assert collect_tuples(initial_conflicts_df) == [("T2", 2, 2, 100, 200)]

    late_rows = [
        sale("T1", quantity="3"),
        sale("T2"),
        sale("T3"),
        sale("", quantity="2"),
    ]
    append_tables(data_dir, pos_transactions=late_rows)
    conflicts = records(
        stream_key_conflicts(large, data_dir, output_dir=tmp_path / "out")
    )

    assert {row["transaction_id"]: row["lines"] for row in conflicts} == {
        "": 2,
        "T1": 3,
        "T2": 3,
    }
    assert_same_rows(conflicts, run_reference_sql(data_dir, "stream_key_conflicts"))
    assert not list((tmp_path / "out").glob("checkpoints/*/state/*"))


def test_small_batch_is_compared_only_with_rows_sharing_its_keys(large, tmp_path):
    history_table = StoredTable(large, str(tmp_path))
    history_table.append(large.range(5_000).selectExpr("id % 4998 AS key"), 0)
    assert collect_tuples(runner.get_duplicate_candidates(history_table, ["key"])) == [
        (0,),
        (0,),
        (1,),
        (1,),
    ]

    for _ in range(2):
        history_table.append(large.range(7, 8).selectExpr("id AS key"), 1)
        assert collect_tuples(
            runner.get_duplicate_candidates(history_table, ["key"])
        ) == [(7,), (7,)]


def test_backlog_is_processed_in_bounded_number_of_micro_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_CORE", 1)
    data_dir = create_data_dir(tmp_path)
    for quantity in range(1, 13):
        append_tables(data_dir, pos_transactions=[sale(quantity=str(quantity))])

    conflicts_df = stream_key_conflicts(spark, data_dir, output_dir=tmp_path / "out")

    assert collect_tuples(conflicts_df) == [("T1", 12, 12, 100, 1_200)]
    assert 1 < len(list((tmp_path / "out").glob("checkpoints/*/commits/[0-9]*"))) <= 5


def test_checkpoint_without_stored_history_is_rejected(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, pos_transactions=[sale()])
    output_dir = str(tmp_path / "out")
    stream_df = runner.read_stream(
        spark, data_dir, TRANSACTIONS.name, TRANSACTIONS.text_schema
    )
    runner.upsert_aggregate(stream_df, output_dir, "key_conflicts", ["transaction_id"])
    append_tables(data_dir, pos_transactions=[sale(quantity="2")])

    with pytest.raises(StreamingQueryException, match="new output folder"):
        stream_key_conflicts(spark, data_dir, output_dir=output_dir)
