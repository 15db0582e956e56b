"""Tests that streams match batch results regardless of arrival order, restarts and failures."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_chain import generate_edge_case_tables
from tests.builders import article, create_data_dir, append_tables, store
from tests.comparing import (
    assert_same_rows,
    run_reference_sql,
    column,
    records,
    run_sql,
)
from tests.plain_csv import reference_parse_till_file
from tests.test_parsing import reference_parse_date
from tillbook.catalog import JOBS
from tillbook.sql_definitions import list_definition_names
from tillbook.storage import files
from tillbook.storage.stored_table import StoredTable
from tillbook.streaming.file_intake import stream_file_intake

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


def split_into_batches(rows, num_batches):
    shuffled = random.Random(6).sample(rows, len(rows))
    return [shuffled[start::num_batches] for start in range(num_batches)]


def crash_after_first_commit(monkeypatch, run_stream):
    """Run a stream and fail it between the first table commit and the checkpoint commit."""
    commit = files.write_json

    def commit_then_fail(*args):
        commit(*args)
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_json", commit_then_fail)
        run_stream()


@pytest.mark.parametrize(
    "name", [name for name in STREAMING_JOBS if name in list_definition_names()]
)
def test_stream_recovers_after_restart_and_failure(spark, tmp_path, monkeypatch, name):
    tables = generate_edge_case_tables()
    sales = split_into_batches(tables["pos_transactions"], 3)
    inventory = split_into_batches(tables["inventory"], 3)
    data_dir = create_data_dir(
        tmp_path, **tables | {"pos_transactions": sales[0], "inventory": inventory[0]}
    )

    def run_stream():
        return JOBS[name](spark, data_dir, output_dir=tmp_path / "out")

    run_stream()
    append_tables(data_dir, pos_transactions=sales[1], inventory=inventory[1])
    crash_after_first_commit(monkeypatch, run_stream)
    append_tables(data_dir, pos_transactions=sales[2], inventory=inventory[2])

    assert_same_rows(records(run_stream()), run_reference_sql(data_dir, name))


def reference_ingestion_counts(till_files):
    counts_by_day = defaultdict(Counter)
    for till_file in till_files:
        received_day = till_file["received_at"].date()
        status, rows = reference_parse_till_file(till_file["csv_text"])
        sale_dates = [reference_parse_date(row["sale_date"]) for row in rows]
        counts_by_day[received_day].update(
            files=1,
            refused_files=int(status != "ok"),
            records=len(rows),
            undated_records=sale_dates.count(None),
            late_records=sum(
                (received_day - day).days > 7 for day in sale_dates if day
            ),
        )
    return [{"received_day": day, **counts} for day, counts in counts_by_day.items()]


def test_ingestion_report_matches_reference_counts(spark, sample_dir):
    expected = reference_ingestion_counts(run_sql(sample_dir, "FROM till_files"))
    assert_same_rows(records(stream_file_intake(spark, sample_dir)), expected)


def test_each_file_is_ingested_exactly_once(spark, tmp_path, monkeypatch):
    till_files = generate_edge_case_tables()["till_files"]
    output_dir = tmp_path / "out"
    data_dir = create_data_dir(tmp_path, till_files=till_files[:9])
    stream_file_intake(spark, data_dir, output_dir)
    append_tables(data_dir, till_files=till_files[5:])
    crash_after_first_commit(
        monkeypatch, lambda: stream_file_intake(spark, data_dir, output_dir)
    )

    expected = reference_ingestion_counts(till_files)
    assert_same_rows(records(stream_file_intake(spark, data_dir, output_dir)), expected)
    for table, count_column in (("raw", "records"), ("quarantine", "refused_files")):
        stored_df = StoredTable(spark, f"{output_dir}/{table}/till_files").read()
        assert stored_df.count() == sum(row[count_column] for row in expected)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, name):
    append_tables(tmp_path, stores=[store()], articles=[article()])
    for table in ("pos_transactions", "inventory", "till_files"):
        (tmp_path / f"{table}.parquet").mkdir()
    assert records(JOBS[name](spark, tmp_path)) == []
