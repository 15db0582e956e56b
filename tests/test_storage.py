"""Tests for stored tables and the shared working directory."""

import gc
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.comparing import collect_tuples
from tillbook.errors import InputError, SettingsError
from tillbook.operators.sizing import stored_within
from tillbook.storage import stored_table
from tillbook.storage.stored_table import Partitioning, StoredTable
from tillbook.storage.workspace import materialize, get_shared_folder


def pairs(spark, rows):
    schema = pa.schema([("key", pa.string()), ("value", pa.int64())])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_upserts_replace_rows_by_key_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_PENDING_UPSERTS", 3)
    rng = random.Random(5)
    keys = ["a", "b", "c", "", None]
    table, expected = StoredTable(spark, str(tmp_path), ["key"]), []
    for batch_index in range(7):
        rows = [(rng.choice(keys), 10 * batch_index + i) for i in range(3)]
        deleted_key = rng.choice(keys)
        affected_keys = {deleted_key, *(key for key, _ in rows)}
        expected = [row for row in expected if row[0] not in affected_keys] + rows

        table.upsert(pairs(spark, rows), cleared=pairs(spark, [(deleted_key, 0)]))

        assert collect_tuples(table.read(), "value", "key") == [
            (value, key) for key, value in expected
        ]
    assert table.superseded_folders()


def test_small_upserts_do_not_rewrite_unaffected_partitions(spark, tmp_path):
    table = StoredTable(
        spark, f"{tmp_path}/a [b]", ["key"], Partitioning("initial", "left(key, 1)")
    )
    table.replace(pairs(spark, [("a1", 0), ("a2", 0), ("b1", 0)]))
    affected_dir, unaffected_dir = table.live_folders()["data"]
    for value in range(20):
        table.upsert(pairs(spark, [("a1", value)]))

    live_dirs = table.live_folders()
    assert (
        unaffected_dir in live_dirs["data"]
        and affected_dir in table.superseded_folders()
    )
    assert len(live_dirs["changes"]) == 4
    assert collect_tuples(table.read()) == [("a1", 19), ("a2", 0), ("b1", 0)]
    assert collect_tuples(table.read(near=pairs(spark, [("b7", 0)]))) == [("b1", 0)]


def test_materialized_result_is_deleted_only_when_unreferenced(spark):
    def get_storage_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    derived_df = materialize(spark.range(3)).where("id > 0")
    unused_dir = get_storage_dir(materialize(spark.range(3)))
    for _ in range(10):
        gc.collect()
        spark._jvm.System.gc()
        materialize(spark.range(1))
        if not unused_dir.exists():
            break
    assert not unused_dir.exists() and collect_tuples(derived_df) == [(1,), (2,)]


def test_small_table_with_many_files_is_within_size_limit(spark, tmp_path):
    spark.range(300).coalesce(1).write.option("maxRecordsPerFile", 1).parquet(
        f"{tmp_path}/rows"
    )
    assert stored_within(spark.read.parquet(f"{tmp_path}/rows"), 2**20)


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    first_df = table.replace(pairs(spark, [("a", 1)]))
    second_df = table.replace(pairs(spark, [("b", 2)]))
    assert (collect_tuples(first_df), collect_tuples(second_df)) == (
        [("a", 1)],
        [("b", 2)],
    )


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.append(pairs(spark, [("a", batch_id)]), batch_id)
    assert collect_tuples(table.read()) == [("a", 0), ("a", 1)]


def test_write_failure_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*args):
        raise OSError("lost the cluster")

    table = StoredTable(spark, str(tmp_path), ["key"])
    table.replace(pairs(spark, [("a", 1)]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(stored_table.files, "write_json", fail_commit)
        table.upsert(pairs(spark, [("a", 2)]))
    table.upsert(pairs(spark, [("b", 3)]))
    assert collect_tuples(table.read()) == [("a", 1), ("b", 3)]


def test_reading_missing_table_raises_error_with_its_name(spark, tmp_path):
    with pytest.raises(InputError, match=tmp_path.name):
        StoredTable(spark, str(tmp_path)).read()


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///work")) == "hdfs:///work"
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", None))
