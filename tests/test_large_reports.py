"""Tests that report steps avoid repeated scans and tiny tasks without changing the results."""

from tests.builders import create_data_dir, sale
from tests.comparing import assert_same_rows, records, collect_tuples
from tillbook.chain import Chain
from tillbook.functions import money
from tillbook.operators import key_groups
from tillbook.report import page_facts
from tillbook.schemas import TRANSACTIONS
from tillbook.validation import future_dates


def test_date_imputation_sources_are_reported_without_rescanning_raw_table(
    spark, awkward_dir, monkeypatch
):
    expected = records(Chain(spark, awkward_dir).ledger(TRANSACTIONS).issues())
    scanned_files = []
    original_fn = future_dates.with_greatest_before

    def record_input_files(df, *args):
        scanned_files.extend(df.inputFiles())
        return original_fn(df, *args)

    monkeypatch.setattr(future_dates, "with_greatest_before", record_input_files)
    issues_df = (
        Chain(spark, awkward_dir).keep(TRANSACTIONS).ledger(TRANSACTIONS).issues()
    )

    assert any("preceding transaction" in row["reason"] for row in expected)
    assert_same_rows(records(issues_df), expected)
    assert scanned_files and not any(awkward_dir in path for path in scanned_files)


def test_date_imputation_uses_rows_rejected_later_but_not_repaired_rows(
    spark, tmp_path
):
    rows = [
        sale("T1"),
        sale("T2", "2024-03-05", quantity="0"),
        sale("T3", quantity="many"),
    ]
    rows += [sale("T4", "2999-01-01"), sale("T5", "2999-01-01")]
    chain = Chain(spark, create_data_dir(tmp_path, pos_transactions=rows)).keep(
        TRANSACTIONS
    )

    reason = (
        "future date 2999-01-01 replaced with 2024-03-05, the date of the preceding"
    )
    assert collect_tuples(
        chain.ledger(TRANSACTIONS).issues(), "transaction_id", "reason"
    ) == [
        ("T4", f"{reason} transaction T2"),
        ("T5", f"{reason} transaction T2"),
    ]


def test_split_by_key_materializes_duplicates_and_counts_hot_key_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_groups, "LARGE_TABLE_BYTES", 0)
    spark.range(50_000).selectExpr("least(id, 100) AS key").write.parquet(
        f"{tmp_path}/rows"
    )

    duplicates_df, unique_df = key_groups.split_by_key(
        spark.read.parquet(f"{tmp_path}/rows"), ["key"]
    )

    assert collect_tuples(duplicates_df, "key", key_groups.LINE_COUNT_COL) == [
        (100, 1),
        (100, 49_899),
    ]
    assert unique_df.count() == 100
    assert not any(str(tmp_path) in path for path in duplicates_df.inputFiles())


def test_bulk_total_exactly_matches_decimal_total(spark):
    amount_exprs = [
        "(id * 7919 % 100003 - 50000) / 100 * 0.85D",
        "9.9e9 + id / 100",
        "-9.9e9 - id / 100",
        "IF(id < 5, 9.3e9, 0.01D)",
        "CASE id WHEN 0 THEN 1e300 WHEN 1 THEN 0.1D END",
        "IF(id = 0, 1e-12, 0)",
        "double(NULL)",
    ]
    df = spark.range(3_000).selectExpr(f"posexplode(array({', '.join(amount_exprs)}))")
    agg_exprs = [
        money.total("col").alias("decimal"),
        money.bulk_total("col").alias("bulk"),
    ]

    totals = df.groupBy("pos").agg(*agg_exprs).collect()

    assert len(totals) == len(amount_exprs) and all(
        row.bulk == row.decimal for row in totals
    )
    assert collect_tuples(df.limit(0).agg(*agg_exprs)) == [(0, 0)]


def test_file_listing_task_count_is_capped_at_default_parallelism(spark, tmp_path):
    sc = spark.sparkContext
    file_names = [f"{i}.txt" for i in range(300)]
    for file_name in file_names:
        (tmp_path / file_name).write_text("fact([]);\n")

    sc.setLocalProperty("spark.jobGroup.id", "listing")
    lines_df = page_facts.read_lines(spark.newSession(), str(tmp_path), *file_names)
    sc.setLocalProperty("spark.jobGroup.id", None)

    assert lines_df.count() == len(file_names)
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks <= sc.defaultParallelism
