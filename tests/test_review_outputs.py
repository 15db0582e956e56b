"""Tests for the outputs that validation jobs write for manual review."""

from collections import Counter

from tests.builders import create_data_dir, sale, store
from tests.comparing import run_reference_sql, column, records, collect_tuples
from tillbook.validation.clean_tables import validate_stores, validate_transactions
from tillbook.validation.review import (
    quarantine_masters_and_stock,
    quarantine_review_sample,
    sample_per_rule,
)


def list_output_files(output_dir):
    return sorted(str(path.relative_to(output_dir)) for path in output_dir.glob("*/*"))


def test_rejected_and_flagged_rows_are_written(spark, tmp_path):
    rows = [sale("T1"), sale("T2", "2030-01-01"), sale("T3", quantity=" 0")]
    output_dir = tmp_path / "out"

    clean_df = validate_transactions(
        spark, create_data_dir(tmp_path, pos_transactions=rows), output_dir=output_dir
    )

    assert column(clean_df, "transaction_id") == ["T1", "T2"]
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine/pos_transactions")
    assert collect_tuples(quarantine_df, "quantity", "rule_id") == [
        (" 0", "TRANSACTIONS_QUANTITY_NOT_POSITIVE")
    ]
    issues_df = spark.read.parquet(f"{output_dir}/issues/pos_transactions")
    assert [str(day) for day in column(issues_df, "original_date")] == ["2030-01-01"]


def test_empty_tables_are_not_written(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, stores=[store(), store()])
    validate_stores(spark, data_dir, output_dir=tmp_path / "one")
    quarantine_masters_and_stock(spark, data_dir, output_dir=tmp_path / "all")
    assert (
        list_output_files(tmp_path / "one")
        == list_output_files(tmp_path / "all")
        == ["quarantine/stores"]
    )


def test_review_sample_takes_up_to_fifty_rows_per_rule(spark, sample_dir, tmp_path):
    def get_row_key(row):
        return row["rule_id"], row["transaction_id"], row["store_id"], row["article_id"]

    quarantine = run_reference_sql(sample_dir, "quarantine_transactions")
    sample = records(quarantine_review_sample(spark, sample_dir, output_dir=tmp_path))

    rule_counts = Counter(row["rule_id"] for row in quarantine)
    expected = [
        (rule_id, i + 1, count)
        for rule_id, count in rule_counts.items()
        for i in range(min(count, 50))
    ]
    actual = [(row["rule_id"], row["draw"], row["rule_rows"]) for row in sample]
    assert sorted(actual) == sorted(expected)
    assert Counter(map(get_row_key, sample)) <= Counter(map(get_row_key, quarantine))
    assert "reason" in spark.read.parquet(f"{tmp_path}/review_sample").columns


def test_duplicates_are_sampled_proportionally_and_deterministically(spark):
    df = spark.range(60_000).selectExpr(
        "id % 100 AS rule_id", "IF(id < 18000, -1, id) AS line"
    )

    sample = collect_tuples(sample_per_rule(df), "rule_id", "draw", "line")

    assert 0.27 < sum(line == -1 for *_, line in sample) / len(sample) < 0.33
    assert sample == collect_tuples(
        sample_per_rule(df.repartition(3)), "rule_id", "draw", "line"
    )
