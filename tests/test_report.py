"""Tests for report outputs, the run manifest and log, reruns and run comparisons."""

import csv
import hashlib
import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import article, create_data_dir, sale, snapshot, store
from tests.comparing import (
    assert_same_rows,
    run_reference_sql,
    column,
    records,
    run_sql,
    collect_tuples,
)
from tillbook.chain import Chain
from tillbook.errors import InputError
from tillbook.facts.cube import fact_cube_build, load_cube
from tillbook.facts.encoding import encode
from tillbook.plans.comparison import compare_report_runs
from tillbook.plans.report_run import full_report_run, rerun_report_in_place, run_report
from tillbook.report.published import PublishedReport
from tillbook.report.run_log import read_log
from tillbook.report.writers import WRITERS
from tillbook.settings import DEFAULT_SETTINGS, WINTER_REVIEW_SETTINGS, Settings


@pytest.fixture(scope="module")
def full_run(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("report")
    return run_report(
        Chain(spark, awkward_dir), str(output_dir), list(WRITERS.values())
    )


@pytest.fixture(scope="module")
def regional_run(spark, awkward_dir):
    return run_report(Chain(spark, awkward_dir, WINTER_REVIEW_SETTINGS), writers=[])


def test_csv_tables_can_be_read_by_other_tools(full_run, awkward_dir):
    written_rows = []
    for part_file in Path(full_run.folder, "quarantine/pos_transactions.csv").glob(
        "part-*"
    ):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            written_rows += csv.DictReader(csv_file)
    assert_same_rows(
        run_reference_sql(awkward_dir, "quarantine_transactions"), written_rows
    )


@pytest.mark.parametrize(
    ("table", "definition"),
    [
        ("summary", "sales_summary"),
        ("sales_by_store", "sales_by_store"),
        ("sales_by_category", "sales_by_category"),
        ("inventory_turnover_by_store", "inventory_turnover_by_store"),
        ("sales_vs_inventory", "sales_vs_inventory"),
        ("possible_returns", "possible_returns"),
    ],
)
def test_written_kpis_match_reference_sql(
    spark, full_run, awkward_dir, table, definition
):
    written_df = spark.read.parquet(f"{full_run.folder}/kpis/{table}.parquet")
    assert_same_rows(records(written_df), run_reference_sql(awkward_dir, definition))


def test_rankings_and_trends_are_sorted_by_rank_and_period(full_run, awkward_dir):
    kpis = full_run.report.kpis
    rankings = sorted(
        run_reference_sql(awkward_dir, "article_rankings"), key=lambda row: row["rank"]
    )
    for name in {row["list_name"] for row in rankings}:
        expected = [row["article_id"] for row in rankings if row["list_name"] == name]
        assert [row["article_id"] for row in records(kpis[name])] == expected
    periods = run_reference_sql(awkward_dir, "sales_by_period")
    for grain in ("day", "week", "month"):
        expected = sorted(
            (row["period"], row["units"]) for row in periods if row["grain"] == grain
        )
        trend = records(kpis[f"sales_by_{grain}"])
        assert [(row[grain], row["units"]) for row in trend] == expected


def test_manifest_records_everything_needed_to_reproduce_run(full_run, awkward_dir):
    manifest = json.loads(Path(full_run.folder, "run_manifest.json").read_text())
    settings = manifest["settings"]
    assert (settings.pop("data_dir"), settings.pop("output_dir")) == (
        awkward_dir,
        full_run.folder,
    )
    assert Settings.from_mapping(settings) == DEFAULT_SETTINGS
    assert_same_rows(
        manifest["row_counts"], run_reference_sql(awkward_dir, "row_counts")
    )
    assert len(manifest["input_files"]) == 4
    for entry in manifest["input_files"]:
        content = Path(entry["path"].removeprefix("file:")).read_bytes()
        assert (entry["size_bytes"], entry["sha256"]) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )


def test_log_has_one_flat_json_object_per_event(full_run):
    part_files = Path(full_run.folder).parent.glob("run.log.jsonl/part-*")
    events = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    assert all({"timestamp", "level", "message"} <= set(event) for event in events)
    rule_events = [event for event in events if event["stage"] == "validate"]
    assert len(rule_events) == 38
    assert all(
        event["rejected"] == event["rows_in"] - event["rows_out"]
        for event in rule_events
    )


def test_report_filters_do_not_change_data_quality_metrics(full_run, regional_run):
    assert regional_run.report.accounts == full_run.report.accounts


def test_manifest_paths_expose_each_fact_row_once_to_other_tools(
    spark, full_run, awkward_dir
):
    fact_dirs = PublishedReport(spark, full_run.folder).manifest["facts"]["sales"][
        "data"
    ]
    actual = run_sql(
        awkward_dir, f"FROM read_parquet({[f'{path}/*.parquet' for path in fact_dirs]})"
    )
    assert_same_rows(actual, run_reference_sql(awkward_dir, "facts_sales"))


def test_failed_run_keeps_log_and_can_be_retried_in_place(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, pos_transactions=[sale()])
    output_dir = f"{tmp_path}/out"

    def failing_writer(report, report_dir):
        raise OSError(f"disk full after {read_log(spark, output_dir).count()} events")

    with pytest.raises(OSError):
        run_report(Chain(spark, data_dir), output_dir, [failing_writer])
    errors_df = read_log(spark, output_dir).where("level = 'ERROR'")
    assert column(errors_df, "message") == [
        "The run stopped: disk full after 43 events"
    ]
    with pytest.raises(InputError, match="no finished report"):
        PublishedReport.current(spark, output_dir)

    full_report_run(spark, data_dir, output_dir=output_dir)
    assert column(
        PublishedReport.current(spark, output_dir).table("kpis/summary"), "units"
    ) == ["1"]


def test_only_completed_attempt_replaces_report(spark, tmp_path):
    sales = [sale("T1"), sale("T2", "2024-04-01", quantity="2")]
    data_dir = create_data_dir(tmp_path, pos_transactions=sales, inventory=[snapshot()])
    attempts = [
        DEFAULT_SETTINGS,
        replace(DEFAULT_SETTINGS, stores=["S9"]),
        replace(DEFAULT_SETTINGS, date_from="2024-04-01"),
    ]

    result_df = rerun_report_in_place(spark, data_dir, attempts=attempts)

    predicate = "output_name IN ('kpis/sales_by_month', 'kpis/sales_vs_inventory')"
    assert collect_tuples(result_df.where(predicate)) == [
        (1, "completed", "kpis/sales_by_month", 2, 300, 43),
        (1, "completed", "kpis/sales_vs_inventory", 1, None, 43),
        (2, "failed", "kpis/sales_by_month", 2, 300, 85),
        (2, "failed", "kpis/sales_vs_inventory", 1, None, 85),
        (3, "completed", "kpis/sales_by_month", 1, 200, 128),
    ]


def test_comparison_reports_changes_from_reissued_master_data(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path,
        pos_transactions=[sale()],
        stores_reissued=[store()],
        articles_reissued=[article(category="", purchase_price="70")],
    )
    comparison_df = compare_report_runs(spark, data_dir, output_dir=tmp_path / "out")

    predicate = (
        "output_name LIKE '%ry' AND measure IN ('cost', 'revenue') AND period IS NULL"
    )
    assert collect_tuples(comparison_df.where(predicate).drop("period")) == [
        ("kpis/sales_by_category", "", "cost", None, 70, "added"),
        ("kpis/sales_by_category", "", "revenue", None, 100, "added"),
        ("kpis/sales_by_category", "Drinks", "cost", 60, None, "dropped"),
        ("kpis/sales_by_category", "Drinks", "revenue", 100, None, "dropped"),
        ("kpis/summary", None, "cost", 60, 70, "changed"),
        ("kpis/summary", None, "revenue", 100, 100, "unchanged"),
    ]
    (diff_path,) = tmp_path.glob("out/comparison/*/manifest_differences.json")
    assert list(json.loads(diff_path.read_text())["inputs"]) == ["articles"]


def test_rebuilding_cube_overwrites_previous_cube(spark, tmp_path):
    for name, sales in (
        ("first", [sale("T1"), sale("T2", "2024-03-05")]),
        ("second", [sale("T3")]),
    ):
        fact_cube_build(
            spark,
            create_data_dir(tmp_path / name, pos_transactions=sales),
            output_dir=tmp_path,
        )
    assert collect_tuples(load_cube(spark, tmp_path)["sales"], "revenue") == [(100,)]


@pytest.mark.parametrize(
    ("name", "date_column"),
    [
        ("sales", "day"),
        ("inventory", "week"),
        ("returns", "day"),
        ("reconcile", "week"),
    ],
)
def test_fact_encoding_round_trips(full_run, name, date_column):
    facts = full_run.report.facts
    encoded = encode(facts)
    origin = encoded["bounds"].first().origin
    date_expr = f"date_add(DATE '{origin}', {date_column}_offset) AS {date_column}"
    decoded_df = (
        encoded[name].join(encoded["stores"], "store_index").selectExpr("*", date_expr)
    )
    if name == "sales":
        decoded_df = decoded_df.join(encoded["articles"], "article_index")
    assert collect_tuples(decoded_df, *facts[name].columns) == collect_tuples(
        facts[name]
    )
