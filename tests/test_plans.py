"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from tests.builders import create_data_dir, sale
from tests.comparing import records
from tillbook.catalog import JOBS
from tillbook.chain import Chain
from tillbook.kpis.sales import summarise


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_validation_shuffles_each_table_once_and_joins_each_master_once(
    spark, awkward_dir, plan_of
):
    plan = plan_of(Chain(spark, awkward_dir).sales)
    assert sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == [
        "_group"
    ] * 3 + ["day"]
    assert re.findall(r"\w*Join|Cartesian|Python", plan) == ["BroadcastHashJoin"] * 3


def test_date_repair_scan_is_pruned_to_five_columns(spark, awkward_dir, plan_of):
    plan = plan_of(Chain(spark, awkward_dir).sales)
    scans = re.findall(r"FileScan parquet \[(transaction_id.*?)\]", plan)
    assert sorted(len(scan.split(",")) for scan in scans) == [5, 10]


def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(JOBS["article_rankings_per_store"](spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name", ["requery_rankings", "check_report_requests", "repair_future_dates"]
)
def test_range_and_list_lookups_use_equi_joins(spark, awkward_dir, plan_of, name):
    assert not re.search(
        "NestedLoop|Cartesian", plan_of(JOBS[name](spark, awkward_dir))
    )


def test_skewed_blank_id_does_not_trigger_second_full_scan(spark, tmp_path, plan_of):
    rows = [
        sale(
            "" if i % 3 else f"T{i}",
            f"2024-03-{i // 2000 + 1:02d}",
            customer_id=f"C{i}",
        )
        for i in range(60_000)
    ]
    totals_df = summarise(
        Chain(spark, create_data_dir(tmp_path, pos_transactions=rows)).sales
    )

    assert totals_df.collect()[0].transactions == 20_000
    final_plan = plan_of(totals_df).rpartition("== Initial Plan ==")[0]
    scans = re.findall(r"FileScan parquet \[(transaction_id.*?)\]", final_plan)
    assert (
        "_crowded" in final_plan
        and [len(scan.split(",")) for scan in scans].count(10) == 1
    )
