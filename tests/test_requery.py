"""Tests that queries on saved facts match a run on the raw tables and prune their reads."""

import re

import pytest

from tests.builders import create_input_df
from tests.comparing import assert_same_rows, records, collect_tuples
from tillbook.chain import Chain
from tillbook.facts import requery
from tillbook.facts.cube import build_cube
from tillbook.facts.requests import Selections, validate_requests
from tillbook.kpis.inventory import aggregate_weekly_inventory, reconcile, turnover
from tillbook.kpis.rankings import RANKING_SUMMARY_COLUMNS, build_rankings
from tillbook.kpis.returns import summarise_returns
from tillbook.kpis.sales import (
    MEASURES,
    summarise_by_article,
    summarise_by_period,
    summarise,
)
from tillbook.schemas import TABLES
from tillbook.settings import WINTER_REVIEW_SETTINGS


@pytest.fixture(scope="module")
def cube(spark, awkward_dir):
    return build_cube(Chain(spark, awkward_dir).keep(*TABLES))


@pytest.fixture(scope="module")
def chain(spark, awkward_dir):
    return Chain(spark, awkward_dir, WINTER_REVIEW_SETTINGS).keep(*TABLES)


@pytest.fixture(scope="module")
def selections(spark, cube):
    return Selections(
        create_requests_df(spark, WINTER_REVIEW_SETTINGS.to_mapping()), cube["stores"]
    )


def create_requests_df(spark, *rows):
    return create_input_df(
        spark,
        "report_requests",
        [{"request_id": i, **row} for i, row in enumerate(rows)],
    )


def assert_matches_run(actual_df, expected_df):
    assert (expected := records(expected_df))
    assert_same_rows(records(actual_df), expected)


def test_totals(cube, selections, chain):
    totals_df = requery.query_totals(cube, selections)
    assert_matches_run(totals_df, summarise(chain.sales))
    returns_df = summarise_returns(chain.returns)
    assert_matches_run(
        totals_df,
        returns_df.selectExpr("transactions AS return_lines", "value AS return_value"),
    )


def test_breakdowns(cube, selections, chain):
    expected_df = summarise_by_period(chain.sales).toDF(
        "dimension", "member", *MEASURES
    )
    for dimension, group_column in (("store", "store_id"), ("category", "category")):
        expected_df = expected_df.union(
            summarise(chain.sales, group_column).selectExpr(f"'{dimension}'", "*")
        )
    assert_matches_run(requery.query_breakdowns(cube, selections), expected_df)


def test_rankings(cube, selections, chain):
    expected_df = build_rankings(
        summarise_by_article(chain.sales, chain.articles), WINTER_REVIEW_SETTINGS
    )
    assert_matches_run(
        requery.query_rankings(cube, selections),
        expected_df.select(*RANKING_SUMMARY_COLUMNS),
    )


def test_turnover_and_reconciliation(cube, selections, chain):
    assert_matches_run(
        requery.query_turnover(cube, selections),
        turnover(aggregate_weekly_inventory(chain.snapshots)),
    )
    assert_matches_run(
        requery.query_reconciliation(cube, selections),
        reconcile(chain.snapshots, chain.sales),
    )


def test_one_week_request_prunes_to_one_month_partition(spark, cube, capsys):
    requests_df = create_requests_df(
        spark, {"date_from": "2024-12-09", "date_to": "2024-12-15"}
    )
    requery.query_totals(cube, Selections(requests_df, cube["stores"])).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert re.search(
        r"PartitionFilters: .*month#\d+ >= 2024-12\).*month#\d+ <= 2024-12\)", plan
    )
    assert "GreaterThanOrEqual(day,2024-12-09)" in plan


def test_validation_reports_first_error_per_request(spark):
    requests_df = create_requests_df(
        spark,
        {},
        {"date_from": "2024-02-30", "top_n": 0},
        {"top_n": 0, "store_ids": ["S9"]},
        {"date_from": "2024-03-02", "date_to": "2024-03-01"},
        {"store_ids": ["S1", "S9", "S8"], "regions": ["Nowhere"]},
        {"regions": ["North", None], "top_n": 3},
    )
    validated_df = validate_requests(
        requests_df, spark.sql("SELECT 'S1' AS store_id, 'North' AS region")
    )
    assert collect_tuples(
        validated_df, "request_id", "status", "unknown_value", "top_n"
    ) == [
        (0, "ok", None, 10),
        (1, "bad_date", None, 0),
        (2, "bad_setting", None, 0),
        (3, "bad_range", None, 10),
        (4, "unknown_store", "S9", 10),
        (5, "unknown_region", "", 3),
    ]
