"""Tests for KPI formulas and selection filters, using data that can be verified by hand."""

from dataclasses import replace
from datetime import date

import pytest

from tests.builders import article, create_data_dir, sale, snapshot, store
from tests.comparing import column, collect_tuples
from tillbook.chain import Chain
from tillbook.errors import SettingsError
from tillbook.kpis.inventory import sales_vs_inventory, turnover_whole_weeks
from tillbook.kpis.rankings import article_rankings
from tillbook.kpis.returns import possible_returns, returns_matched_to_sales
from tillbook.kpis.sales import (
    enrich_sales,
    sales_by_store,
    sales_summary,
    selected_sales,
)
from tillbook.settings import DEFAULT_SETTINGS


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    zero_stock = dict.fromkeys(
        ["opening_stock", "received_qty", "sold_qty", "closing_stock"], "0"
    )
    return create_data_dir(
        tmp_path_factory.mktemp("shop"),
        stores=[store("S1"), store("S2", region="South")],
        articles=[
            article("A1"),
            article("A2", purchase_price="5"),
            article("A3", purchase_price="1"),
        ],
        pos_transactions=[
            sale("T1", "2024-12-30", quantity="2", discount_pct="10"),
            sale("T2", "2025-01-05", article_id="A2", selling_price="50"),
            sale(
                "T3",
                "2025-01-06",
                store_id="S2",
                quantity="3",
                selling_price="500",
                currency="KRS",
            ),
            sale(
                "T4",
                "2025-01-07",
                store_id="S2",
                article_id="A3",
                quantity="5",
                discount_pct="100",
            ),
            sale("T5", "2025-01-08", quantity="-2", discount_pct="10"),
            sale(
                "T6", "2025-01-09", quantity="-1", selling_price="50", article_id="A9"
            ),
            sale("T7", "2025-01-09", quantity="-4", store_id="S9"),
        ],
        inventory=[
            snapshot("2024-12-30"),
            snapshot("2024-12-30", article_id="A2", closing_stock="11"),
            snapshot("2025-01-06", sold_qty="5", closing_stock="10"),
            snapshot("2025-01-07", store_id="S2", **zero_stock),
        ],
    )


def test_enrich_sales_adds_revenue_cost_week_and_month(spark, shop):
    enriched_df = enrich_sales(spark, shop)
    assert collect_tuples(
        enriched_df, "transaction_id", "revenue", "cost", "week", "month"
    ) == [
        ("T1", 180, 120, date(2024, 12, 30), "2024-12"),
        ("T2", 50, 5, date(2024, 12, 30), "2025-01"),
        ("T3", 15, 180, date(2025, 1, 6), "2025-01"),
        ("T4", 0, 5, date(2025, 1, 6), "2025-01"),
    ]


def test_margin_pct_is_computed_from_aggregated_totals(spark, shop):
    assert collect_tuples(sales_by_store(spark, shop).drop("store_name", "region")) == [
        ("S1", 2, 3, 230, 125, 105, pytest.approx(105 / 230), 1, 1),
        ("S2", 2, 8, 15, 185, -170, pytest.approx(-170 / 15), 2, 2),
    ]


def test_rankings_apply_min_units_and_sort_null_margin_pct_last(spark, shop):
    ranked_df = article_rankings(
        spark, shop, replace(DEFAULT_SETTINGS, top_n=2, min_units_for_margin_pct=5)
    )
    rankings = {}
    for list_name, _, article_id in collect_tuples(
        ranked_df, "list_name", "rank", "article_id"
    ):
        rankings.setdefault(list_name, []).append(article_id)
    assert rankings == {
        "top_by_revenue": ["A1", "A2"],
        "bottom_by_revenue": ["A3", "A2"],
        "top_by_margin_try": ["A2", "A3"],
        "bottom_by_margin_try": ["A1", "A3"],
        "top_by_margin_pct": ["A1", "A3"],
        "bottom_by_margin_pct": ["A1", "A3"],
    }


def test_turnover_averages_inventory_over_weeks_not_rows(spark, shop):
    avg_inventory = ((11 * 60 + 10.5 * 5) + 10 * 60) / 2
    result_df = turnover_whole_weeks(spark, shop, DEFAULT_SETTINGS)
    assert collect_tuples(
        result_df, "store_id", "weeks", "cogs", "avg_inventory_value", "turnover"
    ) == [
        ("S1", 2, 495, avg_inventory, 495 / avg_inventory),
        ("S2", 1, 0, 0, None),
    ]


@pytest.mark.parametrize(
    ("last_day", "expected"),
    [("2025-01-12", [(300, date(2025, 1, 6), date(2025, 1, 12))]), ("2025-01-11", [])],
)
def test_turnover_uses_only_whole_weeks(spark, shop, last_day, expected):
    result_df = turnover_whole_weeks(
        spark, shop, replace(DEFAULT_SETTINGS, date_from="2024-12-31", date_to=last_day)
    )
    assert collect_tuples(result_df, "cogs", "period_start", "period_end") == expected


def test_inventory_is_matched_to_sales_by_article_and_week_start(spark, shop):
    assert collect_tuples(sales_vs_inventory(spark, shop)) == [
        ("S1", date(2024, 12, 30), 2, 6, 3, -3),
        ("S1", date(2025, 1, 6), 1, 5, 0, -5),
        ("S2", date(2025, 1, 7), 1, 0, 0, 0),
    ]


def test_returns_require_known_store_but_not_known_article(spark, shop):
    assert collect_tuples(possible_returns(spark, shop)) == [(2, 3, 230)]
    matched_df = returns_matched_to_sales(spark, shop)
    assert collect_tuples(matched_df, "return_id", "sale_id", "days_since_sale") == [
        ("T5", "T1", 9),
        ("T6", None, None),
    ]


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        ({"regions": ["South"]}, ["T3", "T4"]),
        ({"stores": ["S1", "S2"], "regions": ["North"]}, ["T1", "T2"]),
        ({"date_from": "2025-01-05", "date_to": "2025-01-06"}, ["T2", "T3"]),
    ],
)
def test_selection_filters_by_region_store_and_date(spark, shop, selection, expected):
    result_df = selected_sales(spark, shop, replace(DEFAULT_SETTINGS, **selection))
    assert column(result_df, "transaction_id") == expected


def test_empty_selection_yields_empty_summary_and_zero_returns(spark, shop):
    no_match_settings = replace(DEFAULT_SETTINGS, stores=["S1"], regions=["South"])
    assert collect_tuples(sales_summary(spark, shop, no_match_settings)) == []
    assert collect_tuples(possible_returns(spark, shop, no_match_settings)) == [
        (0, 0, 0)
    ]


def test_selection_is_applied_after_validation(spark, tmp_path):
    rows = [sale("T1"), sale("T1", store_id="S2"), sale("T2", "2030-01-01")]
    data_dir = create_data_dir(
        tmp_path, stores=[store("S1"), store("S2")], pos_transactions=rows
    )
    result_df = selected_sales(
        spark, data_dir, replace(DEFAULT_SETTINGS, stores=["S1"], date_to="2024-12-31")
    )
    assert column(result_df, "transaction_id") == ["T2"]


@pytest.mark.parametrize(
    ("selection", "message"),
    [
        ({"stores": ["S1", "S7"]}, "Unknown store 'S7'. Valid stores: S1, S2"),
        ({"regions": ["north"]}, "Unknown region 'north'. Valid regions: North, South"),
    ],
)
def test_unknown_store_or_region_raises_error_listing_valid_values(
    spark, shop, selection, message
):
    with pytest.raises(SettingsError, match=message):
        Chain(spark, shop, replace(DEFAULT_SETTINGS, **selection))
