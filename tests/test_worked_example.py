"""Test job output against hand-calculated results for a small, synthetic store chain."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.builders import article, create_data_dir, sale, snapshot, store
from tests.comparing import assert_same_rows, records
from tillbook.catalog import JOBS
from tillbook.settings import DEFAULT_SETTINGS

FIRST, SECOND, THIRD = (date(2024, 3, monday) for monday in (4, 11, 18))

BREAD = {"article_id": "A2", "selling_price": "20"}
EXPENSIVE_BREAD = {
    "article_id": "A2",
    "selling_price": "40",
    "weather_condition": "Rain",
}
BREAD_RECORD = article(
    "A2", category="Food", purchase_price="10", recommended_selling_price="20"
)

# The clean sales are T1 to T4. Their revenue is 200, 50, 20 and 200, at a cost of 120, 60, 10, 50.
TABLES = {
    "stores": [
        store("S1"),
        store("S2", region="South", opening_date="2024-03-10"),
        store("S3"),
        store("S3", city="Elsewhere"),
    ],
    "articles": [article("A1"), BREAD_RECORD],
    "pos_transactions": [
        *[sale("T1", quantity="2")] * 2,
        sale(
            "T2",
            selling_price="10000",
            currency="KRS",
            discount_pct="50",
            customer_id="N/A",
        ),
        sale("T3", "2030-01-01", store_id="S2", customer_id="C2", **BREAD),
        *[
            sale("T4", "18-03-2024", quantity=units, **EXPENSIVE_BREAD)
            for units in ("5", "-5")
        ],
        sale("T7", "2024-03-18", store_id="S3"),
        sale("T8", "2024-03-18", quantity="x"),
        *[
            sale("T9", "2024-03-18", store_id="S2", quantity=units, **BREAD)
            for units in "12"
        ],
    ],
    "inventory": [
        snapshot(),
        snapshot(article_id="A2"),
        snapshot("2024-03-11", opening_stock="11"),
    ],
    "article_updates": [
        BREAD_RECORD
        | {"update_id": 1, "changed_at": datetime(2024, 3, 10), "purchase_price": "16"}
    ],
}

# Job name -> (columns to compare with an optional WHERE clause, expected rows).
EXPECTED = {
    "sales_rollup": (
        "region transactions revenue stores customers WHERE grain IN ('total', 'region')",
        [(None, 4, 470, 2, 2), ("North", 3, 450, 1, 1), ("South", 1, 20, 1, 1)],
    ),
    "store_scorecard": (
        "store_id revenue_per_sqft region_share return_value turnover stock_difference",
        [("S1", 0.45, 1, 200, 390 / 730, -6), ("S2", 0.02, 1, 0, None, None)],
    ),
    "weekly_store_trend": (
        "week revenue growth average_4_weeks WHERE store_id = 'S1'",
        [(FIRST, 250, None, 250), (SECOND, 0, -1, 125), (THIRD, 200, None, 150)],
    ),
    "weather_effect": (
        "region weather store_days transactions expected_transactions revenue_lift",
        [
            ("North", "Clear", 1, 2, 1.5, 250 / 225),
            ("North", "Rain", 1, 1, 1.5, 200 / 225),
            ("South", "Clear", 1, 1, 1, 1),
        ],
    ),
    "unsold_stock": (
        "store_id article_id stock_value last_sale",
        [("S1", "A2", 120, None)],
    ),
    "article_rankings_per_store": (
        "store_id rank article_id gross_margin WHERE list_name = 'top_by_margin_try'",
        [("S1", 1, "A2", 150), ("S1", 2, "A1", 70), ("S2", 1, "A2", 10)],
    ),
    "margin_at_historical_cost": (
        "category recosted_transactions cost historical_cost historical_margin_pct",
        [("Drinks", 0, 180, 180, 70 / 250), ("Food", 1, 60, 90, 130 / 220)],
    ),
    "facts_date_bounds": ("origin first_day last_day", [(FIRST, FIRST, THIRD)]),
    "facts_periods": (
        "day week month",
        [(FIRST, FIRST, "2024-03"), (THIRD, THIRD, "2024-03")],
    ),
    "turnover_weeks": ("week stores snapshots", [(FIRST, 1, 2), (SECOND, 1, 1)]),
    "quality_summary": (
        "raw clean fixed rejected flagged quiet_checks",
        [(19, 11, 5, 8, 3, 26)],
    ),
    "quality_findings": (
        "rule_id reject_rate WHERE rejected > 1",
        [("STORES_KEY_CONFLICT", 2 / 4), ("TRANSACTIONS_KEY_CONFLICT", 2 / 7)],
    ),
    "quality_by_store": (
        "store_id known_store raw clean fixed_rows flagged_rows main_rule_id",
        [
            ("S1", True, 6, 3, 3, 1, "TRANSACTIONS_EXACT_COPY"),
            ("S2", True, 3, 1, 1, 1, "TRANSACTIONS_KEY_CONFLICT"),
            ("S3", False, 1, 0, 0, 0, "TRANSACTIONS_STORE_ID_UNKNOWN"),
        ],
    ),
    "key_conflicts": (
        "table_name key_values versions",
        [("pos_transactions", ["T9"], 2), ("stores", ["S3"], 2)],
    ),
    "repair_log": (
        "raw_value final_value kept",
        [
            ("N/A", None, True),
            ("10000", "100.0", True),
            ("2030-01-01", "2024-03-04", True),
            ("18-03-2024", "2024-03-18", True),
            ("18-03-2024", "2024-03-18", False),
        ],
    ),
    "revenue_bridge": (
        "outcome lines priced_lines amount",
        [
            ("CLEAN", 4, 4, 470),
            ("TRANSACTIONS_EXACT_COPY", 1, 1, 200),
            ("TRANSACTIONS_TYPES", 1, 0, 0),
            ("TRANSACTIONS_QUANTITY_NOT_POSITIVE", 1, 1, -200),
            ("TRANSACTIONS_KEY_CONFLICT", 2, 2, 60),
            ("TRANSACTIONS_STORE_ID_UNKNOWN", 1, 1, 100),
        ],
    ),
    "price_tolerance_sweep": (
        "tolerance flagged flagged_revenue WHERE category = 'Food' AND tolerance >= 0.5",
        [(0.5, 1, 200), (1, 0, 0)],
    ),
    "price_outliers": ("transaction_id deviation direction", [("T4", 1, "above")]),
    "below_cost_sales": (
        "article_id cause transactions loss",
        [("A1", "discount", 1, 10)],
    ),
    "sales_before_opening": (
        "store_id first_sale early_revenue early_share",
        [("S2", FIRST, 20, 1)],
    ),
    "missing_store_days": (
        "store_id days still_open",
        [("S1", 13, False), ("S2", 14, True)],
    ),
    "stock_imbalances": (
        "snapshot_date expected_closing difference",
        [(SECOND, 13, -1)],
    ),
    "stock_carryover_audit": (
        "store_id pairs matching_pairs net_gap",
        [("S1", 1, 0, -1)],
    ),
    "inventory_coverage": (
        "store_id sold_and_sampled sold_only covered_revenue covered_share",
        [("S1", 2, 0, 450, 1), ("S2", 0, 1, 0, 0)],
    ),
    "currency_unit_evidence": (
        "article_id try_lines krs_lines ratio",
        [("A1", 3, 1, 100)],
    ),
    "day_first_evidence": (
        "store_id lines first_above_12 verdict",
        [("S1", 2, 2, "day_first")],
    ),
    "column_profile": (
        "row_count distinct_values max_length top_value top_lines WHERE column_name = 'quantity'",
        [(10, 5, 2, "1", 4)],
    ),
    "exact_copy_groups": ("table_name copies", [("pos_transactions", 1)]),
    "normalise_missing_customers": (
        "raw_value customer_id lines",
        [("C1", "C1", 8), ("C2", "C2", 1), ("N/A", None, 1)],
    ),
    "parse_mixed_dates": (
        "outcome parsed_date lines WHERE outcome != 'iso'",
        [("day_first", THIRD, 2)],
    ),
    "type_failures": ("reason", [("quantity: cannot parse 'x'",)]),
    "value_violations": (
        "rule_id raw_value lines",
        [("TRANSACTIONS_QUANTITY_NOT_POSITIVE", "-5", 1)],
    ),
    "unknown_references": ("missing_id cause lines", [("S3", "rejected_master", 1)]),
    "id_order_audit": ("id_number skipped date_falls", [(4, 0, True), (7, 2, False)]),
    "repeated_id_diagnosis": (
        "transaction_id versions kind valid_versions",
        [("T1", 1, "copy", 1), ("T4", 2, "sign_flip", 1), ("T9", 2, "conflict", 2)],
    ),
    "stream_key_conflicts": (
        "transaction_id versions min_revenue max_revenue",
        [("T9", 2, 20, 40)],
    ),
    "stream_daily_store_sales": (
        "store_id day transactions revenue",
        [("S1", FIRST, 2, 250), ("S1", THIRD, 1, 200), ("S2", THIRD, 2, 60)],
    ),
    "stream_price_alerts": (
        "store_id window_start lines outliers",
        [("S1", date(2024, 3, day), 1, 1) for day in range(12, 19)],
    ),
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Yield a future per job name. The jobs are small, so several run concurrently."""
    data_dir = create_data_dir(tmp_path_factory.mktemp("worked"), **TABLES)

    def run_job(name):
        job = JOBS[name]
        condition = EXPECTED[name][0].partition(" WHERE ")[2]
        kwargs = (
            {"settings": DEFAULT_SETTINGS}
            if "settings" in inspect.signature(job).parameters
            else {}
        )
        return records(job(spark, data_dir, **kwargs).where(condition or "true"))

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_calculated_results(answers, name):
    query, rows = EXPECTED[name]
    columns = query.partition(" WHERE ")[0].split()
    assert_same_rows(
        answers[name].result(), [dict(zip(columns, row, strict=True)) for row in rows]
    )


def test_zscore_flags_price_beyond_three_standard_deviations(spark, tmp_path):
    sales = [sale(f"T{i}", selling_price="100" if i else "116") for i in range(16)]
    outliers_df = JOBS["price_zscore_outliers"](
        spark, create_data_dir(tmp_path, pos_transactions=sales)
    )
    expected = {
        "transaction_id": "T0",
        "mean_price": 101.0,
        "price_stddev": 4.0,
        "z_score": 3.75,
    }
    assert_same_rows(records(outliers_df), [expected])
