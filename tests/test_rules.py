"""Tests for each validation rule on small handwritten inputs. The data errors are synthetic."""

from datetime import date

import pytest

from tests.builders import (
    article,
    create_data_dir,
    create_input_df,
    sale,
    snapshot,
    store,
)
from tests.comparing import (
    assert_same_rows,
    run_reference_sql,
    column,
    records,
    collect_tuples,
)
from tillbook.audits.transaction_ids import repair_future_dates
from tillbook.catalog import JOBS
from tillbook.chain import Chain
from tillbook.errors import RowCountMismatchError, InputError
from tillbook.operators import key_groups
from tillbook.schemas import ARTICLES, INVENTORY, STORES, TRANSACTIONS
from tillbook.settings import DEFAULT_SETTINGS
from tillbook.validation.accounts import Accounts
from tillbook.validation.engine import validate
from tillbook.validation.rule import FLAG, Rule, RuleOutcome
from tillbook.validation.rulebook import get_rules_through, build_standard_rules
from tillbook.validation.structure_rules import KeyConflict

RULES = build_standard_rules(DEFAULT_SETTINGS)


def validate_sales(spark, rows):
    """Validate transactions with all rules that need no master data and return the ledger."""
    rules = get_rules_through(KeyConflict, TRANSACTIONS, RULES)
    return validate(
        create_input_df(spark, TRANSACTIONS.name, rows), TRANSACTIONS, rules
    ).stored()


def get_fix_counts(ledger):
    return dict(
        collect_tuples(ledger.outcomes().where("fixed > 0"), "rule_id", "fixed")
    )


def test_deduplication_keeps_one_row_and_treats_null_as_empty_string(spark):
    duplicates = [sale("T1", weather_condition=value) for value in (None, "", "")]
    ledger = validate_sales(spark, [*duplicates, sale("T2")])
    assert column(ledger.clean(), "transaction_id") == ["T1", "T2"]
    assert column(ledger.quarantine(), "reason") == ["exact copy of an earlier row"] * 2


def test_key_conflict_rejects_all_valid_versions_and_ignores_invalid_ones(spark):
    rows = [sale("T1"), sale("T1", "04-03-2024"), sale("T2"), sale("T2", quantity="-1")]
    ledger = validate_sales(spark, rows)
    assert column(ledger.clean(), "transaction_id") == ["T2"]
    assert column(ledger.quarantine(), "reason") == [
        "quantity must be positive, got -1",
        *["transaction_id 'T1' appears on 2 rows with different values"] * 2,
    ]


def test_row_level_checks_report_rejection_reason(spark):
    overrides_by_reason = {
        "quantity: cannot parse '1.5'; discount_pct: cannot parse ''": {
            "quantity": "1.5",
            "discount_pct": None,
        },
        "sale_date '7/4/2024' is not YYYY-MM-DD or DD-MM-YYYY": {
            "sale_date": "7/4/2024"
        },
        "sale_date '31-04-2024' is not a real calendar date": {
            "sale_date": "31-04-2024"
        },
        "currency 'EUR' is not one of: KRS, TRY": {"currency": "EUR", "quantity": "0"},
        "quantity must be positive, got 0": {"quantity": "0", "selling_price": "0"},
        "selling_price must be greater than 0, got 0.0": {"selling_price": "0"},
        "discount_pct must be between 0 and 100, got -5.0": {"discount_pct": "-5"},
        "discount_pct must be between 0 and 100, got 100.5": {"discount_pct": "100.5"},
    }
    rows = [
        sale(f"T{i}", **overrides)
        for i, overrides in enumerate(overrides_by_reason.values())
    ]
    ledger = validate_sales(spark, [*rows, sale("T9", discount_pct="100")])
    rejected = collect_tuples(ledger.quarantine(), "transaction_id", "reason")
    assert [reason for _, reason in rejected] == list(overrides_by_reason)
    assert column(ledger.clean(), "transaction_id") == ["T9"]


def test_fixes_are_applied_and_counted_even_if_row_is_rejected_later(spark):
    rows = [
        sale(
            "T1",
            "25-03-2024",
            selling_price="12345.0",
            currency="KRS",
            customer_id=" n/a",
        ),
        sale("T2", "2024-03-26", currency="KRS", quantity="-1"),
    ]
    ledger = validate_sales(spark, rows)
    assert collect_tuples(
        ledger.clean(), "sale_date", "selling_price", "currency", "customer_id"
    ) == [(date(2024, 3, 25), 123.45, "TRY", None)]
    assert get_fix_counts(ledger) == {
        "TRANSACTIONS_CUSTOMER_ID_MISSING_SPELLINGS": 1,
        "TRANSACTIONS_DATE_FORMAT": 1,
        "TRANSACTIONS_KRS_TO_TRY": 2,
    }


def test_future_dates_are_imputed_from_preceding_transaction_number(spark, tmp_path):
    rows = [
        sale("T8", "2024-03-01"),
        sale("T10", "2027-01-15", selling_price="5000", currency="KRS"),
        sale("T9", "2024-03-02", quantity="-1"),
        sale("T11", "2024-03-03"),
        sale("U11", "2024-03-04"),
        sale("V11", "2031-01-01"),
        sale("T12", "2027-02-01", currency="EUR"),
    ]
    issues_df = validate_sales(spark, rows).issues()
    assert collect_tuples(
        issues_df, "transaction_id", "sale_date", "original_date", "currency"
    ) == [
        ("T10", date(2024, 3, 2), date(2027, 1, 15), "KRS"),
        ("T12", date(2024, 3, 4), date(2027, 2, 1), "EUR"),
        ("V11", date(2024, 3, 2), date(2031, 1, 1), "TRY"),
    ]
    assert column(issues_df, "reason")[0] == (
        "future date 2027-01-15 replaced with 2024-03-02, the date of the preceding transaction T9"
    )
    repairs_df = repair_future_dates(
        spark,
        create_data_dir(tmp_path, pos_transactions=rows),
        [DEFAULT_SETTINGS.as_of],
    )
    assert collect_tuples(repairs_df, "transaction_id", "donor_id") == [
        ("T10", "T9"),
        ("T12", "U11"),
        ("V11", "T9"),
    ]


@pytest.mark.parametrize(
    ("donors", "obstacle"),
    [
        ({"T1": "2024-03-05", "T2": "2024-03-01"}, "not in date order"),
        (
            {"T1": "2024-03-01", "T2": "2024-03-02", "T3": "2024-03-01"},
            "not in date order",
        ),
        ({"T7": "2024-03-05", "T8": "2024-03-01"}, "not in date order"),
        ({"U5": "2024-03-01", "T6": "2026-09-18"}, "no earlier id"),
        ({}, "no earlier id"),
    ],
)
def test_future_dates_are_rejected_when_they_cannot_be_imputed(spark, donors, obstacle):
    rows = [
        sale("T5", "2026-09-19"),
        sale("PENDING", "2027-01-01"),
        *map(sale, donors, donors.values()),
    ]
    reasons = column(validate_sales(spark, rows).quarantine(), "reason")
    assert [obstacle in reason for reason in reasons] == [True, True]


def test_flagged_rows_are_kept_and_reasons_include_values(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path,
        stores=[
            store(opening_date="2026-09-18"),
            store("S2", opening_date="2026-09-19"),
        ],
        articles=[article(), article("A2", purchase_price="120")],
        pos_transactions=[
            sale(f"T{price}", selling_price=str(price)) for price in (40, 50, 150, 250)
        ],
        inventory=[
            snapshot(),
            snapshot(store_id="S2", closing_stock="14"),
            snapshot(article_id="A2", opening_stock=str(2**63 - 1)),
        ],
    )
    chain = Chain(spark, data_dir)
    reasons_by_table = {
        STORES: ["opening_date 2026-09-19 is after the run date 2026-09-18"],
        ARTICLES: ["purchase_price 120.00 is above recommended_selling_price 100.00"],
        TRANSACTIONS: [
            "selling_price 250.00 is 150% above recommended 100.00",
            "selling_price 40.00 is 60% below recommended 100.00",
        ],
        INVENTORY: [
            "opening 10 + received 5 - sold 3 = 12, but closing is 14",
            f"opening {2**63 - 1} + received 5 - sold 3 = {2**63 + 1}, but closing is 12",
        ],
    }
    for table, expected in reasons_by_table.items():
        assert column(chain.ledger(table).issues(), "reason") == expected
        assert chain.ledger(table).quarantine().isEmpty()


def test_master_row_rejection_cascades_to_transactions(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path,
        stores=[store(), store("S2", area_sqft="0")],
        pos_transactions=[sale(f"T{i}", store_id=f"S{i}") for i in (1, 2, 9)],
    )
    chain = Chain(spark, data_dir)
    assert collect_tuples(
        chain.ledger(TRANSACTIONS).quarantine(), "rule_id", "reason"
    ) == [
        ("TRANSACTIONS_STORE_ID_UNKNOWN", f"store_id '{store_id}' not found in stores")
        for store_id in ("S2", "S9")
    ]
    counts = Accounts.of(chain, [TRANSACTIONS]).rows(TRANSACTIONS)
    assert (counts.raw, counts.clean, counts.rejected) == (3, 1, 2)


def test_missing_column_raises_input_error(spark):
    raw_df = create_input_df(spark, TRANSACTIONS.name, [sale()]).drop("customer_id")
    with pytest.raises(InputError, match="customer_id"):
        validate(raw_df, TRANSACTIONS, RULES)


def test_extra_columns_are_preserved_and_used_in_deduplication(spark):
    raw_df = create_input_df(spark, STORES.name, [store()]).selectExpr(
        "*", "explode(array('a', 'b')) AS `x.y`"
    )
    quarantine_df = validate(raw_df, STORES, RULES).stored().quarantine()
    assert collect_tuples(quarantine_df, "`x.y`", "rule_id") == [
        (value, "STORES_KEY_CONFLICT") for value in "ab"
    ]


def test_quarantined_rows_can_be_revalidated(spark):
    quarantine_df = validate(
        create_input_df(spark, STORES.name, [store(area_sqft="0")]), STORES, RULES
    ).quarantine()
    requarantined_df = validate(quarantine_df, STORES, RULES).quarantine()
    assert collect_tuples(requarantined_df, "source_rule_id", "rule_id") == [
        ("STORES_AREA_SQFT_RANGE",) * 2
    ]


class BulkSale(Rule):
    name = "bulk_sale"
    description = "More than 50 units on one line."
    severity = FLAG

    def verdict(self):
        return RuleOutcome(flag="quantity > 50")


class LosesRows(BulkSale):
    def with_evidence(self, df, context):
        return df.where("quantity > 50")


def test_custom_rule_is_applied_in_every_view(spark, tmp_path):
    rows = [sale("T1"), sale("T2", quantity="51"), sale("T3", quantity="-1")]
    chain = Chain(
        spark,
        create_data_dir(tmp_path, pos_transactions=rows),
        rules=[*RULES, BulkSale(TRANSACTIONS)],
    )
    issues_df = chain.ledger(TRANSACTIONS).issues()
    assert collect_tuples(issues_df, "transaction_id", "rule_id") == [
        ("T2", "TRANSACTIONS_BULK_SALE")
    ]
    assert Accounts.of(chain, [TRANSACTIONS]).flags(TRANSACTIONS) == 1
    assert column(chain.returns, "transaction_id") == ["T3"]


def test_rule_that_drops_rows_raises_row_count_mismatch(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, pos_transactions=[sale()])
    with pytest.raises(RowCountMismatchError):
        Accounts.of(
            Chain(spark, data_dir, rules=[*RULES, LosesRows(TRANSACTIONS)]),
            [TRANSACTIONS],
        )


@pytest.mark.parametrize(
    "name",
    [
        "quarantine_transactions",
        "quarantine_masters_and_stock",
        "rule_outcomes",
        "revenue_bridge",
        "repeated_id_diagnosis",
    ],
)
def test_skewed_key_handling_matches_reference_sql(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(key_groups, "stored_within", lambda table, limit: False)
    monkeypatch.setattr(key_groups, "SAMPLE_FRACTION", 0.7)
    monkeypatch.setattr(key_groups, "CROWDED_ROWS", 2)
    assert_same_rows(
        records(JOBS[name](spark, awkward_dir)), run_reference_sql(awkward_dir, name)
    )
