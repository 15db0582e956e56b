"""The 38 standard rules, in execution order.

Order matters because a rejection is attributed to the first rule the row fails. Deduplication runs
first so that no error is counted twice. Key conflict checks follow the row-level checks so that a
key's only valid row is kept. Flagging rules run last so that only retained rows go to review.
"""

from collections.abc import Sequence

from tillbook.functions.money import KURUS, LIRA
from tillbook.schemas import ARTICLES, INTEGER, INVENTORY, STORES, TRANSACTIONS, Table
from tillbook.settings import Settings
from tillbook.validation.future_dates import RepairFutureDate
from tillbook.validation.rule import Rule
from tillbook.validation.structure_rules import ExactDuplicate, KeyConflict, ForeignKey
from tillbook.validation.trade_rules import (
    CostAbovePrice,
    KurusToLira,
    PriceOutlier,
    QuantityNotPositive,
    StockImbalance,
)
from tillbook.validation.value_rules import (
    ParseDate,
    FlagFutureDate,
    InRange,
    NormalizeNulls,
    CastNumericColumns,
    AllowedValues,
)

# Store formats operated by the retail chain.
STORE_TYPES = ("Express", "Supermarket", "Hypermarket")


def build_standard_rules(settings: Settings) -> list[Rule]:
    """Build the rules for all four tables, using the run date and price tolerance in `settings`."""
    return [
        ExactDuplicate(STORES),
        CastNumericColumns(STORES),
        ParseDate(STORES, "opening_date"),
        InRange(STORES, "area_sqft", above=0),
        AllowedValues(STORES, "store_type", STORE_TYPES),
        KeyConflict(STORES),
        FlagFutureDate(STORES, "opening_date", settings.as_of),
        ExactDuplicate(ARTICLES),
        CastNumericColumns(ARTICLES),
        InRange(ARTICLES, "purchase_price", above=0),
        InRange(ARTICLES, "recommended_selling_price", above=0),
        KeyConflict(ARTICLES),
        CostAbovePrice(ARTICLES),
        ExactDuplicate(TRANSACTIONS),
        NormalizeNulls(TRANSACTIONS, "customer_id"),
        CastNumericColumns(TRANSACTIONS),
        ParseDate(TRANSACTIONS, "sale_date"),
        RepairFutureDate(TRANSACTIONS, settings.as_of),
        AllowedValues(TRANSACTIONS, "currency", (LIRA, KURUS)),
        KurusToLira(TRANSACTIONS),
        QuantityNotPositive(TRANSACTIONS),
        InRange(TRANSACTIONS, "selling_price", above=0),
        InRange(TRANSACTIONS, "discount_pct", at_least=0, at_most=100),
        KeyConflict(TRANSACTIONS),
        ForeignKey(TRANSACTIONS, STORES),
        ForeignKey(TRANSACTIONS, ARTICLES),
        PriceOutlier(TRANSACTIONS, settings.price_tolerance),
        ExactDuplicate(INVENTORY),
        CastNumericColumns(INVENTORY),
        ParseDate(INVENTORY, "snapshot_date"),
        *[
            InRange(INVENTORY, column, at_least=0)
            for column in INVENTORY.columns_of(INTEGER)
        ],
        KeyConflict(INVENTORY),
        ForeignKey(INVENTORY, STORES),
        ForeignKey(INVENTORY, ARTICLES),
        StockImbalance(INVENTORY),
    ]


def get_rules_through(
    rule_type: type[Rule], table: Table, rules: Sequence[Rule]
) -> list[Rule]:
    """Return the rules for `table` up to and including the first instance of `rule_type`."""
    table_rules = [rule for rule in rules if rule.table is table]
    return table_rules[
        : [isinstance(rule, rule_type) for rule in table_rules].index(True) + 1
    ]
