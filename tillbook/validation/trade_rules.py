"""Retail business rules for currencies, returns, prices and stock movements."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.functions.money import KURUS, LIRA, exceeds, kurus_to_lira
from tillbook.functions.text import Sql, literal, message
from tillbook.schemas import ARTICLES
from tillbook.validation.rule import (
    FIX,
    FLAG,
    RuleContext,
    Rule,
    RuleOutcome,
    master_column,
)

# Cast to DECIMAL because adding two 64-bit counts can overflow.
EXPECTED_CLOSING = "(CAST(opening_stock AS DECIMAL(20, 0)) + received_qty - sold_qty)"

_RECOMMENDED_PRICE = master_column(ARTICLES, "recommended_selling_price")


def is_price_outlier(price: Sql, recommended_price: Sql, tolerance: float) -> Sql:
    """Build a predicate for `abs(price - recommended_price) > recommended_price * tolerance`."""
    max_deviation = f"{recommended_price} * {literal(tolerance)}"
    too_high = exceeds(price, f"{recommended_price} + {max_deviation}")
    too_low = exceeds(recommended_price, f"{price} + {max_deviation}")
    return f"({too_high} OR {too_low})"


class KurusToLira(Rule):
    """Convert prices from kurus to lira."""

    name = "krs_to_try"
    description = "A price in KRS is divided by 100 and labelled TRY."
    severity = FIX
    column = "selling_price"

    def verdict(self) -> RuleOutcome:
        repairs = {
            "selling_price": kurus_to_lira("selling_price"),
            "currency": literal(LIRA),
        }
        return RuleOutcome(fix=f"currency = {literal(KURUS)}", repairs=repairs)


class QuantityNotPositive(Rule):
    """Reject rows with a zero or negative quantity. They are reported as possible returns."""

    name = "quantity_not_positive"
    description = "A line with a quantity of 0 or less is no sale; it may be a return."
    column = "quantity"

    def verdict(self) -> RuleOutcome:
        return RuleOutcome(reject="quantity <= 0")

    def reason(self) -> Sql:
        return message("quantity must be positive, got %d", "quantity")


class CostAbovePrice(Rule):
    """Flag articles that cost more than their recommended price, which may be intentional."""

    name = "cost_above_recommended_price"
    description = (
        "An article that costs more than its recommended price is kept and flagged."
    )
    severity = FLAG

    def verdict(self) -> RuleOutcome:
        return RuleOutcome(flag="purchase_price > recommended_selling_price")

    def reason(self) -> Sql:
        return message(
            "purchase_price %.2f is above recommended_selling_price %.2f",
            "purchase_price",
            "recommended_selling_price",
        )


@dataclass(frozen=True)
class PriceOutlier(Rule):
    """Flag sales priced far from the recommended price, which suggests a unit or data entry error."""

    tolerance: float

    name = "price_outlier"
    severity = FLAG

    @property
    def description(self) -> str:
        return f"A sale priced over {self.tolerance * 100:g}% off the recommended price is flagged."

    def with_evidence(self, df: DataFrame, context: RuleContext) -> DataFrame:
        return context.with_master(df, ARTICLES)

    def verdict(self) -> RuleOutcome:
        return RuleOutcome(
            flag=is_price_outlier("selling_price", _RECOMMENDED_PRICE, self.tolerance)
        )

    def reason(self) -> Sql:
        return message(
            "selling_price %.2f is %.0f%% %s recommended %.2f",
            "selling_price",
            f"abs(try_divide(selling_price, {_RECOMMENDED_PRICE}) - 1) * 100",
            f"IF(selling_price > {_RECOMMENDED_PRICE}, 'above', 'below')",
            _RECOMMENDED_PRICE,
        )

    def explain_flags(self, flagged_df: DataFrame, context: RuleContext) -> DataFrame:
        return super().explain_flags(self.with_evidence(flagged_df, context), context)


class StockImbalance(Rule):
    """Flag snapshots whose stock movements do not reconcile. The recorded levels are still used."""

    name = "stock_imbalance"
    description = "A snapshot whose opening + received - sold is not its closing stock is flagged."
    severity = FLAG

    def verdict(self) -> RuleOutcome:
        return RuleOutcome(flag=f"{EXPECTED_CLOSING} != closing_stock")

    def reason(self) -> Sql:
        return message(
            "opening %d + received %d - sold %d = %s, but closing is %d",
            "opening_stock",
            "received_qty",
            "sold_qty",
            f"string({EXPECTED_CLOSING})",
            "closing_stock",
        )
