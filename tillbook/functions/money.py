"""Exact sums and comparisons for monetary amounts, which every table stores as doubles.

Floating-point sums depend on row order, which would break ranking ties nondeterministically.
Amounts are therefore summed in fixed point, as integer multiples of 10^-8 TRY in a DECIMAL. This
covers every amount a till can produce. Input may still contain any finite double, such as 1e-12 or
1e300; those are summed separately as doubles, so they neither round to zero nor overflow.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import Sql

# Currency codes used by tills: Turkish lira and its subunit, the kurus.
LIRA = "TRY"
KURUS = "KRS"
KURUS_PER_LIRA = 100

_UNITS_PER_LIRA = "1e8"
_MAX_SCALED_AMOUNT = "1e18"
_RATIO_SCALE = 10**12

# Relative floating-point error tolerated in a discounted amount, and in a few sums and products
# of positive numbers, respectively.
_AMOUNT_TOLERANCE = "1e-12"
_COMPARISON_TOLERANCE = "2e-15"


def _to_fixed_point(amount: Sql) -> Sql:
    return f"rint(({amount}) * {_UNITS_PER_LIRA})"


def _fits_fixed_point(amount: Sql) -> Sql:
    scaled = f"({amount}) * {_UNITS_PER_LIRA}"
    is_close = f"abs({scaled} - {_to_fixed_point(amount)}) <= abs({scaled}) * {_AMOUNT_TOLERANCE}"
    return f"({is_close} AND abs({scaled}) < {_MAX_SCALED_AMOUNT})"


def remove_float_error(amount: Sql) -> Sql:
    """Round a computed amount to the double that its decimal representation would parse to."""
    return f"IF({_fits_fixed_point(amount)}, {_to_fixed_point(amount)} / {_UNITS_PER_LIRA}, {amount})"


def kurus_to_lira(price: Sql) -> Sql:
    return remove_float_error(f"{price} / {KURUS_PER_LIRA}")


def line_value(quantity: Sql = "quantity", price: Sql = "selling_price") -> Sql:
    """Compute the value of a transaction line after applying `discount_pct`."""
    return f"({quantity} * {price} * ((100 - discount_pct) / 100))"


def exceeds(amount: Sql, limit: Sql) -> Sql:
    """Check whether `amount` is strictly above a positive `limit`, ignoring floating-point error.

    This matches a decimal comparison for up to 14 significant digits.
    """
    return f"({amount} > ({limit}) * (1 + {_COMPARISON_TOLERANCE}))"


@dataclass(frozen=True)
class Total:
    """A monetary sum for use inside `agg`. Equal totals produce identical doubles."""

    steps: Sql
    remainder: Sql

    @classmethod
    def of(cls, amount: Sql) -> "Total":
        is_representable = _fits_fixed_point(amount)
        scaled = f"CAST(bigint(IF({is_representable}, {_to_fixed_point(amount)}, 0)) AS DECIMAL(18, 0))"
        return cls(
            f"coalesce(sum({scaled}), 0)",
            f"coalesce(sum(IF({is_representable}, 0, {amount})), 0)",
        )

    def __sub__(self, other: "Total") -> "Total":
        return Total(
            f"({self.steps} - {other.steps})", f"({self.remainder} - {other.remainder})"
        )

    @property
    def value(self) -> Column:
        return F.expr(self._as_double)

    def share_of(self, denominator: "Total") -> Column:
        """Divide by `denominator`; null if it is 0. Equal ratios produce identical doubles."""
        scaled_ratio = f"try_divide(try_multiply({self.steps}, {_RATIO_SCALE}), {denominator.steps})"
        is_exact = f"{self.remainder} = 0 AND {denominator.remainder} = 0"
        return F.expr(f"""coalesce(
                IF({is_exact}, double({scaled_ratio}) / {_RATIO_SCALE}, NULL),
                try_divide({self._as_double}, {denominator._as_double})
            )""")

    @property
    def _as_double(self) -> Sql:
        return f"(double({self.steps}) / {_UNITS_PER_LIRA} + {self.remainder})"


def total(amount: Sql) -> Column:
    """Sum an amount independently of row order. Returns 0 for empty input."""
    return Total.of(amount).value


def bulk_total(amount: Sql) -> Column:
    """Compute the same double as `total`, with slower planning but faster execution on large inputs.

    Fixed-point values are summed as three 20-bit integer parts, which is exact for up to 2^43 rows.
    """
    is_representable = _fits_fixed_point(amount)
    scaled = f"bigint(IF({is_representable}, {_to_fixed_point(amount)}, 0))"
    mask = 2**20 - 1
    high, middle, low = (
        f"coalesce(sum({part}), 0)"
        for part in (
            f"{scaled} >> 40",
            f"({scaled} >> 20) & {mask}",
            f"{scaled} & {mask}",
        )
    )

    def combine_parts(sql_type: str) -> Sql:
        upper = f"CAST({high} AS {sql_type}) * {2**40} + CAST({middle} AS {sql_type}) * {2**20}"
        return f"double({upper} + {low})"

    fits_bigint = f"abs({high}) < {2**22} AND {middle} < {2**41} AND {low} < {2**61}"
    exact_sum = f"IF({fits_bigint}, {combine_parts('BIGINT')}, {combine_parts('DECIMAL(20, 0)')})"
    return F.expr(f"{exact_sum} / {_UNITS_PER_LIRA} + {Total.of(amount).remainder}")
