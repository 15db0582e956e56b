"""Tests that monetary sums and comparisons match decimal arithmetic."""

import random
from decimal import Decimal

import pyarrow as pa
import pytest

from tests.comparing import column
from tillbook.functions.money import Total, kurus_to_lira, line_value, total
from tillbook.validation.trade_rules import is_price_outlier


def create_doubles_df(spark, **columns):
    arrays = {
        name: pa.array(map(float, values), pa.float64())
        for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays))


def test_total_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    line_items = [
        (
            rng.randrange(1, 9),
            Decimal(rng.randrange(1, 99999)) / 100,
            Decimal(rng.randrange(999)) / 10,
        )
        for _ in range(5000)
    ]
    expected = sum(
        quantity * price * (1 - discount / 100)
        for quantity, price, discount in line_items
    )
    df = create_doubles_df(
        spark,
        **dict(zip(["quantity", "selling_price", "discount_pct"], zip(*line_items))),
    )

    totals = {
        df.repartition(num_partitions).agg(total(line_value())).first()[0]
        for num_partitions in (1, 3, 7)
    }

    assert totals == {float(expected)}


@pytest.mark.parametrize(
    "amounts", [[1e-12, 3e-12], [1e300, 1e300], [0.1234567890123, 5], [1e11, 0.01]]
)
def test_total_includes_amounts_outside_decimal_range(spark, amounts):
    actual = create_doubles_df(spark, amount=amounts).agg(total("amount")).first()[0]
    assert actual == pytest.approx(sum(amounts), rel=1e-15, abs=0)


def test_total_of_empty_input_is_zero(spark):
    assert create_doubles_df(spark, amount=[]).agg(total("amount")).first()[0] == 0


def test_equal_ratios_are_identical_doubles(spark):
    factors = range(1, 200)
    df = create_doubles_df(
        spark,
        key=factors,
        part=[k / 10 for k in factors],
        whole=[k * 3 / 10 for k in factors],
    )
    shares_df = df.groupBy("key").agg(
        Total.of("part").share_of(Total.of("whole")).alias("share")
    )
    assert len(set(column(shares_df, "share"))) == 1


def test_kurus_to_lira_matches_decimal_conversion(spark):
    kurus_prices = [Decimal(tenths) / 10 for tenths in range(1, 50000, 7)]
    df = create_doubles_df(
        spark, kurus=kurus_prices, lira=[price / 100 for price in kurus_prices]
    )
    assert df.where(f"{kurus_to_lira('kurus')} != lira").isEmpty()


@pytest.mark.parametrize("tolerance", ["0.5", "0.1", "0.99"])
def test_prices_at_tolerance_boundary_are_not_outliers(spark, tolerance):
    decimal_tolerance = Decimal(tolerance)
    epsilon = Decimal("0.000001")
    cases = [
        (
            list_price * (1 + sign * decimal_tolerance) + sign * excess,
            list_price,
            excess,
        )
        for list_price in (Decimal(cents) / 100 for cents in range(1, 90000, 97))
        for sign in (1, -1)
        for excess in (0, epsilon)
    ]
    df = create_doubles_df(
        spark, **dict(zip(["price", "listed", "beyond"], zip(*cases)))
    )
    outlier_expr = is_price_outlier("price", "listed", float(tolerance))
    assert df.where(f"{outlier_expr} != (beyond > 0)").isEmpty()
