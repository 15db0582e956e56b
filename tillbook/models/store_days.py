"""Separate store size from day effects to detect anomalous store-days.

A store-day's expected sale line count is a store factor times a day factor, constrained to match
the observed totals per store and per day. Stores start trading on different dates and miss days,
so there is no closed form and the factors are estimated by iterative proportional fitting.

Only the day factors, one value per calendar day, are held on the driver. Store factors are derived
from them in each iteration, and stores with the same trading days are aggregated into one row.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.errors import FitError
from tillbook.models.parameters import array_literal
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.storage.workspace import materialize

# Convergence tolerance: the maximum relative error in any daily total.
TOLERANCE = 1e-11
MAX_ITERATIONS = 2_000

_ANDERSON_HISTORY_SIZE = 40


def with_expected_transactions(store_days: DataFrame) -> DataFrame:
    """Add `expected` and `ratio` to rows of `store_id`, `day` and positive `transactions`."""
    store_days = materialize(store_days)
    per_day = (
        store_days.groupBy("day").agg(F.sum("transactions").alias("total")).toArrow()
    )
    calendar = per_day.select(["day"])
    day_totals = per_day["total"].to_numpy()
    calendar = calendar.append_column(
        "place", pa.array(range(len(calendar)), pa.int32())
    )
    indexed = store_days.join(
        F.broadcast(store_days.sparkSession.createDataFrame(calendar)), "day"
    )
    trading_patterns = materialize(
        indexed.groupBy("store_id")
        .agg(
            F.expr("sort_array(collect_list(place)) AS places"),
            F.expr("sum(transactions) AS total"),
        )
        .groupBy("places")
        .agg(F.sum("total").alias("total"))
    )

    def compute_residual(log_factors: np.ndarray) -> np.ndarray:
        store_factor_sums = _sum_store_factors_per_day(
            trading_patterns, np.exp(log_factors)
        )
        return np.log(day_totals / store_factor_sums) - log_factors

    factor = _to_double_array(
        np.exp(_solve_fixed_point(compute_residual, np.zeros(len(day_totals))))
    )[F.col("place")]
    store_window = Window.partitionBy("store_id")
    expected = (
        factor
        * F.sum("transactions").over(store_window)
        / F.sum(factor).over(store_window)
    )
    fitted = indexed.select(*store_days.columns, expected.alias("expected"))
    return fitted.withColumn("ratio", F.expr("transactions / expected"))


def _sum_store_factors_per_day(
    trading_patterns: DataFrame, day_factors: np.ndarray
) -> np.ndarray:
    """Derive store factors from `day_factors`, and sum them over the stores trading on each day."""
    sums = (
        trading_patterns.withColumn("factors", _to_double_array(day_factors))
        .selectExpr(
            "places",
            "total / aggregate(places, 0D, (sum, at) -> sum + factors[at]) AS factor",
        )
        .selectExpr("explode(places) AS place", "factor")
        .groupBy("place")
        .agg(F.sum("factor"))
    )
    return np.array([total for _, total in sorted(sums.collect())])


def _to_double_array(values: np.ndarray) -> Column:
    return array_literal(values.tolist(), "array<double>")


def _solve_fixed_point(
    residual_fn: Callable[[np.ndarray], np.ndarray], x: np.ndarray
) -> np.ndarray:
    """Solve `residual_fn(x) = 0` by fixed-point iteration with Anderson acceleration.

    Plain iteration converges slowly when stores share few days, so extrapolate from recent
    iterates. If that at least doubles the residual norm, reset the history and take a plain step.
    """
    iterates, residuals = [], []
    for _ in range(MAX_ITERATIONS):
        residual = residual_fn(x)
        if np.abs(residual).max(initial=0) <= TOLERANCE:
            return x
        if len(residuals) > 1 and not np.linalg.norm(residual) < 2 * np.linalg.norm(
            residuals[-1]
        ):
            x = iterates[-1] + residuals[-1]
            iterates = []
            residuals = []
            continue
        iterates = [*iterates, x][-_ANDERSON_HISTORY_SIZE:]
        residuals = [*residuals, residual][-_ANDERSON_HISTORY_SIZE:]
        iterate_diffs = np.diff(iterates, axis=0).T
        residual_diffs = np.diff(residuals, axis=0).T
        weights = np.linalg.lstsq(residual_diffs, residual, rcond=None)[0]
        x = x + residual - np.clip((iterate_diffs + residual_diffs) @ weights, -5, 5)
    raise FitError(f"Store and day factors did not settle in {MAX_ITERATIONS} passes")


def expected_store_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return actual and expected sale line counts and their ratio for each store-day with sales."""
    sales = Chain(spark, data_dir, settings).sales
    return with_expected_transactions(
        sales.groupBy("store_id", "day").agg(F.expr("count(*) AS transactions"))
    )
