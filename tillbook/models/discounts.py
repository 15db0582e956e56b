"""Estimate how the quantity per sale line varies with its discount."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.settings import DEFAULT_SETTINGS, Settings


def fit_discount_regressions(sales: DataFrame) -> DataFrame:
    """Fit `quantity = intercept + slope * discount_pct` by least squares for each category.

    If the discount is constant, the fit is undefined and its estimates are null. Otherwise, a
    constant quantity gives a zero slope and a null `r_squared`, as there is no variance to explain.
    """
    regressions = sales.groupBy("category").agg(
        F.expr("count(*) AS transactions"),
        F.expr("min(discount_pct) < max(discount_pct) AS determined"),
        F.expr("min(quantity) < max(quantity) AS responds"),
        F.regr_intercept("quantity", "discount_pct").alias("intercept"),
        F.regr_slope("quantity", "discount_pct").alias("slope"),
        F.regr_r2("quantity", "discount_pct").alias("r_squared"),
    )
    return regressions.selectExpr(
        "category",
        "transactions",
        "IF(determined, intercept, NULL) AS intercept",
        "IF(determined, IF(responds, slope, 0), NULL) AS slope",
        "IF(determined AND responds, r_squared, NULL) AS r_squared",
    )


def discount_response(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the extra units per sale line for each percentage point of discount, by category."""
    return fit_discount_regressions(Chain(spark, data_dir, settings).sales)
