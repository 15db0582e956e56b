"""Forecast each store's daily units as its recent level times a chain-wide weekday factor."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.functions.calendar import date_literal
from tillbook.functions.text import literal
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.storage.workspace import materialize, resolve_output_folder, save_all

HORIZON_DAYS = 28

# Half-life of the exponential decay that weights past days in a store's level.
HALF_LIFE_DAYS = 42


def fit_forecast(store_days: DataFrame, cutoff_date: date) -> dict[str, DataFrame]:
    """Fit on `units` per store and day through `cutoff_date`. Days without sales count as 0.

    Returns the model as two tables: `weekday_factors`, and `store_levels` with each store's `level`
    and, for comparison, its unweighted daily mean as `baseline_units`.
    """
    cutoff = literal(cutoff_date)
    history = store_days.where(f"day <= {cutoff}")
    weight = f"pow(0.5D, datediff({cutoff}, day) / {HALF_LIFE_DAYS})"
    daily_totals = history.groupBy("day").agg(F.sum("units").alias("units"))
    factors = (
        daily_totals.groupBy(F.weekday("day").alias("weekday"))
        .agg(F.avg("units").alias("mean"))
        .selectExpr("weekday", "mean / avg(mean) OVER () AS factor")
    )
    # Exposure: the weighted units a store with level 1 would sell from each day to the cutoff.
    exposure = F.expr(f"sum({weight} * coalesce(factor, 0)) OVER (ORDER BY day DESC)")
    exposure_by_start_day = (
        daily_totals.agg(F.min("day").alias("first"))
        .selectExpr(f"explode(sequence(0, datediff({cutoff}, first))) AS age")
        .selectExpr(f"date_sub({cutoff}, age) AS day")
        .join(F.broadcast(factors), F.expr("weekday(day) = weekday"), "left")
        .select(F.col("day").alias("first_sale"), exposure.alias("exposure"))
    )
    levels = (
        history.groupBy("store_id")
        .agg(
            F.expr("min(day) AS first_sale"),
            F.expr(
                f"sum(units) / (datediff({cutoff}, min(day)) + 1) AS baseline_units"
            ),
            F.expr(f"sum(units * {weight}) AS weighted_units"),
        )
        .join(F.broadcast(exposure_by_start_day), "first_sale")
        .selectExpr("store_id", "baseline_units", "weighted_units / exposure AS level")
    )
    return {"weekday_factors": factors, "store_levels": levels}


def predict(
    model: dict[str, DataFrame], cutoff_date: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Return `forecast_units` for every store in the model for the `days` after `cutoff_date`."""
    return (
        model["store_levels"]
        .selectExpr("*", f"explode(sequence(1, {days})) AS ahead")
        .withColumn("day", F.date_add(date_literal(cutoff_date), "ahead"))
        .join(
            F.broadcast(model["weekday_factors"]),
            F.expr("weekday(day) = weekday"),
            "left",
        )
        .selectExpr(
            "store_id",
            "day",
            "baseline_units",
            "level * coalesce(factor, 1) AS forecast_units",
        )
    )


def daily_units_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save a model with the last four weeks held out, then backtest it on those weeks."""
    sales = Chain(spark, data_dir, settings).sales
    store_days = materialize(
        sales.groupBy("store_id", "day").agg(F.sum("units").alias("units"))
    )
    latest_date = store_days.agg(F.max("day")).first()[0] or settings.as_of
    cutoff_date = latest_date - timedelta(days=HORIZON_DAYS)
    folder = resolve_output_folder(spark, "models", output_dir)
    model = save_all(fit_forecast(store_days, cutoff_date), folder)
    return (
        predict(model, cutoff_date)
        .join(store_days, ["store_id", "day"], "left")
        .selectExpr(
            "store_id",
            "day",
            "coalesce(units, 0) AS actual_units",
            "baseline_units",
            "forecast_units",
        )
    )
