"""Effect of weather conditions on store transactions and revenue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.functions.money import total
from tillbook.kpis.sales import pre_aggregate
from tillbook.settings import DEFAULT_SETTINGS, Settings


def aggregate_store_days_with_weather(sales: DataFrame) -> DataFrame:
    """Aggregate transactions and revenue per store and day, with the most frequent weather value.

    Ties are broken by code point order. The weather is empty only if no sale line reports one.
    """
    mode_sort_key = (
        "IF(weather_condition = '', NULL, struct(-transactions, weather_condition))"
    )
    weather_totals = pre_aggregate(
        sales, "region", "store_id", "day", "weather_condition"
    )
    return weather_totals.groupBy("region", "store_id", "day").agg(
        F.expr(f"coalesce(min({mode_sort_key}).weather_condition, '') AS weather"),
        F.sum("transactions").alias("transactions"),
        total("revenue").alias("revenue"),
    )


def weather_effect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare sales per region and weather with the same stores' average for those weekdays.

    Days without sales are treated as missing, not as zero. A `revenue_lift` above 1 means revenue
    was above the baseline.
    """
    weekday_window = Window.partitionBy("store_id", F.weekday("day"))
    baseline_cols = {
        f"usual_{name}": F.avg(name).over(weekday_window)
        for name in ("transactions", "revenue")
    }
    return (
        aggregate_store_days_with_weather(Chain(spark, data_dir, settings).sales)
        .withColumns(baseline_cols)
        .groupBy("region", "weather")
        .agg(
            F.count("*").alias("store_days"),
            F.sum("transactions").alias("transactions"),
            total("revenue").alias("revenue"),
            F.sum("usual_transactions").alias("expected_transactions"),
            F.sum("usual_revenue").alias("expected_revenue"),
        )
        .withColumn("revenue_lift", F.try_divide("revenue", "expected_revenue"))
    )
