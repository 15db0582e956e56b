"""Detect runs of transaction numbers that appear script-generated rather than recorded at tills.

Consecutive numbers come from different stores and customers, so their weather and discounts vary.
In an injected batch they do not. Long uniform runs also occur by chance on days when most rows
share the same values, so runs are scored by probability rather than by length alone.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillbook.audits.transaction_ids import read_numbered_lines
from tillbook.functions.text import Sql, literal
from tillbook.operators.ordering import with_greatest_before
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.storage.workspace import materialize

MIN_RUN_LENGTH = 4

# Weight reduction for a row that adds a new date to a run, relative to one on a date already seen.
FURTHER_DATE_DISCOUNT = 0.5

# Expected number of runs reported purely by chance, across the whole table.
EXPECTED_FALSE_POSITIVES = 0.01

# Pseudo-count for smoothing a small-sample rate towards the rate of the next broader group.
_PRIOR_LINES = 20


def find_suspicious_runs(lines_df: DataFrame, as_of: date) -> DataFrame:
    """Return the statistically unlikely uniform runs in the output of `read_numbered_lines`.

    `surprise` is the negative log10 probability of a run reaching its length,
    scaled down as the run spans more dates.
    """
    uniformity = (
        f"(1 - {literal(FURTHER_DATE_DISCOUNT)} * (count(*) - 1) / sum(repeats))"
    )
    run_days_df = materialize(_aggregate_runs_by_day(lines_df, as_of))
    global_stats = run_days_df.selectExpr(
        "coalesce(sum(ids), 1) AS ids",
        "(coalesce(sum(repeats), 0) + 1) / (coalesce(sum(ids), 0) + 2) AS repeat_rate",
        "coalesce(sum(IF(look.in_future, ids, 0)) / sum(ids), 0) AS future_rate",
    ).first()
    return (
        _estimate_continuation_probability(run_days_df, global_stats)
        .groupBy(
            "first_number",
            "look.weather_condition",
            "look.discount_pct",
            "look.in_future",
        )
        .agg(
            F.expr("max(last_number) AS last_number"),
            F.expr("sum(ids) AS ids"),
            F.expr("count(*) AS dates"),
            F.expr("min(day) AS first_date"),
            F.expr("max(day) AS last_date"),
            F.expr(f"-sum(repeats * log10(chance)) * {uniformity} AS surprise"),
        )
        .where(
            F.col("surprise") > math.log10(global_stats.ids / EXPECTED_FALSE_POSITIVES)
        )
    )


def _aggregate_runs_by_day(lines_df: DataFrame, as_of: date) -> DataFrame:
    """Count `ids` and `repeats` (ids other than the run's first) per run and day.

    A run is a sequence of ids with the same signature (`look`): weather, discount and future flag.
    """
    signature = f"struct(weather_condition, discount_pct, day > {literal(as_of)} AS in_future) AS look"
    deduplicated_df = lines_df.groupBy("id_number").agg(
        F.expr(f"min(struct(id_number, day, {signature})) AS line")
    )
    run_starts_df = with_greatest_before(
        deduplicated_df, "id_number", "line", "previous"
    ).selectExpr("line.*", "IF(line.look = previous.look, NULL, id_number) AS start")
    return (
        with_greatest_before(run_starts_df, "id_number", "start", "earlier_start")
        .groupBy(
            F.coalesce("start", "earlier_start").alias("first_number"), "look", "day"
        )
        .agg(
            F.expr("count(*) AS ids"),
            F.expr("count_if(start IS NULL) AS repeats"),
            F.expr("max(id_number) AS last_number"),
        )
    )


def _estimate_continuation_probability(
    run_days_df: DataFrame, global_stats: Row
) -> DataFrame:
    """Add `chance`, the probability that a run continues by one row, estimated from other runs.

    For a valid date, the estimate uses the runs with the same signature on that day. A future date
    is a data error, so each additional row must also happen to be future-dated.
    """

    def sum_counts_by(name: str, *keys: str) -> DataFrame:
        totals = F.expr(f"struct(sum(ids) AS ids, sum(repeats) AS repeats) AS {name}")
        return run_days_df.groupBy(*keys).agg(totals)

    def leave_one_out_rate(name: str, prior_rate: Sql) -> Sql:
        smoothed_repeats = f"{name}.repeats - repeats + {_PRIOR_LINES} * {prior_rate}"
        return f"({smoothed_repeats}) / ({name}.ids - ids + {_PRIOR_LINES})"

    signature_rate = leave_one_out_rate("same_look", literal(global_stats.repeat_rate))
    future_repeat_rate = f"{signature_rate} * {literal(global_stats.future_rate)}"
    long_runs_df = sum_counts_by("run", "first_number").where(
        F.col("run.ids") >= MIN_RUN_LENGTH
    )
    probability = f"IF(look.in_future, {future_repeat_rate}, {leave_one_out_rate('same_day', signature_rate)})"
    return (
        run_days_df.join(long_runs_df, "first_number", "left_semi")
        .join(sum_counts_by("same_day", "look", "day"), ["look", "day"])
        .join(sum_counts_by("same_look", "look"), "look")
        .withColumn("chance", F.expr(probability))
    )


def injected_batch_detection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per run of consecutive ids with improbably uniform dates, weather and discounts."""
    lines_df = read_numbered_lines(spark, data_dir, "weather_condition", "discount_pct")
    return find_suspicious_runs(lines_df, settings.as_of)
