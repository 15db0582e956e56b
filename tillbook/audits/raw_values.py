"""Profile the raw string values of an export, one error type at a time.

Validation rejects a row only for the first rule it fails. These audits apply each check to every
raw row, including duplicates, so they also report errors masked by an earlier failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.parsing import (
    DAY_FIRST_DATE_PATTERN,
    ISO_DATE_PATTERN,
    matches_pattern,
    is_missing,
    parse_date,
)
from tillbook.functions.text import literal
from tillbook.operators.key_groups import (
    count_by_row,
    is_large,
    split_duplicate_candidates,
)
from tillbook.operators.sizing import repartition_if_small
from tillbook.operators.stacking import union_by_name
from tillbook.schemas import DATE, TABLES, TRANSACTIONS, Table
from tillbook.settings import DEFAULT_SETTINGS
from tillbook.sources.tables import pack_fields, read_raw, read_text
from tillbook.validation.engine import validate
from tillbook.validation.rulebook import build_standard_rules
from tillbook.validation.trade_rules import QuantityNotPositive
from tillbook.validation.value_rules import InRange, CastNumericColumns, AllowedValues

# Columns with more distinct values than this skip partial aggregation before the shuffle.
MANY_VALUES = 200_000


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row that has exact duplicates, with its number of extra `copies`."""

    def find_duplicates(table: Table) -> DataFrame:
        df = read_text(spark, data_dir, table)
        if is_large(df):
            df, _ = split_duplicate_candidates(df, table.columns)
        counts_df = df.groupBy(*table.columns).agg(F.expr("count(*) - 1 AS copies"))
        return pack_fields(counts_df.where("copies > 0"), table, "copies")

    return union_by_name(map(find_duplicates, TABLES))


def normalise_missing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer id with its normalised value (null for a walk-in) and row count."""
    counts_df = read_text(spark, data_dir, TRANSACTIONS).groupBy("customer_id").count()
    return counts_df.selectExpr(
        "customer_id AS raw_value",
        f"IF({is_missing('customer_id')}, NULL, customer_id) AS customer_id",
        "count AS lines",
    )


def type_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with an unparseable numeric value. `reason` lists every failing column."""

    def find_cast_failures(table: Table) -> DataFrame:
        ledger = validate(
            read_raw(spark, data_dir, table), table, [CastNumericColumns(table)]
        )
        return pack_fields(ledger.quarantine(), table, "reason")

    return union_by_name(map(find_cast_failures, TABLES))


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string per table, with its parsed date or failure reason."""
    date_strings_df = union_by_name(
        read_text(spark, data_dir, table).select(
            F.lit(table.name).alias("table_name"), F.col(column).alias("date_text")
        )
        for table in TABLES
        for column in table.columns_of(DATE)
    )
    is_iso = matches_pattern("date_text", ISO_DATE_PATTERN)
    is_day_first = matches_pattern("date_text", DAY_FIRST_DATE_PATTERN)
    outcome = f"""CASE
        WHEN parsed_date IS NOT NULL THEN IF({is_iso}, 'iso', 'day_first')
        WHEN {is_iso} OR {is_day_first} THEN 'bad_calendar'
        ELSE 'bad_format'
    END AS outcome"""
    return (
        date_strings_df.groupBy("table_name", "date_text")
        .count()
        .withColumn("parsed_date", F.expr(parse_date("date_text")))
        .selectExpr("table_name", "date_text", outcome, "parsed_date", "count AS lines")
    )


def value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw values that violate a range or allowed-value rule, running each independently."""
    violations_df = union_by_name(
        _find_violations(read_raw(spark, data_dir, table), table) for table in TABLES
    )
    return violations_df.groupBy("rule_id", "raw_value").agg(
        F.expr("count(*) AS lines"),
        F.expr("count_if(broken > 1) AS lines_with_other_violations"),
    )


def _find_violations(raw: DataFrame, table: Table) -> DataFrame:
    ledger = validate(raw, table, [CastNumericColumns(table)])
    value_rules = [
        rule
        for rule in build_standard_rules(DEFAULT_SETTINGS)
        if rule.table is table
        and isinstance(rule, (InRange, AllowedValues, QuantityNotPositive))
    ]
    violation_count = " + ".join(
        f"IF({rule.verdict().reject}, 1, 0)" for rule in value_rules
    )
    violation_structs = ", ".join(
        f"struct({literal(rule.rule_id)} AS rule_id, "
        f"IF({rule.verdict().reject}, {ledger.raw_text(rule.column)}, NULL) AS raw_value)"
        for rule in value_rules
    )
    return ledger.rows.selectExpr(
        f"{violation_count} AS broken",
        f"inline(IF({violation_count} > 0, array({violation_structs}), NULL))",
    ).where("raw_value IS NOT NULL")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and most frequent value of every raw column."""
    value_counts_df = union_by_name(
        _count_values(read_raw(spark, data_dir, table), table) for table in TABLES
    )
    most_frequent = "min(IF(value != '', struct(-lines AS negated, value), NULL))"
    return value_counts_df.groupBy("table_name", "column_name").agg(
        F.expr("sum(lines) AS row_count"),
        F.expr("sum(IF(value IS NULL, lines, 0)) AS null_values"),
        F.expr("sum(IF(value = '', lines, 0)) AS empty_values"),
        F.expr("count_if(value != '') AS distinct_values"),
        F.expr("coalesce(max(length(value)), 0) AS max_length"),
        F.expr(f"{most_frequent}.value AS top_value"),
        F.expr(f"coalesce(-{most_frequent}.negated, 0) AS top_lines"),
    )


def _count_values(raw: DataFrame, table: Table) -> DataFrame:
    high_cardinality_columns = _find_high_cardinality_columns(raw, table)
    per_column_counts = [
        count_by_row(raw.selectExpr(f"string({name}) AS value")).selectExpr(
            f"{literal(name)} AS column_name", "value", "count AS lines"
        )
        for name in high_cardinality_columns
    ]
    low_cardinality_columns = [
        name for name in table.columns if name not in high_cardinality_columns
    ]
    joint_counts = (
        [_count_values_jointly(raw, low_cardinality_columns)]
        if low_cardinality_columns
        else []
    )
    return union_by_name([*joint_counts, *per_column_counts]).withColumn(
        "table_name", F.lit(table.name)
    )


def _find_high_cardinality_columns(raw: DataFrame, table: Table) -> list[str]:
    if not is_large(raw):
        return []
    estimates = raw.agg(
        *[F.approx_count_distinct(name, 0.2) for name in table.columns]
    ).first()
    return [
        name
        for name, cardinality in zip(table.columns, estimates)
        if cardinality > MANY_VALUES
    ]


def _count_values_jointly(raw: DataFrame, columns: list[str]) -> DataFrame:
    weighted_df = repartition_if_small(raw).selectExpr(
        *[f"string({name})" for name in columns], "1L"
    )
    # Add a zero-weight row of nulls so that the columns of an empty table are still profiled.
    placeholder_df = raw.sparkSession.range(1, numPartitions=1).selectExpr(
        *["NULL" for _ in columns], "0L"
    )
    return (
        weighted_df.union(placeholder_df)
        .toDF(*columns, "weight")
        .unpivot("weight", columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.sum("weight").alias("lines"))
    )
