"""Reports of rejected, flagged and repaired rows for manual review."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.functions.text import literal, quoted
from tillbook.operators.ordering import top_n_per_group
from tillbook.operators.stacking import union_by_name
from tillbook.schemas import (
    ARTICLES,
    DATE,
    INVENTORY,
    STORES,
    TABLES,
    TRANSACTIONS,
    Table,
)
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.tables import pack_fields
from tillbook.storage import files
from tillbook.storage.workspace import (
    map_tables,
    materialize,
    resolve_output_folder,
    save,
    save_unless_empty,
    run_concurrently,
)
from tillbook.validation.accounts import Accounts
from tillbook.validation.ledger import Ledger, fixed_at
from tillbook.validation.rule import NOT_REJECTED
from tillbook.validation.trade_rules import KurusToLira
from tillbook.validation.value_rules import ParseDate

SAMPLE_SIZE = 50


def build_review_tables(
    chain: Chain, accounts: Accounts, tables: Sequence[Table], folder: str | None = None
) -> dict[str, DataFrame]:
    """Build `quarantine/<table>` and `issues/<table>` for each table, skipping empty results.

    If `folder` is given, also write them there.
    """
    builders = {}
    for table in tables:
        if accounts.rows(table).rejected:
            builders[f"quarantine/{table.name}"] = chain.ledger(table).quarantine
        if accounts.flags(table):
            builders[f"issues/{table.name}"] = chain.ledger(table).issues

    def build_table(name: str) -> DataFrame:
        return (
            save(builders[name](), files.join(folder, name))
            if folder
            else builders[name]()
        )

    return dict(
        zip(
            builders,
            run_concurrently(
                chain.spark, *[partial(build_table, name) for name in builders]
            ),
        )
    )


def get_rejected_transactions(ledger: Ledger) -> DataFrame:
    """Return quarantined transactions, with the date and TRY price if resolved before rejection."""
    return ledger.quarantine(
        f"IF({ledger.passed(ParseDate)}, sale_date, NULL) AS known_date",
        f"IF({ledger.passed(KurusToLira)}, selling_price, NULL) AS price_try",
    )


def quarantine_transactions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return all rejected transactions with their raw text, rule ID and reason.

    `known_date` and `price_try` are null unless the row passed date parsing and currency
    conversion, respectively.
    """
    rejected_df = get_rejected_transactions(
        Chain(spark, data_dir, settings).ledger(TRANSACTIONS)
    )
    return _write_non_empty_tables(
        spark, "quarantine", {TRANSACTIONS: rejected_df}, output_dir
    )[TRANSACTIONS]


def quarantine_masters_and_stock(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the rejected store, article and inventory rows per table, and return their union."""
    chain = Chain(spark, data_dir, settings).open(INVENTORY)
    rejected_dfs = {
        table: chain.ledger(table).quarantine()
        for table in (STORES, ARTICLES, INVENTORY)
    }
    output_dfs = _write_non_empty_tables(spark, "quarantine", rejected_dfs, output_dir)
    return union_by_name(
        pack_fields(df, table, "rule_id", "reason") for table, df in output_dfs.items()
    )


def review_issues(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the flagged rows per table, and return their union with one row per flag."""
    chain = Chain(spark, data_dir, settings).open(*TABLES)
    issue_dfs = {table: chain.ledger(table).issues() for table in TABLES}
    normalized_dfs = [
        df.select("*", F.lit(table.name).alias("table_name")).withColumnsRenamed(
            dict.fromkeys(table.columns_of(DATE), "row_date")
        )
        for table, df in _write_non_empty_tables(
            spark, "issues", issue_dfs, output_dir
        ).items()
    ]
    id_columns = ["transaction_id", "store_id", "article_id"]
    return union_by_name(normalized_dfs).select(
        "table_name", "rule_id", *id_columns, "row_date", "original_date", "reason"
    )


def repair_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per fix, with the raw value, final value and whether the row was kept."""
    chain = Chain(spark, data_dir, settings).open(*TABLES)
    fixable_tables = dict.fromkeys(
        rule.table for rule in chain.rules if rule.verdict().fix
    )
    return union_by_name(_get_fixes(chain.ledger(table)) for table in fixable_tables)


def _get_fixes(ledger: Ledger) -> DataFrame:
    fix_exprs = [f"""IF({fixed_at(position)}, named_struct(
            'rule_id', {literal(rule.rule_id)},
            'column_name', {literal(rule.column)},
            'raw_value', {ledger.raw_text(rule.column)},
            'final_value', string({rule.column})
        ), NULL)""" for position, rule in enumerate(ledger.rules) if rule.verdict().fix]
    return ledger.rows.selectExpr(
        f"{literal(ledger.table.name)} AS table_name",
        f"{ledger.key_values} AS key_values",
        f"inline(array({', '.join(fix_exprs)}))",
        f"{NOT_REJECTED} AS kept",
    ).where("rule_id IS NOT NULL")


def _write_non_empty_tables(
    spark: SparkSession,
    output_name: str,
    tables: Mapping[Table, DataFrame],
    output_dir: str | None,
) -> dict[Table, DataFrame]:
    """Write non-empty tables to `<output_name>/<table>`, and return all tables, even empty ones."""
    folder = files.join(
        resolve_output_folder(spark, output_name, output_dir), output_name
    )
    return map_tables(
        tables, lambda table, df: save_unless_empty(df, files.join(folder, table.name))
    )


def sample_per_rule(
    quarantine_df: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample up to `size` rows per `rule_id` without replacement, numbered by `draw`.

    Each row gets an exponentially distributed sort key from a hash of its content, and the rows
    with the smallest keys are selected. The sample is therefore uniform and independent of row
    order and partitioning. For n identical rows, only the `size` smallest keys are generated: the
    gaps between them are exponential with rates n, n - 1 and so on.
    """
    content = F.struct(*map(quoted, quarantine_df.columns)).alias("content")
    distinct_df = materialize(quarantine_df.groupBy("rule_id", content).count())
    uniform = (
        f"(shiftrightunsigned(xxhash64(content, step, {seed}), 11) + 1) / pow(2, 53)"
    )
    gap = f"-ln({uniform}) / (count - step + 1)"
    sort_key = f"aggregate(sequence(1, nth), 0D, (sum, step) -> sum + {gap})"
    candidates_df = distinct_df.selectExpr(
        "*", f"explode(sequence(1, least(count, {size}))) AS nth"
    )
    sample_df = top_n_per_group(
        candidates_df.withColumn("wait", F.expr(sort_key)),
        ["rule_id"],
        [F.col("wait")],
        "content",
        size,
    )
    rule_counts_df = distinct_df.groupBy("rule_id").agg(
        F.sum("count").alias("rule_rows")
    )
    return sample_df.join(F.broadcast(rule_counts_df), "rule_id").selectExpr(
        "content.*", "rank AS draw", "rule_rows"
    )


def quarantine_review_sample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a uniform, deterministic sample of rejected transactions per rule and return its IDs."""
    quarantine_df = Chain(spark, data_dir, settings).ledger(TRANSACTIONS).quarantine()
    path = files.join(
        resolve_output_folder(spark, "quarantine", output_dir), "review_sample"
    )
    return save(sample_per_rule(quarantine_df), path).select(
        "rule_id", "draw", "rule_rows", "transaction_id", "store_id", "article_id"
    )
