"""Validate saved report requests and join them to facts.

Each request resolves to a few scopes: the whole chain, a region or a single store. Every store
belongs to exactly three scopes. Facts are aggregated once per scope and then joined to the
requests, so a thousand chain-wide requests do not each fan out to every store.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.functions.calendar import month_label
from tillbook.functions.parsing import parse_iso_date
from tillbook.operators.lookup import materialize_for_join
from tillbook.operators.stacking import union_by_name
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.tables import read_feed
from tillbook.storage.workspace import materialize, measure

_CHAIN_SCOPE = "'chain'"
_REGION_SCOPE = "'region:' || region"
_STORE_SCOPE = "'store:' || store_id"
_SCOPE_SALT_BUCKETS = 64
_OPTION_COLUMNS = (
    "request_id",
    "first_day",
    "last_day",
    "top_n",
    "min_units_for_margin_pct",
)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "report_requests")


def validate_requests(
    requests: DataFrame, stores: DataFrame, defaults: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fill in defaults, parse dates, and add `status` and `unknown_value` to every request."""
    with_defaults = requests.selectExpr(
        "request_id",
        *[
            f"transform(coalesce({name}, array()), item -> coalesce(item, '')) AS {name}"
            for name in ("store_ids", "regions")
        ],
        "date_from",
        "date_to",
        f"{parse_iso_date('date_from')} AS first_day",
        f"{parse_iso_date('date_to')} AS last_day",
        f"coalesce(top_n, {defaults.top_n}) AS top_n",
        f"coalesce(min_units_for_margin_pct, {defaults.min_units_for_margin_pct})"
        " AS min_units_for_margin_pct",
    )
    status_expr = """CASE
        WHEN date_from IS NOT NULL AND first_day IS NULL THEN 'bad_date'
        WHEN date_to IS NOT NULL AND last_day IS NULL THEN 'bad_date'
        WHEN top_n < 1 OR min_units_for_margin_pct < 0 THEN 'bad_setting'
        WHEN first_day > last_day THEN 'bad_range'
        ELSE coalesce(stray.fault, 'ok')
    END"""
    return (
        with_defaults.join(
            _find_first_unknown_values(with_defaults, stores), "request_id", "left"
        )
        .withColumn("status", F.expr(status_expr))
        .withColumn(
            "unknown_value", F.expr("IF(status = stray.fault, stray.value, NULL)")
        )
        .drop("stray")
    )


def _find_first_unknown_values(requests: DataFrame, stores: DataFrame) -> DataFrame:
    checks = (
        ("store_ids", "store_id", "unknown_store"),
        ("regions", "region", "unknown_region"),
    )
    unknown_values = union_by_name(
        requests.selectExpr(
            "request_id", f"posexplode({array_col}) AS (place, {column})"
        )
        .join(stores, column, "left_anti")
        .selectExpr(
            "request_id",
            f"struct({priority} AS turn, place, '{status}' AS fault, {column} AS value) AS stray",
        )
        for priority, (array_col, column, status) in enumerate(checks)
    )
    return unknown_values.groupBy("request_id").agg(F.min("stray").alias("stray"))


class Selections:
    """Valid report requests, resolved to scopes for joining to facts."""

    def __init__(
        self,
        requests: DataFrame,
        stores: DataFrame,
        defaults: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self._regions = stores.select("store_id", "region")
        valid, self._span = measure(
            validate_requests(requests, stores, defaults).where("status = 'ok'"),
            first=F.expr("min(coalesce(string(first_day), '0001-01-01'))"),
            last=F.expr("max(coalesce(string(last_day), '9999-12-31'))"),
        )
        self.ids = valid.select("request_id")
        self._scopes = materialize(_resolve_request_scopes(valid, self._regions))

    def within_reach(self, sales: DataFrame) -> DataFrame:
        """Filter sales facts to the overall requested date range, so only that range is read."""
        start, end = (
            F.lit(self._span[bound]).cast("date") for bound in ("first", "last")
        )
        month_filter = F.col("month").between(month_label(start), month_label(end))
        return sales.where(month_filter & F.col("day").between(start, end))

    def with_rows(self, facts: DataFrame) -> DataFrame:
        """Join each fact row to every request that selects its store, regardless of date.

        Adds the request's id, `first_day`, `last_day` and ranking options as columns. Every row
        belongs to the chain scope, so the join is salted for multi-store scopes to avoid skew.
        """
        num_buckets = f"IF(startswith(scope, 'store:'), 1, {_SCOPE_SALT_BUCKETS})"
        scoped = _explode_scopes(facts.join(self._regions, "store_id"))
        salted_facts = scoped.withColumn(
            "slice", F.pmod(F.xxhash64(*facts.columns), F.expr(num_buckets))
        )
        salted_scopes = self._scopes.withColumn(
            "slice", F.expr(f"explode(sequence(0L, {num_buckets} - 1))")
        )
        return salted_facts.join(salted_scopes, ["scope", "slice"])

    def with_totals(
        self, facts: DataFrame, group_cols: list[str], measures: list[Column]
    ) -> DataFrame:
        """Like `with_rows`, but aggregate the facts by scope and `group_cols` before the join."""
        store_scopes = self._scopes.select(
            F.expr("substr(scope, 7) AS store_id"), "scope"
        ).where(f"scope = {_STORE_SCOPE}")
        stores = self._regions.join(
            store_scopes.distinct(), "store_id", "left"
        ).selectExpr(
            "store_id",
            f"array_compact(array({_CHAIN_SCOPE}, {_REGION_SCOPE}, scope)) AS scopes",
        )
        scoped = facts.join(materialize_for_join(stores), "store_id").withColumn(
            "scope", F.explode("scopes")
        )
        return (
            scoped.groupBy("scope", *group_cols)
            .agg(*measures)
            .join(self._scopes, "scope")
        )


def load_selections(chain: Chain) -> Selections:
    """Load the valid requests from a chain's data directory."""
    return Selections(
        read_requests(chain.spark, chain.data_dir), chain.stores, chain.settings
    )


def _explode_scopes(df: DataFrame) -> DataFrame:
    scopes = f"array({_CHAIN_SCOPE}, {_REGION_SCOPE}, {_STORE_SCOPE})"
    return df.withColumn("scope", F.explode(F.expr(scopes)))


def _resolve_request_scopes(requests: DataFrame, stores: DataFrame) -> DataFrame:
    """Resolve each request to scopes that cover each of its stores exactly once."""
    store_scopes = (
        requests.withColumn("store_id", F.explode(F.array_distinct("store_ids")))
        .join(stores, "store_id")
        .where("size(regions) = 0 OR array_contains(regions, region)")
        .selectExpr(*_OPTION_COLUMNS, f"{_STORE_SCOPE} AS scope")
    )
    region_or_chain_scopes = (
        requests.where("size(store_ids) = 0")
        .withColumn("region", F.explode_outer(F.array_distinct("regions")))
        .selectExpr(
            *_OPTION_COLUMNS, f"coalesce({_REGION_SCOPE}, {_CHAIN_SCOPE}) AS scope"
        )
    )
    return store_scopes.union(region_or_chain_scopes)


def check_report_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate each saved request and count the stores selected by each valid one.

    The status is the first of `bad_date`, `bad_setting`, `bad_range`, `unknown_store` and
    `unknown_region` that applies, or else `ok`.
    """
    stores = Chain(spark, data_dir, settings).stores.select("store_id", "region")
    validated = materialize(
        validate_requests(read_requests(spark, data_dir), stores, settings)
    )
    store_counts = (
        _resolve_request_scopes(validated, stores)
        .join(_explode_scopes(stores).groupBy("scope").count(), "scope")
        .groupBy("request_id")
        .agg(F.sum("count").alias("stores"))
    )
    return validated.join(store_counts, "request_id", "left").selectExpr(
        "request_id",
        "status",
        "unknown_value",
        "IF(status = 'ok', coalesce(stores, 0), NULL) AS selected_stores",
        "top_n",
        "min_units_for_margin_pct",
    )
