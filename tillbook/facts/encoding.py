"""Compact fact table encoding for clients: dictionary-encoded IDs and dates as day offsets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.facts.cube import Cube, build_cube, get_date_bounds
from tillbook.functions.calendar import date_literal, month_label, week_start
from tillbook.operators.lookup import materialize_for_join
from tillbook.operators.ordering import with_global_row_numbers
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.storage import files
from tillbook.storage.workspace import (
    materialize,
    resolve_output_folder,
    save_all,
    run_concurrently,
)


def encode(cube: Cube) -> Cube:
    """Return the seven encoded tables, plus `bounds`, which holds the origin of the day offsets.

    `stores` and `articles` become dictionaries that map IDs to dense, zero-based indexes in code
    point order. Measures are unchanged.
    """
    stores, articles, bounds = run_concurrently(
        cube["sales"].sparkSession,
        lambda: _build_encoding_dictionary(cube["stores"], "store"),
        lambda: _build_encoding_dictionary(cube["articles"], "article"),
        lambda: materialize(get_date_bounds(cube)),
    )
    origin = date_literal(bounds.select("origin").first().origin)

    def to_offset(day: Column | str) -> Column:
        return F.datediff(day, origin)

    def encode_store_facts(name: str, period: str) -> DataFrame:
        measures = cube[name].drop("store_id", period).columns
        indexed_df = cube[name].join(stores, "store_id")
        return indexed_df.select(
            "store_index", to_offset(period).alias(f"{period}_offset"), *measures
        )

    period_columns = [
        to_offset("day").alias("day_offset"),
        to_offset(week_start("day")).alias("week_offset"),
        month_label("day").alias("month"),
    ]
    sales = cube["sales"].join(stores, "store_id").join(articles, "article_id")
    return {
        "stores": stores,
        "articles": articles,
        "bounds": bounds,
        "periods_by_day": cube["periods_by_day"].select(*period_columns),
        "sales": sales.select(
            "store_index",
            "article_index",
            *period_columns,
            "units",
            "revenue",
            "cost",
            "transactions",
        ),
        "inventory": encode_store_facts("inventory", "week"),
        "returns": encode_store_facts("returns", "day"),
        "reconcile": encode_store_facts("reconcile", "week"),
    }


def _build_encoding_dictionary(master_df: DataFrame, entity: str) -> DataFrame:
    numbered_df = with_global_row_numbers(master_df, {"position": [f"{entity}_id"]})
    return materialize_for_join(
        numbered_df.selectExpr(f"position - 1 AS {entity}_index", *master_df.columns)
    )


def facts_encoded(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all encoded fact tables and their dictionaries, and return the encoded sales."""
    folder = resolve_output_folder(spark, "cube", output_dir)
    encoded_cube = encode(build_cube(Chain(spark, data_dir, settings), folder))
    return save_all(encoded_cube, files.join(folder, "encoded"))["sales"]
