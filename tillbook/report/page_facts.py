"""Full-grain fact data for the report page, written by the executors as JavaScript files.

A page opened from disk cannot fetch data but can load scripts, so each fact row is serialised as a
`fact([...]);` call. The files are partitioned by month and store block, and the page loads only the
partitions that match the user's filters.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.facts.cube import Cube
from tillbook.facts.encoding import encode
from tillbook.functions.calendar import date_literal, month_label
from tillbook.operators.lookup import materialize_for_join
from tillbook.operators.stacking import union_by_name
from tillbook.storage import files

FACT_FOLDER = "report_facts"
STORES_PER_BLOCK = 32

# The date column of each table whose grain includes store and date.
DATE_COLUMN_BY_TABLE = {
    "sales": "day",
    "returns": "day",
    "inventory": "week",
    "reconcile": "week",
}

# The columns of each table, in serialisation order.
COLUMNS_BY_TABLE = {
    "bounds": ["origin", "first_day", "last_day"],
    "stores": ["store_index", "store_id", "store_name", "region"],
    "articles": ["article_index", "article_id", "article_name", "category"],
    "periods_by_day": ["day_offset", "week_offset", "month"],
    "sales": [
        "store_index",
        "day_offset",
        "article_index",
        "units",
        "revenue",
        "cost",
        "transactions",
    ],
    "returns": ["store_index", "day_offset", "transactions", "units", "value"],
    "inventory": ["store_index", "week_offset", "cogs", "inventory_value"],
    "reconcile": [
        *["store_index", "week_offset", "articles"],
        *["inventory_sold_qty", "transaction_units", "difference"],
    ],
}

_SHARED_PARTITION = "all"

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_lines(spark: SparkSession, folder: str, *paths: str) -> DataFrame:
    """Read the given files or subfolders of `folder` as lines of text.

    By default Spark starts one file listing task per path. Limit this to one task per core, unless
    the session already sets the listing parallelism.
    """
    if spark.conf.get(_LISTING_PARALLELISM_CONF, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_CONF, str(spark.sparkContext.defaultParallelism)
        )
    return spark.read.text(
        [files.literal_pattern(files.join(folder, path)) for path in paths]
    )


def as_json(name: str, kind: str) -> Column:
    """Serialise a column of type `kind` to JSON. Finite numbers are cast, as `to_json` is slow."""
    json_value = F.regexp_replace(F.to_json(F.array(name)), r"\A\[|\]\z", "")
    if kind not in ("int", "bigint", "double"):
        return json_value
    is_finite = F.expr(f"abs(double({name})) < double('inf')")
    return F.when(is_finite, F.col(name).cast("string")).otherwise(json_value)


def write_fact_scripts(cube: Cube, folder: str) -> list[str]:
    """Write all facts as scripts under `folder` and return their relative paths."""
    encoded_tables = encode(cube)
    origin = date_literal(encoded_tables["bounds"].first().origin)

    def build_script_lines(name: str) -> DataFrame:
        dtypes = dict(encoded_tables[name].dtypes)
        values = [as_json(column, dtypes[column]) for column in COLUMNS_BY_TABLE[name]]
        month = block = F.lit(_SHARED_PARTITION)
        if name in DATE_COLUMN_BY_TABLE:
            month = month_label(
                F.date_add(origin, f"{DATE_COLUMN_BY_TABLE[name]}_offset")
            )
            block = F.expr(f"string(store_index DIV {STORES_PER_BLOCK})")
        line = F.concat(
            F.lit(f'fact(["{name}",'), F.concat_ws(",", *values), F.lit("]);")
        )
        return encoded_tables[name].select(
            month.alias("month"), block.alias("block"), line.alias("line")
        )

    lines_df = union_by_name(map(build_script_lines, COLUMNS_BY_TABLE)).hint(
        "rebalance", "month", "block"
    )
    lines_df.write.partitionBy("month", "block").text(files.join(folder, FACT_FOLDER))
    written_df = read_lines(lines_df.sparkSession, folder, FACT_FOLDER)
    return sorted(
        FACT_FOLDER + path.rpartition(FACT_FOLDER)[2]
        for path in written_df.inputFiles()
    )


def read_fact_scripts(
    spark: SparkSession, folder: str, scripts: list[str]
) -> dict[str, DataFrame]:
    """Read the dated tables in `scripts` as strings, adding `store_id`, `region` and `date`."""
    values = F.from_json(F.expr("substr(value, 6, length(value) - 7)"), "array<string>")

    def read_table(name: str) -> DataFrame:
        table_paths = [
            path
            for path in scripts
            if name in DATE_COLUMN_BY_TABLE or f"/month={_SHARED_PARTITION}/" in path
        ]
        lines_df = read_lines(spark, folder, *table_paths)
        parsed_df = lines_df.where(
            F.col("value").startswith(f'fact(["{name}",')
        ).select(values.alias("row"))
        return parsed_df.select(
            *[
                F.col("row")[index].alias(column)
                for index, column in enumerate(COLUMNS_BY_TABLE[name], 1)
            ]
        )

    bounds = read_table("bounds").first()
    stores_df = materialize_for_join(read_table("stores"))
    origin = F.lit(bounds and bounds.origin).cast("date")
    return {
        name: read_table(name)
        .join(stores_df, "store_index")
        .withColumn(
            "date", F.date_add(origin, F.col(f"{date_column}_offset").cast("int"))
        )
        for name, date_column in DATE_COLUMN_BY_TABLE.items()
    }
