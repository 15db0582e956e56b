"""Locate and read the Parquet or CSV tables in a data folder."""

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import InputError
from tillbook.functions.text import quoted
from tillbook.operators.stacking import union_by_name
from tillbook.schemas import TABLES, Table
from tillbook.sources.csv_files import extract_csv_error, read_csv
from tillbook.storage import files
from tillbook.storage.workspace import materialize

# Validation adds these columns, so extra input columns that collide with them are renamed.
_RESERVED_NAMES = {
    "table_name",
    "rule_id",
    "reason",
    "original_date",
    "known_date",
    "price_try",
}


def find_table_path(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return the file or folder path of a table stored under any of `names`."""
    candidates = [
        f"{name}.{ext}" for name in dict.fromkeys(names) for ext in ("parquet", "csv")
    ]
    for candidate in candidates:
        path = files.join(data_dir, candidate)
        if files.exists(spark, path):
            return path
    raise InputError(
        f"Input file not found in {data_dir}: expected {' or '.join(candidates)}"
    )


def read_feed(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Read a table from the data folder with its stored schema."""
    return _read_path(spark, find_table_path(spark, data_dir, *names))


def _read_path(spark: SparkSession, path: str) -> DataFrame:
    if not files.size(spark, path):
        raise InputError(
            f"{path} is empty, so it has none of the columns that are needed"
        )
    if path.endswith(".csv"):
        return read_csv(spark, path)
    return spark.read.parquet(files.literal_pattern(path))


def read_raw(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one of the four raw input tables, with declared columns first and extra columns last."""
    return conform_to_schema(read_feed(spark, data_dir, table.name, table.label), table)


def stage_input_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the input table at `path` for repeated scans, materializing CSV to parse it only once."""
    if not path.endswith(".csv"):
        return conform_to_schema(_read_path(spark, path), table)
    try:
        return materialize(conform_to_schema(_read_path(spark, path), table))
    except (PySparkException, Py4JJavaError) as error:
        if csv_error := extract_csv_error(error):
            raise InputError(f"{path} is not valid CSV: {csv_error}") from error
        raise


def read_text(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table's declared columns as strings, replacing nulls with empty strings."""
    return cast_to_strings(read_raw(spark, data_dir, table).select(*table.columns))


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Apply the declared column names and order. Raise `InputError` if a column is missing."""
    if table.dated_by and table.dated_by not in df.columns:
        df = df.withColumnRenamed(table.export_header(table.dated_by), table.dated_by)
    require_columns(df, table.columns, table.name)
    if df.columns == table.columns:
        return df
    extra_columns = [name for name in df.columns if name not in table.types]
    reordered_df = df.select(*table.columns, *map(quoted, extra_columns))
    conflicts = [
        name
        for name in extra_columns
        if name.startswith("_") or name.lower() in _RESERVED_NAMES
    ]
    return reordered_df.withColumnsRenamed(
        {name: f"source_{name}" for name in conflicts}
    )


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise InputError(f"Table {table_name} lacks the column(s) {', '.join(missing)}")


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast every column to string, replacing nulls with empty strings."""
    return df.selectExpr(
        *[
            f"coalesce(CAST({name} AS STRING), '') AS {name}"
            for name in map(quoted, df.columns)
        ]
    )


def pack_fields(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Select `table_name`, the declared columns packed into a `fields` array, and `extra_columns`.

    This common schema lets rows from different tables be unioned.
    """
    fields = F.array(*table.columns).alias("fields")
    return df.select(F.lit(table.name).alias("table_name"), fields, *extra_columns)


def list_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared columns of every record in the four input tables, exactly as written."""
    return union_by_name(
        pack_fields(read_text(spark, data_dir, table), table) for table in TABLES
    )
