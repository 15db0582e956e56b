"""Filter validated rows to the stores and regions requested for a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import SettingsError
from tillbook.settings import Settings
from tillbook.sources.csv_files import write_csv
from tillbook.storage.workspace import resolve_output_folder

# An error message lists at most this many valid values, plus the path to the full list.
_MAX_VALUES_IN_MESSAGE = 500


def at_selected_stores(settings: Settings) -> Column:
    """Build a filter condition on both `store_id` and `region`. An empty list matches all rows."""
    condition = F.lit(True)
    if settings.stores:
        condition &= F.col("store_id").isin(*settings.stores)
    if settings.regions:
        condition &= F.col("region").isin(*settings.regions)
    return condition


def check_selection(stores_df: DataFrame, settings: Settings) -> None:
    """Raise `SettingsError` if a requested store or region is not in the clean stores table.

    An unknown value is treated as a typo rather than an empty selection.
    """
    for label, column, requested in (
        ("store", "store_id", settings.stores),
        ("region", "region", settings.regions),
    ):
        if not requested:
            continue
        values_df = stores_df.select(column).distinct()
        matched = {
            row[0] for row in values_df.where(F.col(column).isin(*requested)).collect()
        }
        unknown = [value for value in requested if value not in matched]
        if unknown:
            raise SettingsError(
                f"Unknown {label} '{unknown[0]}'. Valid {label}s: {_format_valid_values(values_df)}"
            )


def _format_valid_values(values_df: DataFrame) -> str:
    """Write all valid values to CSV and return a capped list of them, followed by the CSV path."""
    spark = values_df.sparkSession
    sorted_df = values_df.orderBy(*values_df.columns)
    path = resolve_output_folder(spark, f"valid_{values_df.columns[0]}s")
    write_csv(sorted_df, path)
    preview = ", ".join(row[0] for row in sorted_df.take(_MAX_VALUES_IN_MESSAGE))
    return f"{preview} (all {values_df.count()} are listed in {path})"
