"""Report writers for each output format.

A writer is any function that takes a report and a folder and returns the paths it wrote, relative
to that folder.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tillbook.report.contents import Report
from tillbook.report.page import write_page
from tillbook.sources.csv_files import write_csv
from tillbook.storage import files
from tillbook.storage.workspace import map_tables

Writer = Callable[[Report, str], Sequence[str]]


def write_csv_tables(report: Report, folder: str) -> list[str]:
    """Write each non-empty table as a folder of CSV files with headers."""
    return write_tables(report.tables(), folder, "csv", write_csv)


def write_parquet_tables(report: Report, folder: str) -> list[str]:
    """Write each non-empty table as Parquet."""
    return write_tables(
        report.tables(), folder, "parquet", lambda df, path: df.write.parquet(path)
    )


def write_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    extension: str,
    write_table: Callable[[DataFrame, str], None],
) -> list[str]:
    """Write all tables concurrently and return their relative paths."""
    tables_by_path = {f"{name}.{extension}": df for name, df in tables.items()}
    return list(
        map_tables(
            tables_by_path, lambda path, df: write_table(df, files.join(folder, path))
        )
    )


WRITERS: dict[str, Writer] = {
    "csv": write_csv_tables,
    "parquet": write_parquet_tables,
    "html": write_page,
}
