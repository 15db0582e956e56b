"""Read a completed report using only its output folder, as an external consumer would."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import InputError
from tillbook.functions.money import total
from tillbook.operators.stacking import create_local_table, union_by_name
from tillbook.report.manifest import MANIFEST_FILE
from tillbook.sources.csv_files import CSV_OPTIONS, read_csv
from tillbook.storage import files
from tillbook.storage.attempts import find_last_finished_attempt
from tillbook.storage.workspace import run_concurrently


@dataclass(frozen=True)
class PublishedReport:
    """A report written to `folder` by a single run attempt."""

    spark: SparkSession
    folder: str

    @classmethod
    def current(cls, spark: SparkSession, output_dir: str) -> "PublishedReport":
        """Return the latest completed report in `output_dir`."""
        if folder := find_last_finished_attempt(spark, str(output_dir), MANIFEST_FILE):
            return cls(spark, folder)
        raise InputError(f"{output_dir} holds no finished report")

    @cached_property
    def manifest(self) -> dict:
        return files.read_json(self.spark, files.join(self.folder, MANIFEST_FILE))

    @property
    def table_names(self) -> list[str]:
        """The CSV tables, such as `kpis/summary`."""
        outputs = self.manifest["outputs"]
        return [path.removesuffix(".csv") for path in outputs if path.endswith(".csv")]

    def table(self, name: str) -> DataFrame:
        """Read a CSV table with all columns as strings."""
        return read_csv(self.spark, files.join(self.folder, f"{name}.csv"))

    def record_counts(self) -> DataFrame:
        """Return the `output_name` and `row_count` of each CSV table."""
        output_name = F.regexp_extract(
            "_metadata.file_path", r".*/attempt-\d+/(.*)\.csv/", 1
        )
        records_df = self._parsed(*self.table_names, schema="first_field string")
        return records_df.groupBy(output_name.alias("output_name")).agg(
            F.count("*").alias("row_count")
        )

    def revenues(self) -> DataFrame:
        """Return the `output_name` and total `revenue` of each KPI table with a revenue column."""
        names = [name for name in self.table_names if name.startswith("kpis/")]
        tables = run_concurrently(
            self.spark, *[partial(self._parsed, name) for name in names]
        )
        revenue_dfs = [
            df.select(F.lit(name).alias("output_name"), F.col("revenue").cast("double"))
            for name, df in zip(names, tables)
            if "revenue" in df.columns
        ]
        empty_df = create_local_table(
            self.spark, [], "output_name string, revenue double"
        )
        return (
            union_by_name([empty_df, *revenue_dfs])
            .groupBy("output_name")
            .agg(total("revenue").alias("revenue"))
        )

    def _parsed(self, *names: str, schema: str | None = None) -> DataFrame:
        """Read tables with Spark's built-in CSV reader, for when strings need not be exact."""
        paths = [
            files.literal_pattern(files.join(self.folder, f"{name}.csv"))
            for name in names
        ]
        return self.spark.read.options(**CSV_OPTIONS, multiLine=True).csv(
            paths, schema, lineSep="\n"
        )
