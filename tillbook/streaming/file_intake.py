"""Ingest till files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.parsing import parse_date
from tillbook.operators.stacking import union_by_name
from tillbook.sources.till_files import (
    TILL_FILES,
    inspect_files,
    records_of,
    refused_files,
)
from tillbook.storage import files
from tillbook.storage.stored_table import StoredTable
from tillbook.storage.workspace import cached, resolve_output_folder
from tillbook.streaming.runner import run_available_now, read_or_empty, read_stream

# A record is late if its file arrives more than this many days after the sale.
LATE_THRESHOLD_DAYS = 7

_DELIVERY_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, csv_text string"
)


def receipts(inspected: DataFrame) -> DataFrame:
    """Return one row per file with its status and its total, undated and late record counts."""
    files_df = inspected.withColumn("received_day", F.to_date("received_at"))
    group_cols = ["file_id", "received_day", "status"]
    records_df = records_of(files_df, *group_cols[1:]).withColumn(
        "day", F.expr(parse_date("sale_date"))
    )
    return (
        union_by_name([files_df.select(*group_cols), records_df])
        .groupBy(*group_cols)
        .agg(
            F.expr("count(record_number) AS records"),
            F.expr("count(record_number) - count(day) AS undated_records"),
            F.expr(
                f"count_if(datediff(received_day, day) > {LATE_THRESHOLD_DAYS}) AS late_records"
            ),
        )
    )


def stream_file_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each file exactly once and report daily counts of rejected files and late records.

    Records from valid files are appended to the `raw` table. Invalid files are quarantined.
    """
    folder = resolve_output_folder(spark, "file_intake", output_dir)
    deliveries_df = read_stream(
        spark, data_dir, TILL_FILES, StructType.fromDDL(_DELIVERY_SCHEMA)
    )
    inspected_df = inspect_files(deliveries_df.dropDuplicates(["file_id"]))
    transforms = {"raw": records_of, "quarantine": refused_files, "receipts": receipts}
    tables = {
        name: StoredTable(spark, files.join(folder, name, TILL_FILES))
        for name in transforms
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for name, transform in transforms.items():
                tables[name].append(transform(batch_df), batch_id)

    run_available_now(folder, {"file_intake": (inspected_df, process_batch)})
    return (
        read_or_empty(tables["receipts"], receipts(inspected_df).schema)
        .groupBy("received_day")
        .agg(
            F.expr("count(*) AS files"),
            F.expr("count_if(status != 'ok') AS refused_files"),
            *[
                F.sum(name).alias(name)
                for name in ("records", "undated_records", "late_records")
            ],
        )
    )
