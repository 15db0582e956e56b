"""Parse CSV files from offline tills, delivered as rows of a table.

Each file has its own header and quoting, and a malformed file must be rejected entirely, which
Spark's CSV reader cannot do. Files are therefore parsed with regular expressions. All quantifiers
are possessive, so matching takes linear time and does not grow the stack, regardless of the input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.text import literal, message
from tillbook.operators.sizing import MEBIBYTE, repartition_if_small
from tillbook.schemas import TRANSACTIONS
from tillbook.sources.csv_files import parse_fields
from tillbook.sources.tables import read_feed, require_columns
from tillbook.storage import files
from tillbook.storage.attempts import begin_attempt
from tillbook.storage.workspace import materialize, resolve_output_folder, save_all

TILL_FILES = "till_files"
DELIVERY_COLUMNS = ("file_id", "file_name", "received_at", "csv_text")

# Records from files above this size are repartitioned across all cores before field parsing.
LARGE_FILE_BYTES = MEBIBYTE

# RFC 4180, accepting LF as well as CRLF line terminators. A lone CR is a literal character.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?>{_QUOTED_FIELD_PATTERN}|(?:[^",\r\n]++|\r(?!\n))*+)'
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))++'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches an entire well-formed file. The %d placeholder is the maximum comma count per record.
_WELL_FORMED_FILE_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,%d}}+(?:\r?\n|\z))*+\z"
)


def inspect_files(deliveries: DataFrame) -> DataFrame:
    """Add each file's `header`, unparsed data `records` and validation `status`.

    The status is `empty`, `malformed` (bad quoting, a duplicate header name or too many fields),
    `missing_column` or `ok`. Extra columns and short records are allowed.
    """
    body = f"IF(startswith(csv_text, {literal(_BYTE_ORDER_MARK)}), substr(csv_text, 2), csv_text)"
    required_columns = f"array({', '.join(map(literal, TRANSACTIONS.columns))})"
    status = f"""CASE
        WHEN header IS NULL THEN 'empty'
        WHEN NOT rlike(body, {message(_WELL_FORMED_FILE_PATTERN, "size(header) - 1")}) THEN 'malformed'
        WHEN size(array_distinct(header)) < size(header) THEN 'malformed'
        WHEN size(array_except({required_columns}, header)) > 0 THEN 'missing_column'
        ELSE 'ok'
    END"""
    return (
        deliveries.withColumn("body", F.expr(body))
        .withColumn(
            "lines", F.expr(f"regexp_extract_all(body, {literal(_RECORD_PATTERN)}, 0)")
        )
        .withColumn("header", F.expr(parse_fields("get(lines, 0)")))
        .withColumn("records", F.expr("slice(lines, 2, size(lines))"))
        # Wrap in a generator so that downstream filters on the status do not re-parse the file.
        .selectExpr(
            *deliveries.columns,
            "header",
            "records",
            f"explode(array({status})) AS status",
        )
    )


def records_of(inspected: DataFrame, *file_columns: str) -> DataFrame:
    """Parse the valid files into raw transactions, with `file_id` and `record_number`."""
    lineage_columns = ["file_id", *file_columns]
    data_columns = TRANSACTIONS.columns
    positions = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in data_columns
    )

    def explode_records(size_filter: Column) -> DataFrame:
        files_df = inspected.where(size_filter).withColumn(
            "places", F.expr(f"array({positions})")
        )
        explode_expr = "posexplode(IF(status = 'ok', records, NULL)) AS (at, record)"
        return files_df.selectExpr(*lineage_columns, "places", explode_expr)

    is_large = F.octet_length("csv_text") > LARGE_FILE_BYTES
    num_partitions = inspected.sparkSession.sparkContext.defaultParallelism
    records = explode_records(~is_large).union(
        explode_records(is_large).repartition(num_partitions)
    )
    value_exprs = [
        f"coalesce(get(fields, places[{i}]), '') AS {name}"
        for i, name in enumerate(data_columns)
    ]
    parsed_df = records.withColumn("fields", F.expr(parse_fields("record")))
    return parsed_df.selectExpr(
        *lineage_columns, "at + 1L AS record_number", *value_exprs
    )


def refused_files(inspected: DataFrame, *file_columns: str) -> DataFrame:
    """Return the files that failed validation, with their full content and status."""
    return inspected.where("status != 'ok'").select(
        *DELIVERY_COLUMNS, *file_columns, "status"
    )


def read_deliveries(
    spark: SparkSession, data_dir: str, feed: str = TILL_FILES
) -> DataFrame:
    """Read the files delivered by `feed` from the data folder, one row per file."""
    deliveries = read_feed(spark, data_dir, feed)
    require_columns(deliveries, DELIVERY_COLUMNS, feed)
    return repartition_if_small(deliveries.select(*DELIVERY_COLUMNS))


def till_file_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fingerprint and validate every delivered file, and write a JSON manifest with file names.

    `duplicate_of` is the first file with identical bytes. Each run writes a numbered attempt.
    """
    file_metadata = materialize(
        inspect_files(read_deliveries(spark, data_dir)).selectExpr(
            "file_id",
            "file_name",
            "bigint(octet_length(csv_text)) AS size_bytes",
            "sha2(csv_text, 256) AS sha256",
            "status",
            "IF(status = 'ok', bigint(size(records)), NULL) AS records",
        )
    )
    originals = file_metadata.groupBy("sha256").agg(F.min("file_id").alias("original"))
    manifest = file_metadata.join(originals, "sha256").selectExpr(
        *file_metadata.columns, "nullif(original, file_id) AS duplicate_of"
    )
    _, folder = begin_attempt(
        spark, resolve_output_folder(spark, TILL_FILES, output_dir)
    )
    manifest.write.json(files.join(folder, "manifest"))
    return manifest.drop("file_name")


def read_till_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write records from valid files to a raw table and return it. Quarantine invalid files."""
    inspected = inspect_files(read_deliveries(spark, data_dir))
    outputs = {
        "raw": records_of(inspected),
        f"quarantine/{TILL_FILES}": refused_files(inspected),
    }
    return save_all(outputs, resolve_output_folder(spark, TILL_FILES, output_dir))[
        "raw"
    ]
