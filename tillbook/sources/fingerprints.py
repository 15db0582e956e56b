"""Compute the size and SHA-256 of every input file, so results can be traced to the exact bytes.

Executors read every file through Spark's built-in data sources, and therefore use the session's
file systems and credentials.
"""

import codecs
import hashlib
from collections.abc import Iterator, Mapping
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.errors import InputError
from tillbook.operators.sizing import MEBIBYTE
from tillbook.operators.stacking import union_by_name
from tillbook.session import add_package_to_worker_path
from tillbook.storage import files
from tillbook.storage.workspace import new_scratch_path

# Spark hashes a file as a single value in memory. Larger files are streamed line by line instead.
IN_MEMORY_BYTES = 256 * MEBIBYTE

# The text source would decompress files with these extensions, so they are always hashed in memory.
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

_ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": str(1 << 44),
    "spark.sql.files.openCostInBytes": str(1 << 44),
}
_FINGERPRINT_SCHEMA = "path string, size_bytes bigint, sha256 string"


def fingerprint(
    spark: SparkSession, path: str, in_memory_bytes: int = IN_MEMORY_BYTES
) -> DataFrame:
    """Return the `path`, `size_bytes` and `sha256` of a file or of each data file in a folder."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(files.literal_pattern(path)).withColumnRenamed(
        "length", "size_bytes"
    )
    hash_in_memory = F.col("_metadata.file_size") <= in_memory_bytes
    hash_in_memory |= F.col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)
    hashes_df = files_df.where(hash_in_memory).selectExpr(
        "path", "size_bytes", "sha2(content, 256) AS sha256"
    )
    if files.size(spark, path) <= in_memory_bytes:
        return hashes_df

    add_package_to_worker_path(spark)
    text_df = _create_whole_file_session(spark).read.text(
        files.literal_pattern(path), lineSep="\n", recursiveFileLookup=True
    )
    lines = text_df.where(~hash_in_memory).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size AS size",
        "binary(value) AS line",
    )
    scratch_path = new_scratch_path(spark)
    lines.mapInArrow(_hash_files, _FINGERPRINT_SCHEMA).write.parquet(scratch_path)
    return hashes_df.union(spark.read.schema(_FINGERPRINT_SCHEMA).parquet(scratch_path))


def _create_whole_file_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config, except that each file is read by a single task."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for name, value in (spark.conf.getAll | _ONE_TASK_PER_FILE_CONF).items():
        if defaults.get(name) != value:
            session.conf.set(name, value)
    return session


def _hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.filter(pc.equal(batch["path"], path))
        for batch in batches
        for path in batch["path"].unique()
    )
    for (path, size), file_chunks in groupby(
        chunks, lambda chunk: (chunk["path"][0], chunk["size"][0])
    ):
        digest = _hash_lines(
            (chunk["line"].to_pylist() for chunk in file_chunks), size.as_py()
        )
        row = {
            "path": unquote(path.as_py()),
            "size_bytes": size.as_py(),
            "sha256": digest,
        }
        yield pa.RecordBatch.from_pylist([row])


def _hash_lines(chunks: Iterator[list[bytes]], size: int) -> str:
    """Return a file's SHA-256, computed from its lines.

    The text source strips any byte-order mark and trailing LF, so both are inferred from `size`.
    """
    digests = {prefix: hashlib.sha256(prefix) for prefix in (b"", codecs.BOM_UTF8)}
    bytes_read, separator = 0, b""
    for lines in chunks:
        content = separator + b"\n".join(lines)
        bytes_read = bytes_read + len(content)
        separator = b"\n"
        for digest in digests.values():
            digest.update(content)
    for prefix, digest in digests.items():
        if (missing_bytes := size - bytes_read - len(prefix)) in (0, 1):
            digest.update(b"\n" * missing_bytes)
            return digest.hexdigest()
    raise InputError(f"A file of {size} bytes changed while it was read")


def compute_fingerprints(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Return one fingerprint row per file, given a mapping of table names to paths."""
    return union_by_name(
        fingerprint(spark, path).select(F.lit(name).alias("table_name"), "*")
        for name, path in paths.items()
    )


def input_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fingerprint row per file of the four input tables, hashed on the executors."""
    return compute_fingerprints(spark, Chain(spark, data_dir).input_paths())
