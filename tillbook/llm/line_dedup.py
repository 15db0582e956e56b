"""Deduplicate lines across documents using an index that supports incremental inserts and deletes.

A line's key is a 128-bit hash of the line after trimming ASCII whitespace and lower-casing A-Z.
The index has three tables:

- `references`: the distinct (key, document) pairs;
- `counts`: per key, the exact document count and the largest id (`keeper`), which retains the line;
- `filters`: per key shard, a cuckoo filter of the keys that are currently repeated.

The filters use a few bytes per repeated key and rule out most lines up front; the remaining
candidates are verified against the exact counts. A key is added to or removed from its filter only
when its count crosses the threshold, so deleting documents exactly reverses inserting them.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.cuckoo import CuckooFilter
from tillbook.llm.frames import attach, configure_arrow_batches, unique_column_name
from tillbook.llm.ragged import ranges, runs
from tillbook.llm.worker_memory import releasing
from tillbook.operators.lookup import materialize_for_join
from tillbook.operators.sizing import MEBIBYTE
from tillbook.storage import files
from tillbook.storage.workspace import materialize, measure, save_all

# Filters up to this total size are broadcast. Above it, the line keys are shuffled by shard.
BROADCAST_FILTER_BYTES = 32 * MEBIBYTE

_KEY_COLUMNS = ["high", "low"]
_FILTER_SCHEMA = "shard long, buckets binary"
_INDEX_TABLES = ("references", "counts", "filters")
_METADATA_FILE = "index.json"
_CHUNK_BYTES = 4 * MEBIBYTE


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for line deduplication.

    A line is repeated if it has at least `min_chars` code points after trimming and occurs in at
    least `min_documents` documents.
    """

    min_chars: int = 20
    min_documents: int = 3
    keys_per_shard: int = 1_000_000


@dataclass(frozen=True)
class LineIndex:
    """An index of the lines in a corpus. Updates return a new index and write only changed rows.

    Documents need `doc_id` and `text`. Rows that share an id count as one document, and rows with a
    null id are not indexed.
    """

    rules: LineDedupConfig
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def build(
        cls, docs: DataFrame, rules: LineDedupConfig = LineDedupConfig()
    ) -> "LineIndex":
        references = _references(docs, rules)
        counts = materialize(_count_documents_per_key(references))
        return cls(rules, references, counts, *_build_filters(counts, rules))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        metadata = files.read_json(spark, files.join(folder, _METADATA_FILE))
        paths = [
            files.literal_pattern(files.join(folder, name)) for name in _INDEX_TABLES
        ]
        tables = map(spark.read.parquet, paths)
        return cls(LineDedupConfig(**metadata["rules"]), *tables, metadata["shards"])

    def save(self, folder: str) -> "LineIndex":
        """Write the index to a new folder, compacting all incremental changes."""
        spark = self.counts.sparkSession
        save_all({name: getattr(self, name) for name in _INDEX_TABLES}, folder)
        metadata = {"rules": asdict(self.rules), "shards": self.shards}
        files.write_json(spark, files.join(folder, _METADATA_FILE), metadata)
        return self.load(spark, folder)

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Upsert documents, replacing any indexed version with the same `doc_id`."""
        return self._changed(docs, _references(docs, self.rules))

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove documents from the index by `doc_id`. Unknown ids are ignored."""
        return self._changed(docs, self.references.limit(0))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop repeated lines from `text` and add n_lines and n_dropped columns.

        A repeated line is retained only in its `keeper` document, so never in a row with a null id.
        Texts are split on line feeds. A null text counts as one empty line and is returned as an
        empty string. Every row is processed, including duplicate rows.
        """
        join_keys = {"doc_id": F.col("doc_id").cast("long"), "text_hash": _text_hash()}
        match_col = unique_column_name(docs, "found")
        joined = attach(
            docs, materialize_for_join(self._lines_to_drop(docs)), match_col, join_keys
        )
        text = F.coalesce(F.col("text").cast("string"), F.lit(""))
        drop_positions = F.col(match_col)["positions"]

        def join_remaining_lines(lines: Column) -> Column:
            keep_positions = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
            )
            return F.array_join(
                F.transform(keep_positions, lambda position: F.get(lines, position)),
                "\n",
            )

        # Bind the lines to a lambda argument so each text is split once despite optimiser inlining.
        deduplicated_text = F.transform(
            F.array(F.split(text, "\n")), join_remaining_lines
        )[0]
        output_columns = {
            "text": F.when(drop_positions.isNull(), text).otherwise(deduplicated_text),
            "n_lines": F.size(F.split(text, "\n")).cast("long"),
            "n_dropped": F.coalesce(F.array_size(drop_positions), F.lit(0)).cast(
                "long"
            ),
        }
        return joined.withColumns(output_columns).drop(match_col)

    def _lines_to_drop(self, docs: DataFrame) -> DataFrame:
        repeated_keys = _filter_repeated_keys(self.counts, self.rules)
        filter_bytes = self.filters.agg(F.sum(F.length("buckets"))).first()[0] or 0
        if filter_bytes <= BROADCAST_FILTER_BYTES:
            shard_filters = [CuckooFilter.holding(np.zeros(0, np.int64))] * self.shards
            for shard, buckets in self.filters.collect():
                shard_filters[shard] = CuckooFilter.from_bytes(buckets)
            candidates = _lines(
                docs,
                self.rules,
                docs.sparkSession.sparkContext.broadcast(shard_filters),
            )
        else:
            candidates = materialize(_lines(docs, self.rules))
            keys = _group_by_shard(
                candidates.select(*_KEY_COLUMNS).distinct(), self.shards
            )
            hits = keys.cogroup(self.filters.groupBy("shard")).applyInArrow(
                _probe_shard, "high long, low long"
            )
            repeated_keys = repeated_keys.join(
                materialize_for_join(hits), _KEY_COLUMNS, "left_semi"
            )
        confirmed = candidates.join(
            materialize_for_join(repeated_keys.select(*_KEY_COLUMNS, "keeper")),
            _KEY_COLUMNS,
        )
        duplicates_by_doc = confirmed.where("NOT doc_id <=> keeper").groupBy(
            "doc_id", "text_hash"
        )
        return duplicates_by_doc.agg(F.collect_set("position").alias("positions"))

    def _changed(self, docs: DataFrame, new_references: DataFrame) -> "LineIndex":
        """Return a new index with all references of `docs` replaced by `new_references`."""
        doc_ids = materialize_for_join(
            docs.select(F.col("doc_id").cast("long")).distinct()
        )
        old_references = self.references.join(doc_ids, "doc_id", "left_semi")
        references = self.references.join(doc_ids, "doc_id", "left_anti").unionByName(
            new_references
        )
        affected_keys = materialize_for_join(
            old_references.unionByName(new_references).select(*_KEY_COLUMNS).distinct()
        )
        old_counts = self.counts.join(affected_keys, _KEY_COLUMNS, "left_semi")
        new_counts = materialize(
            _count_documents_per_key(
                references.join(affected_keys, _KEY_COLUMNS, "left_semi")
            )
        )
        counts = self.counts.join(affected_keys, _KEY_COLUMNS, "left_anti").unionByName(
            new_counts
        )

        increments = _filter_repeated_keys(new_counts, self.rules).select(
            *_KEY_COLUMNS, F.lit(1).alias("step")
        )
        decrements = _filter_repeated_keys(old_counts, self.rules).select(
            *_KEY_COLUMNS, F.lit(-1).alias("step")
        )
        deltas = (
            increments.union(decrements)
            .groupBy(*_KEY_COLUMNS)
            .agg(F.sum("step").alias("step"))
        )
        crossings = _group_by_shard(deltas.where("step <> 0"), self.shards)
        updated_filters = crossings.cogroup(self.filters.groupBy("shard")).applyInArrow(
            _update_shard_filter, _FILTER_SCHEMA
        )
        filters, metrics = measure(
            updated_filters, overflowed=F.count_if(F.isnull("buckets"))
        )
        shards = self.shards
        if metrics["overflowed"]:
            # Shards fill evenly, so rebuild them all at once, like resizing a hash table.
            filters, shards = _build_filters(counts, self.rules)
        return replace(
            self, references=references, counts=counts, filters=filters, shards=shards
        )


def deduplicate_lines(
    docs: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Index `docs` and deduplicate their lines against that index; see `LineIndex.deduplicate`."""
    return LineIndex.build(docs, rules).deduplicate(docs)


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def _lines(
    docs: DataFrame, rules: LineDedupConfig, filters: Broadcast | None = None
) -> DataFrame:
    """Return the key of each line that meets `min_chars` and passes its shard's filter, if any."""

    @releasing
    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in runs(batch["text"], _CHUNK_BYTES):
                lines = _hash_lines(batch[chunk], rules.min_chars)
                yield (
                    lines.filter(_probe_filters(lines, filters.value))
                    if filters
                    else lines
                )

    texts = configure_arrow_batches(docs).select(
        F.col("doc_id").cast("long"),
        _text_hash().alias("text_hash"),
        F.col("text").cast("string"),
    )
    return texts.mapInArrow(
        compute_keys, "doc_id long, text_hash long, position int, high long, low long"
    )


def _hash_lines(docs: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    lines = pc.split_pattern(pc.ascii_lower(docs["text"].fill_null("")), "\n")
    keys = pc.ascii_trim(lines.flatten(), " \t\n\v\f\r")
    line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    digests = map(
        xxhash.xxh3_128_digest,
        keys.take(line_indices).cast(pa.large_binary()).to_pylist(),
    )
    hash_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
    doc_indices = pc.list_parent_indices(lines).take(line_indices)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "text_hash": docs["text_hash"].take(doc_indices),
            "position": ranges(0, pc.list_value_length(lines).to_numpy())[
                line_indices
            ].astype(np.int32),
            "high": hash_halves[:, 0],
            "low": hash_halves[:, 1],
        }
    )


def _probe_filters(lines: pa.RecordBatch, filters: list[CuckooFilter]) -> np.ndarray:
    shard_ids = lines["high"].to_numpy() % len(filters)
    hashes = lines["low"].to_numpy()
    is_candidate = np.zeros(len(lines), bool)
    for shard in np.unique(shard_ids):
        in_shard = shard_ids == shard
        is_candidate[in_shard] = filters[shard].contains(hashes[in_shard])
    return is_candidate


def _references(docs: DataFrame, rules: LineDedupConfig) -> DataFrame:
    lines = _lines(docs.where(F.isnotnull("doc_id")), rules)
    return materialize(lines.select(*_KEY_COLUMNS, "doc_id").distinct())


def _count_documents_per_key(references: DataFrame) -> DataFrame:
    references_by_key = references.groupBy(*_KEY_COLUMNS)
    return references_by_key.agg(
        F.count("*").alias("documents"), F.max("doc_id").alias("keeper")
    )


def _filter_repeated_keys(counts: DataFrame, rules: LineDedupConfig) -> DataFrame:
    return counts.where(F.col("documents") >= rules.min_documents)


def _group_by_shard(keys: DataFrame, shards: int):
    return keys.withColumn("shard", F.pmod("high", F.lit(shards))).groupBy("shard")


def _build_filters(counts: DataFrame, rules: LineDedupConfig) -> tuple[DataFrame, int]:
    repeated_keys = _filter_repeated_keys(counts, rules).select(*_KEY_COLUMNS)
    shards = max(math.ceil(repeated_keys.count() / rules.keys_per_shard), 1)
    filters = _group_by_shard(repeated_keys, shards).applyInArrow(
        _build_shard_filter, _FILTER_SCHEMA
    )
    return materialize(filters), shards


def _serialize_filter(shard: tuple, cuckoo_filter: CuckooFilter | None) -> pa.Table:
    buckets = pa.array([cuckoo_filter and cuckoo_filter.to_bytes()], pa.binary())
    return pa.table(
        {"shard": pa.array([shard[0].as_py()], pa.int64()), "buckets": buckets}
    )


def _build_shard_filter(shard: tuple, keys: pa.Table) -> pa.Table:
    return _serialize_filter(shard, CuckooFilter.holding(keys["low"].to_numpy()))


def _update_shard_filter(
    shard: tuple, crossings: pa.Table, stored: pa.Table
) -> pa.Table:
    """Insert or remove the keys that crossed the threshold. `buckets` is null on overflow."""
    hashes = crossings["low"].to_numpy()
    deltas = crossings["step"].to_numpy()
    if not len(stored):
        return _serialize_filter(shard, CuckooFilter.holding(hashes))
    cuckoo_filter = CuckooFilter.from_bytes(stored["buckets"][0].as_py())
    cuckoo_filter.remove(hashes[deltas < 0])
    return _serialize_filter(
        shard, cuckoo_filter if cuckoo_filter.insert(hashes[deltas > 0]) else None
    )


def _probe_shard(keys: pa.Table, stored: pa.Table) -> pa.Table:
    if not len(stored):
        return keys.select(_KEY_COLUMNS).slice(0, 0)
    cuckoo_filter = CuckooFilter.from_bytes(stored["buckets"][0].as_py())
    return keys.select(_KEY_COLUMNS).filter(
        cuckoo_filter.contains(keys["low"].to_numpy())
    )
