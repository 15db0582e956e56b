"""Pack tokenised documents into fixed-length training sequences with little padding.

Implements shortest-pack-first histogram packing (Krell et al., 2021). The plan is built from the
chunk length histogram alone, so its size depends on the sequence length and not on the corpus.
Each chunk is then assigned a slot in the plan by its rank among chunks of the same length.
"""

import heapq
import math
import os
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.errors import InputError
from tillbook.llm.frames import configure_arrow_batches, unit_hash
from tillbook.llm.ragged import Ragged, ranges, runs
from tillbook.llm.tokenizing import encoder_for, lasting_encoder_for
from tillbook.llm.worker_memory import releasing
from tillbook.operators.lookup import materialize_for_join
from tillbook.operators.stacking import create_local_table
from tillbook.storage.workspace import materialize

SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"

# Approximate number of hash ranges per shuffle partition when ranking chunks.
_RANGES_PER_PARTITION = 4


class Pattern(NamedTuple):
    """A layout shared by `packs` sequences of `tokens` ids; `runs` holds (length, count) pairs."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, num_packs: int) -> "Pattern":
        last_length, repeats = self.runs[-1]
        tail = (
            [(last_length, repeats + 1)]
            if last_length == length
            else [(last_length, repeats), (length, 1)]
        )
        return Pattern(self.tokens + length, (*self.runs[:-1], *tail), num_packs)


def tokenize_and_chunk(
    docs_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    eos_id: int = END_ID,
    keep_encoder: bool = True,
) -> DataFrame:
    """Tokenise each `text`, append `eos_id`, and split into chunks of at most `capacity` tokens.

    Returns doc_id, start, length, doc_tokens and `ids` (little-endian uint32 token ids).
    Null or empty text yields only `eos_id`. Rows with null or duplicate doc_ids are processed too,
    and other columns are ignored. The tokenizer file is read on the driver and broadcast; it
    defaults to `TOKENIZER_FILE` in the directory set by the TOKENIZER_DIR environment variable.

    `keep_encoder` caches the encoder, which is faster but retains about 200 MB in each Python
    worker after the job.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    @releasing
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = (lasting_encoder_for if keep_encoder else encoder_for)(
            tokenizer_broadcast.value
        )
        for batch in batches:
            for row_slice in runs(batch["text"]):
                encoded = encoder.encode(batch["text"][row_slice])
                ids = np.insert(encoded.values, encoded.bounds[1:], eos_id)
                token_counts = encoded.sizes + 1
                chunk_counts = -(-token_counts // capacity)
                doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
                starts = capacity * ranges(0, chunk_counts)
                lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": token_counts[doc_indices],
                        "ids": Ragged.of_sizes(
                            ids.astype("<u4", copy=False), lengths
                        ).to_binary(),
                    }
                )

    texts_df = configure_arrow_batches(docs_df).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    return texts_df.mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def plan_packing_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign chunk lengths, longest first, to the shortest pack, or to a new one if none fits.

    Identical packs are grouped into one pattern, and each length adds at most two patterns.
    """
    patterns: list[Pattern] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and patterns and patterns[0].tokens + length <= capacity:
            shortest = heapq.heappop(patterns)
            assigned = min(shortest.packs, remaining)
            heapq.heappush(patterns, shortest.extended(length, assigned))
            if assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - assigned)
                )
            remaining -= assigned
        full_packs, remainder = divmod(remaining, capacity // length)
        for repeats, num_packs in ((capacity // length, full_packs), (remainder, 1)):
            if repeats and num_packs:
                heapq.heappush(
                    patterns, Pattern(repeats * length, ((length, repeats),), num_packs)
                )
    return sorted(patterns, reverse=True)


def assign_chunks_to_sequences(
    chunks_df: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add `sequence_id`, `offset` and `copy` to chunks with doc_id, start and length columns.

    Sequence ids start at 0, and each sequence's chunks are contiguous from offset 0. Chunks of the
    same length are assigned in hash order, so the result does not depend on partitioning.
    Duplicate chunks each get their own slot, and `copy` numbers them from 0.
    """
    spark = chunks_df.sparkSession
    materialized_df = materialize(chunks_df.drop("sequence_id", "offset", "copy"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InputError(f"Every piece must hold between 1 and {capacity} tokens")

    # At most 2 * capacity patterns, each with at most sqrt(2 * capacity) distinct lengths.
    slots_df = create_local_table(
        spark,
        _iter_pattern_slots(plan_packing_patterns(histogram, capacity)),
        "length long, first_rank long, end_rank long, repeats long, first_pack long, skip long",
    )
    ranked_df = _rank_within_length(materialized_df, histogram).join(
        F.broadcast(slots_df), "length"
    )
    return ranked_df.where("rank >= first_rank AND rank < end_rank").selectExpr(
        "piece.*",
        "first_pack + (rank - first_rank) DIV repeats AS sequence_id",
        "skip + (rank - first_rank) % repeats * length AS offset",
        "copy",
    )


def _iter_pattern_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the length, rank range, repeat count, first sequence id and offset per pattern run."""
    assigned_counts: Counter[int] = Counter()
    first_pack = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = assigned_counts[length]
            assigned_counts[length] += repeats * pattern.packs
            yield length, first_rank, assigned_counts[
                length
            ], repeats, first_pack, offset
            offset += repeats * length
        first_pack += pattern.packs


def _rank_within_length(
    chunks_df: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Rank chunks from 0 per length, splitting frequent lengths into hash ranges to limit skew."""
    spark = chunks_df.sparkSession
    target_ranges = _RANGES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_range = max(sum(histogram.values()) / target_ranges, 1)
    range_counts = [
        (length, math.ceil(count / rows_per_range))
        for length, count in histogram.items()
    ]
    hashed_df = chunks_df.select(
        "length",
        unit_hash("doc_id", "start").alias("draw"),
        F.struct("*").alias("piece"),
    )
    bucketed_df = hashed_df.join(
        F.broadcast(
            create_local_table(spark, range_counts, "length long, ranges long")
        ),
        "length",
    ).withColumn("range", F.floor(F.col("draw") * F.col("ranges")))

    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY range) - count AS earlier"
    )
    offsets_df = (
        bucketed_df.groupBy("length", "range")
        .count()
        .selectExpr("length", "range", offset_expr)
    )
    range_window = Window.partitionBy("length", "range").orderBy(
        "draw", "piece.doc_id", "piece.start"
    )
    row_number = F.row_number().over(range_window)
    return bucketed_df.join(
        materialize_for_join(offsets_df), ["length", "range"]
    ).select(
        "length",
        "piece",
        (F.col("earlier") + row_number - 1).alias("rank"),
        (row_number - F.rank().over(range_window)).alias("copy"),
    )


def pack_documents(
    docs_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    eos_id: int = END_ID,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents into training sequences. See `tokenize_and_chunk` for input edge cases.

    Returns sequence_id, n_tokens, `pieces` (offset, doc_id, start and length, for attention masks)
    and `ids`. A sequence is padded to `capacity` unless its length is a power of two.
    """
    assigned_df = assign_chunks_to_sequences(
        tokenize_and_chunk(docs_df, capacity, tokenizer_path, eos_id), capacity
    )
    chunk_struct = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(chunk_struct)).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        F.rpad(
            ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
    )
