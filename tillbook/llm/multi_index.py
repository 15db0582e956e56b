"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each vector is assigned to a `Quantiser` cell. The cells are concatenated and split into shards of
equal size, so a large cell spans several shards. A query probes its nearest cells until they cover
enough entries, is routed to the shards that hold them, and reranks those entries by exact score.

Input tables need `vec_id` and `embedding`; other columns are ignored. A row is skipped if its id is
null, or if its vector is null, is zero, has a null or non-finite component, or does not have the
most common dimension. Duplicate ids are deduplicated, keeping the best score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import bounded_sample
from tillbook.llm.quantiser import Quantiser
from tillbook.llm.ragged import Ragged, ranges, sizes_to_offsets
from tillbook.llm.words import mix64
from tillbook.operators.lookup import materialize_for_join
from tillbook.operators.stacking import create_local_table
from tillbook.storage.workspace import materialize

# Maximum number of vectors used to train the codebooks. All vectors are still indexed.
SAMPLE_VECTORS = 20_000

# Caps the grid at about a million cells, since cell sizes are collected and broadcast.
MAX_CENTROIDS = 1024

ENTRIES_PER_CELL = 32
SHARD_ENTRIES = 8192

# Number of queries answered by brute force to calibrate the search depth.
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.95

QUERIES_PER_TASK = 4096
_QUERY_BATCH_SIZE = 512
_HIT_SCHEMA = "query_id long, vec_id long, score double, cell long"


@dataclass(frozen=True)
class IndexLayout:
    """Maps cells to shards. `starts[cell]` is the offset of the cell's first entry in the index."""

    quantiser: Quantiser
    starts: np.ndarray
    shard_entries: int

    def shards_of(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each entry's shard, hashing its id to an offset within its cell."""
        cell_sizes = (self.starts[cells + 1] - self.starts[cells]).view(np.uint64)
        offsets = (mix64(ids.view(np.uint64)) % np.maximum(cell_sizes, 1)).view(
            np.int64
        )
        return (self.starts[cells] + offsets) // self.shard_entries

    def visits(self, cells: np.ndarray) -> tuple[np.ndarray, Ragged]:
        """Return the shards that hold `cells`, and the cells to probe in each shard."""
        cells = np.sort(cells)
        first_shards = self.starts[cells] // self.shard_entries
        shards_per_cell = (
            (self.starts[cells + 1] - 1) // self.shard_entries - first_shards + 1
        )
        shards, counts = np.unique(
            ranges(first_shards, shards_per_cell), return_counts=True
        )
        return shards, Ragged.of_sizes(
            np.repeat(cells, shards_per_cell).astype(np.int32), counts
        )


@dataclass(frozen=True)
class MultiIndex:
    """Materialized `entries` (vec_id, embedding, cell) and their broadcast `IndexLayout`.

    `layout` is None if the index is empty.
    """

    entries: DataFrame
    dimension: int
    layout: Broadcast | None

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_vectors: int = SAMPLE_VECTORS,
        shard_entries: int = SHARD_ENTRIES,
    ) -> "MultiIndex":
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("dimension"))
            .count()
        )
        dimension, num_vectors = dimension_counts.orderBy(
            F.desc("count"), "dimension"
        ).first() or (0, 0)
        valid_vectors = _filter_valid_vectors(vectors, dimension)
        if not num_vectors:
            return cls(valid_vectors, dimension, None)
        sample = (
            bounded_sample(valid_vectors, sample_vectors, "vec_id")
            .toArrow()
            .sort_by("vec_id")
        )
        num_centroids = min(
            math.isqrt(num_vectors // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS
        )
        quantiser = Quantiser.fit(_to_matrix(sample["embedding"]), num_centroids)

        @F.arrow_udf("long")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(quantiser.cells_of(_to_matrix(embeddings)))

        entries = materialize(
            valid_vectors.withColumn("cell", assign_cell("embedding"))
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(quantiser.cells, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        num_shards = math.ceil(num_vectors / shard_entries)
        layout = IndexLayout(
            quantiser, sizes_to_offsets(cell_sizes), math.ceil(num_vectors / num_shards)
        )
        return cls(
            entries, dimension, vectors.sparkSession.sparkContext.broadcast(layout)
        )

    def search(
        self, queries: DataFrame, k: int, entries: int | None = None
    ) -> DataFrame:
        """Return query_id, rank, vec_id and score for each query's approximate top `k` neighbours.

        A query's own id is excluded. Scores are exact, and ties are broken by the smaller id. Each
        query reranks at least `entries` entries, which defaults to the result of `calibrate`.
        """
        if self.layout is None:
            return _merge_top_k(
                create_local_table(queries.sparkSession, [], _HIT_SCHEMA), k
            ).drop("cell")
        layout = self.layout
        entries = max(entries or self.calibrate(queries, k), k + 1)
        probes = materialize(
            self._visits(_filter_valid_vectors(queries, self.dimension), entries)
        )

        @F.arrow_udf("long")
        def assign_shard(cells: pa.Array, ids: pa.Array) -> pa.Array:
            return pa.array(layout.value.shards_of(cells.to_numpy(), ids.to_numpy()))

        def rerank(query_table: pa.Table, entry_table: pa.Table) -> pa.Table:
            return _rerank(query_table, entry_table, k)

        # Salt hot shards to avoid skew: replicate entries per `lane` and hash queries across lanes.
        salt_count = F.ceil(F.count("*") / QUERIES_PER_TASK).alias("lanes")
        salts_per_shard = materialize_for_join(probes.groupBy("shard").agg(salt_count))
        salt = F.pmod(F.xxhash64("vec_id"), "lanes")
        salted_queries = (
            probes.join(salts_per_shard, "shard").withColumn("lane", salt).drop("lanes")
        )
        sharded = self.entries.withColumn("shard", assign_shard("cell", "vec_id")).join(
            salts_per_shard, "shard"
        )
        replicated = sharded.selectExpr(
            "*", "explode(sequence(0L, lanes - 1)) AS lane"
        ).drop("lanes")
        cogrouped = salted_queries.groupBy("shard", "lane").cogroup(
            replicated.groupBy("shard", "lane")
        )
        return _merge_top_k(cogrouped.applyInArrow(rerank, _HIT_SCHEMA), k).drop("cell")

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float = TARGET_RECALL,
        sample_queries: int = CALIBRATION_QUERIES,
    ) -> int:
        """Estimate how many entries a search must scan to reach `recall`.

        Ground truth is computed by brute force for at most `sample_queries` queries. For each true
        neighbour, this counts the entries in all cells at least as close to the query as its cell.
        """
        valid_queries = _filter_valid_vectors(queries, self.dimension)
        sample = bounded_sample(valid_queries, sample_queries, "vec_id").toArrow()
        if not len(sample):
            return k
        broadcast_sample = queries.sparkSession.sparkContext.broadcast(sample)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = (
                    _to_matrix(broadcast_sample.value["embedding"])
                    @ _to_matrix(batch["embedding"]).T
                )
                yield _select_top_k_hits(broadcast_sample.value, batch, scores, k)

        ground_truth = _merge_top_k(
            self.entries.mapInArrow(search_brute_force, _HIT_SCHEMA), k
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        layout, required_entries = self.layout.value, [k]
        for query_id, query in zip(
            sample["vec_id"].to_numpy(), _to_matrix(sample["embedding"])
        ):
            distances = np.add.outer(*layout.quantiser.distances(query)).ravel()
            order = np.argsort(distances)
            cell_ranks = distances[order].searchsorted(
                distances[cells[query_ids == query_id]], "right"
            )
            required_entries.extend(
                sizes_to_offsets(np.diff(layout.starts)[order])[cell_ranks]
            )
        return int(np.quantile(required_entries, recall, method="higher"))

    def _visits(self, queries: DataFrame, entries: int) -> DataFrame:
        """Route queries to shards, returning one row per query and shard with `cells` to probe."""
        broadcast_layout = self.layout

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            layout = broadcast_layout.value
            cell_sizes = np.diff(layout.starts).tolist()
            for chunk in (
                chunk for batch in batches for chunk in _iter_query_batches(batch)
            ):
                routes = [
                    layout.visits(
                        _select_probe_cells(
                            layout.quantiser.traverse(query), cell_sizes, entries
                        )
                    )
                    for query in _to_matrix(chunk["embedding"])
                ]
                shards, cells = zip(*routes)
                yield (
                    chunk.take(np.repeat(np.arange(len(chunk)), list(map(len, shards))))
                    .append_column("shard", pa.array(np.concatenate(shards)))
                    .append_column(
                        "cells",
                        pa.concat_arrays(
                            [query_cells.to_lists() for query_cells in cells]
                        ),
                    )
                )

        schema_template = queries.selectExpr(
            "*", "bigint(NULL) shard", "CAST(NULL AS array<int>) cells"
        )
        return queries.mapInArrow(route_queries, schema_template.schema)


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Select vec_id and embedding from valid rows. Relies on Spark ordering NaN above infinity."""
    valid_df = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        "vec_id IS NOT NULL AND size(array_compact(embedding)) = size(embedding)"
        " AND array_max(embedding) < double('inf') AND array_min(embedding) > double('-inf')"
        " AND (array_max(embedding) > 0 OR array_min(embedding) < 0)"
    )
    return (
        valid_df
        if dimension is None
        else valid_df.where(F.size("embedding") == dimension)
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        Ragged.from_lists(embeddings)
        .values.astype(np.float64)
        .reshape(len(embeddings), -1)
    )


def _iter_query_batches(rows: pa.Table | pa.RecordBatch) -> Iterator:
    return (
        rows.slice(start, _QUERY_BATCH_SIZE)
        for start in range(0, len(rows), _QUERY_BATCH_SIZE)
    )


def _select_probe_cells(
    cells: Iterator[int], cell_sizes: list[int], entries: int
) -> np.ndarray:
    """Take non-empty cells in order until they hold at least `entries` entries in total."""
    selected = []
    for cell in cells:
        if cell_sizes[cell]:
            selected.append(cell)
            entries -= cell_sizes[cell]
            if entries <= 0:
                break
    return np.array(selected, np.int64)


def _rerank(query_table: pa.Table, entry_table: pa.Table, k: int) -> pa.Table:
    """Score each cell of a shard against the queries probing it and keep the top `k` per query."""
    entry_table = entry_table.sort_by("cell")
    cells, starts = np.unique(entry_table["cell"].to_numpy(), return_index=True)
    hits = [_build_hit_batch(*np.zeros((4, 0)))]
    for chunk in _iter_query_batches(query_table) if len(entry_table) else ():
        queries = _to_matrix(chunk["embedding"])
        vectors = _to_matrix(entry_table["embedding"])
        probe_cells = Ragged.from_lists(chunk["cells"])
        probe_cells = probe_cells.where(np.isin(probe_cells.values, cells))
        probe_mask = np.zeros((len(cells), len(chunk)), bool)
        probe_mask[cells.searchsorted(probe_cells.values), probe_cells.owners] = True
        scores = np.full((len(chunk), len(entry_table)), -np.inf)
        for query_mask, (start, end) in zip(
            probe_mask, pairwise([*starts, len(entry_table)])
        ):
            scores[query_mask, start:end] = queries[query_mask] @ vectors[start:end].T
        hits.append(_select_top_k_hits(chunk, entry_table, scores, k))
    return pa.Table.from_batches(hits)


def _select_top_k_hits(
    query_table: pa.Table, entry_table: pa.Table, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Select the top `k` distinct ids per row of `scores`, where -inf marks unprobed entries.

    Matrix multiplication can round identical vectors differently, so `scores` is only used to
    shortlist candidates within a tolerance. Final scores sum the products in component order.
    """
    queries = _to_matrix(query_table["embedding"])
    vectors = _to_matrix(entry_table["embedding"])
    query_ids = query_table["vec_id"].to_numpy()
    ids = entry_table["vec_id"].to_numpy()
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    cutoff_index = max(len(np.unique(ids)) - k, 0)
    hits = []
    for row, approx_scores in enumerate(scores):
        approx_scores[ids == query_ids[row]] = -np.inf
        min_score = (
            np.partition(approx_scores, cutoff_index)[cutoff_index] - tolerance[row]
        )
        candidates = np.flatnonzero(
            (approx_scores >= min_score) & (approx_scores > -np.inf)
        )
        exact_scores = (vectors[candidates] * queries[row]).cumsum(axis=1)[:, -1]
        order = np.lexsort((ids[candidates], -exact_scores))
        top_k = order[
            np.sort(np.unique(ids[candidates[order]], return_index=True)[1])[:k]
        ]
        hits.append(
            (
                np.full(len(top_k), query_ids[row]),
                candidates[top_k],
                exact_scores[top_k],
            )
        )
    hit_query_ids, hit_indices, exact_scores = map(np.concatenate, zip(*hits))
    return _build_hit_batch(
        hit_query_ids,
        ids[hit_indices],
        exact_scores,
        entry_table["cell"].to_numpy()[hit_indices],
    )


def _build_hit_batch(query_ids, ids, scores, cells) -> pa.RecordBatch:
    columns = [
        query_ids.astype(np.int64),
        ids.astype(np.int64),
        scores,
        cells.astype(np.int64),
    ]
    return pa.record_batch(columns, ["query_id", "vec_id", "score", "cell"])


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Merge per-shard hits (at most `k` per query and shard) into each query's global top `k`."""
    grouped = hits.repartition("query_id").groupBy("query_id", "vec_id")
    deduplicated = grouped.agg(
        F.max("score").alias("score"), F.max_by("cell", "score").alias("cell")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "cell"
    )
    return ranked.where(F.col("rank") <= k)
