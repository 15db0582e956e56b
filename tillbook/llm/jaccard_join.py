"""Exact similarity self-join of texts on the Jaccard similarity of their word shingles.

Candidate pairs come from R-trees over count vectors (`count_tree`) and are verified against the
shingle sets. A single tree over the whole corpus would neither fit in a task nor prune well, so
three lossless steps first determine which sets must share a tree:

1. Deduplication: identical sets are represented by their smallest id.
2. Pruning: a set with too many shingles that occur in no other set cannot have a match.
3. Prefix filtering: with shingles sorted rarest first, similar sets share a shingle in their
   prefixes. Each prefix shingle routes its set to the neighbourhood of the smallest id that
   contains the shingle.

Shingles are compared as 64-bit hashes. Documents need `doc_id` and `text`; other columns are
ignored. A text with fewer words than the shingle width forms one shingle; a null text or one with
no words has no shingles and matches nothing. Rows with a null id are excluded. Rows that share an
id each get a result row, and count as one document with the links of all their texts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.components import connected_components
from tillbook.llm.neighbourhoods import (
    Neighbourhoods,
    Similarity,
    deduplicate_by_component,
    materialize_sketches,
    materialize_shingle_sets,
    with_representatives,
)
from tillbook.llm.ragged import Ragged, runs
from tillbook.llm.words import mix64
from tillbook.llm.worker_memory import releasing, releasing_per_group
from tillbook.operators.lookup import materialize_for_join
from tillbook.operators.sizing import MEBIBYTE
from tillbook.storage.workspace import discard, materialize

# Step 2 probes this multiple of the fraction of shingles that a matching set may lack.
_PROBE_FACTOR = 2
_PROBES_PER_SHARD = 1_000_000
_CHUNK_BYTES = 4 * MEBIBYTE
_MULTIPLE_OWNERS = -1
_PACK_SCHEMA = "shard long, rows binary, numbers binary"


def find_similar_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the smallest id in the connected component)."""
    return _build_neighbourhoods(docs, similarity).components()


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all links (larger, smaller) between representatives, and each id's representative."""
    neighbourhoods = _build_neighbourhoods(docs, similarity)
    return neighbourhoods.links(), neighbourhoods.copies.select(
        "doc_id", "representative"
    )


def count_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """Compute doc_id, component_id and n_links from the output of `find_similar_pairs`.

    Pairs of exact duplicates are counted without being enumerated.
    """
    group_sizes = materialize(members.distinct().groupBy("representative").count())
    edges = links.union(links.select("smaller", "larger")).toDF("own", "representative")
    neighbour_counts = edges.join(group_sizes, "representative").select("own", "count")
    link_counts = group_sizes.selectExpr("representative", "count - 1 AS links").union(
        neighbour_counts
    )
    totals = materialize_for_join(
        link_counts.groupBy("representative").agg(F.sum("links").alias("n_links"))
    )
    components = connected_components(
        links.union(members.where("doc_id <> representative"))
    )
    return (
        members.join(totals, "representative")
        .join(materialize_for_join(components), "doc_id", "left")
        .selectExpr(
            "doc_id", "coalesce(component_id, doc_id) AS component_id", "n_links"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each group, and all rows with a null id."""
    return deduplicate_by_component(docs, find_similar_groups(docs, similarity))


def _build_neighbourhoods(docs: DataFrame, similarity: Similarity) -> Neighbourhoods:
    # All texts probe the same hash range, so a probed shingle is seen in every text containing it.
    probe_fraction = min(_PROBE_FACTOR * (1 - similarity.ratio), 1)
    max_probe_hash = min(math.floor(probe_fraction * 2**64), 2**64 - 1) - 2**63
    sketches, probe_bytes = materialize_sketches(
        docs,
        similarity.width,
        lambda shingles: shingles.where(shingles.values <= max_probe_hash),
    )
    doc_representatives = with_representatives(sketches)
    unique_counts = _count_unique_probes(
        sketches, max(math.ceil(probe_bytes / 8 / _PROBES_PER_SHARD), 1)
    )
    candidates = (
        doc_representatives.where("doc_id = representative")
        .join(unique_counts, "row", "left")
        .where(
            _jaccard_threshold_expr(
                "n_shingles - coalesce(lonely, 0)", "n_shingles", similarity
            )
        )
    )
    shingle_sets = materialize_shingle_sets(docs, candidates, similarity.width)
    discard(sketches)
    return Neighbourhoods(
        doc_representatives,
        shingle_sets,
        _route_by_prefix(shingle_sets, similarity),
        similarity,
    )


def _jaccard_threshold_expr(
    intersection_size: str, union_size: str, similarity: Similarity
) -> str:
    """Build a SQL predicate that checks `intersection_size / union_size` against the threshold."""
    return f"({intersection_size}) * {similarity.ratio.denominator} >= {union_size} * {similarity.ratio.numerator}"


def _count_unique_probes(sketches: DataFrame, num_shards: int) -> DataFrame:
    """Count, per `row`, the probes that occur in no other row (the `lonely` column).

    Probes are shuffled in packed form, as a shard id plus 32 more hash bits, and so are the partial
    counts. A hash collision can only undercount unique probes. A frequent probe is shuffled once
    per chunk of texts.
    """

    @releasing
    def partition_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in runs(batch["sketch"], _CHUNK_BYTES):
                probes = Ragged.from_binary(batch["sketch"][chunk], np.int64)
                first_indices, is_unique = _find_first_occurrences(probes.values)
                row_ids = np.where(
                    is_unique,
                    batch["row"][chunk].to_numpy()[probes.owners],
                    _MULTIPLE_OWNERS,
                )
                distinct_probes = probes.values[first_indices]
                yield _pack_by_shard(
                    (distinct_probes >> 32) % num_shards,
                    row_ids[first_indices],
                    distinct_probes,
                )

    @releasing_per_group
    def count_unique(packed: pa.Table) -> pa.Table:
        row_ids, fingerprints = _unpack_shards(packed)
        is_unique = _find_first_occurrences(fingerprints)[1] & (
            row_ids != _MULTIPLE_OWNERS
        )
        distinct_row_ids, counts = np.unique(row_ids[is_unique], return_counts=True)
        shard_ids = (
            mix64(distinct_row_ids.view(np.uint64)) % np.uint64(num_shards)
        ).view(np.int64)
        return pa.table(_pack_by_shard(shard_ids, distinct_row_ids, counts))

    @releasing_per_group
    def sum_counts(packed: pa.Table) -> pa.Table:
        row_ids, counts = _unpack_shards(packed)
        distinct_row_ids, inverse = np.unique(row_ids, return_inverse=True)
        return pa.table(
            {
                "row": distinct_row_ids,
                "lonely": np.bincount(inverse, counts).astype(np.int64),
            }
        )

    packed_probes = sketches.select("row", "sketch").mapInArrow(
        partition_probes, _PACK_SCHEMA
    )
    partial_counts = packed_probes.groupBy("shard").applyInArrow(
        count_unique, _PACK_SCHEMA
    )
    return partial_counts.groupBy("shard").applyInArrow(
        sum_counts, "row long, lonely long"
    )


def _pack_by_shard(
    shard_ids: np.ndarray, row_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack `row_ids` and the low 32 bits of `values` into one record per shard."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    distinct_shards, sizes = np.unique(shard_ids, return_counts=True)
    sorted_arrays = (row_ids[order], values[order].astype(np.uint32))
    binary_columns = [
        Ragged.of_sizes(array, sizes).to_binary() for array in sorted_arrays
    ]
    return pa.record_batch(
        [distinct_shards, *binary_columns], ["shard", "rows", "numbers"]
    )


def _unpack_shards(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    row_ids = Ragged.from_binary(packed["rows"], np.int64)
    return row_ids.values, Ragged.from_binary(packed["numbers"], np.uint32).values


def _find_first_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value, ascending, and a mask of the values that occur once."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_unique = np.zeros(len(values), bool)
    is_unique[order] = is_boundary[:-1] & is_boundary[1:]
    return np.sort(order[is_boundary[:-1]]), is_unique


def _route_by_prefix(shingle_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Route each set to the neighbourhoods (`home`) of its rarest shingles.

    Shingles are ordered by document frequency, then by `home`. The first shingle that two similar
    sets share must be followed, in both, by enough shingles to meet the threshold. A set therefore
    skips a neighbourhood if its maximum possible overlap (`reach`) is too low to match even the
    smallest set there.
    """
    postings = shingle_sets.select(
        "node", "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("home")
    )
    shared_postings = postings.join(
        materialize_for_join(shingle_stats.where("holders > 1")), "shingle"
    )
    shingle_counts = shared_postings.groupBy(
        "node", "doc_id", "size", "holders", "home"
    ).count()
    suffix_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("home")
    )
    prefixes = shingle_counts.withColumn(
        "from_here_on", F.sum("count").over(suffix_window)
    ).where(_jaccard_threshold_expr("from_here_on", "size", similarity))
    members = materialize(
        prefixes.groupBy("home", "node", "doc_id", "size").agg(
            F.max("from_here_on").alias("reach")
        )
    )
    neighbourhood_stats = members.groupBy("home").agg(
        F.count("*").alias("sets"), F.min("size").alias("smallest")
    )
    min_union_size = "(size + greatest(smallest - reach, 0))"
    return (
        members.join(
            materialize_for_join(neighbourhood_stats.where("sets > 1")), "home"
        )
        .where(_jaccard_threshold_expr("reach", min_union_size, similarity))
        .selectExpr("home", "node", "doc_id", "size", "reach / size AS centrality")
    )
