"""Verify text similarity within candidate neighbourhoods, using tasks of bounded size.

A neighbourhood is a block of potentially similar shingle sets, keyed by `home`. Large ones are
split into slices, and each pair of slices (a tile) is searched with one `CountTree`. When computing
connected components, a tile emits only the edges that merge components. Adjacent slices are
searched first, together with the most central member. After that, only members outside the
neighbourhood's largest component need to be compared with all others. A large cluster of near
duplicates therefore takes linear time, with no loss of connectivity.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import SettingsError
from tillbook.llm.components import connected_components
from tillbook.llm.count_tree import CountTree
from tillbook.llm.frames import attach, configure_arrow_batches, unique_column_name
from tillbook.llm.ragged import Ragged, runs
from tillbook.llm.words import shingle_sets
from tillbook.llm.worker_memory import releasing, releasing_per_group
from tillbook.operators.lookup import materialize_for_join
from tillbook.storage.workspace import materialize, measure

# A set's contribution to the workload of a slice. The minimum also caps the sets per slice.
_WORKLOAD_SQL = "greatest(size, 2048)"


@dataclass(frozen=True)
class Similarity:
    """Texts match if the Jaccard similarity of their `width`-word shingles is at least `threshold`.

    `slice_shingles` limits the workload per task and does not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    slice_shingles: int = 1 << 19

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise SettingsError(
                "Shingles need a word or more, and a threshold above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select doc_id and text from rows with a non-null id."""
    texts = configure_arrow_batches(docs).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    return texts.where(F.isnotnull("doc_id"))


def materialize_sketches(
    docs: DataFrame, width: int, sketch_fn: Callable[[Ragged], Ragged]
) -> tuple[DataFrame, int]:
    """Materialize doc_id, `row`, n_shingles, the shingle set `digest` and binary `sketch` per text.

    Returns the DataFrame and the total size of the sketches in bytes.
    """

    @releasing
    def compute_sketches(batches):
        for batch in batches:
            for chunk in runs(batch["text"]):
                sets = shingle_sets(batch["text"][chunk], width)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "n_shingles": sets.sizes,
                        "digest": pa.array(
                            map(xxhash.xxh3_128_digest, sets), pa.binary()
                        ),
                        "sketch": sketch_fn(sets).to_binary(),
                    }
                )

    schema = "doc_id long, n_shingles long, digest binary, sketch binary"
    sketches = select_texts_with_id(docs).mapInArrow(compute_sketches, schema)
    materialized, metrics = measure(
        sketches.withColumn("row", F.monotonically_increasing_id()),
        size=F.sum(F.length("sketch")),
    )
    return materialized, metrics["size"] or 0


def with_representatives(sketches: DataFrame) -> DataFrame:
    """Materialize doc_id, row, n_shingles and `representative`, the smallest id with the same set.

    Empty shingle sets are never treated as duplicates.
    """
    digests = sketches.select("doc_id", "row", "n_shingles", "digest")
    by_digest = digests.where("n_shingles > 0").groupBy("digest")
    duplicate_groups = by_digest.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows")
    ).where("rows > 1")
    return materialize(
        digests.join(
            materialize_for_join(duplicate_groups), "digest", "left"
        ).selectExpr(
            "doc_id", "row", "n_shingles", "coalesce(first, doc_id) AS representative"
        )
    )


def materialize_shingle_sets(
    docs: DataFrame, doc_ids: DataFrame, width: int
) -> DataFrame:
    """Materialize doc_id, size, `shingles` and a unique `node` id for the texts in `doc_ids`."""

    @releasing
    def compute_shingles(batches):
        for batch in batches:
            for chunk in runs(batch["text"]):
                sets = shingle_sets(batch["text"][chunk], width)
                columns = [
                    batch["doc_id"][chunk],
                    pa.array(sets.sizes),
                    sets.to_lists(),
                ]
                yield pa.record_batch(columns, ["doc_id", "size", "shingles"])

    texts = select_texts_with_id(docs).join(
        materialize_for_join(doc_ids.select("doc_id")), "doc_id", "left_semi"
    )
    sets = texts.mapInArrow(
        compute_shingles, "doc_id long, size long, shingles array<long>"
    )
    return materialize(
        sets.where("size > 0").withColumn("node", F.monotonically_increasing_id())
    )


@dataclass(frozen=True)
class Neighbourhoods:
    """Neighbourhood `members` (home, node, doc_id, size, centrality) and their shingle `sets`.

    `copies` is the output of `with_representatives`; only representatives need to be members.
    """

    copies: DataFrame
    sets: DataFrame
    members: DataFrame
    similarity: Similarity

    def links(self) -> DataFrame:
        """Return all edges (`larger`, `smaller`) between representatives in a neighbourhood."""
        members = self.members.withColumns(
            {"label": F.col("doc_id"), "settled": F.lit(False)}
        )
        return self._search(self._all_tiles(members), spanning=False).distinct()

    def components(self) -> DataFrame:
        """Return doc_id, n_shingles and component_id for each row of `copies`."""
        members = self.members.withColumn("label", F.col("doc_id"))
        hub = F.max_by("node", F.struct("centrality", "node")).alias("hub")
        neighbourhoods = members.groupBy("home").agg(
            self._slices().alias("slices"), hub
        )
        large_neighbourhoods = materialize_for_join(neighbourhoods.where("slices > 2"))

        duplicate_edges = self.copies.where("doc_id <> representative").select(
            "doc_id", "representative"
        )
        edges = self._search(
            self._adjacent_tiles(members, large_neighbourhoods), spanning=True
        )
        components = connected_components(edges.union(duplicate_edges))
        if not large_neighbourhoods.isEmpty():
            labelled_members = _label_members(
                members.join(large_neighbourhoods, "home", "left_semi"), components
            )
            new_edges = self._search(self._all_tiles(labelled_members), spanning=True)
            if not new_edges.isEmpty():
                components = connected_components(new_edges.union(components))
        return self.copies.join(
            materialize_for_join(components), "doc_id", "left"
        ).selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )

    def _slices(self, predicate: str = "true") -> Column:
        """Return an aggregate for the number of slices needed by members matching `predicate`."""
        slice_count_sql = f"ceil(sum(IF({predicate}, {_WORKLOAD_SQL}, 0)) / {self.similarity.slice_shingles})"
        return F.expr(f"least({slice_count_sql}, count_if({predicate}))")

    def _adjacent_tiles(
        self, members: DataFrame, large_neighbourhoods: DataFrame
    ) -> DataFrame:
        """Assign members to tiles of adjacent slices.

        Tile `n` of a large neighbourhood holds its hub and slices `n` and `n + 1`. Any other
        neighbourhood is a single tile.
        """
        sliced = members.join(large_neighbourhoods, "home", "left").selectExpr(
            "*", "IF(node = hub, NULL, pmod(xxhash64(doc_id), slices)) AS slice"
        )
        tile_indices_sql = (
            "sequence(greatest(slice - 1, 0), coalesce(least(slice, slices - 2), 0))"
        )
        exploded = sliced.selectExpr(
            "*", f"explode({tile_indices_sql}) AS place", "slices > 1 AS is_sliced"
        )
        return exploded.withColumn("tile", F.xxhash64("home", "place"))

    def _all_tiles(self, members: DataFrame) -> DataFrame:
        """Assign tiles that pair each non-`settled` member with all others in its neighbourhood."""
        slice_counts = members.groupBy("home").agg(
            self._slices("NOT settled").alias("open"),
            self._slices("settled").alias("closed"),
        )
        own_slice_sql = "IF(settled, open + pmod(xxhash64(doc_id), closed), pmod(xxhash64(doc_id), open))"
        partner_slices_sql = (
            "explode(sequence(0, IF(settled, open, open + closed) - 1))"
        )
        paired = members.join(
            materialize_for_join(slice_counts.where("open > 0")), "home"
        ).selectExpr(
            "*",
            f"{own_slice_sql} AS own",
            f"{partner_slices_sql} AS partner",
            "open + closed > 1 AS is_sliced",
        )
        tile = F.xxhash64(
            "home", F.least("own", "partner"), F.greatest("own", "partner")
        )
        return paired.withColumn("tile", tile)

    def _search(self, tiled_members: DataFrame, spanning: bool) -> DataFrame:
        """Materialize the edges within each tile. Unsliced neighbourhoods are batched together."""
        threshold = self.similarity.ratio

        @releasing_per_group
        def find_edges(table: pa.Table) -> pa.Table:
            return _find_edges_within_tiles(table, threshold, spanning)

        assignments, metrics = measure(
            tiled_members.select("tile", "node", "label", "size", "is_sliced"),
            load=F.expr(f"sum({_WORKLOAD_SQL})"),
        )
        if not metrics["load"]:
            return assignments.selectExpr("label AS larger", "label AS smaller")
        num_batches = math.ceil(metrics["load"] / self.similarity.slice_shingles)
        tiled_sets = self.sets.select("node", "shingles").join(
            materialize_for_join(assignments), "node"
        )
        batch_key = F.expr(f"IF(is_sliced, tile, pmod(tile, {num_batches}))")
        grouped = tiled_sets.withColumn("batch", batch_key).groupBy("batch")
        return materialize(
            grouped.applyInArrow(find_edges, "larger long, smaller long")
        )


def _label_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Label members by component and mark each neighbourhood's largest component as `settled`."""
    label = F.coalesce("component_id", "doc_id")
    labelled = materialize(
        members.join(materialize_for_join(components), "doc_id", "left").withColumn(
            "label", label
        )
    )
    component_sizes = labelled.groupBy("home", "label").count()
    largest_components = component_sizes.groupBy("home").agg(
        F.max(F.struct("count", "label"))["label"].alias("main")
    )
    return labelled.join(materialize_for_join(largest_components), "home").withColumn(
        "settled", F.expr("label = main")
    )


def _find_edges_within_tiles(
    table: pa.Table, threshold: Fraction, spanning: bool
) -> pa.Table:
    tree = CountTree(
        Ragged.from_lists(table["shingles"]), table["tile"].to_numpy(), threshold
    )
    initial_labels = table["label"].to_numpy()
    labels, edges = initial_labels.copy(), []
    for left, right in tree.candidates(labels):
        if tree.verified(left, right):
            smaller, larger = sorted((labels[left], labels[right]))
            if spanning:
                labels[labels == larger] = smaller
            else:
                edges.append((larger, smaller))
    if spanning:
        edges = np.unique(
            np.column_stack([initial_labels, labels])[initial_labels != labels], axis=0
        )
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"larger": endpoints[:, 0], "smaller": endpoints[:, 1]})


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the canonical document of each component, preserving all columns of `docs`.

    If several rows share an id, the one with the smallest text is kept. Rows with a null id are
    always kept.
    """
    id_stats = components.groupBy("doc_id").agg(
        F.expr("bool_or(doc_id <> component_id) AS beaten"), F.count("*").alias("rows")
    )
    duplicate_ids, metrics = measure(
        id_stats.where("beaten OR rows > 1"), repeated=F.expr("count_if(NOT beaten)")
    )
    match_col = unique_column_name(docs, "found")
    flagged_docs = attach(
        docs,
        materialize_for_join(duplicate_ids),
        match_col,
        {"doc_id": F.col("doc_id").cast("long")},
    )
    unique_docs = flagged_docs.where(F.isnull(match_col)).drop(match_col)
    if not metrics["repeated"]:
        return unique_docs
    repeated_id_docs = flagged_docs.where(~F.col(match_col)["beaten"]).drop(match_col)
    min_text_row = F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")
    return unique_docs.union(
        repeated_id_docs.groupBy("doc_id").agg(min_text_row).select("row.*")
    )
