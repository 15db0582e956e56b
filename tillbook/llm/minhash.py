"""MinHash signatures and near-duplicate detection with locality-sensitive hashing (LSH).

A signature holds the minimum hash of a text's word shingles under each of many universal hash
functions. The fraction of positions at which two signatures match estimates the Jaccard similarity
of the shingle sets (Broder, 1997). A text shorter than the shingle width forms a single shingle.
All texts without words, including null, share a sentinel signature that matches no other.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import SettingsError
from tillbook.llm.frames import configure_arrow_batches, with_struct_fields
from tillbook.llm.neighbourhoods import (
    Neighbourhoods,
    Similarity,
    materialize_sketches,
    materialize_shingle_sets,
    with_representatives,
)
from tillbook.llm.ragged import Ragged, runs
from tillbook.llm.words import mix64, shingle_hashes
from tillbook.operators.lookup import materialize_for_join
from tillbook.storage.workspace import discard, materialize

PERMUTATIONS = 128

# With 32 bands of 4 rows, the false negative rate at a similarity of 0.8 is 1 in 20 million.
ROWS_PER_BAND = 4

_VALUE_BYTES = 4
_EMPTY_HASH_VALUE = 0xFFFFFFFF


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash signatures of length `permutations` over `width`-word shingles."""

    width: int = 5
    permutations: int = PERMUTATIONS
    seed: int = 0

    def fingerprint(
        self, df: DataFrame, text_columns: Mapping[str, Column | str]
    ) -> DataFrame:
        """Add a binary signature column for each entry of `text_columns`, named after its key."""
        output_names = list(text_columns)

        @F.arrow_udf(", ".join(f"`{name}` binary" for name in output_names))
        def compute_signatures(*columns: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                [self._sign(column) for column in columns], output_names
            )

        signatures = compute_signatures(
            *(F.coalesce(text, F.lit("")) for text in text_columns.values())
        )
        return with_struct_fields(
            configure_arrow_batches(df), signatures, *output_names
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity as the fraction of matching signature positions (0 to 1)."""

        def matches_at(position: Column) -> Column:
            return _signature_slice(left, position, _VALUE_BYTES) == _signature_slice(
                right, position, _VALUE_BYTES
            )

        positions = F.sequence(F.lit(0), F.lit(self.permutations - 1))
        return F.size(F.filter(positions, matches_at)) / self.permutations

    def signatures(self, shingles: Ragged) -> Ragged:
        """Compute a signature for each row of shingle hashes using multiply-add-shift hashing."""
        counters = np.arange(1, 2 * self.permutations + 1, dtype=np.uint64)
        coefficients = mix64(mix64(counters) + np.uint64(self.seed)).reshape(-1, 2)
        keys = shingles.values.view(np.uint64) & np.uint64(0xFFFFFFFF)
        non_empty_rows = np.flatnonzero(shingles.sizes)
        starts = shingles.bounds[non_empty_rows]
        permuted = np.empty_like(keys)
        minima = np.empty((self.permutations, len(non_empty_rows)), np.uint64)
        for min_hashes, (multiplier, addend) in zip(minima, coefficients):
            np.multiply(keys, multiplier, out=permuted)
            permuted += addend
            np.minimum.reduceat(permuted, starts, out=min_hashes)
        values = np.full((len(shingles), self.permutations), _EMPTY_HASH_VALUE, "<u4")
        values[non_empty_rows] = np.minimum(
            minima.T >> np.uint64(32), _EMPTY_HASH_VALUE - 1
        )
        return Ragged(values.ravel(), self.permutations * np.arange(len(shingles) + 1))

    def _sign(self, texts: pa.Array) -> pa.Array:
        parts = [
            self.signatures(shingle_hashes(texts[chunk], self.width))
            for chunk in runs(texts)
        ]
        return pa.chunked_array(
            [part.to_binary() for part in parts], pa.binary()
        ).combine_chunks()


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    permutations: int = PERMUTATIONS,
    band_rows: int = ROWS_PER_BAND,
) -> DataFrame:
    """Cluster near-duplicate documents, returning doc_id, n_shingles and component_id.

    component_id is the smallest id reachable through verified edges. Texts that share an LSH
    bucket are assigned to the neighbourhood of the bucket's smallest id, where candidate pairs are
    verified by exact Jaccard similarity. Identical shingle sets are deduplicated first. Texts
    without words match nothing, rows with a null id are dropped, and rows that share an id are
    treated as one document.
    """
    if band_rows < 1 or permutations % band_rows:
        raise SettingsError("A signature must divide into whole bands")
    hasher = MinHasher(similarity.width, permutations)
    sketches, _ = materialize_sketches(docs, similarity.width, hasher.signatures)
    representative_map = with_representatives(sketches)

    def hash_band(band: Column) -> Column:
        return F.xxhash64(
            band, _signature_slice("sketch", band, band_rows * _VALUE_BYTES)
        )

    buckets = F.transform(
        F.sequence(F.lit(0), F.lit(permutations // band_rows - 1)), hash_band
    )
    duplicate_rows = materialize_for_join(
        representative_map.where("doc_id <> representative").select("row")
    )
    doc_buckets = (
        sketches.where("n_shingles > 0")
        .join(duplicate_rows, "row", "left_anti")
        .select("doc_id", F.explode(buckets).alias("bucket"))
    )
    bucket_stats = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("home"), F.count("*").alias("texts")
    )
    candidates = doc_buckets.join(
        materialize_for_join(bucket_stats.where("texts > 1")), "bucket"
    )
    members = materialize(
        candidates.groupBy("home", "doc_id").agg(F.sum("texts").alias("centrality"))
    )
    discard(sketches)
    sets = materialize_shingle_sets(
        docs, members.select("doc_id").distinct(), similarity.width
    )
    nodes = materialize(members.join(sets.select("doc_id", "node", "size"), "doc_id"))
    return Neighbourhoods(representative_map, sets, nodes, similarity).components()


def _signature_slice(signature: Column | str, index: Column, num_bytes: int) -> Column:
    return F.substring(signature, index * num_bytes + 1, num_bytes)
