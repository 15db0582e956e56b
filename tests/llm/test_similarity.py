"""Tests for the Jaccard join, its R-tree and MinHash against brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import column, records, run_sql, collect_tuples
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_random_words,
    brute_force_edges,
    prose,
    shingles,
    with_conflicting_columns,
)
from tillbook.llm.components import connected_components
from tillbook.llm.count_tree import CountTree
from tillbook.llm.jaccard_join import (
    drop_near_duplicates,
    count_links,
    find_similar_groups,
    find_similar_pairs,
)
from tillbook.llm.minhash import MinHasher, near_duplicate_groups
from tillbook.llm.neighbourhoods import Similarity
from tillbook.llm.queries import close_copy_groups
from tillbook.llm.words import shingle_sets
from tillbook.operators import lookup
from tillbook.operators.stacking import create_local_table


@pytest.fixture(scope="module")
def texts():
    """Return near-duplicates on both sides of the thresholds, an edit chain and shared passages."""
    edit_chain = [prose(1, 200)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *(replace_random_words(prose(2, 150), seed, seed % 5) for seed in range(90)),
        *(prose(3, 100) + " " + prose(seed, seed % 40) for seed in range(100, 160)),
        *(prose(seed, 12, vocabulary=2) for seed in range(60)),
        *(prose(4, length) for length in (10, 11, 12)),
    ]
    return random.Random(0).sample(corpus, len(corpus))


def expected_groups(texts, shingle_size, threshold_pct):
    labels = brute_force_components(
        len(texts), brute_force_edges(texts, shingle_size, threshold_pct)
    )
    return [
        (i, len(shingles(text, shingle_size)), labels[i])
        for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_count_tree_finds_all_pairs_with_few_false_positives(texts, percent):
    non_empty_texts = [text for text in texts if shingles(text, 3)]
    indices = np.arange(len(non_empty_texts))
    tree = CountTree(
        shingle_sets(pa.array(non_empty_texts), 3), indices % 2, Fraction(percent, 100)
    )
    candidates = list(tree.candidates(indices))
    actual = [(max(pair), min(pair)) for pair in candidates if tree.verified(*pair)]
    expected = [
        pair
        for pair in brute_force_edges(non_empty_texts, 3, percent)
        if sum(pair) % 2 == 0
    ]
    assert sorted(actual) == sorted(expected)
    assert len(candidates) < 1.5 * len(actual)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100, 160), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (9, leaf) for leaf in range(9)
    ]
    components_df = connected_components(
        create_local_table(spark, edges, "larger long, smaller long")
    )
    assert collect_tuples(components_df) == [
        (node, node // 100 * 100) for node in [*range(1, 10), *range(101, 160)]
    ]


def test_groups_are_exact_across_slices_with_broadcast_disabled(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", -1)
    groups_df = find_similar_groups(
        documents(spark, texts), Similarity(3, 0.9, slice_shingles=8000)
    )
    assert collect_tuples(groups_df) == expected_groups(texts, 3, 90)


def test_pairs_and_representatives_cover_all_edges(spark, texts):
    edges_df, members_df = find_similar_pairs(
        documents(spark, texts), Similarity(slice_shingles=40_000)
    )
    representative_by_doc = dict(collect_tuples(members_df))
    pairs = brute_force_edges(texts, 5, 80)
    representative_pairs = [
        sorted(map(representative_by_doc.get, pair)) for pair in pairs
    ]
    assert collect_tuples(edges_df) == sorted(
        {(high, low) for low, high in representative_pairs if low != high}
    )
    assert collect_tuples(count_links(edges_df, members_df)) == [
        (doc_id, label, sum(doc_id in pair for pair in pairs))
        for doc_id, label in enumerate(brute_force_components(len(texts), pairs))
    ]


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    text = prose(1, 300)
    rows = [
        (5, text),
        (2, replace_random_words(text, 0, 2)),
        (2, replace_random_words(text, 0, 2)),
        (7, text.upper()),
    ]
    rows += [(8, None), (9, None), (10, prose(2, 50)), (None, text), (None, text)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "found", "row", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert column(deduplicated_df, "doc_id") == [None, None, 2, 8, 9, 10]


@pytest.mark.parametrize("operator", [drop_near_duplicates, near_duplicate_groups])
def test_empty_input_returns_no_rows(spark, operator):
    assert records(operator(documents(spark, []))) == []


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    texts = [
        row["text"] for row in run_sql(sample_dir, "FROM documents ORDER BY doc_id")
    ]
    assert collect_tuples(close_copy_groups(spark, sample_dir)) == expected_groups(
        texts, 3, 90
    )


def test_minhash_lsh_groups_match_brute_force(spark, texts):
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, (None, texts[0])]), "bucket", "sketch"
    )
    assert collect_tuples(near_duplicate_groups(docs_df)) == expected_groups(
        texts, 5, 80
    )


def test_minhash_estimates_jaccard_similarity(spark):
    base_text, hasher = prose(0, 2000), MinHasher()
    variants = [
        replace_random_words(base_text, n_edits, n_edits)
        for n_edits in (0, 10, 60, 200, 600)
    ] + EDGE_CASE_TEXTS
    docs_df = with_conflicting_columns(documents(spark, variants), "own", "result")
    signatures_df = hasher.fingerprint(
        docs_df, {"own": "text", "base": F.lit(base_text)}
    )
    for text, estimate in collect_tuples(
        signatures_df, "text", hasher.likeness("own", "base")
    ):
        text_shingles = shingles(text, 5)
        base_shingles = shingles(base_text, 5)
        jaccard = len(text_shingles & base_shingles) / len(
            text_shingles | base_shingles
        )
        assert (
            abs(estimate - jaccard)
            <= 4 * (jaccard * (1 - jaccard) / hasher.permutations) ** 0.5
        )


def test_minhash_signature_depends_only_on_words(spark):
    signatures_df = MinHasher().fingerprint(
        documents(spark, EDGE_CASE_TEXTS * 2).repartition(3), {"print": "text"}
    )
    signatures = [
        bytes(value) for _, value in collect_tuples(signatures_df, "doc_id", "print")
    ]
    assert [signatures.index(value) for value in signatures] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        7,
    ] * 2
