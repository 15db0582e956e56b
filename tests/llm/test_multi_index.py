"""Tests for the inverted multi-index against brute-force nearest neighbour search."""

import numpy as np
import pytest

from tests.comparing import records, run_sql, collect_tuples
from tests.llm.rows import with_conflicting_columns
from tillbook.llm import multi_index
from tillbook.llm.multi_index import MultiIndex
from tillbook.llm.quantiser import Quantiser
from tillbook.llm.queries import nearest_neighbours
from tillbook.operators.stacking import create_local_table


def create_vectors_df(spark, rows):
    return create_local_table(spark, rows, "vec_id long, embedding array<double>")


def brute_force_knn(rows, queries, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows])
    neighbours = []
    for query_id, query in queries:
        scores = (matrix * query).cumsum(axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank + 1, ids[i], scores[i]) for rank, i in enumerate(top_k)
        ]
    return neighbours


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_traverse_visits_all_cells_by_ascending_distance():
    rng = np.random.default_rng(0)
    quantiser = Quantiser.fit(rng.normal(size=(400, 7)), 9)
    query = rng.normal(size=7)
    cell_distances = np.add.outer(*quantiser.distances(query)).ravel()
    assert list(quantiser.traverse(query)) == np.argsort(cell_distances).tolist()


def test_exhaustive_search_is_exact_across_shards_tasks_and_skewed_cell(
    spark, monkeypatch
):
    monkeypatch.setattr(multi_index, "QUERIES_PER_TASK", 8)
    matrix = np.random.default_rng(1).normal(size=(600, 9))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    index = MultiIndex.build(
        create_vectors_df(spark, rows), sample_vectors=100, shard_entries=50
    )
    result_df = index.search(create_vectors_df(spark, rows[::20]), 5, entries=600)
    assert collect_tuples(result_df) == brute_force_knn(rows, rows[::20], 5)


def test_clustered_vectors_with_varying_norms_scan_small_fraction_of_index(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))[rng.integers(12, size=6000)]
    matrix = (centres + 0.2 * rng.normal(size=centres.shape)) * rng.uniform(
        0.8, 1.2, (6000, 1)
    )
    rows = list(enumerate(matrix.tolist()))
    index = MultiIndex.build(create_vectors_df(spark, rows))
    queries_df = create_vectors_df(spark, rows[::20])
    entries = index.calibrate(queries_df, 10, sample_queries=60)
    actual = collect_tuples(index.search(queries_df, 10, entries))
    assert (
        entries < 1500 and recall(actual, brute_force_knn(rows, rows[::20], 10)) >= 0.9
    )


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (1, [1.0, 0.0]),
        *[(2, [3.0, 1.0])] * 4,
        (3, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    df = with_conflicting_columns(
        create_vectors_df(spark, [*rows, *enumerate(invalid_vectors, 10)]),
        "cell",
        "shard",
        "score",
    )
    assert collect_tuples(MultiIndex.build(df).search(df, 2)) == [
        (1, 1, 2, 3),
        (1, 2, 3, -1),
        (2, 1, 1, 3),
        (2, 2, 3, -3),
        (3, 1, 1, -1),
        (3, 2, 2, -3),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]], ids=["no vector", "one vector"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    df = create_vectors_df(spark, rows)
    index = MultiIndex.build(df)
    assert records(index.search(df, 3)) == records(index.search(df.limit(0), 3)) == []


def test_recall_on_sample_embeddings(spark, large_sample_dir):
    embeddings = run_sql(large_sample_dir, "FROM embeddings ORDER BY vec_id")
    rows = [(row["vec_id"], row["embedding"]) for row in embeddings]
    expected = brute_force_knn(rows, [row for row in rows if row[0] % 20 == 0], 20)
    actual = collect_tuples(nearest_neighbours(spark, large_sample_dir))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
