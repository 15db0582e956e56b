"""Tests for vectorised word and shingle hashing and the DataFrame helpers."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import column, collect_tuples
from tests.llm.rows import EDGE_CASE_TEXTS, shingles, split_into_words
from tillbook.llm.frames import bounded_sample
from tillbook.llm.ragged import runs
from tillbook.llm.words import shingle_sets, word_hashes

text_batches = st.lists(
    st.none() | st.text("aAbé \n\x0b\0\x1c", max_size=40), max_size=8
)


@settings(deadline=None)
@given(text_batches)
def test_words_and_hashes_map_one_to_one(texts):
    hashes = word_hashes(
        pa.array(["cut off", *texts, *EDGE_CASE_TEXTS], pa.string())[1:]
    )
    expected_words = [split_into_words(text) for text in [*texts, *EDGE_CASE_TEXTS]]
    assert hashes.sizes.tolist() == list(map(len, expected_words))
    pairs = set(zip(sum(expected_words, []), hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))


@settings(deadline=None)
@given(text_batches, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, shingle_size):
    hashed = [
        set(row.tolist())
        for row in shingle_sets(pa.array(texts, pa.string()), shingle_size)
    ]
    expected = [shingles(text, shingle_size) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_runs_split_batch_into_contiguous_slices():
    texts = pa.array(["aaaa", None, "bb", "c" * 50, "", "d"])
    assert [(run.start, run.stop) for run in runs(texts, 5)] == [(0, 3), (3, 4), (4, 6)]
    assert list(runs(texts[:0])) == []


def test_bounded_sample_caps_each_group_and_is_deterministic(spark):
    df = spark.range(5000).selectExpr("id", "IF(id < 3, NULL, id % 2) AS row")
    sample_df = bounded_sample(df, 40, by="id", per="row")
    assert collect_tuples(sample_df.groupBy("row").count()) == [
        (None, 3),
        (0, 40),
        (1, 40),
    ]
    resampled_df = bounded_sample(df.repartition(3), 40, by="id", per="row")
    assert column(resampled_df, "id") == column(sample_df, "id")
