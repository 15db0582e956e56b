"""Tests for source mixing: hand-computed targets, and thresholds checked against a full sort."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, records, run_sql, collect_tuples
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_into_words,
)
from tillbook.errors import SettingsError
from tillbook.llm.mixing import plan_mix, assign_cyclic_weights, word_count
from tillbook.llm.plain_sql import SOURCE_TARGETS_SQL
from tillbook.llm.queries import source_mix
from tillbook.operators.stacking import create_local_table


def create_doc_sizes_df(spark, rows):
    return create_local_table(spark, rows, "doc_id long, source string, size long")


def test_word_count_matches_reference_on_edge_case_texts(spark):
    counts_df = documents(spark, EDGE_CASE_TEXTS).select(
        "doc_id", word_count().alias("size")
    )
    assert collect_tuples(counts_df) == [
        (i, len(split_into_words(text))) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Weights 5, 2, 1, 5, 2 over 1,000 words. "B" and "é" hit their caps first, then "a".
    rows = [
        (1, "B", 10),
        (2, "a", 90),
        (3, "b", 600),
        (4, "é", None),
        *[(None, None, 150)] * 2,
    ]
    docs = with_conflicting_columns(
        create_doc_sizes_df(spark, rows), "found", "copy", "target"
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))

    assert collect_tuples(
        plan.assign(docs), "doc_id", "source_size", "target", "copies"
    ) == [
        *[(None, 300, pytest.approx(1400 / 3), 2)] * 2,
        (1, 10, 30, 3),
        (2, 90, 270, 3),
        (3, 600, pytest.approx(700 / 3), 0),
        (4, 0, 0, 0),
    ]
    sampled_df = plan.take(docs)
    assert sampled_df.columns == docs.columns
    assert collect_tuples(sampled_df.groupBy("doc_id").count()) == [
        (None, 4),
        (1, 3),
        (2, 3),
    ]


def test_thresholds_match_full_sort_and_samples_are_nested_across_budgets(spark):
    rng, budgets = random.Random(0), (0.05, 0.5, 1.7)
    rows = [
        (doc_id, rng.choice("aaaabc"), int(rng.paretovariate(1)))
        for doc_id in range(20_000)
    ]
    docs = create_doc_sizes_df(spark, rows)
    weights_df = create_local_table(
        spark, [("a", 1.0), ("b", 3.0)], "source string, weight double"
    )
    plan = plan_mix(docs, weights_df, budgets, seed=4)

    previous_copies = defaultdict(int)
    for budget in budgets:
        sampling_key = F.shiftrightunsigned(F.xxhash64(F.lit(4), "doc_id"), 4)
        cumulative_size = defaultdict(int)
        for row in records(plan.assign(docs, budget).orderBy(sampling_key)):
            epochs, remainder = divmod(row["target"], row["source_size"])
            assert row["copies"] == epochs + (
                cumulative_size[row["source"]] + row["size"] / 2 <= remainder
            )
            assert (
                previous_copies[row["doc_id"]]
                <= row["copies"]
                <= (0 if row["source"] == "c" else 3)
            )
            cumulative_size[row["source"]] += row["size"]
            previous_copies[row["doc_id"]] = row["copies"]
    with pytest.raises(SettingsError):
        plan.take(docs, 0.3)


def test_empty_input_returns_empty_mix(spark):
    docs = create_doc_sizes_df(spark, [])
    assert records(plan_mix(docs, assign_cyclic_weights(docs, (1,))).take(docs)) == []


def test_sample_corpus_meets_targets_without_python_udfs_or_sort(
    spark, sample_dir, capsys
):
    mixed_df = source_mix(spark, sample_dir)
    mixed_df.explain()
    assert not re.search("Python|Arrow|Pandas|Sort", capsys.readouterr().out)
    assert_same_rows(records(mixed_df), run_sql(sample_dir, SOURCE_TARGETS_SQL))
    gaps_df = mixed_df.groupBy("source").agg(
        F.expr("abs(sum(taken) - max(target)) / max(size) AS gap")
    )
    assert gaps_df.where("gap > 0.5").isEmpty()
