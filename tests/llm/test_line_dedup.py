"""Tests of line deduplication against a reference implementation, including incremental updates."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.comparing import assert_same_rows, column, records, run_sql, collect_tuples
from tests.llm.rows import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tillbook.llm import line_dedup
from tillbook.llm.cuckoo import CuckooFilter
from tillbook.llm.line_dedup import LineIndex, LineDedupConfig, deduplicate_lines
from tillbook.llm.plain_sql import DEDUPLICATED_LINES_SQL
from tillbook.llm.queries import deduplicated_lines

NOTICE = "All rights are reserved"
RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def reference_deduplicate(rows):
    def normalize(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else []:
            doc_ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            dict(
                zip(
                    RESULT_COLUMNS,
                    (
                        doc_id,
                        "\n".join(kept_lines),
                        len(lines),
                        len(lines) - len(kept_lines),
                    ),
                )
            )
        )
    return results


def generate_random_rows(doc_ids, num_distinct_lines):
    rng = random.Random(num_distinct_lines)
    return [
        (
            doc_id,
            "\n".join(
                f"this is line number {rng.randrange(num_distinct_lines)}"
                for _ in range(8)
            ),
        )
        for doc_id in doc_ids
    ]


def test_cuckoo_filter_membership_after_insert_and_remove():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 220_000)
    members = hashes[:8000]
    to_remove = hashes[8000:14_500]
    non_members = hashes[20_000:]
    cuckoo = CuckooFilter.holding(members)
    assert cuckoo.insert(to_remove) and cuckoo.contains(to_remove).all()
    cuckoo = CuckooFilter.from_bytes(cuckoo.to_bytes())
    cuckoo.remove(to_remove)
    assert cuckoo.contains(members).all()
    assert (
        cuckoo.contains(to_remove).sum() < 5
        and cuckoo.contains(non_members).mean() < 2e-4
    )
    assert not cuckoo.insert(non_members[:10_000])


def test_removing_missing_key_raises_key_error():
    with pytest.raises(KeyError):
        CuckooFilter.holding(np.array([1 << 50])).remove(np.array([1 << 51]))


@pytest.mark.parametrize(
    "filter_bytes", [0, 2**20], ids=["keys to shards", "filters to lines"]
)
def test_edge_case_rows_match_reference(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(line_dedup, "BROADCAST_FILTER_BYTES", filter_bytes)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"{NOTICE}\nown\n {NOTICE.upper()}\r\n"),
        *[(11, f"\t{NOTICE}")] * 2,
        (11, f"another text with the same id\n{NOTICE}"),
        (12, f"{NOTICE}\n{NOTICE}"),
        (None, NOTICE),
        (9, f"{NOTICE}\nkept\n" * 30_000),
        *[(doc_id, "é" * 19 + "\n" + "é" * 20) for doc_id in (20, 21, 22)],
        (23, "É" * 20),
        *[(doc_id, "only two documents hold this\n" * 3) for doc_id in (30, 31)],
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "lines", "found", "n_lines", "keeper"
    )
    deduped_df = deduplicate_lines(docs, LineDedupConfig(keys_per_shard=1))
    assert_same_rows(records(deduped_df), reference_deduplicate(rows))
    assert set(collect_tuples(deduped_df, "lines", "found", "keeper")) == {
        ("extra",) * 3
    }


def test_index_supports_incremental_inserts_and_deletes(spark, tmp_path):
    def assert_matches_reference(index, rows):
        deduped_df = index.deduplicate(documents(spark, rows))
        assert_same_rows(records(deduped_df), reference_deduplicate(rows))
        filters = map(CuckooFilter.from_bytes, column(index.filters, "buckets"))
        num_members = sum(np.count_nonzero(cuckoo.buckets) for cuckoo in filters)
        assert num_members == index.counts.where("documents >= 3").count()

    initial_rows = generate_random_rows(range(10), 40)
    new_rows = generate_random_rows(range(10, 150), 300)
    initial_index = LineIndex.build(
        documents(spark, initial_rows), LineDedupConfig(keys_per_shard=8)
    )
    index_after_insert = initial_index.insert(documents(spark, new_rows)).save(
        f"{tmp_path}/index"
    )
    assert index_after_insert.shards > initial_index.shards
    assert_matches_reference(index_after_insert, initial_rows + new_rows)

    index_after_delete = index_after_insert.delete(
        documents(spark, [*new_rows, (999, "unknown")])
    )
    assert collect_tuples(index_after_delete.counts) == collect_tuples(
        initial_index.counts
    )
    assert_matches_reference(index_after_delete, initial_rows)

    updated_rows = generate_random_rows([9], 30)
    assert_matches_reference(
        initial_index.insert(documents(spark, updated_rows)),
        initial_rows[:9] + updated_rows,
    )


def test_inserts_into_empty_index(spark):
    empty_df = documents(spark, [])
    rows = [(doc_id, NOTICE) for doc_id in range(3)]
    index = LineIndex.build(empty_df)
    assert records(index.deduplicate(empty_df)) == []
    docs = documents(spark, rows)
    assert collect_tuples(index.insert(docs).deduplicate(docs), "doc_id", "text") == [
        (0, ""),
        (1, ""),
        rows[2],
    ]


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, DEDUPLICATED_LINES_SQL)
    assert_same_rows(records(deduplicated_lines(spark, sample_dir)), expected)
