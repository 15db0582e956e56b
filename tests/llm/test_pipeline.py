"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from tests.comparing import records, run_sql
from tests.llm.rows import replace_random_words, with_conflicting_columns
from tillbook.llm.__main__ import main
from tillbook.operators.stacking import create_local_table
from tillbook.storage.workspace import materialize

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_handle_injected_and_edge_case_documents(spark, sample_dir):
    sample_rows = run_sql(sample_dir, "FROM documents ORDER BY doc_id")
    english_words = " ".join(
        row["text"] for row in sample_rows if row["lang"] == "en"
    ).split()
    base_text, boilerplate, *other_texts = (
        " ".join(english_words[start::40][:400]) for start in range(8)
    )
    injected_texts = {
        1000: None,
        1001: "",
        1002: "404 ### 404",
        1003: base_text,
        1004: replace_random_words(base_text, 0, 4),
        1005: boilerplate,
        1006: f"{other_texts[0]}\n{boilerplate}",
        1007: f"{other_texts[1]}\n{boilerplate}",
        1008: " ".join(reversed(english_words)),
        None: other_texts[2],
    }
    rows = [tuple(row.values()) for row in sample_rows]
    rows += [
        (doc_id, text, None, None, None) for doc_id, text in injected_texts.items()
    ]
    rows += [(1009, other_texts[3], "en", "src0", 0)] * 2
    docs_df = with_conflicting_columns(
        create_local_table(spark, rows, DOCS_SCHEMA),
        "n_lines",
        "size",
        "score",
        "given",
    )

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs_df.columns
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        assert name == "packing" or docs_df.columns == input_columns
        results[name] = records(docs_df)
    id_counts = {
        name: Counter(row["doc_id"] for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert set(injected_texts) - set(id_counts["language_id"]) == {1000, 1001, 1002}
    assert sum(
        row["doc_id"] in id_counts["language_id"] for row in sample_rows
    ) >= 0.98 * len(sample_rows)

    texts = {row["doc_id"]: row["text"] for row in results["line_dedup"]}
    assert (texts.get(1005), texts[1006], texts[1007]) == (
        None,
        other_texts[0],
        injected_texts[1007],
    )
    assert all(row["n_chars"] == len(row["text"]) for row in results["line_dedup"])

    assert [
        id_counts["jaccard_join"][doc_id] for doc_id in (1003, 1004, 1008, 1009, None)
    ] == [1, 0, 1, 1, 1]
    assert set(id_counts["source_mixing"]) < set(id_counts["jaccard_join"])
    assert 1 < max(id_counts["source_mixing"].values()) <= 3

    chunks = results["packing"]
    assert (
        Counter(chunk["doc_id"] for chunk in chunks if not chunk["start"])
        == id_counts["source_mixing"]
    )
    assert all(len(chunk["ids"]) == 4 * chunk["length"] for chunk in chunks)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    create_local_table(spark, [], DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_language_filter_keeps_all_documents_without_labels(spark, sample_dir):
    docs_df = create_local_table(
        spark, [(1, "some words", None, None, None)], DOCS_SCHEMA
    )
    assert records(
        corpus_pipeline.identify_languages(spark, docs_df, sample_dir)
    ) == records(docs_df)


def test_cli_runs_job_and_rejects_existing_output(spark, sample_dir, tmp_path, capsys):
    args = ["formatted_conversations", sample_dir, f"{tmp_path}/out"]
    assert (main(args), main(args)) == (0, 1)
    assert "already exists" in capsys.readouterr().err
    assert spark.read.parquet(args[-1]).first().text.startswith("<|im_start|>")
