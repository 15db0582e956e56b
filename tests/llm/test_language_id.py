"""Tests for language identification on held-out documents and edge-case texts."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import column, records, collect_tuples
from tests.llm.rows import documents, with_conflicting_columns
from tillbook.llm.language_id import Classifier, LanguageModel, fit_language_model
from tillbook.llm.queries import predicted_languages
from tillbook.operators.stacking import create_local_table

ENGLISH = "the quick brown fox jumps over the lazy dog while the children are watching "
GERMAN = (
    "der schnelle braune fuchs springt über den faulen hund während kinder zusehen "
)


def create_labelled_df(spark, rows):
    return create_local_table(spark, rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH, "en"),
        (1, ENGLISH, "en"),
        (None, GERMAN, "de"),
        (3, GERMAN, None),
    ]
    return fit_language_model(
        create_labelled_df(spark, [*rows, (4, None, "en"), (5, "123", "digits")])
    )


def test_identifies_held_out_documents(spark, large_sample_dir):
    labels_df = spark.read.parquet(f"{large_sample_dir}/documents.parquet")
    held_out_df = (
        predicted_languages(spark, large_sample_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
    )
    count, accuracy, rejection_rate = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert count > 200 and accuracy > 0.98 and rejection_rate < 0.02


def test_handles_edge_case_texts(spark, model):
    texts = [None, "", "12 € ²!", "THE LAZY, LAZY DOG!", "Über den faulen Hund", "中文"]
    predictions_df = model.identify(
        with_conflicting_columns(documents(spark, texts), "score", "result", "lang")
    )
    assert [
        row[1:]
        for row in collect_tuples(predictions_df, "doc_id", "lang_pred", "rejected")
    ] == [
        *[("und", True)] * 3,
        ("en", False),
        ("de", False),
        ("de", True),
    ]
    assert predictions_df.where(~F.col("score").between(0, 1)).isEmpty()
    assert sorted(model.dictionaries) == ["de", "en"]


def test_long_text_is_classified_without_truncation(model):
    assert Classifier(model).predict(ENGLISH * 2000 + GERMAN * 9000)[0] == "de"


def test_keeps_only_confidently_identified_documents(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [None, "zzz", ENGLISH, (2, ENGLISH)]), "prediction"
    )
    identified_df = model.keep_identified(docs)
    assert (identified_df.columns, column(identified_df, "doc_id")) == (
        docs.columns,
        [2, 2],
    )


def test_single_language_model_rejects_unknown_language():
    classifier = Classifier(LanguageModel({"en": ENGLISH.encode()}))
    assert [classifier.predict(text)[::2] for text in (ENGLISH, "中文")] == [
        ("en", False),
        ("en", True),
    ]


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(create_labelled_df(spark, []))
    assert column(
        untrained_model.identify(documents(spark, [ENGLISH])), "lang_pred"
    ) == ["und"]
    assert records(untrained_model.identify(documents(spark, []))) == []
