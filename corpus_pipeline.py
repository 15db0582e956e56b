"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), and its output is materialized as Parquet in the shared
directory before the next stage reads it. All stages but the last preserve their input columns,
including any extra ones, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.language_id import fit_language_model
from tillbook.llm.line_dedup import deduplicate_lines
from tillbook.llm.mixing import plan_mix, assign_cyclic_weights
from tillbook.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from tillbook.llm.queries import (
    SOURCE_WEIGHTS,
    compute_document_sizes,
    is_held_out,
    load_table,
)
from tillbook.llm.words import WORD_PATTERN
from tillbook.operators.sizing import repartition_if_small
from tillbook.storage.workspace import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is uncertain or whose text is null or has no letters.

    The model is trained on the labels in `docs`. If it learns no languages, all documents are kept.
    """
    model = fit_language_model(docs.where(~is_held_out()))
    return (
        model.keep_identified(repartition_if_small(docs))
        if model.dictionaries
        else docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents and recompute n_chars.

    Each such line is kept only in the document with the highest id. Documents that lose all their
    words are dropped. Null text becomes an empty string.
    """
    deduped_df = deduplicate_lines(
        docs.select("doc_id", "text", F.struct("*").alias("given"))
    )
    filtered_df = deduped_df.where(
        (F.col("n_dropped") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return filtered_df.select(
        *(
            updated_cols.get(name, F.col("given")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    Documents with no id or no words are always kept. Of duplicate rows, one is kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three copies) to match the source weights.

    The weights 5, 2, 1 are assigned to sources cyclically. Null is treated as a separate source,
    and null text has size 0.
    """
    sizes_df = compute_document_sizes(docs)
    return plan_mix(sizes_df, assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS)).take(
        docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and its position in a sequence.

    Every copy of a repeated document is packed, and null text yields only the end token.
    """
    chunks_df = tokenize_and_chunk(repartition_if_small(docs), keep_encoder=False)
    return assign_chunks_to_sequences(chunks_df).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_similar_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
