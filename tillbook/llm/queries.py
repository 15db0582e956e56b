"""Jobs that run the corpus operators on a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.chat import format_conversations
from tillbook.llm.html_extraction import fit_block_labeller
from tillbook.llm.jaccard_join import find_similar_groups
from tillbook.llm.language_id import fit_language_model
from tillbook.llm.line_dedup import deduplicate_lines
from tillbook.llm.minhash import near_duplicate_groups
from tillbook.llm.mixing import plan_mix, assign_cyclic_weights, word_count
from tillbook.llm.multi_index import MultiIndex
from tillbook.llm.neighbourhoods import Similarity
from tillbook.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from tillbook.llm.url_reputation import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_reputation,
    extract_path,
)
from tillbook.operators.sizing import repartition_if_small
from tillbook.session import add_package_to_worker_path
from tillbook.sources.tables import read_feed
from tillbook.storage.workspace import materialize

SOURCE_WEIGHTS = (5, 2, 1)
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
NEAR_DUPLICATE_SIMILARITY = Similarity(width=3, threshold=0.9)
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences and its CRC-32."""
    chunks_df = tokenize_and_chunk(
        repartition_if_small(load_table(spark, data_dir, "documents"))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return assign_chunks_to_sequences(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a hash of the remaining text."""
    deduplicated_df = deduplicate_lines(load_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using MinHash LSH with candidate verification."""
    return near_duplicate_groups(load_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, removing menus, adverts, comments and markup."""
    pages_df = load_table(spark, data_dir, "pages")
    extracted_df = fit_block_labeller(pages_df).extract(repartition_if_small(pages_df))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML training text, with its loss mask spans."""
    return format_conversations(load_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, cycling source weights through 5, 2, 1."""
    sizes_df = compute_document_sizes(load_table(spark, data_dir, "documents"))
    mix_df = plan_mix(sizes_df, assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS)).assign(
        sizes_df
    )
    return mix_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out set."""
    docs_df = load_table(spark, data_dir, "documents")
    predictions_df = fit_language_model(docs_df.where(~is_held_out())).identify(
        repartition_if_small(docs_df)
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vec_id divisible by 20."""
    vectors_df = load_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return MultiIndex.build(vectors_df).search(queries_df, NUM_NEIGHBOURS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    A page's URL path ends in its document id, which is the join key to the labels. The page is
    flagged as `bad` if that document is labelled as toxic or low quality.
    """
    pages_df = load_table(spark, data_dir, "pages").select("page_id", "url")
    labels_df = load_table(spark, data_dir, "labels")
    doc_id = F.regexp_extract(extract_path("url"), r"/(\d+)(/|\.html)?$", 1).try_cast(
        "long"
    )
    labelled_df = pages_df.withColumn("doc_id", doc_id).join(
        labels_df.selectExpr("doc_id", "greatest(toxic = 1, quality = 0) AS bad"),
        "doc_id",
    )
    return fit_reputation(labelled_df).judge(pages_df, URL_RULES).drop("url")


def close_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at 0.9 Jaccard similarity on three-word shingles."""
    return find_similar_groups(
        load_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir` and make this package importable on the Python workers."""
    add_package_to_worker_path(spark)
    return read_feed(spark, data_dir, table_name)


def compute_document_sizes(docs_df: DataFrame) -> DataFrame:
    """Materialise each document's doc_id, source and word count (`size`)."""
    return materialize(docs_df.select("doc_id", "source", word_count().alias("size")))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language ID training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


JOBS = {
    job.__name__: job
    for job in (
        packed_pieces,
        deduplicated_lines,
        minhash_groups,
        main_texts,
        formatted_conversations,
        source_mix,
        predicted_languages,
        nearest_neighbours,
        url_verdicts,
        close_copy_groups,
    )
}
