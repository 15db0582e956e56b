"""Suggest a category for articles that lack one, from their names, brands and prices.

The classifier is naive Bayes. Training is a count aggregation and prediction is a join, so the
vocabulary stays distributed and needs no feature hashing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.functions.text import literal
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.storage import files
from tillbook.storage.workspace import materialize, resolve_output_folder, save

# Additive smoothing: the pseudo-count for a feature that was never seen in a category.
SMOOTHING = 0.1

_WORD_PATTERN = literal(r"[\p{L}\p{M}]{2,}")


def _extract_features(articles: DataFrame) -> DataFrame:
    """Return one row per article and feature (`clue`): name word, brand, price or markup band."""
    attributes = """array(
        'brand ' || brand,
        'price ' || floor(2 * log2(recommended_selling_price)),
        'markup ' || floor(10 * (log2(recommended_selling_price) - log2(purchase_price)))
    )"""
    words = f"regexp_extract_all(lower(article_name), {_WORD_PATTERN}, 0)"
    return articles.selectExpr(
        "*", f"explode(array_union({words}, {attributes})) AS clue"
    )


def predict_categories(training: DataFrame, articles: DataFrame) -> DataFrame:
    """Fit the classifier on `training` and add `predicted_category` to `articles`.

    An article's candidate categories are those in which any of its features was seen. Articles
    with no candidates fall back to the most frequent category.
    """
    feature_counts = materialize(
        _extract_features(training).groupBy("category", "clue").count()
    )
    vocab_size = feature_counts.select("clue").distinct().count()
    class_sizes = training.groupBy("category").agg(F.expr("count(*) AS members"))
    majority_class = class_sizes.agg(
        F.expr("min_by(category, struct(-members, category))")
    ).first()[0]
    unseen_log_prob = (
        f"ln({SMOOTHING}D / (sum(count) + {SMOOTHING}D * {vocab_size})) AS unseen_clue"
    )
    class_stats = (
        feature_counts.groupBy("category")
        .agg(F.expr(unseen_log_prob))
        .join(class_sizes, "category")
    )

    matched_features = _extract_features(articles.drop("category")).join(
        feature_counts, "clue"
    )
    match_counts = matched_features.groupBy("article_id").agg(
        F.count_distinct("clue").alias("clues")
    )
    score = "round(ln(members) + clues * unseen_clue + support, 9)"
    predictions = (
        matched_features.groupBy("article_id", "category")
        .agg(F.expr(f"sum(ln(1 + count / {SMOOTHING}D)) AS support"))
        .join(match_counts, "article_id")
        .join(class_stats, "category")
        .groupBy("article_id")
        .agg(
            F.expr(
                f"min_by(category, struct(-{score}, category)) AS predicted_category"
            )
        )
    )
    fallback = F.coalesce("predicted_category", F.lit(majority_class))
    return articles.join(predictions, "article_id", "left").withColumn(
        "predicted_category", fallback
    )


def fill_missing_category(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict every article's category, and write the suggestions for those that have none.

    Ids ending in 0 or 5 are held out as a test set. The article master data is not modified.
    """
    role = """CASE
        WHEN category = '' THEN 'missing'
        WHEN right(article_id, 1) IN ('0', '5') THEN 'test'
        ELSE 'train'
    END"""
    clean_articles = Chain(spark, data_dir, settings).articles
    articles = materialize(clean_articles.withColumn("role", F.expr(role)))
    predictions = materialize(
        predict_categories(articles.where("role = 'train'"), articles)
    )
    suggestions = predictions.where("role = 'missing'").drop("role", "category")
    folder = resolve_output_folder(spark, "models", output_dir)
    save(suggestions, files.join(folder, "category_suggestions"))
    return predictions.select("article_id", "role", "category", "predicted_category")
