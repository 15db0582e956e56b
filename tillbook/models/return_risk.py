"""Predict the probability that a sale is returned."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.kpis.returns import match_returns
from tillbook.operators.sieve import with_matches
from tillbook.operators.stacking import union_by_name
from tillbook.schemas import TRANSACTIONS
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.storage import files
from tillbook.storage.attempts import begin_attempt
from tillbook.storage.workspace import materialize, resolve_output_folder

# Feature names and their SQL expressions. All features are low-cardinality categoricals.
FEATURES = {
    "kind_of_article": "category",
    "kind_of_store": "store_type",
    "is_walk_in": "customer_id IS NULL",
    "discount_band": "ceil(discount_pct / 10)",
    "price_band": "floor(log2(selling_price))",
    "quantity_band": "least(quantity, 4)",
}


def build_labelled_sales(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Return each sale's `FEATURES`, its `returned` label and a `held_out` test set flag."""
    matches = match_returns(returns, sales)
    returned_ids = materialize(
        matches.selectExpr("sale_id AS transaction_id", "true AS matched").distinct()
    )
    return with_matches(sales, returned_ids, "transaction_id").selectExpr(
        "transaction_id",
        "right(transaction_id, 1) IN ('0', '5') AS held_out",
        "matched IS NOT NULL AS returned",
        *[f"string({expression}) AS {name}" for name, expression in FEATURES.items()],
    )


def fit_return_model(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression on `FEATURES`.

    Sales with the same features and label are pre-aggregated into one weighted row. This gives the
    same fit, but each iteration scans a table that barely grows with sales volume. A pseudo-count
    of 0.5 per label keeps the model well-defined when there are few or no returns.
    """
    counts = training.groupBy(*FEATURES, F.expr("double(returned) AS label")).count()
    labels = training.sparkSession.range(2, numPartitions=1)
    pseudo_counts = labels.selectExpr("double(id) AS label", "0.5D AS count")
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=2**12
        ),
        LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(
        materialize(union_by_name([counts, pseudo_counts]))
    )


def score_sales(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Predict each sale's `probability` of being returned."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(labelled).select(
        "transaction_id", "held_out", "returned", probability
    )


def return_likelihood(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save the return model, then score every sale. Ids ending in 0 or 5 are held out."""
    chain = Chain(spark, data_dir, settings).keep(TRANSACTIONS)
    labelled = materialize(build_labelled_sales(chain.sales, chain.returns))
    model = fit_return_model(labelled.where("NOT held_out"))
    _, folder = begin_attempt(spark, resolve_output_folder(spark, "models", output_dir))
    model.save(files.join(folder, "return_model"))
    return score_sales(model, labelled)
