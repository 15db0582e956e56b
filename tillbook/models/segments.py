"""Cluster stores by category mix so that each can be compared with similar stores."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.chain import Chain
from tillbook.errors import FitError
from tillbook.models.parameters import array_literal
from tillbook.operators.ordering import with_global_row_numbers
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.storage import files
from tillbook.storage.workspace import (
    materialize,
    resolve_output_folder,
    save,
    run_concurrently,
)

NUM_SEGMENTS = 4

# K-means converges to a local optimum, so run it with several seeds and keep the lowest-cost fit.
_NUM_RESTARTS = 6
_MAX_RESTARTS = 30

Centroids = list[list[float]]
_CENTROIDS_TYPE = "array<array<double>>"


def segment_stores(
    sales: DataFrame, segments: int = NUM_SEGMENTS
) -> tuple[DataFrame, DataFrame]:
    """Return each store's `segment` and centroid `distance`, and each centroid's category shares.

    Segments are numbered in the order of their smallest store id.
    """
    counts = materialize(sales.groupBy("store_id", "category").count())
    categories = with_global_row_numbers(
        counts.select("category").distinct(), {"axis": ["category"]}
    )
    profiles = materialize(_build_store_profiles(counts, categories))

    fitted_centroids = _find_stable_centroids(profiles, segments)
    min_store_ids = (
        _assign(profiles, fitted_centroids)
        .groupBy("segment")
        .agg(F.min("store_id").alias("first"))
    )
    centroids = [
        fitted_centroids[row.segment - 1]
        for row in min_store_ids.orderBy("first").take(segments)
    ]

    shares = categories.select(
        "*",
        F.posexplode(array_literal(centroids, _CENTROIDS_TYPE)).alias("at", "centre"),
    ).selectExpr("at + 1 AS segment", "category", "centre[axis - 1] AS share")
    return _assign(profiles, centroids), shares


def _build_store_profiles(counts: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute each store's share of sale lines per category, as an array ordered by `axis`."""
    axes = f"sequence(1, {categories.count()})"
    profile = (
        f"transform({axes}, axis -> coalesce(lines[axis], 0) / transactions) AS profile"
    )
    return (
        counts.join(categories, "category")
        .groupBy("store_id")
        .agg(
            F.expr("sum(count) AS transactions"),
            F.expr("map_from_entries(collect_list(struct(axis, count))) AS lines"),
        )
        .selectExpr("store_id", "transactions", profile)
    )


def _find_stable_centroids(profiles: DataFrame, segments: int) -> Centroids:
    """Return the centroids of a converged k-means solution with no empty clusters."""
    distinct_profiles = profiles.select("profile").distinct().take(segments + 1)
    if len(distinct_profiles) <= segments:
        return [row.profile for row in distinct_profiles]

    points = profiles.select(array_to_vector(F.col("profile")).alias("features"))
    for base_seed in range(0, _MAX_RESTARTS, _NUM_RESTARTS):
        tasks = [
            partial(_fit_k_means, points, segments, seed)
            for seed in range(base_seed, base_seed + _NUM_RESTARTS)
        ]
        if fits := list(filter(None, run_concurrently(points.sparkSession, *tasks))):
            return min(fits)[1]
    raise FitError(f"Found no stable split of the stores into {segments} segments")


def _fit_k_means(
    points: DataFrame, segments: int, seed: int
) -> tuple[float, Centroids] | None:
    model = KMeans(k=segments, seed=seed, tol=1e-10, maxIter=500).fit(points)
    summary = model.summary
    num_nonempty = sum(size > 0 for size in summary.clusterSizes)
    if num_nonempty < segments or summary.numIter >= model.getMaxIter():
        return None
    return summary.trainingCost, [
        centroid.tolist() for centroid in model.clusterCenters()
    ]


def _assign(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    differences = "zip_with(profile, centre, (own, mean) -> own - mean)"
    distance = f"sqrt(aggregate({differences}, 0D, (sum, gap) -> sum + gap * gap))"
    return (
        profiles.withColumn("centres", array_literal(centroids, _CENTROIDS_TYPE))
        .withColumn("distances", F.expr(f"transform(centres, centre -> {distance})"))
        .selectExpr(
            "store_id",
            "transactions",
            "int(array_position(distances, array_min(distances))) AS segment",
            "array_min(distances) AS distance",
        )
    )


def store_segments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster the stores into four segments by category mix, and save the centroids."""
    stores, centroids = segment_stores(Chain(spark, data_dir, settings).sales)
    save(
        centroids,
        files.join(
            resolve_output_folder(spark, "models", output_dir), "segment_centres"
        ),
    )
    return stores
