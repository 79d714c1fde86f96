"""Cluster current offers into segments by price, rating, stock and review count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.plans.catalogue import get_current_offers
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize, new_scratch_path
from shelfstar.sources.tables import save_table

NUM_SEGMENTS = 8
FEATURE_COLUMNS = ("rating", "price", "available_quantity", "no_of_reviews")


def build_offer_features(staged: DataFrame) -> DataFrame:
    """Return offers with all four features valid, log-transforming the three long-tailed ones."""
    offers = get_current_offers(staged, *FEATURE_COLUMNS).where(
        "price > 0 AND rating IS NOT NULL AND available_quantity >= 0 AND no_of_reviews >= 0"
    )
    return offers.select(
        "book_url",
        F.col("rating").cast("double"),
        F.log("price").alias("price"),
        F.log1p("available_quantity").alias("available_quantity"),
        F.log1p("no_of_reviews").alias("no_of_reviews"),
    )


def _compute_scaling_stats(features: DataFrame) -> DataFrame:
    """Return the ``mean`` and standard ``deviation`` (null if constant) per feature (``axis``)."""
    feature_stats = [
        F.struct(
            F.lit(name).alias("axis"),
            F.avg(name).alias("mean"),
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).alias("deviation"),
        )
        for name in FEATURE_COLUMNS
    ]
    return features.agg(F.array(*feature_stats).alias("axes")).select(F.inline("axes"))


def _assign_segments(points: DataFrame) -> DataFrame:
    vectors = points.withColumn("features", array_to_vector(F.array(*FEATURE_COLUMNS)))
    kmeans = KMeans(
        k=NUM_SEGMENTS, seed=1, maxIter=40, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def segment_offers(staged: DataFrame, model_dir: str) -> DataFrame:
    """Return each offer's k-means ``segment`` and its ``distance`` from the segment centroid.

    The ``scaling`` and ``centres`` tables saved in ``model_dir`` are enough to assign new offers.
    """
    features = materialize(build_offer_features(staged))
    scaling_stats = save_table(
        _compute_scaling_stats(features), f"{model_dir}/scaling"
    ).collect()
    scaled_cols = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in scaling_stats
    }
    points = features.withColumns(scaled_cols)
    # K-means needs at least two distinct points.
    has_variance = any(row.deviation for row in scaling_stats)
    points = (
        _assign_segments(points)
        if has_variance
        else points.withColumn("segment", F.lit(0))
    )
    means = points.groupBy("segment").agg(
        *(F.avg(name).alias(f"{name}_centre") for name in FEATURE_COLUMNS)
    )
    centroids = save_table(means, f"{model_dir}/centres")
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"{name}_centre")) ** 2 for name in FEATURE_COLUMNS)
    )
    # Safe to broadcast: there is one centroid per segment, so at most eight rows.
    joined = points.join(F.broadcast(centroids), "segment")
    return joined.select("book_url", "segment", distance.alias("distance"))


def learn_offer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the current offers into eight segments, and save the scaling stats and centroids."""
    model_dir = f"{output_dir or new_scratch_path(spark, 'learning')}/segments"
    return segment_offers(read_table(spark, data_dir, "raw_books"), model_dir)
