"""Cluster viewers by the distribution of genres they watch."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    from_json,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from reelspark.functions.text import genre_set
from reelspark.operators.aggregates import count_by
from reelspark.operators.hot_keys import transform_by_key
from reelspark.operators.joins import skew_safe_join
from reelspark.operators.ordering import with_row_number
from reelspark.sources.scratch import materialize
from reelspark.sources.warehouse import Changes, Warehouse


def genre_profiles(views: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each genre's `share` of the genre tags on the distinct movies each viewer watched."""
    genres = movies.select("movie_id", genre_set("genres").alias("genres"))

    def count_genres(user_movies: DataFrame) -> DataFrame:
        joined = skew_safe_join(user_movies.distinct(), genres, "movie_id")
        return (
            joined.withColumn("genre", explode("genres"))
            .groupBy("user_id", "genre")
            .count()
        )

    counts = transform_by_key(
        views.select("user_id", "movie_id").dropna(), "user_id", count_genres
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy("user_id"))
    return counts.select("user_id", "genre", share.alias("share"))


def segment_viewers(
    warehouse: Warehouse,
    views: DataFrame,
    movies: DataFrame,
    n_segments: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Cluster viewers into `n_segments` segments using k-means on their genre profiles.

    Writes each segment's size and centroid to `segment_profiles`, one row per genre. Returns each
    viewer's top genre, segment and squared distance to the segment centroid across all genres.
    """
    profiles = materialize(genre_profiles(views, movies))
    assignments = materialize(_cluster(profiles, n_segments, seed))
    assigned_profiles = profiles.join(assignments, "user_id")
    centroids = (
        assigned_profiles.groupBy("segment", "genre")
        .agg(F.sum("share").alias("total"))
        .join(count_by(assignments, "segment", "viewers"), "segment")
        .withColumn("mean_share", F.col("total") / F.col("viewers"))
        .select("segment", "viewers", "genre", "mean_share")
    )
    warehouse.commit(Changes(replace={"segment_profiles": centroids}))

    centroids = warehouse.read("segment_profiles")
    share, mean = F.col("share"), F.col("mean_share")
    # |p - m|^2 = |m|^2 + sum(p * (p - 2m)), so the sum only needs the viewer's non-zero genres.
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(mean * mean).alias("mean_norm")
    )
    per_viewer = (
        skew_safe_join(assigned_profiles, centroids, ["segment", "genre"])
        .groupBy("user_id", "segment")
        .agg(
            F.min(struct(-share, "genre"))["genre"].alias("top_genre"),
            F.sum(share * (share - 2 * mean)).alias("own_part"),
        )
    )
    squared_distance = greatest(F.col("mean_norm") + F.col("own_part"), lit(0.0))
    return skew_safe_join(per_viewer, squared_norms, "segment").select(
        "user_id", "top_genre", "segment", squared_distance.alias("squared_distance")
    )


def _cluster(profiles: DataFrame, n_segments: int, seed: int) -> DataFrame:
    """Assign viewers to segments using k-means on sparse vectors with one dimension per genre."""
    genres = with_row_number(
        profiles.select("genre").distinct(), ["genre"], "index", start=0
    )
    n_genres = genres.count()
    if not n_genres:
        return profiles.select("user_id", lit(0).alias("segment"))
    entries = sort_array(collect_list(struct("index", "share")))
    # Spark has no SQL function to build a sparse vector, so deserialize one from VectorUDT fields.
    fields = {
        "type": lit(0),
        "size": lit(n_genres),
        "indices": entries.index,
        "values": entries.share,
    }
    vector_struct = struct(
        struct(*(col.alias(name) for name, col in fields.items())).alias("vector")
    )
    features = from_json(
        to_json(vector_struct), StructType().add("vector", VectorUDT())
    ).vector
    indexed = skew_safe_join(profiles, genres, "genre")
    features_df = materialize(
        indexed.groupBy("user_id").agg(features.alias("features"))
    )
    model = KMeans(k=n_segments, seed=seed, maxIter=15, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).select("user_id", "segment")
