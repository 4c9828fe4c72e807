"""Movie recommendations based on director affinity and audience overlap."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    getbit,
    least,
    lit,
    pmod,
    sequence,
    split,
    struct,
    xxhash64,
)

from reelspark.operators.hot_keys import detect_hot_keys
from reelspark.operators.joins import skew_safe_join, union_all
from reelspark.operators.ordering import with_row_number, top_per_group
from reelspark.operators.similarity import top_k_jaccard_neighbours
from reelspark.reports.catalogue import busiest_director
from reelspark.session import get_shuffle_partitions
from reelspark.sources.scratch import materialize

PATH_SEPARATOR = " -> "

_BITMASK_SLOTS = 64
_SLOTS_PER_CHUNK = 10_000


def similar_movies(
    movies: DataFrame, views: DataFrame, top_k: int = 5, min_shared_viewers: int = 3
) -> DataFrame:
    """Return each movie's `top_k` neighbours by audience Jaccard similarity, using all viewers."""
    matched_views = skew_safe_join(
        views, movies, "movie_id", "left_semi", detect_hot_keys(views, "movie_id")
    )
    neighbours = top_k_jaccard_neighbours(
        matched_views, "movie_id", "user_id", top_k, min_shared_viewers
    )
    return neighbours.toDF(
        "movie_id", "similar_rank", "similar_movie_id", "shared_viewers", "similarity"
    )


def recommend_by_director(
    users: DataFrame, movies: DataFrame, views: DataFrame, picks: int = 3
) -> DataFrame:
    """Recommend up to `picks` unseen movies per user, ranked by director affinity.

    Affinity is the number of a director's movies the user has seen. Ties are broken by higher
    rating, then lower movie id. With each director's movies ranked in that order, a user who has
    seen n of them has their best `picks` unseen ones within the top n + `picks`. This avoids
    joining users to whole filmographies and bounds the candidates to a fixed multiple of the
    movies watched, even for a director with most of the catalogue.

    `shelf` is the first row number of a director's ranked filmography, `shelf_length` is its
    size, and `slot` is a movie's 0-based offset within it.
    """
    movies_with_director = movies.where(col("director").isNotNull())
    rating_order = [desc_nulls_last("imdb_rating"), "movie_id"]
    ranked_movies = with_row_number(
        movies_with_director.select("movie_id", "director", "imdb_rating"),
        ["director", *rating_order],
        "place",
    )
    filmographies = ranked_movies.groupBy("director").agg(
        F.min("place").alias("shelf"), count("*").alias("shelf_length")
    )
    movie_slots = skew_safe_join(ranked_movies, filmographies, "director").select(
        "movie_id", "shelf", "shelf_length", (col("place") - col("shelf")).alias("slot")
    )
    watched = views.select("user_id", "movie_id").dropna()
    exceeds_bitmask = col("shelf_length") > _BITMASK_SLOTS
    hot_movie_ids = detect_hot_keys(watched, "movie_id")
    unseen = _find_unseen_by_bitmask(
        skew_safe_join(
            watched, movie_slots.where(~exceeds_bitmask), "movie_id", hot=hot_movie_ids
        ),
        picks,
    )
    if not filmographies.where(exceeds_bitmask).isEmpty():
        seen = skew_safe_join(
            watched.distinct(), movie_slots.where(exceeds_bitmask), "movie_id"
        )
        unseen = unseen.unionByName(_find_unseen_by_join(materialize(seen), picks))

    candidates = unseen.withColumn("place", col("shelf") + col("slot"))
    rated_candidates = skew_safe_join(
        candidates, ranked_movies.drop("director"), "place"
    )
    top_candidates = top_per_group(
        rated_candidates,
        ["user_id"],
        [desc("affinity"), *rating_order],
        picks,
        "pick_rank",
    )
    recommendations = top_candidates.join(users.select("user_id"), "user_id")
    return skew_safe_join(recommendations, movies_with_director, "movie_id").select(
        "user_id", "pick_rank", "movie_id", "title", "director", "affinity"
    )


def _last_candidate_slot(picks: int) -> Column:
    return least("shelf_length", col("affinity") + picks) - 1


def _find_unseen_by_bitmask(seen: DataFrame, picks: int) -> DataFrame:
    """Find unseen candidate slots for filmographies small enough to fit in a 64-bit mask."""
    return (
        seen.groupBy("user_id", "shelf", "shelf_length")
        .agg(expr("bit_or(shiftleft(1L, int(slot)))").alias("mask"))
        .withColumn("affinity", bit_count("mask").cast("bigint"))
        .withColumn("slot", explode(sequence(lit(0), _last_candidate_slot(picks))))
        .where(getbit("mask", col("slot").cast("int")) == 0)
        .select("user_id", "shelf", "slot", "affinity")
    )


def _find_unseen_by_join(seen: DataFrame, picks: int) -> DataFrame:
    """Find unseen candidate slots for filmographies of any size using an anti join.

    Slots are generated in chunks of bounded size.
    """
    last_slot = _last_candidate_slot(picks)
    chunk_slots = sequence(
        "run_start", least(col("run_start") + _SLOTS_PER_CHUNK - 1, last_slot)
    )
    return (
        seen.groupBy("user_id", "shelf", "shelf_length")
        .agg(count("*").alias("affinity"))
        .withColumn(
            "run_start", explode(sequence(lit(0), last_slot, lit(_SLOTS_PER_CHUNK)))
        )
        .repartition("user_id", "shelf", "run_start")
        .select("user_id", "shelf", explode(chunk_slots).alias("slot"), "affinity")
        .join(seen, ["user_id", "shelf", "slot"], "left_anti")
    )


def recommendation_paths(
    movies: DataFrame,
    start_movie_id: int | None = None,
    depth: int = 3,
    block_size: int = 1000,
) -> DataFrame:
    """Return every path of up to `depth` hops from a movie through its director's other movies.

    A path never revisits a title that is already one of its segments. The default start is the
    first movie of the `busiest_director`. The result grows as the director's movie count to the
    power of `depth`, so each hop is partitioned by path and by block of the director's movies.
    """
    if depth < 0:
        raise ValueError("the depth must not be negative")
    if start_movie_id is None:
        top_director = busiest_director(movies).first()
        start_movie_id = top_director and top_director.first_movie_id
    root = movies.where(col("movie_id") == start_movie_id).select(
        "movie_id",
        "title",
        "director",
        lit(0).alias("level"),
        col("title").alias("path"),
    )
    director_movies = movies.where(
        col("director") == root.agg(F.max("director")).scalar()
    )
    nodes = materialize(
        director_movies.select("director", "movie_id", "title").dropna()
    )
    block_id = pmod(xxhash64("movie_id"), lit(nodes.count() // block_size + 1)).alias(
        "block"
    )
    blocks = nodes.groupBy("director", block_id).agg(
        collect_list(struct("movie_id", "title")).alias("stops")
    )
    # Each path/block pair is small but explodes into many rows, so use an explicit partition
    # count to stop AQE from coalescing partitions by size.
    num_partitions = get_shuffle_partitions(movies.sparkSession)

    levels = [root]
    for level in range(1, depth + 1):
        levels.append(
            skew_safe_join(levels[-1], blocks, "director")
            .repartition(num_partitions, "movie_id", "path", "block")
            .withColumn("visited", split("path", re.escape(PATH_SEPARATOR)))
            .withColumn("stop", explode("stops"))
            .where(col("stop.movie_id") != col("movie_id"))
            .where(~array_contains("visited", col("stop.title")))
            .select(
                "stop.movie_id",
                "stop.title",
                "director",
                lit(level).alias("level"),
                concat("path", lit(PATH_SEPARATOR), "stop.title").alias("path"),
            )
        )
    return union_all(levels)
