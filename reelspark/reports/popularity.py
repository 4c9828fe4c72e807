"""Reports on movie and genre popularity, based on views and reviews.

Views are aggregated per movie before the join with the catalogue, so even a movie with a large
share of all views shuffles only one row per task. Views of unknown movies are ignored.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    count,
    desc,
    explode,
    split,
    struct,
    when,
)

from reelspark.functions.numbers import exact_mean, coalesce_zero, round_two_decimals
from reelspark.functions.text import genre_set
from reelspark.functions.times import month_start
from reelspark.operators.duplicates import keep_first
from reelspark.operators.hot_keys import transform_by_key
from reelspark.operators.ordering import top_per_group

POPULAR_RATING_THRESHOLD = Decimal("7.0")


def _views_per_movie(views: DataFrame) -> DataFrame:
    return views.groupBy("movie_id").agg(
        count("*").alias("total_views"),
        exact_mean("viewed_percentage").alias("completion"),
    )


def genre_analysis(
    movies: DataFrame, views: DataFrame, tidy: bool = False
) -> DataFrame:
    """Return each genre's movie count, mean rating, mean per-movie completion and total views.

    By default, genre lists are split on commas without normalization, so 'drama' and ' drama' are
    different genres and duplicates are counted. With `tidy`, genres are case-normalized, trimmed
    and deduplicated.
    """
    genres = genre_set("genres") if tidy else array_remove(split("genres", ","), "")
    # Round to 13 places first to recover exact halfway values from sums of recurring decimals.
    avg_completion = F.round(avg(col("completion").cast("decimal(28,16)")), 13)
    return (
        movies.join(_views_per_movie(views), "movie_id", "left")
        .withColumn("genre", explode(genres))
        .groupBy("genre")
        .agg(
            count("*").alias("movie_count"),
            round_two_decimals(exact_mean("imdb_rating"), precision=4).alias(
                "avg_imdb_rating"
            ),
            round_two_decimals(avg_completion).alias("avg_completion_rate"),
            coalesce_zero(F.sum("total_views")).alias("total_views"),
        )
    )


def popular_movies(
    movies: DataFrame,
    views: DataFrame,
    rating_threshold: Decimal = POPULAR_RATING_THRESHOLD,
) -> DataFrame:
    """Return view counts and mean completion for viewed movies rated above `rating_threshold`."""
    return (
        movies.where(col("imdb_rating") > rating_threshold)
        .join(_views_per_movie(views), "movie_id")
        .select(
            "movie_id",
            "title",
            "director",
            "imdb_rating",
            "total_views",
            round_two_decimals(col("completion")).alias("avg_completion_rate"),
        )
    )


def best_movies(movies: DataFrame, views: DataFrame, min_views: int = 5) -> DataFrame:
    """Return the top movie by view count and the top movie by completion rate.

    Only movies with at least `min_views` views are ranked by completion rate. Ties are broken by
    lowest movie id. Both results are computed in a single pass.
    """

    def get_top_movie(score: Column) -> Column:
        movie = struct((-score).alias("place"), "movie_id", "title", "director")
        return F.min(when(score.isNotNull(), movie)).dropFields("place")

    completion = when(col("total_views") >= min_views, col("completion"))
    top_movies = movies.join(_views_per_movie(views), "movie_id").agg(
        get_top_movie(col("total_views")).alias("by view count"),
        get_top_movie(completion).alias("by completion rate"),
    )
    unpivoted = top_movies.unpivot([], top_movies.columns, "criteria", "movie")
    return unpivoted.where(col("movie").isNotNull()).select("criteria", "movie.*")


def genre_charts(movies: DataFrame, views: DataFrame, top_k: int = 3) -> DataFrame:
    """Return the `top_k` most viewed movies per month and genre. Duplicate views count once."""

    def count_monthly_views(df: DataFrame) -> DataFrame:
        grouped = df.distinct().groupBy("movie_id", "month_start")
        return grouped.agg(count("*").alias("view_count"))

    dated_views = views.where(col("start_time").isNotNull()).select(
        "view_id", "movie_id", month_start("start_time").alias("month_start")
    )
    monthly_counts = transform_by_key(dated_views, "movie_id", count_monthly_views)
    genres = movies.select(
        "movie_id", "title", explode(genre_set("genres")).alias("genre")
    )
    order_by = [desc("view_count"), "movie_id"]
    ranked = top_per_group(
        monthly_counts.join(genres, "movie_id"),
        ["month_start", "genre"],
        order_by,
        top_k,
        "chart_rank",
    )
    return ranked.select(
        "month_start", "genre", "chart_rank", "movie_id", "title", "view_count"
    )


def review_scores(movies: DataFrame, reviews: DataFrame, views: DataFrame) -> DataFrame:
    """Compare each reviewed movie's average review rating with its IMDb rating.

    Only a user's first valid review of a movie counts. A review is verified if the user started
    watching the movie at or before the time of the review.
    """
    key_cols = ["user_id", "movie_id"]
    valid_reviews = reviews.where(
        col("user_id").isNotNull() & col("rating").between(1, 10)
    )
    first_views = views.groupBy(key_cols).agg(F.min("start_time").alias("first_view"))
    verified_rating = when(col("first_view") <= col("created_at"), col("rating"))
    scores = (
        keep_first(valid_reviews, key_cols, "review_id")
        .join(first_views, key_cols, "left")
        .groupBy("movie_id")
        .agg(
            count("*").alias("review_count"),
            avg("rating").alias("avg_review_rating"),
            exact_mean("rating").alias("score"),
            count(verified_rating).alias("verified_count"),
            avg(verified_rating).alias("avg_verified_rating"),
        )
    )
    return scores.join(movies, "movie_id").select(
        "movie_id",
        "title",
        "review_count",
        "avg_review_rating",
        round_two_decimals(col("score") - col("imdb_rating"), precision=4).alias(
            "rating_gap"
        ),
        "verified_count",
        "avg_verified_rating",
    )
