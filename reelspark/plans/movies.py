"""Entry points for movie catalogue, popularity and recommendation reports."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from reelspark.jobs.publishing import snapshot
from reelspark.plans import open_target_warehouse
from reelspark.reports import catalogue, popularity, recommendations, sketches
from reelspark.sources.tables import DataFolder


def movies_in_year_range(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2010,
    last_year: int = 2020,
    min_rating: Decimal = Decimal("7.0"),
) -> DataFrame:
    """Return movies in a release year range rated at least `min_rating`, with row numbers."""
    movies = DataFolder(spark, data_dir).movies
    return catalogue.movies_in_year_range(movies, first_year, last_year, min_rating)


def movie_quality_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a quality band to each rated movie."""
    return catalogue.quality_bands(DataFolder(spark, data_dir).movies)


def movies_above_director(
    spark: SparkSession,
    data_dir: str,
    *,
    search_terms: Sequence[str] = ("quorlane", "vexmoor", "nobody"),
) -> DataFrame:
    """For each search term, return movies rated higher than all movies by matching directors."""
    return catalogue.movies_above_director(
        DataFolder(spark, data_dir).movies, search_terms
    )


def director_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per director, defaulting to zero."""
    return catalogue.director_avg_rating(DataFolder(spark, data_dir).movies)


def director_filtered_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and mean of non-null ratings per director."""
    return catalogue.director_filtered_avg(DataFolder(spark, data_dir).movies)


def directors_above_average(
    spark: SparkSession, data_dir: str, *, min_movies: int = 2
) -> DataFrame:
    """Return directors whose mean rating exceeds the catalogue mean."""
    return catalogue.directors_above_average(
        DataFolder(spark, data_dir).movies, min_movies
    )


def busiest_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the director with the most movies, whose first movie starts recommendation paths."""
    return catalogue.busiest_director(DataFolder(spark, data_dir).movies)


def avg_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean release year across the catalogue."""
    return catalogue.avg_release_year(DataFolder(spark, data_dir).movies)


def genre_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movie count, rating, completion and views per raw genre token."""
    data = DataFolder(spark, data_dir)
    return popularity.genre_analysis(data.movies, data.viewing_history)


def genre_analysis_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movie count, rating, completion and views per normalized genre.

    Grouping ignores case and position in the genre list.
    """
    data = DataFolder(spark, data_dir)
    return popularity.genre_analysis(data.movies, data.viewing_history, tidy=True)


def popular_movies_table(
    spark: SparkSession,
    data_dir: str,
    *,
    rating_threshold: Decimal = popularity.POPULAR_RATING_THRESHOLD,
    target: str | None = None,
) -> DataFrame:
    """Write viewed movies rated above `rating_threshold` to the `popular_movies` table."""
    data = DataFolder(spark, data_dir)
    popular_movies = popularity.popular_movies(
        data.movies, data.viewing_history, rating_threshold
    )
    return snapshot(
        open_target_warehouse(spark, data_dir, target), "popular_movies", popular_movies
    )


def best_movies(spark: SparkSession, data_dir: str, *, min_views: int = 5) -> DataFrame:
    """Return the most viewed movie and the movie with the highest completion rate."""
    data = DataFolder(spark, data_dir)
    return popularity.best_movies(data.movies, data.viewing_history, min_views)


def top_movies_by_genre_month(
    spark: SparkSession, data_dir: str, *, top_n: int = 3
) -> DataFrame:
    """Return the top-ranked movies per genre and month."""
    data = DataFolder(spark, data_dir)
    return popularity.genre_charts(data.movies, data.viewing_history, top_n)


def heavy_movies_approx(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Use a sketch to find heavy hitters: movies with a large share of all views."""
    return sketches.heavy_movies(DataFolder(spark, data_dir).viewing_history, share)


def movie_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's review score, overall and among reviewers who had watched it."""
    data = DataFolder(spark, data_dir)
    return popularity.review_scores(
        data.movies, data.user_reviews, data.viewing_history
    )


def user_director_recommendations(
    spark: SparkSession, data_dir: str, *, top_n: int = 3
) -> DataFrame:
    """Recommend unwatched movies by each user's favourite directors."""
    data = DataFolder(spark, data_dir)
    return recommendations.recommend_by_director(
        data.users, data.movies, data.viewing_history, top_n
    )


def movie_co_viewing(
    spark: SparkSession, data_dir: str, *, top_n: int = 5, min_shared_viewers: int = 3
) -> DataFrame:
    """For each movie, return the most similar movies by audience overlap."""
    data = DataFolder(spark, data_dir)
    return recommendations.similar_movies(
        data.movies, data.viewing_history, top_n, min_shared_viewers
    )


def movie_recommendation_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    start_movie_id: int | None = None,
    depth: int = 3,
) -> DataFrame:
    """Enumerate all paths from a starting movie through other movies by the same director."""
    movies = DataFolder(spark, data_dir).movies
    return recommendations.recommendation_paths(movies, start_movie_id, depth)
