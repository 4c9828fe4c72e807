"""Reports that use only the movie catalogue. Director names are compared without normalization."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit, when

from reelspark.functions.numbers import exact_mean, coalesce_zero, round_two_decimals
from reelspark.operators.aggregates import null_skipping_mean
from reelspark.operators.ordering import descending, with_row_number
from reelspark.operators.quantified import greater_than_all

# Minimum rating for each quality band, in descending order; anything lower is 'below average'.
QUALITY_BANDS = {
    "masterpiece": 9,
    "excellent": 8,
    "very good": 7,
    "good": 6,
    "average": 5,
}


def movies_in_year_range(
    movies: DataFrame, first_year: int, last_year: int, min_rating: Decimal
) -> DataFrame:
    """Return movies in an inclusive release year range rated at least `min_rating`.

    `list_position` numbers the rows by release year, then rating, both descending.
    """
    filtered = movies.where(
        col("release_year").between(first_year, last_year)
        & (col("imdb_rating") >= min_rating)
    ).select("movie_id", "title", "director", "release_year", "genres", "imdb_rating")
    sort_keys = [descending("release_year"), descending("imdb_rating"), "movie_id"]
    return with_row_number(filtered, sort_keys, "list_position").select(
        "list_position", *filtered.columns
    )


def quality_bands(movies: DataFrame) -> DataFrame:
    """Return each movie rated above zero with its quality band."""
    rating = col("imdb_rating")
    band_exprs = [
        when(rating >= min_rating, band) for band, min_rating in QUALITY_BANDS.items()
    ]
    band = coalesce(*band_exprs, lit("below average")).alias("quality_category")
    return movies.where(rating > 0).select(
        "movie_id", "title", "director", "imdb_rating", band, "release_year"
    )


def movies_above_director(movies: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """For each search term, return movies rated higher than all movies by matching directors.

    A director matches if their name contains the term.
    """
    candidates = movies.select(
        "movie_id", "title", "director", "imdb_rating", "release_year"
    )
    director_filters = {term: col("director").contains(term) for term in search_terms}
    return greater_than_all(
        candidates, "imdb_rating", movies, director_filters, "search_text"
    )


def director_avg_rating(movies: DataFrame) -> DataFrame:
    """Compute the mean rating per director, defaulting to 0.

    A null director matches no movies, so its mean is also 0.
    """
    rating = when(col("director").isNotNull(), col("imdb_rating"))
    avg_ratings = null_skipping_mean(movies, rating, ["director"])
    return avg_ratings.select("director", coalesce_zero("mean").alias("avg_rating"))


def director_filtered_avg(movies: DataFrame) -> DataFrame:
    """Compute rating count, sum and mean per director. The mean is null if there are no ratings."""
    return null_skipping_mean(movies, "imdb_rating", ["director"]).select(
        "director",
        col("value_count").alias("rated_count"),
        col("value_sum").cast("decimal(20,1)").alias("rating_sum"),
        col("mean").alias("avg_rating"),
    )


def directors_above_average(movies: DataFrame, min_movies: int = 2) -> DataFrame:
    """Return directors with at least `min_movies` whose mean rating exceeds the catalogue mean."""
    director_stats = movies.groupBy("director").agg(
        count("*").alias("total_movies"),
        exact_mean("imdb_rating").alias("avg_director_rating"),
        avg("duration_minutes").alias("avg_duration"),
    )
    return (
        director_stats.where(col("total_movies") >= min_movies)
        .where(
            col("avg_director_rating") > movies.agg(exact_mean("imdb_rating")).scalar()
        )
        .withColumn("avg_director_rating", col("avg_director_rating").cast("double"))
    )


def busiest_director(movies: DataFrame) -> DataFrame:
    """Return the director with the most movies and their lowest `movie_id`.

    Ties are broken by director name, ascending.
    """
    return (
        movies.where(col("director").isNotNull())
        .groupBy("director")
        .agg(count("*").alias("movie_count"), F.min("movie_id").alias("first_movie_id"))
        .orderBy(desc("movie_count"), "director")
        .limit(1)
    )


def avg_release_year(movies: DataFrame) -> DataFrame:
    """Return a single row with the mean release year, rounded to two decimal places."""
    return movies.agg(
        round_two_decimals(exact_mean("release_year")).alias("avg_release_year")
    )
