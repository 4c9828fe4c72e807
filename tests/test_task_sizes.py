"""Tests that per-user reports add shuffle partitions as input grows, keeping task size bounded."""

import re

import pytest

from reelspark.reports.periods import views_by_plan_in_force
from reelspark.reports.preferences import favorite_genre_match
from reelspark.reports.viewing import normalize_view_intervals, viewing_sessions
from tests.support import table


@pytest.fixture(params=[10_000_000, 40_000_000])
def views(request, spark):
    return spark.range(request.param).selectExpr(
        "id AS view_id",
        "id div 20 AS user_id",
        "id % 1000 AS movie_id",
        "timestamp_ntz '2024-01-01' AS start_time",
        "timestamp_ntz '2024-01-02' AS end_time",
        "50 AS viewed_percentage",
    )


def get_user_shuffle_partitions(df, capsys):
    """Return the partition count of the explicit user_id repartition, which AQE cannot coalesce."""
    df.explain()
    shuffle_pattern = r"hashpartitioning\(user_id#\w+, (\d+)\), REPARTITION_BY_NUM"
    (num_partitions,) = re.findall(shuffle_pattern, capsys.readouterr().out)
    return int(num_partitions)


def test_sessionization_partition_size_is_bounded(views, capsys):
    assert (
        views.count()
        / get_user_shuffle_partitions(
            viewing_sessions(normalize_view_intervals(views)), capsys
        )
        <= 500_000
    )


def test_plan_lookup_partition_size_is_bounded(spark, views, capsys):
    periods = table(spark, "plan_periods", {"user_id": 1, "plan_name": "basic"})
    assert (
        views.count()
        / get_user_shuffle_partitions(views_by_plan_in_force(views, periods), capsys)
        <= 500_000
    )


def test_favorite_genre_match_partition_size_is_bounded(spark, views, capsys):
    users = table(
        spark, "users", {"user_id": 1, "preferences": '{"favorite_genres": ["drama"]}'}
    )
    movies = table(spark, "movies", {"movie_id": 1, "genres": "Drama"})
    matched_df = favorite_genre_match(users, movies, views)
    assert views.count() / get_user_shuffle_partitions(matched_df, capsys) <= 500_000
