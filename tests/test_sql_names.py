"""Tests that the SQL views and functions match their Python equivalents."""

import pytest

from reelspark.plans import load_equivalent_sql, movies, quality
from reelspark.sources.tables import DataFolder
from reelspark.sql_names import register_sql_objects
from tests.support import assert_matches_sql, assert_same_rows, run_sql, table

STATEMENTS = load_equivalent_sql()


@pytest.fixture(scope="module")
def session(spark, odd_dir):
    isolated_session = spark.newSession()
    register_sql_objects(
        isolated_session, DataFolder(isolated_session, odd_dir).tables()
    )
    return isolated_session


@pytest.mark.parametrize(
    "view", ["users_summary", "user_viewing_stats", "user_daily_activity"]
)
def test_views(session, odd_dir, view):
    assert_matches_sql(session.table(view), odd_dir, STATEMENTS[view])


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            "SELECT DISTINCT director, director_rating(director) FROM movies",
            "FROM ({director_avg_rating})",
        ),
        ("SELECT director_rating('nobody')", "SELECT 0.0::DOUBLE"),
        (
            "SELECT signup_id, is_strong_password(password_text) FROM parquet.`{signups}`",
            "SELECT signup_id, is_strong FROM ({password_strength_check})",
        ),
        (
            """SELECT DISTINCT view_id, viewing_time_text(
                   nvl2(start_time, viewing_time(date(start_time), end_time - start_time), NULL))
               FROM viewing_history""",
            "SELECT view_id, label FROM ({viewing_time_labels})",
        ),
        (
            "SELECT * FROM users_on_plan('premium')",
            "SELECT * EXCLUDE list_position FROM ({users_by_subscription})",
        ),
        (
            "SELECT director, null_skipping_mean(double(imdb_rating)) FROM movies GROUP BY 1",
            "SELECT director, avg_rating FROM ({director_filtered_avg})",
        ),
        (
            "SELECT * FROM days_of_user(1)",
            "SELECT * EXCLUDE user_id FROM ({user_daily_activity}) WHERE user_id = 1",
        ),
    ],
)
def test_functions(session, odd_dir, query, expected):
    result = session.sql(query.format(signups=f"{odd_dir}/signups.parquet"))
    assert_same_rows(result, run_sql(odd_dir, expected.format_map(STATEMENTS)))


@pytest.mark.parametrize(
    ("argument", "depth"), [("", 3), (", 0", 0), (", depth => 2", 2)]
)
def test_recommendations(session, odd_dir, argument, depth):
    start_movie_id = movies.busiest_director(session, odd_dir).first().first_movie_id
    result = session.sql(f"SELECT * FROM recommendations({start_movie_id}{argument})")
    assert_same_rows(
        result, movies.movie_recommendation_paths(session, odd_dir, depth=depth)
    )
    with pytest.raises(Exception, match="at most 6"):
        session.sql(f"SELECT * FROM recommendations({start_movie_id}, 7)").collect()


def test_routine_totals_match_report_totals(session, odd_dir):
    sum_exprs = {
        "director_avg_rating": "avg_rating",
        "director_filtered_avg": "avg_rating",
        "movie_recommendation_paths": "length(path)",
        "users_by_subscription": "length(email)",
        "user_viewing_stats": "total_watch_seconds",
        "user_daily_activity": "avg_completion",
        "password_strength_check": "is_strong::INT",
        "viewing_time_labels": "length(label)",
        "users_summary": "device_count + total_views",
    }
    expected_sql = " UNION ALL ".join(
        f"SELECT '{name}', count(*), sum({expr})::DOUBLE FROM ({STATEMENTS[name]})"
        for name, expr in sum_exprs.items()
    )
    assert_same_rows(
        quality.sql_routines_run(session, odd_dir), run_sql(odd_dir, expected_sql)
    )


def test_table_function_argument_is_pushed_down_to_scan(session, capsys):
    session.sql("SELECT * FROM days_of_user(1)").explain("formatted")
    assert "EqualTo(user_id,1)" in capsys.readouterr().out


def test_registration_skips_objects_with_missing_source_tables(spark):
    isolated_session = spark.newSession()
    register_sql_objects(
        isolated_session, {"movies": table(isolated_session, "movies")}
    )
    assert isolated_session.catalog.tableExists("director_ratings")
    assert not isolated_session.catalog.tableExists("users_summary")
