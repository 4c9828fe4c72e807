"""Report tests with hand-computed expected results and non-default parameters."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from reelspark.plans import load_equivalent_sql
from reelspark.reports import engagement, periods, popularity, recommendations, viewing
from reelspark.sources.tables import DataFolder
from tests.support import assert_matches_sql, records, rows, table


def make_director_movies(spark, director, *titles):
    movies = [
        {"movie_id": n, "title": t, "director": director}
        for n, t in enumerate(titles, 1)
    ]
    return table(spark, "movies", *movies)


def test_plan_billing_overlap(spark):
    def make_history(name, column, cutoff):
        spans = [
            ("a", date(2021, 5, 1), cutoff),
            ("b", date(2021, 5, cutoff.day + 1), high_date),
        ]
        fields = ("user_id", column, "valid_from_dttm", "valid_to_dttm")
        return table(spark, name, *(dict(zip(fields, (1, *span))) for span in spans))

    high_date = date(5999, 12, 31)
    plans_df = make_history("plan_periods", "plan_name", date(2021, 5, 10))
    billing_df = make_history("billing_periods", "billing_cycle", date(2021, 5, 11))
    assert rows(periods.plan_billing_overlap(plans_df, billing_df)) == [
        (1, "a", "a", date(2021, 5, 1), date(2021, 5, 10)),
        (1, "b", "a", date(2021, 5, 11), date(2021, 5, 11)),
        (1, "b", "b", date(2021, 5, 12), high_date),
    ]


def test_mean_of_recurring_decimals_rounds_half_up(spark):
    movies_df = table(
        spark, "movies", *({"movie_id": n, "genres": "war"} for n in range(8))
    )
    percentages = {n: [1, 0, 0] if n < 3 else [0] for n in range(8)}
    views = [
        {"movie_id": n, "viewed_percentage": p}
        for n in range(8)
        for p in percentages[n]
    ]
    analysis_df = popularity.genre_analysis(
        movies_df, table(spark, "viewing_history", *views)
    )
    assert rows(analysis_df) == [("war", 8, None, Decimal("0.13"), 14)]


def test_daily_activity_filters_by_user(spark):
    views_df = table(spark, "viewing_history", {"user_id": 0}, {"user_id": 1})
    assert rows(engagement.user_daily_activity(views_df, user_id=0)) == [
        (0, None, 1, None, 0.0)
    ]


@pytest.mark.parametrize("hot", [[], [1]])
@pytest.mark.parametrize(
    ("length", "chain"), [(1, [1]), (3, [1, 2, 4]), (6, [1, 2, 4, 6])]
)
def test_viewing_chain_selects_lowest_id_among_later_views(spark, length, chain, hot):
    views = [
        {
            "view_id": view_id,
            "user_id": 1,
            "movie_id": 1,
            "start_time": datetime(2024, 1, day),
        }
        for view_id, day in enumerate([1, 4, 2, 5, 5, 9], 1)
    ]
    chains_df = viewing.viewing_chains(
        table(spark, "viewing_history", *views),
        table(spark, "users", {"user_id": 1}),
        make_director_movies(spark, "x", "A"),
        length,
        hot,
    )
    assert rows(chains_df.select("chain_length", "view_id")) == list(
        enumerate(chain, 1)
    )


@pytest.mark.parametrize(
    ("start", "depth", "paths"),
    [
        (None, 3, ["A", "A -> B", "A -> B -> C", "A -> C", "A -> C -> B"]),
        (2, 1, ["B", "B -> A", "B -> C"]),
        (3, 0, ["C"]),
        (4, 3, []),
    ],
)
def test_recommendation_paths(spark, start, depth, paths):
    movies_df = make_director_movies(spark, "x", "A", "B", "C")
    paths_df = recommendations.recommendation_paths(
        movies_df, start, depth, block_size=1
    )
    assert [path for (path,) in rows(paths_df.select("path"))] == paths


@pytest.mark.parametrize("length", [64, 65, 10_100])
def test_recommend_by_director_skips_long_runs_of_watched_movies(spark, length):
    unwatched = [2, 40, 41, length - 9, length - 1, length]
    views = [
        {"user_id": 1, "movie_id": n}
        for n in range(1, length + 1)
        if n not in unwatched
    ]
    result = recommendations.recommend_by_director(
        table(spark, "users", {"user_id": 1}),
        make_director_movies(spark, "x", *["t"] * length),
        table(spark, "viewing_history", *views, *views[:5]),
        picks=5,
    )
    assert rows(result) == [
        (1, k, n, "t", "x", length - 6) for k, n in enumerate(unwatched[:5], 1)
    ]


def test_plan_timeline_resumes_enclosing_period(spark):
    def jan(day):
        return day and date(2024, 1, day)

    spans = [
        ("basic", None, 20),
        ("premium", 5, 9),
        ("basic", 21, 22),
        ("standard", 25, None),
    ]
    spans += [("premium", 25, 26), ("premium", 24, 23), (None, 1, 31)]
    fields = ("user_id", "plan_name", "valid_from_dttm", "valid_to_dttm")
    history = [
        dict(zip(fields, (1, plan, jan(start), jan(end)))) for plan, start, end in spans
    ]
    assert rows(periods.plan_timeline(table(spark, "plan_periods", *history))) == [
        (1, "basic", None, jan(4)),
        (1, "basic", jan(10), jan(22)),
        (1, "premium", jan(5), jan(9)),
        (1, "premium", jan(25), jan(26)),
        (1, "standard", jan(27), None),
    ]


REPORTS_WITH_HOT_USERS = {
    "viewing_sessions_stream": lambda data, hot_users: viewing.viewing_sessions(
        viewing.normalize_view_intervals(data.viewing_history).distinct(), hot=hot_users
    ),
    "viewing_chains": lambda data, hot_users: viewing.viewing_chains(
        data.viewing_history, data.users, data.movies, hot=hot_users
    ),
    "views_by_plan_in_force": lambda data, hot_users: periods.views_by_plan_in_force(
        data.viewing_history, data.plan_periods, hot_users
    ),
}


@pytest.mark.parametrize("hot_above", [0, 50])
@pytest.mark.parametrize("name", REPORTS_WITH_HOT_USERS)
def test_reports_with_hot_users_match_sql(spark, data_dir, name, hot_above):
    view_counts = Counter(
        view["user_id"] for view in records(data_dir, "viewing_history")
    )
    hot_users = [user_id for user_id, count in view_counts.items() if count > hot_above]
    result = REPORTS_WITH_HOT_USERS[name](DataFolder(spark, data_dir), hot_users)
    assert_matches_sql(result, data_dir, load_equivalent_sql()[name])
