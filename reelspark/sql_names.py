"""Register tables, common reports and functions for use from Spark SQL.

The functions are SQL UDFs, so Spark inlines them into the calling query: predicate pushdown still
applies, and per-row lookups are rewritten as a single join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelspark.functions.passwords import RULE_PATTERNS
from reelspark.reports import catalogue, engagement, popularity, preferences
from reelspark.reports.recommendations import PATH_SEPARATOR

# Maps each view name to its report function and input tables.
VIEWS = {
    "users_summary": (engagement.users_summary, "users", "devices", "viewing_history"),
    "user_viewing_stats": (
        engagement.user_viewing_stats,
        "users",
        "viewing_history",
        "devices",
    ),
    "user_daily_activity": (engagement.user_daily_activity, "viewing_history"),
    "director_ratings": (catalogue.director_avg_rating, "movies"),
    "genre_figures": (popularity.genre_analysis, "movies", "viewing_history"),
    "user_settings": (preferences.flatten_preferences, "users"),
}

_VIEWING_TIME = "STRUCT<viewing_date: DATE, viewing_duration: INTERVAL DAY TO SECOND>"
_MEETS_ALL_RULES = " AND ".join(
    f"password RLIKE r'{rule}'" for rule in RULE_PATTERNS.values()
)

SCALAR_FUNCTIONS = (
    f"is_strong_password(password STRING) RETURN password IS NOT NULL AND {_MEETS_ALL_RULES}",
    """viewing_time(viewing_date DATE, viewing_duration INTERVAL DAY TO SECOND)
       RETURN named_struct('viewing_date', viewing_date, 'viewing_duration', viewing_duration)""",
    """clock_text(secs BIGINT)
       RETURN nvl2(secs, format_string('%s%02d:%02d:%02d', if(secs < 0, '-', ''),
                   abs(secs) DIV 3600, abs(secs) % 3600 DIV 60, abs(secs) % 60), NULL)""",
    f"""viewing_time_text(pair {_VIEWING_TIME})
        RETURN nvl2(pair, format_string('date: %s, duration: %s',
                    coalesce(string(pair.viewing_date), 'None'),
                    coalesce(clock_text(bigint(pair.viewing_duration)), 'None')), 'null')""",
)

# Unroll the traversal, since Spark limits recursive CTEs to one million rows.
MAX_HOPS = 6
_HOPS = ", ".join(
    f"""hop_{level} AS (
        SELECT m.movie_id, m.title, m.director, {level} AS level,
               concat(w.path, '{PATH_SEPARATOR}', m.title) AS path
        FROM hop_{level - 1} AS w JOIN movies AS m
        ON m.director = w.director AND m.movie_id != w.movie_id
           AND NOT array_contains(split(w.path, '{PATH_SEPARATOR}'), m.title))"""
    for level in range(1, MAX_HOPS + 1)
)
_HOPS_WITHIN_DEPTH = " UNION ALL ".join(
    f"SELECT * FROM hop_{level} WHERE depth >= {level}" for level in range(MAX_HOPS + 1)
)

# Function definitions, keyed by the table or view they query.
QUERY_FUNCTIONS = {
    "movies": f"""recommendations(start_id BIGINT, depth INT DEFAULT 3) RETURNS TABLE
        RETURN WITH hop_0 AS (
            SELECT movie_id, title, director, 0 AS level, title AS path FROM movies
            WHERE movie_id = start_id
              AND assert_true(depth <= {MAX_HOPS}, 'the depth must be at most {MAX_HOPS}') IS NULL
        ), {_HOPS} {_HOPS_WITHIN_DEPTH}""",
    "director_ratings": """director_rating(wanted STRING) RETURNS DOUBLE
        RETURN coalesce((SELECT max(avg_rating) FROM director_ratings
                         WHERE director = wanted), 0)""",
    "users": """users_on_plan(wanted STRING) RETURNS TABLE
        RETURN SELECT user_id, email, full_name, registration_date
               FROM users WHERE subscription_type = wanted""",
    "user_daily_activity": """days_of_user(wanted BIGINT) RETURNS TABLE
        RETURN SELECT * EXCEPT (user_id) FROM user_daily_activity WHERE user_id = wanted""",
}

# One sample query per routine, keyed by the equivalent report.
ROUTINE_CALLS = {
    "director_avg_rating": """SELECT director_rating(director) AS value
        FROM (SELECT DISTINCT director FROM movies)""",
    "director_filtered_avg": """SELECT null_skipping_mean(double(imdb_rating)) AS value
        FROM movies GROUP BY director""",
    "movie_recommendation_paths": "SELECT length(path) AS value FROM recommendations(:start_id)",
    "users_by_subscription": "SELECT length(email) AS value FROM users_on_plan('premium')",
    "user_viewing_stats": "SELECT total_watch_seconds AS value FROM user_viewing_stats",
    "user_daily_activity": "SELECT avg_completion AS value FROM user_daily_activity",
    "password_strength_check": """SELECT int(is_strong_password(password_text)) AS value
        FROM signups""",
    "viewing_time_labels": """SELECT length(viewing_time_text(nvl2(
            start_time, viewing_time(date(start_time), end_time - start_time), NULL))) AS value
        FROM (SELECT DISTINCT view_id, start_time, end_time FROM viewing_history)""",
    "users_summary": "SELECT device_count + total_views AS value FROM users_summary",
}


def register_sql_objects(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Register the tables, plus every view and function whose inputs are available.

    All objects are temporary. Views are evaluated at query time from the given DataFrames.
    """
    views = dict(tables)
    for name, (report, *inputs) in VIEWS.items():
        if name not in tables and tables.keys() >= set(inputs):
            views[name] = report(*(tables[table] for table in inputs))
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    query_functions = [
        definition for name, definition in QUERY_FUNCTIONS.items() if name in views
    ]
    for definition in (*SCALAR_FUNCTIONS, *query_functions):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
    # Alias the built-in avg: it skips nulls and, unlike Python UDAFs, supports partial aggregation.
    registry = spark._jsparkSession.sessionState().functionRegistry()
    avg_identifier = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.FunctionIdentifier"
    )("avg")
    builder = registry.lookupFunctionBuilder(avg_identifier).get()
    registry.createOrReplaceTempFunction("null_skipping_mean", builder, "scala_udf")


def call_routines(spark: SparkSession, start_movie_id: int | None) -> DataFrame:
    """Return the row count and control total (sum of `value`) for each `ROUTINE_CALLS` query."""
    summary_queries = [
        f"""SELECT '{name}' AS routine_name, count(*) AS row_count,
                   coalesce(sum(double(value)), 0) AS control_total FROM ({query})"""
        for name, query in ROUTINE_CALLS.items()
    ]
    return spark.sql(" UNION ALL ".join(summary_queries), {"start_id": start_movie_id})
