"""Reports on individual views, viewing chains and sessions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    first,
    floor,
    greatest,
    lit,
    row_number,
    when,
)

from reelspark.functions.times import (
    to_ordinal_seconds,
    viewing_time,
    viewing_time_text,
)
from reelspark.operators.duplicates import keep_first
from reelspark.operators.hot_keys import repartition_by_key, detect_hot_keys, split_hot
from reelspark.operators.joins import skew_safe_join, union_all
from reelspark.sources.scratch import materialize

SESSION_GAP = timedelta(minutes=30)


def deduplicate_plays(views: DataFrame) -> DataFrame:
    """Deduplicate views by user, movie, start time and device, keeping the lowest `view_id`."""
    return keep_first(
        views, ["user_id", "movie_id", "start_time", "device_id"], "view_id"
    )


def viewing_time_labels(views: DataFrame) -> DataFrame:
    """Return each distinct view's date and duration, as columns and as a formatted label."""
    time_struct = col("viewing_time")
    return (
        views.select("view_id", "start_time", "end_time")
        .distinct()
        .withColumn("viewing_time", viewing_time(col("start_time"), col("end_time")))
        .select(
            "view_id",
            time_struct["viewing_date"].alias("viewing_date"),
            time_struct["viewing_duration"].cast("bigint").alias("duration_seconds"),
            viewing_time_text(time_struct).alias("label"),
        )
    )


def viewing_chains(
    views: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    max_length: int = 3,
    hot: Sequence | None = None,
) -> DataFrame:
    """Build a chain of views per user, labelled with the title of the chain's first view.

    The first link is the user's lowest `view_id`; each subsequent link is the lowest `view_id`
    among their views that start after the previous link. Links with an unknown movie are dropped
    without renumbering the rest. See `split_hot` for the `hot` parameter.
    """
    if max_length < 1:
        raise ValueError("a chain has at least one link")
    candidates = views.where(col("user_id").isNotNull()).select(
        "user_id", "view_id", "start_time", "movie_id"
    )
    hot = detect_hot_keys(candidates, "user_id") if hot is None else hot
    links = split_hot(
        candidates,
        "user_id",
        lambda df: _build_chain_single_pass(df, max_length),
        lambda df: _build_chain_iteratively(df, max_length, hot),
        hot,
    )
    titles = movies.select("movie_id", "title", lit(True).alias("known"))
    chain_window = Window.partitionBy("user_id").orderBy("chain_length")
    return (
        skew_safe_join(links, titles, "movie_id", "left")
        .withColumn("root_title", first("title").over(chain_window))
        .where("known")
        .join(users.select("user_id", "full_name"), "user_id")
        .select(
            "user_id",
            "chain_length",
            "full_name",
            "view_id",
            "start_time",
            "title",
            "root_title",
        )
    )


def _build_chain_single_pass(views: DataFrame, max_length: int) -> DataFrame:
    """Build chains in `view_id` order, keeping each view that starts after all preceding ones."""
    user_window = Window.partitionBy("user_id").orderBy("view_id")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    is_first = count("*").over(preceding_window) == 0
    root_has_start_time = first("start_time").over(preceding_window).isNotNull()
    is_latest = col("start_time") > F.max("start_time").over(preceding_window)
    return (
        views.withColumn("is_link", is_first | (root_has_start_time & is_latest))
        .where("is_link")
        .select(*views.columns, row_number().over(user_window).alias("chain_length"))
        .where(col("chain_length") <= max_length)
    )


def _build_chain_iteratively(
    views: DataFrame, max_length: int, hot: Sequence
) -> DataFrame:
    """Build chains with one aggregation per link, without shuffling a user's views to one task."""
    links, candidates = [], views
    for length in range(1, max_length + 1):
        link = materialize(keep_first(candidates, ["user_id"], "view_id"))
        links.append(link.withColumn("chain_length", lit(length)))
        cutoffs = link.select("user_id", col("start_time").alias("after"))
        candidates = (
            skew_safe_join(views, cutoffs, "user_id", hot=hot)
            .where("start_time > after")
            .drop("after")
        )
    return union_all(links)


def normalize_view_intervals(views: DataFrame) -> DataFrame:
    """Prepare views for sessionization, dropping those with no user or start time.

    An end time that is null or earlier than the start time is set to the start time.
    """
    return views.dropna(subset=["user_id", "start_time"]).select(
        "view_id",
        "user_id",
        "movie_id",
        "start_time",
        greatest("start_time", "end_time").alias("end_time"),
    )


def viewing_sessions(
    intervals: DataFrame, max_gap: timedelta = SESSION_GAP, hot: Sequence | None = None
) -> DataFrame:
    """Sessionize views, starting a new session after more than `max_gap` of inactivity.

    Expects distinct rows from `normalize_view_intervals`. Views of hot users are pre-aggregated
    into time buckets of length `max_gap`, since views that start in the same bucket always share
    a session. The number of rows sorted in one task is then bounded by the time range. See
    `split_hot` for the `hot` parameter.
    """
    if max_gap < timedelta(seconds=1):
        raise ValueError("the pause must be at least a second")

    def sessionize_by_view(df: DataFrame) -> DataFrame:
        sessionized = _with_session_start(repartition_by_key(df, "user_id"), max_gap)
        return _aggregate_sessions(sessionized.withColumn("views", lit(1)))

    def sessionize_by_bucket(df: DataFrame) -> DataFrame:
        bucket = floor(
            to_ordinal_seconds(col("start_time")) / int(max_gap.total_seconds())
        )
        movie_view_counts = df.groupBy("user_id", bucket.alias("cell"), "movie_id").agg(
            count("*").alias("views")
        )
        bucket_intervals = df.groupBy("user_id", bucket.alias("cell")).agg(
            F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")
        )
        sessionized = skew_safe_join(
            movie_view_counts,
            _with_session_start(bucket_intervals, max_gap),
            ["user_id", "cell"],
        )
        return _aggregate_sessions(sessionized)

    return split_hot(
        intervals, "user_id", sessionize_by_view, sessionize_by_bucket, hot
    )


def _with_session_start(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("start_time")
    previous_max_end = F.max("end_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = coalesce(
        col("start_time") - previous_max_end <= lit(max_gap), lit(False)
    )
    with_starts = intervals.withColumn(
        "session_start", when(~is_same_session, col("start_time"))
    )
    return with_starts.withColumn(
        "session_start", F.max("session_start").over(user_window)
    )


def _aggregate_sessions(sessionized: DataFrame) -> DataFrame:
    return sessionized.groupBy("user_id", "session_start").agg(
        F.max("end_time").alias("session_end"),
        F.sum("views").alias("view_count"),
        count_distinct("movie_id").alias("movie_count"),
    )
