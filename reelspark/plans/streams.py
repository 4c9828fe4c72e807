"""Entry points for file-source streaming jobs.

Each job processes the files added since its last run with the same `target`, up to
`files_per_batch` per micro-batch, and returns the current state of its output table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelspark.plans import SNAPSHOT_TIME, open_target_warehouse
from reelspark.sources.tables import DataFolder
from reelspark.streaming import replay, sessions, subscriptions, totals, views


def view_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    files_per_batch: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Ingest each incoming view once, into either the viewing history or quarantine."""
    warehouse = open_target_warehouse(
        spark, data_dir, target, ["users", "movies", "devices"]
    )
    view_stream = DataFolder(spark, data_dir).stream("viewing_history", files_per_batch)
    views.ingest_views(view_stream, warehouse, now)
    ingested = views.ingested_views(warehouse)
    return ingested.select(
        "view_id", "user_id", "movie_id", "device_id", "start_time", "status"
    )


def device_login_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    files_per_batch: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Advance each device's last login date based on incoming views."""
    warehouse = open_target_warehouse(spark, data_dir, target, ["devices"])
    view_stream = DataFolder(spark, data_dir).stream("viewing_history", files_per_batch)
    views.track_logins(view_stream, warehouse, now.date())
    devices = views.tracked_logins(warehouse)
    return devices.select("device_id", "user_id", "last_login_date", "touched")


def popular_movies_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Incrementally update viewing metrics for highly rated movies."""
    warehouse = open_target_warehouse(spark, data_dir, target, ["movies"])
    view_stream = DataFolder(spark, data_dir).stream("viewing_history", files_per_batch)
    totals.track_popular_movies(view_stream, warehouse)
    movie_stats = warehouse.read(totals.POPULAR)
    return movie_stats.select(
        "movie_id", "title", "total_views", "avg_completion_rate", "last_view_at"
    )


def daily_activity_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Incrementally aggregate daily views, watch time and late arrivals per device type."""
    warehouse = open_target_warehouse(spark, data_dir, target, ["devices"])
    view_stream = DataFolder(spark, data_dir).stream("viewing_history", files_per_batch)
    totals.track_daily_activity(view_stream, warehouse)
    daily_activity = warehouse.read(totals.DAILY)
    return daily_activity.withColumn(
        "watch_seconds", col("watch_seconds").cast("double")
    )


def viewing_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Incrementally sessionize each user's views."""
    warehouse = open_target_warehouse(spark, data_dir, target)
    view_stream = DataFolder(spark, data_dir).stream("viewing_history", files_per_batch)
    sessions.track_sessions(view_stream, warehouse)
    return warehouse.read(sessions.SESSIONS)


def subscription_log_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Update the subscription change log, correcting it for late-arriving requests."""
    warehouse = open_target_warehouse(spark, data_dir, target, ["users"])
    request_stream = DataFolder(spark, data_dir).stream(
        "subscription_requests", files_per_batch
    )
    subscriptions.track_plan_changes(request_stream, warehouse)
    return warehouse.read(subscriptions.CHANGE_LOG)


def service_change_replay_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    files_per_batch: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Replay signups, requests, edits, views and reviews together; return each event's outcome."""
    warehouse = open_target_warehouse(
        spark, data_dir, target, ["users", "movies", "devices"]
    )
    data = DataFolder(spark, data_dir)
    feeds = {name: data.stream(name, files_per_batch) for name in replay.FEEDS}
    replay.replay_changes(feeds, warehouse, now)
    return replay.event_outcomes(warehouse)
