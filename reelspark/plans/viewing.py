"""Entry points for reports on viewing activity by user, time period and device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelspark.jobs.publishing import snapshot
from reelspark.plans import open_target_warehouse
from reelspark.reports import engagement, periods, sketches, viewing
from reelspark.sources.tables import DataFolder


def users_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize views, completion, active devices and payment methods per user."""
    data = DataFolder(spark, data_dir)
    return engagement.users_statistic(
        data.users, data.viewing_history, data.devices, data.payment_methods
    )


def views_beside_user_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's completion percentage with the user's mean, minimum and maximum."""
    return engagement.views_with_user_stats(DataFolder(spark, data_dir).viewing_history)


def users_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with its device count and distinct view count."""
    data = DataFolder(spark, data_dir)
    return engagement.users_summary(data.users, data.devices, data.viewing_history)


def user_viewing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's view count, watch time and most-used device."""
    data = DataFolder(spark, data_dir)
    return engagement.user_viewing_stats(data.users, data.viewing_history, data.devices)


def user_daily_activity(
    spark: SparkSession, data_dir: str, *, user_id: int | None = None
) -> DataFrame:
    """Aggregate daily views, watch time and completion per user, optionally for one `user_id`."""
    return engagement.user_daily_activity(
        DataFolder(spark, data_dir).viewing_history, user_id
    )


def premium_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each premium user's device count, view count and latest view time."""
    data = DataFolder(spark, data_dir)
    return engagement.plan_user_activity(
        data.users, data.devices, data.viewing_history, "premium"
    )


def device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's owner, view count and mean completion."""
    data = DataFolder(spark, data_dir)
    return engagement.device_activity(data.devices, data.users, data.viewing_history)


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with the highest view count."""
    data = DataFolder(spark, data_dir)
    return engagement.most_active_users(data.users, data.viewing_history)


def per_user_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the per-user view count and completion across all viewers."""
    return engagement.per_user_averages(DataFolder(spark, data_dir).viewing_history)


def monthly_stats(spark: SparkSession, data_dir: str, *, year: int = 2024) -> DataFrame:
    """Count new users and views for each month of the given year."""
    data = DataFolder(spark, data_dir)
    return engagement.monthly_stats(data.users, data.viewing_history, year)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute viewer retention for each monthly registration cohort."""
    data = DataFolder(spark, data_dir)
    return engagement.cohort_retention(data.users, data.viewing_history)


def views_by_plan_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly viewing by the subscription plan in effect at view time."""
    data = DataFolder(spark, data_dir)
    return periods.views_by_plan_in_force(data.viewing_history, data.plan_periods)


def view_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the viewing history to one row per play."""
    return viewing.deduplicate_plays(DataFolder(spark, data_dir).viewing_history)


def viewing_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each view's date and duration as a label."""
    return viewing.viewing_time_labels(DataFolder(spark, data_dir).viewing_history)


def viewing_chains(
    spark: SparkSession, data_dir: str, *, max_length: int = 3
) -> DataFrame:
    """Return each user's initial sequence of views, up to `max_length`."""
    data = DataFolder(spark, data_dir)
    return viewing.viewing_chains(
        data.viewing_history, data.users, data.movies, max_length
    )


def unique_viewers_approx(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write `daily_viewer_sketches` and estimate unique viewers per day, month and year from it."""
    daily_sketches = sketches.daily_viewer_sketches(
        DataFolder(spark, data_dir).viewing_history
    )
    stored_sketches = snapshot(
        open_target_warehouse(spark, data_dir, target),
        "daily_viewer_sketches",
        daily_sketches,
    )
    return sketches.unique_viewers(stored_sketches)


def watch_time_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of view duration per month and device type."""
    data = DataFolder(spark, data_dir)
    return sketches.watch_time_quantiles(data.viewing_history, data.devices)
