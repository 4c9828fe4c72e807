"""User and device engagement reports.

Each child table is pre-aggregated to one row per user or device before it is joined. This avoids
join fan-out, and a hot user key shuffles only one row per task. Views are not deduplicated unless
a report says otherwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_format,
    greatest,
    lit,
    make_date,
    month,
    months_between,
    struct,
    to_date,
    when,
)

from reelspark.functions.numbers import exact_mean, coalesce_zero, round_two_decimals
from reelspark.functions.times import instant, month_start, seconds_between
from reelspark.operators.aggregates import count_by
from reelspark.operators.hot_keys import detect_hot_keys, transform_by_key
from reelspark.operators.joins import skew_safe_join
from reelspark.reports.accounts import on_plan


def _total_watch_seconds() -> Column:
    return F.sum(seconds_between(col("start_time"), col("end_time")))


def _aggregate_user_stats(views: DataFrame, count_col: str) -> DataFrame:
    return views.groupBy("user_id").agg(
        count("*").alias(count_col),
        avg("viewed_percentage").alias("avg_percentage"),
        F.min("viewed_percentage").alias("min_percentage"),
        F.max("viewed_percentage").alias("max_percentage"),
    )


def _outer_join_row_count(count_col: str, *other_cols: str) -> Column:
    """Scale a count by the fan-out that outer joins to other independent tables would cause."""
    product = col(count_col)
    for other_col in other_cols:
        product *= greatest(other_col, lit(1))
    return product


def users_statistic(
    users: DataFrame, views: DataFrame, devices: DataFrame, payment_methods: DataFrame
) -> DataFrame:
    """Summarize views, completion, active devices and payment methods per user.

    The `true_` columns are actual counts. `total_views`, `device_count` and `payment_method_count`
    include join fan-out across the three tables, so 3 views and 2 devices give 6 for both counts.
    The fan-out is computed by multiplying counts rather than joining the rows.
    """
    count_cols = views_col, devices_col, payments_col = [
        "true_views",
        "true_devices",
        "true_payment_methods",
    ]
    return (
        users.join(_aggregate_user_stats(views, views_col), "user_id", "left")
        .join(
            count_by(devices.where("is_active"), "user_id", devices_col),
            "user_id",
            "left",
        )
        .join(count_by(payment_methods, "user_id", payments_col), "user_id", "left")
        .fillna(0, count_cols)
        .select(
            "user_id",
            "full_name",
            "email",
            "subscription_type",
            "registration_date",
            _outer_join_row_count(views_col, devices_col, payments_col).alias(
                "total_views"
            ),
            "avg_percentage",
            "min_percentage",
            "max_percentage",
            _outer_join_row_count(devices_col, views_col, payments_col).alias(
                "device_count"
            ),
            _outer_join_row_count(payments_col, views_col, devices_col).alias(
                "payment_method_count"
            ),
            *count_cols,
        )
    )


def views_with_user_stats(views: DataFrame) -> DataFrame:
    """Join each view with a non-null `user_id` to that user's view count and completion stats.

    Equivalent to window aggregates partitioned by user, but avoids shuffling all of a user's
    views to a single task.
    """
    user_stats = _aggregate_user_stats(views, "user_views")
    view_details = views.select("user_id", "view_id", "viewed_percentage")
    return skew_safe_join(
        view_details, user_stats, "user_id", hot=detect_hot_keys(views, "user_id")
    )


def users_summary(users: DataFrame, devices: DataFrame, views: DataFrame) -> DataFrame:
    """Return each account with its device count and distinct view count."""
    view_counts = transform_by_key(
        views.select("user_id", "view_id"),
        "user_id",
        lambda df: count_by(df.distinct(), "user_id", "total_views"),
    )
    return (
        users.select(
            "user_id", "email", "full_name", "subscription_type", "registration_date"
        )
        .join(count_by(devices, "user_id", "device_count"), "user_id", "left")
        .join(view_counts, "user_id", "left")
        .fillna(0, ["device_count", "total_views"])
    )


def plan_user_activity(
    users: DataFrame, devices: DataFrame, views: DataFrame, plan: str
) -> DataFrame:
    """Return the device count, view count and latest view start time for each user on `plan`."""
    view_stats = views.groupBy("user_id").agg(
        count("*").alias("total_views"), F.max("start_time").alias("last_watch_date")
    )
    return (
        on_plan(users, plan)
        .select(
            "user_id", "full_name", "email", "subscription_type", "registration_date"
        )
        .join(count_by(devices, "user_id", "devices_count"), "user_id", "left")
        .join(view_stats, "user_id", "left")
        .fillna(0, ["devices_count", "total_views"])
    )


def user_viewing_stats(
    users: DataFrame, views: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return each user's view count, watch time and most-used device among those in `devices`.

    Ties are broken by lowest `device_id`. The device name defaults to 'No views' if no device
    matches or its name is null.
    """
    user_device_stats = views.groupBy("user_id", "device_id").agg(
        count("*").alias("views"), _total_watch_seconds().alias("seconds")
    )
    device_names = devices.select("device_id", "device_name", lit(True).alias("known"))
    top_device = F.min(
        when(col("known"), struct(-col("views"), "device_id", "device_name"))
    )
    user_stats = (
        skew_safe_join(user_device_stats, device_names, "device_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum("views").alias("views"),
            F.sum("seconds").alias("seconds"),
            top_device["device_name"].alias("device_name"),
        )
    )
    return users.join(user_stats, "user_id", "left").select(
        "user_id",
        "full_name",
        coalesce_zero("views").alias("total_views"),
        col("seconds").cast("double").alias("total_watch_seconds"),
        coalesce("device_name", lit("No views")).alias("favorite_device"),
    )


def user_daily_activity(views: DataFrame, user_id: int | None = None) -> DataFrame:
    """Aggregate views, watch time and mean completion by user and view start date.

    If `user_id` is given, only that user is included.
    """
    user_filter = (
        col("user_id").isNotNull() if user_id is None else col("user_id") == user_id
    )
    return (
        views.where(user_filter)
        .groupBy("user_id", to_date("start_time").alias("period_date"))
        .agg(
            count("*").alias("view_count"),
            _total_watch_seconds().cast("double").alias("total_seconds"),
            coalesce_zero(avg("viewed_percentage")).alias("avg_completion"),
        )
    )


def device_activity(
    devices: DataFrame, users: DataFrame, views: DataFrame
) -> DataFrame:
    """Return the view count and mean completion for each device whose owner is in `users`.

    Includes all views on the device, not just the owner's.
    """
    view_stats = views.groupBy("device_id").agg(
        count("*").alias("total_views"),
        round_two_decimals(exact_mean("viewed_percentage")).alias("avg_completion"),
    )
    return (
        skew_safe_join(devices, users, "user_id")
        .select(
            "device_id",
            "device_name",
            "device_type",
            col("full_name").alias("user_name"),
            "app_version",
            "last_login_date",
        )
        .join(view_stats, "device_id", "left")
        .fillna(0, ["total_views"])
    )


def most_active_users(users: DataFrame, views: DataFrame) -> DataFrame:
    """Return the users with the highest view count among those in `users`, including ties."""
    view_counts = count_by(views, "user_id", "view_count").join(users, "user_id")
    top_users = view_counts.where(
        col("view_count") == view_counts.agg(F.max("view_count")).scalar()
    )
    return top_users.select(
        lit("most active user").alias("criteria"), "user_id", "full_name", "view_count"
    )


def per_user_averages(views: DataFrame) -> DataFrame:
    """Return one row with mean views per viewer and mean completion, weighting viewers equally."""
    return (
        views.where(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(count("*").alias("views"), avg("viewed_percentage").alias("completion"))
        .agg(
            avg("views").alias("avg_views_per_user"),
            avg("completion").alias("avg_view_percentage"),
        )
    )


def month_spine(spark: SparkSession) -> DataFrame:
    """Return one row per calendar month, with `month_num` and the English `month_name`."""
    month_num = col("id").cast("int")
    month_name = date_format(make_date(lit(2000), month_num, lit(1)), "MMMM")
    return (
        spark.range(1, 13, numPartitions=1)
        .select(month_num, month_name)
        .toDF("month_num", "month_name")
    )


def monthly_stats(users: DataFrame, views: DataFrame, year: int) -> DataFrame:
    """Count new users and views for all twelve months of the given year.

    `true_views` is the actual count; `total_views` includes the fan-out from joining each view to
    every new user in the same month.
    """
    year_start = instant(datetime(year, 1, 1))
    next_year_start = instant(datetime(year + 1, 1, 1))

    def count_by_month(df: DataFrame, time_col: str, count_col: str) -> DataFrame:
        # Unlike year(...), a range filter on the column's own type pushes down to the Parquet scan.
        dtype = df.schema[time_col].dataType
        filtered = df.where(
            (df[time_col] >= year_start.cast(dtype))
            & (df[time_col] < next_year_start.cast(dtype))
        )
        return count_by(filtered, month(time_col).alias("month_num"), count_col)

    months = month_spine(users.sparkSession)
    return (
        months.join(
            count_by_month(users, "registration_date", "new_users"), "month_num", "left"
        )
        .join(count_by_month(views, "start_time", "true_views"), "month_num", "left")
        .fillna(0, ["new_users", "true_views"])
        .withColumn("total_views", _outer_join_row_count("true_views", "new_users"))
        .select("month_num", "month_name", "new_users", "total_views", "true_views")
    )


def cohort_retention(users: DataFrame, views: DataFrame) -> DataFrame:
    """Compute the share of each monthly registration cohort with views at each month offset."""
    cohorts = users.select(
        "user_id", month_start("registration_date").alias("cohort_month")
    )
    active_months = views.select(
        "user_id", month_start("start_time").alias("month")
    ).distinct()
    return (
        active_months.join(cohorts, "user_id")
        .withColumn("month_offset", months_between("month", "cohort_month").cast("int"))
        .where(col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(count("*").alias("active_users"))
        .join(count_by(cohorts, "cohort_month", "cohort_size"), "cohort_month")
        .withColumn("retention", col("active_users") / col("cohort_size"))
        .select(
            "cohort_month", "month_offset", "cohort_size", "active_users", "retention"
        )
    )
