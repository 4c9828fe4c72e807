"""Reports for detecting account and device sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from reelspark.functions.numbers import coalesce_zero
from reelspark.operators.aggregates import count_by
from reelspark.operators.components import connected_components
from reelspark.operators.intervals import peak_concurrency
from reelspark.operators.joins import skew_safe_join


def concurrent_devices_peak(views: DataFrame) -> DataFrame:
    """Return each user's peak number of concurrent devices and when it was first reached."""
    valid_views = views.dropna(subset=["user_id", "device_id"]).where(
        "end_time > start_time"
    )
    peaks = peak_concurrency(
        valid_views, "user_id", "device_id", "start_time", "end_time"
    )
    return peaks.withColumnRenamed("peak", "peak_devices")


def shared_device_groups(
    users: DataFrame, devices: DataFrame, views: DataFrame
) -> DataFrame:
    """Group known users into connected components linked by devices they own or watch on.

    A group's id is its lowest user id. Each user of a device gets one edge to that device's lowest
    user id instead of to every other user, so the edge count is linear in the users per device.
    """
    user_ids = users.select("user_id")
    user_devices = views.select("user_id", "device_id").union(
        devices.select("user_id", "device_id")
    )
    valid_user_devices = skew_safe_join(
        user_devices.dropna().distinct(), user_ids, "user_id"
    )
    shared_devices = (
        valid_user_devices.groupBy("device_id")
        .agg(F.min("user_id").alias("first_user"), count("*").alias("users"))
        .where(col("users") > 1)
    )
    edges = skew_safe_join(valid_user_devices, shared_devices, "device_id")
    components = connected_components(edges, "user_id", "first_user").toDF(
        "user_id", "group_id"
    )
    user_groups = user_ids.join(components, "user_id", "left").withColumn(
        "group_id", coalesce("group_id", "user_id")
    )
    with_counts = skew_safe_join(
        user_groups, count_by(components, "group_id", "followers"), "group_id", "left"
    )
    return with_counts.select(
        "user_id", "group_id", (coalesce_zero("followers") + 1).alias("group_size")
    )
