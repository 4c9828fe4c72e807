"""Streaming aggregates that count each view exactly once, no matter how late it arrives."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from reelspark.functions.numbers import exact_ratio, round_two_decimals
from reelspark.functions.times import seconds_between
from reelspark.jobs.deliveries import unhandled
from reelspark.operators.joins import skew_safe_join
from reelspark.reports.popularity import POPULAR_RATING_THRESHOLD
from reelspark.sources.warehouse import Changes, Warehouse, partition_by_month
from reelspark.streaming.runner import follow

POPULAR = "popular_movies_live"
DAILY = "daily_activity"
LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)


def track_popular_movies(
    views: DataFrame,
    warehouse: Warehouse,
    rating_threshold: Decimal = POPULAR_RATING_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `popular_movies_live`: views, completion and last view per highly rated movie."""
    processed_table = f"{POPULAR}_views"
    events = views.select("view_id", "movie_id", "start_time", "viewed_percentage")

    def process_batch(batch: DataFrame) -> Changes:
        staged_views = warehouse.stage(
            unhandled(warehouse, batch, "view_id", [processed_table])
        )
        highly_rated = warehouse.read("movies").where(
            col("imdb_rating") > rating_threshold
        )
        batch_totals = (
            warehouse.read(staged_views)
            .groupBy("movie_id")
            .agg(
                count("*").alias("total_views"),
                F.sum("viewed_percentage").alias("percent_sum"),
                count("viewed_percentage").alias("percent_count"),
                F.max("start_time").alias("last_view_at"),
            )
        )
        completion = round_two_decimals(
            exact_ratio(col("percent_sum"), col("percent_count"))
        )
        updates = (
            _merge_with_stored_totals(
                warehouse, POPULAR, batch_totals, ["movie_id"], {"last_view_at": F.max}
            )
            .join(highly_rated.select("movie_id", "title"), "movie_id")
            .withColumn("avg_completion_rate", completion)
        )
        table = warehouse.stage_patch(POPULAR, updates, "movie_id")
        return Changes(replace={POPULAR: table}, append={processed_table: staged_views})

    return follow(events, warehouse, POPULAR, process_batch, every)


def track_daily_activity(
    views: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `daily_activity`: views, watch time and late arrivals per day and device type.

    Each batch rewrites only the monthly partitions that contain its views' start dates.
    """
    processed_table = f"{DAILY}_views"
    key_cols = ["view_date", "device_type"]
    start = col("start_time")
    events = views.where(start.isNotNull()).select(
        "view_id",
        "device_id",
        to_date(start).alias("view_date"),
        greatest(seconds_between(start, col("end_time")), lit(0)).alias("seconds"),
        (col("created_at") - start > lit(LATE_ARRIVAL_THRESHOLD)).alias("late"),
    )

    def process_batch(batch: DataFrame) -> Changes:
        staged_views = warehouse.stage(
            unhandled(warehouse, batch, "view_id", [processed_table])
        )
        device_types = warehouse.read("devices").select("device_id", "device_type")
        batch_totals = (
            skew_safe_join(
                warehouse.read(staged_views), device_types, "device_id", "left"
            )
            .fillna("unknown", ["device_type"])
            .groupBy(key_cols)
            .agg(
                count("*").alias("view_count"),
                F.sum("seconds").alias("watch_seconds"),
                count_if("late").alias("late_views"),
            )
        )
        updates = _merge_with_stored_totals(
            warehouse, DAILY, batch_totals, key_cols, {}
        )
        table = warehouse.stage_upsert(
            DAILY, updates, key_cols, partition_by_month("view_date")
        )
        return Changes(replace={DAILY: table}, append={processed_table: staged_views})

    return follow(events, warehouse, DAILY, process_batch, every)


def _merge_with_stored_totals(
    warehouse: Warehouse,
    table: str,
    batch_totals: DataFrame,
    key_cols: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return updated totals for the batch's keys, summing columns not listed in `agg_funcs`."""
    if not warehouse.has(table):
        return batch_totals
    stored = (
        warehouse.read(table)
        .join(batch_totals, list(key_cols), "left_semi")
        .select(batch_totals.columns)
    )
    agg_exprs = [
        agg_funcs.get(field.name, F.sum)(field.name)
        .cast(field.dataType)
        .alias(field.name)
        for field in batch_totals.schema
        if field.name not in key_cols
    ]
    return stored.union(batch_totals).groupBy(*key_cols).agg(*agg_exprs)
