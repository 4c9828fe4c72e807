"""Approximate reports that use fixed memory per group, regardless of the number of views."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_date,
    trunc,
)

from reelspark.functions.times import month_start, seconds_between
from reelspark.operators.hot_keys import detect_hot_keys
from reelspark.operators.joins import skew_safe_join

# 2**14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14
# Partial sketches are first merged into this many buckets, so no single task merges them all.
MERGE_BUCKETS = 256
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def daily_viewer_sketches(views: DataFrame) -> DataFrame:
    """Return each day's view row count and a HyperLogLog sketch of its viewers."""
    return (
        views.dropna(subset=["user_id", "start_time"])
        .groupBy(to_date("start_time").alias("day"))
        .agg(
            count("*").alias("view_rows"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("viewers"),
        )
    )


def unique_viewers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct viewers per day, month and year using only `daily_viewer_sketches`."""

    def build_period(grain: str, start: Column) -> Column:
        return struct(lit(grain).alias("grain"), start.alias("period_start"))

    periods = array(
        build_period("day", col("day")),
        build_period("month", trunc("day", "month")),
        build_period("year", trunc("day", "year")),
    )
    return (
        daily_sketches.select(inline(periods), "view_rows", "viewers")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("view_rows").alias("view_rows"),
            hll_sketch_estimate(hll_union_agg("viewers")).alias("approx_viewers"),
        )
    )


def watch_time_quantiles(
    views: DataFrame, devices: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate view duration quantiles per month and device type (rank error <= 1/`accuracy`)."""
    seconds = seconds_between(col("start_time"), col("end_time")).cast("double")
    durations = views.where("end_time >= start_time").select(
        "device_id",
        month_start("start_time").alias("month_start"),
        seconds.alias("seconds"),
    )
    device_types = devices.select("device_id", "device_type").dropna()
    return (
        skew_safe_join(
            durations,
            device_types,
            "device_id",
            hot=detect_hot_keys(views, "device_id"),
        )
        .groupBy("month_start", "device_type")
        .agg(
            count("*").alias("view_count"),
            percentile_approx("seconds", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def heavy_movies(views: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every movie with at least `share` of all views, and none below half that.

    A frequent-items sketch estimates the counts in one pass, each with an error of at most
    0.25 * `share` of all views. Filtering at 0.75 * `share` therefore gives both guarantees.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("the share must be from 0.0001 to 1")
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(16 / share)
    combine_expr = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        views.where(col("movie_id").isNotNull())
        .withColumn("lane", spark_partition_id() % MERGE_BUCKETS)
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(movie_id, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("views"),
        )
        # A global merge fails on empty input; grouping by a constant key returns no rows instead.
        .groupBy(lit("all lanes"))
        .agg(
            expr(f"approx_top_k_estimate({combine_expr}, {top_k})").alias("top"),
            F.sum("views").alias("all_views"),
        )
        .select(inline("top").alias("movie_id", "approx_views"), "all_views")
        .where(col("approx_views") >= 0.75 * share * col("all_views"))
    )
