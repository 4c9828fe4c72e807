"""Tests that approximate reports stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from reelspark.plans import movies, viewing
from reelspark.reports.sketches import (
    daily_viewer_sketches,
    heavy_movies,
    unique_viewers,
)
from tests.support import NOW, records, rows


def test_unique_viewers(spark, data_dir):
    viewers_by_period = defaultdict(list)
    for view in records(data_dir, "viewing_history"):
        if view["user_id"] is not None and view["start_time"]:
            day = view["start_time"].date()
            starts = {
                "day": day,
                "month": day.replace(day=1),
                "year": day.replace(month=1, day=1),
            }
            for period in starts.items():
                viewers_by_period[period].append(view["user_id"])
    expected = [
        (*period, len(user_ids), pytest.approx(len(set(user_ids)), rel=0.05, abs=2))
        for period, user_ids in sorted(viewers_by_period.items())
    ]
    assert rows(viewing.unique_viewers_approx(spark, data_dir)) == expected


def test_daily_sketch_size_is_bounded(spark):
    views = (
        spark.range(500_000).toDF("user_id").withColumn("start_time", lit(NOW.date()))
    )
    daily_sketches = daily_viewer_sketches(views)
    assert len(daily_sketches.first().viewers) < 17_000
    estimates = [row[-1] for row in rows(unique_viewers(daily_sketches))]
    assert estimates == pytest.approx([500_000] * 3, rel=0.05)


def test_watch_time_quantiles(spark, data_dir):
    device_types = {
        device["device_id"]: device["device_type"]
        for device in records(data_dir, "devices")
    }
    durations = defaultdict(list)
    for view in records(data_dir, "viewing_history"):
        start = view["start_time"]
        end = view["end_time"]
        device_type = device_types.get(view["device_id"])
        if start and end and end >= start and device_type is not None:
            durations[start.date().replace(day=1), device_type].append(
                (end - start).total_seconds()
            )
    result = rows(viewing.watch_time_quantiles_approx(spark, data_dir))
    assert [row[:2] for row in result] == sorted(durations)
    for month, device_type, count, *quantiles in result:
        sorted_durations = sorted(durations[month, device_type])
        assert count == len(sorted_durations)
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((q - 0.005) * count)
            max_rank = math.ceil((q + 0.005) * count)
            assert value in sorted_durations[max(min_rank - 1, 0) : max_rank]


def assert_heavy_hitters(result, counts):
    total = counts.total()
    assert {row[0] for row in result} >= {
        key for key, n in counts.items() if n >= 0.002 * total
    }
    for movie_id, estimate, reported_total in result:
        assert reported_total == total and counts[movie_id] >= 0.001 * total
        assert estimate == pytest.approx(counts[movie_id], abs=0.001 * total)


def test_heavy_movies(spark, data_dir):
    counts = Counter(view["movie_id"] for view in records(data_dir, "viewing_history"))
    del counts[None]
    assert_heavy_hitters(rows(movies.heavy_movies_approx(spark, data_dir)), counts)


def test_heavy_movies_when_cardinality_exceeds_sketch_capacity(spark):
    views = spark.range(1_000_000).selectExpr(
        "if(id % 500 < 3, -1 - id % 500, id) AS movie_id"
    )
    counts = Counter(-1 - n % 500 if n % 500 < 3 else n for n in range(1_000_000))
    assert_heavy_hitters(rows(heavy_movies(views)), counts)
