"""Entry points for training models on historical data and running inference."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelspark.models.completion import predict_completion
from reelspark.models.ratings import predict_ratings
from reelspark.models.segments import segment_viewers
from reelspark.plans import open_target_warehouse
from reelspark.sources.tables import DataFolder


def review_rating_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2024, 12, 1),
    target: str | None = None,
) -> DataFrame:
    """Predict ratings for reviews at or after `cutoff`."""
    data = DataFolder(spark, data_dir)
    warehouse = open_target_warehouse(spark, data_dir, target)
    return predict_ratings(warehouse, data.user_reviews, data.movies, cutoff)


def view_completion_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2025, 1, 1),
    target: str | None = None,
) -> DataFrame:
    """Predict whether each view at or after `cutoff` is completed."""
    data = DataFolder(spark, data_dir)
    warehouse = open_target_warehouse(spark, data_dir, target)
    tables = data.viewing_history, data.users, data.movies, data.devices
    return predict_completion(warehouse, *tables, cutoff)


def viewer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    num_segments: int = 8,
    seed: int = 1,
    target: str | None = None,
) -> DataFrame:
    """Cluster viewers by the distribution of genres they watch."""
    data = DataFolder(spark, data_dir)
    warehouse = open_target_warehouse(spark, data_dir, target)
    return segment_viewers(
        warehouse, data.viewing_history, data.movies, num_segments, seed
    )
