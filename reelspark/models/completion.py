"""Predict whether a viewer will finish a movie they have started."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from reelspark.functions.times import instant
from reelspark.models.effects import EffectsModel
from reelspark.models.ratings import rating_band
from reelspark.operators.joins import skew_safe_join
from reelspark.sources.scratch import materialize
from reelspark.sources.warehouse import Changes, Warehouse

logger = logging.getLogger(__name__)

COMPLETION_THRESHOLD = 90
COMPLETION_MODEL = EffectsModel(
    "completion_model",
    {
        "rating_band": 1.0,
        "device_type": 1.0,
        "plan": 1.0,
        "user_id": 1.0,
        "movie_id": 5.0,
    },
    prior_mean=0.5,
    logistic=True,
)


def predict_completion(
    warehouse: Warehouse,
    views: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    devices: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Fit the model on valid views before `cutoff`, save it, and score the remaining valid views.

    Only features available at the start of a view are used. Predictions are written to
    `completion_model_scores`, and ranking and calibration metrics to `completion_model_quality`.
    """
    percentage = col("viewed_percentage")
    valid_views = (
        views.where(col("start_time").isNotNull() & percentage.between(0, 100))
        .select(
            "view_id",
            "user_id",
            "movie_id",
            "device_id",
            (col("start_time") < instant(cutoff)).alias("earlier"),
            (percentage >= COMPLETION_THRESHOLD).alias("completed"),
        )
        .distinct()
    )
    with_rating = skew_safe_join(
        valid_views, movies.select("movie_id", rating_band()), "movie_id", "left"
    )
    with_device = skew_safe_join(
        with_rating, devices.select("device_id", "device_type"), "device_id", "left"
    )
    plans = users.select("user_id", col("subscription_type").alias("plan"))
    examples = materialize(
        skew_safe_join(with_device, plans, "user_id", "left").drop("device_id")
    )
    COMPLETION_MODEL.fit(warehouse, examples.where("earlier"), "completed")

    scores = warehouse.stage(
        COMPLETION_MODEL.score(warehouse, examples.where("NOT earlier")).select(
            "view_id", "completed", col("prediction").alias("completion_probability")
        )
    )
    metrics = _evaluate_predictions(warehouse.read(scores))
    tables = {"completion_model_scores": scores, "completion_model_quality": metrics}
    warehouse.commit(Changes(replace=tables))
    logger.info(
        "quality: %s", warehouse.read("completion_model_quality").first().asDict()
    )
    return warehouse.read(scores)


def _evaluate_predictions(scores: DataFrame) -> DataFrame:
    labelled = scores.withColumn("label", col("completed").cast("double"))
    # Compute the ROC curve from counts per probability (to four decimals), not individual views.
    bin_counts = labelled.groupBy(
        F.round("completion_probability", 4).alias("score"), "label"
    ).count()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count"
    )
    has_both_classes = F.min("label") < F.max("label")
    return labelled.agg(
        count("*").alias("scored_views"),
        when(has_both_classes, evaluator.evaluate(bin_counts)).alias("area_under_roc"),
        avg("completion_probability").alias("mean_probability"),
        avg("label").alias("completed_share"),
    )
