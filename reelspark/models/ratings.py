"""Predict how a user will rate a movie."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, sqrt

from reelspark.functions.times import instant
from reelspark.models.effects import EffectsModel
from reelspark.operators.joins import skew_safe_join
from reelspark.sources.scratch import materialize
from reelspark.sources.warehouse import Changes, Warehouse

logger = logging.getLogger(__name__)

LOWEST, HIGHEST = 1, 10
RATING_MODEL = EffectsModel(
    "rating_model",
    {"rating_band": 2.0, "user_id": 2.0, "movie_id": 5.0},
    (LOWEST + HIGHEST) / 2,
)


def rating_band() -> Column:
    """Bucket the IMDb rating into half-point bands, a cold-start feature for new movies."""
    return F.round(col("imdb_rating") * 2).cast("int").alias("rating_band")


def predict_ratings(
    warehouse: Warehouse, reviews: DataFrame, movies: DataFrame, cutoff: datetime
) -> DataFrame:
    """Fit the model on valid reviews before `cutoff`, save it, and score the remaining valid ones.

    Predictions are written to `rating_model_scores`. The RMSE of the model and of a baseline that
    always predicts the mean are written to `rating_model_quality`.
    """
    valid_reviews = reviews.dropna(subset=["user_id", "movie_id", "created_at"]).where(
        col("rating").between(LOWEST, HIGHEST)
    )
    bands = movies.select("movie_id", rating_band())
    examples = materialize(
        skew_safe_join(valid_reviews.drop("review_text"), bands, "movie_id", "left")
    )
    is_train = col("created_at") < instant(cutoff)
    RATING_MODEL.fit(warehouse, examples.where(is_train), "rating")

    clipped_prediction = least(greatest("prediction", lit(LOWEST)), lit(HIGHEST))
    output_cols = ["review_id", "user_id", "movie_id", "rating", "predicted_rating"]
    scored = RATING_MODEL.score(warehouse, examples.where(~is_train))
    staged = warehouse.stage(
        scored.withColumn("predicted_rating", clipped_prediction).select(
            *output_cols, "baseline"
        )
    )

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("rating")) ** 2))

    metrics = warehouse.read(staged).agg(
        count("*").alias("scored_reviews"),
        rmse("predicted_rating").alias("model_rmse"),
        rmse("baseline").alias("baseline_rmse"),
    )
    tables = {
        "rating_model_scores": staged.select(*output_cols),
        "rating_model_quality": metrics,
    }
    warehouse.commit(Changes(replace=tables))
    logger.info("quality: %s", warehouse.read("rating_model_quality").first().asDict())
    return warehouse.read("rating_model_scores")
