"""Tests for model quality on held-out data and for data leakage."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from statistics import fmean

import numpy as np
import pytest

from reelspark.models.ratings import RATING_MODEL
from reelspark.plans import models
from reelspark.schema import TABLES
from reelspark.session import create_literal_df
from reelspark.sources.warehouse import Warehouse
from tests.support import assert_same_rows, records, rows, write_tables

RATING_CUTOFF = datetime(2024, 12, 1)
COMPLETION_CUTOFF = datetime(2025, 1, 1)


def test_rating_model_outperforms_mean_baseline(spark, sample_dir, target):
    valid_reviews = [
        review
        for review in rows(records(sample_dir, "user_reviews"))
        if None not in (*review[:4], review[5]) and 1 <= review[3] <= 10
    ]
    train_mean = fmean(
        review[3] for review in valid_reviews if review[5] < RATING_CUTOFF
    )
    scores = rows(models.review_rating_model(spark, sample_dir, target=target))
    assert [row[:4] for row in scores] == [
        r[:4] for r in valid_reviews if r[5] >= RATING_CUTOFF
    ]
    assert all(1 <= row[4] <= 10 for row in scores)
    rmse = math.sqrt(fmean((row[3] - row[4]) ** 2 for row in scores))
    baseline_rmse = math.sqrt(fmean((row[3] - train_mean) ** 2 for row in scores))
    assert rmse <= 0.75 * baseline_rmse

    warehouse = Warehouse(spark, target)
    assert_same_rows(
        warehouse.read("rating_model_quality"), [(len(scores), rmse, baseline_rmse)]
    )
    schema = "user_id bigint, movie_id bigint, rating_band int"
    cold_start_df = RATING_MODEL.score(
        warehouse, create_literal_df(spark, [(-1, -1, None)], schema)
    )
    assert cold_start_df.first().prediction == pytest.approx(train_mean)


def test_completion_model_auc_and_calibration(spark, sample_dir, target):
    expected = {
        (view["view_id"], view["viewed_percentage"] >= 90)
        for view in records(sample_dir, "viewing_history")
        if (view["start_time"] or datetime.min) >= COMPLETION_CUTOFF
        and view["viewed_percentage"] in range(101)
    }
    scores = rows(models.view_completion_model(spark, sample_dir, target=target))
    assert [row[:2] for row in scores] == sorted(expected)
    positives = [probability for _, completed, probability in scores if completed]
    negatives = sorted(
        probability for _, completed, probability in scores if not completed
    )
    mean_rank = (
        fmean(bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives)
        / 2
    )
    auc = mean_rank / len(negatives)
    completion_rate = len(positives) / len(scores)
    assert auc >= 0.75
    assert fmean(positives + negatives) == pytest.approx(completion_rate, abs=0.03)

    (metrics,) = rows(Warehouse(spark, target).read("completion_model_quality"))
    expected_metrics = (len(scores), auc, fmean(positives + negatives), completion_rate)
    assert metrics == pytest.approx(expected_metrics, abs=0.002)


def test_held_out_labels_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    tables = {name: records(odd_dir, name) for name in TABLES}
    for review in tables["user_reviews"]:
        if (review["created_at"] or datetime.min) >= RATING_CUTOFF and review[
            "rating"
        ] is not None:
            review["rating"] = 11 - review["rating"]
    for view in tables["viewing_history"]:
        if (view["start_time"] or datetime.min) >= COMPLETION_CUTOFF and view[
            "viewed_percentage"
        ]:
            view.update(
                viewed_percentage=100 - view["viewed_percentage"], end_time=None
            )
    flipped_dir = write_tables(tmp_path, tables)
    for plan in (models.review_rating_model, models.view_completion_model):
        original, flipped = (
            rows(plan(spark, input_dir)) for input_dir in (odd_dir, flipped_dir)
        )
        assert original != flipped and all(row[-1] is not None for row in original)
        assert [row[-1] for row in original] == pytest.approx(
            [row[-1] for row in flipped]
        )


def test_segments(spark, data_dir, target):
    genres_by_movie = {
        movie["movie_id"]: {
            g.strip(" ") for g in (movie["genres"] or "").lower().split(",")
        }
        - {""}
        for movie in records(data_dir, "movies")
    }
    counts = defaultdict(Counter)
    for user_id, movie_id in {
        view[1:3] for view in rows(records(data_dir, "viewing_history"))
    }:
        if user_id is not None and genres_by_movie.get(movie_id):
            counts[user_id].update(genres_by_movie[movie_id])
    genres = sorted(set().union(*counts.values()))
    profiles = np.array(
        [[c[g] / c.total() for g in genres] for _, c in sorted(counts.items())]
    )

    users, top_genres, segments, distances = zip(
        *rows(models.viewer_segments(spark, data_dir, target=target))
    )
    assert list(users) == sorted(counts) and set(segments) == set(range(8))
    assert list(top_genres) == [genres[index] for index in profiles.argmax(axis=1)]
    centroids = np.array(
        [profiles[np.equal(segments, n)].mean(axis=0) for n in range(8)]
    )
    assert distances == pytest.approx(
        ((profiles - centroids[list(segments)]) ** 2).sum(axis=1)
    )
    assert sum(distances) <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert len(set(zip(map(tuple, profiles), segments))) == len(
        set(map(tuple, profiles))
    )
    for segment, viewers, genre, share in rows(
        Warehouse(spark, target).read("segment_profiles")
    ):
        assert viewers == segments.count(segment)
        assert share == pytest.approx(centroids[segment, genres.index(genre)])


def test_segments_distinguish_rare_genres(spark, tmp_path):
    common_genres = ", ".join(f"common {n}" for n in range(70))
    movies = [{"movie_id": n, "genres": f"{common_genres}, rare {n}"} for n in range(8)]
    views = [{"user_id": n, "movie_id": n % 8} for n in range(400)]
    input_dir = write_tables(tmp_path, {"movies": movies, "viewing_history": views})
    assignments = {
        (user_id % 8, segment)
        for user_id, _, segment, _ in rows(models.viewer_segments(spark, input_dir))
    }
    assert len(assignments) == len({segment for _, segment in assignments}) == 8
