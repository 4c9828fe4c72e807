"""Tests that hot key handling does not change plan results."""

import pytest

from reelspark.cli import discover_plans
from reelspark.operators import hot_keys
from reelspark.plans import load_equivalent_sql
from reelspark.sources.tables import DataFolder
from tests.support import assert_same_rows, started_together

PLANS = discover_plans()


@pytest.fixture(scope="module", autouse=True)
def small_keys_can_be_hot():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hot_keys, "FEWEST_HOT_ROWS", 0)
        patch.setattr(hot_keys, "SAMPLED_SHARE", 1.0)
        yield


@pytest.fixture(scope="module")
def results(request, spark, small_keys_can_be_hot):
    with started_together(request, spark, PLANS) as futures:
        yield futures


def test_detects_hot_keys_in_edge_case_data(spark, odd_dir):
    views_df = DataFolder(spark, odd_dir).viewing_history
    detected = hot_keys.detect_hot_keys_by_column(
        views_df, ["user_id", "movie_id", "device_id"]
    )
    assert all(1 in keys for keys in detected.values())


def test_genre_match_is_the_same_without_hot_keys(spark, odd_dir, monkeypatch):
    with_hot_keys = PLANS["favorite_genre_match"](spark, odd_dir).toArrow()
    monkeypatch.setattr(hot_keys, "FEWEST_HOT_ROWS", 10**9)
    assert_same_rows(PLANS["favorite_genre_match"](spark, odd_dir), with_hot_keys)
