"""Entry points for data import, export and publishing jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelspark.jobs import (
    catalogue_files,
    exports,
    loads,
    movie_feed,
    publishing,
    reviews,
)
from reelspark.plans import SNAPSHOT_TIME, open_target_warehouse
from reelspark.sources.scratch import create_scratch_folder
from reelspark.sources.tables import DataFolder


def csv_export_tables(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export the base tables as CSV and return control totals for the output."""
    tables = DataFolder(spark, data_dir).tables()
    return exports.export_csv(spark, tables, target or create_scratch_folder(spark))


def json_export_tables(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export the base tables as JSON Lines."""
    tables = DataFolder(spark, data_dir).tables()
    return exports.export_json(spark, tables, target or create_scratch_folder(spark))


def json_array_dump(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Back up the base tables as JSON array files and return control totals."""
    tables = DataFolder(spark, data_dir).tables()
    return exports.export_json_arrays(
        spark, tables, target or create_scratch_folder(spark)
    )


def csv_import(
    spark: SparkSession,
    csv_dir: str,
    *,
    line_breaks: bool = True,
    now: datetime = SNAPSHOT_TIME,
    target: str | None = None,
) -> DataFrame:
    """Load the base tables from a CSV directory, quarantining rows that violate a constraint."""
    return loads.import_csv(
        open_target_warehouse(spark, csv_dir, target), csv_dir, now, line_breaks
    )


def catalogue_append(
    spark: SparkSession,
    csv_path: str,
    *,
    movies_from: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    target: str | None = None,
) -> DataFrame:
    """Append movies from raw CSV files to the target's movies table.

    If the target has no such table, initialize it from the `movies_from` data directory, if given.
    """
    warehouse = open_target_warehouse(
        spark, movies_from, target, ["movies"] if movies_from else []
    )
    return catalogue_files.append_catalogue(warehouse, csv_path, now)


def json_restore(
    spark: SparkSession,
    dump_dir: str,
    *,
    json_arrays: bool = True,
    split: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Overwrite the base tables from a directory of JSON files."""
    return loads.restore_json(
        open_target_warehouse(spark, dump_dir, target), dump_dir, json_arrays, split
    )


def initial_load_remap(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    target: str | None = None,
) -> DataFrame:
    """Load the base tables with new sequential keys and return the remapped viewing history."""
    warehouse = open_target_warehouse(spark, data_dir, target)
    loads.load_with_new_keys(warehouse, DataFolder(spark, data_dir).tables(), now)
    return warehouse.read("viewing_history")


def movie_feed_load(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Parse the raw catalogue feed into movies with assigned IDs and rejected records."""
    feed = DataFolder(spark, data_dir).movie_feed
    return movie_feed.load_feed(open_target_warehouse(spark, data_dir, target), feed)


def movie_feed_sample(
    spark: SparkSession, data_dir: str, *, size: int = 1000, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of the raw catalogue feed."""
    return movie_feed.sample_feed(DataFolder(spark, data_dir).movie_feed, size, seed)


def review_table_load(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    target: str | None = None,
) -> DataFrame:
    """Create the review table from the submitted reviews that satisfy its constraints."""
    warehouse = open_target_warehouse(spark, data_dir, target, ["users", "movies"])
    return reviews.load_reviews(
        warehouse, DataFolder(spark, data_dir).user_reviews, now
    )


def review_pair_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.1,
    limit: int = 50,
    seed: int = 1,
    now: datetime = SNAPSHOT_TIME,
    target: str | None = None,
) -> DataFrame:
    """Seed a new review table with synthetic reviews from randomly sampled users."""
    warehouse = open_target_warehouse(spark, data_dir, target, ["users", "movies"])
    seeded_reviews = reviews.seed_reviews(warehouse, fraction, limit, seed, now)
    return seeded_reviews.select("user_id", "movie_id", "rating", "review_text")


def report_suite_run(
    spark: SparkSession,
    data_dir: str,
    *,
    reports: Sequence[str] = tuple(publishing.REPORTS),
    plan: str = "premium",
    target: str | None = None,
) -> DataFrame:
    """Publish each of the given reports as a table."""
    tables = DataFolder(spark, data_dir).tables()
    return publishing.publish_reports(
        open_target_warehouse(spark, data_dir, target), tables, reports, plan
    )
