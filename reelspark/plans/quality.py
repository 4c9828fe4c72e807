"""Entry points for schema, size and data quality reports on the base tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelspark.operators.constraints import count_violations
from reelspark.plans import SNAPSHOT_TIME
from reelspark.reports import inventory
from reelspark.reports.catalogue import busiest_director
from reelspark.schema import BASE_TABLES
from reelspark.session import create_literal_df
from reelspark.sources.tables import DataFolder
from reelspark.sql_names import call_routines, register_sql_objects


def constraint_report(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count the rows that violate each schema constraint."""
    return count_violations(DataFolder(spark, data_dir).tables(), now)


def review_constraint_report(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count the submitted reviews that violate each review table constraint."""
    tables = DataFolder(spark, data_dir).tables(["users", "movies", "user_reviews"])
    return count_violations(tables, now, only=["user_reviews"])


def schema_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns in the stored files with their constraints and defaults."""
    data = DataFolder(spark, data_dir)
    raw_tables = {name: data.table(name, as_stored=True) for name in BASE_TABLES}
    return inventory.schema_metadata(raw_tables)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's nulls, value range and approximate distinct count."""
    return inventory.column_profile(DataFolder(spark, data_dir).tables())


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of all base tables as a single row."""
    return inventory.table_counts(DataFolder(spark, data_dir).tables())


def dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and storage size in bytes, per table and in total."""
    data = DataFolder(spark, data_dir)
    return inventory.dataset_size(
        data.tables(), {name: data.files(name) for name in BASE_TABLES}
    )


def sql_routines_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every SQL routine and view by name and return control totals for each result."""
    # Use an isolated session so the registered objects don't replace the caller's views.
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    data = DataFolder(session, data_dir)
    register_sql_objects(session, {**data.tables(), "signups": data.signups})
    top_director = busiest_director(data.movies).first()
    totals = call_routines(session, top_director and top_director.first_movie_id)
    return create_literal_df(spark, totals.collect(), totals.schema)
