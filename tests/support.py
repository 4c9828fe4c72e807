"""Helpers for building test tables, comparing results and injecting failures."""

from __future__ import annotations

import math
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from reelspark.schema import TABLES
from reelspark.sources.folders import Folder

NOW = datetime(2025, 2, 28)


def arrow_table(name, records):
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(TABLES[name].schema))


def table(spark, name, *records):
    return spark.createDataFrame(arrow_table(name, records), TABLES[name].schema)


def write_tables(data_dir, tables):
    """Append the given records to each named table in `data_dir` as a new Parquet file."""
    for name, records in tables.items():
        path = Path(data_dir) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table(name, records), path / f"{uuid4().hex}.parquet")
    return str(data_dir)


def records(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def rows(result):
    """Convert a DataFrame, Arrow table or list of records to a sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    tuples = [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in result
    ]

    def sort_key(value):
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return sorted(tuples, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a tolerance for floats only."""
    actual, expected = rows(actual), rows(expected)
    for left, right in zip(actual, expected):
        assert left == right or all(
            a == b
            or (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, abs_tol=1e-9)
            )
            for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, data_dir, statement):
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@contextmanager
def started_together(request, spark, plans):
    """Run the plans needed by a module's selected tests concurrently.

    Yields futures keyed by plan `name` and `folder` fixture name. On tables this small, running
    plans sequentially would leave most cores idle.
    """

    def run_plan(name, data_dir):
        return plans[name](spark, data_dir).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        item.callspec.params
        for item in tests
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    try:
        yield {
            (name, folder): pool.submit(run_plan, name, request.getfixturevalue(folder))
            for name, folder in ((case["name"], case["folder"]) for case in cases)
        }
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def stopped_before_commit():
    """Simulate a job failure after its files are written but before they are committed."""
    with mock.patch.object(
        Folder, "create_text", side_effect=OSError("simulated stop")
    ):
        with pytest.raises(Exception, match="simulated stop"):
            yield


@contextmanager
def stopped_after_commit():
    """Simulate a job failure after it commits but before it checkpoints its progress."""
    commit = Folder.create_text

    def commit_and_fail(*args):
        commit(*args)
        raise OSError("simulated stop")

    with mock.patch.object(Folder, "create_text", commit_and_fail):
        with pytest.raises(Exception, match="simulated stop"):
            yield


@contextmanager
def losing_shuffle_output(spark, times=6, every_seconds=0.6):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
