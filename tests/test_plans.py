"""Smoke tests for plans that read Parquet and have no SQL equivalent."""

import pytest

from reelspark.cli import discover_plans
from reelspark.plans import load_equivalent_sql
from reelspark.schema import TABLES
from tests.support import started_together, write_tables

PLANS = discover_plans()
STATEMENTS = load_equivalent_sql()
NON_PARQUET_PLANS = {"catalogue_append", "csv_import", "json_restore"}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, []))


@pytest.fixture(scope="module")
def results(request, spark):
    with started_together(request, spark, PLANS) as futures:
        yield futures


@pytest.mark.parametrize("folder", ["extreme_dir"])
@pytest.mark.parametrize(
    "name", sorted(PLANS.keys() - STATEMENTS.keys() - NON_PARQUET_PLANS)
)
def test_plan_without_sql_returns_rows(results, name, folder):
    assert results[name, folder].result().num_rows
