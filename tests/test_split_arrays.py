"""Tests for reading JSON arrays in parallel splits, using synthetic files."""

import json

import pytest
from pyspark.sql.types import StructType

from reelspark.plans import transfers
from reelspark.schema import BASE_TABLES
from reelspark.sources.tables import DataFolder
from tests.support import assert_same_rows, records, rows

NOTES = [None, "", '}, {"id": 7, "note": "', '"id":', "]", "[{", "ends in \\", "é 😀\n"]


def test_dump_and_split_restore_round_trip(spark, extreme_dir, tmp_path, target):
    transfers.json_array_dump(spark, extreme_dir, target=f"{tmp_path}/dump")
    transfers.json_restore(spark, f"{tmp_path}/dump", split=True, target=target)
    for name in BASE_TABLES:
        assert_same_rows(
            DataFolder(spark, target).table(name), records(extreme_dir, name)
        )
