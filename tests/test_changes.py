"""Tests for the target state of jobs that modify tables, including interruptions and reruns."""

import random

import pytest
from reelspark.plans import preferences
from reelspark.sources.warehouse import Warehouse
from tests.support import assert_same_rows, records, rows, write_tables


def read_stored_tables(spark, target):
    warehouse = Warehouse(spark, str(target))
    return {name: rows(warehouse.read(name)) for name in warehouse.folders()}


@pytest.mark.parametrize(
    ("job", "events", "compared"),
    [
        (preferences.preference_edits_apply, "preference_edits", "users"),
    ],
)
def test_out_of_order_batches_match_single_run(
    spark, odd_dir, tmp_path, target, job, events, compared
):
    input_dir = write_tables(
        tmp_path / "inbox", {n: records(odd_dir, n) for n in ("users", "plan_periods")}
    )
    shuffled = records(odd_dir, events)
    random.Random(3).shuffle(shuffled)
    for batch_index in range(3):
        write_tables(input_dir, {events: shuffled[batch_index::3]})
        result = job(spark, input_dir, target=target)
    assert_same_rows(result, job(spark, odd_dir, target=str(tmp_path / "once")))
    assert_same_rows(
        *(
            Warehouse(spark, str(root)).read(compared)
            for root in (target, tmp_path / "once")
        )
    )
