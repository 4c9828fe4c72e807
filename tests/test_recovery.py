"""Tests that results stay correct when shuffle output is lost and recomputed."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from reelspark.cli import discover_plans
from reelspark.operators.joins import skew_safe_join
from reelspark.operators.ordering import with_row_number
from reelspark.plans import load_equivalent_sql
from tests.support import assert_matches_sql, losing_shuffle_output, rows


@pytest.fixture(autouse=True)
def every_join_shuffles(configure, many_partitions):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_salted_and_numbered_rows_are_not_lost_or_duplicated(spark):
    size = 400_000
    fact_df = spark.range(size, numPartitions=16).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    with losing_shuffle_output(spark):
        joined_df = skew_safe_join(
            fact_df.distinct(), fact_df.groupBy("key").count(), "key", hot=[0]
        )
        result = with_row_number(joined_df, ["key"], "n")
    stats_df = result.agg(
        count("*"), count_distinct("id"), count_distinct("n"), F.max("n")
    )
    assert rows(stats_df) == [(size,) * 4]


@pytest.mark.parametrize("name", ["initial_load_remap", "viewing_sessions_stream"])
def test_jobs_match_sql_after_shuffle_output_loss(spark, sample_dir, name):
    with losing_shuffle_output(spark):
        result = discover_plans()[name](spark, sample_dir)
        assert_matches_sql(result, sample_dir, load_equivalent_sql()[name])
