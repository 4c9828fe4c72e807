"""Tests comparing generic operators with brute-force results across many partitions."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import permutations, product

import pytest
from pyspark.sql.functions import col

from reelspark.operators.aggregates import merge_means, null_skipping_mean
from reelspark.operators.changes import prepare_insert_records, update_from
from reelspark.operators.components import connected_components
from reelspark.operators.intervals import intersect_periods, peak_concurrency
from reelspark.operators.joins import skew_safe_join
from reelspark.operators.ordering import descending, with_row_number, with_lag
from reelspark.operators.quantified import greater_than_all
from reelspark.operators.sampling import sample_pairs
from reelspark.operators.similarity import WorkLimits, top_k_jaccard_neighbours
from reelspark.schema import DEVICES
from reelspark.session import create_literal_df
from tests.support import NOW, assert_same_rows, rows, table

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rng():
    return random.Random(5)


@pytest.mark.parametrize("many_copies", [False, True])
def test_with_row_number_is_consecutive_across_partitions(spark, rng, many_copies):
    values = [(rng.choice([None, *range(5)]), tag) for tag in range(300)]
    df = create_literal_df(spark, values, "value int, tag int")
    sorted_rows = sorted(
        values, key=lambda row: (row[0] is not None, -(row[0] or 0), row[1])
    )
    expected = [(*row, row_number) for row_number, row in enumerate(sorted_rows, 2**40)]
    numbered_df = with_row_number(
        df, [descending("value"), "tag"], "n", 2**40, many_copies
    )
    assert_same_rows(numbered_df, expected)


@pytest.mark.parametrize("hot", [[1, 2, 3], [1], []])
def test_with_lag_returns_previous_value_across_partitions(spark, rng, hot):
    events = [
        (rng.choice([1, 1, 1, 2, 3]), ts, rng.choice(["a", "b", None]))
        for ts in range(200)
    ]
    expected, previous_by_key = [], {}
    for key, ts, value in events:
        expected.append((key, ts, value, previous_by_key.get(key)))
        previous_by_key[key] = value
    df = create_literal_df(
        spark, rng.sample(events, len(events)), "key int, at int, value string"
    )
    assert_same_rows(with_lag(df, "key", ["at"], "value", "before", hot), expected)


def test_skew_safe_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_safe_join(spark.range(1), create_literal_df(spark, [(0,)], "id int"), "id")


def test_greater_than_all_has_three_valued_logic(spark):
    df = create_literal_df(spark, [(5,), (None,), (7,), (9,)], "value int")
    peers_df = create_literal_df(
        spark, [(6, "a"), (7, "a"), (6, "b"), (None, "b")], "value int, g string"
    )
    groups = {name: col("g") == name for name in ("a", "b", "empty")}
    expected = [("a", 9), ("empty", 5), ("empty", None), ("empty", 7), ("empty", 9)]
    assert_same_rows(greater_than_all(df, "value", peers_df, groups, "group"), expected)


def test_means_can_be_merged(spark):
    values = [
        ("a", 1, Decimal(8)),
        ("a", 1, None),
        ("a", 2, Decimal(9)),
        ("b", 1, None),
    ]
    df = create_literal_df(spark, values, "key string, part int, value decimal(2,1)")
    expected = [("a", 2, 17, 8.5), ("b", 0, 0, None)]
    assert_same_rows(null_skipping_mean(df, "value", ["key"]), expected)
    partial_means_df = null_skipping_mean(df, "value", ["key", "part"])
    assert_same_rows(merge_means(partial_means_df, ["key"]), expected)


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    existing_df = table(spark, "devices", {"device_id": 41})
    device = {
        "user_id": 1,
        "device_type": "pc",
        "device_name": "desk",
        "app_version": "1",
    }
    new_df = prepare_insert_records(
        existing_df, DEVICES, [device, device | {"is_active": None}], NOW
    )
    expected = [(42, 1, True, NOW), (43, 1, None, NOW)]
    assert_same_rows(
        new_df.select("device_id", "user_id", "is_active", "created_at"), expected
    )


def test_update_from_can_set_null(spark):
    df = create_literal_df(spark, [(1, "a"), (2, "b")], "key int, value string")
    updates_df = create_literal_df(
        spark, [(2, None), (3, "c")], "key int, value string"
    )
    assert_same_rows(update_from(df, updates_df, "key"), [(1, "a"), (2, None)])


@pytest.mark.parametrize("crowd", [0, 20, 1000])
def test_intersect_periods(spark, rng, crowd):
    def random_date():
        edge_case = rng.choice([None, None, date(5999, 12, 31), date(1, 1, 1)])
        return (
            edge_case
            if rng.random() < 0.15
            else date(2024, 1, 1) + timedelta(rng.randrange(150))
        )

    def random_periods():
        keys = [rng.choice([1, 1, 1, 1, 2, 3, None]) for _ in range(90)]
        return [(key, rng.randrange(50), random_date(), random_date()) for key in keys]

    left = random_periods()
    right = random_periods()
    expected = []
    for (key, a, *left_period), (other_key, b, *right_period) in product(left, right):
        starts, ends = (
            [d for d in bounds if d] for bounds in zip(left_period, right_period)
        )
        if key and key == other_key and starts and ends and max(starts) <= min(ends):
            expected.append((key, a, b, max(starts), min(ends)))
    input_dfs = (
        create_literal_df(spark, left, "key int, a int, first date, last date"),
        create_literal_df(spark, right, "key int, b int, first date, last date"),
    )
    assert_same_rows(
        intersect_periods(*input_dfs, "key", "first", "last", crowd), expected
    )


@pytest.mark.parametrize(
    ("slices", "hot"),
    [(2, [1, 2, 3]), (7, [1, 2, 3]), (512, [1, 2, 3]), (8, [1]), (8, [])],
)
def test_peak_concurrency(spark, rng, slices, hot):
    intervals = []
    for _ in range(400):
        start = datetime(2024, 3, 9) + timedelta(minutes=10 * rng.randrange(400))
        duration = timedelta(minutes=rng.choice([10, 20, 60] * 20 + [10**8]))
        intervals.append(
            (rng.choice([1, 1, 1, 2, 3]), rng.randrange(12), start, start + duration)
        )

    def count_active(key, ts):
        return len(
            {
                member
                for k, member, start, end in intervals
                if k == key and start <= ts < end
            }
        )

    expected = []
    for key in (1, 2, 3):
        negated_peak, peak_time = min(
            (-count_active(key, row[2]), row[2]) for row in intervals
        )
        expected.append((key, -negated_peak, peak_time))
    df = create_literal_df(
        spark, intervals, "key int, member int, start timestamp_ntz, end timestamp_ntz"
    )
    assert_same_rows(
        peak_concurrency(df, "key", "member", "start", "end", slices, hot), expected
    )


def test_connected_components(spark, rng):
    nodes = rng.sample(range(-500, 500), 600)
    chain = nodes[:300]
    star = nodes[300:590]
    clique = nodes[590:]
    edges = [
        *zip(chain, chain[1:]),
        *product([max(star)], star),
        *permutations(clique, 2),
    ]
    df = create_literal_df(spark, rng.sample(edges, len(edges)), "a bigint, b bigint")
    expected = [
        (n, min(comp)) for comp in (chain, star, clique) for n in comp if n != min(comp)
    ]
    assert_same_rows(connected_components(df, "a", "b"), expected)


@pytest.mark.parametrize(
    ("min_shared", "limits"),
    [
        (3, WorkLimits(busy_members=0, list_size=4)),
        (3, WorkLimits(busy_members=6, busy_above=0)),
        (3, WorkLimits(busy_members=64, busy_above=0, list_size=2)),
        (1, WorkLimits(busy_members=4, busy_above=0)),
        (6, WorkLimits(busy_members=4, busy_above=0)),
        (6, WorkLimits(busy_members=1, busy_above=0, sorted_partners=8 * 71)),
    ],
)
def test_top_k_jaccard_neighbours_is_exact(spark, rng, min_shared, limits):
    assert_nearest_is_exact(
        spark, rng, [1.0] * 3 + [0.6] * 3 + [0.04] * 80, min_shared, limits
    )


@pytest.mark.parametrize("heavy", [20, 100])
def test_top_k_jaccard_neighbours_with_many_high_degree_members(spark, rng, heavy):
    limits = WorkLimits(busy_above=15, mask_block=8)
    assert_nearest_is_exact(spark, rng, [0.5] * heavy + [0.03] * 40, 3, limits)


def assert_nearest_is_exact(spark, rng, edge_probs, min_shared, limits):
    edges = [
        (i, m)
        for m, prob in enumerate(edge_probs)
        for i in range(70)
        if rng.random() < prob
    ]
    edges += [(70, 0), (70, 1), (71, 50)]
    members_by_item = defaultdict(set)
    for item, member in edges:
        members_by_item[item].add(member)
    expected = []
    for item, left_set in members_by_item.items():
        candidates = [
            (
                -len(left_set & right_set) / len(left_set | right_set),
                other,
                len(left_set & right_set),
            )
            for other, right_set in members_by_item.items()
            if other != item and len(left_set & right_set) >= min_shared
        ]
        for rank, (negated_jaccard, other, shared_count) in enumerate(
            sorted(candidates)[:4], 1
        ):
            expected.append((item, rank, other, shared_count, -negated_jaccard))
    df = create_literal_df(
        spark, edges + edges[:50] + [(1, None), (None, 1)], "i bigint, m bigint"
    )
    neighbours_df = top_k_jaccard_neighbours(df, "i", "m", 4, min_shared, limits)
    assert_same_rows(neighbours_df, expected)


def test_sample_pairs_returns_all_or_none_at_boundary_fractions(spark):
    left = spark.range(3).toDF("a")
    right = spark.range(10, 14).toDF("b")
    assert rows(sample_pairs(left, right, 1, 50, seed=1)) == list(
        product(range(3), range(10, 14))
    )
    assert rows(sample_pairs(left, right, 0, 50, seed=1)) == []


def test_sample_pairs_is_uniform(spark):
    left = spark.range(100).toDF("a")
    right = spark.range(200).toDF("b")
    pairs = rows(sample_pairs(left, right, 0.1, 10_000, seed=3))
    assert len(set(pairs)) == len(pairs) == pytest.approx(2000, abs=200)
    quadrants = Counter((a < 50, b < 100) for a, b in pairs)
    assert list(quadrants.values()) == pytest.approx([len(pairs) / 4] * 4, abs=100)
