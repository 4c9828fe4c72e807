"""Deterministic sampling that depends only on the seed and data, not row order or partitioning."""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    lit,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from reelspark.session import create_literal_df


def random_fraction(seed: int | str, *keys: Column | str) -> Column:
    """Hash the seed and keys to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(str(seed)), *keys), 11) / float(2**53)


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample `size` rows without replacement, or all if there are fewer. `key` must be unique.

    Selects the rows with the lowest random scores. A threshold first filters to slightly more than
    `size` rows, so the final task does not receive `size` rows from every partition.
    """
    if size < 0:
        raise ValueError("the sample size must not be negative")
    score = random_fraction(seed, key)
    threshold = (size + 4 * math.sqrt(size) + 4) / max(df.count(), 1)
    while threshold < 1 and df.where(score < threshold).count() < size:
        threshold *= 2
    return df.where(score < threshold).orderBy(score, key).limit(size)


def sample_pairs(
    left: DataFrame, right: DataFrame, fraction: float, limit: int, seed: int
) -> DataFrame:
    """Sample up to `limit` distinct pairs of left and right keys without a cross join.

    Each side must be a single column of unique keys. The distribution is equivalent to Bernoulli
    sampling all pairs with probability `fraction`, then choosing `limit` candidates uniformly.
    Positions are sampled first, and only one key per distinct position is fetched from each side.
    """
    if not 0 <= fraction <= 1 or limit < 0:
        raise ValueError(
            "the fraction must be from 0 to 1 and the limit must not be negative"
        )
    rng = random.Random(seed)
    row_counts = left.count(), right.count()
    sample_size = _sample_candidate_count(limit, math.prod(row_counts), fraction, rng)
    positions: set[tuple[int, int]] = set()
    while len(positions) < sample_size:
        positions.add((rng.randrange(row_counts[0]), rng.randrange(row_counts[1])))

    pairs_df = create_literal_df(
        left.sparkSession, sorted(positions), "_left bigint, _right bigint"
    )
    for index, (keys_df, position_col) in enumerate(
        [(left, "_left"), (right, "_right")]
    ):
        side_positions = sorted({position[index] for position in positions})
        pairs_df = pairs_df.join(
            _assign_random_keys(
                keys_df, side_positions, position_col, rng.getrandbits(32)
            ),
            position_col,
        )
    return pairs_df.select(*left.columns, *right.columns)


def _sample_candidate_count(
    limit: int, num_pairs: int, fraction: float, rng: random.Random
) -> int:
    """Draw the candidate count from Binomial(`num_pairs`, `fraction`), capped at `limit`."""
    if fraction in (0, 1):
        return min(limit, num_pairs) if fraction else 0
    num_trials = 0
    for num_candidates in range(limit):
        # The gap between consecutive candidates follows a geometric distribution.
        num_trials += 1 + int(math.log1p(-rng.random()) / math.log1p(-fraction))
        if num_trials > num_pairs:
            return num_candidates
    return limit


def _assign_random_keys(
    keys_df: DataFrame, positions: list[int], position_col: str, seed: int
) -> DataFrame:
    """Assign a distinct random key to each position, returning the position in `position_col`."""
    (key,) = keys_df.columns
    scored_key = struct(random_fraction(seed, key), key)
    sampled_df = sample_rows(keys_df, key, len(positions), seed).agg(
        sort_array(collect_list(scored_key))[key].alias("_keys")
    )
    positions_df = create_literal_df(
        keys_df.sparkSession, enumerate(positions), f"_slot int, {position_col} bigint"
    )
    indexed_df = sampled_df.select(posexplode("_keys").alias("_slot", key))
    return indexed_df.join(positions_df, "_slot").select(position_col, key)
