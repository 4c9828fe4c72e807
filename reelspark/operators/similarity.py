"""Exact nearest neighbours of items by the Jaccard similarity of their member sets.

Generating a row for every pair of each member's items is too expensive, and infeasible once one
member has most of the items. Three optimizations avoid this:

* The highest-degree ("busy") members generate no pairs. Each item records them in a 64-bit mask,
  and intersecting two masks gives their exact contribution to the overlap.
* Every other member emits a list of co-occurring items for each of its items. Each item's lists
  are merged and sorted, and candidates too infrequent to qualify (nearly all of them) are pruned.
* A separate search finds neighbours that share only high-degree members. It uses an item's current
  top-k as a lower bound on similarity and considers only member set sizes that could beat it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    array_position,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_from_entries,
    map_values,
    pmod,
    sequence,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from reelspark.functions.numbers import coalesce_zero
from reelspark.operators.aggregates import count_by
from reelspark.operators.joins import skew_safe_join
from reelspark.operators.ordering import top_per_group
from reelspark.session import get_shuffle_partitions
from reelspark.sources.scratch import materialize

MASK_BITS = 64


@dataclass(frozen=True)
class WorkLimits:
    """Tuning limits for dividing the work. They affect the execution strategy, never the result."""

    # Up to this many members count as high-degree, provided they have more than `busy_above` items.
    busy_members: int = MASK_BITS
    busy_above: int = 1024
    # Approximate number of items per list; a member with more items gets several lists.
    list_size: int = 256
    # Maximum number of candidates sorted per item; above this they are exploded and counted as rows.
    sorted_partners: int = 1_000_000
    # Approximate number of masks on each side of a task's block comparison.
    mask_block: int = 256


def top_k_jaccard_neighbours(
    memberships_df: DataFrame,
    item_col: str,
    member_col: str,
    k: int,
    min_shared: int = 1,
    limits: WorkLimits = WorkLimits(),
) -> DataFrame:
    """Find each item's `k` nearest neighbours by the Jaccard similarity of their member sets.

    Only pairs with at least `min_shared` common members qualify, and ties go to the lowest item id.
    Returns columns `item`, `rank`, `neighbour`, `shared` and `similarity`.
    """
    if min_shared < 1 or not 0 <= limits.busy_members <= MASK_BITS:
        raise ValueError(
            f"min_shared must be positive and busy_members from 0 to {MASK_BITS}"
        )
    renamed_df = memberships_df.select(
        col(item_col).alias("item"), col(member_col).alias("member")
    )
    edges_df = materialize(renamed_df.dropna().distinct())
    degrees_df = count_by(edges_df, "member", "degree")
    high_degree_members, max_remaining_degree = _find_high_degree_members(
        degrees_df, limits
    )
    # The highest-degree member gets bit 0; members outside the mask get -1.
    high_degree_array = lit(high_degree_members).cast(
        f"array<{dict(edges_df.dtypes)['member']}>"
    )
    edges_df = edges_df.withColumn(
        "bit", (array_position(high_degree_array, col("member")) - 1).cast("int")
    )

    mask = bit_or(when(col("bit") >= 0, expr("shiftleft(1L, bit)")))
    items_df = materialize(
        edges_df.groupBy("item")
        .agg(count("*").alias("size"), coalesce_zero(mask).alias("mask"))
        .where(col("size") >= min_shared)
    )
    low_degree_edges_df = skew_safe_join(
        skew_safe_join(edges_df.where(col("bit") < 0), items_df, "item"),
        degrees_df,
        "member",
    )
    lists_df = _partner_lists(low_degree_edges_df, limits.list_size)
    counts_df = _partner_counts(
        lists_df, min_shared, limits.sorted_partners // max_remaining_degree
    )
    pairs_df = _counted_pairs(counts_df, items_df, min_shared)
    if len(high_degree_members) >= min_shared:
        # A first pass over one block per band raises the lower bounds, pruning most remaining pairs.
        for is_first_pass in (True, False):
            top_k_df = materialize(_rank_neighbours(pairs_df, k))
            mask_pairs_df = _pairs_by_mask(
                items_df, top_k_df, k, min_shared, limits.mask_block, is_first_pass
            )
            # If both methods find a pair, keep the counted overlap; the mask-only one is partial.
            pairs_df = (
                top_k_df.unionByName(_rank_neighbours(mask_pairs_df, k))
                .groupBy("item", "neighbour", "sizes")
                .agg(F.max("shared").alias("shared"))
            )
    return _rank_neighbours(pairs_df, k).select(
        "item", "rank", "neighbour", "shared", "similarity"
    )


def _find_high_degree_members(
    degrees_df: DataFrame, limits: WorkLimits
) -> tuple[list, int]:
    """Return the high-degree members by descending degree, and the maximum degree of the rest."""
    top_rows = (
        degrees_df.orderBy(desc("degree"), "member")
        .limit(limits.busy_members + 1)
        .collect()
    )
    members = [
        row.member
        for row in top_rows[: limits.busy_members]
        if row.degree > limits.busy_above
    ]
    return members, top_rows[len(members)].degree if len(top_rows) > len(members) else 1


def _rank_neighbours(pairs_df: DataFrame, k: int) -> DataFrame:
    scored_df = pairs_df.withColumn(
        "similarity", col("shared") / (col("sizes") - col("shared"))
    )
    return top_per_group(
        scored_df, ["item"], [desc("similarity"), "neighbour"], k, "rank"
    )


def _item_struct() -> Column:
    return struct("item", "size", "mask")


def _pair_stats() -> list[Column]:
    """Return the combined size and shared high-degree member count of items `a` and `b`."""
    return [
        (col("a.size") + col("b.size")).alias("sizes"),
        bit_count(col("a.mask").bitwiseAND(col("b.mask")))
        .cast("bigint")
        .alias("shared"),
    ]


def _partner_lists(edges_df: DataFrame, list_size: int) -> DataFrame:
    """Pair each of a member's items with all of that member's items, chunked into `others` lists."""
    chunk_id = pmod(xxhash64("item"), ceil(col("degree") / list_size)).alias("part")
    chunks_df = edges_df.groupBy("member", chunk_id).agg(
        collect_list(_item_struct()).alias("items")
    )
    other_chunks_df = chunks_df.select(
        "member",
        col("part").alias("other_part"),
        array_compact("items.item").alias("others"),
    )
    # Chunks are small but expensive to process, so Spark must not coalesce their partitions by size.
    num_partitions = get_shuffle_partitions(edges_df.sparkSession)
    return (
        skew_safe_join(chunks_df, other_chunks_df, "member")
        .repartition(num_partitions, "member", "part", "other_part")
        .select(inline("items"), "others")
    )


def _partner_counts(lists_df: DataFrame, min_shared: int, max_size: int) -> DataFrame:
    """Count the low-degree members shared by each item `a` and higher-id `partner`, as `quiet`.

    The first few occurrences of each partner are skipped before exploding: as many as would leave
    the pair below `min_shared` even if it shared all the item's high-degree members. Items with more
    than `max_size` members do not have their lists collected, and skip nothing.
    """
    group_cols = ["item", "size", "mask", "skipped"]
    skipped = col("skipped")

    def count_candidates(df: DataFrame, candidates: Column) -> DataFrame:
        return (
            df.withColumn("partner", explode(candidates))
            .groupBy(*group_cols, "partner")
            .agg((count("*") + skipped).alias("quiet"))
            .select(_item_struct().alias("a"), "partner", "quiet")
        )

    skip_count = greatest(min_shared - 1 - bit_count("mask"), lit(0))
    lists_df = lists_df.withColumn(
        "skipped", when(col("size") <= max_size, skip_count).otherwise(0)
    )
    higher_ids = F.filter("others", lambda x: x > col("item"))
    occurrences = sort_array(flatten(collect_list(higher_ids))).alias("mentions")
    merged_df = lists_df.where(skipped > 0).groupBy(group_cols).agg(occurrences)
    frequent_ids = F.filter("mentions", lambda x, i: x == get("mentions", i + skipped))
    return count_candidates(merged_df, frequent_ids).unionByName(
        count_candidates(lists_df.where(skipped == 0), higher_ids)
    )


def _counted_pairs(
    counts_df: DataFrame, items_df: DataFrame, min_shared: int
) -> DataFrame:
    """Return the total overlap, in both directions, of item pairs that share a low-degree member."""
    candidates_df = items_df.select(
        col("item").alias("partner"), _item_struct().alias("b")
    )
    overlaps_df = (
        skew_safe_join(counts_df, candidates_df, "partner")
        .select("a.item", "partner", "quiet", *_pair_stats())
        .withColumn("shared", col("shared") + col("quiet"))
        .where(col("shared") >= min_shared)
    )
    symmetric_pairs = stack(lit(2), "item", "partner", "partner", "item").alias(
        "item", "neighbour"
    )
    return overlaps_df.select(symmetric_pairs, "sizes", "shared")


def _pairs_by_mask(
    items_df: DataFrame,
    top_k_df: DataFrame,
    k: int,
    min_shared: int,
    block_size: int,
    is_first_pass: bool,
) -> DataFrame:
    """Find pairs that could outrank those in `top_k_df` on shared high-degree members alone.

    Among items with the same mask, only the smallest few are candidates: they have the same mask
    overlap with any item and a smaller union. Candidates are grouped into bands by member count and
    hashed into blocks. The first pass searches each band's first block, and the second the rest.
    An item is compared only with bands where a candidate could reach its similarity lower bound.
    """
    eligible_df = items_df.where(bit_count("mask") >= min_shared)
    candidates_df = top_per_group(
        eligible_df, ["mask"], ["size", "item"], k + 1, "_rank"
    ).select(_item_struct().alias("b"), floor(log2("size")).alias("band"))
    # There is one band for each power of two.
    band_stats = (
        candidates_df.groupBy("band")
        .agg(
            ceil(count("*") / block_size).alias("blocks"),
            F.min("b.size").alias("smallest"),
            F.max(bit_count("b.mask")).alias("most_busy"),
        )
        .agg(map_from_entries(collect_list(struct("band", struct("*")))))
        .scalar()
    )
    block_id = pmod(xxhash64("b.item"), col("bands")[col("band")].blocks).alias("block")
    blocks = candidates_df.withColumn("bands", band_stats).groupBy("band", block_id)
    blocks = blocks.agg(collect_list("b").alias("partners"))

    lower_bounds_df = top_k_df.where(col("rank") == k).select("item", "similarity")
    lower_bound = coalesce_zero("similarity")
    size = col("a.size")
    max_shared = least(bit_count("a.mask"), "most_busy")
    queries_df = (
        eligible_df.join(lower_bounds_df, "item", "left")
        .select(
            _item_struct().alias("a"),
            "similarity",
            map_values(band_stats).alias("bands"),
        )
        .select("a", "similarity", inline("bands"))
        .where(
            max_shared / (size + greatest("smallest", max_shared) - max_shared)
            >= lower_bound
        )
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        .where((col("block") == 0) == is_first_pass)
        .groupBy(
            "band",
            "block",
            pmod(xxhash64("a.item"), lit(eligible_df.count() // block_size + 1)),
        )
        .agg(collect_list(struct("a", "similarity")).alias("seekers"))
    )
    # Block pairs are small but expensive, so Spark must not coalesce their partitions by size.
    num_partitions = get_shuffle_partitions(items_df.sparkSession)
    shared = col("shared")
    return (
        skew_safe_join(queries_df, blocks, ["band", "block"])
        .repartition(num_partitions, "band", "block", array_min("seekers.a.item"))
        .select(inline("seekers"), "partners")
        .select("a", "similarity", explode("partners").alias("b"))
        .select(
            "a.item", col("b.item").alias("neighbour"), "similarity", *_pair_stats()
        )
        .where(
            (shared >= min_shared) & (shared / (col("sizes") - shared) >= lower_bound)
        )
        .where(col("item") != col("neighbour"))
        .drop("similarity")
    )
