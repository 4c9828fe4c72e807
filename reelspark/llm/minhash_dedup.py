"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

A document's signature holds its minimum shingle hash under each of many universal hash functions.
Documents that match on a full band share a bucket. Two documents in a bucket are linked if their
signatures are close enough and their exact Jaccard similarity meets the threshold. The links are
then clustered with the alternating large-star/small-star connected components algorithm.

These steps avoid materializing all pairs in a bucket, without missing any that could merge two
clusters:

1. Deduplicate documents with identical shingle sets, keeping the lowest id.
2. Compare each document with one leader, the most connected document in its buckets. This resolves
   a group of near-identical documents in linear time, regardless of its size.
3. In buckets that still span several clusters, prune documents with too many exclusive shingles.
   Split any remaining oversized group by the rare shingles that its links would require.
4. Compare documents outside the leader's cluster with the rest of their group, block by block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_xor,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelspark.llm.arrays import (
    to_binary_column,
    counts_to_offsets,
    to_list_column,
    to_byte_buffer,
    random_odd_integers,
    concat_ranges,
    mix64,
)
from reelspark.llm.corpus import (
    map_chunks,
    hint_shuffle_hash,
    store,
    deduplicate_by_doc_id,
)
from reelspark.llm.shingles import shingle_hashes, split_words
from reelspark.operators.components import connected_components
from reelspark.operators.hot_keys import split_hot
from reelspark.operators.joins import skew_safe_join, union_all

# A group is oversized if its probes exceed this many blocks. Neither constant affects the result.
_OVERSIZED_GROUP_BLOCKS = 4
# A shingle is rare in a group if it occurs in at most (group size / this divisor) members.
_RARE_SHINGLE_DIVISOR = 32


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH that links documents with a Jaccard similarity of at least `threshold_percent`.

    A pair with similarity s shares no bucket with probability (1 - s**band_size)**bands: by default
    2e-4 at 0.8, 2e-6 at 0.85 and 6e-10 at 0.9. `block_shingles` limits memory use per task and
    does not affect the result.
    """

    threshold_percent: int = 80
    shingle_words: int = 5
    bands: int = 28
    band_size: int = 6
    seed: int = 0
    block_shingles: int = 1_000_000

    @property
    def hashes(self) -> int:
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching signature values for a pair to be compared exactly.

        This is six standard deviations below the expected count for a pair at the threshold.
        """
        threshold = self.threshold_percent / 100
        return self.hashes * threshold - 6 * math.sqrt(
            self.hashes * threshold * (1 - threshold)
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingles as a flat array with per-text offsets."""
        words = split_words(pc.ascii_lower(texts))
        shingles, offsets = shingle_hashes(words, self.shingle_words, short_as_one=True)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return shingles[is_first[:-1]], counts_to_offsets(is_first)[offsets]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature row per shingle set using multiply-shift universal hashing."""
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        hashed = np.empty_like(shingles)
        min_hashes = np.zeros((len(non_empty), self.hashes), np.uint64)
        for column, multiplier in enumerate(
            random_odd_integers(self.hashes, self.seed)
        ):
            np.multiply(shingles, multiplier, out=hashed)
            min_hashes[non_empty, column] = np.minimum.reduceat(hashed, starts)
        return min_hashes >> 16

    def sketch(self, batch: pa.RecordBatch) -> tuple:
        """Return each document's id, shingle count, 128-bit set fingerprint and LSH buckets."""
        shingles, offsets = self.shingle_sets(batch["text"])
        banded = self.signatures(shingles, offsets) * random_odd_integers(
            self.hashes, self.seed + 1
        )
        buckets = mix64(banded).reshape(-1, self.band_size).sum(axis=1).view(np.int64)
        prefix_sums = np.zeros((2, len(shingles) + 1), np.uint64)
        np.cumsum([shingles, mix64(shingles)], axis=1, out=prefix_sums[:, 1:])
        row_indices = np.arange(len(offsets))
        fingerprints = to_binary_column(
            np.diff(prefix_sums[:, offsets]).T.ravel(), 2 * row_indices
        )
        doc_buckets = to_list_column(buckets, self.bands * row_indices)
        return batch["doc_id"], np.diff(offsets), fingerprints, doc_buckets

    def evidence(self, batch: pa.RecordBatch) -> tuple:
        """Return each document's id, signature (low byte of each value) and full shingle set."""
        shingles, offsets = self.shingle_sets(batch["text"])
        low_bytes = self.signatures(shingles, offsets).astype(np.uint8).ravel()
        signatures = to_binary_column(low_bytes, self.hashes * np.arange(len(offsets)))
        return batch["doc_id"], signatures, to_binary_column(shingles, offsets)

    def link_blocks(self, table: pa.Table) -> pa.Table:
        """Compare two blocks and return enough links between labels to connect all similar pairs."""
        block_ids = table["block"].to_numpy()
        labels = table["label"].to_numpy()
        probes = np.flatnonzero(block_ids == table["low"][0].as_py())
        targets = np.flatnonzero(block_ids == table["high"][0].as_py())
        signatures = to_byte_buffer(table["signature"])[0].reshape(len(table), -1)
        data, byte_offsets = to_byte_buffer(table["shingles"])
        encoded = pa.array(data.view(np.uint64)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = byte_offsets // 8
        sizes = np.diff(offsets)
        in_probe = np.zeros(len(encoded.dictionary), bool)
        clusters, links = labels.copy(), []
        for probe in probes:
            candidates = targets[clusters[targets] != clusters[probe]]
            n_matches = (signatures[candidates] == signatures[probe]).sum(
                axis=1, dtype=np.int32
            )
            candidates = candidates[n_matches >= self.least_agreement]
            if not len(candidates):
                continue
            probe_codes = codes[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_codes] = True
            hits = in_probe.take(
                codes[concat_ranges(offsets[candidates], sizes[candidates])]
            )
            in_probe[probe_codes] = False
            intersection = np.add.reduceat(
                hits, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union = sizes[probe] + sizes[candidates] - intersection
            similar = candidates[100 * intersection >= self.threshold_percent * union]
            matched_clusters, first_indices = np.unique(
                clusters[similar], return_index=True
            )
            links += [
                (labels[probe], label) for label in labels[similar[first_indices]]
            ]
            clusters[np.isin(clusters, matched_clusters)] = clusters[probe]
        return pa.table(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["probe", "target"]
        )


def cluster_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Assign each document to a cluster of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the lowest id in the cluster) and `kept`.

    Words are compared after ASCII lowercasing. A text shorter than one shingle counts as a single
    shingle, and a text that is null or has no words is never linked. Rows with the same id count
    as one document, as in `deduplicate_by_doc_id`. Rows with a null id are kept and never linked.
    Other columns are ignored, texts are never truncated, and empty input gives empty output.
    """
    texts = deduplicate_by_doc_id(docs)
    schema = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
    sketches = store(map_chunks(texts, "text", method.sketch, schema))
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    unique_docs = store(
        valid_sketches.groupBy("fingerprint", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"), any_value("buckets").alias("buckets")
        )
    )

    members = store(_shared_buckets(unique_docs))
    candidates = texts.join(
        hint_shuffle_hash(members.select("doc_id").distinct()), "doc_id"
    )
    schema = "doc_id long, signature binary, shingles binary"
    evidence = store(map_chunks(candidates, "text", method.evidence, schema))
    leader_links = store(_confirmed_links(_leader_groups(members), evidence, method))
    unresolved = store(_unresolved_groups(members, leader_links))
    pruned = store(_prune_by_shared_shingles(unresolved, evidence, method))
    remaining_links = _confirmed_links(
        _split_oversized_groups(pruned, evidence, method), evidence, method
    )
    components = connected_components(
        leader_links.union(remaining_links), "probe", "target"
    )

    clusters = unique_docs.join(
        components, unique_docs.doc_id == components.node, "left"
    ).select("fingerprint", coalesce("component", "doc_id").alias("lowest"))
    clustered = skew_safe_join(
        sketches.drop("buckets"), clusters, "fingerprint", "left"
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("lowest", "doc_id"))
    is_representative = component_id.eqNullSafe(col("doc_id"))
    return clustered.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return one row, with all its columns, per document kept by `cluster_near_duplicates`."""

    def deduplicate(df: DataFrame) -> DataFrame:
        rank = row_number().over(Window.partitionBy("doc_id").orderBy(desc("row.text")))
        return df.withColumn("rank", rank).where("rank = 1").drop("rank")

    representative_ids = (
        cluster_near_duplicates(docs, method).where("kept").select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    # Deduplicate hot keys before the join so that each task emits only one row per hot id.
    rows = split_hot(rows, "doc_id", lambda df: df, deduplicate)
    deduplicated = deduplicate(
        rows.join(hint_shuffle_hash(representative_ids), "doc_id")
    ).select("row.*")
    return deduplicated.union(docs.where("doc_id IS NULL"))


def _shared_buckets(unique_docs: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets; `reach` sums a document's bucket sizes."""
    members = unique_docs.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    bucket_sizes = members.groupBy("bucket").count().where("count > 1")
    shared = skew_safe_join(members, hint_shuffle_hash(bucket_sizes), "bucket")
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    return shared.select(
        "bucket", "doc_id", "n_shingles", total_bucket_size.alias("reach")
    )


def _leader_priority() -> Column:
    """Return a sort key that is highest for the member most likely to be the original text."""
    return struct(
        "reach", bitwise_not("doc_id").alias("earliness"), "doc_id", "n_shingles"
    )


def _leader_groups(members: DataFrame) -> DataFrame:
    """Build one group per leader, with the leader as the probe and its followers as targets."""
    leaders = members.groupBy("bucket").agg(F.max(_leader_priority()).alias("leader"))
    followers = (
        skew_safe_join(members, leaders, "bucket")
        .groupBy("doc_id", "n_shingles")
        .agg(F.max("leader").alias("leader"))
        .where("doc_id != leader.doc_id")
    )
    pair = array(
        struct("leader.doc_id", "leader.n_shingles", lit(True).alias("is_probe")),
        struct("doc_id", "n_shingles", lit(False).alias("is_probe")),
    )
    groups = followers.select(
        col("leader.doc_id").alias("group"), inline(pair)
    ).distinct()
    return store(groups.withColumn("label", col("doc_id")))


def _unresolved_groups(members: DataFrame, leader_links: DataFrame) -> DataFrame:
    """Merge buckets that still have multiple labels into groups keyed by their leader's label.

    Members with any other label are marked as probes.
    """
    labels = leader_links.select(
        col("target").alias("doc_id"), col("probe").alias("label")
    )
    labelled = members.join(labels, "doc_id", "left")
    labelled = labelled.withColumn("label", coalesce("label", "doc_id"))
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg(
            max_by("label", _leader_priority()).alias("group"),
            (F.min("label") < F.max("label")).alias("is_mixed"),
        )
        .where("is_mixed")
    )
    groups = skew_safe_join(labelled, mixed_buckets, "bucket").select(
        "group", "doc_id", "n_shingles", "label"
    )
    return groups.distinct().withColumn("is_probe", col("label") != col("group"))


def _prune_by_shared_shingles(
    groups: DataFrame, evidence: DataFrame, method: MinHash
) -> DataFrame:
    """Drop members that share too few shingles across all groups to have a link in their own."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> tuple:
        data, byte_offsets = to_byte_buffer(batch["shingles"])
        shingles, first_indices, doc_freqs = np.unique(
            data.view(np.int64), return_index=True, return_counts=True
        )
        first_doc_indices = (
            np.searchsorted(byte_offsets, 8 * first_indices, "right") - 1
        )
        return shingles, batch["doc_id"].take(first_doc_indices), doc_freqs

    shingle_sets = evidence.select("doc_id", "shingles").join(
        hint_shuffle_hash(groups), "doc_id", "left_semi"
    )
    partial_counts = map_chunks(
        shingle_sets,
        "shingles",
        count_doc_frequencies,
        "shingle long, doc_id long, holders long",
        size=1 << 23,
    )
    exclusive_counts = (
        partial_counts.groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders"))
        .where("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )
    return _prune_by_exclusive_shingles(groups, exclusive_counts, method)


def _prune_by_exclusive_shingles(
    groups: DataFrame, counts: DataFrame, method: MinHash
) -> DataFrame:
    """Keep members that could still meet the threshold with `own` of their shingles unmatched."""
    min_sizes = groups.groupBy("group").agg(F.min("n_shingles").alias("smallest"))
    member_stats = skew_safe_join(
        groups.join(counts, counts.drop("own").columns, "left"), min_sizes, "group"
    )
    n_exclusive = coalesce("own", lit(0))
    n_shared = col("n_shingles") - n_exclusive
    can_match = 100 * n_shared >= method.threshold_percent * (
        n_exclusive + greatest(n_shared, "smallest")
    )
    return member_stats.where(can_match).select(*groups.columns)


def _split_oversized_groups(
    groups: DataFrame, evidence: DataFrame, method: MinHash
) -> DataFrame:
    """Split each oversized group into smaller groups without losing any links.

    Members that share a rare shingle form a subgroup, identified by `circle`. Any other pair can
    only match on common shingles, so only members with enough of those stay in the original group.
    """
    probe_load = F.sum(when(col("is_probe"), col("n_shingles"))).alias("load")
    group_sizes = groups.groupBy("group").agg(count("*").alias("members"), probe_load)
    oversized = group_sizes.where(
        col("load") > _OVERSIZED_GROUP_BLOCKS * method.block_shingles
    )
    if oversized.isEmpty():
        return groups

    def explode_shingles(batch: pa.RecordBatch) -> tuple:
        data, byte_offsets = to_byte_buffer(batch["shingles"])
        indices = np.repeat(np.arange(len(batch)), np.diff(byte_offsets) // 8)
        return (
            batch["group"].take(indices),
            batch["doc_id"].take(indices),
            data.view(np.int64),
        )

    oversized = store(oversized)
    groups = store(_drop_subsumed_groups(groups, oversized))
    oversized_members = store(skew_safe_join(groups, oversized, "group", "left_semi"))
    shingle_sets = evidence.select("doc_id", "shingles").join(
        hint_shuffle_hash(oversized_members), "doc_id"
    )
    exploded = map_chunks(
        shingle_sets,
        "shingles",
        explode_shingles,
        "group long, doc_id long, shingle long",
    )
    # Shingles that occur in the same documents, such as those from one edit, share a subgroup.
    subgroup_id = bit_xor(xxhash64("group", "doc_id")).alias("circle")
    doc_freqs = exploded.groupBy("group", "shingle").agg(
        count("*").alias("holders"), subgroup_id
    )
    rare_shingles = skew_safe_join(doc_freqs, oversized, "group").where(
        f"{_RARE_SHINGLE_DIVISOR} * holders <= members"
    )
    memberships = store(
        skew_safe_join(exploded, hint_shuffle_hash(rare_shingles), ["group", "shingle"])
        .groupBy("group", "doc_id", "circle", "holders")
        .count()
    )

    rare_counts = memberships.groupBy("group", "doc_id").agg(
        F.sum("count").alias("own")
    )
    subgroups = oversized_members.join(
        memberships.where("holders > 1"), ["group", "doc_id"]
    )
    parts = [
        skew_safe_join(groups, oversized, "group", "left_anti"),
        _prune_by_exclusive_shingles(oversized_members, rare_counts, method),
        subgroups.withColumn("group", col("circle")).select(*groups.columns),
    ]
    return store(union_all(parts))


def _drop_subsumed_groups(groups: DataFrame, oversized: DataFrame) -> DataFrame:
    """Drop a group if a single other group is the largest oversized group of all its members."""
    largest = F.max(struct("members", "group"))["group"].alias("home")
    primary_groups = (
        skew_safe_join(groups, oversized, "group").groupBy("doc_id").agg(largest)
    )
    primary_group_id = coalesce("home", "group")
    subsumed = (
        groups.join(primary_groups, "doc_id", "left")
        .groupBy("group")
        .agg(
            F.min(primary_group_id).alias("lowest"),
            F.max(primary_group_id).alias("highest"),
        )
        .where((col("lowest") == col("highest")) & (col("lowest") != col("group")))
    )
    return skew_safe_join(groups, subsumed, "group", "left_anti")


def _confirmed_links(
    groups: DataFrame, evidence: DataFrame, method: MinHash
) -> DataFrame:
    """Compare each group's probes with all its members and return the links between labels.

    Each group is partitioned into probe and non-probe blocks, and a task compares two at a time.
    """
    is_probe = col("is_probe")
    probe_blocks = col("probe_blocks")

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("n_shingles")).otherwise(0))
            / method.block_shingles
        )

    group_stats = (
        groups.groupBy("group")
        .agg(
            count_blocks(is_probe).alias("probe_blocks"),
            count_blocks(~is_probe).alias("other_blocks"),
            count_if(is_probe).alias("probes"),
            (F.min("label") < F.max("label")).alias("is_mixed"),
        )
        .where("is_mixed")
    )
    n_blocks = when(is_probe, probe_blocks).otherwise(col("other_blocks"))
    block_index = pmod(xxhash64("doc_id"), n_blocks)
    n_partner_blocks = probe_blocks + when(is_probe, col("other_blocks")).otherwise(0)
    block_pairs = (
        evidence.join(
            hint_shuffle_hash(skew_safe_join(groups, group_stats, "group")), "doc_id"
        )
        .withColumn("block", block_index + when(is_probe, 0).otherwise(probe_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_partner_blocks - 1)))
        .where("probes > 1 OR block != partner")
        .select(
            *("group", "block", "label", "signature", "shingles"),
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
        )
    )

    def link_block_pair(table: pa.Table) -> pa.Table:
        return method.link_blocks(table)

    return block_pairs.groupBy("group", "low", "high").applyInArrow(
        link_block_pair, "probe long, target long"
    )
