"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence, when

from reelspark.llm import minhash_dedup
from reelspark.llm.minhash_dedup import (
    MinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_text,
    documents,
    apply_random_edits,
    lower_words,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows


def brute_force_dedup(texts, threshold_percent):
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, min(len(words), 1)))
        }
        for words in (lower_words(as_text(text)) for text in texts)
    ]
    labels = list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 100 * len(set_a & set_b) >= threshold_percent * len(set_a | set_b):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), labels[n], labels[n] == n) for n in range(len(texts))
    ]


def build_edge_case_corpus():
    """Build near-threshold groups with and without their original, a chain and a shared passage."""
    texts = [generate_words("kept", 200)]
    for name in ("kept", "lost"):
        texts += [
            apply_random_edits(generate_words(name, 200), f"{name} {n}", 1 + n % 6)
            for n in range(70)
        ]
    texts += [
        generate_words("chain", 700)[start : start + 200] for start in range(0, 500, 12)
    ]
    texts += [
        generate_words("passage", 100) + generate_words(n, 2 + n // 2)
        for n in range(60)
    ]
    texts += [generate_words("edge", 104)[:length] for length in (104, 89, 76)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two three four",
        "É",
        "é",
        *texts[5:25],
    ]
    return random.Random(1).sample(texts, len(texts))


@pytest.mark.parametrize("method", [MinHash(85), MinHash(80, block_shingles=3000)])
def test_clusters_match_brute_force(spark, many_partitions, method):
    texts = build_edge_case_corpus()
    actual = cluster_near_duplicates(documents(spark, texts), method)
    assert rows(actual) == brute_force_dedup(texts, method.threshold_percent)


def test_clusters_variants_with_shared_edits_without_comparing_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(2)
    original = generate_words("crowd", 200)
    edit_pool = [(rng.randrange(200), word) for word in generate_words("edits", 500)]
    edit_lists = [rng.sample(edit_pool, 2 if n % 20 == 0 else 4) for n in range(500)]
    edit_lists += [[*edits[1:], rng.choice(edit_pool)] for edits in edit_lists[:100]]
    variants = [
        [dict(edits).get(pos, word) for pos, word in enumerate(original)]
        for edits in edit_lists
    ]
    texts = [original, *variants]
    pair_counts = []
    confirm_links = minhash_dedup._confirmed_links

    def confirm_links_spy(groups, *args):
        comparisons = groups.groupBy("group").agg(F.count("*") * count_if("is_probe"))
        pair_counts.extend(count for _, count in comparisons.collect())
        return confirm_links(groups, *args)

    monkeypatch.setattr(minhash_dedup, "_confirmed_links", confirm_links_spy)
    actual = cluster_near_duplicates(
        documents(spark, texts), MinHash(85, block_shingles=5000)
    )
    assert rows(actual) == brute_force_dedup(texts, 85)
    assert sum(pair_counts) < len(texts) ** 2 / 10


@pytest.mark.parametrize("shift", [100, 500, 1000])
def test_signatures_approximate_jaccard_similarity(shift):
    method = MinHash(bands=400)
    text = generate_words(1, 2004)
    texts = pa.array([" ".join(text[start : start + 1004]) for start in (0, shift)])
    sig_a, sig_b = method.signatures(*method.shingle_sets(texts))
    assert (sig_a == sig_b).mean() == pytest.approx(
        (1000 - shift) / (1000 + shift), abs=0.03
    )


def test_keeps_one_unmodified_row_per_cluster(spark):
    long_doc = generate_words(1, 200_000)
    short_doc = generate_words(2, 20)
    expected = [
        (-3, long_doc, None),
        (5, short_doc),
        (None, short_doc),
        (None, short_doc),
        (7, None),
        (8, ""),
    ]
    duplicates = [
        (2**62, apply_random_edits(long_doc, 1, 500)),
        (5, short_doc),
        (5, "a lesser text"),
        (6, short_doc),
    ]
    actual = drop_near_duplicates(
        with_conflicting_columns(documents(spark, expected + duplicates))
    )
    assert rows(actual) == rows(with_conflicting_columns(documents(spark, expected)))


def test_deduplicates_heavily_skewed_doc_id(spark):
    docs = documents(spark, [generate_words(n, 8) for n in range(3)])
    copy_id = explode(sequence(lit(1), when(col("doc_id") == 1, 120_000).otherwise(1)))
    assert rows(
        drop_near_duplicates(docs.withColumn("copy", copy_id).drop("copy"))
    ) == rows(docs)


def test_handles_empty_input(spark):
    assert rows(cluster_near_duplicates(documents(spark, []))) == []
