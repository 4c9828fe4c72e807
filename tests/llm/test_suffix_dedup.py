"""Test suffix sorting against Python's sort and exact substring dedup against brute force."""

import hashlib
import random
import re
from itertools import pairwise

import numpy as np
import pytest

from reelspark.llm.arrays import GOLDEN_RATIO_64
from reelspark.llm.queries import repeated_strings
from reelspark.llm.suffix_dedup import dedup_exact_strings
from reelspark.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_text,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_words,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import rows


def brute_force_dedup(texts, length):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        data = (as_text(text) or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (substring := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(substring)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, texts, length, **options):
    results = collect_by_id(
        dedup_exact_strings(documents(spark, texts), length, **options)
    )
    for doc_id, n_bytes, spans, retained_bytes in brute_force_dedup(
        dict(enumerate(texts)), length
    ):
        row = results[doc_id]
        assert [(span["start"], span["end"]) for span in row["spans"]] == spans
        assert (row["n_bytes"], row["kept"]) == (n_bytes, retained_bytes)


# With base 1 the hash is the sum of the bytes, which causes frequent collisions.
@pytest.mark.parametrize("base", [GOLDEN_RATIO_64, 1])
@pytest.mark.parametrize("depth", [1, 7, 100])
def test_suffixes_are_sorted_even_if_hashes_collide(monkeypatch, base, depth):
    if base == GOLDEN_RATIO_64:
        monkeypatch.delattr(np, "lexsort")
    rng = random.Random(depth)
    data = b"".join(
        rng.choices([b"\0", b"\xff", b"\0\xff" * 40, b"\0" * 90], [9, 9, 1, 1], k=900)
    )
    starts = np.arange(len(data) - depth + 1)
    order, group_offsets = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % 3, depth, base
    )
    keys = [(start % 3, data[start : start + depth]) for start in order]
    assert sorted(order) == starts.tolist() and keys == sorted(keys)
    assert [set(keys[a:b]) for a, b in pairwise(group_offsets)] == [
        {key} for key in sorted(set(keys))
    ]


@pytest.mark.parametrize("bucket_bytes", [1 << 19, 400])
def test_deduplicates_shared_passages_copies_and_periodic_texts(spark, bucket_bytes):
    passage = " ".join(generate_words("passage", 40))
    texts = [
        f"{as_text(generate_words(n, n % 9))} {passage[: 90 + n]}#{n}"
        for n in range(60)
    ]
    texts += [
        apply_random_edits(generate_words("copy", 150), n, n % 4) for n in range(30)
    ]
    texts += [
        "x" * 100,
        "y" * 101,
        "abc" * 34,
        "abc" * 34 + "a",
        passage[:150],
        passage[150:],
    ]
    assert_matches_brute_force(
        spark,
        [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, passage],
        100,
        bucket_bytes=bucket_bytes,
    )


@pytest.mark.parametrize(("length", "bucket_bytes"), [(1, 50), (12, 1 << 19), (12, 50)])
def test_random_texts_over_binary_alphabet_match_brute_force(
    spark, length, bucket_bytes
):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60)]
    assert_matches_brute_force(spark, texts, length, bucket_bytes=bucket_bytes)


def test_very_long_texts_match_brute_force(spark):
    long_doc = generate_words(1, 60_000)
    assert_matches_brute_force(
        spark,
        [
            long_doc + long_doc[500:9000],
            apply_random_edits(long_doc, 1, 200),
            "ab" * 100_000,
        ],
        100,
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_dedup(
            load_sample_texts(sample_dir), 100
        )
    ]
    assert rows(repeated_strings(spark, sample_dir)) == expected


def test_handles_edge_case_rows(spark):
    text = as_text(generate_words(1, 40))
    docs = documents(
        spark, [(2**62, text), (-1, text), (-1, text), (-1, None), (None, text)]
    )
    result = dedup_exact_strings(with_conflicting_columns(docs)).select(
        "doc_id", "kept"
    )
    assert rows(result) == [(None, text.encode()), (-1, text.encode()), (2**62, b"")]
    assert rows(dedup_exact_strings(documents(spark, []))) == []
