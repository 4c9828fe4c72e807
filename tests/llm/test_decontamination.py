"""Test greedy tiling against a brute-force reference, and leak detection on synthetic documents."""

import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelspark.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
    greedy_tiles,
)
from reelspark.llm.queries import benchmark_leaks
from reelspark.session import create_literal_df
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

ITEM = generate_words("item", 40)
SHORT_ITEM = generate_words("short", 6)
tokens = st.lists(st.integers(0, 2), max_size=25)


def benchmark(spark, items):
    return create_literal_df(
        spark, [(n, as_text(text)) for n, text in items], "item_id long, text string"
    )


@settings(deadline=None, database=None, max_examples=300)
@given(tokens, tokens, st.integers(1, 4))
def test_greedy_tiles_selects_longest_unused_matches_first(item, text, min_length):
    actual = greedy_tiles(
        np.array(item, np.uint64), np.array(text, np.uint64), min_length
    )
    item, text, expected = [*item, "end"], [*text, "other end"], []
    while True:
        matches = [
            (next(n for n in range(99) if item[a + n] != text[b + n]), -a, -b)
            for a in range(len(item))
            for b in range(len(text))
        ]
        length, a, b = map(abs, max(matches))
        if length < min_length:
            break
        expected.append((a, b, length))
        item[a : a + length], text[b : b + length] = ["used"] * length, [
            "taken"
        ] * length
    assert actual == expected


def test_greedy_tiles_is_fast_on_long_repetitive_text():
    item, text = (
        np.tile(np.array([1, 2], np.uint64), repeats) for repeats in (100, 250_000)
    )
    start_time = time.thread_time()
    assert greedy_tiles(item, text[1:], 4) == [(0, 1, 200)]
    assert time.thread_time() - start_time < 15


@pytest.mark.parametrize("block_bytes", [1 << 23, 200])
def test_detects_copied_reordered_and_edited_items(spark, block_bytes):
    scattered = [
        word
        for pos in range(35, -1, -5)
        for word in ITEM[pos : pos + 5] + generate_words(pos, 3)
    ]
    cases = [
        (ITEM, 40),
        (ITEM[25:] + ITEM[10:25] + ITEM[:10], 40),
        (scattered, 40),
        ([f"“{word.upper()}”," for word in ITEM], 40),
        (ITEM[:15] + ["other"] + ITEM[16:], 39),
        (ITEM[:20], 20),
        (SHORT_ITEM, 6),
        (ITEM[:8] * 5, 0),
        (ITEM[::-1], 0),
        (apply_random_edits(ITEM, 1, 25), 0),
        (SHORT_ITEM[:5], 0),
    ]
    texts = [
        generate_words(f"before {n}", 50) + passage + generate_words(n, 50)
        for n, (passage, _) in enumerate(cases)
    ]
    items = benchmark(
        spark, [(1, ITEM), (1, ITEM), (2, SHORT_ITEM), (3, None), (4, ""), (5, "a b")]
    )
    leaks = find_leaks(documents(spark, texts), items, block_bytes=block_bytes)
    expected = [
        (n, covered_words)
        for n, (_, covered_words) in enumerate(cases)
        if covered_words
    ]
    assert rows(leaks.select("doc_id", "covered_words")) == expected


def test_flags_sample_documents_with_long_ngram_overlap(spark, sample_dir):
    def get_ngrams(text, length):
        words = re.findall(r"[^\W_]+", text.lower())
        return {
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        }

    items = load_sample_texts(sample_dir, "benchmark").values()
    long_ngrams, short_ngrams = (
        set().union(*(get_ngrams(item, n) for item in items)) for n in (13, 6)
    )
    actual = collect_by_id(benchmark_leaks(spark, sample_dir))
    assert any(row["contaminated"] for row in actual.values())
    for doc_id, text in load_sample_texts(sample_dir).items():
        flagged = actual[doc_id]["contaminated"]
        assert (
            bool(get_ngrams(text, 13) & long_ngrams)
            <= flagged
            <= bool(get_ngrams(text, 6) & short_ngrams)
        )


def test_handles_edge_case_rows(spark):
    clean = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    contaminated = [
        (None, ITEM),
        (20, ITEM),
        (20, ITEM),
        (21, generate_words(1, 200_000) + ITEM),
    ]
    docs = with_conflicting_columns(documents(spark, clean + contaminated))
    leaks = find_leaks(
        docs, with_conflicting_columns(benchmark(spark, [(None, ITEM), (7, ITEM)]))
    )
    flagged = flag_contamination(docs, leaks).where("contaminated")
    assert rows(flagged) == [(doc_id, True, 2, 1.0, None) for doc_id, _ in contaminated]
    assert rows(drop_contaminated(docs, leaks)) == rows(
        with_conflicting_columns(documents(spark, clean))
    )
    assert rows(find_leaks(docs, benchmark(spark, []))) == []
    assert rows(find_leaks(documents(spark, []), benchmark(spark, [(1, ITEM)]))) == []
