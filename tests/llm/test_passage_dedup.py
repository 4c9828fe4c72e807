"""Test compact windows against a reference Cartesian tree and passage dedup against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelspark.llm import passage_dedup, shingle_holders
from reelspark.llm.arrays import counts_to_offsets
from reelspark.llm.passage_dedup import (
    CompactWindows,
    cartesian_windows,
    dedup_passages,
)
from reelspark.llm.queries import repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    lower_words,
    generate_words,
    load_sample_texts,
    with_conflicting_columns,
    words,
)
from tests.support import rows


def removed_words(row):
    return {
        i
        for passage in row["passages"]
        for i in range(passage["start"], passage["end"])
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 99), max_size=30, unique=True), max_size=4),
    st.integers(1, 8),
)
def test_windows_match_cartesian_tree_nodes_meeting_min_width(sequences, width):
    values = [value for sequence in sequences for value in sequence]
    offsets = counts_to_offsets(
        np.array([len(sequence) for sequence in sequences], int)
    )

    def build_nodes(row, start, end):
        if end - start < width:
            return []
        centre = min(range(start, end), key=values.__getitem__)
        node = (row, start, centre, end, 0)
        return [
            *build_nodes(row, start, centre),
            node,
            *build_nodes(row, centre + 1, end),
        ]

    expected = [
        node
        for row in range(len(sequences))
        for node in build_nodes(row, *offsets[row : row + 2])
    ]
    assert (
        list(zip(*cartesian_windows(np.array(values, int), offsets, width))) == expected
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 8))
def test_each_span_maps_to_one_window_even_with_tied_minima(values, width):
    windows = cartesian_windows(
        np.array(values, int), np.array([0, len(values)]), width
    )
    actual = [
        (i, values[centre])
        for _, start, centre, end, overhang in zip(*windows)
        for i in range(
            max(start, centre - width + 1), min(centre + overhang, end - width) + 1
        )
    ]
    assert actual == [
        (i, min(values[i : i + width])) for i in range(len(values) - width + 1)
    ]


def test_removes_only_exact_and_near_duplicate_passages(spark):
    exact = generate_words("exact", 50)
    near = generate_words("near", 200)
    bodies = [exact] * 60 + [near] + [apply_random_edits(near, n, 3) for n in range(40)]
    bodies += [
        exact[:49],
        apply_random_edits(near, 1, 70),
        exact + generate_words("gap", 300) + exact,
    ]
    texts = [
        generate_words(n, 3 * n) + body + generate_words(f"end {n}", 80)
        for n, body in enumerate(bodies)
    ]
    results = collect_by_id(dedup_passages(documents(spark, texts)))
    for doc_id in (0, 60, 101, 102):
        assert (
            results[doc_id]["text"] == " ".join(texts[doc_id])
            and not results[doc_id]["passages"]
        )
    for n in range(1, 60):
        assert words(results[n]["text"]) == generate_words(n, 3 * n) + generate_words(
            f"end {n}", 80
        )
        assert [tuple(passage.values()) for passage in results[n]["passages"]] == [
            (3 * n, 3 * n + 50, 0, 1.0)
        ]
    for n in range(61, 101):
        assert results[n]["n_removed"] >= 185
        assert removed_words(results[n]) <= set(range(3 * n, 3 * n + 200))
    assert results[103]["n_removed"] == 100


def test_detects_duplicate_despite_earlier_dissimilar_version(spark):
    original = generate_words(1, 400)
    dissimilar = [word if i % 20 else f"new{i}" for i, word in enumerate(original)]
    results = collect_by_id(
        dedup_passages(documents(spark, [original, dissimilar, dissimilar]))
    )
    assert [results[n]["n_removed"] for n in range(3)] == [0, 0, 400]


def test_sample_dedup_removes_all_exact_duplicates_and_only_similar_passages(
    spark, sample_dir
):
    results = collect_by_id(repeated_passages(spark, sample_dir))
    texts = {
        doc_id: lower_words(text)
        for doc_id, text in load_sample_texts(sample_dir).items()
    }

    def make_shingles(doc_words, width):
        return [
            tuple(doc_words[start : start + width])
            for start in range(len(doc_words) - width + 1)
        ]

    seen = set()
    for doc_id, doc_words in sorted(texts.items()):
        row, span_hashes = results[doc_id], list(
            map(hash, make_shingles(doc_words, 50))
        )
        repeated = {
            i + n
            for i, span_hash in enumerate(span_hashes)
            if span_hash in seen
            for n in range(50)
        }
        seen.update(span_hashes)
        removed = removed_words(row)
        assert repeated <= removed and row["n_removed"] == len(removed)
        assert lower_words(row["text"]) == [
            word for i, word in enumerate(doc_words) if i not in removed
        ]
        for start, end, source_id, similarity in (
            passage.values() for passage in row["passages"]
        ):
            shingles = set(make_shingles(doc_words[start:end], 5))
            assert source_id < doc_id and end - start >= 50
            assert (
                len(shingles & set(make_shingles(texts[source_id], 5))) / len(shingles)
                >= similarity
                >= 0.8
            )


def test_handles_edge_case_rows(spark):
    long_doc = generate_words(1, 150_000)
    edge_cases = [(10 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    records = [
        (-5, long_doc),
        (-5, long_doc),
        (2**62, long_doc[7:]),
        (None, long_doc[:60]),
        (None, None),
        *edge_cases,
    ]
    result = dedup_passages(with_conflicting_columns(documents(spark, records)))
    assert rows(result.select("doc_id", "n_removed", "text")) == [
        (None, 0, ""),
        (None, 0, " ".join(long_doc[:60])),
        (-5, 0, " ".join(long_doc)),
        *((doc_id, 0, text or "") for doc_id, text in edge_cases),
        (2**62, len(long_doc) - 7, ""),
    ]
    assert rows(dedup_passages(documents(spark, []))) == []


def test_removes_duplicates_of_periodic_texts(spark):
    texts = [generate_words(1, 60) * 5000, ["same"] * 100_000]
    results = collect_by_id(dedup_passages(documents(spark, texts * 2)))
    assert [results[n]["n_removed"] for n in range(4)] == [0, 0, 300_000, 100_000]


def test_detects_duplicates_despite_earlier_match_below_min_length(spark):
    texts = []
    for n in range(30):
        passage = generate_words(f"passage {n}", 51)
        texts.append(
            generate_words(f"before {n}", 50)
            + passage[:49]
            + generate_words(f"after {n}", 50)
        )
        texts += [generate_words(f"{n} {k}", 9 * k) + passage for k in range(3)]
    results = collect_by_id(dedup_passages(documents(spark, texts)))
    for n in range(0, len(texts), 4):
        assert [results[n + k]["n_removed"] for k in range(4)] == [0, 0, 51, 51]
        (last_passage,) = results[n + 3]["passages"]
        assert tuple(last_passage.values()) in [
            (18, 69, source_id, 1.0) for source_id in (n + 1, n + 2)
        ]


def test_detects_near_duplicates_when_all_shingles_are_frequent(spark):
    passages = [generate_words(f"passage {n}", 81) for n in range(20)]
    shingles = [passage[i : i + 5] for passage in passages for i in range(77)]
    texts = [
        (shingle + generate_words(f"between {n}", 1)) * 10
        for n, shingle in enumerate(shingles)
    ]
    n_filler_docs = len(texts)
    texts += passages + [
        [*passage[:40], "changed", *passage[41:]] for passage in passages
    ]
    results = collect_by_id(dedup_passages(documents(spark, texts)))
    assert [results[n]["n_removed"] for n in range(len(texts))] == [0] * (
        n_filler_docs + 20
    ) + [81] * 20


def test_no_shared_fifty_word_span_remains_when_all_shingles_are_frequent(spark):
    rng = random.Random(1)
    texts = [rng.choices("abc", k=rng.randint(40, 200)) for _ in range(120)]
    for text in texts[40:]:
        insert_pos = rng.randrange(len(text))
        text[insert_pos:insert_pos] = rng.choice(texts[20:40])[: rng.randint(45, 60)]
    results = collect_by_id(dedup_passages(documents(spark, texts)))
    doc_frequencies = Counter()
    for doc_id, text in enumerate(texts):
        removed = removed_words(results[doc_id])
        intact_starts = (
            i for i in range(len(text) - 49) if removed.isdisjoint(range(i, i + 50))
        )
        doc_frequencies.update({tuple(text[i : i + 50]) for i in intact_starts})
    assert set(doc_frequencies.values()) == {1}
    assert not any(results[doc_id]["passages"] for doc_id in range(40))


def template_versions(count, choices):
    """Generate versions of a synthetic 60-word template that vary at three positions."""
    rng = random.Random(choices)
    template = generate_words("template", 60)
    return [
        [
            f"{word}{rng.randrange(choices)}" if i in (15, 30, 45) else word
            for i, word in enumerate(template)
        ]
        for _ in range(count)
    ]


@pytest.mark.parametrize("choices", [5, 25])
def test_near_duplicate_template_versions_match_brute_force(spark, choices):
    versions = template_versions(400, choices)
    shingle_sets = [
        {tuple(version[i : i + 5]) for i in range(56)} for version in versions
    ]
    texts = [
        generate_words(n, n % 70) + version + generate_words(f"end {n}", n % 40)
        for n, version in enumerate(versions)
    ]
    results = collect_by_id(dedup_passages(documents(spark, texts)))
    mismatched_ids = []
    for n, shingles in enumerate(shingle_sets):
        is_duplicate = any(
            len(shingles & other) >= 0.8 * len(shingles | other)
            for other in shingle_sets[:n]
        )
        if removed_words(results[n]) != set(range(n % 70, n % 70 + 60 * is_duplicate)):
            mismatched_ids.append(n)
        for passage in results[n]["passages"]:
            other = shingle_sets[passage["source_id"]]
            assert passage["source_id"] < n and len(shingles & other) >= 0.8 * len(
                shingles | other
            )
    assert len(mismatched_ids) == 0


def test_block_size_does_not_affect_result(spark):
    docs = documents(spark, template_versions(200, 8))
    default_rows, small_block_rows = (
        rows(dedup_passages(docs, method).select("doc_id", "text"))
        for method in (CompactWindows(), CompactWindows(block_versions=7))
    )
    assert small_block_rows == default_rows


def test_detects_near_duplicates_of_every_version_in_one_document(spark):
    versions = template_versions(8, 1000)
    texts = [
        sum(versions, []),
        *(
            [*version[:15], f"new{n}", *version[16:]]
            for n, version in enumerate(versions)
        ),
    ]
    results = collect_by_id(dedup_passages(documents(spark, texts)))
    assert [results[n]["n_removed"] for n in range(9)] == [0] + [60] * 8


def test_large_near_duplicate_cluster_produces_few_candidate_groups(spark, monkeypatch):
    template = generate_words("crowd", 200)
    group_counts = []
    texts = [
        [*template[: n % 200], f"new{n}", *template[n % 200 + 1 :]] for n in range(700)
    ]
    original_search = passage_dedup._passages_of_other_versions

    def search_spy(regions, method):
        group_counts.extend(
            rows(regions.selectExpr("size(array_distinct(recurring.circle))"))
        )
        return original_search(regions, method)

    monkeypatch.setattr(passage_dedup, "_passages_of_other_versions", search_spy)
    monkeypatch.setattr(shingle_holders, "SHEET_SHINGLES", 2000)
    results = collect_by_id(dedup_passages(documents(spark, texts)))
    # The cluster's group, plus one shingle missing from the first copy and five from the last.
    assert len(group_counts) == 700 and max(group_counts) == (7,)
    assert results[0]["n_removed"] == 0 and all(
        results[n]["n_removed"] >= 194 for n in range(1, 700)
    )
