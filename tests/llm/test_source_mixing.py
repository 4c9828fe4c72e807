"""Test source mixing targets, the schedule and the number of words sampled per document."""

from collections import Counter, defaultdict

import pytest

from reelspark.llm.queries import rotating_weights, source_mix
from reelspark.llm.source_mixing import capped_targets, mix_sources
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
    words,
)
from tests.support import records, rows

WEIGHTS = {"big": 1, "mid": 2, "tiny": 3, None: 1}


@pytest.fixture
def corpus():
    sources = (
        ["big"] * 300 + ["mid"] * 90 + ["tiny"] * 3 + [None] * 60 + ["unweighted"] * 9
    )
    return [
        (n, generate_words(n, 1 + n * 7 % 50), source)
        for n, source in enumerate(sources)
    ]


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    sizes = {"a": 1, "b": 10, "c": 89, "empty": 0}
    weights = {"a": 3, "b": 1, "c": 2, "empty": 9}
    assert capped_targets(sizes, weights, 100, 3) == {
        "a": 3,
        "b": 30,
        "c": 67,
        "empty": 0,
    }
    assert capped_targets(sizes, {"a": 1}, 100, 3) == {
        "a": 3,
        "b": 0,
        "c": 0,
        "empty": 0,
    }
    with pytest.raises(ValueError, match="negative"):
        capped_targets(sizes, {"a": -1}, 100, 3)


def test_schedule_maintains_target_weights_throughout(spark, corpus, many_partitions):
    mix = mix_sources(documents(spark, corpus), WEIGHTS, block_words=16)
    targets = dict(rows(mix.report().select("source", "target").distinct()))
    segments = rows(mix.schedule.select("slot", "place_in_slot", "source", "n_words"))
    words_by_slot = Counter()
    words_by_source = Counter()
    for slot, offset, source, n_words in segments:
        assert offset == words_by_slot[slot]
        words_by_slot[slot] += n_words
        words_by_source[source] += n_words
        progress = words_by_source.total() / sum(targets.values())
        assert all(
            abs(words_by_source[name] - progress * target) < 5 * 16
            for name, target in targets.items()
        )
    assert words_by_source == +Counter(
        {source: round(target) for source, target in targets.items()}
    )
    assert max(words_by_slot.values()) == 16 and sum(
        n < 16 for n in words_by_slot.values()
    ) <= len(WEIGHTS)

    read_offsets = defaultdict(int)
    for _, doc_id, epoch, start, n in rows(
        mix.schedule["slot", "doc_id", "epoch", "first_word", "n_words"]
    ):
        assert (
            start == read_offsets[doc_id, epoch]
            and start + n <= len(corpus[doc_id][1])
            and epoch < 3
        )
        read_offsets[doc_id, epoch] += n


def test_mix_depends_on_seed_but_not_partitioning(spark, corpus, configure):
    def collect_report(partitions, seed):
        configure({"spark.sql.shuffle.partitions": str(partitions)})
        return rows(
            mix_sources(
                documents(spark, corpus, partitions), WEIGHTS, seed=seed
            ).report()
        )

    assert (
        collect_report(1, seed=0)
        == collect_report(5, seed=0)
        != collect_report(5, seed=1)
    )


def test_sample_sources_reach_their_targets(spark, sample_dir):
    results = collect_by_id(source_mix(spark, sample_dir))
    docs = records(sample_dir, "documents")
    sizes, sampled_words = Counter(), Counter()
    for doc in docs:
        row = results[doc["doc_id"]]
        assert 0 <= row["taken"] <= 3 * row["size"] == 3 * len(words(doc["text"]))
        sizes[doc["source"]] += row["size"]
        sampled_words[doc["source"]] += row["taken"]
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted(sizes))}
    for doc in docs:
        row, source = results[doc["doc_id"]], doc["source"]
        assert (
            row["source_size"] == sizes[source]
            and abs(sampled_words[source] - row["target"]) <= 0.5
        )
        assert row["target"] == pytest.approx(
            sizes.total() * weights[source] / sum(weights.values())
        )


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (1, "a b", "Z"),
        (1, "a b", "Z"),
        (2, None, "a"),
        (3, "", "a"),
        (None, "c", "é"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*edge_cases, (4, "w " * 300_000, None)])
    )
    mix = mix_sources(docs, rotating_weights)
    assert rows(mix.report()) == [
        (None, "é", 1, 1, 3.0, 3),
        *[(1, "Z", 2, 4, 12.0, 6)] * 2,
        (2, "a", 0, 0, 0.0, 0),
        (3, "a", 0, 0, 0.0, 0),
        (4, None, 300_000, 300_000, 299_990.0, 299_990),
    ]
    mixed_rows = rows(mix.documents())
    assert Counter(row[0] for row in mixed_rows) == {None: 3, 1: 6, 4: 1} and set(
        mixed_rows
    ) < set(rows(docs))


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    mix = mix_sources(documents(spark, texts), rotating_weights)
    assert rows(mix.report()) == [(n, "web", 0, 0, 0.0, 0) for n in range(len(texts))]
    assert rows(mix.documents()) == []
