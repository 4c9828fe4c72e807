"""Test URL filter rules and character n-gram models. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest

from reelspark.llm.queries import URL_RULES, url_verdicts
from reelspark.llm.url_filter import UrlRule, filter_urls, fit_url_model, score_urls
from reelspark.session import create_literal_df
from tests.llm.support import collect_by_id, generate_words, with_conflicting_columns
from tests.support import records, rows

EXAMPLES_SCHEMA = "host string, path string, accepted boolean"
MATCHED_URLS = {
    "http://A.Example.NET/en/x?q=/de/": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "x://net/#y": ("net", "/", "net/", "block"),
    "://example.com/de/a://b\nc": (
        "example.com",
        "/de/a://b\nc",
        "example.com/de/",
        "block",
    ),
    "http://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
}
UNMATCHED_URLS = {
    "http://example.net": ("example.net", ""),
    "http://example.net?/en/": ("example.net", ""),
    "http://example.net:80/en/": ("example.net:80", "/en/"),
    "http://internet/": ("internet", "/"),
    "http://example.com/de": ("example.com", "/de"),
    f"http://a.com/{'b' * 200_000}": ("a.com", f"/{'b' * 200_000}"),
    "example.net/en/": ("", ""),
    "": ("", ""),
    None: ("", ""),
}


def pages(spark, urls):
    return create_literal_df(spark, enumerate(urls), "page_id long, url string")


def generate_labeled_urls(count, seed):
    rng = random.Random(seed)
    for name in generate_words(seed, count):
        accepted = rng.random() < 0.7
        topic = rng.choice(
            ["library", "news", "science"] if accepted else ["casino", "xxx", "pills"]
        )
        yield f"{topic}-{name}.example", f"/{rng.randrange(10**rng.randint(1, 9))}", accepted


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    pages_df = with_conflicting_columns(
        pages(spark, [*MATCHED_URLS, *UNMATCHED_URLS] * 2)
    )
    actual = [
        row
        for _, row in sorted(
            collect_by_id(filter_urls(pages_df, URL_RULES), "page_id").items()
        )
    ]
    expected = [
        *MATCHED_URLS.values(),
        *((*parts, None) for parts in UNMATCHED_URLS.values()),
    ] * 2
    for row, expected_row in zip(actual, expected, strict=True):
        assert (row["host"], row["path"], row["rule"], row["verdict"])[
            : len(expected_row)
        ] == expected_row
        assert row["verdict"] in ("allow", "block") and row["shard"] == "other"


@pytest.mark.parametrize("broadcast_grams", [500_000, 10, 0])
def test_scores_match_reference_interpolated_model(spark, broadcast_grams):
    examples_df = create_literal_df(
        spark, generate_labeled_urls(300, seed=1), EXAMPLES_SCHEMA
    ).repartition(3)
    training_rows = rows(
        examples_df.where("pmod(xxhash64(concat(host, path)), 5) != 0")
    )

    def iter_ngrams(url):
        symbols = [None] * 3 + list(url.encode()) + [None]
        for i in range(3, len(symbols)):
            yield [
                tuple(symbols[i - context_len : i]) for context_len in range(4)
            ], symbols[i]

    def log_likelihood(url, label):
        counts_by_context = defaultdict(Counter)
        for host, path, accepted in training_rows:
            for contexts, symbol in (
                iter_ngrams(host + path) if accepted == label else ()
            ):
                for context in contexts:
                    counts_by_context[context][symbol] += 1
        total = 0
        for contexts, symbol in iter_ngrams(url):
            probability = 1 / 257
            for counts in filter(None, map(counts_by_context.get, contexts)):
                backoff_weight = len(counts) + 200
                probability = (counts[symbol] + backoff_weight * probability) / (
                    counts.total() + backoff_weight
                )
            total += math.log(probability)
        return total / (len(url.encode()) + 1)

    test_urls = ["", "casino-é.example/1", "news.example/"]
    expected = [
        log_likelihood(url, True) - log_likelihood(url, False) for url in test_urls
    ]
    urls_df = create_literal_df(
        spark, [(url, None, None) for url in test_urls], EXAMPLES_SCHEMA
    )
    results = collect_by_id(
        score_urls(urls_df, fit_url_model(examples_df, order=3), broadcast_grams),
        "host",
    )
    assert [results[url]["score"] for url in test_urls] == pytest.approx(expected)


def test_join_and_broadcast_scoring_return_same_rows(spark):
    edge_cases = [
        (None, None, None),
        ("", "", True),
        ("long", "/".join(generate_words(3, 3000)), None),
    ]
    urls_df = create_literal_df(
        spark, [*generate_labeled_urls(200, seed=1), *edge_cases * 2], EXAMPLES_SCHEMA
    )
    urls_df, model = with_conflicting_columns(urls_df), fit_url_model(urls_df)
    joined_df, broadcast_df = (
        score_urls(urls_df, model, threshold) for threshold in (100, 500_000)
    )
    assert joined_df.columns == broadcast_df.columns == urls_df.columns
    assert rows(joined_df) == rows(broadcast_df)


@pytest.mark.parametrize("broadcast_grams", [500_000, 400])
def test_predictions_on_unseen_urls_are_accurate_and_calibrated(spark, broadcast_grams):
    rng = random.Random(0)
    noisy_examples = [
        (host, path, label != (rng.random() < 0.1))
        for host, path, label in generate_labeled_urls(4000, 1)
    ]
    model = fit_url_model(
        create_literal_df(spark, noisy_examples, EXAMPLES_SCHEMA),
        broadcast_grams=broadcast_grams,
    )
    holdout = list(generate_labeled_urls(500, seed=2))
    verdicts_df = filter_urls(
        pages(spark, [f"http://{host}{path}" for host, path, _ in holdout]), [], model
    )
    outcomes = [
        (row, holdout[page_id][2])
        for page_id, row in collect_by_id(verdicts_df, "page_id").items()
    ]
    assert sum((row["verdict"] == "allow") == label for row, label in outcomes) >= 450
    mean_true_class_prob = sum(
        abs(row["probability"] - (not label)) for row, label in outcomes
    ) / len(outcomes)
    assert 0.7 < mean_true_class_prob < 0.93


def test_only_rules_block_when_training_data_has_one_class(spark):
    urls = [f"http://site{n}.{'net' if n % 2 else 'org'}/" for n in range(40)]
    verdicts_df = filter_urls(pages(spark, urls), [UrlRule("net", "/", allow=False)])
    assert Counter(rows(verdicts_df.select("rule", "verdict"))) == {
        ("net/", "block"): 20,
        (None, "allow"): 20,
    }
    assert rows(filter_urls(pages(spark, []), URL_RULES)) == []


def test_every_sample_page_is_classified(spark, sample_dir):
    results = collect_by_id(url_verdicts(spark, sample_dir), "page_id")
    assert results.keys() == {page["page_id"] for page in records(sample_dir, "pages")}
    assert {row["verdict"] for row in results.values() if not row["rule"]} <= {
        "allow",
        "block",
    }
