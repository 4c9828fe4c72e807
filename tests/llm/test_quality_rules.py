"""Test quality metrics against a Python reference, plus rule ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, raise_error

from reelspark.llm.quality_rules import (
    RULES,
    apply_rule_cascade,
    estimate_rules,
    evaluate_documents,
    filter_by_quality,
)
from reelspark.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    load_sample_texts,
    with_conflicting_columns,
    words,
)
from tests.support import records, rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_metrics(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(doc_words[start : start + 5]) for start in range(len(doc_words) - 4)
    ]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_for_edge_case_random_and_long_texts(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        " ".join(generate_words(1, 100_000) + generate_words(1, 7))
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "A\n", "#\r\n"], k=rng.randrange(60)))
        for _ in range(200)
    ]
    results = collect_by_id(
        evaluate_documents(
            with_conflicting_columns(documents(spark, texts)), report=METRIC_COLUMNS
        )
    )
    for doc_id, text in enumerate(texts):
        assert tuple(
            results[doc_id][name] for name in METRIC_COLUMNS
        ) == compute_expected_metrics(text)


def test_sample_metrics_match_reference_and_verdicts_match_labels(
    spark, sample_dir, capsys
):
    verdicts_df = quality_verdicts(spark, sample_dir)
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    results = collect_by_id(verdicts_df)
    for doc_id, text in load_sample_texts(sample_dir).items():
        row, expected = results[doc_id], compute_expected_metrics(text)
        assert tuple(row[name] for name in METRIC_COLUMNS) == expected
        assert row["base_failed"] == (expected[0] < 10 or 5 * expected[4] > expected[0])
        assert not (row["base_failed"] and row["kept"])
    labeled = [
        (results[row["doc_id"]], row["quality"])
        for row in records(sample_dir, "labels")
    ]
    matches = [
        row["kept"] == bool(label) for row, label in labeled if not row["base_failed"]
    ]
    assert sum(matches) >= 0.99 * len(matches)


def test_each_rule_rejects_violating_text(spark):
    clean = generate_words(1, 60)
    texts = {
        None: clean,
        "few_words": clean[:9],
        "repeated_windows": clean + clean[:10],
        "repeated_lines": " ".join(clean) + "\nmore" * 4,
        "many_symbols": [f"{word}#" for word in clean],
        "odd_word_length": [word * 8 for word in clean],
        "mostly_capitals": [word.upper() for word in clean],
        "few_letters": [str(7919 * n) for n in range(60)],
    }
    verdicts_df = documents(spark, texts.values()).select(
        "doc_id", apply_rule_cascade(col("text"), RULES).rejected_by
    )
    assert rows(verdicts_df) == list(enumerate(texts))


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = {
        "few_words": RULES["few_words"],
        "explodes": lambda doc: raise_error(doc.text).isNull(),
    }
    verdicts_df = documents(spark, ["short", None]).select(
        apply_rule_cascade(col("text"), rules).rejected_by
    )
    assert rows(verdicts_df) == [("few_words",)] * 2


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def make_expensive(doc, condition):
        return (doc["n_repeat_words"] >= 0) & condition

    rules = {
        "never": lambda doc: make_expensive(doc, doc.text == "none"),
        "same_but_slow": lambda doc: make_expensive(doc, doc.text.startswith("0")),
        "others_but_slow": lambda doc: make_expensive(doc, doc.text.startswith("1")),
        "cheap": lambda doc: doc.text.startswith("0"),
    }
    docs = documents(
        spark,
        [["0012"[n % 4], *generate_words(n, 1000) * 2] for n in range(200)],
        partitions=1,
    )
    first, second, *rest = estimate_rules(docs, rules)
    assert (first.name, first.documents, first.rejected) == ("cheap", 200, 100)
    assert (second.name, second.documents, second.rejected) == (
        "others_but_slow",
        100,
        50,
    )
    assert [estimate.rejected for estimate in rest] == [0, 0]


def test_filter_leaves_valid_rows_unchanged(spark):
    valid_rows = [
        (1, generate_words(1, 30)),
        (1, generate_words(1, 30)),
        (None, generate_words(2, 30), None),
    ]
    docs = with_conflicting_columns(documents(spark, [*valid_rows, (3, None), (4, "")]))
    assert rows(filter_by_quality(docs)) == rows(
        with_conflicting_columns(documents(spark, valid_rows))
    )
    assert rows(evaluate_documents(documents(spark, []))) == []
