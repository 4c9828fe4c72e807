"""Document quality filtering with a rule cascade, using only built-in Spark functions.

Evaluation short-circuits at the first rule that rejects a document. Rules are ordered by their
rejections per unit of time, measured on a sample. The order affects performance and which rule is
reported, but never whether a document is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    inline_outer,
    java_method,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelspark.llm.corpus import WORD

WINDOW_WORDS = 5


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once; Spark would otherwise inline it at each use."""
    return transform(array(value), lambda x: func(x))[0]


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window (n-gram) that occurs more than once."""

    def window_at(start: Column) -> Column:
        return concat_ws(
            " ", *(get(words, start + offset) for offset in range(WINDOW_WORDS))
        )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def start_if_repeated(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_windows, index - 1)
            next_entry = get(sorted_windows, index + 1)
            is_repeated = (entry.window == prev_entry.window) | (
                entry.window == next_entry.window
            )
            return when(is_repeated, entry.start)

        return sort_array(array_compact(transform(sorted_windows, start_if_repeated)))

    def count_covered_words(starts: Column) -> Column:
        def count_until_next(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(WINDOW_WORDS))

        return aggregate(
            transform(starts, count_until_next), lit(0), lambda acc, n: acc + n
        )

    def count_from_windows(windows: Column) -> Column:
        indexed = transform(
            windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
        )
        starts = _evaluate_once(sort_array(indexed), find_repeated_starts)
        return when(
            _count_duplicates(windows) > 0, _evaluate_once(starts, count_covered_words)
        ).otherwise(0)

    windows = transform(sequence(lit(0), size(words) - WINDOW_WORDS), window_at)
    return when(
        size(words) > WINDOW_WORDS, _evaluate_once(windows, count_from_windows)
    ).otherwise(0)


# Metrics computed from a text and its words. Lines with no words are ignored.
METRICS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: regexp_count(text, lit("[#*$%&|<>]")),
    "n_capitals": lambda text, words: regexp_count(text, lit(r"\p{Lu}")),
    "n_non_letters": lambda text, words: regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
    "n_lines": lambda text, words: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _evaluate_once(
        _non_blank_lines(text), _count_duplicates
    ),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
}


@dataclass(frozen=True)
class Document:
    """Input to a rule: the `text`, its `words`, and any of `METRICS` via `doc[name]`."""

    text: Column
    words: Column
    known: Mapping[str, Column]

    def __getitem__(self, metric: str) -> Column:
        if metric in self.known:
            return self.known[metric]
        return METRICS[metric](self.text, self.words).cast("long")


Rules = Mapping[str, Callable[[Document], Column]]

# Each rule is a predicate that is true when the document should be rejected.
RULES: Rules = {
    "few_words": lambda doc: doc["n_words"] < 10,
    "repeated_windows": lambda doc: 100 * doc["n_repeat_words"] > 20 * doc["n_words"],
    "repeated_lines": lambda doc: _evaluate_once(
        doc["n_dup_lines"], lambda n_dups: (n_dups > 2) & (2 * n_dups > doc["n_lines"])
    ),
    "many_symbols": lambda doc: 100 * doc["n_symbols"] > 25 * doc["n_words"],
    "odd_word_length": lambda doc: _evaluate_once(
        doc["word_chars"],
        lambda chars: ~chars.between(2 * doc["n_words"], 20 * doc["n_words"]),
    ),
    "mostly_capitals": lambda doc: 2 * doc["n_capitals"] > doc["word_chars"],
    "few_letters": lambda doc: 100 * doc["n_non_letters"] > 60 * doc["word_chars"],
}


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejections and run time on the sampled documents that passed all earlier rules."""

    name: str
    documents: int
    rejected: int
    nanoseconds: int

    @property
    def rejections_per_cost(self) -> float:
        return self.rejected / max(self.nanoseconds, 1)


def estimate_rules(
    docs: DataFrame, rules: Rules = RULES, sample_rows: int = 2000, seed: int = 0
) -> list[RuleEstimate]:
    """Profile the rules on about `sample_rows` documents and return estimates in evaluation order.

    Each step greedily picks the rule with the most rejections per cost on the remaining documents,
    so documents rejected by an earlier rule are not counted again. Ties go to the cheaper rule.
    """
    text = coalesce("text", lit(""))
    n_rules = len(rules)

    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def profile_rules(words: Column) -> Column:
        """Return an array of alternating timestamps and rule results."""
        steps = [nano_time()]
        for predicate in rules.values():
            steps += [predicate(Document(text, words, {})).cast("long"), nano_time()]
        return array(*steps)

    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    profiled = (
        docs.select("text")
        .sample(fraction, seed)
        .select(_evaluate_once(_extract_words(text), profile_rules).alias("step"))
    )
    step = col("step")
    durations = [F.sum(step[2 * i + 2] - step[2 * i]) for i in range(n_rules)]
    # Collect one row per distinct combination of rule results in the sample.
    remaining = (
        profiled.groupBy(
            array(*(step[2 * i + 1] for i in range(n_rules))).alias("rejects")
        )
        .agg(count("*").alias("documents"), array(*durations).alias("times"))
        .collect()
    )
    rule_indices = {name: i for i, name in enumerate(rules)}
    ordered = []
    while rule_indices:
        estimates = [
            RuleEstimate(
                name,
                documents=sum(row.documents for row in remaining),
                rejected=sum(row.documents for row in remaining if row.rejects[i]),
                nanoseconds=sum(row.times[i] for row in remaining),
            )
            for name, i in rule_indices.items()
        ]
        ordered.append(
            max(estimates, key=lambda est: (est.rejections_per_cost, -est.nanoseconds))
        )
        best_index = rule_indices.pop(ordered[-1].name)
        remaining = [row for row in remaining if not row.rejects[best_index]]
    return ordered


def order_rules(
    docs: DataFrame, rules: Rules = RULES, sample_rows: int = 2000
) -> Rules:
    """Return the rules in the order chosen by `estimate_rules`."""
    return {
        est.name: rules[est.name] for est in estimate_rules(docs, rules, sample_rows)
    }


def apply_rule_cascade(
    text: Column, rules: Rules, report: Sequence[str] = ()
) -> Column:
    """Return a struct of the `report` metrics and `rejected_by` (first rejecting rule, or null)."""
    text = coalesce(text, lit(""))

    def evaluate(words: Column) -> Column:
        def build_result(values: Column) -> Column:
            doc = Document(
                text, words, {name: values[i] for i, name in enumerate(report)}
            )
            rejections = [
                when(predicate(doc), name) for name, predicate in rules.items()
            ]
            rejected_by = coalesce(*rejections, lit(None).cast("string"))
            return struct(
                *(doc[name].alias(name) for name in report),
                rejected_by.alias("rejected_by"),
            )

        return _evaluate_once(
            array(*(Document(text, words, {})[name] for name in report)), build_result
        )

    return _evaluate_once(_extract_words(text), evaluate)


def evaluate_documents(
    docs: DataFrame, rules: Rules = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Add the metrics in `report`, `rejected_by` and `kept` to every row.

    Null text is treated as empty, so it has too few words. Duplicate rows get the same result, a
    predicate that evaluates to null does not reject, and existing columns with the output names are
    replaced. Long texts are never truncated, and empty input returns no rows.
    """
    result = apply_rule_cascade(col("text"), order_rules(docs, rules), report)
    # Use a generator because, unlike a projection, it is not inlined into downstream filters.
    expanded = docs.drop(*report, "rejected_by").select(
        "*", inline_outer(array(result))
    )
    return expanded.withColumn("kept", col("rejected_by").isNull())


def filter_by_quality(docs: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as kept, with the input schema unchanged."""
    return docs.where(
        apply_rule_cascade(col("text"), order_rules(docs, rules)).rejected_by.isNull()
    )
