"""Rule-based URL filtering with a character n-gram classifier as the fallback.

One variable-order Markov model is trained on accepted URLs and another on rejected URLs. A URL's
score is its per-character log-likelihood ratio. A logistic regression fitted on a holdout set
calibrates the score into the probability that the URL is acceptable.

The models are stored as a table of all observed n-grams, which grows with the training data.
Scoring broadcasts the most frequent n-grams and joins the rest, which avoids hot join keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    exp,
    explode,
    lit,
    log,
    octet_length,
    pmod,
    regexp_extract,
    rint,
    sha2,
    shiftright,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from reelspark.llm.arrays import (
    counts_to_offsets,
    find_sorted,
    to_byte_buffer,
    concat_ranges,
)
from reelspark.llm.corpus import (
    CHUNK_BYTES,
    iter_chunks,
    map_chunks,
    hint_shuffle_hash,
    share,
    store,
)
from reelspark.operators.joins import skew_safe_join

# A symbol is a byte value plus one, or zero for padding. Six plus a length marker fit in a long.
_SYMBOL_BITS = 9
_NUM_SYMBOLS = 257
_MAX_ORDER = 5
_BACKOFF_WEIGHT = 200
# One in this many addresses is held out for calibration.
_HOLDOUT_MODULUS = 5
# Log-ratios are quantized to this step so that their sum is independent of summation order.
_LOG_RATIO_STEP = 2.0**-32
# Maximum number of n-grams to broadcast, at 16 bytes each.
MAX_BROADCAST_NGRAMS = 2_000_000


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the paths that start with `path` on `host` and all its subdomains."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """The two character n-gram models and the linear calibration from score to log-odds.

    `counts` holds the frequency of each `gram` (a symbol with up to `order` preceding symbols) in
    `accepted` and `rejected` addresses.
    """

    counts: DataFrame
    order: int
    slope: float = 0.0
    intercept: float = 0.0


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add `host`, `path`, the longest `rule` matching `url`, and that rule's `accepted` flag.

    `rule` and `accepted` are null if no rule matches. Block rules take precedence over allow rules
    of equal length. `host` and `path` are empty if the URL is null or has no `://`.
    """

    def extract_url_part(group: int) -> Column:
        return regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)

    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.allow).alias("accepted")),
        )
        for rule in sorted(rules, key=lambda rule: (-len(rule.name), rule.allow))
    ]
    best = coalesce(*matches, lit(None).cast("struct<rule: string, accepted: boolean>"))
    url_parts = {
        "host": translate(extract_url_part(1), ascii_uppercase, ascii_lowercase),
        "path": extract_url_part(2),
    }
    return pages.withColumns(url_parts).withColumns(
        {"rule": best.rule, "accepted": best.accepted}
    )


def fit_url_model(
    examples: DataFrame, order: int = 4, broadcast_grams: int = MAX_BROADCAST_NGRAMS
) -> UrlModel:
    """Fit a model on the `host` and `path` of all rows with a non-null `accepted` label.

    Contexts are up to `order` bytes long and are not pruned. If either class is missing, the model
    always predicts a probability of 0.5. See `score_urls` for `broadcast_grams`.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 0 to {_MAX_ORDER}")
    labelled = examples.where("accepted IS NOT NULL").select("host", "path", "accepted")
    is_holdout = pmod(xxhash64(_address()), lit(_HOLDOUT_MODULUS)) == 0

    def count_ngrams(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        ngrams, offsets = _extract_ngrams(chunk["address"], order)
        is_accepted = np.repeat(
            chunk["accepted"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        unique_ngrams, inverse, totals = np.unique(
            ngrams, return_inverse=True, return_counts=True
        )
        accepted_counts = np.bincount(
            inverse[is_accepted], minlength=len(unique_ngrams)
        )
        return unique_ngrams, accepted_counts, totals - accepted_counts

    train_df = labelled.where(~is_holdout).select(
        _address().alias("address"), "accepted"
    )
    counts = store(
        map_chunks(
            train_df, "address", count_ngrams, "gram long, accepted long, rejected long"
        )
        .withColumn("gram", explode(_ngram_suffixes(order)))
        .groupBy("gram")
        .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    )
    model = UrlModel(counts, order)
    if not all(counts.agg(F.sum("accepted"), F.sum("rejected")).first()):
        return model
    scored = score_urls(labelled.where(is_holdout), model, broadcast_grams)
    # Safe to collect: smoothing bounds the scores, and therefore the number of bins.
    bins = scored.groupBy(F.round("score", 2), "accepted").count().collect()
    slope, intercept = _fit_logistic_regression(
        np.array(sorted(bins), float).reshape(-1, 3)
    )
    return replace(model, slope=slope, intercept=intercept)


def score_urls(
    urls: DataFrame, model: UrlModel, broadcast_grams: int = MAX_BROADCAST_NGRAMS
) -> DataFrame:
    """Add `score`, the accepted/rejected log-likelihood ratio of `host` + `path` in nats per byte.

    `broadcast_grams` caps the number of broadcast n-grams to limit task memory and does not affect
    the result. Input rows are shuffled only if their distinct n-gram count exceeds it.
    """
    order = model.order

    def count_ngrams(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            _extract_ngrams(chunk["address"], order)[0], return_counts=True
        )

    addresses = urls.select(_address().alias("address"))
    counts = map_chunks(addresses, "address", count_ngrams, "gram long, seen long")
    log_ratios = store(
        _with_log_ratios(
            store(counts.groupBy("gram").agg(F.sum("seen").alias("seen"))), model
        )
    )

    # Select n-grams to broadcast by the bit length of their frequency, giving at most 63 tiers.
    bit_length = F.length(F.bin("seen"))
    tiers = dict(sorted(log_ratios.groupBy(bit_length).count().collect(), reverse=True))
    broadcast_tiers = [
        tier
        for tier, n in zip(tiers, accumulate(tiers.values()))
        if n <= broadcast_grams
    ]
    lookup = (
        log_ratios.where(bit_length.isin(broadcast_tiers))
        .select("gram", "gain")
        .toArrow()
        .sort_by("gram")
    )
    frequent_ngrams = share(
        urls.sparkSession, [column.to_numpy() for column in lookup.columns]
    )

    frequent_score = _frequent_ngram_score(frequent_ngrams, order)
    n_symbols = octet_length(_address()) + 1
    if len(broadcast_tiers) == len(tiers):
        return urls.withColumn("score", frequent_score / n_symbols)
    rare_scores = _rare_ngram_scores(
        addresses,
        log_ratios.where(~bit_length.isin(broadcast_tiers)),
        frequent_ngrams,
        order,
    )
    keyed = urls.withColumn("_address", sha2(_address(), 256))
    joined = skew_safe_join(
        keyed,
        hint_shuffle_hash(rare_scores.toDF("_address", "_gain")),
        "_address",
        "left",
    )
    score = (frequent_score + coalesce("_gain", lit(0.0))) / n_symbols
    return joined.withColumn("score", score).drop("_address", "_gain")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return all rows with `host`, `path`, `rule`, `score`, `probability` and `verdict` added.

    The verdict (allow or block) comes from the matching rule, falling back to the model. If no
    model is given, one is fitted on the URLs labelled by the rules. Null or malformed URLs are
    scored as an empty address, and duplicate rows get the same verdict. Existing columns with the
    output names are overwritten, and `accepted` is dropped. URLs are never truncated, and an empty
    input returns no rows.
    """
    labelled = apply_rules(pages, rules)
    model = model or fit_url_model(labelled)
    log_odds = col("score") * model.slope + model.intercept
    is_allowed = coalesce("accepted", col("probability") >= min_probability)
    return (
        score_urls(labelled, model)
        .withColumn("probability", 1 / (1 + exp(-log_odds)))
        .withColumn("verdict", when(is_allowed, "allow").otherwise("block"))
        .drop("accepted")
    )


def _address() -> Column:
    return concat_ws("", "host", "path")


def _extract_ngrams(addresses: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return bit-packed n-grams and the offsets delimiting each address.

    Each symbol, including the end-of-address marker, is packed with the `order` symbols before it.
    """
    data, offsets = to_byte_buffer(addresses)
    lengths = np.diff(offsets)
    padded_offsets = counts_to_offsets(order + lengths + 1)
    symbols = np.zeros(padded_offsets[-1], np.int64)
    symbols[concat_ranges(padded_offsets[:-1] + order, lengths)] = (
        data.astype(np.int64) + 1
    )
    positions = concat_ranges(padded_offsets[:-1] + order, lengths + 1)
    ngrams = np.ones(len(positions), np.int64)
    for lag in range(order, -1, -1):
        ngrams = ngrams << _SYMBOL_BITS | symbols[positions - lag]
    return ngrams, counts_to_offsets(lengths + 1)


def _ngram_suffixes(order: int) -> Column:
    """Return the suffixes of `gram` with 0 to `order` context symbols. Longer ones sort later."""
    length_markers = [1 << _SYMBOL_BITS * length for length in range(1, order + 2)]
    return array(*(col("gram") % marker + marker for marker in length_markers))


def _with_log_ratios(ngrams: DataFrame, model: UrlModel) -> DataFrame:
    """Add `gain`, the log-probability ratio of the last symbol, to rows of `gram` and `seen`.

    Uses Witten-Bell smoothing: each context has a discounted probability (`own`) and a backoff
    weight (`lends`) for the next shorter context. Backoff gets `_BACKOFF_WEIGHT` extra
    pseudo-counts, so ids and random strings seen only once or twice barely affect a URL's score.
    """
    labels = ("accepted", "rejected")
    context = shiftright("gram", _SYMBOL_BITS)
    context_stats = model.counts.groupBy(context.alias("context")).agg(
        *(F.sum(label).alias(f"{label}_total") for label in labels),
        *(count_if(col(label) > 0).alias(f"{label}_kinds") for label in labels),
    )

    def build_terms(label: str) -> Column:
        backoff_count = col(f"{label}_kinds") + _BACKOFF_WEIGHT
        total = col(f"{label}_total") + backoff_count
        return struct(
            (col(label) / total).alias("own"), (backoff_count / total).alias("lends")
        )

    def interpolate(label: str) -> Column:
        uniform = lit(1 / _NUM_SYMBOLS)
        return aggregate(
            f"steps.{label}", uniform, lambda acc, x: x.own + x.lends * acc
        )

    suffixes = ngrams.select(
        col("gram").alias("longest"),
        "seen",
        explode(_ngram_suffixes(model.order)).alias("gram"),
    )
    smoothing_terms = (
        suffixes.select("gram")
        .distinct()
        .join(hint_shuffle_hash(model.counts), "gram", "left")
        .withColumn("context", context)
        .join(hint_shuffle_hash(context_stats), "context", "left")
        .fillna(0)
        .select("gram", *(build_terms(label).alias(label) for label in labels))
    )
    log_ratio = (
        rint(log(interpolate("accepted") / interpolate("rejected")) / _LOG_RATIO_STEP)
        * _LOG_RATIO_STEP
    )
    return (
        skew_safe_join(suffixes, hint_shuffle_hash(smoothing_terms), "gram")
        .groupBy("longest", "seen")
        .agg(sort_array(collect_list(struct("gram", *labels))).alias("steps"))
        .select(col("longest").alias("gram"), "seen", log_ratio.alias("gain"))
    )


def _frequent_ngram_score(frequent_ngrams: Broadcast, order: int) -> Column:
    """Sum the log-ratios of the broadcast n-grams in each row's address."""

    @arrow_udf("double")
    def sum_log_ratios(addresses: pa.Array) -> pa.Array:
        (lookup_ngrams, lookup_log_ratios), sums = frequent_ngrams.value, [np.empty(0)]
        for chunk in iter_chunks(
            pa.record_batch({"address": addresses}), "address", CHUNK_BYTES
        ):
            ngrams, offsets = _extract_ngrams(chunk["address"], order)
            found, positions = find_sorted(lookup_ngrams, ngrams)
            log_ratios = np.zeros(len(ngrams))
            log_ratios[found] = lookup_log_ratios[positions]
            sums.append(np.add.reduceat(log_ratios, offsets[:-1]))
        return pa.array(np.concatenate(sums))

    return sum_log_ratios(_address())


def _rare_ngram_scores(
    addresses: DataFrame, log_ratios: DataFrame, frequent_ngrams: Broadcast, order: int
) -> DataFrame:
    """Sum the log-ratios of non-broadcast n-grams, keyed by the SHA-256 of each address.

    Addresses with no such n-grams are omitted.
    """

    def extract_rare_ngrams(chunk: pa.RecordBatch) -> tuple:
        ngrams, offsets = _extract_ngrams(chunk["address"], order)
        rare_idx = np.delete(
            np.arange(len(ngrams)), find_sorted(frequent_ngrams.value[0], ngrams)[0]
        )
        return (
            chunk["key"].take(np.searchsorted(offsets, rare_idx, "right") - 1),
            ngrams[rare_idx],
        )

    keyed = addresses.distinct().withColumn("key", sha2("address", 256))
    rare_ngrams = map_chunks(
        keyed, "address", extract_rare_ngrams, "key string, gram long"
    )
    return (
        skew_safe_join(rare_ngrams, hint_shuffle_hash(log_ratios), "gram")
        .groupBy("key")
        .sum("gain")
    )


def _fit_logistic_regression(bins: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept to (score, accepted, count) rows with balanced class weights.

    A prior centred on the uncalibrated likelihood ratio keeps the coefficients finite when the
    classes are separable.
    """
    scores, labels, counts = bins.T
    prior = coef = np.array([1.0, 0.0])
    class_counts = np.array([counts @ (1 - labels), counts @ labels])
    if not class_counts.all():
        return tuple(prior.tolist())
    weights = counts * class_counts.min() / class_counts[labels.astype(int)]
    features = np.column_stack([scores, np.ones(len(scores))])

    def loss(coef: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * (features @ coef))
        return weights @ log_losses + (coef - prior) @ (coef - prior) / 2

    for _ in range(50):
        probs = (1 + np.tanh(features @ coef / 2)) / 2
        gradient = features.T @ (weights * (probs - labels)) + coef - prior
        hessian = features.T * (weights * probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coef = min((coef - step / 2**halvings for halvings in range(8)), key=loss)
    return tuple(coef.tolist())
