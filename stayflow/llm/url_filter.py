"""Classify URLs with allow/block rules, falling back to a model trained on the rule-labelled URLs.

One character-level variable-order Markov model is trained on accepted URLs and another on rejected URLs.
The difference of their per-character log-likelihoods is converted to a probability by a logistic function
fitted on held-out labelled URLs (Platt scaling).
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from stayflow.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    segment_sums,
    sigmoid,
)
from stayflow.llm.frames import (
    TEXT_BATCH_BYTES,
    Batches,
    checkpoint,
    map_batches,
    make_text_udf,
)
from stayflow.llm.texts import Texts

# A symbol is a UTF-8 byte value plus one, or one of these two sentinels. N-grams are bit-packed into an integer.
BEGIN, END = 257, 258
SYMBOL_BITS = 9
CALIBRATION_MODULUS = 5
# Pseudo-count added to each context's backoff mass, so that ids and other random URL parts don't drive the score.
PRIOR_COUNT = 20


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError("a verdict is allow or block")

    @property
    def name(self) -> str:
        return self.host + self.path


class MarkovModel:
    """Character-level variable-order Markov model with interpolated Witten-Bell smoothing.

    The probability mass of pruned n-grams backs off to the next shorter context, so probabilities sum to 1.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_indices = np.argsort(ngrams)
        self._ngrams = ngrams[sort_indices]
        self._counts = counts[sort_indices]
        self._order = order
        is_predicted = self._ngrams != BEGIN
        contexts = self._ngrams[is_predicted] >> SYMBOL_BITS
        run_offsets = find_run_offsets(contexts)
        self._contexts, retained_counts = contexts[run_offsets[:-1]], segment_sums(
            self._counts[is_predicted], run_offsets
        )
        context_counts = np.maximum(
            lookup_sorted(self._ngrams, self._counts, self._contexts), retained_counts
        )
        self._weights = context_counts + np.diff(run_offsets) + PRIOR_COUNT
        self._escapes = self._weights - retained_counts

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the probability of each byte in ``texts`` and of each end-of-text symbol."""
        probabilities = np.full(len(texts.data) + len(texts), 1 / 257)
        for ngrams, is_valid in _ngrams(texts, self._order):
            unique_ngrams, inverse = np.unique(ngrams[is_valid], return_inverse=True)
            count = lookup_sorted(self._ngrams, self._counts, unique_ngrams)
            escape = lookup_sorted(
                self._contexts, self._escapes, unique_ngrams >> SYMBOL_BITS, 1
            )
            weight = lookup_sorted(
                self._contexts, self._weights, unique_ngrams >> SYMBOL_BITS, 1
            )
            probabilities[is_valid] = (count / weight)[inverse] + (escape / weight)[
                inverse
            ] * probabilities[is_valid]
        return probabilities


@dataclass(frozen=True)
class UrlModel:
    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 1.0
    intercept: float = 0.0

    def log_ratios(self, texts: Texts) -> np.ndarray:
        """Return each URL's log-likelihood ratio of rejected to accepted, in nats per character."""
        lengths = np.diff(texts.offsets) + 1
        ratios = np.log(
            self.rejected.probabilities(texts) / self.accepted.probabilities(texts)
        )
        return segment_sums(ratios, lengths_to_offsets(lengths)) / lengths


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], threshold: float = 0.5
) -> DataFrame:
    """Add a ``verdict``: the matching rule's, otherwise ``block`` if the model's probability exceeds ``threshold``.

    The model is trained on the rows that match a rule. The columns from ``apply_url_rules`` and ``with_url_scores``
    are also added. No rows are dropped, identical URLs get the same verdict, and a null URL is treated as empty.
    """
    labelled_df = apply_url_rules(pages, rules)
    model = fit_url_model(
        labelled_df.select("url", (col("verdict") == "block").alias("rejected"))
    )
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return with_url_scores(labelled_df, model).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``, and add the longest matching ``rule`` and its ``verdict``, or nulls.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path runs from
    there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Ties between rules of
    equal length are broken by their order in ``rules``.
    """
    host, path = (
        coalesce(regexp_extract("url", "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = pages.withColumns({"host": host, "path": path})
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            lit([rule.name, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return parsed_df.withColumns(
        {"rule": longest_match[0], "verdict": longest_match[1]}
    )


def fit_url_model(
    labelled_df: DataFrame, order: int = 5, min_frequency: float = 5e-6
) -> UrlModel:
    """Fit a model on ``url`` and ``rejected``, split by URL hash into 80% training and 20% calibration data.

    Contexts have up to ``order`` characters. Each Markov model prunes n-grams whose count per character is below
    ``min_frequency``, so it keeps long contexts only where there is enough data and never has more than
    ``(order + 1) / min_frequency`` entries to broadcast. Rows with a null label are ignored; duplicates all count.
    With only one class, all URLs are biased towards that class; with no labels, the probability is 0.5.
    """
    if not 0 <= order < 63 // SYMBOL_BITS or min_frequency <= 0:
        raise ValueError("need 0 <= order <= 6 and min_share > 0")
    labelled_df = checkpoint(
        labelled_df.select("url", "rejected").fillna({"url": ""}).dropna()
    )
    is_calibration = pmod(xxhash64("url"), lit(CALIBRATION_MODULUS)) == 0
    train_df = labelled_df.filter(~is_calibration)
    symbol_totals = dict(
        train_df.groupBy("rejected").agg(F.sum(octet_length("url") + 2)).collect()
    )
    min_count = when(
        col("rejected"), symbol_totals.get(True, 0) * min_frequency
    ).otherwise(symbol_totals.get(False, 0) * min_frequency)
    counts_df = map_batches(
        train_df,
        partial(_count_ngrams, order),
        "rejected boolean, ngram long, times long",
    )
    frequent_df = (
        counts_df.groupBy("rejected", "ngram")
        .agg(F.sum("times").alias("times"))
        .filter(col("times") >= min_count)
    )
    rejected, ngrams, counts = (
        column.to_numpy() for column in frequent_df.toArrow().columns
    )
    models = [
        MarkovModel(ngrams[rejected == label], counts[rejected == label], order)
        for label in (False, True)
    ]

    # Log ratios are bounded, so binning them at 0.01 keeps the histogram small enough to collect.
    scored_df = with_url_scores(labelled_df.filter(is_calibration), UrlModel(*models))
    histogram = (
        scored_df.groupBy(F.round("log_ratio", 2).alias("step"), "rejected")
        .count()
        .toArrow()
    )
    histogram = histogram.sort_by([("step", "ascending"), ("rejected", "ascending")])
    return UrlModel(
        *models,
        *_fit_platt_scaling(*(column.to_numpy() for column in histogram.columns)),
    )


def with_url_scores(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``log_ratio`` and the calibrated ``block_probability`` for the full ``url``, treating null as empty."""
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)
    log_ratio_udf = make_text_udf(
        pages.sparkSession,
        lambda texts: pa.array(broadcast_model.value.log_ratios(texts)),
        "double",
    )
    logit = model.slope * col("log_ratio") + model.intercept
    return pages.withColumn("log_ratio", log_ratio_udf("url")).withColumn(
        "block_probability", 1 / (1 + exp(-logit))
    )


def _ngrams(texts: Texts, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each context length, yield the n-grams ending at each byte and end of text, with an in-bounds mask."""
    lengths = np.diff(texts.offsets) + 1
    ngrams = symbols = np.insert(
        texts.data.astype(np.int64) + 1, texts.offsets[1:], END
    )
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    for context_len in range(order + 1):
        if context_len:
            ngrams = (
                ngrams
                | np.where(
                    positions < context_len, BEGIN, np.roll(symbols, context_len)
                )
                << SYMBOL_BITS * context_len
            )
        yield ngrams, positions + 1 >= context_len


def _count_ngrams(order: int, batches: Batches) -> Batches:
    for batch in batches:
        labels = batch["rejected"].to_numpy(zero_copy_only=False)
        for label in (False, True):
            for _, texts in Texts.of(batch["url"].filter(labels == label)).portions(
                TEXT_BATCH_BYTES
            ):
                ngram_arrays = [
                    np.full(len(texts), BEGIN),
                    *(ngrams[is_valid] for ngrams, is_valid in _ngrams(texts, order)),
                ]
                ngrams, counts = np.unique(
                    np.concatenate(ngram_arrays), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "rejected": np.full(len(ngrams), label),
                        "ngram": ngrams,
                        "times": counts,
                    }
                )


def _fit_platt_scaling(
    scores: np.ndarray, rejected: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. Platt's smoothed targets keep them finite for separable classes."""
    positives = counts[rejected].sum()
    negatives = counts[~rejected].sum()
    targets = np.where(rejected, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.stack([scores, np.ones(len(scores))], axis=1)
    coefs = np.zeros(2)
    ridge = 1e-3

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + ridge * weights @ weights / 2
        )

    while True:
        probabilities = sigmoid(features @ coefs)
        hessian = (
            features.T * counts * probabilities * (1 - probabilities)
        ) @ features + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (counts * (probabilities - targets)) + ridge * coefs
        )
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-7:
            return float(coefs[0]), float(coefs[1])
