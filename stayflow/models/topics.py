"""Topic modelling of review texts using latent Dirichlet allocation (LDA).

The model is fitted with batch variational Bayes: in each pass, every task infers the topics of its reviews and
returns the expected term counts per topic. Each pass uses all reviews and all terms, and only the initialisation is
random, so the result does not depend on how the rows are partitioned.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    size,
    transform,
    xxhash64,
)

from stayflow.feeds import REVIEWS
from stayflow.functions.text import terms
from stayflow.operators.latest import max_row_per_key
from stayflow.scratch import materialize
from stayflow.sources.tables import Tables
from stayflow.tasks import ship_package

NUM_TOPICS = 8
NUM_PASSES = 12
NUM_HASH_FEATURES = 1 << 18
TERMS_PER_TOPIC = 8
INFERENCE_ITERATIONS = 12
TOPIC_PRIOR, TERM_PRIOR = 0.1, 0.01

EXPECTED_COUNTS_SCHEMA = "slot long, counts array<double>"
TOPIC_MIXTURE_SCHEMA = "listing_id string, mix array<double>"

Batches = Iterator[pa.RecordBatch]


def review_topics(
    spark: SparkSession,
    data_dir: str,
    topic_count: int = NUM_TOPICS,
    passes: int = NUM_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Fit a topic model to the review texts and return each listing's topic distribution.

    Returns one row per listing and topic, with the topic's most distinctive terms and its mean share across the
    listing's reviews that contain terms; a listing's shares sum to 1. Training makes ``passes`` over all reviews.
    Terms are hashed into ``NUM_HASH_FEATURES`` buckets, which bounds the model size without dropping any terms, and
    are weighted by inverse document frequency (IDF), which avoids the need for language-specific stop word lists.
    """
    ship_package(spark)
    reviews = (
        Tables(spark, data_dir)
        .current(REVIEWS)
        .select("listing_id", terms("review_text").alias("terms"))
    )
    reviews = materialize(
        reviews.withColumn("slots", transform("terms", _hash_term)).filter(
            size("terms") > 0
        )
    )
    vocab_df = (
        reviews.select(explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
    )
    vocab_df = materialize(vocab_df.withColumn("slot", _hash_term(col("term"))))
    term_hashes, doc_freqs = _collect_as_arrays(
        vocab_df.groupBy("slot").agg(F.sum("count"))
    )
    idf_weights = np.log((reviews.count() + 1) / doc_freqs)
    idf_weights /= (idf_weights @ doc_freqs / doc_freqs.sum()) if len(doc_freqs) else 1

    def bind_model(func, counts: np.ndarray):
        likelihoods = (counts + TERM_PRIOR) / (counts + TERM_PRIOR).sum(axis=0)
        return partial(
            func, spark.sparkContext.broadcast((term_hashes, idf_weights, likelihoods))
        )

    counts = np.random.default_rng(seed).gamma(
        1.0, size=(len(term_hashes), topic_count)
    )
    sum_exprs = [F.sum(col("counts")[topic]) for topic in range(topic_count)]
    for _ in range(passes):
        expected_df = reviews.select("slots").mapInArrow(
            bind_model(_compute_expected_counts, counts), EXPECTED_COUNTS_SCHEMA
        )
        counts = np.column_stack(
            _collect_as_arrays(expected_df.groupBy("slot").agg(*sum_exprs))[1:]
        )

    mixtures_df = reviews.select("listing_id", "slots").mapInArrow(
        bind_model(_compute_topic_mixtures, counts), TOPIC_MIXTURE_SCHEMA
    )
    return (
        mixtures_df.select("listing_id", posexplode("mix").alias("topic_no", "share"))
        .groupBy("listing_id", "topic_no")
        .agg(count("*").alias("review_count"), avg("share").alias("topic_share"))
        .withColumn(
            "topic_terms",
            get(lit(_build_topic_labels(vocab_df, term_hashes, counts)), "topic_no"),
        )
        .select("listing_id", "topic_no", "topic_terms", "review_count", "topic_share")
    )


def _hash_term(term: Column) -> Column:
    return pmod(xxhash64(term), lit(NUM_HASH_FEATURES))


def _collect_as_arrays(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().sort_by("slot").columns]


def _build_topic_labels(
    vocab_df: DataFrame, term_hashes: np.ndarray, counts: np.ndarray
) -> list[str]:
    """Label each topic with the terms that are frequent in it and rare in other topics."""
    relevance = (
        counts
        * (counts / np.maximum(counts.sum(axis=1, keepdims=True), TERM_PRIOR)) ** 2
    )
    top_hashes = term_hashes[
        np.argsort(-relevance.round(6), axis=0, kind="stable")[:TERMS_PER_TOPIC]
    ]
    candidates_df = vocab_df.filter(col("slot").isin(top_hashes.ravel().tolist()))
    term_by_hash = {
        row.slot: row.term
        for row in max_row_per_key(candidates_df, ["slot"], ["count", "term"]).collect()
    }
    return [
        ", ".join(term_by_hash[term_hash] for term_hash in topic_hashes)
        for topic_hashes in top_hashes.T
    ]


def _infer_topics(
    model: Broadcast, reviews: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's term index and IDF-weighted topic responsibilities, and each review's topic totals."""
    term_hashes, idf_weights, likelihoods = model.value
    lengths = reviews.value_lengths().to_numpy()
    term_indices = np.searchsorted(term_hashes, reviews.flatten().to_numpy())
    offsets = np.cumsum(lengths) - lengths
    token_likelihoods = likelihoods[term_indices].T.copy()
    token_weights = idf_weights[term_indices]
    topic_totals = np.ones((likelihoods.shape[1], len(lengths)))
    for _ in range(INFERENCE_ITERATIONS):
        # Approximate exp(digamma(x)), which favours the few topics that already dominate a review.
        exp_digamma = np.where(
            topic_totals > 1, topic_totals - 0.5, topic_totals**2 / 2
        )
        responsibilities = np.repeat(exp_digamma, lengths, axis=1)
        responsibilities *= token_likelihoods
        responsibilities *= token_weights / responsibilities.sum(axis=0)
        topic_totals = np.add.reduceat(responsibilities, offsets, axis=1) + TOPIC_PRIOR
    return term_indices, responsibilities, topic_totals


def _compute_expected_counts(model: Broadcast, batches: Batches) -> Batches:
    term_hashes, _, likelihoods = model.value
    counts = np.zeros_like(likelihoods)
    for batch in batches:
        term_indices, responsibilities, _ = _infer_topics(model, batch["slots"])
        counts += np.column_stack(
            [
                np.bincount(term_indices, weights, len(term_hashes))
                for weights in responsibilities
            ]
        )
    nonzero_mask = counts.any(axis=1)
    yield pa.record_batch(
        {
            "slot": term_hashes[nonzero_mask],
            "counts": _matrix_to_list_array(counts[nonzero_mask]),
        }
    )


def _compute_topic_mixtures(model: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        topic_totals = _infer_topics(model, batch["slots"])[2]
        yield pa.record_batch(
            {
                "listing_id": batch["listing_id"],
                "mix": _matrix_to_list_array(
                    (topic_totals / topic_totals.sum(axis=0)).T
                ),
            }
        )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
