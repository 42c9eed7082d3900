import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stayflow.llm import language_model
from stayflow.llm.language_model import (
    COUNTS_BY_LEVEL,
    LogFrequencyFilter,
    fit_language_model,
    quantize_counts,
    score_texts,
)
from stayflow.llm.ngrams import unigram_scores
from stayflow.llm.queries import language_model_scores
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    run_statement,
    split_words,
)

TRAINING_DOCS = list(
    enumerate([*EDGE_CASE_TEXTS, *(generate_text(seed % 40, 80) for seed in range(60))])
)
DOCS_TO_SCORE = [
    *TRAINING_DOCS[:15],
    (100, generate_text(100, 300)),
    (101, f"{generate_text(3, 40)} {generate_text(101, 9)}"),
]


def tokens_of(text):
    return (*split_words(text), "the end")


def reference_ngram_score(training_texts, text, order, prior):
    counts = Counter()
    for tokens in map(tokens_of, training_texts):
        counts.update(
            tokens[i : i + n]
            for n in range(1, order + 1)
            for i in range(len(tokens) - n + 1)
        )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    quantized_counts = Counter(
        {ngram: COUNTS_BY_LEVEL[count.bit_length()] for ngram, count in counts.items()}
    )
    tokens, score = tokens_of(text), 0.0
    for i in range(len(tokens)):
        probability = (quantized_counts[tokens[i : i + 1]] + 0.5) / (
            sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
        )
        for start in reversed(range(max(i - order + 1, 0), i)):
            probability = (
                quantized_counts[tokens[start : i + 1]] + prior * probability
            ) / (quantized_counts[tokens[start:i]] + prior)
        score += math.log10(probability)
    return score


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    ngrams, unseen_ngrams = rng.integers(1 << 64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(2.0, len(ngrams))
    frequency_filter = LogFrequencyFilter.of(ngrams, counts, bits_per_member=8)
    level_errors = frequency_filter.levels(ngrams) - quantize_counts(counts)
    assert quantize_counts(np.array([1, 2, 3, 4, 7, 8])).tolist() == [1, 2, 2, 3, 3, 4]
    assert (
        level_errors.min() == 0
        and (level_errors > 0).mean() < 0.04
        and (level_errors > 1).mean() < 0.003
    )
    assert (frequency_filter.levels(unseen_ngrams) > 0).mean() < 0.04


@pytest.mark.parametrize("order", [1, 3, 4])
def test_large_filter_matches_reference_scores_from_quantized_counts(spark, order):
    model = fit_language_model(
        make_df(spark, TRAINING_DOCS, partitions=3), order, bits_per_member=2048
    )
    training_texts = [text for _, text in TRAINING_DOCS]
    expected = [
        (
            doc_id,
            len(tokens_of(text)),
            reference_ngram_score(training_texts, text, order, 5.0),
        )
        for doc_id, text in DOCS_TO_SCORE
    ]
    assert_rows_equal(
        score_texts(make_df(spark, DOCS_TO_SCORE), model, prior=5.0), expected
    )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_are_unchanged_when_filter_exceeds_broadcast_limit(
    spark, monkeypatch, order
):
    monkeypatch.setattr(language_model, "STRIPE_BYTES", 200_000)
    model = fit_language_model(make_df(spark, TRAINING_DOCS), order)
    edge_case_rows = [
        DOCS_TO_SCORE[-1],
        (101, "same id"),
        (None, generate_text(7, 200_000)),
        (None, None),
        (None, None),
        (None, ""),
    ]
    docs_df = make_df(spark, [*DOCS_TO_SCORE, *edge_case_rows]).withColumns(
        {"levels": lit("stale"), "key": lit(1), "address": lit(2)}
    )
    broadcast_scores = score_texts(docs_df, model).collect()
    assert len(broadcast_scores) == len(DOCS_TO_SCORE) + len(edge_case_rows)
    assert_rows_equal(
        score_texts(docs_df, model, broadcast_bytes=100), broadcast_scores
    )


def test_executed_plan_count_is_independent_of_filter_slice_count(
    spark, configure, executed_plans
):
    plan_counts = []
    for n_slices in (2, 12):
        configure({"spark.sql.shuffle.partitions": str(n_slices)})
        model = fit_language_model(make_df(spark, TRAINING_DOCS))
        with executed_plans() as plans:
            score_texts(
                make_df(spark, DOCS_TO_SCORE), model, broadcast_bytes=100
            ).collect()
        plan_counts.append(len(plans))
    assert plan_counts[0] == plan_counts[1]


def test_non_broadcast_scoring_handles_missing_slices_and_empty_input(spark):
    model = fit_language_model(make_df(spark, [(1, "")]))
    docs_df = make_df(spark, DOCS_TO_SCORE)
    assert model.slices.count() < model.buckets
    assert_rows_equal(
        score_texts(docs_df, model, broadcast_bytes=0),
        score_texts(docs_df, model).collect(),
    )
    assert_rows_equal(score_texts(make_df(spark, []), model, broadcast_bytes=0), [])


def test_held_out_sentences_score_higher_than_shuffled_versions(spark):
    rng = random.Random(0)
    phrases = [generate_text(seed, 5) for seed in range(30)]
    texts = [" ".join(rng.choices(phrases, k=12)) for _ in range(520)]
    model = fit_language_model(make_df(spark, enumerate(texts[20:])))
    shuffled = [" ".join(rng.sample(text.split(), 60)) for text in texts[:20]]
    scores = [
        row.score
        for row in sorted(
            score_texts(
                make_df(spark, enumerate(texts[:20] + shuffled)), model
            ).collect()
        )
    ]
    assert all(
        original_score > shuffled_score + 20
        for original_score, shuffled_score in zip(scores, scores[20:])
    )


def test_empty_training_set_gives_zero_scores(spark):
    docs_df = make_df(spark, [(1, "a b"), (2, None)])
    empty_df = make_df(spark, [])
    assert_rows_equal(
        score_texts(docs_df, fit_language_model(empty_df)), [(1, 3, 0.0), (2, 1, 0.0)]
    )
    assert_rows_equal(
        unigram_scores(docs_df, empty_df), [(1, 0, 0, 0.0), (2, 0, 0, 0.0)]
    )


def test_unigram_scores_are_independent_of_broadcast_size(spark):
    docs_df = make_df(spark, [*DOCS_TO_SCORE, DOCS_TO_SCORE[-1], (None, "a")])
    training_df = make_df(spark, TRAINING_DOCS)
    expected = unigram_scores(docs_df, training_df).collect()
    assert len(expected) == len(DOCS_TO_SCORE)
    for broadcast_words in (1, 100):
        assert_rows_equal(
            unigram_scores(docs_df, training_df, broadcast_words), expected
        )


def test_query_counts_match_reference_sql(spark, any_corpus):
    result = language_model_scores(spark, any_corpus).toArrow()
    assert_rows_equal(
        result.drop_columns("score"), run_statement("unigram_scores", any_corpus)
    )
    assert all(-math.inf < score < 0 for score in result["score"].to_pylist())


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    held_out_df = language_model_scores(spark, str(data_root / "sf0.1")).filter(
        "held_out"
    )
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base_score
