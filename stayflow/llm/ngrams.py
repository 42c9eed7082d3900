"""Exact n-gram counting and a unigram baseline for evaluating language models."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    octet_length,
)

from stayflow.llm.arrays import (
    to_list_array,
    factorize,
    from_binary_array,
    lookup_sorted,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from stayflow.llm.frames import (
    Batches,
    choose_num_buckets,
    assign_buckets,
    checkpoint,
    deduplicate_by_key,
    map_batches,
    map_documents,
    map_groups,
    pack_by_address,
    iter_text_batches,
    total,
)
from stayflow.llm.texts import Texts, extend

END_TOKEN = np.uint64(0xE0D)
COUNT_BATCH_BYTES = 8 << 20
BYTES_PER_TOKEN = 8


@dataclass(frozen=True)
class Ngrams:
    """Hashed n-grams of texts that are split on ASCII whitespace, ASCII-lowercased and terminated with an end token.

    ``hashes[n][i]`` is the hash of token ``i`` and the ``n`` tokens before it. It is valid only if ``earlier[i]``, the
    token's position in its text, is at least ``n``. Text ``j`` spans tokens ``offsets[j]:offsets[j + 1]``.
    """

    hashes: list[np.ndarray]
    earlier: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, order: int) -> "Ngrams":
        words = texts.words()
        tokens = np.insert(words.hashes, words.offsets[1:], END_TOKEN)
        hashes = [extend(np.zeros_like(tokens), tokens) & ~np.uint64(1)]
        for _ in range(1, order):
            hashes.append(extend(np.roll(hashes[-1], 1), tokens) | 1)
        positions = concat_ranges(np.zeros_like(words.counts), words.counts + 1)
        return cls(hashes, positions, words.offsets + np.arange(len(words.offsets)))


def is_unigram(hashes: np.ndarray) -> np.ndarray:
    return hashes & 1 == 0


def count_ngrams(
    docs: DataFrame,
    order: int,
    finalize_fn: Callable[[int, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> tuple[DataFrame, int]:
    """Count n-grams by hash bucket. Return the output of ``finalize_fn(bucket, ngrams, counts)`` and the bucket count.

    Counts are pre-aggregated per few megabytes of text before the shuffle, so frequent n-grams do not cause skew.
    """
    estimated_tokens = (
        total(docs, coalesce(octet_length("text"), lit(0)) + 1) // BYTES_PER_TOKEN
    )
    buckets = choose_num_buckets(docs.sparkSession, estimated_tokens * order // 2)

    def merge_counts(bucket: pa.Table) -> pa.RecordBatch:
        ngrams = from_binary_array(bucket["ngrams"], np.uint64)
        sort_indices = np.argsort(ngrams)
        run_offsets = find_run_offsets(ngrams[sort_indices])
        counts = segment_sums(
            from_binary_array(bucket["counts"], np.uint32)[sort_indices].astype(
                np.int64
            ),
            run_offsets,
        )
        return finalize_fn(
            bucket["address"][0].as_py(), ngrams[sort_indices[run_offsets[:-1]]], counts
        )

    count_fn = partial(_compute_partial_counts, order, buckets)
    partial_counts = map_batches(
        docs.select("text"), count_fn, "address int, ngrams binary, counts binary"
    )
    return map_groups(partial_counts, merge_counts, schema), buckets


def unigram_scores(
    docs: DataFrame, train_docs: DataFrame, broadcast_words: int = 1 << 22
) -> DataFrame:
    """Score ``docs`` with a unigram model built from the exact token counts of all rows in ``train_docs``.

    Returns ``doc_id``, ``n_known`` (in-vocabulary tokens), ``train_tokens`` and ``base_score``, the sum over tokens
    of ``log10((count + 0.5) / (train_tokens + 0.5 * (distinct tokens + 1)))``. Rows of ``docs`` with a null id are
    dropped, and duplicate ids are deduplicated by keeping the lexicographically greatest text.

    Words with a relative frequency of at least ``1 / broadcast_words`` are broadcast; there are at most
    ``broadcast_words`` of them. The rest are looked up with a join, which therefore has no hot in-vocabulary keys.
    """
    vocabulary = checkpoint(
        count_ngrams(train_docs, 1, _build_word_count_batch, "word long, times long")[0]
    )
    n_tokens = total(vocabulary, "times")
    n_distinct = vocabulary.count()
    is_common = col("times") >= n_tokens / broadcast_words
    common = vocabulary.filter(is_common).toArrow().sort_by("word")
    common_bc = docs.sparkSession.sparkContext.broadcast(
        (common["word"].to_numpy(), common["times"].to_numpy())
    )
    schema = (
        "doc_id long, tokens long, common long, common_gain double, rare array<long>"
    )
    texts = deduplicate_by_key(docs.select("doc_id", "text"))
    partial_scores = checkpoint(
        map_documents(texts, partial(_sum_common_words, common_bc), schema)
    )

    rare = partial_scores.select("doc_id", explode("rare").alias("word")).join(
        vocabulary.filter(~is_common), "word"
    )
    rare = rare.groupBy("doc_id").agg(
        count("*").alias("known"), F.sum(log10(2 * col("times") + 1)).alias("gain")
    )
    oov_log_prob = float(np.log10(0.5 / (n_tokens + 0.5 * (n_distinct + 1))))
    return partial_scores.join(rare, "doc_id", "left").select(
        "doc_id",
        (col("common") + coalesce("known", lit(0))).alias("n_known"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        (
            col("tokens") * oov_log_prob
            + col("common_gain")
            + coalesce("gain", lit(0.0))
        ).alias("base_score"),
    )


def _compute_partial_counts(order: int, buckets: int, batches: Batches) -> Batches:
    """Count n-grams per batch. Singletons, the majority, are emitted separately so that their counts compress well."""
    for _, texts in iter_text_batches(batches, COUNT_BATCH_BYTES):
        ngrams = Ngrams.of(texts, order)
        for context_len, hashes in enumerate(ngrams.hashes):
            hashes, counts = np.unique(
                hashes[ngrams.earlier >= context_len], return_counts=True
            )
            for mask in (counts == 1, counts > 1):
                bucket_ids = assign_buckets(hashes[mask], buckets)
                yield pack_by_address(
                    bucket_ids,
                    ngrams=hashes[mask],
                    counts=counts[mask].astype(np.uint32),
                )


def _build_word_count_batch(
    _bucket: int, words: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"word": words.view(np.int64), "times": counts})


def _sum_common_words(
    common: Broadcast, doc_ids: np.ndarray, texts: Texts
) -> pa.RecordBatch:
    """Sum the gains of each document's common words and collect the remaining tokens for the join.

    A token's gain is its log10 probability minus that of an out-of-vocabulary token.
    """
    ngrams = Ngrams.of(texts, 1)
    tokens = ngrams.hashes[0].view(np.int64)
    words, word_indices = factorize(tokens)
    counts = lookup_sorted(*common.value, words)
    rare_indices = np.flatnonzero((counts == 0)[word_indices])
    rare_offsets = np.searchsorted(rare_indices, ngrams.offsets)
    lengths = np.diff(ngrams.offsets)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "tokens": lengths,
            "common": lengths - np.diff(rare_offsets),
            "common_gain": segment_sums(
                np.log10(2 * counts + 1)[word_indices], ngrams.offsets
            ),
            "rare": to_list_array(tokens[rare_indices], rare_offsets),
        }
    )
