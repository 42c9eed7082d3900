"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

The method is from Talbot and Osborne, "Smoothed Bloom Filter Language Models" (EMNLP 2007). Each count is quantized to
a level, ``1 + floor(log2(count))``, and the n-gram is inserted once for every level from 1 to that level. A lookup
probes levels 1, 2, 3, ... until the first miss. Most n-grams are rare, so the average cost is just over one byte per
n-gram. Levels are never underestimated, and the probability of an overestimate decays geometrically with its size.

The filter is broadcast if it is small enough. Otherwise it stays partitioned in slices and is probed through a shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from stayflow.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from stayflow.llm.frames import (
    TEXT_BATCH_BYTES,
    Batches,
    assign_buckets,
    checkpoint,
    deduplicate_by_key,
    map_batches,
    map_cogroups,
    map_groups,
    pack_by_address,
    total,
)
from stayflow.llm.ngrams import Ngrams, count_ngrams, is_unigram
from stayflow.llm.texts import Texts
from stayflow.operators.combine import lookup_join

# Bits set per filter member. They all fall in one 64-bit cell, so each probe needs a single memory read.
NUM_HASH_BITS = 4
STRIPE_BYTES = 4 << 20
FILTER_SLICES_SCHEMA = (
    "bucket long, n_cells long, n_tokens long, n_distinct long, cells binary"
)


@dataclass(frozen=True)
class BloomLanguageModel:
    """A fitted model. ``slices`` holds the filter, one row per n-gram hash bucket, and can be saved like any table."""

    slices: DataFrame
    buckets: int
    order: int


def fit_language_model(
    docs: DataFrame, order: int = 3, bits_per_member: int = 8
) -> BloomLanguageModel:
    """Count all n-grams of up to ``order`` tokens and insert them into a log-frequency Bloom filter.

    See ``Ngrams`` for tokenization. The filter is sized from the counts, so the false positive rate stays constant:
    about 3% at 8 bits per member. All rows are counted, including duplicates, and ids are ignored.
    """
    if order < 1 or bits_per_member < NUM_HASH_BITS:
        raise ValueError(f"need order >= 1 and bits_per_member >= {NUM_HASH_BITS}")
    slices, buckets = count_ngrams(
        docs, order, partial(_build_filter_slice, bits_per_member), FILTER_SLICES_SCHEMA
    )
    return BloomLanguageModel(checkpoint(slices), buckets, order)


def score_texts(
    docs: DataFrame,
    model: BloomLanguageModel,
    prior: float = 500.0,
    broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``score`` (the log10 probability of the full text) for each row.

    Each order is interpolated with the next lower: ``P(w | h) = (c(h w) + prior * P(w | shorter h)) / (c(h) + prior)``,
    down to unigrams with add-0.5 smoothing. A null or empty text is scored as just the end token. Null and duplicate
    ids are preserved. A model fitted on no data scores every text 0.

    A filter of at most ``broadcast_bytes`` is broadcast, which avoids a shuffle. A larger one is probed with a shuffle
    join, which gives the same scores at a cost linear in the combined size of the texts and the filter.
    """
    totals = model.slices.agg(
        F.sum("n_cells") * 8, F.sum("n_tokens"), F.sum("n_distinct")
    ).first()
    filter_bytes, n_tokens, n_distinct = (value or 0 for value in totals)
    score_fn = (
        _score_by_broadcast_filter
        if filter_bytes <= broadcast_bytes
        else _score_by_shuffle_join
    )
    return score_fn(
        docs.select(col("doc_id").cast("long"), "text"),
        model,
        _Smoothing(n_tokens, n_distinct, prior),
    )


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1].astype(np.int64)


# Estimated count for each level: the geometric mean of the smallest and largest counts quantized to that level.
COUNTS_BY_LEVEL = np.sqrt(2.0 ** np.arange(-1, 64) * (2.0 ** np.arange(65) - 1))


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A bucketed Bloom filter. Bucket ``i`` is ``cells[offsets[i]:offsets[i + 1]]``; an empty one matches nothing."""

    cells: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, counts: np.ndarray, bits_per_member: int
    ) -> "LogFrequencyFilter":
        """Build a single-bucket filter from n-gram hashes and their counts."""
        levels = quantize_counts(counts)
        cells = np.zeros(-(-levels.sum() * bits_per_member // 64), np.uint64)
        members = np.repeat(ngrams, levels), concat_ranges(
            np.ones_like(levels), levels
        ).view(np.uint64)
        np.bitwise_or.at(
            cells, *_bloom_cells_and_masks(*members, np.uint64(len(cells)))
        )
        return cls(cells, np.array([0, len(cells)]))

    def levels(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the number of consecutive levels, starting at 1, that the filter contains for each n-gram."""
        buckets = assign_buckets(ngrams, len(self.offsets) - 1)
        starts = self.offsets[buckets]
        sizes = np.diff(self.offsets).view(np.uint64)[buckets]
        levels = np.zeros(len(ngrams), np.uint8)
        active = np.flatnonzero(sizes)
        for level in np.arange(1, len(COUNTS_BY_LEVEL), dtype=np.uint64)[:, None]:
            cell_indices, masks = _bloom_cells_and_masks(
                ngrams[active], level, sizes[active]
            )
            active = active[
                self.cells.take(starts[active] + cell_indices) & masks == masks
            ]
            if not len(active):
                break
            levels[active] = level
        return levels


def _bloom_cells_and_masks(
    ngrams: np.ndarray, levels: np.ndarray, n_cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(ngrams + levels * GOLDEN_RATIO)
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(NUM_HASH_BITS):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * n_cells >> 32).view(np.int64), masks


def _build_filter_slice(
    bits_per_member: int, bucket: int, ngrams: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    cells = LogFrequencyFilter.of(ngrams, counts, bits_per_member).cells
    word_counts = counts[is_unigram(ngrams)]
    stats = {
        "bucket": [bucket],
        "n_cells": [len(cells)],
        "n_tokens": [int(word_counts.sum())],
        "n_distinct": [len(word_counts)],
    }
    return pa.record_batch({**stats, "cells": [cells.tobytes()]})


@dataclass(frozen=True)
class _Smoothing:
    n_tokens: int
    n_distinct: int
    prior: float

    def scores(self, ngrams: Ngrams, levels: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Compute ``n_tokens`` and ``score`` for each text, given the level of each hash in ``ngrams.hashes``."""
        counts = COUNTS_BY_LEVEL[levels[0]]
        probabilities = (np.minimum(counts, self.n_tokens) + 0.5) / (
            self.n_tokens + 0.5 * (self.n_distinct + 1)
        )
        for context_len in range(1, len(levels)):
            context_counts = np.where(
                ngrams.earlier >= context_len, np.roll(counts, 1), 0
            )
            # An n-gram cannot be more frequent than its prefix or suffix. Capping it corrects most false positives.
            counts = np.minimum(
                COUNTS_BY_LEVEL[levels[context_len]], np.minimum(counts, context_counts)
            )
            probabilities = (counts + self.prior * probabilities) / (
                context_counts + self.prior
            )
        return {
            "n_tokens": np.diff(ngrams.offsets),
            "score": segment_sums(np.log10(probabilities), ngrams.offsets),
        }


def _score_by_broadcast_filter(
    rows: DataFrame, model: BloomLanguageModel, smoothing: _Smoothing
) -> DataFrame:
    sizes = model.slices.select("bucket", "n_cells").toArrow()
    n_cells = np.zeros(model.buckets, np.int64)
    n_cells[sizes["bucket"].to_numpy()] = sizes["n_cells"].to_numpy()
    bloom = LogFrequencyFilter(
        np.zeros(n_cells.sum(), np.uint64), lengths_to_offsets(n_cells)
    )
    for bucket, cells in model.slices.select("bucket", "cells").toLocalIterator():
        bloom.cells[bloom.offsets[bucket] : bloom.offsets[bucket + 1]] = np.frombuffer(
            cells, np.uint64
        )
    score_fn = partial(
        _probe_and_score,
        rows.sparkSession.sparkContext.broadcast(bloom),
        model.order,
        smoothing,
    )
    return map_batches(rows, score_fn, "doc_id long, n_tokens long, score double")


def _probe_and_score(
    shared: Broadcast, order: int, smoothing: _Smoothing, batches: Batches
) -> Batches:
    for batch in batches:
        for rows, texts in Texts.of(batch["text"]).portions(TEXT_BATCH_BYTES):
            ngrams = Ngrams.of(texts, order)
            unigrams = pa.array(ngrams.hashes[0]).dictionary_encode()
            unigram_levels = shared.value.levels(unigrams.dictionary.to_numpy())[
                unigrams.indices.to_numpy()
            ]
            levels = [unigram_levels, *map(shared.value.levels, ngrams.hashes[1:])]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][rows], **smoothing.scores(ngrams, levels)}
            )


def _score_by_shuffle_join(
    rows: DataFrame, model: BloomLanguageModel, smoothing: _Smoothing
) -> DataFrame:
    """Hash-partition the texts into stripes of a few megabytes and look up each stripe's n-grams in the filter slices.

    Rows are deduplicated, as are the n-grams within a stripe, so frequent values do not cause skew.
    Stripes and their lookup requests are deterministic, so the responses remain valid if a task is retried.
    """
    rows = rows.select(
        struct("doc_id", xxhash64("text").alias("digest")).alias("key"), "text"
    )
    texts = deduplicate_by_key(rows, "key")
    n_stripes = (
        total(texts, coalesce(octet_length("text"), lit(0)) + 16) // STRIPE_BYTES + 1
    )
    stripes = texts.withColumn(
        "address", pmod(xxhash64("key"), lit(n_stripes)).cast("int")
    )
    slices = model.slices.select(col("bucket").cast("int").alias("address"), "cells")

    build_requests = partial(_build_lookup_requests, model.order, model.buckets)
    requests = map_groups(
        stripes, build_requests, "address int, ngrams binary, stripe int"
    )
    responses = checkpoint(
        map_cogroups(
            requests,
            slices,
            _probe_filter_slice,
            "address int, bucket int, levels binary",
        )
    )
    schema = "key struct<doc_id: long, digest: long>, n_tokens long, score double"
    scores = map_cogroups(
        stripes, responses, partial(_score_stripe, model.order, smoothing), schema
    )
    return lookup_join(rows.select("key"), scores, "key").select(
        "key.doc_id", "n_tokens", "score"
    )


def _mask_cross_text_ngrams(ngrams: Ngrams) -> np.ndarray:
    """Concatenate the hashes of all orders, zeroing those of n-grams that cross a text boundary."""
    return np.concatenate(
        [
            hashes * (ngrams.earlier >= context_len)
            for context_len, hashes in enumerate(ngrams.hashes)
        ]
    )


def _build_lookup_requests(
    order: int, buckets: int, stripe: pa.Table
) -> pa.RecordBatch:
    hashes = np.sort(
        _mask_cross_text_ngrams(
            Ngrams.of(Texts.of(stripe["text"].combine_chunks()), order)
        )
    )
    hashes = hashes[find_run_offsets(hashes)[:-1]]
    requests = pack_by_address(assign_buckets(hashes, buckets), ngrams=hashes)
    return requests.append_column(
        "stripe", pa.repeat(stripe["address"][0], len(requests))
    )


def _probe_filter_slice(questions: pa.Table, slices: pa.Table) -> pa.RecordBatch:
    """Return each n-gram's level as one byte, in request order. A bucket with no training n-grams has no slice."""
    cells = from_binary_array(slices["cells"], np.uint64)
    levels = LogFrequencyFilter(cells, np.array([0, len(cells)])).levels(
        from_binary_array(questions["ngrams"], np.uint64)
    )
    offsets = lengths_to_offsets(pc.binary_length(questions["ngrams"]).to_numpy() // 8)
    stripes = questions["stripe"].to_numpy()
    buckets = questions["address"].to_numpy()
    return pa.record_batch(
        {
            "address": stripes,
            "bucket": buckets,
            "levels": to_binary_array(levels, offsets),
        }
    )


def _score_stripe(
    order: int, smoothing: _Smoothing, stripe: pa.Table, answers: pa.Table
) -> pa.RecordBatch:
    """Score a stripe's texts. Sorted by bucket, the responses match its distinct n-gram hashes in ascending order."""
    ngrams = Ngrams.of(Texts.of(stripe["text"].combine_chunks()), order)
    hashes = _mask_cross_text_ngrams(ngrams)
    sort_indices = np.argsort(hashes)
    levels = np.empty(len(hashes), np.uint8)
    response_levels = from_binary_array(answers.sort_by("bucket")["levels"], np.uint8)
    levels[sort_indices] = np.repeat(
        response_levels, np.diff(find_run_offsets(hashes[sort_indices]))
    )
    keys = (
        stripe["key"]
        .combine_chunks()
        .cast(pa.struct({"doc_id": pa.int64(), "digest": pa.int64()}))
    )
    return pa.record_batch(
        {"key": keys, **smoothing.scores(ngrams, np.split(levels, order))}
    )
