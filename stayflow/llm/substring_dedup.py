"""Substring deduplication: remove passages that occur in an earlier document, using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk starts wherever the hash is the minimum of a 48-byte
window. Boundaries depend only on nearby bytes, so a passage is chunked identically regardless of its position or
of insertions before it. Unlike testing the hash against a mask, this also bounds the chunk size, and therefore how
much of a duplicate can go undetected. Chunks are then compared by digest.

Duplicate spans are unions of minimal passages, which just meet the length threshold. Each minimal passage is
assigned to a position-independent anchor chunk in its middle. If a chunk has the same passages in every document
that contains it, as inside a long duplicate, they are duplicates in all but the first document. Passages are
compared individually by digest only where they differ, as near the ends of a duplicate, so span bounds are exact.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from stayflow.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from stayflow.llm.frames import (
    TEXT_BATCH_BYTES,
    Batches,
    apply_join_hint,
    checkpoint,
    deduplicate_by_key,
    map_batches,
    map_documents,
    iter_text_batches,
)
from stayflow.llm.texts import SPACE, Texts
from stayflow.operators.combine import lookup_join, union_by_name
from stayflow.scratch import release_materialized

GEAR_WINDOW_BYTES = 16
BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO)
GEAR_TABLE = BYTE_HASHES.astype(np.uint16)
BOUNDARY_WINDOW_BYTES = 48
MIN_BYTES = 150
MIN_WORDS = 51

# Upper bound on the bytes of a duplicate passage that fall in the chunks straddling its two ends.
EDGE_BYTES = GEAR_WINDOW_BYTES + 2 * BOUNDARY_WINDOW_BYTES

# Core region of a MIN_BYTES passage: chunks that overlap it are independent of the text surrounding the passage.
CORE_START = GEAR_WINDOW_BYTES + BOUNDARY_WINDOW_BYTES
CORE_BYTES = MIN_BYTES - EDGE_BYTES

# Hashing allocates several values per byte of text, so it uses smaller batches than other operators.
HASH_BATCH_BYTES = TEXT_BATCH_BYTES // 4

LOCATION_COLUMNS = ("doc_id", "start", "length")
SPANS_TYPE = "array<struct<start: int, stop: int>>"
DIGESTS_SCHEMA = "doc_id long, start int, length int, digest long"
CHUNKS_SCHEMA = f"{DIGESTS_SCHEMA}, passages long"


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, spans_column: str = "removed_spans"
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from ``text`` and record them in ``spans_column``.

    Spans end on word boundaries, except in very long words, and never split a character. An exact copy of an
    earlier document becomes empty. Null, empty and short texts, and rows with a null id, are unchanged. Rows that
    share an id are deduplicated, keeping one with the maximum text.
    """
    deduped_docs = deduplicate_by_key(docs)
    spans = _compute_duplicate_spans(deduped_docs, min_bytes).withColumnRenamed(
        "spans", spans_column
    )
    empty_spans = array().cast(SPANS_TYPE)
    docs_with_spans = deduped_docs.drop(spans_column).join(
        apply_join_hint(spans, 64 + 32 * size(spans_column)), "doc_id", "left"
    )
    null_id_docs = docs.filter(col("doc_id").isNull()).withColumn(
        spans_column, empty_spans
    )
    removed_spans = coalesce(spans_column, empty_spans)
    text = when(
        size(removed_spans) > 0, _remove_spans(col("text"), removed_spans)
    ).otherwise(col("text"))
    return null_id_docs.unionByName(docs_with_spans).withColumns(
        {"text": text, spans_column: removed_spans}
    )


def find_duplicate_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``stop`` (zero-based UTF-8 offsets) of each duplicate span.

    A passage qualifies if it has at least ``min_bytes`` bytes or ``MIN_WORDS`` words; shorter ones are treated as
    common phrases and ignored. It must be delimited by whitespace or a text boundary, but may start or stop anywhere
    in a word of at least ``BOUNDARY_WINDOW_BYTES`` bytes, as in scripts without spaces. A passage is a duplicate if
    it occurs in a document with a smaller id, so the first document keeps it and repeats within one document do not
    count. Overlapping or adjacent passages are merged into one span. Rows with a null id are ignored, and rows that
    share an id are deduplicated, keeping the maximum text.
    """
    return _compute_duplicate_spans(
        deduplicate_by_key(docs.select("doc_id", "text")), min_bytes
    ).select("doc_id", inline("spans"))


def find_chunk_boundaries(texts: Texts) -> np.ndarray:
    """Return the chunk boundaries as offsets into ``texts.data``. Each text is chunked independently."""
    pad_positions = np.repeat(texts.offsets, BOUNDARY_WINDOW_BYTES)
    padded = np.insert(texts.data, pad_positions, 0)
    ranks = _rank_boundaries(padded)
    ranks[pad_positions + np.arange(len(pad_positions))] = 0
    window_mins = _sliding_extreme(np.minimum, ranks, BOUNDARY_WINDOW_BYTES)
    inner_ranks = ranks[BOUNDARY_WINDOW_BYTES - 1 : 1 - BOUNDARY_WINDOW_BYTES]
    # In a short repeating pattern every period ties for the minimum. Keep all ties, wherever the pattern started.
    boundaries = (
        np.flatnonzero(
            (
                _sliding_extreme(np.maximum, window_mins, BOUNDARY_WINDOW_BYTES)
                == inner_ranks
            )
            & (inner_ranks > 0)
        )
        + BOUNDARY_WINDOW_BYTES
        - 1
    )
    pads_before = np.searchsorted(
        texts.offsets + BOUNDARY_WINDOW_BYTES * np.arange(len(texts.offsets)),
        boundaries,
        side="right",
    )
    return np.union1d(boundaries - BOUNDARY_WINDOW_BYTES * pads_before, texts.offsets)


def _rank_boundaries(data: np.ndarray) -> np.ndarray:
    """Rank positions as chunk boundaries (1 is best): word starts, then other characters, each by gear hash."""
    # Vectorized form of hash = (hash << 1) + GEAR[byte]; each iteration doubles the window size.
    hashes, window_size = GEAR_TABLE.take(data), 1
    while window_size < GEAR_WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    penalties = (data[:-1] > SPACE).astype(np.uint16) + (data[1:] & 0xC0 == 0x80)
    return np.append(np.uint16(0), (penalties << 14 | hashes[:-1] >> 2) + 1)


def _sliding_extreme(op: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = op(values[:-step], values[step:])
        current_width += step
    return values


def _build_chunks(doc_ids: np.ndarray, texts: Texts, min_bytes: int) -> pa.RecordBatch:
    """Build one row per anchor chunk, with the span its passages cover and their combined digest as ``passages``."""
    starts, stops = _find_shortest_passages(texts, min_bytes)
    hash_spans = _make_polynomial_hasher(texts.data)
    passage_digests = hash_spans(starts, stops)
    # A passage under MIN_BYTES may not contain a whole chunk, so it is keyed by its own digest.
    is_short = stops - starts < MIN_BYTES
    short_batch = _build_digest_batch(
        doc_ids,
        texts,
        starts[is_short],
        stops[is_short],
        digest=passage_digests[is_short],
        passages=passage_digests[is_short],
    )
    starts = starts[~is_short]
    stops = stops[~is_short]
    passage_digests = passage_digests[~is_short]

    boundaries = find_chunk_boundaries(texts)
    anchor_chunks = _find_longest_chunks(boundaries, starts + CORE_START)
    group_offsets = find_run_offsets(anchor_chunks)
    chunks = anchor_chunks[group_offsets[:-1]]
    starts = starts[group_offsets[:-1]]
    stops = stops[group_offsets[1:] - 1]
    # Every passage whose core overlaps a chunk also contains these context bytes, which disambiguate common phrases.
    chunk_digests = hash_spans(
        boundaries[chunks + 1] - CORE_START, boundaries[chunks] + BOUNDARY_WINDOW_BYTES
    )
    chunk_batch = _build_digest_batch(
        doc_ids,
        texts,
        starts,
        stops,
        digest=chunk_digests,
        passages=segment_sums(mix64(passage_digests), group_offsets),
    )
    return pa.concat_batches([short_batch, chunk_batch])


def _find_longest_chunks(boundaries: np.ndarray, core_starts: np.ndarray) -> np.ndarray:
    """Return the index of the longest chunk overlapping each core region. Ties go to the last chunk."""
    lengths = np.diff(boundaries)
    sort_keys = lengths * len(boundaries) + np.arange(len(lengths))
    sort_keys = sort_keys.astype(np.min_scalar_type(sort_keys.max(initial=0)))
    return _sliding_extreme(np.maximum, np.repeat(sort_keys, lengths), CORE_BYTES)[
        core_starts
    ] % len(boundaries)


def _find_shortest_passages(
    texts: Texts, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted starts and stops of the shortest qualifying passage from each valid start and to each stop."""
    is_blank = texts.data <= SPACE
    can_start = np.append(True, is_blank)
    can_stop = np.append(is_blank, True)
    can_start[texts.offsets] = can_stop[texts.offsets] = True
    word_starts = np.flatnonzero(can_start[:-1] & ~is_blank)
    word_stops = np.flatnonzero(can_stop[1:] & ~is_blank) + 1
    long_words = np.flatnonzero(word_stops - word_starts >= BOUNDARY_WINDOW_BYTES)
    in_word_offsets = concat_ranges(
        word_starts[long_words], word_stops[long_words] - word_starts[long_words]
    )
    in_word_offsets = in_word_offsets[texts.data[in_word_offsets] & 0xC0 != 0x80]
    can_start[in_word_offsets] = can_stop[in_word_offsets] = True
    starts = np.flatnonzero(can_start)
    stops = np.flatnonzero(can_stop)

    last_words = np.searchsorted(word_stops, starts, side="right") + MIN_WORDS - 1
    min_stops = np.minimum(
        starts + min_bytes,
        np.append(word_stops, len(can_stop)).take(last_words, mode="clip"),
    )
    # Pair each start with its first qualifying stop, and with later stops that precede the next start's first one.
    first_stop_indices = np.searchsorted(stops, min_stops)
    counts = np.maximum(
        np.diff(first_stop_indices, append=len(stops)), first_stop_indices < len(stops)
    )
    starts = np.repeat(starts, counts)
    stops = stops[concat_ranges(first_stop_indices, counts)]
    in_one_text = (
        stops <= texts.offsets[np.searchsorted(texts.offsets, starts, side="right")]
    )
    return starts[in_one_text], stops[in_one_text]


def _find_candidate_passages(
    batch: pa.RecordBatch, texts: Texts, min_bytes: int
) -> pa.RecordBatch:
    """Return the location and digest of each minimal passage contained in the batch's ``spans``."""
    spans = batch["spans"].flatten()
    offsets = np.repeat(texts.offsets[:-1], batch["spans"].value_lengths())
    span_starts = offsets + spans.field("start").to_numpy()
    span_stops = offsets + spans.field("stop").to_numpy()
    starts, stops = _find_shortest_passages(texts, min_bytes)
    in_span = (
        stops
        <= np.append(0, span_stops)[np.searchsorted(span_starts, starts, side="right")]
    )
    starts = starts[in_span]
    stops = stops[in_span]
    hash_spans = _make_polynomial_hasher(texts.data)
    return _build_digest_batch(
        batch["doc_id"].to_numpy(),
        texts,
        starts,
        stops,
        digest=hash_spans(starts, stops),
    )


def _build_digest_batch(
    doc_ids: np.ndarray,
    texts: Texts,
    starts: np.ndarray,
    stops: np.ndarray,
    **digests: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per span, merging contiguous spans with equal digests to keep repeating patterns cheap."""
    doc_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
    run_offsets = find_run_offsets(
        doc_indices, *digests.values(), np.cumsum(starts > np.roll(stops, 1))
    )
    doc_indices = doc_indices[run_offsets[:-1]]
    starts = starts[run_offsets[:-1]]
    stops = stops[run_offsets[1:] - 1]
    locations = {
        "start": (starts - texts.offsets[doc_indices]).astype(np.int32),
        "length": (stops - starts).astype(np.int32),
    }
    digests = {
        name: values[run_offsets[:-1]].view(np.int64)
        for name, values in digests.items()
    }
    return pa.record_batch({"doc_id": doc_ids[doc_indices], **locations, **digests})


def _make_polynomial_hasher(
    data: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function mapping span starts and stops to 64-bit hashes, in O(1) per span using prefix sums."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumprod(np.broadcast_to(GOLDEN_RATIO, len(data)), out=prefix_sums[1:])
    prefix_sums[1:] *= BYTE_HASHES.take(data)
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_powers = np.cumprod(
        np.broadcast_to(np.uint64(pow(int(GOLDEN_RATIO), -1, 1 << 64)), len(data))
    )
    return (
        lambda starts, stops: (prefix_sums[stops] - prefix_sums[starts])
        * inverse_powers[starts]
    )


def _compute_duplicate_spans(deduped_docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return a checkpointed DataFrame of ``doc_id`` and ``spans`` for documents that contain duplicates."""
    docs = deduped_docs.select(col("doc_id").cast("long"), "text")
    is_later_doc = col("doc_id") > col("first_id")
    chunks = checkpoint(
        map_documents(
            docs,
            partial(_build_chunks, min_bytes=min_bytes),
            CHUNKS_SCHEMA,
            HASH_BATCH_BYTES,
        )
    )
    shared_chunks = _find_shared_spans(
        chunks, (F.min("passages") < F.max("passages")).alias("varies")
    )
    shared_chunks = checkpoint(
        shared_chunks.filter(is_later_doc | col("varies")).select(
            *LOCATION_COLUMNS, "passages", "varies"
        )
    )
    release_materialized(chunks)

    # Among documents where a chunk has identical passages, only the first needs a passage-level comparison.
    varying_chunks = shared_chunks.filter("varies")
    first_ids = varying_chunks.groupBy("passages").agg(
        F.min("doc_id").alias("first_id")
    )
    varying_chunks = checkpoint(
        lookup_join(varying_chunks, first_ids, "passages", how="inner").select(
            *LOCATION_COLUMNS, "first_id"
        )
    )
    candidate_spans = _merge_spans(varying_chunks.filter(~is_later_doc))

    def find_candidates(batches: Batches) -> Batches:
        return (
            _find_candidate_passages(batch, texts, min_bytes)
            for batch, texts in iter_text_batches(batches, HASH_BATCH_BYTES)
        )

    candidate_docs = docs.join(
        apply_join_hint(candidate_spans, 64 + 32 * size("spans")), "doc_id"
    )
    passages = checkpoint(map_batches(candidate_docs, find_candidates, DIGESTS_SCHEMA))
    duplicate_dfs = (
        shared_chunks.filter("NOT varies"),
        varying_chunks.filter(is_later_doc),
        _find_shared_spans(passages).filter(is_later_doc),
    )
    spans = _merge_spans(
        union_by_name(df.select(*LOCATION_COLUMNS) for df in duplicate_dfs)
    )
    release_materialized(shared_chunks, varying_chunks, candidate_spans, passages)
    return spans


def _find_shared_spans(spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Filter materialized spans to digests found in multiple documents, adding ``first_id`` and ``extra_aggs``.

    Only digests are shuffled. A heavily skewed digest is partially aggregated per task, and its join is split.
    """
    id_aggs = F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    digest_stats = spans.groupBy("digest").agg(*id_aggs, *extra_aggs)
    return lookup_join(
        spans,
        digest_stats.filter("first_id < last_id").drop("last_id"),
        "digest",
        how="inner",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per document."""
    window = Window.partitionBy("doc_id").orderBy("start", "length")
    stop = col("start") + col("length")
    prev_max_stop = F.max(stop).over(window.rowsBetween(Window.unboundedPreceding, -1))
    run_id = count_if("after_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    runs = (
        spans.withColumn("after_gap", col("start") > prev_max_stop)
        .withColumn("run", run_id)
        .groupBy("doc_id", "run")
    )
    merged_by_doc = runs.agg(
        F.min("start").alias("start"), F.max(stop).alias("stop")
    ).groupBy("doc_id")
    return checkpoint(
        merged_by_doc.agg(
            sort_array(collect_list(struct("start", "stop"))).alias("spans")
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["stop"])
    stops = concat(spans["start"], array(octet_length(text)))

    def extract_retained_parts(text_bytes: Column) -> Column:
        return zip_with(
            starts,
            stops,
            lambda start, stop: text_bytes.substr(start + 1, stop - start).cast(
                "string"
            ),
        )

    # The single-element array makes Spark copy the text's bytes once instead of once per part.
    return array_join(
        transform(array(text.cast("binary")), extract_retained_parts)[0], ""
    )
