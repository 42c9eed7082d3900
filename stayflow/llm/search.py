"""Exact top-k BM25 search over a sharded inverted index, with block-max WAND pruning.

Every shard is scored with corpus-wide statistics, so merging the per-shard top-k results is exact. Within a shard the
search maintains a threshold, the k-th best score so far, and applies the two pruning tests of Ding and Suel, "Faster
Top-k Document Retrieval Using Block-Max Indexes" (SIGIR 2011), vectorized over documents instead of using cursors:

1. Score the short posting lists. A document is a pivot if that score plus the long lists' maxima reaches the threshold.
2. Keep a pivot only if it still reaches the threshold using the long lists' maxima for its own block.
3. Score the remaining pivots against the long lists, highest upper bound first, raising the threshold along the way.
"""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, size, xxhash64

from stayflow.llm.arrays import (
    to_list_array,
    factorize,
    find_sorted_matches,
    lookup_sorted,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from stayflow.llm.frames import (
    Batches,
    checkpoint,
    deduplicate_by_key,
    split_by_hash,
    map_batches,
    map_documents,
    temporary_broadcasts,
)
from stayflow.llm.texts import Texts
from stayflow.operators.combine import union_by_name
from stayflow.scratch import create_scratch_dir, release_materialized

DOCS_PER_BLOCK = 8
# A posting list counts as long if it contains at least 1/N of its shard's documents.
LONG_POSTING_LIST_DIVISOR = 8
# About one in N shards is searched first to get initial score thresholds for the remaining shards.
SHARD_SAMPLE_INTERVAL = 8
# Term scores are rounded up to a multiple of this, so sums are exact and identical documents tie across shards.
SCORE_UNIT = 2.0**-30

# Each array is serialized in NumPy's .npy format, using the narrowest dtype that fits.
SHARD_ARRAYS = (
    "doc_ids",
    "terms",
    "doc_lengths",
    "list_lengths",
    "postings",
    "frequencies",
)
SHARD_SCHEMA = "shard long, n_docs long, n_words long, " + ", ".join(
    f"{name} binary" for name in SHARD_ARRAYS
)


@dataclass(frozen=True)
class BM25:
    """BM25 parameters.

    A term scores ``ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean))``.
    """

    k1: float = 1.2
    b: float = 0.75


def build_index(docs: DataFrame, shard_bytes: int = 16 << 20) -> DataFrame:
    """Build an inverted index with one row per shard of about ``shard_bytes`` of text. It can be saved like any table.

    Texts are split into terms on ASCII whitespace and ASCII-lowercased. No text is shuffled. Null and empty texts
    count as documents of length 0. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping
    the lexicographically greatest text.
    """
    return checkpoint(
        map_documents(
            deduplicate_by_key(docs.select("doc_id", "text")),
            _build_shard,
            SHARD_SCHEMA,
            shard_bytes,
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bm25: BM25 = BM25(),
    block_terms: int = 1 << 21,
):
    """Return ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score`` for the top ``k`` documents of each query.

    ``queries`` has ``query_id`` and ``text``; each distinct term in the text counts once. Ties are broken by
    ``doc_id``. Documents that match no term are excluded, so a null or empty query returns no rows. Null and
    duplicate query ids are handled as in ``build_index``. Queries are broadcast one block at a time, with about
    ``block_terms`` terms per block.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_docs = deduplicate_by_key(
        queries.select(col("query_id").alias("doc_id"), "text")
    )
    query_terms = checkpoint(
        map_documents(
            query_docs, _extract_query_terms, "query_id long, terms array<long>"
        )
    )
    n_docs, n_words = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    corpus = CorpusStats(n_docs or 0, n_words / n_docs if n_words else 1.0, bm25)
    hits_dir = create_scratch_dir(index.sparkSession, "stayflow-hits")
    for block in split_by_hash(query_terms, size("terms") + 1, block_terms):
        with temporary_broadcasts(index.sparkSession) as broadcast:
            _search_query_block(index, block, corpus, k, broadcast).write.mode(
                "append"
            ).parquet(hits_dir)
    release_materialized(query_terms)
    return index.sparkSession.read.schema(
        "query_id long, rank int, doc_id long, score double"
    ).parquet(hits_dir)


@dataclass(frozen=True)
class CorpusStats:
    n_docs: int
    mean_length: float
    bm25: BM25


@dataclass(frozen=True)
class _QueryBatch:
    """Dictionary-encoded queries. The terms of query ``i`` are ``vocabulary[terms[offsets[i]:offsets[i + 1]]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    vocabulary: np.ndarray
    idf: np.ndarray


class Shard:
    """One shard's posting lists for a vocabulary of query terms, with precomputed BM25 scores."""

    def __init__(
        self,
        arrays: dict[str, np.ndarray],
        vocabulary: np.ndarray,
        idf: np.ndarray,
        corpus: CorpusStats,
    ):
        self.doc_ids = arrays["doc_ids"]
        k1 = corpus.bm25.k1
        b = corpus.bm25.b
        self.fully_scored = 0
        matched, list_indices = find_sorted_matches(arrays["terms"], vocabulary)
        self._lengths = np.zeros(len(vocabulary), np.int64)
        self._lengths[matched] = arrays["list_lengths"][list_indices]
        self._starts = lengths_to_offsets(self._lengths)
        posting_indices = concat_ranges(
            lengths_to_offsets(arrays["list_lengths"])[list_indices],
            self._lengths[matched],
        )
        self._docs = arrays["postings"][posting_indices].astype(np.int64)
        frequencies = arrays["frequencies"][posting_indices]
        length_norm = k1 * (1 - b + b * (arrays["doc_lengths"] / corpus.mean_length))
        scores = (
            np.repeat(idf, self._lengths)
            * frequencies
            * (k1 + 1)
            / (frequencies + length_norm[self._docs])
        )
        self._scores = np.ceil(scores / SCORE_UNIT) * SCORE_UNIT

        # Store long lists as a dense matrix indexed by document, so seeking to a pivot is O(1).
        long_terms = np.flatnonzero(
            self._lengths
            >= max(len(self.doc_ids) / LONG_POSTING_LIST_DIVISOR, DOCS_PER_BLOCK)
        )
        n_blocks = -(-len(self.doc_ids) // DOCS_PER_BLOCK)
        postings = concat_ranges(self._starts[long_terms], self._lengths[long_terms])
        self._long_scores = np.zeros((n_blocks * DOCS_PER_BLOCK, len(long_terms)))
        self._long_scores[
            self._docs[postings],
            offsets_to_segment_ids(lengths_to_offsets(self._lengths[long_terms])),
        ] = self._scores[postings]
        self._block_maxima = (
            self._long_scores.reshape(n_blocks, DOCS_PER_BLOCK, len(long_terms))
            .max(axis=1)
            .T.copy()
        )
        self._list_maxima = self._block_maxima.max(axis=1)
        self._long_number = np.full(len(vocabulary), -1)
        self._long_number[long_terms] = np.arange(len(long_terms))

    def top(
        self, terms: np.ndarray, k: int, threshold: float = SCORE_UNIT
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents that score at least ``threshold``."""
        long_indices = self._long_number[terms]
        short_terms = terms[long_indices < 0]
        long_lists = long_indices[long_indices >= 0]
        postings = concat_ranges(self._starts[short_terms], self._lengths[short_terms])
        partial_scores = np.bincount(
            self._docs.take(postings), self._scores.take(postings), len(self.doc_ids)
        )

        pivots = np.flatnonzero(
            partial_scores >= threshold - self._list_maxima[long_lists].sum()
        )
        upper_bounds = (
            partial_scores[pivots]
            + self._block_maxima[long_lists].sum(axis=0)[pivots // DOCS_PER_BLOCK]
        )
        ids = self.doc_ids[:0]
        scores = np.zeros(0)
        batch_size = 4 * k
        while len(remaining := np.flatnonzero(upper_bounds >= threshold)):
            pivots = pivots[remaining]
            upper_bounds = upper_bounds[remaining]
            selected = np.argpartition(
                -upper_bounds, min(batch_size, len(upper_bounds)) - 1
            )[:batch_size]
            docs, upper_bounds[selected] = pivots[selected], -1
            ids = np.append(ids, self.doc_ids[docs])
            scores = np.append(
                scores,
                partial_scores[docs]
                + self._long_scores[docs[:, None], long_lists].sum(axis=1),
            )
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            batch_size = 4 * batch_size
            threshold = max(threshold, scores[-1]) if len(top_k) == k else threshold
            self.fully_scored += len(docs)
        return ids[scores >= threshold], scores[scores >= threshold]


def _build_shard(doc_ids: np.ndarray, texts: Texts) -> pa.RecordBatch:
    """Build one index shard. Ordering documents by length keeps scores in a block similar and block maxima tight."""
    words = texts.words()
    length_order = np.argsort(words.counts, kind="stable")
    terms, term_doc_keys = factorize(words.hashes.view(np.int64))
    term_doc_keys *= len(doc_ids)
    term_doc_keys += np.repeat(np.argsort(length_order), words.counts)
    term_doc_keys.sort()
    run_offsets = find_run_offsets(term_doc_keys)
    term_indices, postings = np.divmod(term_doc_keys[run_offsets[:-1]], len(doc_ids))
    arrays = (
        words.counts[length_order],
        np.bincount(term_indices),
        postings,
        np.diff(run_offsets),
    )
    downcast = [
        values.astype(np.min_scalar_type(values.max(initial=0))) for values in arrays
    ]
    columns = {
        name: [_serialize_array(values)]
        for name, values in zip(SHARD_ARRAYS, (doc_ids[length_order], terms, *downcast))
    }
    return pa.record_batch(
        {
            "shard": doc_ids[:1],
            "n_docs": [len(doc_ids)],
            "n_words": [len(term_doc_keys)],
            **columns,
        }
    )


def _serialize_array(values: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values)
    return buffer.getvalue()


def _extract_query_terms(query_ids: np.ndarray, texts: Texts) -> pa.RecordBatch:
    words = texts.words()
    terms = [
        np.unique(hashes)
        for hashes in np.split(words.hashes.view(np.int64), words.offsets[1:-1])
    ]
    offsets = lengths_to_offsets([len(hashes) for hashes in terms])
    return pa.record_batch(
        {"query_id": query_ids, "terms": to_list_array(np.concatenate(terms), offsets)}
    )


def _load_shards(batches: Batches) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        names = set(SHARD_ARRAYS) & set(batch.schema.names)
        for row in range(len(batch)):
            yield {
                name: np.load(io.BytesIO(batch[name][row].as_py())) for name in names
            }


def _search_query_block(
    index: DataFrame, block: DataFrame, corpus: CorpusStats, k: int, broadcast: Callable
) -> DataFrame:
    """Return the top ``k`` hits for each query in ``block``.

    Driver memory is bounded by the block: only its terms, their statistics and one threshold per query are collected.
    """
    table = block.toArrow()
    term_lists = table["terms"].combine_chunks()
    vocabulary, terms = factorize(term_lists.flatten().to_numpy())
    partial_counts = map_batches(
        index.select("terms", "list_lengths"),
        partial(_count_doc_frequencies, broadcast(vocabulary)),
        "term long, holders long",
    )
    doc_freqs = _lookup_values(
        vocabulary, partial_counts.groupBy("term").agg(F.sum("holders")), 0
    )
    idf = np.log1p((corpus.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    query_ids = table["query_id"].to_numpy()
    offsets = lengths_to_offsets(term_lists.value_lengths().to_numpy())
    queries_bc = broadcast(_QueryBatch(query_ids, offsets, terms, vocabulary, idf))

    def find_hits(shards: DataFrame, thresholds: np.ndarray) -> DataFrame:
        search_fn = partial(
            _search_shards, queries_bc, broadcast(thresholds), corpus, k
        )
        return map_batches(
            shards, search_fn, "query_id long, doc_id long, score double"
        )

    is_sampled = pmod(xxhash64("shard"), lit(SHARD_SAMPLE_INTERVAL)) == 0
    sample_hits = checkpoint(
        _top_k_hits(
            find_hits(index.filter(is_sampled), np.full(len(query_ids), SCORE_UNIT)), k
        )
    )
    thresholds = _lookup_values(
        query_ids,
        sample_hits.filter(col("rank") == k).select("query_id", "score"),
        SCORE_UNIT,
    )
    return _top_k_hits(
        union_by_name(
            [sample_hits.drop("rank"), find_hits(index.filter(~is_sampled), thresholds)]
        ),
        k,
    )


def _lookup_values(
    keys: np.ndarray, lookup_df: DataFrame, default: float
) -> np.ndarray:
    sorted_keys, values = lookup_df.toArrow().sort_by(lookup_df.columns[0]).columns
    return lookup_sorted(sorted_keys.to_numpy(), values.to_numpy(), keys, default)


def _count_doc_frequencies(vocabulary: Broadcast, batches: Batches) -> Batches:
    doc_freqs = np.zeros(len(vocabulary.value), np.int64)
    for shard in _load_shards(batches):
        matched, list_indices = find_sorted_matches(shard["terms"], vocabulary.value)
        doc_freqs[matched] += shard["list_lengths"][list_indices]
    yield pa.record_batch(
        {"term": vocabulary.value[doc_freqs > 0], "holders": doc_freqs[doc_freqs > 0]}
    )


def _search_shards(
    shared: Broadcast,
    thresholds: Broadcast,
    corpus: CorpusStats,
    k: int,
    batches: Batches,
) -> Batches:
    """Search a task's shards in turn, using each shard's results to raise the thresholds for the next."""
    queries, thresholds = shared.value, thresholds.value.copy()
    for arrays in _load_shards(batches) if len(queries.ids) else ():
        shard = Shard(arrays, queries.vocabulary, queries.idf, corpus)
        term_lists = np.split(queries.terms, queries.offsets[1:-1])
        ids, scores = zip(
            *(
                shard.top(terms, k, threshold)
                for terms, threshold in zip(term_lists, thresholds)
            )
        )
        thresholds = np.maximum(
            thresholds,
            [top_scores[-1] if len(top_scores) == k else 0 for top_scores in scores],
        )
        query_ids = np.repeat(queries.ids, [len(top_ids) for top_ids in ids])
        yield pa.record_batch(
            {
                "query_id": query_ids,
                "doc_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` hits per query. Spark applies the limit within each task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    )
    return hits.select("query_id", rank.alias("rank"), "doc_id", "score").filter(
        col("rank") <= k
    )
