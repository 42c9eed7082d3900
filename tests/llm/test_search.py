import io
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stayflow.llm.queries import similar_documents
from stayflow.llm.search import (
    BM25,
    SHARD_ARRAYS,
    CorpusStats,
    Shard,
    build_index,
    search,
)
from stayflow.llm.texts import Texts
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    run_statement,
    split_words,
)


def brute_force_search(docs, queries, k, bm25=BM25()):
    tf_by_doc = {doc_id: Counter(split_words(text)) for doc_id, text in docs}
    doc_freqs = Counter(term for tf in tf_by_doc.values() for term in tf)
    avg_doc_length = sum(tf.total() for tf in tf_by_doc.values()) / len(tf_by_doc)

    def bm25_score(terms, tf):
        length_norm = bm25.k1 * (1 - bm25.b + bm25.b * tf.total() / avg_doc_length)
        idf = {
            term: math.log(
                1 + (len(tf_by_doc) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in terms
        }
        return math.fsum(
            idf[term] * tf[term] * (bm25.k1 + 1) / (tf[term] + length_norm)
            for term in terms
        )

    results = {}
    for query_id, text in queries:
        terms = set(split_words(text))
        ranked = sorted(
            (-bm25_score(terms & tf.keys(), tf), doc_id)
            for doc_id, tf in tf_by_doc.items()
            if terms & tf.keys()
        )
        results |= {
            (query_id, rank, doc_id): -neg_score
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
        }
    return results


def make_queries_df(spark, rows):
    return make_df(spark, rows).withColumnRenamed("doc_id", "query_id")


@pytest.mark.parametrize(
    "k, shard_bytes, block_terms, bm25",
    [(10, 1 << 24, 1 << 20, BM25()), (3, 6000, 500, BM25(0.9, 0.4))],
)
def test_search_matches_brute_force_across_shard_and_block_sizes(
    spark, k, shard_bytes, block_terms, bm25
):
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    generate_text(seed % 400, 5 + seed % 400 % 150)
                    for seed in range(600)
                ),
            ]
        )
    )
    docs += [(1000 + i, "the same words again") for i in range(30)]
    queries = [
        *docs[:12],
        *docs[::25],
        (-1, "THE"),
        (-2, "same"),
        (-3, "nowhere-to-be-found"),
    ]
    index = build_index(make_df(spark, docs, partitions=3), shard_bytes)
    results = search(
        index, make_queries_df(spark, queries), k, bm25, block_terms
    ).collect()
    assert {row[:3]: row.score for row in results} == pytest.approx(
        brute_force_search(docs, queries, k, bm25)
    )
    assert len(results) == len({row[:2] for row in results})


def test_query_block_broadcast_is_destroyed_before_next_block(spark, monkeypatch):
    docs = [(i, generate_text(i, 40)) for i in range(12)]
    index = build_index(make_df(spark, docs))
    original_broadcast = spark.sparkContext.broadcast
    broadcasts = []
    active_counts = []

    def spy_broadcast(value):
        broadcasts.append(original_broadcast(value))
        active_counts.append(
            sum(broadcast._jbroadcast.isValid() for broadcast in broadcasts)
        )
        return broadcasts[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    assert search(
        index, make_queries_df(spark, docs), k=1, block_terms=150
    ).count() == len(docs)
    assert len(broadcasts) >= 3 * max(active_counts)


def test_block_max_pruning_skips_full_scoring_for_most_documents(spark):
    texts = [generate_text(seed, 60) for seed in range(3000)]
    (shard_row,) = build_index(make_df(spark, enumerate(texts), partitions=1)).collect()
    arrays = {name: np.load(io.BytesIO(shard_row[name])) for name in SHARD_ARRAYS}
    idf = np.log1p((3000.5 - arrays["list_lengths"]) / (arrays["list_lengths"] + 0.5))
    shard = Shard(arrays, arrays["terms"], idf, CorpusStats(3000, 60.0, BM25()))
    query_terms = np.searchsorted(
        arrays["terms"], np.unique(Texts.of(texts[7:8]).words().hashes.view(np.int64))
    )
    assert shard.top(query_terms, 10)[0][0] == 7
    assert shard.fully_scored < 300


def test_handles_null_and_duplicate_ids_column_name_collisions_and_long_text(spark):
    long_text = generate_text(1, 200_000) + " needle"
    docs_df = make_df(
        spark, [(1, "a b"), (1, "a b"), (None, "needle"), (2, long_text)]
    ).withColumn("score", lit("stale"))
    queries_df = make_queries_df(
        spark, [(9, "needle"), (9, "needle"), (None, "a")]
    ).withColumn("doc_id", lit(0))
    index = build_index(docs_df)
    assert_rows_equal(search(index, queries_df).drop("score"), [(9, 1, 2)])
    assert search(index, make_queries_df(spark, [])).count() == 0
    assert search(build_index(make_df(spark, [(1, None)])), queries_df).count() == 0


def test_query_matches_reference_sql(spark, any_corpus):
    assert_rows_equal(
        similar_documents(spark, any_corpus),
        run_statement("similar_documents", any_corpus),
    )
