import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stayflow.llm import jaccard
from stayflow.llm.arrays import lengths_to_offsets
from stayflow.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
    count_overlaps,
)
from stayflow.llm.queries import near_duplicate_links
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    generate_text,
    run_statement,
    split_words,
)


def brute_force_clusters(rows, config=SimilarityConfig()):
    shingles, shingle_size = {}, config.shingle_words
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = dict.fromkeys(shingles, 0)
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if a and b and len(a & b) >= Fraction(str(config.threshold)) * len(a | b):
            link_counts[id_a], link_counts[id_b] = (
                link_counts[id_a] + 1,
                link_counts[id_b] + 1,
            )
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    ]


def make_near_duplicate_corpus():
    """Build shuffled (doc_id, text) rows covering several near-duplicate patterns.

    Includes a large cluster near the similarity threshold, a chain of overlapping texts,
    exact duplicates, and short texts dominated by a shared passage.
    """
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    passage = generate_text(3, 60)
    texts = [apply_random_edits(base_text, seed % 7, seed) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{passage} {generate_text(100 + seed, seed)}" for seed in range(40)]
    texts += (
        [generate_text(200 + seed % 15, 30) for seed in range(25)]
        + EDGE_CASE_TEXTS
        + [None, ""]
    )
    random.Random(0).shuffle(texts)
    return [(3 * i - 50, text) for i, text in enumerate(texts)]


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 9)
    monkeypatch.setattr(jaccard, "STRIPE_BYTES", 9000)


@pytest.fixture
def sent_to_tiles(monkeypatch):
    """Record the number of rows each matrix multiplication sends to its tiles."""
    original_map_batches = jaccard.map_batches
    row_counts = []

    def spy_map_batches(df, *args):
        row_counts.append(df.count())
        return original_map_batches(df, *args)

    monkeypatch.setattr(jaccard, "map_batches", spy_map_batches)
    return row_counts


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(2, 0.9)])
def test_jaccard_join_matches_brute_force(spark, similarity):
    rows = make_near_duplicate_corpus()
    assert_rows_equal(
        jaccard_join(make_df(spark, rows), similarity),
        brute_force_clusters(rows, similarity),
    )


def test_preserves_links_across_blocks_and_batches(spark, configure, tiny_blocks):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rows = make_near_duplicate_corpus()
    expected = brute_force_clusters(rows)
    assert_rows_equal(jaccard_join(make_df(spark, rows, partitions=3)), expected)
    assert_rows_equal(
        near_duplicate_groups(make_df(spark, rows, partitions=3)),
        [row[:3] for row in expected],
    )


def test_overlapping_documents_below_threshold_are_sent_to_one_tile_each(
    spark, sent_to_tiles
):
    passage = generate_text(1, 84)
    docs_df = make_df(
        spark,
        [(i, f"{passage} own{i} {generate_text(100 + i, 19)}") for i in range(200)],
    )
    assert near_duplicate_groups(docs_df).filter("doc_id = component_id").count() == 200
    assert sent_to_tiles == [200]


def test_counts_links_between_close_duplicates_without_block_multiplication(
    spark, tiny_blocks, sent_to_tiles
):
    base_text = generate_text(1, 200)
    lightly_edited = [
        apply_random_edits(base_text, 2, seed % 180) for seed in range(200)
    ]
    heavily_edited = [apply_random_edits(base_text, 5, -seed) for seed in range(6)]
    rows = list(enumerate(lightly_edited + heavily_edited))
    assert_rows_equal(jaccard_join(make_df(spark, rows)), brute_force_clusters(rows))
    assert sum(sent_to_tiles) < 3 * len(rows)


@pytest.mark.parametrize("join", [jaccard_join, near_duplicate_groups])
def test_templated_pages_are_compared_with_template_but_not_each_other(
    spark, tiny_blocks, sent_to_tiles, join
):
    template = generate_text(1, 84)
    rows = [
        (i, f"{template} own{i} {generate_text(100 + i, 19)}") for i in range(200)
    ] + [(200, template)]
    joined_df = join(make_df(spark, rows))
    assert_rows_equal(
        joined_df, [row[: len(joined_df.columns)] for row in brute_force_clusters(rows)]
    )
    assert sum(sent_to_tiles) < 8 * len(rows)


def test_links_are_exact_for_large_groups_near_size_bounds(spark, tiny_blocks):
    """With 60 shared shingles, two equal-sized texts link only if each has at most 10 unique shingles."""
    template = generate_text(1, 64)
    suffixes = [
        " ".join(f"own{i}-{pos}" for pos in range(8 + i % 5)) for i in range(60)
    ]
    rows = [(i, f"{template} {suffix}") for i, suffix in enumerate(suffixes)]
    assert_rows_equal(jaccard_join(make_df(spark, rows)), brute_force_clusters(rows))


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A b c d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
    ]
    assert_rows_equal(
        jaccard_join(make_df(spark, rows)),
        [(1, 3, 1, 1), (2, 4, 1, 1), (3, 2, 3, 0), (4, 3, 4, 0)],
    )


def test_sparse_product_matches_dense_product(monkeypatch):
    monkeypatch.setattr(jaccard, "PRODUCTS_AT_ONCE", 1000)
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n_rows, 900)) < np.geomspace(0.005, 0.9, 900)
        for n_rows in (70, 110)
    )
    csr_matrices = [
        (np.nonzero(matrix)[1], lengths_to_offsets(matrix.sum(axis=1)))
        for matrix in (left, right)
    ]
    assert np.array_equal(
        count_overlaps(*csr_matrices), left.astype(int) @ right.T.astype(int)
    )


def test_drop_near_duplicates_keeps_one_document_per_cluster_and_preserves_columns(
    spark,
):
    text = generate_text(1, 100_000)
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(text, 50, 0)),
        (None, text),
        (8, None),
        (9, None),
        (10, ""),
    ]
    docs_df = make_df(spark, rows).withColumns(
        {"component_id": lit("mine"), "row": lit(0)}
    )
    expected = [(5, text), (None, text), (8, None), (9, None), (10, "")]
    assert_rows_equal(
        drop_near_duplicates(docs_df), [(*row, "mine", 0) for row in expected]
    )


def test_query_matches_reference_sql(spark, any_corpus):
    assert_rows_equal(
        near_duplicate_links(spark, any_corpus),
        run_statement("near_duplicate_links", any_corpus),
    )
