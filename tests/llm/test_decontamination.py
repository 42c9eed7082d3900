import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stayflow.llm.decontamination import (
    BenchmarkIndex,
    LeakSearchConfig,
    find_closest_match,
    drop_contaminated,
    find_leaks,
    tokenize_normalized,
    cgk_walk,
)
from stayflow.llm.queries import benchmark_leaks
from stayflow.llm.texts import Texts
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    generate_text,
    read_stored_rows,
)

BENCHMARK_ITEMS = [generate_text(1000 + i, 12 + 2 * i) for i in range(40)]


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance from `pattern` to any substring of `text`, and where that match ends.

    Reference implementation that evaluates the full dynamic programming matrix.
    """
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def test_find_closest_match_returns_exact_edit_distance():
    rng = random.Random(0)
    for _ in range(300):
        pattern = rng.choices(range(3), k=rng.randint(1, 80))
        text = rng.choices(range(3), k=rng.randint(0, 90))
        assert find_closest_match(pattern, text) == min_substring_edit_distance(
            pattern, text
        )


def test_cgk_embedding_maps_small_edit_distance_to_small_hamming_distance():
    def embed(text, step_seeds):
        symbols = tokenize_normalized(Texts.of([text])).hashes
        position = np.zeros(1, np.int64)
        embedding = []
        for step_seed in step_seeds:
            embedding.append(
                symbols[position[0]] if position[0] < len(symbols) else np.uint64(0)
            )
            position = cgk_walk(symbols, position, [step_seed])
        return np.array(embedding)

    text = generate_text(1, 100)
    edited_distances = []
    unrelated_distances = []
    for seed in range(21):
        step_seeds = np.random.default_rng(seed).integers(
            1 << 64, size=300, dtype=np.uint64
        ) | np.uint64(1)
        edited_distances.append(
            (
                embed(text, step_seeds)
                != embed(apply_random_edits(text, 1, seed), step_seeds)
            ).sum()
        )
        unrelated_distances.append(
            (
                embed(text, step_seeds)
                != embed(generate_text(seed + 2, 100), step_seeds)
            ).sum()
        )
    assert np.median(edited_distances) < 30 < 150 < np.median(unrelated_distances)


@pytest.mark.parametrize("target", [0.8, 0.95])
def test_meets_target_recall_at_max_edits(target):
    config = LeakSearchConfig(target_recall=target)
    item_ids = [i % len(BENCHMARK_ITEMS) for i in range(800)]
    passages = [
        apply_random_edits(
            BENCHMARK_ITEMS[item_id], config.max_edits(12 + 2 * item_id), seed
        )
        for seed, item_id in enumerate(item_ids)
    ]
    texts = [
        f"{generate_text(seed, seed % 30)} {passage} {generate_text(5000 + seed, 20)}"
        for seed, passage in enumerate(passages)
    ]
    leaks_per_text = (
        BenchmarkIndex(range(len(BENCHMARK_ITEMS)), BENCHMARK_ITEMS, config)
        .leaks(Texts.of(texts))
        .to_pylist()
    )
    assert np.mean([len(leaks) for leaks in leaks_per_text]) >= target
    for text, item_id, leaks in list(zip(texts, item_ids, leaks_per_text))[:80]:
        for leak in leaks:
            assert leak["item_id"] == item_id
            assert (leak["edits"], leak["end_word"]) == min_substring_edit_distance(
                BENCHMARK_ITEMS[item_id].split(), text.split()
            )


@pytest.mark.parametrize("replacement", [[], ["reworded"]])
@pytest.mark.parametrize("layout", ["start", "end", "both ends", "even"])
def test_meets_target_recall_regardless_of_edit_positions(layout, replacement):
    config = LeakSearchConfig()
    items = [generate_text(2000 + i, 30 + i % 30) for i in range(300)]
    texts = []
    for seed, item in enumerate(items):
        words = item.split()
        n_words = len(words)
        n_edits = config.max_edits(len(words))
        edit_positions = {
            "start": range(n_edits),
            "end": range(n_words - n_edits, n_words),
            "both ends": [*range(n_edits - 1), n_words - 1],
            "even": range(3, n_words, 6)[:n_edits],
        }[layout]
        for pos in reversed(edit_positions):
            words[pos : pos + 1] = replacement
        texts.append(
            " ".join(
                [
                    generate_text(seed, seed % 20),
                    *words,
                    generate_text(5000 + seed, seed % 7),
                ]
            )
        )
    leaks_per_text = (
        BenchmarkIndex(range(len(items)), items, config)
        .leaks(Texts.of(texts))
        .to_pylist()
    )
    hits = [
        [leak["item_id"] for leak in leaks] == [item_id]
        for item_id, leaks in enumerate(leaks_per_text)
    ]
    assert np.mean(hits) >= config.target_recall
    for item, text, leaks in list(zip(items, texts, leaks_per_text))[:30]:
        for leak in leaks:
            assert (leak["edits"], leak["end_word"]) == min_substring_edit_distance(
                item.split(), text.split()
            )


def test_higher_target_recall_uses_more_hash_tables():
    low_recall_index, high_recall_index = (
        BenchmarkIndex(
            range(len(BENCHMARK_ITEMS)),
            BENCHMARK_ITEMS,
            LeakSearchConfig(target_recall=target),
        )
        for target in (0.5, 0.99)
    )
    assert len(low_recall_index.tables) < len(high_recall_index.tables)


def test_finds_unedited_items_but_not_partial_or_heavily_edited_items():
    items = [*BENCHMARK_ITEMS, "single", "just two", "住みやすい部屋でした"]
    index = BenchmarkIndex(range(len(items)), items, LeakSearchConfig())
    reformatted = ["Q: “" + item.upper().replace(" ", ",\n ") + "”" for item in items]
    for texts in (
        items,
        reformatted,
        [f"{generate_text(1, 3000)} {item}" for item in items],
    ):
        leaks_per_text = index.leaks(Texts.of(texts)).to_pylist()
        assert [
            [(leak["item_id"], leak["edits"]) for leak in leaks]
            for leaks in leaks_per_text
        ] == [[(item_id, 0)] for item_id in range(len(items))]
    halves = [
        " ".join(half)
        for item in BENCHMARK_ITEMS
        for half in np.array_split(item.split(), 2)
    ]
    heavily_edited = [
        " ".join(word if pos % 3 else "gone" for pos, word in enumerate(item.split()))
        for item in BENCHMARK_ITEMS
    ]
    assert not any(index.leaks(Texts.of(halves + heavily_edited)).to_pylist())


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_edge_case_results_are_independent_of_block_size(spark, block_bytes):
    config = LeakSearchConfig(block_bytes=block_bytes)
    contaminated_rows = [
        (100, BENCHMARK_ITEMS[0]),
        (100, BENCHMARK_ITEMS[0]),
        (None, f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[2]}"),
    ]
    docs_df = make_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), *contaminated_rows]
    ).withColumn("item_id", lit("mine"))
    items = [
        (0, BENCHMARK_ITEMS[0]),
        (0, BENCHMARK_ITEMS[0]),
        (1, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[2]),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    benchmark_df = make_df(spark, items, "benchmark")
    expected = [
        (100, 0, 12, 0, 12),
        (100, 0, 12, 0, 12),
        (None, 1, 14, 0, 14),
        (None, None, 16, 0, 44),
    ]
    assert_rows_equal(find_leaks(docs_df, benchmark_df, config), expected)
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df, config),
        [(*row, "mine") for row in enumerate(EDGE_CASE_TEXTS)],
    )


def test_empty_benchmark_keeps_all_documents(spark):
    clean_df = drop_contaminated(
        make_df(spark, enumerate(EDGE_CASE_TEXTS)), make_df(spark, [], "benchmark")
    )
    assert_rows_equal(clean_df, enumerate(EDGE_CASE_TEXTS))


def test_query_finds_all_verbatim_matches(spark, any_corpus):
    docs = read_stored_rows(any_corpus, "documents")
    items = read_stored_rows(any_corpus, "benchmark")
    non_empty_pairs = [
        (doc, item) for doc in docs for item in items if doc["text"] and item["text"]
    ]
    verbatim_matches = {
        (doc["doc_id"], item["item_id"])
        for doc, item in non_empty_pairs
        if item["text"] in doc["text"]
    }
    assert_rows_equal(
        benchmark_leaks(spark, any_corpus)
        .filter("edits = 0")
        .select("doc_id", "item_id"),
        verbatim_matches,
    )
