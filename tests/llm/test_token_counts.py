import random
from functools import cache

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stayflow.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from stayflow.llm.texts import Texts
from stayflow.llm.token_counts import (
    max_prefix_length,
    token_count,
    truncated_text,
    with_prefix_counts,
)
from stayflow.llm.tokenization import (
    WordCache,
    broadcast_tokenizer,
    resolve_tokenizer_path,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text, read_stored_rows

TEXT_FRAGMENTS = [
    *(
        "a",
        "aaa",
        "The",
        "unbelievable",
        "tion",
        "re",
        "ll",
        "'",
        "'s",
        "'re",
        "'LL",
        "'ve",
        "7",
        "2026",
        "½",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "\0",
    ),
    *(
        ".",
        ", ",
        ". ",
        "!!!",
        "----",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "|>",
    ),
    *(
        "é",
        "É",
        "e\u0301",
        "\u0323",
        "\u0307",
        "İ",
        "Σ",
        "ß",
        "ﬁ",
        "\u212b",
        "\u0958",
        "\u1112\u1161\u11ab",
    ),
    *("住", "か\u3099", "🙂", "👩\u200d💻", "น้ำ"),
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(count)
    ]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_counts(name: str, texts: list[str]) -> list[int]:
    return [len(library(name).encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_prefix_counts_match_reference_tokenizer(spark, name):
    texts = [
        *generate_edge_case_texts(1500),
        generate_text(1, 100),
        *(text and text[:200] for text in EDGE_CASE_TEXTS),
    ]
    for row in with_prefix_counts(
        make_df(spark, enumerate(texts)), resolve_tokenizer_path(name)
    ).collect():
        text = row.text or ""
        assert row.prefix_tokens == reference_token_counts(
            name, [text[:end] for end in range(len(text) + 1)]
        ), repr(text)


def test_counts_long_texts_and_words_without_truncation(spark):
    texts = [
        generate_text(2, 200_000),
        generate_text(3, 20_000).replace(" ", ""),
        "a" + " " * 100_000 + "b",
        "-" * 50_000,
    ]
    counts_df = with_prefix_counts(
        make_df(spark, enumerate(texts)), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    assert_rows_equal(
        counts_df.select("doc_id", token_count()),
        enumerate(reference_token_counts(COUNTING_TOKENIZER, texts)),
    )


def test_truncation_finds_longest_prefix_when_token_counts_are_non_monotonic(spark):
    text = "an unbelievable story"
    assert reference_token_counts(
        COUNTING_TOKENIZER, ["an unbelievabl", "an unbelievable "]
    ) > [2, 2]
    docs_df = make_df(spark, [(1, text), (1, text), (None, None), (3, "")]).withColumn(
        "prefix_tokens", lit("stale")
    )
    counts_df = with_prefix_counts(docs_df, resolve_tokenizer_path(COUNTING_TOKENIZER))
    result_df = counts_df.select(
        "doc_id",
        truncated_text(2),
        truncated_text(9),
        max_prefix_length(0),
        token_count(lit(2)),
        token_count(),
    )
    empty_text_rows = [(None, None, None, 0, 0, 0), (3, "", "", 0, 0, 0)]
    assert_rows_equal(
        result_df, [(1, "an unbelievable ", text, 0, 1, 3)] * 2 + empty_text_rows
    )


def test_word_cache_resets_when_full_without_changing_results():
    word_cache = WordCache(
        lambda words: [len(word).to_bytes(4, "little") for word in words], max_bytes=1
    )
    for _ in range(2):
        lengths, offsets = word_cache.apply(Texts.of(["one  three, two", None, "one"]))
        assert (lengths.tolist(), offsets.tolist()) == ([3, 7, 1, 4, 3], [0, 4, 4, 5])


def test_rejects_unsupported_tokenizer_types(spark, tmp_path):
    (tmp_path / "pieces.json").write_text(
        '{"pre_tokenizer": {"type": "Metaspace"}, "model": {"type": "Unigram"}}'
    )
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_tokenizer(spark, str(tmp_path / "pieces.json"))


def test_query_matches_reference_tokenizer(spark, any_corpus):
    docs = read_stored_rows(any_corpus, "documents")
    texts = [doc["text"] or "" for doc in docs]
    counts = reference_token_counts(COUNTING_TOKENIZER, texts)
    expected = [
        (doc["doc_id"], len(text.encode()), n, n > 2048)
        for doc, text, n in zip(docs, texts, counts)
    ]
    assert_rows_equal(
        document_token_counts(spark, any_corpus).drop("chars_within_limit"), expected
    )
