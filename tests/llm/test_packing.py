import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stayflow.llm.packing import bucket_sequences, decompose_documents
from stayflow.llm.queries import PACKING_TOKENIZER, packed_pieces
from stayflow.llm.tokenization import resolve_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text, read_stored_rows
from tests.llm.test_token_counts import generate_edge_case_texts


def reference_token_ids(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    return [
        e.ids + [1]
        for e in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def decompose_docs(docs_df, max_length=2048):
    return decompose_documents(
        docs_df,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        end_id=1,
        max_length=max_length,
    )


def test_pieces_follow_binary_decomposition_and_concatenate_to_token_ids(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_edge_case_texts(2000),
        generate_text(1, 200_000),
    ]
    pieces_by_doc = defaultdict(list)
    for piece in sorted(decompose_docs(make_df(spark, enumerate(texts))).collect()):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, token_ids in enumerate(reference_token_ids(texts)):
        pieces, n_tokens = pieces_by_doc[doc_id], len(token_ids)
        lengths = [2048] * (n_tokens // 2048) + [
            1 << bit for bit in reversed(range(11)) if n_tokens >> bit & 1
        ]
        assert (
            np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
            == token_ids
        ), repr(texts[doc_id])
        assert [(p.length, len(p.ids) // 4, p.doc_tokens) for p in pieces] == [
            (n, n, n_tokens) for n in lengths
        ]
        assert [piece.start for piece in pieces] == [0, *np.cumsum(lengths)[:-1]]


def test_batches_are_full_and_numbering_is_independent_of_partitioning(spark):
    rows = [(i, generate_text(i, i)) for i in range(120)]
    pieces, repartitioned_pieces = (
        bucket_sequences(
            decompose_docs(make_df(spark, rows, partitions=n_partitions), 64),
            batch_tokens=128,
            lanes=7,
        ).collect()
        for n_partitions in (1, 5)
    )
    assert sorted(pieces) == sorted(repartitioned_pieces)
    assert sorted(piece.sequence_id for piece in pieces) == list(range(len(pieces)))
    batch_sizes = Counter((piece.length, piece.batch_no) for piece in pieces)
    for (length, batch_no), n_sequences in batch_sizes.items():
        assert n_sequences * length == 128 or (
            n_sequences * length < 128 and (length, batch_no + 1) not in batch_sizes
        )


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    docs_df = make_df(spark, [(1, "a"), (1, "a"), (2, None), (None, "b")]).withColumn(
        "ids", lit(0)
    )
    pieces_df = decompose_docs(docs_df).withColumns(
        {"lane": lit("mine"), "offset": lit("stale")}
    )
    packed_df = bucket_sequences(pieces_df).select(
        "doc_id", "length", "sequence_id", "offset", "lane"
    )
    assert_rows_equal(packed_df, [(1, 2, 0, 0, "mine"), (2, 1, 1, 0, "mine")])


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        decompose_docs(make_df(spark, []), 1000)


def test_query_covers_every_token_exactly_once(spark, any_corpus):
    docs = read_stored_rows(any_corpus, "documents")
    token_ids_by_doc = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            reference_token_ids(doc["text"] for doc in docs),
        )
    )
    pieces = packed_pieces(spark, any_corpus).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    assert (
        len({piece.sequence_id for piece in pieces})
        == len({(p.doc_id, p.start) for p in pieces})
        == len(pieces)
    )
    for piece in pieces:
        expected_ids = np.array(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length],
            "<u4",
        )
        assert (piece.ids_crc32, piece.offset) == (zlib.crc32(expected_ids), 0)
