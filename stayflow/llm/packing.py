"""Build training sequences that need no padding and never cross document boundaries.

The method is from Pouransari et al., "Dataset Decomposition" (NeurIPS 2024). Each document is split by the binary
decomposition of its length: 5,000 tokens become 2048 + 2048 + 512 + 256 + 128 + 8. Each piece becomes one sequence,
sequences are bucketed by length, and each batch takes a fixed number of tokens from a single bucket.
"""

from array import array
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from stayflow.llm.arrays import to_binary_array, lengths_to_offsets
from stayflow.llm.frames import checkpoint, deduplicate_by_key, map_documents
from stayflow.llm.texts import Texts
from stayflow.llm.tokenization import (
    LATIN_WORD_PATTERN,
    WordCache,
    broadcast_tokenizer,
    build_latin_symbol_map,
    load_tokenizer,
)

WORD_CACHE_BYTES = 32 << 20
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def decompose_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces whose lengths are powers of two.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian 32-bit integers). A null or empty text yields one piece containing only ``end_id``. Rows with
    a null id are dropped, and duplicate ids are deduplicated by keeping the lexicographically greatest text.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    word_cache = WordCache(partial(_encode_words, tokenizer_bc), WORD_CACHE_BYTES)
    powers_of_two = max_length >> np.arange(max_length.bit_length())

    def split_into_pieces(doc_ids: np.ndarray, texts: Texts) -> pa.RecordBatch:
        token_ids, offsets = word_cache.apply(texts)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = doc_lengths[:, None] // powers_of_two
        piece_counts[:, 1:] %= 2
        piece_lengths = np.repeat(
            np.tile(powers_of_two, len(doc_lengths)), piece_counts.ravel()
        )
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts.sum(axis=1))
        piece_offsets = lengths_to_offsets(piece_lengths)
        return pa.record_batch(
            {
                "doc_id": doc_ids[doc_indices],
                "start": piece_offsets[:-1]
                - lengths_to_offsets(doc_lengths)[doc_indices],
                "length": piece_lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": to_binary_array(
                    np.insert(token_ids, offsets[1:], end_id).astype("<u4"),
                    piece_offsets,
                ),
            }
        )

    return map_documents(
        deduplicate_by_key(docs.select("doc_id", "text")),
        split_into_pieces,
        PIECES_SCHEMA,
    )


def bucket_sequences(
    pieces: DataFrame, batch_tokens: int = 1 << 19, lanes: int = 4096
) -> DataFrame:
    """Bucket pieces by length and assign each one a sequence id and a batch number.

    Adds ``sequence_id`` (contiguous from 0, longest bucket first, pseudo-random order within a bucket), ``offset``
    (the piece's offset in its sequence, always 0) and ``batch_no`` (from 0 in each bucket; all but a bucket's last
    batch hold ``batch_tokens`` tokens). The numbering is deterministic, regardless of input order or partitioning.

    Each bucket is salted into ``lanes`` partitions that are numbered in parallel. Only the per-lane counts go
    through a single task and are broadcast.
    """
    pieces = checkpoint(pieces)
    piece_hash = xxhash64("piece.doc_id", "piece.start")
    salted = pieces.select(struct("*").alias("piece"), "length").withColumn(
        "lane", pmod(piece_hash, lit(lanes))
    )
    global_window = Window.orderBy(desc("length"), "lane")
    bucket_window = Window.partitionBy("length").orderBy("lane")
    lane_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .withColumn("first_id", F.sum("count").over(global_window) - col("count"))
        .withColumn("first_place", F.sum("count").over(bucket_window) - col("count"))
    )
    lane_rank = row_number().over(
        Window.partitionBy("length", "lane").orderBy(
            piece_hash, "piece.doc_id", "piece.start"
        )
    )
    ranked = salted.withColumn("rank", lane_rank - 1).join(
        broadcast(lane_offsets), ["length", "lane"]
    )
    sequence = (
        col("piece")
        .withField("sequence_id", col("first_id") + col("rank"))
        .withField("offset", lit(0).cast("long"))
        .withField(
            "batch_no", expr(f"(first_place + rank) * length div {batch_tokens}")
        )
    )
    return ranked.select(sequence.alias("sequence")).select("sequence.*")


def _encode_words(definition: Broadcast, words: list[str]) -> list[bytes]:
    tokenizer = load_tokenizer(definition.value)
    tokenize = tokenizer.model.tokenize
    symbol_map = str.maketrans(build_latin_symbol_map(tokenizer))

    def encode_word(word: str) -> list[int]:
        if LATIN_WORD_PATTERN.fullmatch(word):
            return [token.id for token in tokenize(word.translate(symbol_map))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return [array("i", encode_word(word)).tobytes() for word in words]
