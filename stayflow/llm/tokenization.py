"""Byte-level BPE tokenizer utilities and a cache for processing each distinct word once."""

import json
import os
import re
import string
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stayflow.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from stayflow.llm.texts import SPACE, ASCII_WHITESPACE, Texts
from stayflow.storage import Storage

CACHE_ENTRY_BYTES = 120

# Matching words normalize character by character and form a single piece (pre-token), the unit BPE merges within.
LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate a ``tokenizer.json`` and broadcast its contents. A path without a scheme is local to the driver."""
    definition = Storage(spark).read_note(
        path if "://" in path else f"file://{os.path.abspath(path)}"
    )
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    splits_words = last_step.get("use_regex") or config["model"].get(
        "end_of_word_suffix"
    )
    if (
        last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or not splits_words
    ):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer that parts words at white space"
        )
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def build_latin_symbol_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each ``LATIN_WORD_PATTERN`` character to its symbols, to bypass normalization and pre-tokenization."""

    def pre_tokenize(text: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]

    letters = filter(LATIN_WORD_PATTERN.fullmatch, map(chr, range(256)))
    return {" ": pre_tokenize(" a").removesuffix("a")} | {
        letter: pre_tokenize(letter) for letter in letters
    }


class WordCache:
    """Applies a per-word function to batches of texts, caching the result for each distinct word.

    A word includes its leading whitespace. No token spans a visible character and the whitespace after it, so a
    text's tokens are the concatenation of its words' tokens. Each task has its own copy of the cache, which is
    cleared when full.
    """

    def __init__(self, compute: Callable[[list[str]], list[bytes]], max_bytes: int):
        """``compute`` takes a list of words and returns one packed int32 array per word."""
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def apply(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the results for all words as a flat int32 array, along with per-text offsets."""
        boundaries = _find_word_boundaries(texts)
        encoded = to_binary_array(texts.data, boundaries).dictionary_encode()
        results = self._results(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        sizes = np.fromiter(map(len, results), np.int64, len(results)) // 4
        word_ids = encoded.indices.to_numpy()
        values = np.frombuffer(b"".join(results), np.int32)[
            concat_ranges(lengths_to_offsets(sizes)[word_ids], sizes[word_ids])
        ]
        return (
            values,
            lengths_to_offsets(sizes[word_ids])[
                np.searchsorted(boundaries, texts.offsets)
            ],
        )

    def _results(self, words: list[bytes]) -> list[bytes]:
        if self._size > self._max_bytes:
            self._known, self._size = {}, 0
        misses = [word for word in words if word not in self._known]
        results = self._compute([word.decode(errors="replace") for word in misses])
        self._known.update(zip(misses, results))
        self._size += (
            CACHE_ENTRY_BYTES * len(misses)
            + sum(map(len, misses))
            + sum(map(len, results))
        )
        return [self._known[word] for word in words]


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return offsets of text boundaries, ASCII whitespace after a visible character, and word-final punctuation."""
    blank_offsets = np.flatnonzero(texts.data <= SPACE)
    current, prev1, prev2, prev3 = (
        texts.data.take(blank_offsets - lag, mode="clip") for lag in range(4)
    )
    # Non-ASCII whitespace is encoded in UTF-8 as C2 xx, or as E1, E2 or E3 xx xx.
    maybe_unicode_space = (prev1 > 0x7F) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[
        blank_offsets[
            np.isin(current, list(ASCII_WHITESPACE))
            & (prev1 > SPACE)
            & ~maybe_unicode_space
        ]
    ] = True
    has_trailing_punct = np.isin(prev1, list(b".,;:!?")) & np.isin(
        prev2, list(string.ascii_letters.encode())
    )
    is_boundary[blank_offsets[has_trailing_punct] - 1] = True
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
