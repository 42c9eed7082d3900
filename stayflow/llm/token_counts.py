"""Exact token counts for every prefix of a text, computed by dynamic programming.

Truncating a text changes how its last word is encoded, so prefix counts cannot be derived from the full text's
tokens; a longer prefix may even need fewer. However, dropping the last token of a BPE encoding yields the encoding
of the remaining text, so it is enough to find the last token of each prefix:

    count[i] = count[i - length of last[i]] + 1

Once the counts are stored, token budget checks and truncation are column expressions that need no tokenizer.
"""

import json
import re
from array import array
from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, get, least, size, transform, when

from stayflow.llm.arrays import to_list_array, segment_sums
from stayflow.llm.frames import make_text_udf
from stayflow.llm.texts import Texts
from stayflow.llm.tokenization import (
    LATIN_WORD_PATTERN,
    WordCache,
    broadcast_tokenizer,
    build_latin_symbol_map,
    load_tokenizer,
)

WORD_CACHE_BYTES = 128 << 20
MAX_CACHED_PAIRS = 1 << 20

# Clusters that normalize independently: a whitespace run, or a character with its combining marks or Hangul jamo.
CHAR_CLUSTER_PATTERN = regex.compile(
    r"(\p{White_Space}+)|.[\p{M}\u1160-\u11ff]*", regex.DOTALL
)


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``prefix_tokens``, where element ``i`` is the token count of the text's first ``i`` characters.

    Counts match the ``tokenizers`` library for a byte-level BPE ``tokenizer.json``, with or without an end-of-word
    suffix. No special tokens are added, and a special token's string in a text counts as one token. Rows are
    counted independently, regardless of ids or duplicates. A null or empty text yields ``[0]``. Runtime is linear
    in text length, except within an unbroken run of letters with combining accents.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    delta_cache = WordCache(
        lambda words: list(map(_get_prefix_counter(definition.value).steps, words)),
        WORD_CACHE_BYTES,
    )

    def compute_prefix_counts(texts: Texts) -> pa.Array:
        deltas, offsets = delta_cache.apply(texts)
        reset_deltas = np.append(0, -segment_sums(deltas, offsets)[:-1])
        counts = np.cumsum(
            np.insert(deltas, offsets[:-1], reset_deltas), dtype=np.int32
        )
        return to_list_array(counts, offsets + np.arange(len(offsets)))

    return docs.withColumn(
        "prefix_tokens",
        make_text_udf(docs.sparkSession, compute_prefix_counts, "array<int>")("text"),
    )


def token_count(num_chars: Column | None = None) -> Column:
    """Return the token count of the text, or of its first ``num_chars`` characters, from ``prefix_tokens``."""
    last_index = size("prefix_tokens") - 1
    return get(
        "prefix_tokens",
        last_index if num_chars is None else least(num_chars, last_index),
    ).cast("long")


def max_prefix_length(budget: int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens, using ``prefix_tokens``."""
    max_length = array_max(
        transform("prefix_tokens", lambda count, length: when(count <= budget, length))
    )
    return when(token_count() <= budget, size("prefix_tokens") - 1).otherwise(
        max_length
    )


def truncated_text(budget: int) -> Column:
    """Return the longest prefix of ``text`` with at most ``budget`` tokens, using ``prefix_tokens``."""
    return F.left("text", max_prefix_length(budget))


class _TokenTransitions(dict):
    """Lazily computed merge results for one token, keyed by the preceding token."""

    def __init__(self, compute: Callable[[int | None], int | None]):
        self._work_out = compute

    def __missing__(self, before: int | None) -> int | None:
        merged = self[before] = self._work_out(before)
        return merged


class _BpeMerger:
    """Computes prefix counts for one piece (pre-token), the unit within which BPE merges apply."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        self._byte_tokens = {
            symbol: (vocab[symbol + word_suffix], vocab[symbol])
            for symbol in vocab
            if len(symbol) == 1
        }
        self._lengths = [1] * (max(vocab.values()) + 1)
        self._merges, self._origins = {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            left, right, merged = vocab[left], vocab[right], vocab[left + right]
            if merged in self._origins:
                raise ValueError(
                    "prefix counts need a vocabulary in which every token comes from one merge"
                )
            self._merges[left, right] = rank, merged
            self._origins[merged] = rank, right
            self._lengths[merged] = self._lengths[left] + self._lengths[right]
        self._forget()

    def _forget(self) -> None:
        self._growth = [
            _TokenTransitions(partial(self._first_merge_across, token))
            for token in range(len(self._lengths))
        ]
        self._remembered = 0

    def _first_merge_across(self, token: int, before: int | None) -> int | None:
        """Return the result of merging ``token`` with a suffix of ``before`` not consumed by an earlier merge."""
        self._remembered += 1
        result, rank_limit = None, len(self._merges)
        while before is not None:
            rank, merged = self._merges.get((before, token), (rank_limit, None))
            if rank < rank_limit:
                result = merged
            rank_limit, before = self._origins.get(before, (0, None))
        return result

    def prefix_counts(self, piece: str, before: int) -> list[int]:
        """Return ``before`` plus the token count of each byte prefix, treating the prefix as a complete piece."""
        if self._remembered > MAX_CACHED_PAIRS:
            self._forget()
        lengths = self._lengths
        transitions = self._growth
        byte_tokens = self._byte_tokens
        last_tokens = [None]
        counts = [before]
        terminal_counts = [before]
        for end, symbol in enumerate(piece, 1):
            terminal_token, token = byte_tokens[symbol]
            while merged := transitions[terminal_token][
                last_tokens[end - lengths[terminal_token]]
            ]:
                terminal_token = merged
            while merged := transitions[token][last_tokens[end - lengths[token]]]:
                token = merged
            terminal_counts.append(counts[end - lengths[terminal_token]] + 1)
            counts.append(counts[end - lengths[token]] + 1)
            last_tokens.append(token)
        return terminal_counts


class _PrefixCounter:
    """Maps per-piece counts back to the original text through pre-tokenization, normalization and special tokens."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        self._merges = _BpeMerger(config["model"])
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._normalize_character = lru_cache(1 << 16)(self._normalize)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._symbols = build_latin_symbol_map(tokenizer)

    def steps(self, word: str) -> bytes:
        """Return the token count delta for each character of a word, packed as 32-bit integers."""
        if LATIN_WORD_PATTERN.fullmatch(word):
            symbols = [self._symbols[char] for char in word]
            counts_by_byte = self._merges.prefix_counts("".join(symbols), 0)
            counts = [
                counts_by_byte[end] for end in accumulate(map(len, symbols), initial=0)
            ]
        else:
            counts = self._with_specials(word)
        return array("i", map(sub, counts[1:], counts)).tobytes()

    def _with_specials(self, text: str) -> list[int]:
        """Return prefix counts, treating a special token as plain text until its last character."""
        counts = [0]
        parts = [*self._specials.split(text), ""]
        for plain_text, special_token in zip(parts[::2], parts[1::2]):
            base_count = counts.pop()
            part_counts = [
                base_count + count
                for count in self._ordinary(plain_text + special_token[:-1])
            ]
            counts += (
                [*part_counts, part_counts[len(plain_text)] + 1]
                if special_token
                else part_counts
            )
        return counts

    def _ordinary(self, text: str) -> list[int]:
        normalized = self._normalize(text)
        counts, starts = self._normalized(normalized)
        if len(normalized) == len(text) and (
            text.isascii()
            or list(normalized) == list(map(self._normalize_character, text))
        ):
            return counts
        counts_by_char, offset = [0], 0
        for cluster in CHAR_CLUSTER_PATTERN.finditer(text):
            normalized_cluster = self._normalize(cluster[0])
            for length in range(1, len(cluster[0]) + 1):
                prefix = (
                    normalized_cluster[:length]
                    if cluster[1]
                    else self._normalize(cluster[0][:length])
                )
                if normalized_cluster.startswith(prefix):
                    counts_by_char.append(counts[offset + len(prefix)])
                else:
                    counts_by_char.append(
                        self._recount(
                            normalized[:offset] + prefix, offset, counts, starts
                        )
                    )
            offset += len(normalized_cluster)
        return counts_by_char

    def _normalized(self, text: str) -> tuple[list[int], list[int]]:
        """Return the prefix counts of a normalized text and the start offsets of its pieces."""
        counts, starts = [0], [0]
        for piece, (start, stop) in self._split(text):
            counts += counts[-1:] * (start + 1 - len(counts))
            counts_by_byte = self._merges.prefix_counts(piece, counts[-1])
            counts += [
                counts_by_byte[end]
                for end in accumulate(map(len, map(str.encode, text[start:stop])))
            ]
            starts.append(start)
        counts += counts[-1:] * (len(text) + 1 - len(counts))
        # Some prefixes split differently: a truncated 're becomes two pieces, and trailing whitespace becomes one.
        resplit_lengths = [
            start + 2
            for start in starts
            if text[start : start + 3] in ("'re", "'ve", "'ll")
        ]
        resplit_lengths += [
            start + 1
            for start in starts
            if start and text[start - 1 : start + 1].isspace()
        ]
        starts = (
            sorted(set(starts) - set(resplit_lengths)) if resplit_lengths else starts
        )
        for length in resplit_lengths:
            counts[length] = self._recount(text[:length], length, counts, starts)
        return counts, starts

    def _recount(
        self, text: str, known_length: int, counts: list[int], starts: list[int]
    ) -> int:
        """Recount a text whose end splits differently, from the second-to-last piece before ``known_length``."""
        start = starts[max(bisect_left(starts, known_length) - 2, 0)]
        count = counts[start]
        for piece, _ in self._split(text[start:]):
            count = self._merges.prefix_counts(piece, count)[-1]
        return count


@lru_cache(maxsize=1)
def _get_prefix_counter(definition: str) -> _PrefixCounter:
    return _PrefixCounter(definition)
