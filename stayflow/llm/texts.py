"""Text batches stored in a contiguous byte array, with words represented as 64-bit hashes.

Words and word sequences are compared by hash only. The collision probability for any given pair is 2 ** -64.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayflow.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)

SPACE = 0x20
ASCII_WHITESPACE = b" \t\n\v\f\r"

# Translation table that lowercases A-Z and maps all ASCII whitespace to a space.
LOWERCASE_TABLE = bytes(
    SPACE if byte in ASCII_WHITESPACE else byte for byte in bytes(range(256)).lower()
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts: those of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | list[str | None]) -> "Texts":
        if isinstance(strings, list):
            strings = pa.array(strings, pa.large_string())
        binary_array = pc.fill_null(strings.cast(pa.large_binary()), b"")
        _, offsets_buffer, data_buffer = binary_array.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            binary_array.offset : binary_array.offset + len(binary_array) + 1
        ]
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[str]:
        for start, stop in zip(self.offsets[:-1], self.offsets[1:]):
            yield self.data[start:stop].tobytes().decode(errors="replace")

    def portions(self, max_bytes: int) -> Iterator[tuple[slice, "Texts"]]:
        """Yield consecutive, evenly sized batches of whole texts, exceeding ``max_bytes`` by at most one text."""
        num_batches = -(-len(self.data) // max_bytes)
        split_points = np.searchsorted(
            self.offsets,
            np.arange(1, num_batches) * len(self.data) // max(num_batches, 1),
        )
        boundaries = np.unique([0, *split_points, len(self)])
        for start, stop in zip(boundaries[:-1], boundaries[1:]):
            offsets = self.offsets[start : stop + 1]
            yield slice(start, stop), Texts(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def words(
        self, table: bytes = LOWERCASE_TABLE, breaks: np.ndarray | None = None
    ) -> Words:
        """Translate with ``table``, split on spaces and before the byte offsets in ``breaks``, and hash each word."""
        normalized = self.data.tobytes().translate(table) + bytes(8)
        in_word = np.frombuffer(normalized, np.uint8)[:-8] != SPACE
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        if breaks is not None:
            continues_word[breaks] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        return Words(
            _hash_spans(normalized, starts, lengths),
            np.searchsorted(starts, self.offsets),
        )


def extend(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence with one more word appended."""
    return mix64(sequence_hashes * GOLDEN_RATIO + word_hashes)


def compute_shingle_sets(
    texts: Texts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, along with per-text offsets."""
    words = texts.words()
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    word_counts = np.repeat(words.counts, shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for i in range(shingle_words):
        shingles = np.where(
            i < word_counts,
            extend(shingles, words.hashes.take(starts + i, mode="clip")),
            shingles,
        )
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in zip(offsets[:-1], offsets[1:]):
        shingles[start:stop].sort()
    unique_indices = find_run_offsets(offsets_to_segment_ids(offsets), shingles)[:-1]
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _hash_spans(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte blocks, using one vectorized pass for the first blocks and another for the rest."""
    blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    block_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    remaining_bytes = np.repeat(lengths[long_spans], tail_counts) - block_offsets
    tail_blocks = (
        blocks[np.repeat(starts[long_spans], tail_counts) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail_blocks) + block_offsets.view(np.uint64)),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return hashes
