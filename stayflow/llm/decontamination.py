"""Detect benchmark contamination in documents, tolerating word substitutions, insertions and deletions.

1. The CGK embedding (Chakraborty, Goldenberg and Koucky, STOC 2016) is a random walk over a word sequence. Each step
   emits the current word, then stays or advances based on a random bit derived from the step and the word.
   Walks over similar sequences resynchronize after an edit, so a small edit distance gives a small Hamming distance.
2. Bit-sampling LSH builds a key from the embedding's values at a few random steps. Items are indexed by walks from
   every word, so a match does not depend on any particular part of the item. Each table has its own hash seeds and
   sampled steps. Tables are added until every edit scenario meets the target recall on maximally edited trial copies.
3. When a document's key collides with an item's key, the surrounding passage is verified by exact edit distance.

The benchmark is broadcast in blocks of bounded size, and the documents are never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, octet_length, size

from stayflow.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from stayflow.llm.frames import checkpoint, split_by_hash, make_text_udf
from stayflow.llm.texts import SPACE, Texts, Words
from stayflow.operators.combine import union_by_name

NUM_TRIALS = 1000
LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "item_words": pa.int32(),
        "edits": pa.int32(),
        "end_word": pa.int64(),
    }
)
LEAKS_SPARK_TYPE = (
    "array<struct<item_id: long, item_words: int, edits: int, end_word: long>>"
)

# (words removed, words added) for a substitution, an insertion and a deletion.
EDIT_OPERATIONS = ((1, 1), (0, 1), (1, 0))

# (edit layout, allowed operations) for the recall trials. Evenly spaced edits leave the shortest unedited spans, so
# each operation is tested separately for that layout.
EDIT_SCENARIOS = (
    *(
        (layout, EDIT_OPERATIONS)
        for layout in ("scattered", "start", "middle", "end", "both ends")
    ),
    *(("even", (operation,)) for operation in EDIT_OPERATIONS),
)

# Translation table that maps non-alphanumeric ASCII bytes to spaces.
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match threshold and tuning parameters for leak detection.

    A passage leaks an item of ``n`` words if their word-level edit distance is at most ``max_edit_share * n``.
    Exact matches are always found. Recall is ``target_recall`` at the maximum edit distance and higher with fewer
    edits. More ``samples`` per key give fewer false positive candidates but require more tables. ``block_bytes``
    is the amount of benchmark text searched for in one pass over the documents.
    """

    max_edit_share: float = 0.15
    target_recall: float = 0.95
    samples: int = 4
    block_bytes: int = 4 << 20
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.max_edit_share <= 1 / 3
            and 0 < self.target_recall < 1
            and self.samples > 0
        ):
            raise ValueError(
                "need 0 <= max_edit_share <= 1/3, 0 < target_recall < 1 and samples > 0"
            )

    def max_edits(self, num_words: int) -> int:
        return int(self.max_edit_share * num_words + 1e-9)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row for each document row and benchmark item (``item_id``, ``text``) that it leaks.

    The output has ``doc_id``, ``item_id``, ``item_words``, and the ``edits`` and ``end_word`` (exclusive word offset
    in the document) of the closest passage found. Ties go to the earliest passage. Matching ignores case,
    punctuation and whitespace, and treats each CJK character as a word. Texts and items without words never match.
    Duplicate items count once, duplicate documents are each reported, and null ids are passed through.
    """
    return union_by_name(
        docs.select("doc_id", inline(leaks))
        for leaks in _build_leak_columns(benchmark, config)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_leaks`` finds no match, preserving all columns."""
    for block_idx, leaks in enumerate(_build_leak_columns(benchmark, config)):
        docs = (checkpoint(docs) if block_idx else docs).filter(size(leaks) == 0)
    return docs


def _build_leak_columns(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[Column]:
    """Yield one column expression per benchmark block, listing the block's items found in the ``text`` column."""
    spark = benchmark.sparkSession
    items_df = (
        benchmark.select(col("item_id").cast("long"), "text")
        .filter(F.length("text") > 0)
        .distinct()
    )
    for block_df in split_by_hash(items_df, octet_length("text"), config.block_bytes):
        block_data = (
            block_df.toArrow()
            .sort_by([("text", "ascending"), ("item_id", "ascending")])
            .to_pydict()
        )
        index = spark.sparkContext.broadcast(
            BenchmarkIndex(block_data["item_id"], block_data["text"], config)
        )
        yield make_text_udf(
            spark, lambda texts, index=index: index.value.leaks(texts), LEAKS_SPARK_TYPE
        )("text")


def tokenize_normalized(texts: Texts) -> Words:
    """Split texts into lowercase words, ignoring punctuation."""
    lowercased = Texts.of([text.lower() for text in texts])
    data = lowercased.data.copy()
    lead_idx = np.flatnonzero(data >= 0xE2)
    # In UTF-8, general and CJK punctuation are E2 80 xx and E3 80 xx. Scripts without spaces start at lead byte E3.
    data[
        lead_idx[(data[lead_idx] <= 0xE3) & (data[lead_idx + 1] == 0x80)][:, None]
        + np.arange(3)
    ] = SPACE
    data[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = SPACE
    return Texts(data, lowercased.offsets).words(
        ALPHANUMERIC_TABLE, breaks=lead_idx[data[lead_idx] >= 0xE3]
    )


def cgk_walk(
    word_hashes: np.ndarray, positions: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Return the positions of CGK walks after one step per seed. Each seed is a multiply-shift hash multiplier."""
    positions = positions.copy()
    for seed in seeds:
        increments = word_hashes.take(positions, mode="clip")
        increments *= seed
        increments >>= 63
        positions += increments.view(np.int64)
    return positions


class _LshTable:
    """A single LSH table: the walk's hash seeds, the sampled steps, and the keys for items of similar length."""

    def __init__(
        self,
        words: Words,
        items: np.ndarray,
        num_samples: int,
        rng: np.random.Generator,
    ):
        starts = words.offsets[items]
        ends = words.offsets[items + 1]
        # Only sample steps before any walk reaches the end of its item, so every item gets at least one key.
        seeds, positions = [], starts
        while (positions < ends).all():
            seeds.append(rng.integers(1 << 64, dtype=np.uint64) | np.uint64(1))
            positions = cgk_walk(words.hashes, positions, seeds[-1:])
        steps = np.unique(
            (
                (np.arange(num_samples) + rng.random(num_samples))
                * len(seeds)
                / num_samples
            ).astype(int)
        )
        _, *self._legs, _ = np.split(np.array(seeds), steps)

        # Resume a walk from every word. It produces a key only if its last sample is still within the item.
        positions = concat_ranges(starts, ends - starts)
        item_indices = np.repeat(items.astype(np.int32), ends - starts)
        prefixes = [words.hashes[positions]]
        for segment_seeds in self._legs:
            positions = cgk_walk(words.hashes, positions, segment_seeds)
            prefixes.append(
                prefixes[-1] * GOLDEN_RATIO + words.hashes.take(positions, mode="clip")
            )
        in_bounds = np.flatnonzero(positions < words.offsets[item_indices + 1])
        order = in_bounds[np.argsort(prefixes[-1][in_bounds], kind="stable")]
        distinct = order[
            find_run_offsets(prefixes[-1][order], item_indices[order])[:-1]
        ]
        self._keys = prefixes[-1][distinct]
        self._items = item_indices[distinct]

        self._shift = 64 - max(14, (16 * len(distinct)).bit_length())
        is_key_prefix = np.zeros(1 << (64 - self._shift), bool)
        for keys in prefixes:
            is_key_prefix[keys[distinct] >> self._shift] = True
        self._prefix_bits = np.packbits(is_key_prefix, bitorder="little")

    def probe(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and anchor (position of the first sampled word) for each key collision.

        At the first sampled step, every window's walk is at some word, and walks at the same word are identical
        from then on. Resuming one walk from each word therefore covers all windows. A walk is pruned as soon as
        the prefix bitmap shows that its partial key cannot match any item.
        """
        anchors = positions = self._promising(word_hashes)
        keys = word_hashes[anchors]
        for segment_seeds in self._legs:
            positions = cgk_walk(word_hashes, positions, segment_seeds)
            keys = keys * GOLDEN_RATIO + word_hashes.take(positions, mode="clip")
            candidates = self._promising(keys)
            anchors = anchors[candidates]
            positions = positions[candidates]
            keys = keys[candidates]
        match_starts = np.searchsorted(self._keys, keys)
        match_counts = np.searchsorted(self._keys, keys, side="right") - match_starts
        return self._items[concat_ranges(match_starts, match_counts)], np.repeat(
            anchors, match_counts
        )

    def _promising(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys >> self._shift).view(np.int64)
        return np.flatnonzero(
            (
                self._prefix_bits.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1
            ).view(bool)
        )


class BenchmarkIndex:
    """LSH index for one benchmark block. Items are grouped by length, within a factor of two, to share tables."""

    def __init__(
        self, item_ids: Sequence[int | None], texts: list[str], config: LeakSearchConfig
    ):
        self._item_ids, self._search = item_ids, config
        self._words = tokenize_normalized(Texts.of(texts))
        self.tables: list[_LshTable] = []
        rng = np.random.default_rng(config.seed)
        lengths = self._words.counts
        remaining = np.flatnonzero(lengths)
        while len(remaining):
            in_group = lengths[remaining] < 2 * lengths[remaining].min()
            self._add_tables(remaining[in_group], rng)
            remaining = remaining[~in_group]

    def leaks(self, texts: Texts) -> pa.Array:
        """Return the leaked benchmark items for each text."""
        words = tokenize_normalized(texts)
        best = [{} for _ in range(len(texts))]
        for text_idx, item_idx, start, stop in self._candidate_passages(words):
            pattern = self._item(item_idx).tolist()
            edits, end = find_closest_match(pattern, words.hashes[start:stop].tolist())
            leak = (
                self._item_ids[item_idx],
                len(pattern),
                edits,
                start + end - int(words.offsets[text_idx]),
            )
            if edits <= self._search.max_edits(len(pattern)):
                best[text_idx][item_idx] = min(
                    best[text_idx].get(item_idx, leak),
                    leak,
                    key=lambda match: match[2:],
                )
        return pa.array(
            [list(matches.values()) for matches in best], pa.list_(LEAK_ARROW_TYPE)
        )

    def _candidate_passages(self, words: Words) -> list[list[int]]:
        """Return ``[text_idx, item_idx, start, stop]`` spans around collisions, padded for edits, with overlaps merged."""
        collisions = set()
        for table in self.tables:
            items, anchors = table.probe(words.hashes)
            text_indices = np.searchsorted(words.offsets, anchors, side="right") - 1
            collisions.update(
                zip(text_indices.tolist(), items.tolist(), anchors.tolist())
            )
        passages, offsets = [], words.offsets.tolist()
        for text_idx, item_idx, anchor in sorted(collisions):
            length = len(self._item(item_idx))
            radius = length + self._search.max_edits(length)
            start = max(anchor - radius, offsets[text_idx])
            stop = min(anchor + radius, offsets[text_idx + 1])
            if (
                passages
                and passages[-1][:2] == [text_idx, item_idx]
                and start <= passages[-1][3]
            ):
                passages[-1][3] = stop
            else:
                passages.append([text_idx, item_idx, start, stop])
        return passages

    def _add_tables(self, items: np.ndarray, rng: np.random.Generator) -> None:
        """Add tables until trial recall is two standard errors above the target for every edit scenario."""
        scenarios = [scenario for scenario in EDIT_SCENARIOS for _ in range(NUM_TRIALS)]
        originals = rng.choice(items, len(scenarios))
        copies = [
            self._edited(self._item(item_idx), *scenario, rng)
            for item_idx, scenario in zip(originals, scenarios)
        ]
        word_hashes = np.concatenate(copies)
        offsets = lengths_to_offsets([len(copy) for copy in copies])
        target = self._search.target_recall
        found = np.zeros(len(copies), bool)
        required_recall = min(
            target + 2 * np.sqrt(target * (1 - target) / NUM_TRIALS), 1
        )
        while found.reshape(-1, NUM_TRIALS).mean(axis=1).min() < required_recall:
            self.tables.append(_LshTable(self._words, items, self._search.samples, rng))
            matched_items, anchors = self.tables[-1].probe(word_hashes)
            trials = np.searchsorted(offsets, anchors, side="right") - 1
            found[trials[originals[trials] == matched_items]] = True

    def _edited(
        self,
        word_hashes: np.ndarray,
        layout: str,
        operations: tuple,
        rng: np.random.Generator,
    ) -> np.ndarray:
        words = word_hashes.tolist()
        length = len(word_hashes)
        num_edits = self._search.max_edits(len(word_hashes))
        if layout == "scattered":
            positions = rng.choice(length, num_edits, replace=False).tolist()
        elif layout == "even":
            positions = [(i + 1) * length // (num_edits + 1) for i in range(num_edits)]
        else:
            start = {
                "start": 0,
                "middle": (length - num_edits) // 2,
                "end": -num_edits,
                "both ends": -num_edits // 2,
            }[layout]
            positions = [(start + i) % length for i in range(num_edits)]
        draws = rng.integers(1 << 63, size=(num_edits, 2)).tolist()
        for position, (operation_draw, word) in zip(
            sorted(positions, reverse=True), draws
        ):
            num_removed, num_added = operations[operation_draw % len(operations)]
            words[position : position + num_removed] = [word] * num_added
        return np.array(words, np.uint64)

    def _item(self, item_idx: int) -> np.ndarray:
        return self._words.hashes[
            self._words.offsets[item_idx] : self._words.offsets[item_idx + 1]
        ]


def find_closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and the first such end offset.

    Uses Myers' bit-vector algorithm (JACM 1999), which encodes each column of the edit matrix as positive and
    negative vertical deltas (``v_pos``, ``v_neg``). ``h_pos`` and ``h_neg`` are the horizontal deltas.
    """
    symbol_masks = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diagonal | v_pos)
        h_neg = v_pos & diagonal
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        v_pos = (h_neg << 1 | ~(diagonal | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diagonal & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best
