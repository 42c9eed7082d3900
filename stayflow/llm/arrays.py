"""Array idioms that the tasks of several operators share."""

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one. The shifts and factors are those of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and at last where they end."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of ``range(start, start + length)`` for every pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbouring rows."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(edges)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of every run; that of an empty run is zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and the place of every value among them."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return distinct[order], places[encoded.indices.to_numpy()]


def find_sorted_matches(
    sorted_keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The positions in ``wanted`` of the values that ``sorted_keys`` holds, and their positions there."""
    places = np.searchsorted(sorted_keys, wanted)
    found = np.flatnonzero(places < len(sorted_keys))
    found = found[sorted_keys[places[found]] == wanted[found]]
    return found, places[found]


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default=0
) -> np.ndarray:
    """The value of every wanted key, or ``default``."""
    found, places = find_sorted_matches(sorted_keys, wanted)
    result = np.full(len(wanted), default, values.dtype)
    result[found] = values[places]
    return result


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """One array cell per run."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """One binary cell per run, holding its values' bytes."""
    edges = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    content = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(edges) - 1, [None, edges.buffers()[1], content]
    )


def from_binary_array(cells: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """The values of all binary cells, end to end."""
    return np.frombuffer(b"".join(cell.as_buffer() for cell in cells), dtype)
