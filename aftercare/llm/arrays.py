"""Vectorized helpers for ragged arrays: texts or lists stored as a flat value array plus segment offsets."""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths, dtype=np.int64)
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges that start at ``starts[i]`` and have ``lengths[i]`` elements."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + np.arange(
        0, step * offsets[-1], step
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each segment. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def portions(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive segment ranges of at most ``max_size`` values. A larger segment gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the values and return the codes and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Return the value for each query key, or the default if missing. ``keys`` must be sorted and distinct."""
    if len(keys) == 0:
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array that has no nulls."""
    if len(strings) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    large_binary = strings.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the raw bytes of each segment as an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Return the segments as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of an Arrow list array. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_int_list_array(lists: Sequence[Sequence[int]], dtype: np.dtype) -> pa.ListArray:
    """Convert Python lists of integers to an Arrow list array."""
    return to_lists(
        np.fromiter(chain.from_iterable(lists), dtype),
        lengths_to_offsets(list(map(len, lists))),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with pseudorandom output."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def generate_seeds(count: int) -> np.ndarray:
    """Generate deterministic, pseudorandom, odd 64-bit seeds."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _HASH_BASE) | 1


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit rolling hash of each ``values[start:end]``. Spans may overlap; their length does not affect cost."""
    terms = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
    terms[1:] *= values + np.uint64(1)
    prefix_sums = np.cumsum(terms, out=terms)
    inverse_powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE_INVERSE, np.uint64))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, offsets = to_bytes(strings)
    hashes = np.zeros(len(strings), np.uint64)
    for start, end in portions(offsets, 1 << 16):
        chunk_offsets = offsets[start : end + 1] - offsets[start]
        hashes[start:end] = hash_spans(
            data[offsets[start] : offsets[end]], chunk_offsets[:-1], chunk_offsets[1:]
        )
    return hashes
