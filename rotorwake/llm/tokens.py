"""Helpers that flatten Arrow token batches into NumPy arrays, for operators that hash words on the executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenBatch(NamedTuple):
    """Flattened, dictionary-encoded tokens. Token i is `vocabulary[codes[i]]` and belongs to text `rows[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray


def flatten_tokens(token_lists: pa.Array) -> TokenBatch:
    """Flatten and dictionary-encode a list column's non-empty strings, so each distinct token is processed once."""
    tokens = token_lists.flatten()
    is_non_empty = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    rows = np.repeat(np.arange(len(token_lists)), value_lengths(token_lists))[
        is_non_empty.to_numpy(zero_copy_only=False)
    ]
    return TokenBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        rows,
        np.bincount(rows, minlength=len(token_lists)),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_pylist()),
        np.uint64,
        len(strings),
    )


def fold(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one value into each 64-bit hash in `state`. The result depends on the order in which values are mixed."""
    state = (state ^ values) * _ODD_MULTIPLIER
    return state ^ (state >> np.uint64(29))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each (start, count) pair."""
    return np.repeat(starts - lengths_to_offsets(counts), counts) + np.arange(
        counts.sum()
    )


def value_lengths(column: pa.Array) -> np.ndarray:
    """Return the element count of each list, or the byte length of each string."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_fn(column).to_numpy().astype(np.int64)


def compute_chunk_boundaries(sizes: np.ndarray, target_size: int) -> np.ndarray:
    """Return boundary indices that split items into chunks, each exceeding `target_size` by at most its last item."""
    return np.append(
        np.flatnonzero(np.diff(lengths_to_offsets(sizes) // target_size, prepend=-1)),
        len(sizes),
    )


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    target_size: int,
    max_rows: int = 1024,
) -> Iterator[pa.RecordBatch]:
    """Split batches to about `target_size` bytes or elements of `column` each, to bound the size of derived arrays."""
    for batch in batches:
        sizes = np.maximum(value_lengths(batch[column]), target_size // max_rows)
        for start, end in pairwise(compute_chunk_boundaries(sizes, target_size)):
            yield batch[start:end]
