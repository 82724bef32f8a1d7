"""Ragged arrays in NumPy and Arrow, for the steps that run on batches inside tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Working arrays take some tens of times the bytes of the text that they describe.
SLICE_BYTES = 2 << 20
# The odd number nearest to 2**64 over the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of `arange(start, start + length)` for each pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sums of consecutive runs along the last axis; zero for an empty run."""
    sums = np.zeros((*values.shape[:-1], len(lengths)), values.dtype)
    filled = lengths > 0
    sums[..., filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled], axis=-1
    )
    return sums


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Marks the elements that differ from the one before."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending."""
    ordered = np.sort(values)
    return ordered[mark_run_starts(ordered)]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most `limit`. A larger item is a slice of its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def slice_by_text_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about `limit` bytes in column `text`. No text is cut."""
    for batch in batches:
        for cut in slice_by_text_bytes(batch["text"], limit):
            yield batch[cut]
        release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system. Workers outlive their tasks, and would keep the peak of every step."""
    pa.default_memory_pool().release_unused()
    # NumPy allocates through the C library, and only glibc has to be asked.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def combine_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Extend each hash of a sequence by one more element."""
    mixed = (state ^ values) * HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of the `width` values from each position on, reading zeros beyond the end."""
    padded = np.concatenate(
        [values.astype(np.uint64, copy=False), np.zeros(width, np.uint64)]
    )
    state = np.full(len(values), width, np.uint64)
    for shift in range(width):
        state = combine_hashes(state, padded[shift : shift + len(values)])
    return state


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class TokenizedTexts(NamedTuple):
    """The words of some texts, in order, as numbers into their vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split at ASCII white space."""
        pieces = pc.ascii_split_whitespace(texts)
        words = pieces.flatten()
        filled = pc.binary_length(words).to_numpy() > 0
        encoded = (words if filled.all() else words.filter(filled)).dictionary_encode()
        per_text = sum_segments(filled.astype(np.int64), list_lengths(pieces))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), per_text)

    def hashes(self) -> np.ndarray:
        """One hash per word, which is the same in every task."""
        return hash_strings(self.vocabulary)[self.codes]
