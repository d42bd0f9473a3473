"""Vectorized word tokenization and 64-bit hashing of Arrow batches within a task.

Ragged data is a flat array plus offsets, `bounds`: row i spans `bounds[i]` to `bounds[i + 1]`.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays built from a slice of this size fit in the CPU cache. A longer text gets its own slice.
_MAX_SLICE_BYTES = 2**19
_MAX_SLICE_ROWS = 1000
_CONCAT_BUFFER_SIZE = 2**21
# Per-array memory overhead, measured in values. It applies even to an empty array.
_MIN_PART_SIZE = 16

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """Words stored as byte ranges into `data`, a buffer of newline-terminated texts."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_byte_mask: np.ndarray | None = None
    ) -> TokenizedTexts:
        """Tokenize `texts`. `word_byte_mask` marks valid word bytes (default: non-whitespace)."""
        data, text_start = concat_texts(texts)
        is_word_byte = (
            (data != ord(" ")) & (data - np.uint8(9) > 4)
            if word_byte_mask is None
            else word_byte_mask[data]
        )
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        start, end = edges[::2].copy(), edges[1::2].copy()
        return cls(data, text_start, start, end, np.searchsorted(start, text_start))

    def hashes(self) -> np.ndarray:
        """Return a hash of each word's ASCII-lowercased bytes."""
        padded = np.pad(ascii_lower(self.data), (0, 8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
            return mix64(
                (uint64_view[offsets] << excess_bits)
                + remaining.view(np.uint64) * GOLDEN_RATIO_64
            )

        length = self.end - self.start
        hashes = hash_blocks(self.start, length)
        long_words = np.flatnonzero(length > 8)
        tail_bounds = sizes_to_bounds((length[long_words] - 1) // 8)
        word_idx = long_words[row_indices(tail_bounds)]
        offset = 8 * (positions_in_row(tail_bounds) + 1)
        hashes[long_words] += row_sums(
            hash_blocks(self.start[word_idx] + offset, length[word_idx] - offset),
            tail_bounds,
        )
        return hashes


def concat_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts, each followed by a newline, and their bounds."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
    )
    if isinstance(terminated, pa.ChunkedArray):
        terminated = terminated.combine_chunks()
    bounds = sizes_to_bounds(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2], np.uint8, bounds[-1]), bounds


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data | (data - np.uint8(ord("A")) < 26) * np.uint8(32)


def count_words(texts: pa.Array) -> pa.Array:
    counts = [
        np.diff(TokenizedTexts.of(part).bounds) for part in iter_text_slices(texts)
    ]
    return pa.array(np.concatenate([np.empty(0, np.int64), *counts]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's n-gram hashes and new bounds. A non-empty row under `n` is one n-gram."""
    padded_positions = np.arange(len(hashes)) + (n - 1) * row_indices(bounds)
    padded = np.zeros(len(hashes) + (n - 1) * len(bounds), np.uint64)
    padded[padded_positions] = hashes
    num_windows = len(padded) - n + 1
    combined = padded[:num_windows]
    for step in range(1, n):
        combined = combined * GOLDEN_RATIO_64 + padded[step : step + num_windows]
    sizes = np.diff(bounds)
    counts = np.maximum(sizes - n + 1, sizes > 0)
    return mix64(
        combined[padded_positions[positions_in_row(bounds) < np.repeat(counts, sizes)]]
    ), sizes_to_bounds(counts)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_row(bounds: np.ndarray) -> np.ndarray:
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row independently of the other rows. Sums of hashes wrap around on overflow."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(bounds))
    sums[non_empty_rows] = np.add.reduceat(values, bounds[non_empty_rows])
    return sums


def filter_bounds(bounds: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the row bounds after filtering the items by `mask`."""
    return np.searchsorted(np.flatnonzero(mask), bounds)


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def iter_slices(sizes: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size is small enough to process at once."""
    offsets = sizes_to_bounds(
        sizes.fill_null(0).to_numpy() + _MAX_SLICE_BYTES // _MAX_SLICE_ROWS + 1
    )[:-1]
    starts = np.flatnonzero(np.diff(offsets // _MAX_SLICE_BYTES, prepend=-1)).tolist()
    return (slice(*span) for span in pairwise([*starts, len(sizes)]))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    return (texts[rows] for rows in iter_slices(pc.binary_length(texts)))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text`, releasing unused memory before and after."""
    release_memory()
    for batch in batches:
        yield from (
            batch[rows] for rows in iter_slices(pc.binary_length(batch["text"]))
        )
    release_memory()


def release_memory() -> None:
    """Return memory freed by Arrow and numpy to the OS. A reused worker would otherwise keep it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def concat_in_chunks(
    parts: Iterable[np.ndarray], chunk_size: int = _CONCAT_BUFFER_SIZE
) -> Iterator[np.ndarray]:
    """Concatenate arrays along their last axis into chunks of roughly `chunk_size` values."""
    buffer, buffered_size = [], 0
    for part in parts:
        buffer.append(part)
        buffered_size += max(part.size, _MIN_PART_SIZE)
        if buffered_size >= chunk_size:
            yield np.concatenate(buffer, axis=-1)
            buffer, buffered_size = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=-1)


def count_keys(parts: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield partial (`key`, `count`) aggregates of 64-bit keys. A key may recur across batches."""
    for keys in concat_in_chunks(parts):
        keys, counts = np.unique(keys, return_counts=True)
        yield pa.record_batch({"key": keys.view(np.int64), "count": counts})
