"""Find maximal repeats within a single task using an enhanced suffix array.

Suffixes with a common prefix form an LCP (longest common prefix) interval of the suffix array.
These intervals nest into a tree, which is traversed bottom-up in one stack-based scan. Every
interval is right-maximal. If its suffixes are preceded by different bytes (left-diverse), it is
also left-maximal: it is a maximal repeat, and its suffixes are all the occurrences (Abouelhoda,
Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays", 2004).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roadlens.llm import packed, words

# Sentinel preceding byte for suffixes whose preceding bytes differ, or where one starts a text.
_LEFT_DIVERSE = -1

# A repeat's first and last suffix index, its length, and the minimum owner among its occurrences.
RepeatGroup = tuple[int, int, int, int]


@dataclass(frozen=True)
class MaximalRepeats:
    """Repeat `groups` in post-order, with the `text`, `offset` and `owner` of each sorted suffix."""

    groups: list[RepeatGroup]
    text: np.ndarray
    offset: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        owners: np.ndarray,
        has_duplicate: np.ndarray,
        min_length: int,
    ) -> MaximalRepeats:
        """Find the repeats of at least `min_length` bytes in deduplicated `texts`.

        `has_duplicate` flags the texts that occurred more than once before deduplication.
        """
        data, starts = words.concat_texts(texts)
        # End each text with a unique terminator so that matches cannot cross text boundaries.
        symbols = data.astype(np.int32)
        symbols[starts[1:] - 1] = -1 - np.arange(len(texts))
        suffixes, ranks = _build_suffix_array(symbols)
        lcp = np.append(_compute_lcp_lengths(suffixes[:-1], suffixes[1:], ranks), 0)

        # Duplicate texts are left-diverse only at their start, so only that suffix is added twice.
        full_text_idx = ranks[-1][starts[:-1][has_duplicate]]
        suffixes = np.insert(suffixes, full_text_idx, suffixes[full_text_idx])
        lcp = np.insert(lcp, full_text_idx, np.diff(starts)[has_duplicate] - 1)
        lcp[lcp < min_length] = 0
        left_symbols = np.maximum(symbols[suffixes - 1], _LEFT_DIVERSE)

        keep_mask = _left_diverse_mask(lcp, left_symbols)
        text_idx = np.searchsorted(starts, suffixes[keep_mask], "right") - 1
        groups = _scan(
            lcp[keep_mask].tolist(),
            left_symbols[keep_mask].tolist(),
            owners[text_idx].tolist(),
        )
        return cls(
            list(groups),
            text_idx,
            suffixes[keep_mask] - starts[text_idx],
            owners[text_idx],
        )

    def known_lengths(self) -> np.ndarray:
        """Return, per suffix, the length of its longest repeat prefix shared with a lower owner."""
        lengths, pending = [], self.groups.copy()
        # Enclosing groups: (first suffix, minimum owner, length, result for the minimum owner).
        stack = [(0, 0, 0, 0)]

        def get_known_length(owner: int) -> int:
            _, min_owner, length, inherited_length = stack[-1]
            return length if min_owner < owner else inherited_length

        for suffix_idx, owner in reversed(list(enumerate(self.owner.tolist()))):
            while stack[-1][0] > suffix_idx:
                stack.pop()
            while pending and pending[-1][1] == suffix_idx:
                first, _, length, min_owner = pending.pop()
                stack.append((first, min_owner, length, get_known_length(min_owner)))
            lengths.append(get_known_length(owner))
        return np.array(lengths[::-1], np.int64)


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling, with the ranks at prefix lengths 1, 2, 4, ..."""
    size = len(symbols)
    suffixes = np.arange(size)
    tied_idx = np.arange(size)
    keys = symbols
    rank, ranks = np.empty(size, np.int32), []
    while len(tied_idx):
        order = np.argsort(keys)
        sorted_suffixes = suffixes[tied_idx] = suffixes[tied_idx[order]]
        run_bounds = packed.find_run_boundaries(keys[order])
        run_lengths = np.diff(run_bounds)
        rank[sorted_suffixes] = np.repeat(tied_idx[run_bounds[:-1]], run_lengths)
        is_tied = np.repeat(run_lengths > 1, run_lengths)
        tied_idx = tied_idx[is_tied]
        sorted_suffixes = sorted_suffixes[is_tied]
        keys = (
            rank[sorted_suffixes].astype(np.int64) * size
            + rank[sorted_suffixes + 2 ** len(ranks)]
        )
        ranks.append(rank.copy())
    return suffixes, ranks


def _compute_lcp_lengths(
    suffixes_a: np.ndarray, suffixes_b: np.ndarray, ranks: list[np.ndarray]
) -> np.ndarray:
    lengths = np.zeros(len(suffixes_a), np.int64)
    for level in reversed(range(len(ranks) - 1)):
        lengths += (
            ranks[level][suffixes_a + lengths] == ranks[level][suffixes_b + lengths]
        ) * 2**level
    return lengths


def _left_diverse_mask(lcp: np.ndarray, left_symbols: np.ndarray) -> np.ndarray:
    """Flag suffixes whose outermost interval is left-diverse. If it is not, no nested one is."""
    interval_ids = np.cumsum(np.append(0, lcp[:-1] == 0))
    left_differs = (lcp[:-1] > 0) & (
        (left_symbols[:-1] != left_symbols[1:]) | (left_symbols[:-1] == _LEFT_DIVERSE)
    )
    is_diverse = np.zeros(len(lcp), bool)
    is_diverse[interval_ids[:-1][left_differs]] = True
    return is_diverse[interval_ids]


def _scan(
    lcp: list[int], left_symbols: list[int], owners: list[int]
) -> Iterator[RepeatGroup]:
    """Yield the left-diverse intervals bottom-up, given each suffix's LCP length with the next."""
    stack: list[tuple[int, int, int, int]] = []
    for last, (depth, left, owner) in enumerate(
        zip(lcp, left_symbols, owners, strict=True)
    ):
        first = last
        while stack and stack[-1][0] >= depth:
            length, first, prev_left, prev_owner = stack.pop()
            left = left if left == prev_left else _LEFT_DIVERSE
            owner = owner if owner < prev_owner else prev_owner
            if length > depth and left == _LEFT_DIVERSE:
                yield first, last, length, owner
        stack.append((depth, first, left, owner))
