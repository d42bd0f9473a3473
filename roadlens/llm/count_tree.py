"""An R-tree over count vectors, which bounds the overlap of sets without looking at them.

A set's tokens are hashed into groups, and its count in each group is one coordinate of a point.
Two sets share at most the sum of their coordinate minima (Zhang, Wu, Wang and Xing, "A
Transformation-Based Framework for KNN Set Similarity Search", 2020). Against the upper corner of
a bounding box, the same sum bounds the overlap with every set inside.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

_LEAF_SIZE = 32


@dataclass(frozen=True)
class _BoundingBox:
    """Only the upper corner and the range of set sizes are kept: the bound needs no more."""

    corner: np.ndarray
    smallest: int
    largest: int
    members: np.ndarray
    halves: tuple[_BoundingBox, ...]


class CountTree:
    """A tree, packed top-down, over the rows of `counts`; `sizes` are those of the whole sets."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray) -> None:
        self._counts, self._sizes = counts, sizes
        self._root = self._pack(np.arange(len(sizes)))

    def search(
        self, counts: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Leaf by leaf: the query rows, tree rows and Jaccard bounds that reach `threshold`."""
        pending = [(self._root, np.arange(len(sizes)))]
        while pending:
            box, queries = pending.pop()
            overlap = np.minimum(counts[queries], box.corner).sum(
                axis=1, dtype=np.int64
            )
            overlap = np.minimum(overlap, box.largest)
            union = sizes[queries] + np.maximum(box.smallest - overlap, 0)
            queries = queries[meets_jaccard_threshold(overlap, union, threshold)]
            if len(queries) and box.halves:
                pending += [(half, queries) for half in box.halves]
            elif len(queries):
                minima = np.minimum(counts[queries, None], self._counts[box.members])
                overlap = minima.sum(axis=2, dtype=np.uint32).astype(np.int64)
                union = sizes[queries, None] + self._sizes[box.members] - overlap
                query, member = np.nonzero(
                    meets_jaccard_threshold(overlap, union, threshold)
                )
                yield queries[query], box.members[member], (overlap / union)[
                    query, member
                ]

    def _pack(self, members: np.ndarray) -> _BoundingBox:
        counts = self._counts[members]
        sizes = self._sizes[members]
        halves = ()
        if len(members) > _LEAF_SIZE:
            axes = np.column_stack([sizes, counts])
            along_widest = np.argsort(axes[:, axes.var(axis=0).argmax()], kind="stable")
            halves = tuple(map(self._pack, np.array_split(members[along_widest], 2)))
        return _BoundingBox(
            counts.max(axis=0), sizes.min(), sizes.max(), members, halves
        )


def meets_jaccard_threshold(overlap, union, threshold: Fraction):
    """Whether overlap / union is at least `threshold`, in whole numbers, for arrays or columns."""
    return overlap * threshold.denominator >= union * threshold.numerator
