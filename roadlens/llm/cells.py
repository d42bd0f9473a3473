"""Executor-side logic of the Jaccard join: convert sets to points and search blocks of cells."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from roadlens.llm import words
from roadlens.llm.count_tree import CountTree

POINT_SCHEMA = (
    "set_id long, size long, counts binary, typical double, seeds array<long>, prefix array<long>,"
    " asking long"
)
PAIR_SCHEMA = "a long, b long"

_SEED_CELLS = 2

# The points of one block in columnar form. `counts` is a matrix.
Block = dict[str, np.ndarray]


@dataclass(frozen=True)
class CellSearch:
    threshold: Fraction
    groups: int

    def as_points(
        self, sets: pa.Table, shingles: np.ndarray, doc_freqs: np.ndarray
    ) -> pa.Table:
        """Build `POINT_SCHEMA` rows from each set's sorted shingles, using only shared shingles.

        `prefix` holds a set's rarest shingles, enough that it overlaps the prefix of every similar
        set (prefix filtering). The first `asking` of them suffice to find sets of equal or greater
        size. `seeds` holds the set's smallest hashes, and `typical` increases with the document
        frequency of its shingles.
        """
        sizes = sets["size"].to_numpy()
        bounds = words.filter_bounds(words.sizes_to_bounds(sizes), doc_freqs > 1)
        shingles = shingles[doc_freqs > 1]
        doc_freqs = doc_freqs[doc_freqs > 1]
        num_shared = np.diff(bounds)
        row_idx = words.row_indices(bounds)
        positions = words.positions_in_row(bounds)

        def take_first(limit: np.ndarray | int, values: np.ndarray) -> pa.ListArray:
            limit = np.clip(limit, 0, num_shared)
            return words.to_list_array(
                values[positions < limit[row_idx]], words.sizes_to_bounds(limit)
            )

        def prefix_length(min_overlap: Fraction) -> np.ndarray:
            # Shingles unique to a set are its rarest, so they count toward the prefix length.
            return (
                num_shared
                + 1
                + (-min_overlap.numerator * sizes) // min_overlap.denominator
            )

        rarest_first = shingles[np.lexsort((doc_freqs, row_idx))]
        bin_idx = row_idx * self.groups + shingles % self.groups
        counts = np.bincount(bin_idx, minlength=len(sizes) * self.groups).astype(
            np.uint32
        )
        return pa.table(
            {
                "set_id": sets["set_id"],
                "size": sizes,
                "counts": pa.array(
                    map(_pack_counts, counts.reshape(-1, self.groups)), pa.binary()
                ),
                "typical": words.row_sums(np.log(doc_freqs), bounds) / sizes,
                "seeds": take_first(_SEED_CELLS, shingles),
                "prefix": take_first(prefix_length(self.threshold), rarest_first),
                "asking": prefix_length(2 * self.threshold / (1 + self.threshold)),
            }
        )

    def best_partners(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pair each point with its best match, by Jaccard bound, among more `typical` points.

        Only points in the same block are compared.
        """

        def search_block(block: Block) -> np.ndarray:
            order = np.lexsort((block["set_id"], block["typical"]))[::-1]
            query_idx, match_idx, upper_bound = self._search(block, order, order)
            candidates = np.flatnonzero(match_idx < query_idx)
            candidates = candidates[
                np.lexsort((match_idx[candidates], -upper_bound[candidates]))
            ]
            best = candidates[np.unique(query_idx[candidates], return_index=True)[1]]
            return block["set_id"][order][np.stack([query_idx[best], match_idx[best]])]

        return _to_pair_batches(map(search_block, self._blocks(batches)))

    def pairs_apart(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pair each query with every candidate match in its block that has a different `part`."""

        def search_block(block: Block) -> np.ndarray:
            query_rows = np.flatnonzero(block["is_query"])
            indexed_rows = np.flatnonzero(~block["is_query"])
            query_idx, match_idx, _ = self._search(block, query_rows, indexed_rows)
            pairs = np.stack([query_rows[query_idx], indexed_rows[match_idx]])
            return block["set_id"][pairs[:, np.not_equal(*block["part"][pairs])]]

        return _to_pair_batches(map(search_block, self._blocks(batches)))

    def _search(
        self, block: Block, query_rows: np.ndarray, indexed_rows: np.ndarray
    ) -> list[np.ndarray]:
        counts, sizes = block["counts"], block["size"]
        counts = counts.astype(np.min_scalar_type(counts.max()))
        matches = [(np.empty(0, int),) * 3]
        if len(query_rows) and len(indexed_rows):
            tree = CountTree(counts[indexed_rows], sizes[indexed_rows])
            matches += tree.search(
                counts[query_rows], sizes[query_rows], self.threshold
            )
        return [np.concatenate(column) for column in zip(*matches, strict=True)]

    def _blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        """Group consecutive rows by `block`. Most blocks are too small to justify a UDF call each."""

        def split_into_runs(batch: pa.RecordBatch) -> Iterator[Block]:
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.column_names
            }
            columns["counts"] = self._as_matrix(columns["counts"])
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(columns["block"])) + 1, None]
            ):
                yield {name: column[start:end] for name, column in columns.items()}

        all_runs = (run for batch in batches for run in split_into_runs(batch))
        for _, (first, *rest) in groupby(all_runs, lambda run: run["block"][0]):
            yield {
                name: np.concatenate([first[name], *(run[name] for run in rest)])
                for name in first
            }

    def _as_matrix(self, vectors: np.ndarray) -> np.ndarray:
        """Unpack count vectors serialized by `_pack_counts` into the rows of a matrix."""
        widths = np.fromiter(map(len, vectors), int) // self.groups
        matrix = np.empty((len(vectors), self.groups), f"u{widths.max(initial=1)}")
        for width in np.unique(widths):
            counts = np.frombuffer(b"".join(vectors[widths == width]), f"u{width}")
            matrix[widths == width] = counts.reshape(-1, self.groups)
        return matrix


def _pack_counts(counts: np.ndarray) -> bytes:
    """Serialize counts in the smallest dtype that fits: one byte each, except for very long texts."""
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def _to_pair_batches(pair_arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for pairs in words.concat_in_chunks(pair_arrays):
        yield pa.record_batch({"a": pairs.min(axis=0), "b": pairs.max(axis=0)})
