"""Shard a corpus for suffix array construction so that equal substrings land in the same shard.

Every window of `length` bytes has an *anchor*: a substring of just over half the window, chosen by
content alone (the mod-minimizer of Groot Koerkamp and Pibiri, 2024). Adjacent windows usually share
an anchor, so the table of anchor counts is small. A window whose anchor occurs only once cannot be
a duplicate. Every other window is sharded by its anchor's *canonical position*, one
deterministically chosen occurrence. Consecutive anchors in a duplicated passage have adjacent
canonical positions, so the passage is shuffled as a single fragment.

Hashes are used only for routing. A collision causes more text to be sorted but loses no matches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod

from roadlens.llm import packed, words
from roadlens.llm.corpus import compute_num_partitions, total_text_bytes

_GROUP_BYTES = 2**23
_SLICE_WINDOWS = 2**16
# Each 64-bit entry packs an anchor's hash within its range, a position, and log2 of its count.
_HASH_BITS, _PLACE_BITS, _COUNT_BITS = 38, 20, 6
_BYTES_PER_POSITION = 64
# A shard covers a span of canonical positions. Span sizes differ by factors of 2**_SIZE_STEP.
_SIZE_STEP = 4

_FRAGMENT_SCHEMA = "doc_id long, version long, start long, shard long, piece binary"


def find_candidate_fragments(
    texts: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    """Return fragments that may contain duplicates: `doc_id`, `version`, `start`, `shard`, `piece`.

    Each duplicated window is in exactly one fragment, and its copies are in fragments of the same
    shard. The more frequent an anchor, the fewer other anchors share its shard, which keeps shards
    to about `shard_bytes`. Only a shard with a few extremely frequent anchors can be larger.
    """
    num_groups = compute_num_partitions(texts, total_text_bytes(texts), _GROUP_BYTES)
    counter = _AnchorCounter(window_size, num_groups, shard_bytes)

    def group_texts() -> GroupedData:
        # `toDF` creates a distinct relation on each call, which the two sides of a cogroup require.
        aliased_df = texts.toDF(*texts.columns)
        return aliased_df.withColumn("group", pmod("version", num_groups)).groupBy(
            "group"
        )

    shards = (
        group_texts()
        .applyInArrow(
            lambda group: counter.report(group),
            "range long, group long, entries binary",
        )
        .groupBy("range")
        .applyInArrow(
            lambda counts: counter.answer(counts),
            "group long, keys binary, shards binary",
        )
    )
    cogrouped = group_texts().cogroup(shards.groupBy("group"))
    return cogrouped.applyInArrow(
        lambda group, shard_map: counter.cut(group, shard_map), _FRAGMENT_SCHEMA
    )


@dataclass(frozen=True)
class _AnchorCounter:
    length: int
    ranges: int
    shard_bytes: int

    def report(self, group: pa.Table) -> pa.Table:
        """Return a packed count entry for each distinct anchor in a group of texts."""
        _, _, anchor_starts, keys = self._runs(
            *words.concat_texts(_sort_group(group)["text"])
        )
        anchor_starts, unique_idx = np.unique(anchor_starts, return_index=True)
        keys, first_idx, counts = np.unique(
            keys[unique_idx], return_index=True, return_counts=True
        )
        positions = anchor_starts[first_idx] // _BYTES_PER_POSITION % 2**_PLACE_BITS
        log2_counts = np.ceil(np.log2(counts)).astype(np.int64)
        entries = (keys << _PLACE_BITS | positions) << _COUNT_BITS | log2_counts
        group_id = group["group"][0].as_py()
        return pa.table(
            packed.pack_by_partition(
                "range", keys >> _HASH_BITS, group=group_id, entries=entries
            )
        )

    def answer(self, partial_counts: pa.Table) -> pa.Table:
        """Assign shards to the repeated anchors in one hash range and return them by group."""
        entries = packed.unpack_binary(partial_counts["entries"], np.int64)
        group_ids = np.repeat(
            partial_counts["group"].to_numpy(),
            packed.sizes(partial_counts["entries"], np.int64),
        )
        hashes = (entries >> _PLACE_BITS + _COUNT_BITS) % 2**_HASH_BITS
        positions = group_ids << _PLACE_BITS | (entries >> _COUNT_BITS) % 2**_PLACE_BITS

        order = np.argsort(hashes)
        run_bounds = packed.find_run_boundaries(hashes[order])
        counts = np.add.reduceat(1 << entries[order] % 2**_COUNT_BITS, run_bounds[:-1])
        canonical_pos = np.minimum.reduceat(positions[order], run_bounds[:-1])
        log2_capacity = np.log2(
            np.maximum(self.shard_bytes // _BYTES_PER_POSITION // counts, 1)
        ).astype(np.int64)
        span = 1 << log2_capacity // _SIZE_STEP * _SIZE_STEP
        # A span's midpoint gives a shard ID that is unique across all span sizes and is never 0.
        midpoints = (canonical_pos // span * 2 + 1) * span
        shards = np.empty(len(entries), np.int64)
        shards[order] = np.repeat(midpoints * (counts > 1), np.diff(run_bounds))

        is_repeated = shards > 0
        keys = partial_counts["range"][0].as_py() << _HASH_BITS | hashes[is_repeated]
        return pa.table(
            packed.pack_by_partition(
                "group", group_ids[is_repeated], keys=keys, shards=shards[is_repeated]
            )
        )

    def cut(self, group: pa.Table, shard_map: pa.Table) -> pa.Table:
        """Return one fragment for each run of consecutive windows assigned to the same shard."""
        group = _sort_group(group)
        data, text_offsets = words.concat_texts(group["text"])
        begin, end, _, keys = self._runs(data, text_offsets)
        match_idx = packed.lookup_indices(
            packed.unpack_binary(shard_map["keys"], np.int64), keys
        )
        begin, end = begin[match_idx >= 0], end[match_idx >= 0]
        shards = packed.unpack_binary(shard_map["shards"], np.int64)[
            match_idx[match_idx >= 0]
        ]

        is_boundary = np.ones(len(shards) + 1, bool)
        is_boundary[1:-1] = (begin[1:] != end[:-1]) | (shards[1:] != shards[:-1])
        # Split long runs. Only periodic text stays in one shard for much longer than its span.
        run_offsets = begin - np.maximum.accumulate(begin * is_boundary[:-1])
        is_boundary[1:-1] |= (
            np.diff(run_offsets // (4 * _BYTES_PER_POSITION * (shards & -shards))) != 0
        )
        begin, end, shards = (
            begin[is_boundary[:-1]],
            end[is_boundary[1:]] + self.length - 1,
            shards[is_boundary[:-1]],
        )
        row_idx = np.searchsorted(text_offsets, begin, "right") - 1
        fragments = (
            data[low:high].tobytes() for low, high in zip(begin, end, strict=True)
        )
        return pa.table(
            {
                "doc_id": group["doc_id"].take(row_idx),
                "version": group["version"].take(row_idx),
                "start": begin - text_offsets[row_idx],
                "shard": shards,
                "piece": pa.array(fragments, pa.binary()),
            }
        )

    def _runs(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the begin, end, anchor start and key of each run of windows sharing an anchor."""
        results = [np.empty((4, 0), np.int64)]
        for offset in range(0, len(data) - self.length, _SLICE_WINDOWS):
            chunk = data[offset : offset + _SLICE_WINDOWS + self.length - 1]
            u64_view = np.ndarray(
                len(chunk), "<u8", np.pad(chunk, (0, 8)), strides=(1,)
            )
            anchor_starts, anchor_bytes = _find_anchor_starts(u64_view, self.length)

            # Exclude windows that contain the separator byte between two texts.
            in_chunk = slice(
                *np.searchsorted(text_offsets, [offset + 1, offset + len(chunk) + 1])
            )
            crossing_idx = (
                text_offsets[in_chunk, None] - offset - 1 - np.arange(self.length)
            ).ravel()
            anchor_starts[
                crossing_idx[(crossing_idx >= 0) & (crossing_idx < len(anchor_starts))]
            ] = -1

            run_bounds = packed.find_run_boundaries(anchor_starts)
            valid_idx = np.flatnonzero(anchor_starts[run_bounds[:-1]] >= 0)
            anchor_starts = anchor_starts[run_bounds[valid_idx]]
            keys = self._keys(u64_view, anchor_starts, anchor_bytes)
            results.append(
                np.stack(
                    [
                        offset + run_bounds[valid_idx],
                        offset + run_bounds[valid_idx + 1],
                        offset + anchor_starts,
                        keys,
                    ]
                )
            )
        return np.concatenate(results, axis=1)

    def _keys(
        self, u64_view: np.ndarray, anchor_starts: np.ndarray, anchor_bytes: int
    ) -> np.ndarray:
        hashes = np.zeros(len(anchor_starts), np.uint64)
        for offset in range(0, anchor_bytes, 8):
            hashes = words.mix64(
                hashes
                + _keep_leading_bytes(
                    u64_view[anchor_starts + offset], anchor_bytes - offset
                )
            )
        hash_in_range = (hashes % 2**_HASH_BITS).view(np.int64)
        return (
            packed.bucketize_hashes(hashes, self.ranges) << _HASH_BITS | hash_in_range
        )


def _find_anchor_starts(
    u64_view: np.ndarray, window_size: int
) -> tuple[np.ndarray, int]:
    """Return the start offset of each window's anchor, and the anchor size in bytes.

    `u64_view` holds the 8 bytes at each position. The first seed (short substring) with the minimum
    hash in a window either starts or ends the anchor, depending on which half it falls in.
    """
    seed_bytes = min(7 + window_size % 2, window_size - 1)
    half = (window_size - seed_bytes + 1) // 2
    seed_hashes = (
        _keep_leading_bytes(u64_view[: len(u64_view) - seed_bytes + 1], seed_bytes)
        * words.GOLDEN_RATIO_64
    )
    positions = np.arange(len(seed_hashes))
    rolling_min = seed_hashes.view(np.int64) >> 32 << 32 | positions
    width = 1
    while width < 2 * half:
        step = min(width, 2 * half - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    seed_pos = rolling_min & 2**32 - 1
    return (
        seed_pos - half * (seed_pos >= positions[half : half + len(seed_pos)]),
        seed_bytes + half,
    )


def _keep_leading_bytes(values: np.ndarray, num_bytes: int) -> np.ndarray:
    return values << np.uint64(8 * max(8 - num_bytes, 0))


def _sort_group(group: pa.Table) -> pa.Table:
    """Sort a group's texts so every task sees the same layout regardless of shuffle order."""
    return group.sort_by("version")
