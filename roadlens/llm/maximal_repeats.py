"""Exact detection and removal of repeated byte strings using suffix arrays.

The corpus does not fit in one suffix array, so `anchors` extracts the text fragments that may
repeat and assigns them to shards. Identical fragments are deduplicated, and each task scans the
suffix array of a few shards (`suffix_array`). Texts are compared as UTF-8 bytes, and matches never
cross text boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    inline,
    lit,
    posexplode,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from roadlens.llm import packed, words
from roadlens.llm.anchors import find_candidate_fragments
from roadlens.llm.corpus import select_id_and_text, pin_and_release_shuffle
from roadlens.llm.suffix_array import MaximalRepeats
from roadlens.operators.lookup import lookup_join
from roadlens.sources.scratch import pin

Batches = Iterator[pa.RecordBatch]

_SPANS_TYPE = "array<struct<start: long, `end`: long>>"
_CLEANED_SCHEMA = f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary"
_REPEAT_SCHEMA = (
    "array_id long, first long, last long, length long, digest binary, offset long"
)


@dataclass(frozen=True)
class RepeatFinder:
    """Finds repeats of at least `min_length` bytes, using suffix arrays of about `shard_bytes`.

    Null text is treated as empty, and texts are never truncated. Rows with a null `doc_id` are
    excluded from matching. Columns other than `doc_id` and `text` are ignored regardless of their
    names, and empty input produces empty output.
    """

    min_length: int = 50
    shard_bytes: int = 2**20

    def __post_init__(self) -> None:
        if self.min_length < 2:
            raise ValueError("min_length must be at least 2")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove from each text the repeats that also occur in a document with a smaller id.

        Each output row has `doc_id`, `n_bytes`, the removed `spans` (merged byte ranges) and the
        remaining bytes in `kept`, which may end mid-character. Repeats are detected on the original
        input, so a string is removed even if its first occurrence is also removed. Rows with
        duplicate ids each produce an output row, and none is considered earlier than another.
        """
        texts = _with_version(docs)
        locations, fragments, windows = self._dealt(texts)
        fragment_spans = _repartition_by_shard(fragments).mapInArrow(
            self._known_spans, f"digest binary, spans {_SPANS_TYPE}"
        )
        repeat_spans = fragment_spans.select("digest", inline("spans"))
        first_docs = fragments.select("digest", "first_doc")
        if windows is not None:
            earliest_docs = windows.groupBy("window").agg(
                F.min("first_doc").alias("earliest")
            )
            duplicate_windows = lookup_join(windows, earliest_docs, ["window"]).where(
                "first_doc > earliest"
            )
            repeat_spans = repeat_spans.union(
                duplicate_windows.select(
                    "digest", "offset", col("offset") + self.min_length
                )
            )
            first_docs = first_docs.union(
                windows.where("offset = 0").select(*first_docs.columns)
            )

        # Only the first document containing a fragment needs the suffix array results. The whole
        # fragment is removed from all later documents.
        fragment_start = col("place")
        is_first = col("doc_id") == col("first_doc")
        occurrences = lookup_join(locations, first_docs, ["digest"])
        full_spans = occurrences.where(~is_first).select(
            "doc_id", "version", _offset_span(fragment_start, 0, col("size"))
        )
        partial_spans = occurrences.where(is_first).join(repeat_spans, "digest")
        doc_spans = (
            full_spans.union(
                partial_spans.select(
                    "doc_id",
                    "version",
                    _offset_span(fragment_start, repeat_spans.start, repeat_spans.end),
                )
            )
            .groupBy("doc_id", "version")
            .agg(collect_set("span").alias("spans"))
        )
        texts_with_spans = texts.join(
            pin_and_release_shuffle(doc_spans), ["doc_id", "version"], "left"
        )
        return texts_with_spans.mapInArrow(_remove_spans, _CLEANED_SCHEMA)

    def groups(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the maximal repeats, within or across texts, and all their occurrences.

        A repeat group has `array_id`, `first`, `last` and `length`. An occurrence has `array_id`,
        `rank`, `doc_id` and a `start` byte offset, and belongs to every group with the same
        `array_id` where `first <= rank <= last`. Nested repeats therefore need at most one row per
        byte of text.

        A repeat that crosses shards is reported as several repeats that overlap by `min_length - 1`
        bytes. This happens when the repeat is very frequent or contains a more frequent substring.
        """
        locations, fragments, windows = self._dealt(_with_version(docs))
        repeat_rows = pin(
            _repartition_by_shard(fragments).mapInArrow(self._listed, _REPEAT_SCHEMA)
        )
        groups = repeat_rows.dropna(subset="length").drop("digest", "offset")
        members = repeat_rows.dropna(subset="digest").drop("last", "length")
        if windows is not None:
            array_id, zero = xxhash64("window"), lit(0)
            repeated_windows = (
                windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1")
            )
            repeated_windows = pin(repeated_windows.drop("n"))
            groups = groups.union(
                repeated_windows.select(array_id, zero, zero, lit(self.min_length))
            )
            window_members = lookup_join(
                windows, repeated_windows, ["window"], "left_semi"
            )
            members = members.union(
                window_members.select(array_id, zero, "digest", "offset")
            )
        return groups, lookup_join(locations, members, ["digest"], "inner").selectExpr(
            "array_id", "first AS rank", "doc_id", "place + offset AS start"
        )

    def _dealt(self, texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame | None]:
        """Return fragment locations, distinct fragments, and sliding windows for skewed shards.

        Fragments in skewed shards are returned only as windows, which is None if there is no skew.

        A shard is too large for one task only when a single anchor occurs in very many different
        contexts. Its suffixes are then truncated to `min_length` bytes, which reduces the interval
        tree to one level: a group-by that Spark distributes across all tasks.
        """
        candidates = find_candidate_fragments(
            texts.dropna(subset="doc_id"), self.min_length, self.shard_bytes
        )
        metadata_cols = {"digest": unhex(sha2("piece", 256)), "size": F.length("piece")}
        occurrences = pin_and_release_shuffle(
            candidates.withColumns(metadata_cols).withColumnRenamed("start", "place")
        )
        deduplicated = occurrences.groupBy("shard", "digest", "size", "piece").agg(
            F.min("doc_id").alias("first_doc"), count("*").alias("copies")
        )
        locations = occurrences.drop("shard", "piece")
        fragments = pin_and_release_shuffle(deduplicated)

        shard_sizes = fragments.groupBy("shard").agg(F.sum("size").alias("load"))
        skewed_shards = pin(
            shard_sizes.where(col("load") > 2 * self.shard_bytes).select("shard")
        )
        if skewed_shards.isEmpty():
            return locations, fragments, None
        offsets = sequence(lit(1), col("size") - self.min_length + 1)
        substrings = transform(
            offsets, lambda pos: substring("piece", pos, self.min_length)
        )
        windows = lookup_join(fragments, skewed_shards, ["shard"], "left_semi").select(
            "digest",
            "first_doc",
            "copies",
            posexplode(substrings).alias("offset", "window"),
        )
        return (
            locations,
            lookup_join(fragments, skewed_shards, ["shard"], "left_anti"),
            windows,
        )

    def _known_spans(self, batches: Batches) -> Batches:
        for fragments, repeats in self._searched(batches):
            lengths = repeats.known_lengths()
            text_indices = repeats.text[lengths > 0]
            offsets = repeats.offset[lengths > 0]
            text_starts = words.sizes_to_bounds(fragments["size"].to_numpy() + 1)
            span_starts = text_starts[text_indices] + offsets
            spans = _to_span_lists(
                *_merge_intervals(span_starts, span_starts + lengths[lengths > 0]),
                text_starts,
            )
            yield from pa.table(
                {"digest": fragments["digest"], "spans": spans}
            ).to_batches()

    def _listed(self, batches: Batches) -> Batches:
        """Yield one row per repeat group (`length` set) and one per suffix (`digest` set)."""
        for fragments, repeats in self._searched(batches):
            first, last, length, _ = np.array(repeats.groups, np.int64).reshape(-1, 4).T
            is_new_suffix = (
                np.diff(repeats.text, prepend=-1) | np.diff(repeats.offset, prepend=-1)
                != 0
            )
            rank = np.cumsum(is_new_suffix) - 1
            groups = {"first": rank[first], "last": rank[last], "length": length}
            digests = fragments["digest"].take(repeats.text[is_new_suffix])
            members = {
                "first": rank[is_new_suffix],
                "digest": digests,
                "offset": repeats.offset[is_new_suffix],
            }
            rows = pa.concat_tables(
                map(pa.table, (groups, members)), promote_options="default"
            )
            array_id = pa.repeat(fragments["shard"][0], len(rows))
            yield from rows.add_column(0, "array_id", array_id).to_batches()

    def _searched(self, batches: Batches) -> Iterator[tuple[pa.Table, MaximalRepeats]]:
        for fragments in _iter_shard_tables(batches, self.shard_bytes // 4):
            first_doc_ids = fragments["first_doc"].to_numpy()
            has_duplicates = fragments["copies"].to_numpy() > 1
            yield fragments, MaximalRepeats.of(
                fragments["piece"], first_doc_ids, has_duplicates, self.min_length
            )


def _with_version(docs: DataFrame) -> DataFrame:
    """Select the id and text, and add a `version` hash to distinguish texts with the same id."""
    return select_id_and_text(docs).withColumn("version", xxhash64("doc_id", "text"))


def _offset_span(offset: Column, start: Column | int, end: Column) -> Column:
    return struct((offset + start).alias("start"), (offset + end).alias("end")).alias(
        "span"
    )


def _repartition_by_shard(fragments: DataFrame) -> DataFrame:
    return fragments.repartition("shard").sortWithinPartitions("shard", "digest")


def _iter_shard_tables(batches: Batches, target_bytes: int) -> Iterator[pa.Table]:
    """Yield sorted fragments as tables of whole shards, combining small ones to `target_bytes`."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        shard_starts = packed.find_run_boundaries(buffer["shard"].to_numpy())[:-1]
        byte_offsets = words.sizes_to_bounds(buffer["size"].to_numpy())[shard_starts]
        split_points = shard_starts[
            packed.find_run_boundaries(byte_offsets // max(target_bytes, 1))[:-1]
        ].tolist()
        yield from (buffer[start:end] for start, end in pairwise(split_points))
        buffer = buffer[split_points[-1] :]
    if buffer is not None:
        yield buffer


def _remove_spans(batches: Batches) -> Batches:
    for batch in words.split_batches(batches):
        data, text_starts = words.concat_texts(batch["text"])
        flat_spans = batch["spans"].flatten()
        base_offsets = np.repeat(
            text_starts[:-1], pc.list_value_length(batch["spans"]).fill_null(0)
        )
        starts, ends = _merge_intervals(
            *(
                base_offsets + flat_spans.field(name).to_numpy()
                for name in ("start", "end")
            )
        )

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        keep_mask[text_starts[1:] - 1] = False
        text_sizes = np.diff(text_starts) - 1
        remaining_sizes = text_sizes - words.row_sums(
            ends - starts, np.searchsorted(starts, text_starts)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": text_sizes,
                "spans": _to_span_lists(starts, ends, text_starts),
                "kept": packed.pack_binary(
                    data[keep_mask], words.sizes_to_bounds(remaining_sizes)
                ),
            }
        )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _to_span_lists(
    starts: np.ndarray, ends: np.ndarray, text_starts: np.ndarray
) -> pa.ListArray:
    """Convert sorted intervals over the concatenated texts to per-text lists of relative spans."""
    bounds = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(bounds))
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return words.to_list_array(spans, bounds)
