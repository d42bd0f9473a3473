"""Deduplicate text across the corpus by hashing its lines or paragraphs.

Units are normalised (ASCII letters lowercased, whitespace collapsed to one space) and identified
by a 64-bit digest and their word count. The first occurrence of each unit is kept.
"""

import re
from collections.abc import Iterator
from functools import reduce
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    nanvl,
    sort_array,
    when,
    xxhash64,
)

from roadlens.llm import words
from roadlens.llm.corpus import select_id_and_text

Unit = Literal["line", "paragraph"]
_Columns = dict[str, np.ndarray]

_NEWLINES_AFTER_UNIT = {"line": 1, "paragraph": 2}
_SENTENCE_TERMINATORS = np.frombuffer(b".!?", np.uint8)
_GAP = re.compile(r"[ \t-\r]*")
_GAP_ON_LINE = re.compile(r"[ \t]*")
# Rows with the same id but different text are treated as separate documents.
_DOCUMENT_KEYS = ["doc_id", "version"]
_SORT_KEYS = ["rank", *_DOCUMENT_KEYS, "first_word"]
_UNIT_SCHEMA = (
    "rank double, doc_id long, version int, first_word int, start int, end int, n_words int,"
    " digest long, known boolean"
)


def remove_repeats(
    docs: DataFrame,
    unit: Unit = "line",
    by_sentence: bool = True,
    min_words: int = 25,
    rank: Column | None = None,
    max_words: int | None = None,
) -> DataFrame:
    """Remove duplicate passages, returning `doc_id`, `text`, `removed` and `removed_chars` per row.

    A unit is a line, or a paragraph delimited by blank lines. `by_sentence` also splits units at
    sentence boundaries, which detects passages pasted into the middle of a line.

    With `max_words`, longer units are split by content-defined chunking, so all copies of a passage
    are split identically except for `max_words` words at either end. Any duplicate of at least
    `min_words + 2 * max_words` words is then detected at any offset, if its line breaks match.

    Occurrences are ordered by the document's numeric `rank` (ascending, nulls last), then by id,
    then by position. The first is kept. Later ones are removed if they form a run of at least
    `min_words` words, so common phrases are not flagged; with 1, all duplicates are removed.

    Each span in `removed` has a zero-based `start` and an exclusive `end`, in code points of the
    original text. It includes trailing whitespace, but the line break is kept if text remains
    before the span on that line. A null text stays null. Duplicate rows count as one document and
    are not deduplicated against each other. Rows with a null id are passed through unchanged.
    """
    if max_words is not None and max_words < 1:
        raise ValueError("max_words must be at least 1")
    version = F.hash("text").alias("version")
    rank_col = nanvl(lit(rank).cast("double"), lit(None))
    ranked_df = select_id_and_text(
        docs, version, coalesce(rank_col, lit(np.inf)).alias("rank")
    )

    def extract_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.split_batches(batches):
            yield _split_into_units(batch, unit, by_sentence, max_words)

    units_df = ranked_df.where(col("doc_id").isNotNull()).mapInArrow(
        extract_units, _UNIT_SCHEMA
    )
    spans_df = _find_long_runs(_find_duplicate_units(units_df), min_words)
    joined_df = docs.select("doc_id", version, "text").join(
        spans_df, _DOCUMENT_KEYS, "left"
    )

    affected_text = when(col("runs").isNotNull(), col("text"))
    remove_runs_udf = arrow_udf(
        _remove_runs, "text string, removed array<struct<start: int, end: int>>"
    )
    removed = coalesce("cut.removed", array())
    return joined_df.withColumn("cut", remove_runs_udf(affected_text, "runs")).select(
        "doc_id",
        coalesce("cut.text", "text").alias("text"),
        removed.alias("removed"),
        aggregate(removed, lit(0), lambda acc, span: acc + span["end"] - span["start"])
        .cast("long")
        .alias("removed_chars"),
    )


def _find_duplicate_units(units_df: DataFrame) -> DataFrame:
    # Salt units already flagged as duplicates within their batch, as they need no comparison. This
    # avoids skew: a digest has one row per batch in the window, however common it is.
    salted_digest = when(col("known"), xxhash64(*_SORT_KEYS)).otherwise(col("digest"))
    digest_window = Window.partitionBy("digest", "n_words").orderBy(*_SORT_KEYS)
    ranked_df = units_df.withColumn("digest", salted_digest).withColumn(
        "place", F.rank().over(digest_window)
    )
    duplicates_df = ranked_df.where(col("known") | (col("place") > 1))
    return duplicates_df.select(
        *_DOCUMENT_KEYS, "first_word", "start", "end", "n_words"
    )


def _find_long_runs(units_df: DataFrame, min_words: int) -> DataFrame:
    """Merge adjacent units into runs and keep those of at least `min_words` words.

    Overlapping units, which duplicate rows can produce, are merged too.
    """
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("first_word")
    start_word = col("first_word")
    end_word = col("first_word") + col("n_words")
    prev_max_end = F.max(end_word).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = array(F.min("start"), F.max("end"))
    length = F.max(end_word) - F.min(start_word)
    return (
        units_df.withColumn("opens", start_word > prev_max_end)
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy(*_DOCUMENT_KEYS, "run")
        .agg(span.alias("span"), length.alias("length"))
        .where(col("length") >= min_words)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(sort_array(collect_list("span")).alias("runs"))
    )


def _split_into_units(
    batch: pa.RecordBatch, unit: Unit, by_sentence: bool, max_words: int | None
) -> pa.RecordBatch:
    tokenized = words.TokenizedTexts.of(batch["text"])
    word_hashes = tokenized.hashes()
    newline_gap_idx = np.searchsorted(
        tokenized.start, np.flatnonzero(tokenized.data == ord("\n"))
    )
    newlines_per_gap = np.bincount(newline_gap_idx, minlength=len(tokenized.start) + 1)
    is_boundary = newlines_per_gap >= _NEWLINES_AFTER_UNIT[unit]
    if by_sentence:
        is_boundary[1:] |= np.isin(
            tokenized.data[tokenized.end - 1], _SENTENCE_TERMINATORS
        )
    is_boundary[tokenized.bounds] = True
    if max_words:
        is_boundary |= _winnow_boundaries(word_hashes, is_boundary, max_words)
    bounds = np.flatnonzero(is_boundary)
    row_idx = words.row_indices(np.searchsorted(bounds, tokenized.bounds))

    continuation_offsets = np.flatnonzero(tokenized.data >> 6 == 0b10)

    def to_char_offset(byte_offset: np.ndarray) -> np.ndarray:
        return byte_offset - np.searchsorted(continuation_offsets, byte_offset)

    text_offset = to_char_offset(tokenized.text_start)[row_idx]
    positional_hashes = words.mix64(
        word_hashes
        + words.positions_in_row(bounds).view(np.uint64) * words.GOLDEN_RATIO_64
    )
    units = {
        name: batch[name].to_numpy()[row_idx] for name in ("rank", *_DOCUMENT_KEYS)
    } | {
        "first_word": (bounds[:-1] - tokenized.bounds[row_idx]).astype(np.int32),
        "start": (to_char_offset(tokenized.start[bounds[:-1]]) - text_offset).astype(
            np.int32
        ),
        "end": (to_char_offset(tokenized.end[bounds[1:] - 1]) - text_offset).astype(
            np.int32
        ),
        "n_words": np.diff(bounds).astype(np.int32),
        "digest": words.row_sums(positional_hashes, bounds).view(np.int64),
    }
    return pa.record_batch(_merge_adjacent_duplicates(_flag_batch_duplicates(units)))


def _winnow_boundaries(
    word_hashes: np.ndarray, is_boundary: np.ndarray, width: int
) -> np.ndarray:
    """Mark the gap with the lowest word-pair hash in each window of `width` non-boundary gaps.

    This is winnowing (Schleimer, Wilkerson and Aiken, 2003), with all tied gaps selected.
    """
    gap_hashes = np.zeros(len(is_boundary), np.uint32)
    gap_hashes[1:-1] = (
        words.mix64(word_hashes[:-1] * words.GOLDEN_RATIO_64 + word_hashes[1:]) >> 32
        | 1
    )
    gap_hashes[is_boundary] = 0

    def rolling_reduce(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        num_windows = len(values) - width + 1
        return reduce(
            ufunc, (values[offset : offset + num_windows] for offset in range(width))
        )

    return gap_hashes == rolling_reduce(
        np.maximum, rolling_reduce(np.minimum, np.pad(gap_hashes, width - 1))
    )


def _flag_batch_duplicates(units: _Columns) -> _Columns:
    """Flag units that occur earlier in this batch, and drop units from duplicate rows."""
    content_keys = ["digest", "n_words"]
    order = np.lexsort([units[name] for name in reversed(content_keys + _SORT_KEYS)])

    def matches_previous(names: list[str]) -> np.ndarray:
        matches = np.zeros(len(order), bool)
        matches[order[1:]] = np.all(
            [units[n][order[1:]] == units[n][order[:-1]] for n in names], 0
        )
        return matches

    flagged = units | {"known": matches_previous(content_keys)}
    keep_mask = ~matches_previous(_SORT_KEYS)
    return {name: values[keep_mask] for name, values in flagged.items()}


def _merge_adjacent_duplicates(units: _Columns) -> _Columns:
    """Merge adjacent units flagged as duplicates; their digests are no longer needed."""
    is_duplicate = units["known"]
    extends_previous = (
        is_duplicate & np.roll(is_duplicate, 1) & (units["first_word"] > 0)
    )
    bounds = np.append(np.flatnonzero(~extends_previous), len(is_duplicate))
    return {name: values[bounds[:-1]] for name, values in units.items()} | {
        "end": units["end"][bounds[1:] - 1],
        "n_words": words.row_sums(units["n_words"], bounds),
    }


def _remove_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    def remove_spans(text: str, spans: list[list[int]]) -> dict:
        segments, removed, cursor = [], [], 0
        for start, end in spans:
            gap_pattern = _GAP if _is_line_start(text, cursor, start) else _GAP_ON_LINE
            segments.append(text[cursor:start])
            cursor = gap_pattern.match(text, end).end()
            removed.append({"start": start, "end": cursor})
        return {"text": "".join(segments) + text[cursor:], "removed": removed}

    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    rows = zip(texts.to_pylist(), runs.to_pylist(), strict=True)
    results = [remove_spans(text, spans) if spans else None for text, spans in rows]
    return pa.array(
        results, pa.struct({"text": pa.string(), "removed": pa.list_(span_type)})
    )


def _is_line_start(text: str, search_start: int, position: int) -> bool:
    return text[search_start:position].rstrip(" \t")[-1:] in ("", "\n")
