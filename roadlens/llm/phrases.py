"""Find all frequent phrases using dynamic itemset counting.

The corpus is split into shards that are scanned cyclically. A phrase gets a counter as soon as both
of its subphrases (dropping the first or the last word) have reached the threshold. The counter runs
for exactly one cycle, starting at the next shard, so phrases of all lengths are counted
concurrently (Brin, Motwani, Ullman and Tsur, "Dynamic Itemset Counting and Implication Rules for
Market Basket Data", 1997).

The counters grow with the corpus, so they are kept in a table on shared storage. Tasks only receive
a bounded-size *schedule*: a sketch of the step at which each phrase became known to be frequent.
Once the sketch returns a step for a phrase, that step never changes. It may be too early, which
starts a counter sooner than needed, but that counter still runs for exactly one cycle. Phrases of
each length are identified by 61-bit hashes.

Texts are tokenized once and reused across cycles: a shard stores one hash per word, whose lowest
bit indicates whether a phrase can continue past that word.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from roadlens.llm import packed, words
from roadlens.llm.corpus import compute_num_partitions, pin_and_release_shuffle
from roadlens.sources.scratch import pin, release

UNKNOWN_LANGUAGE = "und"
# Phrases never span these characters. Spaces and tabs only separate words.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_IS_DELIMITER = np.isin(np.arange(256), list(PHRASE_DELIMITERS)).tobytes()
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(PHRASE_DELIMITERS + b" \t"))
_LENGTH_BITS = 3
_HASH_MASK = np.uint64(2**64 - 2**_LENGTH_BITS)
_CELL_SHIFTS = (_LENGTH_BITS, 32)
_MAX_COUNTER_VALUE = 255
_INCREMENT_PROBABILITIES = np.append(0.5 ** np.arange(_MAX_COUNTER_VALUE), 0)
# The next five constants only tune performance and never affect the counts.
_MOST_CELLS = 2**26
_CACHED_CELLS = 2**20
_RANGE_TEXT_BYTES = 2**24
_AGGREGATION_BUFFER_SIZE = 2**22
_FIRST_OCCURRENCES = 3

_SIZE_SCHEMA = "lang string, bytes long, count long"
_COUNTER_SCHEMA = "range long, since long, keys binary, counts binary"
_PHRASE_SCHEMA = "key long, lang string, n_words int, phrase binary"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class _Sketch:
    """A Bloom filter with one-byte cells that maps keys to small integers.

    Most absent keys map to `_MAX_COUNTER_VALUE`. Each cell stores the minimum value written to it,
    so a lookup may underestimate but never overestimates.
    """

    values: np.ndarray

    @classmethod
    def empty(cls, cells: int) -> "_Sketch":
        return cls(np.full(cells, _MAX_COUNTER_VALUE, np.uint8))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys found in the sketch, and their values."""
        hash1, hash2 = (
            partial(_cells, shift=n, cells=len(self.values)) for n in _CELL_SHIFTS
        )
        values = self.values.take(hash1(keys))
        candidates = np.flatnonzero(values < _MAX_COUNTER_VALUE)
        values = np.maximum(
            values[candidates], self.values.take(hash2(keys[candidates]))
        )
        hits = np.flatnonzero(values < _MAX_COUNTER_VALUE)
        return candidates[hits], values[hits]

    def mark(self, cells: np.ndarray, values: np.ndarray | int) -> None:
        self.values[cells] = np.minimum(self.values[cells], values)


@dataclass(frozen=True)
class PhraseCounter:
    """Count phrases of up to `max_words` words that occur at least `min_count` times per language.

    With more `shards`, long phrases start being counted sooner but more steps are needed. The
    result is the same.
    """

    min_count: int = 100
    max_words: int = 5
    shards: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.max_words < 2**_LENGTH_BITS:
            raise ValueError(f"max_words must be from 1 to {2**_LENGTH_BITS - 1}")
        if (
            self.min_count < 1
            or not 1 <= self.shards * self.max_words < _MAX_COUNTER_VALUE
        ):
            raise ValueError(
                f"min_count must be positive, and shards * max_words below {_MAX_COUNTER_VALUE}"
            )

    def count(self, docs_df: DataFrame) -> DataFrame:
        """Return `lang`, `phrase`, `n_words` and `count` for every frequent phrase.

        Overlapping occurrences are counted. ASCII letters are lowercased, and words are joined by a
        single space. The empty phrase holds the total word count of its language. A null `lang`
        becomes `UNKNOWN_LANGUAGE`, null text is treated as empty, and texts are never truncated.
        Every row is counted, including duplicates. Other columns are ignored, and empty input gives
        empty output.
        """
        lang = coalesce("lang", lit(UNKNOWN_LANGUAGE))
        shard = pmod(xxhash64("text"), self.shards).alias("shard")
        texts_df = docs_df.select(
            "text", lang.alias("lang"), xxhash64(lang).alias("seed"), shard
        )
        shard_cols = [f"shard_{n}" for n in range(self.shards)]
        schema = ", ".join([_SIZE_SCHEMA, *(f"{name} binary" for name in shard_cols)])
        hashed_df = pin(texts_df.mapInArrow(partial(_hash_words, shard_cols), schema))
        totals_df = pin(
            hashed_df.groupBy("lang")
            .sum("bytes", "count")
            .toDF("lang", "bytes", "count")
        )
        total_bytes = totals_df.agg(zeroifnull(F.sum("bytes"))).first()[0]

        num_cells = min(2 ** (total_bytes // self.min_count).bit_length(), _MOST_CELLS)
        shard_dfs = [
            hashed_df.select(F.col(name).alias("words")).dropna() for name in shard_cols
        ]
        num_partitions = compute_num_partitions(docs_df, total_bytes, _RANGE_TEXT_BYTES)
        counters_df = self._cycle(shard_dfs, _Sketch.empty(num_cells), num_partitions)
        release(hashed_df)

        counts_df = counters_df.select("keys", "counts").mapInArrow(
            _explode_counts, "key long, count long"
        )
        # Counters started by a false positive in the schedule may not have finished their cycle.
        counts_df = pin(counts_df.where(F.col("count") >= self.min_count))
        release(counters_df)
        resolved_df = self._spelled(texts_df, counts_df, num_cells)
        phrases_df = resolved_df.selectExpr(
            "lang", "string(phrase)", "n_words", "count"
        )
        languages_df = totals_df.where(F.col("count") >= self.min_count)
        return phrases_df.union(languages_df.selectExpr("lang", "''", "0", "count"))

    def _cycle(
        self, shards: list[DataFrame], schedule: _Sketch, num_partitions: int
    ) -> DataFrame:
        """Scan the shards cyclically until every frequent phrase is counted over all of them."""
        counters_df = None
        step = 0
        end_step = self.shards
        num_cells = len(schedule.values)
        while step < end_step:
            count_fn = partial(self._tally, step, num_partitions)
            with _scanning(
                shards[step % self.shards], count_fn, _COUNTER_SCHEMA, schedule
            ) as delta_df:
                counters_df = self._added(counters_df, delta_df, step, num_cells)
            step += 1
            # Safe to collect: the number of distinct cells is bounded by the schedule size.
            by_cell = counters_df.select(
                explode("marks").alias("cell"), "shortest"
            ).groupBy("cell")
            new_cells, min_lengths = (
                col.to_numpy() for col in by_cell.min("shortest").toArrow().columns
            )
            schedule.mark(new_cells, step)
            if (min_lengths < self.max_words).any():
                end_step = step + self.shards
        return counters_df

    def _tally(
        self, step: int, num_partitions: int, batches: Batches, schedule: _Sketch
    ) -> Batches:
        """Yield partial counts for the phrases whose counters are active in this step."""
        buffer, buffer_size = defaultdict(list), 0

        def flush() -> Batches:
            while buffer:
                start_step, chunks = buffer.popitem()
                unique_keys, counts = np.unique(
                    np.concatenate(chunks), return_counts=True
                )
                partition_ids = packed.bucketize_hashes(unique_keys, num_partitions)
                yield packed.pack_by_partition(
                    "range",
                    partition_ids,
                    since=start_step,
                    keys=unique_keys,
                    counts=counts,
                )

        for texts in (
            chunk
            for batch in batches
            for chunk in words.iter_text_slices(batch["words"])
        ):
            hashes = packed.unpack_binary(pa.chunked_array([texts]), np.uint64)
            for start_step, keys in self._running(step, hashes, schedule):
                buffer[start_step].append(keys)
                buffer_size += len(keys)
            if buffer_size >= _AGGREGATION_BUFFER_SIZE:
                yield from flush()
                buffer_size = 0
        yield from flush()

    def _running(
        self, step: int, hashes: np.ndarray, schedule: _Sketch
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield a key for each occurrence counted in this step, grouped by counter start step.

        After n cycles, every frequent phrase of up to n words has been counted. Shorter phrases
        became known more than a cycle ago and cannot affect the result, so they are not looked up.
        """
        completed_cycles = step // self.shards
        min_length = max(completed_cycles, 1)
        *_, (ngram_hashes, is_valid) = _iter_ngram_hashes(hashes, min_length)
        if not completed_cycles:
            yield 0, _keys(ngram_hashes, 1)
        positions = np.flatnonzero(is_valid)
        ngram_hashes = ngram_hashes[positions]
        start_steps = np.zeros(len(positions), np.uint8)
        keys = _keys(ngram_hashes, min_length)
        for length in range(min_length + 1, self.max_words + 1):
            hits, frequent_since = schedule.find(keys)
            positions = positions[hits]
            frequent_since = np.maximum(frequent_since, start_steps[hits])
            is_adjacent = np.diff(positions) == 1
            if length == 2:
                is_adjacent &= _continues_phrase(hashes)[positions[:-1]]
            extendable = np.flatnonzero(is_adjacent)
            positions = positions[extendable]
            start_steps = np.maximum(frequent_since[:-1], frequent_since[1:])[
                extendable
            ]
            ngram_hashes = ngram_hashes[hits[extendable]] * words.GOLDEN_RATIO_64 + (
                hashes[length - 1 :][positions] | 1
            )
            keys = _keys(ngram_hashes, length)
            for start_step in range(max(step - self.shards + 1, 1), step + 1):
                if len(active_keys := keys[start_steps == start_step]):
                    yield start_step, active_keys

    def _added(
        self, counters_df: DataFrame | None, new: DataFrame, step: int, cells: int
    ) -> DataFrame:
        """Merge one step's counts into the counters.

        The result also holds the sketch cells and minimum length of the newly frequent phrases.
        """

        def merge_counts(rows: pa.Table) -> pa.Table:
            keys, counts = packed.sum_by_key(*_unpack_counts(rows))
            old_keys, old_counts = _unpack_counts(rows.filter(rows["is_old"]))
            is_frequent = counts >= self.min_count
            newly_frequent = np.setdiff1d(
                keys[is_frequent], old_keys[old_counts >= self.min_count]
            )
            new_cells = [_cells(newly_frequent, shift, cells) for shift in _CELL_SHIFTS]
            updates = {
                "marks": [np.concatenate(new_cells).astype(np.int32)],
                "shortest": [
                    int((newly_frequent % 2**_LENGTH_BITS).min(initial=self.max_words))
                ],
            }
            if step + 1 >= rows["since"][0].as_py() + self.shards:
                keys = keys[is_frequent]
                counts = counts[is_frequent]
            totals = {"keys": [keys.tobytes()], "counts": [counts.tobytes()]}
            return pa.table(
                {name: rows[name][:1] for name in ("range", "since")} | totals | updates
            )

        combined_df = new.withColumn("is_old", lit(False))
        if counters_df is not None:
            combined_df = combined_df.union(counters_df.select(*new.columns, lit(True)))
        schema = f"{_COUNTER_SCHEMA}, marks array<int>, shortest long"
        merged_df = pin_and_release_shuffle(
            combined_df.groupBy("range", "since").applyInArrow(merge_counts, schema)
        )
        if counters_df is not None:
            release(counters_df)
        return merged_df

    def _spelled(self, texts: DataFrame, counts: DataFrame, cells: int) -> DataFrame:
        """Resolve each key in `counts` to its phrase text.

        Almost every task sees almost every frequent phrase, so occurrences are sampled at a rate
        that yields only a few per phrase overall. Missed phrases are retried at a higher rate. A
        single shard contains most phrases, so only the retries scan all texts.
        """
        resolved_dfs = []
        num_samples = _FIRST_OCCURRENCES * self.shards
        scan_df = texts.where(F.col("shard") == 0)
        key_cells = (shiftrightunsigned("key", shift) % cells for shift in _CELL_SHIFTS)
        cell = explode(array(*key_cells).cast("array<int>")).alias("cell")
        while not resolved_dfs or not counts.isEmpty():
            exponent = floor(log2(greatest(F.min("count") / num_samples, lit(1)))).cast(
                "byte"
            )
            cell_exponents = (
                counts.select(cell, "count").groupBy("cell").agg(exponent).toArrow()
            )
            sampling_sketch = _Sketch.empty(cells)
            sampling_sketch.mark(
                *(column.to_numpy() for column in cell_exponents.columns)
            )
            with _scanning(
                scan_df, self._spell, _PHRASE_SCHEMA, sampling_sketch
            ) as sampled_df:
                resolved_dfs.append(
                    pin_and_release_shuffle(sampled_df.distinct().join(counts, "key"))
                )
            counts = pin(counts.join(resolved_dfs[-1], "key", "left_anti"))
            scan_df = texts
            num_samples = _FIRST_OCCURRENCES * 8 ** len(resolved_dfs)
        return reduce(DataFrame.union, resolved_dfs)

    def _spell(self, batches: Batches, sketch: _Sketch) -> Batches:
        """Sample occurrences of the phrases in `sketch` with probability `0.5 ** sketch value`."""
        rng = np.random.default_rng(TaskContext.get().partitionId())
        # Fold the sketch to fit in the CPU cache; it still rejects most non-matching n-grams.
        prefilter = (
            sketch.values.reshape(-1, min(len(sketch.values), _CACHED_CELLS)).min(0)
            < _MAX_COUNTER_VALUE
        )
        for batch in words.split_batches(batches):
            tokens, hashes = _words(batch)
            for length, (ngram_hashes, is_valid) in enumerate(
                _iter_ngram_hashes(hashes, self.max_words), start=1
            ):
                positions = np.flatnonzero(
                    is_valid
                    & prefilter.take(_cells(ngram_hashes, _LENGTH_BITS, len(prefilter)))
                )
                keys = _keys(ngram_hashes[positions], length)
                hits, exponents = sketch.find(keys)
                sampled = hits[
                    rng.random(len(hits)) < _INCREMENT_PROBABILITIES[exponents]
                ]
                sampled = sampled[np.unique(keys[sampled], return_index=True)[1]]
                row_indices = (
                    np.searchsorted(tokens.bounds, positions[sampled], "right") - 1
                )
                yield pa.record_batch(
                    {
                        "key": keys[sampled].view(np.int64),
                        "lang": batch["lang"].take(row_indices),
                        "n_words": np.full(len(sampled), length, np.int32),
                        "phrase": _join_words(tokens, positions[sampled], length),
                    }
                )


@contextmanager
def _scanning(
    texts: DataFrame, scan: Callable[..., Batches], schema: str, sketch: _Sketch
) -> Iterator[DataFrame]:
    """Apply `scan` to `texts` with a broadcast snapshot of `sketch`.

    Materialize the result inside the `with` block, because the broadcast is destroyed on exit.
    """
    broadcast = texts.sparkSession.sparkContext.broadcast(sketch.values)
    try:
        yield texts.mapInArrow(
            lambda batches: scan(batches, _Sketch(broadcast.value)), schema
        )
    finally:
        broadcast.destroy()


def _hash_words(shards: list[str], batches: Batches) -> Batches:
    """Yield each text's `_SIZE_SCHEMA` columns, with its word hashes in its shard's column."""
    for batch in words.split_batches(batches):
        tokens, hashes = _words(batch)
        packed_hashes, shard_ids = (
            packed.pack_binary(hashes, tokens.bounds),
            batch["shard"].to_numpy(),
        )
        sizes = {
            "bytes": np.diff(tokens.text_start) - 1,
            "count": np.diff(tokens.bounds),
        }
        shard_cols = {
            name: pc.if_else(shard_ids == n, packed_hashes, None)
            for n, name in enumerate(shards)
        }
        yield pa.record_batch({"lang": batch["lang"]} | sizes | shard_cols)


def _words(batch: pa.RecordBatch) -> tuple[words.TokenizedTexts, np.ndarray]:
    """Tokenize a batch and hash each word with its language.

    A hash is even if the word precedes a phrase delimiter, and odd otherwise.
    """
    tokens = words.TokenizedTexts.of(batch["text"], _IS_WORD_BYTE)
    seeds = np.repeat(batch["seed"].to_numpy().view(np.uint64), np.diff(tokens.bounds))
    hashes = tokens.hashes() + seeds | 1
    delimiters = np.flatnonzero(
        np.frombuffer(tokens.data.tobytes().translate(_IS_DELIMITER), bool)
    )
    next_words = np.searchsorted(tokens.start, delimiters)
    hashes[next_words[next_words > 0] - 1] &= ~np.uint64(1)
    return tokens, hashes


def _continues_phrase(hashes: np.ndarray) -> np.ndarray:
    return (hashes.astype(np.uint8) & 1).view(bool)


def _iter_ngram_hashes(
    hashes: np.ndarray, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the n-grams' polynomial hashes and a mask of those not delimited."""
    word_hashes = hashes | 1
    can_continue = _continues_phrase(hashes)
    ngram_hashes = word_hashes
    is_valid = np.ones(len(hashes), bool)
    yield ngram_hashes, is_valid
    for offset in range(1, max_length):
        ngram_hashes = ngram_hashes[:-1] * words.GOLDEN_RATIO_64 + word_hashes[offset:]
        is_valid = is_valid[:-1] & can_continue[offset - 1 : -1]
        yield ngram_hashes, is_valid


def _keys(ngram_hashes: np.ndarray, length: int) -> np.ndarray:
    return ngram_hashes & _HASH_MASK | length


def _cells(keys: np.ndarray, shift: int, cells: int) -> np.ndarray:
    return (keys >> shift & cells - 1).view(np.int64)


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return packed.unpack_binary(rows["keys"], np.uint64), packed.unpack_binary(
        rows["counts"], np.int64
    )


def _explode_counts(batches: Batches) -> Batches:
    for keys, counts in map(_unpack_counts, map(pa.table, batches)):
        yield pa.record_batch({"key": keys.view(np.int64), "count": counts})


def _join_words(
    tokens: words.TokenizedTexts, first: np.ndarray, length: int
) -> pa.Array:
    """Return the lowercased phrase of `length` words starting at each word index in `first`."""
    indices = (first[:, None] + np.arange(length)).ravel()
    bounds = words.sizes_to_bounds(tokens.end[indices] - tokens.start[indices])
    word_bytes = tokens.data[
        tokens.start[indices][words.row_indices(bounds)]
        + words.positions_in_row(bounds)
    ]
    lowercased = packed.pack_binary(words.ascii_lower(word_bytes), bounds)
    return pc.binary_join(
        words.to_list_array(lowercased, np.arange(len(first) + 1) * length), b" "
    )
