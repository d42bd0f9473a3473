"""Score texts with a word-level probabilistic suffix tree.

The model follows Ron, Singer and Tishby, "The Power of Amnesia" (1996). A context is a state if it
is frequent and its next-token distribution diverges from that of its suffix, or if it is a suffix
of a longer state. Each token is predicted from the longest suffix of its history that is a state.

A text is tokenized into words, with ASCII letters lowercased, followed by an end token. The end
token is also the history of the first word. Tokens and n-grams are identified by 64-bit hashes.

The root is a unigram model with add-one smoothing. A deeper state stores the tokens that follow it
at least `min_count` times and backs off for the rest. Every suffix of a state is a state, so a
text's score is the root score plus a gain for each of its n-grams. The n-grams grow with the
corpus, so they stay in a DataFrame: the frequent head is broadcast and the long tail is joined.

Bounded-size Bloom filters drop most n-grams that cannot match before they are shuffled. The filters
saturate on a large corpus, which increases run time but does not affect counts or scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    greatest,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from roadlens.llm import packed, words
from roadlens.llm.corpus import (
    select_id_and_text,
    compute_num_partitions,
    pin_and_release_shuffle,
)
from roadlens.sources.scratch import dropping_shuffles, pin, release

_END_TOKEN = np.uint64(0)
# Sentinel for a token too rare to get a 16-bit dictionary code; its full hash is shuffled instead.
_OOV_CODE = 2**16 - 1
# Performance tuning only: these control how work is distributed and never affect scores.
_HEAD_SHARE = 1e-6
_BUCKET_POSITIONS = 2**19
_ENTRIES_PER_RANGE = 2**17
_FILTER_CELLS = 2**21
_FEWEST_WAVES, _MOST_WAVES = 3, 12
# Offsets of the 6-bit fields in a key that select which bits it sets in its Bloom filter cell.
_BLOOM_SHIFTS = (40, 46, 52)

_KEY_COUNT_SCHEMA = "key long, count long"
_PACKED_NGRAM_SCHEMA = "bucket long, codes binary, uncoded binary, counts binary"
_FREQUENT_NGRAM_SCHEMA = "key long, context long, suffix long, count long"
_TAIL_SCHEMA = "range long, keys binary, logs binary, gains binary"
_TAIL_REQUEST_SCHEMA = "range long, keys binary, rows binary"
_TAIL_RESPONSE_SCHEMA = "range long, rows binary, n binary, logs binary, gains binary"
_TAIL_SUM_SCHEMA = "row long, n long, logs double, gains double"
_PARTIAL_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, gain double, rare binary"


@dataclass(frozen=True)
class SuffixTree:
    """A trained model whose `entries` contain all tokens and the longer n-grams that affect scores.

    Each entry has a `key`, a `count`, an `is_token` flag, and a `gain`: the log10 probability that
    each occurrence adds relative to the root model.
    """

    entries: DataFrame
    train_tokens: int
    distinct_tokens: int
    max_context: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the log10 probability of each text under the full tree and under the root model.

        The columns are `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and
        `score`. A null or empty text is scored as just the end token. Rows are scored
        independently, including duplicates and rows with a null id. Texts are never truncated,
        other columns are ignored, and an empty input gives an empty result.
        """
        token_flag = col("is_token").cast("long")
        terms = {
            "n": token_flag,
            "logs": token_flag * log10(col("count") + 1),
            "gains": col("gain"),
        }
        entries_df = self.entries.withColumns(terms)
        is_head = _is_head_ngram(self.train_tokens)
        head_df, tail_df = (
            entries_df.where(condition).select("key", *terms)
            for condition in (is_head, ~is_head)
        )
        keys, *values = (column.to_numpy() for column in head_df.toArrow().columns)
        tail_size = tail_df.count()
        tail_filter = _build_bloom_filter(tail_df, tail_size)
        num_ranges = compute_num_partitions(docs, tail_size, _ENTRIES_PER_RANGE)
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (pd.Index(keys), values, tail_filter, self.max_context)
        )

        def score_with_head(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _score_batch(batch, *model_bc.value)
                for batch in words.split_batches(batches)
            )

        log_normalizer = math.log10(self.train_tokens + self.distinct_tokens + 1)
        base_score = (
            col("log_counts") + zeroifnull("logs") - col("n_tokens") * log_normalizer
        )
        output_cols = (
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("n")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("gain") + zeroifnull("gains")).alias("score"),
        )
        # A higher false positive rate writes more keys to disk, so use more passes to limit usage.
        false_positive_rate = np.unpackbits(
            tail_filter.view(np.uint8)[: 2**16]
        ).mean() ** len(_BLOOM_SHIFTS)
        num_waves = _FEWEST_WAVES + round(
            false_positive_rate * (_MOST_WAVES - _FEWEST_WAVES)
        )
        scored_dfs = []
        for wave in range(num_waves):
            texts_df = select_id_and_text(docs).where(
                pmod(xxhash64("doc_id", "text"), num_waves) == wave
            )
            partial_scores_df = texts_df.mapInArrow(
                score_with_head, _PARTIAL_SCORE_SCHEMA
            )
            partial_scores_df = pin(
                partial_scores_df.withColumn("row", monotonically_increasing_id())
            )
            joined_df = partial_scores_df.join(
                _sum_tail_terms(partial_scores_df, tail_df, num_ranges), "row", "left"
            )
            scored_dfs.append(pin_and_release_shuffle(joined_df.select(*output_cols)))
            release(partial_scores_df)
        model_bc.destroy()
        return reduce(DataFrame.union, scored_dfs)


def fit_suffix_tree(
    docs: DataFrame,
    max_context: int = 3,
    min_count: int = 3,
    discount: float = 0.9,
    min_divergence: float = 1.0,
) -> SuffixTree:
    """Fit a suffix tree on exact n-gram counts. An empty corpus gives every token probability 1.

    An n-gram is stored if it occurs at least `min_count` times, regardless of corpus size. Absolute
    discounting moves `discount` of its count to the shorter context. A context passes the
    divergence test if the nats it saves on the corpus exceed `min_divergence` times its cost: the
    number of tokens it stores plus the nats needed to encode the context itself.
    """
    texts_df = select_id_and_text(docs).select("text")
    vocab_df = pin_and_release_shuffle(_count_tokens(texts_df))
    total_tokens, vocab_size = vocab_df.agg(
        zeroifnull(F.sum("count")), F.count("*")
    ).first()
    normalizer = total_tokens + vocab_size + 1
    top_tokens = (
        vocab_df.where(_is_head_ngram(total_tokens))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    codebook = pd.Index(top_tokens["key"][:_OOV_CODE].to_numpy().view(np.uint64))

    root_cols = {
        "probability": (col("count") + 1) / normalizer,
        "suffix": lit(None).cast("long"),
    }
    prev_level_df = vocab_df.where(col("count") >= min_count).withColumns(root_cols)
    levels = []
    for length in range(2, max_context + 2):
        lookup_bc = docs.sparkSession.sparkContext.broadcast(
            (codebook, _build_bloom_filter(prev_level_df, prev_level_df.count()))
        )
        counts_df = pin_and_release_shuffle(
            _count_ngrams(texts_df, lookup_bc, length, total_tokens, min_count)
        )
        lookup_bc.destroy()
        suffixes_df = prev_level_df.selectExpr(
            "key AS suffix", "probability AS shorter"
        )
        ngrams_df = pin_and_release_shuffle(counts_df.join(suffixes_df, "suffix"))
        release(counts_df)
        prev_level_df = pin_and_release_shuffle(
            _estimate_probabilities(
                ngrams_df, prev_level_df, normalizer, discount, min_divergence
            )
        )
        release(ngrams_df)
        levels = [*levels[:-1], *map(_compact_level, levels[-1:]), prev_level_df]
    return SuffixTree(
        _build_entries(vocab_df, levels), total_tokens, vocab_size, max_context
    )


def _is_head_ngram(total_tokens: int) -> Column:
    """Return a predicate matching frequent n-grams, at most `1 / _HEAD_SHARE` of each length."""
    return col("count") >= math.ceil(_HEAD_SHARE * total_tokens)


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return words.count_keys(
            _tokenize(batch["text"])[0] for batch in words.split_batches(batches)
        )

    return (
        texts_df.mapInArrow(compute_partial_counts, _KEY_COUNT_SCHEMA)
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def _count_ngrams(
    texts_df: DataFrame,
    lookup_bc: Broadcast,
    length: int,
    total_tokens: int,
    min_count: int,
) -> DataFrame:
    """Return n-grams of `length` seen at least `min_count` times, with context and suffix keys.

    `lookup_bc` holds the token codebook and a Bloom filter of the frequent (n-1)-grams. An n-gram
    is no more frequent than its context or suffix, so it is shuffled only if both pass the filter.
    """
    num_buckets = compute_num_partitions(
        texts_df, total_tokens, _BUCKET_POSITIONS * (length - 1)
    )

    def extract_candidates(batch: pa.RecordBatch) -> np.ndarray:
        tokens, _ = _tokenize(batch["text"])
        *_, (_, prev_ends, prev_keys), (_, ends, _) = (
            1,
            slice(None),
            tokens,
        ), *_iter_ngrams(tokens, length)
        in_filter = np.zeros(len(tokens), bool)
        in_filter[prev_ends] = _might_contain(
            lookup_bc.value[1], prev_keys.view(np.int64)
        )
        return tokens[
            ends[in_filter[ends] & in_filter[ends - 1]]
            + np.arange(1 - length, 1)[:, None]
        ]

    def partition_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams in words.concat_in_chunks(
            map(extract_candidates, words.split_batches(batches)), 2**22
        ):
            yield _pack_ngrams(ngrams, lookup_bc.value[0], num_buckets)

    def sum_counts(blocks: pa.Table) -> pa.Table:
        ngrams = _unpack_ngrams(blocks, lookup_bc.value[0]).reshape(-1, length).T
        order, starts = _runs(reduce(_extend_ngram_keys, ngrams))
        partial_counts = packed.unpack_binary(blocks["counts"], np.uint32).astype(
            np.int64
        )
        counts = np.add.reduceat(partial_counts[order], starts)
        ngrams = ngrams[:, order[starts[counts >= min_count]]]
        columns = {
            "key": reduce(_extend_ngram_keys, ngrams),
            "context": reduce(_extend_ngram_keys, ngrams[:-1]),
            "suffix": reduce(_extend_ngram_keys, ngrams[1:]),
            "count": counts[counts >= min_count],
        }
        return pa.table(
            {name: values.view(np.int64) for name, values in columns.items()}
        )

    return (
        texts_df.mapInArrow(partition_ngrams, _PACKED_NGRAM_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(sum_counts, _FREQUENT_NGRAM_SCHEMA)
    )


def _pack_ngrams(
    ngrams: np.ndarray, codebook: pd.Index, num_buckets: int
) -> pa.RecordBatch:
    """Count the distinct n-grams (columns of `ngrams`) and pack tokens and counts by bucket."""
    keys = reduce(_extend_ngram_keys, ngrams)
    order, starts = _runs(keys)
    distinct_idx = order[starts]
    counts = np.diff(starts, append=len(keys)).astype(np.uint32)
    tokens = ngrams.T[distinct_idx].ravel()
    bucket_ids = packed.bucketize_hashes(keys[distinct_idx], num_buckets)
    codes = codebook.get_indexer(tokens)
    bounds = packed.find_run_boundaries(bucket_ids)
    token_bounds = bounds * len(ngrams)
    is_oov = codes < 0
    codes[is_oov] = _OOV_CODE
    return pa.record_batch(
        {
            "bucket": bucket_ids[bounds[:-1]],
            "codes": packed.pack_binary(codes.astype(np.uint16), token_bounds),
            "uncoded": packed.pack_binary(
                tokens[is_oov], words.filter_bounds(token_bounds, is_oov)
            ),
            "counts": packed.pack_binary(counts, bounds),
        }
    )


def _unpack_ngrams(blocks: pa.Table, codebook: pd.Index) -> np.ndarray:
    codes = packed.unpack_binary(blocks["codes"], np.uint16)
    tokens = np.pad(codebook.to_numpy(), (0, _OOV_CODE + 1 - len(codebook)))[codes]
    tokens[codes == _OOV_CODE] = packed.unpack_binary(blocks["uncoded"], np.uint64)
    return tokens


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of `keys` and the start of each run of equal keys in that order."""
    order = np.argsort(keys)
    return order, packed.find_run_boundaries(keys[order])[:-1]


def _estimate_probabilities(
    ngrams_df: DataFrame,
    prev_level_df: DataFrame,
    normalizer: int,
    discount: float,
    min_divergence: float,
) -> DataFrame:
    """Compute the smoothed `probability` of the n-grams of one length from the previous level.

    `ngrams_df` must include `shorter`, the probability of each n-gram's suffix. Each output row
    also describes its context: whether it `diverges`, its `parent` suffix, and its `backoff`, the
    log10 weight applied to tokens it does not store. The row's own token gets `gain` on top of it.
    """
    contexts_df = prev_level_df.selectExpr(
        "key AS context", "count AS seen", "suffix AS parent"
    )
    count = col("count")
    context_count = col("seen")
    suffix_prob = col("shorter")
    # The window has one row per stored token, regardless of how often the context occurs.
    context_window = Window.partitionBy("context")
    context_stats = {
        "listed": F.count("*").over(context_window),
        "others": context_count - F.sum(count).over(context_window),
        "room": greatest(
            1 - F.sum(suffix_prob).over(context_window), lit(math.ulp(0.5))
        ),
    }
    num_stored, residual_count, residual_mass = map(col, context_stats)
    probability = (
        count - discount + discount * num_stored * suffix_prob
    ) / context_count
    backoff_weight = (
        residual_count / residual_mass + discount * num_stored
    ) / context_count
    divergence = F.sum(probability * log(probability / suffix_prob)).over(
        context_window
    )
    nats_saved = context_count * (
        divergence + residual_mass * backoff_weight * log(backoff_weight)
    )
    stats_df = ngrams_df.join(contexts_df, "context").withColumns(context_stats)
    return stats_df.select(
        *("key", "context", "suffix", "parent", "count", "seen"),
        probability.alias("probability"),
        log10(probability / suffix_prob / backoff_weight).alias("gain"),
        log10(backoff_weight).alias("backoff"),
        (nats_saved > min_divergence * (num_stored + math.log(normalizer))).alias(
            "diverges"
        ),
    )


def _compact_level(level: DataFrame) -> DataFrame:
    """Pin `level` without the columns that only the next level needed, and release the original."""
    compacted_df = pin(level.drop("suffix", "probability"))
    release(level)
    return compacted_df


def _build_entries(vocab_df: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Prune the tree bottom-up and sum each n-gram's own gain and its backoff as a state.

    The result is pinned and the pinned input DataFrames are released.
    """
    entry_dfs = [vocab_df.selectExpr("key", "count", "true AS is_token", "0D AS gain")]
    required_df = vocab_df.selectExpr("key AS context").limit(0)
    pinned_dfs = [vocab_df]
    for level in reversed(levels):
        # Use a sort-merge join: the required states grow with the corpus and must not be broadcast.
        required_df = required_df.withColumn("needed", lit(True)).hint("merge")
        flagged_df = level.join(required_df, "context", "left")
        pruned_df = pin_and_release_shuffle(
            flagged_df.where("diverges OR needed").drop("suffix", "probability")
        )
        release(level)
        pinned_dfs.append(pruned_df)
        states_df = pruned_df.groupBy("context", "parent", "seen").agg(
            F.max("backoff").alias("backoff")
        )
        entry_dfs.append(pruned_df.select("key", "count", lit(False), "gain"))
        entry_dfs.append(states_df.select("context", "seen", lit(False), "backoff"))
        required_df = pruned_df.selectExpr("parent AS context").distinct()
    max_aggs = (F.max(name).alias(name) for name in ("count", "is_token"))
    by_key = reduce(DataFrame.union, entry_dfs).groupBy("key")
    entries_df = pin_and_release_shuffle(
        by_key.agg(*max_aggs, F.sum("gain").alias("gain"))
    )
    release(*pinned_dfs)
    return entries_df


def _sum_tail_terms(
    partial_scores_df: DataFrame, tail_df: DataFrame, num_ranges: int
) -> DataFrame:
    """Look up the `rare` keys in `tail_df` and sum the matching score terms for each `row`.

    Both sides are hash-partitioned by key as packed arrays, and the partial sums are repartitioned
    by row. The frequent entries are already scored, so there are no hot keys.
    """

    def hash_partition(
        partition_keys: np.ndarray, **arrays: np.ndarray
    ) -> pa.RecordBatch:
        range_ids = packed.bucketize_hashes(
            partition_keys.view(np.uint64) * words.GOLDEN_RATIO_64, num_ranges
        )
        order = np.argsort(
            range_ids.astype(np.min_scalar_type(num_ranges)), kind="stable"
        )
        return packed.pack_by_partition(
            "range",
            range_ids[order],
            **{name: arr[order] for name, arr in arrays.items()},
        )

    def partition_tail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stacked = (
            np.stack([column.to_numpy().view(np.int64) for column in batch.columns])
            for batch in batches
        )
        for keys, logs, gains in words.concat_in_chunks(stacked):
            yield hash_partition(keys, keys=keys, logs=logs, gains=gains)

    def partition_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def explode_rare_keys(docs: pa.Table) -> np.ndarray:
            rows = np.repeat(
                docs["row"].to_numpy(), packed.sizes(docs["rare"], np.int64)
            )
            return np.stack([packed.unpack_binary(docs["rare"], np.int64), rows])

        slices = (
            batch[rows]
            for batch in batches
            for rows in words.iter_slices(pc.binary_length(batch["rare"]))
        )
        for keys, rows in words.concat_in_chunks(
            map(explode_rare_keys, map(pa.table, slices))
        ):
            yield hash_partition(keys, keys=keys, rows=rows)

    def lookup_terms(requests: pa.Table, tail_entries: pa.Table) -> pa.Table:
        match_idx = packed.lookup_indices(
            *(
                packed.unpack_binary(t["keys"], np.int64)
                for t in (tail_entries, requests)
            )
        )
        rows, match_idx = (
            packed.unpack_binary(requests["rows"], np.int64)[match_idx >= 0],
            match_idx[match_idx >= 0],
        )
        logs, gains = (
            packed.unpack_binary(tail_entries[name], float)[match_idx]
            for name in ("logs", "gains")
        )
        bounds = packed.find_run_boundaries(rows)
        terms = {"n": (logs > 0).astype(np.int32), "logs": logs, "gains": gains}
        sums = {name: words.row_sums(term, bounds) for name, term in terms.items()}
        return pa.table(
            hash_partition(rows[bounds[:-1]], rows=rows[bounds[:-1]], **sums)
        )

    def sum_by_row(responses: pa.Table) -> pa.Table:
        rows, inverse = np.unique(
            packed.unpack_binary(responses["rows"], np.int64), return_inverse=True
        )
        dtypes = {"n": np.int32, "logs": float, "gains": float}
        n_known, logs, gains = (
            np.bincount(inverse, packed.unpack_binary(responses[name], dtypes[name]))
            for name in dtypes
        )
        return pa.table([rows, n_known.astype(np.int64), logs, gains], ["row", *dtypes])

    grouped_requests = (
        partial_scores_df.select("row", "rare")
        .mapInArrow(partition_requests, _TAIL_REQUEST_SCHEMA)
        .groupBy("range")
    )
    grouped_tail = (
        tail_df.select("key", "logs", "gains")
        .mapInArrow(partition_tail, _TAIL_SCHEMA)
        .groupBy("range")
    )
    responses_df = grouped_requests.cogroup(grouped_tail).applyInArrow(
        lookup_terms, _TAIL_RESPONSE_SCHEMA
    )
    return responses_df.groupBy("range").applyInArrow(sum_by_row, _TAIL_SUM_SCHEMA)


def _build_bloom_filter(entries_df: DataFrame, num_keys: int) -> np.ndarray:
    """Build a Bloom filter over the keys of `entries_df`, using at most `_FILTER_CELLS` cells."""
    cells = np.zeros(min(2 ** (2 * num_keys).bit_length(), _FILTER_CELLS), np.int64)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BLOOM_SHIFTS
    )
    by_cell = entries_df.groupBy(col("key").bitwiseAND(len(cells) - 1).cast("int"))
    with dropping_shuffles(entries_df.sparkSession):
        cell_idx, masks = by_cell.agg(bit_or(expr(mask_expr))).toArrow().columns
    cells[cell_idx.to_numpy()] = masks.to_numpy()
    return cells


def _might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    masks = reduce(
        np.bitwise_or, (1 << (keys >> shift & 63) for shift in _BLOOM_SHIFTS)
    )
    return cells[keys & len(cells) - 1] & masks == masks


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokenized = words.TokenizedTexts.of(texts)
    tokens = np.insert(tokenized.hashes(), tokenized.bounds[1:], _END_TOKEN)
    return tokens, tokenized.bounds + np.arange(len(tokenized.bounds))


def _extend_ngram_keys(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash context `keys` and next `tokens` into n-gram keys. A unigram's key is its token hash."""
    return words.mix64(~keys * words.GOLDEN_RATIO_64 + tokens)


def _iter_ngrams(
    tokens: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, end positions, keys) for the n-grams of each length from 2 to `max_length`.

    Each text's end token serves as the history of the next text, wrapping from last to first.
    """
    keys = tokens
    is_valid = np.ones(len(tokens), bool)
    for length in range(2, max_length + 1):
        keys = _extend_ngram_keys(np.roll(keys, 1), tokens)
        yield length, np.flatnonzero(is_valid), keys[is_valid]
        is_valid = np.roll(is_valid & (tokens != _END_TOKEN), 1)


def _score_batch(
    batch: pa.RecordBatch,
    head_index: pd.Index,
    head_terms: list[np.ndarray],
    tail_filter: np.ndarray,
    max_context: int,
) -> pa.RecordBatch:
    tokens, bounds = _tokenize(batch["text"])
    key_matrix = np.zeros((len(tokens), max_context + 1), np.uint64)
    is_valid = np.zeros(key_matrix.shape, bool)
    for length, ends, keys in [
        (1, slice(None), tokens),
        *_iter_ngrams(tokens, max_context + 1),
    ]:
        key_matrix[ends, length - 1], is_valid[ends, length - 1] = keys, True
    keys = key_matrix[is_valid].view(np.int64)
    key_bounds = words.filter_bounds(bounds * key_matrix.shape[1], is_valid)

    match_idx = head_index.get_indexer(keys)
    is_head = match_idx >= 0
    match_idx, head_bounds = match_idx[is_head], words.filter_bounds(
        key_bounds, is_head
    )
    n_known, log_counts, gain = (
        words.row_sums(term[match_idx], head_bounds) for term in head_terms
    )
    is_tail_candidate = ~is_head & _might_contain(tail_filter, keys)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(bounds),
            "n_known": n_known,
            "log_counts": log_counts,
            "gain": gain,
            "rare": packed.pack_binary(
                keys[is_tail_candidate],
                words.filter_bounds(key_bounds, is_tail_candidate),
            ),
        }
    )
