"""Build word shingle sets from documents and count how many sets contain each shingle.

A corpus has about as many distinct shingles as words, so shingles are shuffled as arrays, one per
hash range, with enough ranges for each to fit in memory. Duplicate shingles are combined map-side,
so a shingle that appears in every document does not cause skew.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, zeroifnull

from roadlens.llm import words
from roadlens.llm.corpus import select_id_and_text, filter_by_keys
from roadlens.llm.count_tree import meets_jaccard_threshold

# The prefilter samples this multiple of the fraction of a set that may differ from a matching set.
_FREQUENCY_COUNT_MARGIN = Fraction(5, 3)
_SHINGLES_PER_GROUP = 2**19
_HASH_SPACE_SIZE = 2**62
# Sentinel set id for a shingle that occurs in more than one set.
_MULTIPLE_OWNERS = 0
_RANGE_SCHEMA = "range long, keys array<long>, values array<long>"


def build_shingle_sets(
    docs: DataFrame, width: int, with_shingles: bool = False
) -> DataFrame:
    """Return each row's `doc_id`, shingle set `size`, and a `set_id` shared by identical sets."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.split_batches(batches):
            shingles, bounds = _distinct_shingles(batch["text"], width)
            set_id = words.row_sums(shingles, bounds)
            columns = {
                "doc_id": batch["doc_id"],
                "set_id": set_id,
                "size": np.diff(bounds),
            }
            if with_shingles:
                columns["shingles"] = words.to_list_array(shingles, bounds)
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, set_id long, size long" + ", shingles array<long>" * with_shingles
    )
    return select_id_and_text(docs).mapInArrow(shingle_batches, schema)


def filter_candidate_sets(
    docs: DataFrame, distinct_sets_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the distinct sets that may meet the Jaccard `threshold`, with their `shingles`.

    A set cannot match any other if more than `1 - threshold` of its shingles are unique to it. This
    prefilter counts unique shingles among the lowest hashes, across all documents. That prunes most
    of a corpus using a third of its shingles; the remaining sets go on to the similarity search.
    """
    sample_fraction = min(1, (1 - threshold) * _FREQUENCY_COUNT_MARGIN)
    max_hash = int(sample_fraction * _HASH_SPACE_SIZE)
    num_groups = _estimate_num_groups(distinct_sets_df, sample_fraction)
    range_width = max_hash // num_groups + 1
    set_range_width = min(2**64 // num_groups, _HASH_SPACE_SIZE)

    def sample_shingles(batch: pa.RecordBatch) -> np.ndarray:
        shingles, bounds = _distinct_shingles(batch["text"], width)
        is_sampled = shingles <= max_hash
        sizes = np.diff(words.filter_bounds(bounds, is_sampled))
        return np.stack(
            [shingles[is_sampled], np.repeat(words.row_sums(shingles, bounds), sizes)]
        )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shingles, owners in words.concat_in_chunks(
            map(sample_shingles, words.split_batches(batches))
        ):
            distinct_idx, owners = _find_unique_owners(shingles, owners)
            # Keep document order within each range so that repeated owner ids compress well.
            order = np.argsort(
                shingles[distinct_idx] // range_width * len(shingles) + distinct_idx
            )
            yield _partition_by_key_range(
                shingles[distinct_idx[order]], owners[order], range_width
            )

    def count_unique_shingles(partition: pa.Table) -> pa.Table:
        _, owners = _find_unique_owners(
            _flatten_to_numpy(partition["keys"]), _flatten_to_numpy(partition["values"])
        )
        owner_counts = np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True)
        return pa.table(_partition_by_key_range(*owner_counts, set_range_width))

    def sum_counts(partition: pa.Table) -> pa.Table:
        set_id, _, unique_counts = _sum_by_key(partition)
        return pa.table({"set_id": set_id, "lone": unique_counts})

    unique_counts_df = (
        select_id_and_text(docs)
        .mapInArrow(partition_shingles, _RANGE_SCHEMA)
        .groupBy("range")
        .applyInArrow(count_unique_shingles, _RANGE_SCHEMA)
        .groupBy("range")
        .applyInArrow(sum_counts, "set_id long, lone long")
    )
    is_candidate = meets_jaccard_threshold(
        col("size") - zeroifnull("lone"), col("size"), threshold
    )
    candidates_df = distinct_sets_df.join(unique_counts_df, "set_id", "left").where(
        is_candidate
    )
    texts_df = filter_by_keys(select_id_and_text(docs), candidates_df.select("doc_id"))
    return build_shingle_sets(texts_df, width, with_shingles=True)


def map_with_shingle_frequencies(
    sets_df: DataFrame,
    func: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `func` with each group of sets, its flattened shingles and their global frequencies.

    A shingle's frequency is the number of sets that contain it. Each group shuffles its partial
    counts by hash range and gets the totals back in the same order.
    """
    num_groups = _estimate_num_groups(sets_df, 1)
    range_width = _HASH_SPACE_SIZE // num_groups + 1

    def compute_partial_counts(group: pa.Table) -> pa.Table:
        counts = _partition_by_key_range(
            *np.unique(_flatten_to_numpy(group["shingles"]), return_counts=True),
            range_width,
        )
        return pa.table(counts).append_column(
            "sender", pa.repeat(group["group"][0], len(counts))
        )

    def compute_totals(partial_counts: pa.Table) -> pa.Table:
        _, shingle_idx, totals = _sum_by_key(partial_counts)
        bounds = words.sizes_to_bounds(
            partial_counts["values"].combine_chunks().value_lengths().to_numpy()
        )
        totals_by_sender = words.to_list_array(totals[shingle_idx], bounds)
        return partial_counts.select(["sender", "range"]).append_column(
            "n", totals_by_sender
        )

    def apply_to_group(group: pa.Table, totals: pa.Table) -> pa.Table:
        shingles = _flatten_to_numpy(group["shingles"])
        frequencies = _flatten_to_numpy(totals.sort_by("range")["n"])[
            np.unique(shingles, return_inverse=True)[1]
        ]
        return func(group, shingles, frequencies)

    def group_sets() -> GroupedData:
        # Re-alias the columns, because the two sides of a cogroup must be distinct relations.
        aliased_df = sets_df.toDF(*sets_df.columns)
        return aliased_df.withColumn("group", pmod("set_id", num_groups)).groupBy(
            "group"
        )

    totals_df = (
        group_sets()
        .applyInArrow(compute_partial_counts, f"{_RANGE_SCHEMA}, sender long")
        .groupBy("range")
        .applyInArrow(compute_totals, "sender long, range long, n array<long>")
    )
    return (
        group_sets()
        .cogroup(totals_df.groupBy("sender"))
        .applyInArrow(apply_to_group, schema)
    )


def _estimate_num_groups(sets_df: DataFrame, fraction: Fraction | int) -> int:
    """Return the number of groups needed to partition `fraction` of the shingles in `sets_df`."""
    num_shingles = sets_df.agg(F.sum("size")).first()[0] or 0
    shuffle_partitions = int(
        sets_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, int(fraction * num_shingles) // _SHINGLES_PER_GROUP)


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    tokenized = words.TokenizedTexts.of(texts)
    hashes, bounds = words.hash_ngrams(tokenized.hashes(), tokenized.bounds, width)
    shingles = hashes.view(np.int64) & _HASH_SPACE_SIZE - 1
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = np.append(shingles != np.roll(shingles, 1), True)
    is_first[bounds] = True
    return shingles[is_first[:-1]], words.filter_bounds(bounds, is_first[:-1])


def _find_unique_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct shingle, and its only owner or `_MULTIPLE_OWNERS`."""
    order = np.argsort(shingles)
    is_first = np.diff(shingles[order], prepend=-1) != 0
    owners = owners[order]
    unique_owners = owners[is_first]
    unique_owners[
        (np.cumsum(is_first) - 1)[~is_first & (owners != np.roll(owners, 1))]
    ] = _MULTIPLE_OWNERS
    return order[is_first], unique_owners


def _partition_by_key_range(
    keys: np.ndarray, values: np.ndarray, range_width: int
) -> pa.RecordBatch:
    """Return one `_RANGE_SCHEMA` row per key range. `keys` must already be sorted by range."""
    ranges, sizes = np.unique(keys // range_width, return_counts=True)
    list_arrays = (
        words.to_list_array(column, words.sizes_to_bounds(sizes))
        for column in (keys, values)
    )
    return pa.record_batch([ranges, *list_arrays], ["range", "keys", "values"])


def _sum_by_key(ranges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each input key's index into them, and the sum of values per key."""
    keys, inverse = np.unique(_flatten_to_numpy(ranges["keys"]), return_inverse=True)
    return (
        keys,
        inverse,
        np.bincount(inverse, _flatten_to_numpy(ranges["values"])).astype(np.int64),
    )


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy()
