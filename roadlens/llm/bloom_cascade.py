"""Exact set membership as a column expression, using a Bloom filter cascade.

The first filter holds the member keys, the second holds the first filter's false positives from the
key universe, the third holds the members that are false positives of the second, and so on until a
filter has no false positives (Larisch et al., "CRLite", 2017). Lookups are exact for every key in
the universe and need no join. Storage is a few bytes per member, regardless of key length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_get,
    bitmap_construct_agg,
    col,
    concat,
    conv,
    explode,
    expr,
    forall,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from roadlens.sources.scratch import pin

# Filters are embedded in the query plan, so key sets that need more than 32 MB are partitioned.
MAX_FILTER_BITS = 2**28
# Size of the bitmaps produced by Spark's `bitmap_construct_agg`.
_SHARD_BITS = 2**15


def with_matching_keys(
    df: DataFrame,
    output_col: str,
    lookup_keys: Column,
    members: DataFrame,
    bits_per_key: int = 10,
) -> DataFrame:
    """Add `output_col` with the elements of the `lookup_keys` array that are in `members`.

    `members` has a single column, and the universe is all lookup keys in `df`. The result is exact
    for any number of members: they are hash-partitioned so that each filter fits `MAX_FILTER_BITS`,
    and `df` is checked against one partition at a time.
    """
    members = pin(members.toDF("key").dropna().distinct())
    universe = df.select(explode(lookup_keys).alias("key"))
    num_members = members.count()
    universe_size = (
        universe.agg(approx_count_distinct("key")).first()[0] if num_members else 0
    )
    # Size the first filter to yield no more false positives than members, so later ones are smaller.
    first_level_bits = max(
        bits_per_key,
        math.ceil(math.log2(universe_size / max(num_members, 1) + 1) / math.log(2)),
    )
    num_partitions = num_members * first_level_bits // MAX_FILTER_BITS + 1

    def match_partition(partition_id: int) -> Column:
        def in_partition(key: Column) -> Column:
            return pmod(xxhash64(key), num_partitions) == partition_id

        partition_dfs = (
            keys.where(in_partition(col("key"))) for keys in (members, universe)
        )
        cascade = BloomCascade.build(*partition_dfs, bits_per_key, first_level_bits)
        return F.filter(
            lookup_keys, lambda key: in_partition(key) & cascade.contains(key)
        )

    df = df.withColumn(output_col, match_partition(0))
    for partition_id in range(1, num_partitions):
        df = pin(df).withColumn(
            output_col, concat(output_col, match_partition(partition_id))
        )
    return df


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    hashes: int
    bitmap: bytes

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, seed: int, bits_per_key: int
    ) -> BloomFilter:
        """Build a filter over the `num_keys` values of `key`, filling bitmap shards in parallel."""
        num_bytes = num_keys * bits_per_key // 8 + 8
        num_hashes = max(1, round(math.log(2) * bits_per_key))
        bits = keys.select(
            explode(_bit_positions(col("key"), seed, num_hashes, num_bytes)).alias(
                "bit"
            )
        )
        by_shard = bits.groupBy(expr(f"bit DIV {_SHARD_BITS}"))
        shards = dict(
            by_shard.agg(bitmap_construct_agg(col("bit") % _SHARD_BITS)).collect()
        )
        empty_shard = bytes(_SHARD_BITS // 8)
        ordered_shards = (
            shards.get(i, empty_shard) for i in range(num_bytes // len(empty_shard) + 1)
        )
        return cls(seed, num_hashes, b"".join(ordered_shards)[:num_bytes])

    def may_contain(self, key: Column) -> Column:
        def is_set(bit: Column) -> Column:
            byte = substring(lit(self.bitmap), shiftright(bit, 3).cast("int") + 1, 1)
            return (
                bit_get(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
                == 1
            )

        return forall(
            _bit_positions(key, self.seed, self.hashes, len(self.bitmap)), is_set
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        bits_per_key: int = 10,
        first_level_bits: int = 0,
    ) -> BloomCascade:
        """Build a cascade from two single-column DataFrames of keys, ignoring duplicates and nulls.

        The first filter is probed with the entire universe, so `first_level_bits` can give it more
        bits per key.
        """
        members = pin(members.toDF("key").dropna().distinct())
        universe = universe.toDF("key").dropna()
        levels: list[BloomFilter] = []

        def add_level(
            included: DataFrame, num_keys: int, excluded: DataFrame, level_bits: int
        ) -> DataFrame:
            levels.append(BloomFilter.of(included, num_keys, len(levels), level_bits))
            return excluded.where(levels[-1].may_contain(col("key")))

        if num_keys := members.count():
            positives = add_level(
                members, num_keys, universe, max(bits_per_key, first_level_bits)
            )
            included, excluded = (
                pin(positives.distinct().join(members, "key", "left_anti")),
                members,
            )
            while num_keys := included.count():
                included, excluded = (
                    pin(add_level(included, num_keys, excluded, bits_per_key)),
                    included,
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership (false for null). Keys outside the universe may be false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.may_contain(key) & ~is_member
        return key.isNotNull() & is_member


def _bit_positions(key: Column, seed: int, num_hashes: int, num_bytes: int) -> Column:
    salts = range(seed * num_hashes, (seed + 1) * num_hashes)
    return array(*(pmod(xxhash64(lit(salt), key), 8 * num_bytes) for salt in salts))
