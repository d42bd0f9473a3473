"""Build a trie of conversation prefixes to measure what a prefix cache would store and save.

Each conversation is pivoted into a row with one column per turn id, so a `ROLLUP` over these
columns aggregates all of its prefixes at once, and `grouping_id` gives the prefix length. Longer
conversations continue in additional rows (blocks) of the same width, each keyed by the node at
which the previous block ends. A turn id is a 96-bit hash of the turn's position, role and text, and
a node key is the sum of the ids on its path. Every block's key is therefore known up front, and a
single aggregation handles conversations of any length without traversing the tree or shuffling
text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    grouping_id,
    isnotnull,
    lit,
    min_by,
    octet_length,
    sha2,
    shiftright,
    shiftrightunsigned,
    sort_array,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from roadlens.operators.lookup import lookup_join
from roadlens.sources.scratch import pin

_KEY_TYPE = "decimal(38, 0)"
_ROOT = 0
# Conversation ids that differ only in these low bits are serialized as one run before hashing.
_RUN_BITS = 12


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's `nodes`, plus `ends`, which maps each `conv_id` to its terminal `node`.

    A node is a distinct prefix of turns, and its members are the conversations that start with that
    prefix. Each node has its own key `node` and its `parent` key; its `depth`; `conv_id` (the
    smallest member id) and `parent_conv_id`; `n_convs` and `n_children`; and, for the subtree
    rooted at it, `n_leaves` and `saved_bytes` (UTF-8 bytes of text that need not be stored or read
    again).
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def of(
        cls, turns_df: DataFrame, conv_ids_df: DataFrame | None = None, width: int = 8
    ) -> PrefixTrie:
        """Build the trie from `conv_id`, `turn`, `role` and `text` rows, `width` turns per block.

        Turns are ordered by `turn`, nulls first, with ties broken by digest. All tied rows are
        kept, including duplicates. A null role or text is treated as empty, and texts are compared
        in full. Rows with a null `conv_id` and all other columns are ignored. The optional
        single-column `conv_ids_df` lists additional conversations, which have no turns and end at
        the root. If there are no conversations, the trie has no nodes.
        """
        blocks_df = pin(_blocks(turns_df, conv_ids_df, width))
        is_last_block = col("length") <= (col("block") + 1) * width
        ends_df = blocks_df.where(is_last_block).select(
            "conv_id", _node_id(width).alias("node")
        )

        # Attribute each node to its smallest member, so a conversation owns a suffix of its path.
        # Subtree sums then become sums over the subtree root's members, given by a second rollup.
        owners_df = _roll_up_nodes(blocks_df, width, F.max("length").alias("longest"))
        conv_stats_df = owners_df.groupBy("conv_id").agg(
            F.min("bytes_above").alias("shared"),
            count_if(col("longest") == col("depth")).alias("leaves"),
        )
        enriched_df = blocks_df.join(conv_stats_df, "conv_id", "left")
        shared_bytes = coalesce("shared", "n_bytes")
        totals_df = _roll_up_nodes(
            enriched_df,
            width,
            count("*").alias("n_convs"),
            F.sum("leaves").alias("n_leaves"),
            (F.sum(shared_bytes) - min_by(shared_bytes, "conv_id")).alias("shared"),
        )
        saved_bytes = col("shared") - (col("n_convs") - 1) * col("bytes_above")
        nodes_df = pin(
            totals_df.withColumn("saved_bytes", saved_bytes).drop(
                "shared", "bytes_above"
            )
        )

        child_counts_df = nodes_df.groupBy("parent").count().toDF("node", "n_children")
        parents_df = nodes_df.select("node", "conv_id").toDF("parent", "parent_conv_id")
        joined_df = lookup_join(nodes_df, parents_df, ["parent"]).join(
            child_counts_df, "node", "left"
        )
        return cls(joined_df.fillna(0, "n_children"), ends_df)

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, a hash of the sorted, comma-joined ids ending there.

        SHA-256 cannot be parallelized, so the ids of a skewed node are streamed into the hash as
        short runs. Each run is sorted and serialized by an upstream task, so no task holds all the
        ids in memory.
        """
        ids_csv = array_join(
            sort_array(collect_list("conv_id")).cast("array<string>"), ","
        )
        by_run = self.ends.groupBy(
            "node", shiftright("conv_id", _RUN_BITS).alias("run")
        )
        runs_df = by_run.agg(ids_csv.alias("ids")).repartition("node")
        sorted_df = runs_df.sortWithinPartitions("node", "run")
        serialized_df = sorted_df.selectExpr("string(node)", "binary(ids)")
        digests_df = serialized_df.mapInArrow(
            _compute_digests, "node string, ends_sha256 string"
        )
        keyed_df = digests_df.withColumn("node", col("node").cast(_KEY_TYPE))
        joined_df = self.nodes.join(keyed_df, "node", "left")
        return joined_df.fillna(hashlib.sha256().hexdigest(), "ends_sha256")


def _blocks(
    turns_df: DataFrame, conv_ids_df: DataFrame | None, width: int
) -> DataFrame:
    """Pivot each conversation into one row per `width` turns, or a single row if it has no turns.

    Each row has the block's `entry` node, each turn's id and the bytes of text preceding it, and
    the `length` and `n_bytes` of the whole conversation.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    conv_id = col("conv_id").cast("long")
    digest = unhex(sha2(concat_ws(":", octet_length(role), role, text), 256))
    size = octet_length(text).alias("size")
    digests_df = turns_df.select(conv_id, "turn", digest.alias("digest"), size)
    if conv_ids_df is not None:
        extra_ids_df = conv_ids_df.toDF("conv_id").select(conv_id)
        digests_df = digests_df.unionByName(extra_ids_df, allowMissingColumns=True)

    conv_window = Window.partitionBy("conv_id").orderBy("turn", "digest")
    running_window = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed_df = digests_df.dropna(subset="conv_id").withColumns(
        {
            "index": count("digest").over(running_window) - 1,
            "before": F.sum("size").over(running_window) - col("size"),
            "length": count("digest").over(full_window),
            "n_bytes": zeroifnull(F.sum("size").over(full_window)),
        }
    )
    high, low = (
        shiftrightunsigned(xxhash64(lit(n), "index", "digest"), 16) for n in (0, 1)
    )
    turn_id = when(isnotnull("digest"), high.cast(_KEY_TYPE) * 2**48 + low)
    keyed_df = indexed_df.withColumn("id", turn_id).withColumn(
        "node", F.sum("id").over(running_window)
    )

    def value_at(position: int, value: Column) -> Column:
        return F.max(when(col("index") % width == position, value))

    block = expr(f"greatest(index, 0) DIV {width}").alias("block")
    return keyed_df.groupBy("conv_id", "length", "n_bytes", block).agg(
        coalesce(value_at(0, col("node") - col("id")), lit(_ROOT)).alias("entry"),
        *(
            value_at(n, col("id")).alias(name)
            for n, name in enumerate(_turn_columns(width))
        ),
        *(value_at(n, col("before")).alias(f"before_{n}") for n in range(width)),
    )


def _roll_up_nodes(blocks_df: DataFrame, width: int, *agg_exprs: Column) -> DataFrame:
    """Return `node`, `parent`, `depth`, `conv_id`, `bytes_above` and `agg_exprs` for each node."""
    turn_cols = _turn_columns(width)
    prefix_len, block = col("used"), col("block")
    last_turn_id = get(array(*turn_cols), prefix_len - 1)
    byte_offsets = array(*(F.max(f"before_{n}") for n in range(width))).alias("before")
    prefixes_df = blocks_df.rollup("block", "entry", *turn_cols).agg(
        (width - bit_count(grouping_id())).alias("used"),
        byte_offsets,
        F.min("conv_id").alias("conv_id"),
        *agg_exprs,
    )
    # Keep only the first block's empty prefix (the root); later ones duplicate existing nodes.
    nodes_df = prefixes_df.where(
        last_turn_id.isNotNull() | (prefix_len == 0) & (block == 0)
    )
    node_cols = {
        "node": _node_id(width),
        "parent": _node_id(width) - last_turn_id,
        "depth": block * width + prefix_len,
        "bytes_above": zeroifnull(get("before", prefix_len - 1)),
    }
    return nodes_df.withColumns(node_cols).drop(
        "block", "entry", *turn_cols, "used", "before"
    )


def _turn_columns(width: int) -> list[str]:
    return [f"turn_{n}" for n in range(width)]


def _node_id(width: int) -> Column:
    return reduce(add, map(zeroifnull, _turn_columns(width)), col("entry"))


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict[str, str]]:
        runs = (
            run
            for batch in batches
            for run in zip(*batch.to_pydict().values(), strict=True)
        )
        for node, node_runs in groupby(runs, lambda run: run[0]):
            digest = hashlib.sha256(next(node_runs)[1])
            for _, ids in node_runs:
                digest.update(b"," + ids)
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    rows = iter_digests()
    while chunk := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk)
