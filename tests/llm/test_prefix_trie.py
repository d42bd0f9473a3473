"""Compare the aggregated trie with a reference built turn by turn. All chat turns are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import lit

from roadlens.llm import jobs
from roadlens.llm.corpus import CONVERSATIONS
from roadlens.llm.prefix_trie import PrefixTrie
from tests.support import as_tuples

NODE_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_bytes ends_sha256".split()


def reference_trie(conversations):
    """Compute the `NODE_COLUMNS` of each node from each conversation's list of (role, text)."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        ids, child_rows = members[node], [rows[child] for child in children[node]]
        terminal_ids = ",".join(
            str(n) for n in ids if len(conversations[n]) == len(node)
        )
        saved_bytes = (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
        rows[node] = (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            len(child_rows),
            sum(row[5] for row in child_rows) or 1,
            sum(row[6] for row in child_rows) + saved_bytes,
            sha256(terminal_ids.encode()).hexdigest(),
        )
    return sorted(rows.values())


def collect_nodes(trie):
    return as_tuples(trie.with_end_digests().select(*NODE_COLUMNS))


@pytest.mark.parametrize("width", [1, 3, 8])
def test_nodes_match_reference_trie_for_any_width(cluster, width):
    rng = Random(width)
    messages = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("", "é😀"),
        ("user", ""),
        ("us", "erhi"),
    ]
    base_chat = rng.choices(messages, k=40)
    chats = [
        base_chat[: rng.randint(0, 40)] + rng.choices(messages, k=n % 4)
        for n in range(90)
    ]
    chats += [
        [],
        [messages[0], messages[1]],
        [messages[1], messages[0]],
        *[[("user", "x" * 70_000)]] * 30,
    ]
    conversations = dict(
        zip(rng.sample(range(-(10**5), 10**5), len(chats)), chats, strict=True)
    )
    rows = [
        (conv_id, 7 * n if n else None, role or None, text or rng.choice([None, ""]))
        for conv_id, turns in conversations.items()
        for n, (role, text) in enumerate(turns)
    ]
    rng.shuffle(rows)
    turns_df = cluster.createDataFrame(
        [*rows, (None, 1, "user", "lost")], CONVERSATIONS.ddl
    )
    conflicting_columns = (
        "digest",
        "size",
        "index",
        "node",
        "block",
        "length",
        "turn_0",
    )
    turns_df = turns_df.withColumns(dict.fromkeys(conflicting_columns, lit("extra")))
    conv_ids_df = cluster.createDataFrame([(n,) for n in conversations] * 2, "id long")
    assert collect_nodes(PrefixTrie.of(turns_df, conv_ids_df, width)) == reference_trie(
        conversations
    )


def test_tied_and_duplicate_turns_are_kept_in_deterministic_order(spark):
    rows = [(1, 0, "u", "a"), (1, 0, "u", "b"), (2, 5, "u", "b"), (2, 5, "u", "a")] * 2
    nodes_df = PrefixTrie.of(spark.createDataFrame(rows, CONVERSATIONS.ddl)).nodes
    assert as_tuples(nodes_df.select("depth", "n_convs")) == [
        (depth, 2) for depth in range(5)
    ]


def test_empty_input_yields_at_most_a_root_node(spark):
    empty_df = spark.createDataFrame([], CONVERSATIONS.ddl)
    assert collect_nodes(PrefixTrie.of(empty_df)) == []
    assert collect_nodes(PrefixTrie.of(empty_df, spark.range(9, 11))) == reference_trie(
        {9: [], 10: []}
    )


def test_job_root_node_counts_all_sample_conversations(spark, sample_dir):
    root = jobs.conversation_prefixes(spark, sample_dir).where("depth = 0").first()
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    assert (
        root.n_convs
        == turns_df.select("conv_id").distinct().count()
        >= root.n_leaves
        > 0
    )
