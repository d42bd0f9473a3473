from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from roadlens.llm.apportion import (
    compute_capped_share,
    allocate_sainte_lague,
    with_seats,
)
from roadlens.llm.mixing import Mixture, cyclic_weights
from roadlens.sources.scratch import pin
from tests.llm.texts import EDGE_CASE_TEXTS, corpus, random_text, words_of
from tests.support import as_tuples

SOURCE_COLUMN_DDL = ", source string"


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=8).filter(any), st.integers(0, 80)
)
def test_sainte_lague_matches_sequential_allocation(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)), key=lambda n: Fraction(votes[n], 2 * expected[n] + 1)
            )
        ] += 1
    assert allocate_sainte_lague(votes, seats) == expected


@pytest.mark.parametrize(
    ("votes", "seats"),
    [([3, 0, 1, 3, 9, 1], 8), ([10**6] + [7, 1, 0, 90] * 2000, 30_000)],
)
def test_dataframe_allocation_matches_in_memory_allocation(cluster, votes, seats):
    parties = pin(cluster.createDataFrame(enumerate(votes), "party long, votes long"))
    allocation_df = with_seats(parties, "party", "votes", seats).select(
        "party", "seats"
    )
    assert as_tuples(allocation_df) == list(
        enumerate(allocate_sainte_lague(votes, seats))
    )


def test_excess_is_redistributed_until_no_cap_is_exceeded(spark):
    parties = spark.sql("VALUES (5, 10), (2, 25), (1, 99), (0, 99)").toDF(
        "weight", "cap"
    )

    def collect_shares(total):
        share = compute_capped_share(parties, total, col("weight"), col("cap"))
        return [amount for (amount,) in parties.select(share).collect()]

    assert collect_shares(80) == [10, 25, 45, 0]
    assert collect_shares(999) == [10, 25, 99, 0]


def test_each_source_meets_target_regardless_of_partitioning(cluster):
    rng = Random(8)
    sources = ["Z"] * 10 + ["a"] * 100 + ["é"] * 400 + [None] * 250
    rows = [
        (n, random_text(rng, rng.randrange(200)), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (1000 + n, text, "a")
        for n, text in enumerate([*EDGE_CASE_TEXTS, random_text(rng, 20_000)])
    ]
    rows += [rows[20], (None, "no id", "é")]
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    unit_share = (sizes.total() - 3 * sizes["Z"]) / 8
    targets = {
        "Z": 3 * sizes["Z"],
        "a": 2 * unit_share,
        "é": unit_share,
        None: 5 * unit_share,
    }

    mixture = Mixture(cyclic_weights(5, 2, 1), shard_words=5000)
    docs = corpus(cluster, rows, SOURCE_COLUMN_DDL)
    plan = as_tuples(mixture.plan(docs))
    assert plan == as_tuples(mixture.plan(docs.repartition(7))) and len(plan) == len(
        rows
    )
    sampled_words = Counter()
    expected_copies = Counter()
    for doc_id, size, source_size, target, words in plan:
        source = source_by_id[doc_id]
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert 0 <= words <= 3 * size
        sampled_words[source] += words
        expected_copies[doc_id] += (2 * words + size) // (2 * size) if size else 0
    assert sampled_words == pytest.approx(targets, abs=0.5)
    num_shards = sum(size // 5000 + 1 for size in sizes.values())
    assert (
        sum(words % size > 0 for _, size, _, _, words in plan if size) <= 2 * num_shards
    )

    sample = mixture.sample(docs)
    assert sample.columns == docs.columns
    assert Counter(row[0] for row in as_tuples(sample)) == expected_copies


def test_unweighted_and_empty_sources_are_not_sampled(spark):
    docs = corpus(
        spark,
        [(1, "a b", "in"), (2, "c", "out"), (3, None, "empty")],
        SOURCE_COLUMN_DDL,
    )
    mixture = Mixture({"in": 1, "empty": 9})
    assert as_tuples(mixture.plan(docs)) == [
        (1, 2, 2, 3, 3),
        (2, 1, 1, 0, 0),
        (3, 0, 0, 0, 0),
    ]
    assert mixture.sample(docs.limit(0)).isEmpty()


def test_tiny_source_does_not_fragment_blocks_of_other_sources(spark):
    rows = [(n, "word " * 512, "ab"[n % 2]) for n in range(40)] + [
        (99, "just three words", "c")
    ]
    plan = Mixture({"a": 3, "b": 1, "c": 0.001}).plan(
        corpus(spark, rows, SOURCE_COLUMN_DDL)
    )
    sampled_words = dict(as_tuples(plan.select("doc_id", "taken")))
    # Each text is one block. The targets are 15,358.4, 5,119.5 and 5.1 words.
    assert (
        sorted(sampled_words[n] for n in range(0, 40, 2))
        == [512] * 10 + [1022] + [1024] * 9
    )
    assert (
        sorted(sampled_words[n] for n in range(1, 40, 2))
        == [0] * 10 + [511] + [512] * 9
    )
    assert sampled_words[99] == 5


def test_supports_high_cardinality_sources(spark):
    num_sources = 120_000
    docs = spark.range(num_sources).selectExpr(
        "id AS doc_id",
        "repeat('word ', 8) AS text",
        "format_string('%06d', id) AS source",
    )
    plan = Mixture(cyclic_weights(5, 2, 1)).plan(docs)
    actual = plan.groupBy(col("doc_id") % 3, "target", "taken").count()
    assert as_tuples(actual) == [
        (n, words, words, num_sources // 3) for n, words in enumerate((15, 6, 3))
    ]


def test_texts_are_sampled_without_a_shuffle(spark):
    conflicting_cols = ("id AS draw", "id AS `row`", "map(id, id) AS `steps.spare`")
    required_cols = (
        "id AS doc_id",
        "repeat('a ', int(id)) AS text",
        "string(id % 2) AS source",
    )
    docs = pin(spark.range(200).selectExpr(*required_cols, *conflicting_cols))
    sample = Mixture({"0": 3, "1": 1}, shard_words=2000).sample(docs)
    assert sample.dtypes == docs.dtypes and 180 < len(sample.collect()) < 220
    assert "partitioning" not in sample._jdf.queryExecution().executedPlan().toString()


def test_quota_cutoff_can_fall_within_duplicate_rows(spark):
    docs = corpus(
        spark, [(1, "a b", "x")] * 6 + [(2, "c d", None)] * 6, SOURCE_COLUMN_DDL
    )
    sample = Mixture({"x": 5, None: 1}).sample(docs)
    assert Counter(row[0] for row in as_tuples(sample)) == {1: 10, 2: 2}
