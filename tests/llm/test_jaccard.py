from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from roadlens.llm import jaccard
from roadlens.llm.count_tree import CountTree
from roadlens.llm.jaccard import JaccardJoin
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    random_text,
    words_of,
)
from tests.support import as_tuples


def shingles(text, width=5):
    words = words_of(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[n : n + width]) for n in starts)


def brute_force_pairs(sets, threshold_pct):
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    }


@pytest.fixture(scope="module")
def texts():
    """Return star, chain and template clusters near the similarity threshold, keyed by random ID."""
    rng = Random(1)
    hub = random_text(rng, 130)
    template = random_text(rng, 90)
    long_text = random_text(rng, 20_000)
    samples = [
        hub,
        hub.upper(),
        hub.replace(" ", "\n"),
        long_text,
        apply_random_edits(rng, long_text, 300),
    ]
    samples += [apply_random_edits(rng, hub, rng.randint(1, 5)) for _ in range(120)]
    samples += [f"{template} {random_text(rng, rng.randint(5, 30))}" for _ in range(60)]
    samples += [random_text(rng, rng.randint(1, 9), vocabulary=2) for _ in range(60)]
    samples.append(random_text(rng, 100))
    for _ in range(25):
        samples.append(apply_random_edits(rng, samples[-1], 2))
    # Nested sets of 40, 50 and 63 shingles give similarities of exactly 0.8 and just below 0.8.
    nested = random_text(rng, 67).split()
    samples += [
        " ".join(nested[:length]) for length in (44, 54, 67)
    ] + EDGE_CASE_TEXTS * 2
    ids = rng.sample(range(-(2**40), 2**40), len(samples))
    return dict(zip(ids, samples, strict=True))


def test_components_match_brute_force_when_all_cells_are_oversized(cluster, texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b in brute_force_pairs(sets, 80):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    rows = [*texts.items(), next(iter(texts.items()))]
    expected = sorted(
        (doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id, _ in rows
    )

    docs = corpus(cluster, [*rows, (None, "One")])
    actual = as_tuples(JaccardJoin(block=40, groups=32).components(docs))
    assert actual == [(None, 1, None), *expected]


def test_links_match_brute_force_over_distinct_sets_at_custom_threshold(spark, texts):
    min_ids = {}
    for doc_id in sorted(texts):
        min_ids.setdefault(shingles(texts[doc_id], 3), doc_id)
    min_ids[frozenset()] = None
    distinct_sets = {
        doc_id: shingle_set for shingle_set, doc_id in min_ids.items() if shingle_set
    }

    links, membership = JaccardJoin(0.7, 3, block=64).links(
        corpus(spark, texts.items())
    )
    assert as_tuples(links) == [
        (*pair, j) for pair, j in brute_force_pairs(distinct_sets, 70).items()
    ]
    assert dict(as_tuples(membership)) == {
        n: min_ids[shingles(t, 3)] for n, t in texts.items()
    }


def test_boilerplate_texts_are_replicated_to_few_blocks(spark, monkeypatch):
    rng = Random(3)
    original_in_blocks = jaccard._in_blocks
    entry_counts = []
    boilerplate = [random_text(rng, rng.randint(30, 90)) for _ in range(12)]
    texts = {
        n: " ".join(rng.sample(boilerplate, rng.randint(3, 6))) for n in range(250)
    }

    def spy_in_blocks(entries, *key):
        entry_counts.append(entries.count())
        return original_in_blocks(entries, *key)

    monkeypatch.setattr(jaccard, "_in_blocks", spy_in_blocks)
    links, _ = JaccardJoin().links(corpus(spark, texts.items()))
    min_ids = {shingles(texts[n]): n for n in reversed(texts)}
    expected = brute_force_pairs(
        {n: shingle_set for shingle_set, n in min_ids.items()}, 80
    )
    assert len(expected) > 10 and as_tuples(links) == [
        (*pair, j) for pair, j in expected.items()
    ]
    assert sum(entry_counts) < 20 * len(texts)


def test_empty_corpus_returns_no_rows(spark):
    docs = corpus(spark, [])
    deduped_df = JaccardJoin().keep_first(docs)
    assert deduped_df.columns == docs.columns and deduped_df.isEmpty()


def test_count_tree_returns_exactly_the_pairs_whose_upper_bound_meets_threshold():
    rng = np.random.default_rng(2)
    counts = rng.poisson(rng.uniform(1, 9, (300, 1)), (300, 6)) + 1
    sizes = counts.sum(axis=1) + rng.integers(0, 3, 300)
    max_overlap = np.minimum(counts[:, None], counts).sum(axis=2)
    expected = np.argwhere(
        5 * max_overlap >= 4 * (sizes[:, None] + sizes - max_overlap)
    )
    leaves = CountTree(counts, sizes).search(counts, sizes, Fraction(4, 5))
    actual = np.concatenate([np.column_stack(leaf[:2]) for leaf in leaves])
    assert len(expected) > 300 and sorted(actual.tolist()) == expected.tolist()
