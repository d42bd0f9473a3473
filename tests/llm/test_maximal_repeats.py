"""Test suffix-array dedup and repeat groups against brute-force window and substring references."""

from collections import defaultdict
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlens.llm import jobs
from roadlens.llm.anchors import find_candidate_fragments
from roadlens.llm.maximal_repeats import RepeatFinder
from roadlens.llm.suffix_array import MaximalRepeats
from tests.llm.texts import EDGE_CASE_TEXTS, corpus, apply_random_edits, random_text
from tests.support import as_tuples


def reference_remove_repeats(rows, length):
    """Yield the document ID, byte count, removed spans and retained bytes for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            min_ids.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded:
        drop_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if doc_id is not None and min_ids[data[start : start + length]] < doc_id:
                drop_mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for drop, run in groupby(range(len(data)), drop_mask.__getitem__)
            if drop
        ]
        retained = bytes(
            byte for byte, drop in zip(data, drop_mask, strict=True) if not drop
        )
        yield doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained


def reference_maximal_repeats(texts, min_length):
    """Return the length and occurrences of each repeat that is both left- and right-maximal."""
    occurrences = defaultdict(list)
    for n, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].append((n, start))

    def count_contexts(positions, offset):
        neighbors = ((n, start + offset) for n, start in positions)
        return len(
            {texts[n][pos] if 0 <= pos < len(texts[n]) else n for n, pos in neighbors}
        )

    return {
        (len(substring), frozenset(positions))
        for substring, positions in occurrences.items()
        if count_contexts(positions, -1) > 1
        and count_contexts(positions, len(substring)) > 1
    }


def removed(finder, docs):
    rows = finder.remove(docs).collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    ]


def listed(finder, docs):
    groups, occurrences = (df.collect() for df in finder.groups(docs))
    return {
        (
            group.length,
            frozenset(
                (occurrence.doc_id, occurrence.start)
                for occurrence in occurrences
                if occurrence.array_id == group.array_id
                and group.first <= occurrence.rank <= group.last
            ),
        )
        for group in groups
    }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("ab\n", min_size=1, max_size=25), min_size=1, max_size=5, unique=True
    )
)
def test_stack_scan_finds_all_maximal_repeats_and_occurrences(texts):
    doc_ids = np.arange(len(texts))
    repeats = MaximalRepeats.of(pa.array(texts), doc_ids, np.zeros(len(texts), bool), 2)
    positions = list(zip(repeats.text.tolist(), repeats.offset.tolist(), strict=True))
    groups = [
        (size, frozenset(positions[first : last + 1]))
        for first, last, size, _ in repeats.groups
    ]
    assert len(groups) == len(set(groups)) and set(groups) == reference_maximal_repeats(
        texts, 2
    )


def make_overlapping_rows():
    rng = Random(3)
    original = random_text(rng, 400)
    passage = random_text(rng, 60)
    line = "é" * 20
    texts = [
        original,
        original,
        *(apply_random_edits(rng, original, n) for n in (1, 3, 10, 30, 60)),
    ]
    texts += [
        f"{random_text(rng, 20)} {passage[n:-n]} {random_text(rng, 9)}"
        for n in range(1, 150, 7)
    ]
    texts += [
        f"{random_text(rng, 3, 3)}{line}{random_text(rng, 3, 3)}" for _ in range(120)
    ]
    texts += [passage[:49], passage[:50], passage[25:50], passage[50:75], passage * 2]
    texts += ["x" * 60, "ab" * 300, "ba" * 40, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = list(zip(rng.sample(range(-99, 10**4), len(texts)), texts, strict=True))
    dup_text = random_text(rng, 30)
    return [
        *rows,
        rows[0],
        (None, original),
        (-200, dup_text),
        (-200, f"{dup_text}!"),
        (2**62, dup_text),
    ]


@pytest.mark.parametrize("length, shard_bytes", [(50, 2**20), (50, 2**9), (7, 2**14)])
def test_removal_is_exact_regardless_of_sharding(cluster, length, shard_bytes):
    rows = make_overlapping_rows()
    actual = removed(RepeatFinder(length, shard_bytes), corpus(cluster, rows))
    assert sorted(actual, key=repr) == sorted(
        reference_remove_repeats(rows, length), key=repr
    )


def test_nested_repeats_are_reported_at_full_length(spark):
    rng = Random(5)
    outer, other = (random_text(rng, 25, 10**6) for _ in range(2))
    texts = [f"<{outer}>", f"[{outer}]", outer, outer, f"{other}|{other}", "short"]
    actual = listed(RepeatFinder(), corpus(spark, enumerate(texts)))
    assert actual == reference_maximal_repeats(texts, 50) and len(actual) == 2


def test_oversized_shard_reports_all_repeated_windows(spark):
    texts = [f"{n % 3}{'the same line in each of them'}{n % 2}" for n in range(12)]
    actual = listed(RepeatFinder(30, shard_bytes=16), corpus(spark, enumerate(texts)))
    assert actual == {
        group for group in reference_maximal_repeats(texts, 30) if group[0] == 30
    }


def test_near_duplicates_are_spread_across_bounded_shards_and_unique_text_is_excluded(
    spark,
):
    rng = Random(8)
    original = random_text(rng, 600)
    texts = [apply_random_edits(rng, original, 5) for _ in range(1500)] + [
        random_text(rng, 600)
    ]
    docs = corpus(spark, enumerate(texts)).selectExpr(
        "doc_id", "text", "doc_id AS version"
    )
    fragments = find_candidate_fragments(docs, 50, 2**18).selectExpr(
        "doc_id", "shard", "length(piece) AS n"
    )
    fragments = fragments.toPandas()
    assert fragments.groupby("shard").n.sum().max() < 2**18 < fragments.n.sum() / 16
    assert fragments.doc_id.max() == 1499


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "nothing repeats here " * 2)]])
def test_corpus_without_repeats_is_unchanged(spark, rows):
    assert sorted(removed(RepeatFinder(), corpus(spark, rows))) == list(
        reference_remove_repeats(rows, 50)
    )


def test_job_matches_reference_on_sample_documents(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in reference_remove_repeats(
            as_tuples(rows), 50
        )
    ]
    assert as_tuples(jobs.repeated_bytes(spark, sample_dir)) == expected
