"""Test phrase counts and collocations against a brute-force Python reference."""

import re
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from roadlens.llm import jobs, phrases
from roadlens.llm.collocations import score_collocations, get_top_collocations
from roadlens.llm.phrases import PhraseCounter
from tests.llm.texts import EDGE_CASE_TEXTS, corpus, ascii_lower, random_text
from tests.support import as_tuples

PHRASE_SCHEMA = "lang string, phrase string, n_words int, count long"


def reference_counts(rows, max_words=5):
    counts = Counter()
    for text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, words[start:end]] += 1
    return counts


def reference_ranking(counts, min_count, top_k):
    candidates = {
        key: n for key, n in counts.items() if n >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), n in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if n >= counts[lang, words[start:end]]
    }
    by_language = {}
    for (lang, words), count in candidates.items():
        if (lang, words) not in subsumed:
            total = counts[lang, ()]
            splits = ((words[:k], words[k:]) for k in range(1, len(words)))
            split_counts = [
                (counts[lang, prefix], counts[lang, suffix])
                for prefix, suffix in splits
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 1000 * count * total // (pair[0] * pair[1]),
            )
            row = (
                " ".join(words),
                count,
                left,
                right,
                total,
                1000 * count * total // (left * right),
            )
            by_language.setdefault(lang, []).append(row)
    return [
        (lang, rank, *row)
        for lang, rows in sorted(by_language.items())
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r[5], -r[1], r[0].encode())), 1
        )
        if rank <= top_k
    ]


def make_mixed_rows():
    rng = Random(4)
    texts = [
        random_text(rng, 60, 7).replace("w6", rng.choice(".,;:!?\n\r\t"))
        for _ in range(60)
    ]
    # These words only become frequent after a full cycle, as does each longer n-gram in turn.
    texts += [f"Rare OLD été\tsaying  here again {n}" for n in range(6)]
    texts += ["la " * 30, "a b c " * 6, *EDGE_CASE_TEXTS * 6]
    rows = [
        (n, text, rng.choice([None, "und", ""])) for n, text in enumerate(texts[:60])
    ]
    rows += [(n, text, "en") for n, text in enumerate(texts[60:], start=60)]
    return [*rows, rows[0], (None, "la la", None)]


@pytest.mark.parametrize("shards, cells", [(1, 2**26), (3, 2**26), (2, 64)])
def test_counts_are_exact_regardless_of_shard_count_and_schedule_collisions(
    spark, monkeypatch, shards, cells
):
    monkeypatch.setattr(phrases, "_MOST_CELLS", cells)
    rows = make_mixed_rows()
    expected = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in reference_counts(row[1:] for row in rows).items()
        if n >= 6
    ]
    actual = PhraseCounter(min_count=6, shards=shards).count(
        corpus(spark, rows, ", lang string")
    )
    assert as_tuples(actual) == sorted(expected)
    assert ("en", "old été saying here again", 5, 6) in expected


def test_interleaving_phrase_lengths_reduces_cycles_for_frequent_phrases(
    spark, monkeypatch
):
    steps, original_added = [], PhraseCounter._added

    def spy_added(self, counters, new, step, cells):
        steps.append(step)
        return original_added(self, counters, new, step, cells)

    monkeypatch.setattr(PhraseCounter, "_added", spy_added)
    rows = [(n, f"one two three. {n}", "en") for n in range(80)]
    actual = PhraseCounter(2, max_words=3, shards=4).count(
        corpus(spark, rows, ", lang string")
    )
    assert ("en", "one two three", 3, 80) in as_tuples(actual)
    # Running one cycle per phrase length would take 12 steps.
    assert len(steps) == 6


def test_unfinished_counters_do_not_emit_infrequent_phrases(spark):
    rng = Random(2)
    # Bigrams that become frequent late cause the schedule to treat some rare words as frequent.
    texts = [" ".join(f"w{rng.randrange(30)}" for _ in range(4)) for _ in range(2000)]
    rows = [(n, f"{text} rare{n}", "en") for n, text in enumerate(texts)]
    counts = reference_counts((row[1:] for row in rows), max_words=2)
    expected = [
        ("en", " ".join(words), len(words), n)
        for (_, words), n in counts.items()
        if n > 5
    ]
    actual = PhraseCounter(min_count=6, max_words=2).count(
        corpus(spark, rows, ", lang string")
    )
    assert as_tuples(actual) == sorted(expected)


def test_texts_are_not_retokenized_each_cycle(spark, monkeypatch):
    scanned_counts = []
    original_scanning = phrases._scanning

    def spy_scanning(df, *args):
        scanned_counts.append(df.count() if "text" in df.columns else 0)
        return original_scanning(df, *args)

    monkeypatch.setattr(phrases, "_scanning", spy_scanning)
    rows = [(n, f"one two three. {n}", "en") for n in range(30)]
    actual = PhraseCounter(30, max_words=3, shards=2).count(
        corpus(spark, rows, ", lang string")
    )
    assert ("en", "one two three", 3, 30) in as_tuples(actual)
    # Texts are only rescanned to recover the phrase strings: first one shard, then all shards.
    assert sum(scanned_counts) < 2 * len(rows)


def test_scores_are_exact_beyond_64_bits_and_ties_break_deterministically(cluster):
    total_words = 9 * 10**14 + 7
    large_count = 10**13 + 1
    counts = {
        "": total_words,
        "a": 3 * large_count,
        "b": 7 * large_count,
        "a b": large_count,
        "x": 50,
        "é": 50,
        "z": 50,
    }
    counts |= {
        "x é": 20,
        "x z": 20,
        "z x": 20,
        "x x": 30,
        "x x x": 10,
        "é z": 9,
        "x é z": 9,
    }
    rows = [("en", phrase, len(phrase.split()), n) for phrase, n in counts.items()]
    top_df = get_top_collocations(
        score_collocations(cluster.createDataFrame(rows, PHRASE_SCHEMA)), 7
    )
    actual = top_df.select(
        "lang rank phrase count left_count right_count words score".split()
    )
    ngram_counts = Counter(
        {("en", tuple(phrase.split())): n for phrase, n in counts.items()}
    )
    assert as_tuples(actual) == reference_ranking(ngram_counts, 1, 7)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "...", "en")]])
def test_corpus_without_words_returns_no_collocations(spark, rows):
    counts_df = PhraseCounter(1).count(corpus(spark, rows, ", lang string"))
    assert get_top_collocations(score_collocations(counts_df), 5).isEmpty()


def test_job_matches_reference_on_sample_documents(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet", columns=["text", "lang"])
    expected = reference_ranking(reference_counts(as_tuples(docs)), 100, 2000)
    assert (
        expected and as_tuples(jobs.phrase_collocations(spark, sample_dir)) == expected
    )
