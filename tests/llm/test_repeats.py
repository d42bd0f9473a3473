import re
from itertools import groupby, pairwise
from random import Random

import pyarrow as pa
from pyspark.sql.functions import col, when

from roadlens.llm import words
from roadlens.llm.jobs import WRAP_WORDS
from roadlens.llm.repeats import remove_repeats
from tests.llm.texts import EDGE_CASE_TEXTS, corpus, random_text, words_of


def collect_cleaned_docs(docs_df, **options):
    return sorted(
        remove_repeats(docs_df, **options).collect(), key=lambda row: row.doc_id or 0
    )


def test_removes_duplicate_lines_and_reports_code_point_offsets(spark):
    rows = [(1, "é😀 Menu\nfirst\né😀 MENU"), (2, "ñ\n  é😀\tmenu \nsecond")]
    first, second = collect_cleaned_docs(
        corpus(spark, rows), by_sentence=False, min_words=1
    )
    assert tuple(first) == (1, "é😀 Menu\nfirst\n", [(14, 21)], 7)
    assert tuple(second) == (2, "ñ\n  second", [(4, 13)], 9)


def test_keeps_duplicate_paragraph_in_lowest_ranked_doc(spark):
    docs_df = corpus(spark, [(1, "a\nb\n\nc\nd"), (2, "c\n \nA b"), (3, "c d")])
    rank = when(col("doc_id") < 3, -col("doc_id"))
    actual = collect_cleaned_docs(docs_df, unit="paragraph", min_words=1, rank=rank)
    assert [row.text for row in actual] == ["c\nd", "c\n \nA b", ""]


def test_removal_of_long_duplicate_sentence_runs_matches_sequential_reference(cluster):
    rng = Random(5)
    passages = [
        " ".join(f"{random_text(rng, 8)}." for _ in range(n)) for n in (1, 2, 7, 12)
    ]

    def make_text():
        parts = [random_text(rng, 9) + rng.choice([" ", ". ", "\n"]) for _ in range(4)]
        parts.insert(rng.randrange(5), rng.choice(passages) + rng.choice(" \n"))
        return "".join(parts)

    texts = [make_text() for _ in range(200)] + ["Spam. " * 30_000]
    seen, expected = set(), []
    for text in texts:
        flagged_words = []
        for unit in filter(None, map(words_of, re.split(r"\n|(?<=\.) ", text))):
            flagged_words += [(tuple(unit) in seen, word) for word in unit]
            seen.add(tuple(unit))
        runs = [
            list(run) for _, run in groupby(flagged_words, key=lambda pair: pair[0])
        ]
        expected.append(
            [w for run in runs for is_dup, w in run if not is_dup or len(run) < 25]
        )

    actual = collect_cleaned_docs(corpus(cluster, enumerate(texts)).repartition(5))
    assert [words_of(row.text) for row in actual] == expected
    assert 50 < sum(bool(row.removed) for row in actual) < 150
    for row, text in zip(actual, texts, strict=True):
        offsets = [0, *(offset for span in row.removed for offset in span), len(text)]
        assert row.text == "".join(
            text[a:b] for a, b in zip(offsets[::2], offsets[1::2], strict=True)
        )


def test_edge_case_duplicate_and_null_id_rows_are_unchanged(spark):
    rows = [(None, "same"), *[(1, "same")] * 7, *enumerate(EDGE_CASE_TEXTS, start=2)]
    actual = collect_cleaned_docs(corpus(spark, rows), min_words=1)
    assert [tuple(row) for row in actual] == [(*row, [], 0) for row in rows]
    assert not collect_cleaned_docs(corpus(spark, []))


def test_chunking_detects_duplicates_over_fifty_words_at_any_offset(cluster):
    rng = Random(8)
    passages = [random_text(rng, 51) for _ in range(150)]

    def pad_with_random_text(passage):
        return f"{random_text(rng, rng.randrange(40))} {passage} {random_text(rng, 20)}"

    texts = [*map(pad_with_random_text, passages * 2), "tick tock " * 60]
    actual = collect_cleaned_docs(
        corpus(cluster, enumerate(texts)).repartition(5), max_words=WRAP_WORDS
    )
    assert [row.text for row in actual[:150]] == texts[:150]
    for row, passage in zip(actual[150:300], passages, strict=True):
        ((start, end),) = row.removed
        removed_words = texts[row.doc_id][start:end].split()
        assert len(removed_words) >= 25 and " ".join(removed_words[2:-2]) in passage
    assert len(actual[-1].text.split()) <= 2 * WRAP_WORDS


def reference_chunks(unit, width):
    """Split at the minimum hashes in each window of `width` word gaps, reusing only library hashing."""
    word_hashes = words.TokenizedTexts.of(pa.array([" ".join(unit)])).hashes()
    gap_hashes = (
        words.mix64(word_hashes[:-1] * words.GOLDEN_RATIO_64 + word_hashes[1:]) >> 33
    ).tolist()
    boundaries = {0, len(unit)}
    for start in range(len(gap_hashes) - width + 1):
        window = gap_hashes[start : start + width]
        boundaries |= {
            start + n + 1 for n, key in enumerate(window) if key == min(window)
        }
    return [tuple(unit[a:b]) for a, b in pairwise(sorted(boundaries))]


def test_removal_of_duplicate_chunks_matches_sequential_reference(cluster):
    rng = Random(11)
    passages = [random_text(rng, length) for length in (20, 30, 45, 60, 200)]
    passages += [
        f"{random_text(rng, 30)}. {random_text(rng, 9)}\n{random_text(rng, 40)}",
        "tick tock " * 40,
    ]

    def make_text():
        parts = [random_text(rng, rng.randint(1, 30)) for _ in range(2)]
        parts.insert(
            rng.randrange(3), rng.choice([str, str.upper])(rng.choice(passages))
        )
        return "".join(part + rng.choice([" ", ". ", "\n"]) for part in parts)

    texts = [make_text() for _ in range(200)]
    seen, expected = set(), []
    for text in texts:
        flagged_words = []
        for sentence in filter(None, map(words_of, re.split(r"\n|(?<=\.) ", text))):
            for chunk in reference_chunks(sentence, WRAP_WORDS):
                flagged_words += [(chunk in seen, word) for word in chunk]
                seen.add(chunk)
        runs = [
            list(run) for _, run in groupby(flagged_words, key=lambda pair: pair[0])
        ]
        expected.append(
            [w for run in runs for is_dup, w in run if not is_dup or len(run) < 25]
        )

    actual = collect_cleaned_docs(
        corpus(cluster, enumerate(texts)).repartition(5), max_words=WRAP_WORDS
    )
    assert [words_of(row.text) for row in actual] == expected
    assert 100 < sum(bool(row.removed) for row in actual) < 190


def test_chunking_leaves_edge_case_rows_unchanged(spark):
    rows = [(None, "same"), *[(1, "same")] * 7, *enumerate(EDGE_CASE_TEXTS, start=2)]
    actual = collect_cleaned_docs(corpus(spark, rows), max_words=WRAP_WORDS)
    assert [tuple(row) for row in actual] == [(*row, [], 0) for row in rows]
    assert not collect_cleaned_docs(corpus(spark, []), max_words=WRAP_WORDS)


def test_duplicate_rows_are_cleaned_identically_across_batches(spark):
    first = (1, "a b\nc d\ne f")
    second = (2, "a b\nc d\nnew\ne f")
    docs_df = corpus(spark, [first, second]).coalesce(1).union(corpus(spark, [second]))
    actual = collect_cleaned_docs(docs_df, min_words=3)
    assert [row.text for row in actual] == [first[1], "new\ne f", "new\ne f"]
