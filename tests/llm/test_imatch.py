import math
from random import Random

from pyspark.sql.functions import lit, regexp_replace, xxhash64

from roadlens.llm import imatch
from tests.llm.texts import EDGE_CASE_TEXTS, corpus, apply_random_edits, random_text
from tests.support import as_tuples


def signature_similarity(left, right):
    return (
        sum(a == b for a, b in zip(left.split("-"), right.split("-"), strict=True)) / 16
    )


def test_lexicon_contains_terms_within_idf_range(spark):
    texts = [
        "all Half, two",
        "all half two TWO",
        "all half one",
        "all half",
        *["all"] * 4,
    ]
    docs = corpus(spark, enumerate(texts))

    def count_terms(low, high):
        return imatch.build_lexicon(docs, math.log(low), math.log(high)).count()

    assert (count_terms(1, 99), count_terms(1.5, 99), count_terms(1.5, 3)) == (3, 2, 1)


def test_fingerprints_ignore_word_order_and_terms_outside_idf_range(
    cluster, monkeypatch
):
    rng = Random(4)
    texts = [f"the {random_text(rng, 150, 1500)}" for _ in range(100)]
    words = texts[0].split()[1:]
    reordered = ", ".join(reversed(words)).upper() + f" unique {words[0]}"
    texts += [reordered, apply_random_edits(rng, texts[0], 4)]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, texts[1])]
    docs = corpus(cluster, rows)
    lexicon = imatch.build_lexicon(docs)
    actual = as_tuples(imatch.compute_fingerprints(docs, lexicon))
    fingerprints = dict(actual)

    assert len(actual) == len(rows) - 1
    assert (
        fingerprints[100] == fingerprints[0] and fingerprints[None] == fingerprints[1]
    )
    assert 0.25 < signature_similarity(fingerprints[0], fingerprints[101]) < 1
    assert not any(
        signature_similarity(fingerprints[0], fingerprints[n]) for n in range(1, 100)
    )
    null_fp, empty_fp, *other_fps = (
        fingerprints[n] for n in range(102, 102 + len(EDGE_CASE_TEXTS))
    )
    assert null_fp == empty_fp and not any(
        signature_similarity(null_fp, fp) for fp in other_fps
    )

    monkeypatch.setattr("roadlens.llm.corpus.MAX_BROADCAST_KEYS", 0)
    assert as_tuples(imatch.compute_fingerprints(docs, lexicon)) == actual


def test_similarity_is_fraction_of_matching_signatures(spark):
    pairs = spark.createDataFrame([("a-b-c-d", "a-c-b-d")], ["one", "other"])
    assert pairs.select(imatch.fingerprint_similarity("one", "other")).first()[0] == 0.5


def test_empty_corpus_returns_no_fingerprints(spark):
    docs = corpus(spark, [])
    assert imatch.compute_fingerprints(docs, imatch.build_lexicon(docs)).isEmpty()


def test_fingerprints_ignore_whitespace_in_texts_with_terms(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").where(
        r"text RLIKE '[a-z]'"
    )
    padded_docs = docs.withColumn("text", regexp_replace("text", " |$", "\n "))
    lexicon = imatch.build_lexicon(docs)
    assert as_tuples(imatch.compute_fingerprints(padded_docs, lexicon)) == as_tuples(
        imatch.compute_fingerprints(docs, lexicon)
    )


def test_signatures_match_iff_selected_terms_match(spark):
    rng, num_subsets = Random(2), 4
    texts = [random_text(rng, rng.randint(1, 7), 12) for _ in range(400)]
    lexicon = spark.createDataFrame([(f"w{n}",) for n in range(8)], "word string")
    lexicon = lexicon.withColumn("term", xxhash64("word"))
    fingerprints = imatch.compute_fingerprints(
        corpus(spark, enumerate(texts)),
        lexicon.select("term"),
        subsets=num_subsets,
        subset_share=0.5,
    )
    signatures = [fingerprint.split("-") for _, fingerprint in as_tuples(fingerprints)]

    for subset_id in range(num_subsets):
        in_subset = dict(
            as_tuples(lexicon.select("word", xxhash64("term", lit(subset_id)) < 0))
        )
        selected = []
        for terms in (frozenset(text.split()) for text in texts):
            candidates = frozenset(filter(in_subset.get, terms)), terms.intersection(
                in_subset
            )
            selected.append(
                next(
                    (candidate for candidate in candidates if len(candidate) >= 2),
                    terms,
                )
            )
        actual = [signature[subset_id] for signature in signatures]
        assert (
            len(set(selected))
            == len(set(actual))
            == len(set(zip(selected, actual, strict=True)))
            < 200
        )
