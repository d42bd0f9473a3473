import math
from collections import Counter
from random import Random

import pytest

from roadlens.llm import jobs
from roadlens.llm.suffix_tree import fit_suffix_tree
from tests.llm.texts import EDGE_CASE_TEXTS, corpus, random_text, words_of
from tests.support import as_tuples

END_TOKEN = ""


class ReferenceSuffixTree:
    """Recursive reference implementation of the suffix tree model over word tuples."""

    def __init__(self, texts, depth=3, min_count=3, discount=0.9):
        self.depth = depth
        self.discount = discount
        self.counts = Counter()
        for text, copies in Counter(texts).items():
            tokens = (END_TOKEN, *words_of(text), END_TOKEN)
            for end in range(2, len(tokens) + 1):
                for start in range(max(0, end - depth - 1), end):
                    self.counts[tokens[start:end]] += copies
        unigram_counts = [n for ngram, n in self.counts.items() if len(ngram) == 1]
        self.slots = sum(unigram_counts) + len(unigram_counts) + 1
        self.listed = {}
        for ngram, n in self.counts.items():
            if n >= min_count and len(ngram) > 1:
                self.listed.setdefault(ngram[:-1], {})[ngram[-1]] = n
        self.states = {()}
        for context in filter(self.diverges, self.listed):
            self.states.update(context[n:] for n in range(len(context)))

    def probability(self, context, token):
        if not context:
            return (self.counts[token,] + 1) / self.slots
        successors = self.listed[context]
        backoff_prob = self.probability(context[1:], token)
        if token in successors:
            smoothed_count = (
                successors[token]
                - self.discount
                + self.discount * len(successors) * backoff_prob
            )
            return smoothed_count / self.counts[context]
        return (
            backoff_prob
            * self.unlisted(context, successors)
            / self.unlisted(context[1:], successors)
        )

    def unlisted(self, context, successors):
        return 1 - sum(self.probability(context, token) for token in successors)

    def diverges(self, context):
        successors = self.listed[context]
        context_probs, backoff_probs = (
            [
                self.unlisted(c, successors),
                *(self.probability(c, token) for token in successors),
            ]
            for c in (context, context[1:])
        )
        divergence = sum(
            p * math.log(p / q)
            for p, q in zip(context_probs, backoff_probs, strict=True)
        )
        return self.counts[context] * divergence > len(successors) + math.log(
            self.slots
        )

    def row(self, text):
        tokens = (END_TOKEN, *words_of(text), END_TOKEN)
        base_score = score = known_count = 0
        for pos, token in enumerate(tokens[1:], start=1):
            histories = (
                tokens[n:pos] for n in range(max(0, pos - self.depth), pos + 1)
            )
            state = next(history for history in histories if history in self.states)
            base_score += math.log10(self.probability((), token))
            score += math.log10(self.probability(state, token))
            known_count += self.counts[token,] > 0
        return len(tokens) - 1, known_count, base_score, score


def test_scores_match_reference_tree(cluster):
    rng = Random(3)
    phrases = ["a x y B", "c x y d", "x z", "y y", "q"]

    def make_text():
        return " ".join(
            f"{rng.choice(phrases)} {random_text(rng, 1, 900)}" for _ in range(6)
        )

    train_texts = [make_text() for _ in range(150)] + EDGE_CASE_TEXTS
    reference = ReferenceSuffixTree(train_texts)
    assert ("a", "x", "y") in reference.states and set(
        reference.listed
    ) - reference.states
    vocabulary = [ngram[0] for ngram in reference.counts if len(ngram) == 1] + [
        "never seen"
    ]
    assert sum(
        reference.probability(("x", "y"), token) for token in vocabulary
    ) == pytest.approx(1)

    eval_rows = [
        *enumerate([*train_texts, make_text(), "unseen " * 5000]),
        (0, train_texts[0]),
        (None, "a x"),
    ]
    model = fit_suffix_tree(corpus(cluster, enumerate(train_texts)))
    actual = as_tuples(model.score(corpus(cluster, eval_rows)))
    assert len(actual) == len(eval_rows)
    for doc_id, *metrics in actual:
        assert metrics == pytest.approx(reference.row(dict(eval_rows)[doc_id]))


def test_learns_rare_phrase_in_large_corpus(spark):
    train_texts = (
        ["filler " * 1000] * 3100
        + ["filler " * 3 + "once"]
        + ["seldom seen phrase"] * 3
    )
    reference = ReferenceSuffixTree(train_texts)
    assert ("seldom",) in reference.states

    model = fit_suffix_tree(corpus(spark, enumerate(train_texts)))
    [(_, *metrics)] = as_tuples(model.score(corpus(spark, [(1, train_texts[-1])])))
    assert metrics == pytest.approx(reference.row(train_texts[-1]))


@pytest.mark.parametrize(("head_share", "filter_cells"), [(0.01, 2**10), (2, 1)])
def test_joined_and_broadcast_entries_score_identically(
    cluster, monkeypatch, head_share, filter_cells
):
    monkeypatch.setattr("roadlens.llm.suffix_tree._HEAD_SHARE", head_share)
    monkeypatch.setattr("roadlens.llm.suffix_tree._FILTER_CELLS", filter_cells)
    monkeypatch.setattr("roadlens.llm.suffix_tree._BUCKET_POSITIONS", 500)
    rng = Random(4)
    phrases = ["a x y B", "c x y d", *(random_text(rng, 4, 30) for _ in range(40))]
    texts = EDGE_CASE_TEXTS + [" ".join(rng.choices(phrases, k=5)) for _ in range(400)]
    reference = ReferenceSuffixTree(texts[:300])
    assert ("a", "x", "y") in reference.states

    model = fit_suffix_tree(corpus(cluster, enumerate(texts[:300])))
    actual = as_tuples(model.score(corpus(cluster, enumerate(texts))))
    assert len(actual) == len(texts)
    for doc_id, *metrics in actual:
        assert metrics == pytest.approx(reference.row(texts[doc_id]))


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_suffix_tree(corpus(spark, []))
    assert as_tuples(model.score(corpus(spark, [(1, "two words")]))) == [
        (1, 3, 0, 0, 0)
    ]
    assert model.score(corpus(spark, [])).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample_dir):
    held_out = (
        jobs.language_model_scores(spark, sample_dir).where("held_out").toPandas()
    )
    assert (held_out.score > held_out.base_score).mean() > 0.8
    assert held_out.base_score.sum() < held_out.score.sum() < 0
