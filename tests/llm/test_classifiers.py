import math
import re
import shutil
from collections import Counter
from random import Random
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadlens.llm import jobs
from roadlens.llm.linear import FtrlTrainer, SparseRows, sample_labelled_examples
from roadlens.llm.quality import fit_quality
from roadlens.llm.toxicity import fit_toxicity
from tests.llm.texts import EDGE_CASE_TEXTS, corpus, random_text
from tests.support import as_tuples

LABEL_SCHEMA = "doc_id long, label int"


def make_labeled_text(rng, fit, label):
    """Generate synthetic text, using all caps for low quality and a nonsense word for toxicity."""
    base_text = random_text(rng, rng.randint(20, 200))
    if fit is fit_quality:
        return base_text if label else base_text.upper().replace(" ", "!! ")
    return f"{base_text} Blorpface {random_text(rng, 5)}" if label else base_text


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_trains_on_edge_case_rows_and_scores_full_text(cluster, monkeypatch, fit):
    monkeypatch.setattr("roadlens.llm.linear._SHARD_BYTES", 100_000)
    rng = Random(6)
    texts = [make_labeled_text(rng, fit, n % 2) for n in range(260)] + EDGE_CASE_TEXTS
    long_text = random_text(rng, 30_000) + " " + make_labeled_text(rng, fit, 1)
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), (999, long_text)]
    labels = [(n, n % 2) for n in (*range(200), 0, 260, 261, 5000)] + [
        (None, 1),
        (262, None),
    ]

    docs = corpus(cluster, rows)
    score = fit(docs, cluster.createDataFrame(labels, LABEL_SCHEMA)).probability()
    actual = as_tuples(docs.select("doc_id", score))
    scores = dict(actual)
    assert len(actual) == len(rows) and all(0 <= p <= 1 for p in scores.values())
    assert all(round(scores[n]) == n % 2 for n in (*range(200, 260), 999))
    assert scores[None] == scores[1] and scores[260] == scores[261]
    assert corpus(cluster, [(1, None)]).select(score).first()[0] == scores[260]


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_empty_training_set_scores_one_half(spark, fit):
    score = fit(
        corpus(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    ).probability()
    assert as_tuples(corpus(spark, [(1, "any text")]).select(score)) == [(0.5,)]
    assert corpus(spark, []).select(score).collect() == []


def fit_toxicity_ratios(spark, examples):
    docs = corpus(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = spark.createDataFrame(
        [(n, label) for n, (_, label) in enumerate(examples)], LABEL_SCHEMA
    )
    return fit_toxicity(docs, labels).features.ratios.value


def test_uses_all_ngrams_with_sufficient_support(spark):
    # Synthetic data: random letters simulate a long passage quoted by many toxic texts.
    rng = Random(7)
    passage = "".join(rng.choices(ascii_lowercase, k=8000))
    examples = [
        (f"{passage * (n % 2)} {random_text(rng, 5)}", n % 2) for n in range(24)
    ]
    assert np.count_nonzero(fit_toxicity_ratios(spark, examples)) > 23_000


def test_duplicate_texts_do_not_change_ratios(spark):
    rng = Random(8)
    examples = [(make_labeled_text(rng, fit_toxicity, n % 2), n % 2) for n in range(40)]
    baseline = fit_toxicity_ratios(spark, examples)
    assert baseline.any()
    assert np.array_equal(
        baseline, fit_toxicity_ratios(spark, examples + [examples[1]] * 200)
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = corpus(spark, [(n, "text") for n in range(100)])
    labels = spark.range(-500, 100).selectExpr("id AS doc_id", "1 AS label")
    sample = as_tuples(sample_labelled_examples(docs, labels, 30))
    assert len(sample) == 30
    assert sample == as_tuples(
        sample_labelled_examples(docs.repartition(7), labels.coalesce(1), 30)
    )


def test_single_ftrl_update_matches_manual_calculation():
    def featurize(_):
        return SparseRows(np.array([0, 2]), np.array([0, 1]), np.array([2.0, 0.5]))

    trainer = FtrlTrainer(alpha=0.5, beta=1, l1=0.25, l2=1, min_epochs=1, min_steps=1)
    weights = trainer._learn(pa.table({"text": [""], "label": [1]}), featurize, 2)
    # The gradients are -1, -0.25 and -0.5 (intercept); the second is within the L1 threshold.
    assert weights.tolist() == pytest.approx([0.75 / 5, 0, 0.25 / 4])


def reference_features(text):
    """Return unhashed unigram and bigram features over lowercased tokens and token shapes."""
    tokens = (text or "").encode().split()
    lowercased = [token.lower() for token in tokens]
    shapes = []
    for n, token in enumerate(tokens):
        edge_chars = token[:1] + token[-1:]
        for pattern, char_class in (
            (rb"[a-z\x80-\xff]", b"a"),
            (rb"[A-Z]", b"A"),
            (rb"[0-9]", b"0"),
        ):
            edge_chars = re.sub(pattern, char_class, edge_chars)
        shapes.append(
            (
                edge_chars,
                min(len(token) // 4, 5),
                n > 0 and lowercased[n] == lowercased[n - 1],
            )
        )
    ngram_counts = Counter(
        (order, *sequence[start : start + order])
        for sequence in (lowercased, shapes)
        for order in (1, 2)
        for start in range(max(len(sequence) - order + 1, bool(sequence)))
    )
    return {ngram: math.sqrt(n / len(tokens)) for ngram, n in ngram_counts.items()} | {
        "intercept": 1
    }


def test_quality_scores_match_unhashed_reference_ftrl(spark):
    rng = Random(10)
    trainer = FtrlTrainer(0.5, 1, 0.05, 0.1, min_epochs=3, min_steps=1)
    tokens = (
        "the The road ROAD was wet. été 42 $$$ a-very-long-compound-word-indeed".split()
    )
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(80)]
    labels = [int("$$$" not in text) for text in texts[:60]]
    texts += EDGE_CASE_TEXTS
    z, grad_sq_sums = Counter(), Counter()

    def get_weight(ngram):
        if abs(z[ngram]) <= trainer.l1:
            return 0
        denominator = (
            trainer.beta + math.sqrt(grad_sq_sums[ngram])
        ) / trainer.alpha + trainer.l2
        return (math.copysign(trainer.l1, z[ngram]) - z[ngram]) / denominator

    def predict_proba(features):
        return 1 / (
            1 + math.exp(-sum(get_weight(ngram) * x for ngram, x in features.items()))
        )

    shuffle_rng = np.random.default_rng(0)
    for n in np.concatenate(
        [shuffle_rng.permutation(len(labels)) for _ in range(trainer.min_epochs)]
    ):
        features = reference_features(texts[n])
        error = predict_proba(features) - labels[n]
        for ngram, x in features.items():
            new_sq_sum = grad_sq_sums[ngram] + (error * x) ** 2
            sigma = (
                math.sqrt(new_sq_sum) - math.sqrt(grad_sq_sums[ngram])
            ) / trainer.alpha
            z[ngram] += error * x - sigma * get_weight(ngram)
            grad_sq_sums[ngram] = new_sq_sum

    docs = corpus(spark, enumerate(texts))
    labels_df = spark.createDataFrame(list(enumerate(labels)), LABEL_SCHEMA)
    model = fit_quality(docs, labels_df, bits=22, learner=trainer)
    actual = [
        score for _, score in as_tuples(docs.select("doc_id", model.probability()))
    ]
    assert actual == pytest.approx(
        [predict_proba(reference_features(text)) for text in texts], abs=1e-5
    )
    assert min(actual) < 0.3 and max(actual) > 0.7


@pytest.mark.parametrize(
    ("job", "label", "least"),
    [(jobs.quality_scores, "quality", 0.95), (jobs.toxicity_scores, "toxic", 0.8)],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, data_root, job, label, least
):
    data_dir = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    predictions = (
        job(spark, data_dir).where("held_out").join(labels, "doc_id").toPandas()
    )
    recalls = (
        (predictions.predicted == predictions[label]).groupby(predictions[label]).mean()
    )
    assert len(recalls) == 2 and recalls.min() >= least


def test_toxicity_ratios_and_scores_match_manual_calculation(spark):
    rng = Random(9)
    # A nonsense word is used as a placeholder for a toxic term.
    suffixes = [(" Blorpface", 1)] * 20 + [("", 0)] * 40 + [(" face", 0)] * 6
    examples = [
        (f"{random_text(rng, 9)} says{suffix}", label) for suffix, label in suffixes
    ]
    docs = corpus(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = spark.createDataFrame(
        [(n, label) for n, (_, label) in enumerate(examples)], LABEL_SCHEMA
    )
    model = fit_toxicity(docs, labels, orders=[4])

    # The term adds ten 4-grams: eight occur only in the 20 toxic texts, two also in 6 clean texts.
    ratios = model.features.ratios.value.astype(float)
    expected = [
        np.log(21 / 22 / (clean_count / 48)) for clean_count in [7] * 2 + [1] * 8
    ]
    assert sorted(ratios[ratios != 0]) == pytest.approx(expected, rel=1e-3)
    weights = model.weights.value
    margins = np.array([weights[-1], weights[-1] + weights[:-1] @ ratios])
    test_docs = corpus(spark, [(1, "harmless"), (2, "says BLORPFACE blorpface")])
    actual = [
        score for _, score in as_tuples(test_docs.select("doc_id", model.probability()))
    ]
    assert actual == pytest.approx(1 / (1 + np.exp(-margins)))


@pytest.mark.parametrize(
    ("job", "label", "folds", "held_out"),
    [(jobs.quality_scores, "quality", 4, 2), (jobs.toxicity_scores, "toxic", 5, 0)],
)
def test_held_out_labels_do_not_affect_scores(
    spark, tiny_dir, tmp_path, job, label, folds, held_out
):
    shutil.copyfile(f"{tiny_dir}/documents.parquet", tmp_path / "documents.parquet")
    labels = pq.read_table(f"{tiny_dir}/labels.parquet")
    flipped = [
        (
            row | {label: 1 - row[label]}
            if crc32(b"%d" % row["doc_id"]) % folds == held_out
            else row
        )
        for row in labels.to_pylist()
    ]
    assert flipped != labels.to_pylist()
    pq.write_table(
        pa.Table.from_pylist(flipped, labels.schema), tmp_path / "labels.parquet"
    )
    assert as_tuples(job(spark, str(tmp_path))) == as_tuples(job(spark, tiny_dir))
