"""A quality classifier: logistic regression on hashed word n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.llm import words
from roadlens.llm.linear import (
    FtrlTrainer,
    SparseRows,
    TextClassifier,
    count_features,
    sample_labelled_examples,
)

_TRAINER = FtrlTrainer(alpha=1.0, beta=0.3, l1=0.01, l2=0.01)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_order: int = 2,
    bits: int = 20,
    learner: FtrlTrainer = _TRAINER,
) -> TextClassifier:
    """Train a classifier on `labels` (`doc_id`, `label`) using at most `max_examples` documents.

    Features are n-grams of up to `max_order` words, hashed into `2 ** bits` buckets. They are built
    from both the words and their word shapes, which generalise to out-of-vocabulary words.
    A null or empty text has no features and is scored by the intercept. Null labels and ids are
    ignored, and duplicate rows count as one example.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    return learner.fit(examples, WordNgramFeaturizer(max_order, bits), 2**bits)


def filter_by_quality(
    docs: DataFrame, classifier: TextClassifier, min_score: float
) -> DataFrame:
    """Return the rows of `docs` whose text scores at least `min_score`, keeping all columns."""
    return docs.where(classifier.probability() >= min_score)


@dataclass(frozen=True)
class WordNgramFeaturizer:
    """Hash word n-grams into features, valued sqrt(count / word count) to normalise for length."""

    max_order: int
    bits: int

    def __call__(self, texts: pa.Array) -> SparseRows:
        tokenized = words.TokenizedTexts.of(texts)
        word_hashes = tokenized.hashes()
        ngrams = [
            words.hash_ngrams(tokens, tokenized.bounds, order)
            for tokens in (word_hashes, _compute_word_shapes(tokenized, word_hashes))
            for order in range(1, self.max_order + 1)
        ]
        row_idx = np.concatenate([words.row_indices(bounds) for _, bounds in ngrams])
        feature_idx = np.concatenate([hashes >> 64 - self.bits for hashes, _ in ngrams])
        bounds, feature_idx, counts = count_features(
            row_idx, feature_idx, len(texts), self.bits
        )
        text_lengths = np.repeat(np.diff(tokenized.bounds), np.diff(bounds))
        return SparseRows(bounds, feature_idx, np.sqrt(counts / text_lengths))


def _build_byte_classes() -> np.ndarray:
    """Map each byte to its character class; punctuation and symbols map to themselves."""
    classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        classes[ord(first) : ord(last) + 1] = ord(first)
    classes[128:] = ord("a")
    return classes


def _compute_word_shapes(
    tokenized: words.TokenizedTexts, word_hashes: np.ndarray
) -> np.ndarray:
    """Hash each word's first and last byte class, length bucket and repeats-previous-word flag."""
    classes = _build_byte_classes()
    length_bucket = np.minimum((tokenized.end - tokenized.start) // 4, 5).view(
        np.uint64
    )
    is_repeat = (word_hashes == np.roll(word_hashes, 1)) & (
        words.positions_in_row(tokenized.bounds) > 0
    )
    edge_classes = (
        classes[tokenized.data[tokenized.start]] << 8
        | classes[tokenized.data[tokenized.end - 1]]
    )
    return words.mix64(edge_classes << 8 | length_bucket << 1 | is_repeat)
