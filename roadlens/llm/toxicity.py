"""A toxicity classifier: a linear model on character n-grams weighted by naive Bayes.

Each n-gram in a text is weighted by its log-count ratio between toxic and non-toxic examples, as
in Wang and Manning, "Baselines and Bigrams" (2012). Features use presence rather than frequency,
so one slur has the same weight in a long text as in a short one.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, shiftright, when, zeroifnull

from roadlens.llm import words
from roadlens.llm.linear import (
    FtrlTrainer,
    SparseRows,
    TextClassifier,
    count_features,
    sample_labelled_examples,
)

_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_OPTIMIZER = FtrlTrainer(alpha=0.2, beta=1.0, l1=1.0, l2=1.0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    orders: Sequence[int] = (4, 5, 6),
    min_evidence: float = 15.0,
    learner: FtrlTrainer = _OPTIMIZER,
) -> TextClassifier:
    """Train a classifier on `labels` (`doc_id`, `label`) using at most `max_examples` documents.

    N-grams of the given `orders` are extracted from the lowercased text and selected if their G
    statistic against the label is at least `min_evidence`. Duplicates add no evidence, so identical
    texts with the same label count once in that statistic and in the ratios. A null or empty text
    has no features and is scored by the intercept. Null labels and ids are ignored, and duplicate
    rows count as one example.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    selected_features = (
        _compute_log_count_ratios(examples.select("text", "label").distinct(), orders)
        .where(col("evidence") >= min_evidence)
        .select("slot", "ratio")
        .toArrow()
    )
    ratios = np.zeros(2**_HASH_BITS, np.float16)
    ratios[selected_features["slot"].to_numpy()] = selected_features["ratio"].to_numpy()
    featurizer = ScaledCharNgrams(
        orders, docs.sparkSession.sparkContext.broadcast(ratios)
    )
    return learner.fit(examples, featurizer, 2**_HASH_BITS)


@dataclass(frozen=True)
class ScaledCharNgrams:
    orders: Sequence[int]
    ratios: Broadcast[np.ndarray]

    def __call__(self, texts: pa.Array) -> SparseRows:
        ratios = self.ratios.value
        bounds, indices, _ = _hash_char_ngrams(
            texts, self.orders, ratios.view(np.uint16)
        )
        return SparseRows(bounds, indices, ratios[indices].astype(np.float32))


def _compute_log_count_ratios(examples: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Return the smoothed log-count `ratio` and G statistic (`evidence`) of each hash `slot`."""

    def encode_slot_label_keys(batch: pa.RecordBatch) -> np.ndarray:
        bounds, indices, _ = _hash_char_ngrams(batch["text"], orders)
        return 2 * indices.astype(np.int64) + np.repeat(
            batch["label"].to_numpy(), np.diff(bounds)
        )

    def count_partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return words.count_keys(
            map(encode_slot_label_keys, words.split_batches(batches))
        )

    def doc_frequency(label: int) -> Column:
        return F.sum(when(col("key") % 2 == label, col("count")).otherwise(0))

    def log_likelihood(freq: Column, total: int) -> Column:
        """Return the maximized log likelihood of a slot occurring in `freq` of `total` examples."""
        return sum(zeroifnull(n * log(n / max(total, 1))) for n in (freq, total - freq))

    class_counts = dict(examples.groupBy("label").count().collect())
    n_clean = class_counts.get(0, 0)
    n_toxic = class_counts.get(1, 0)
    clean_freq = doc_frequency(0)
    toxic_freq = doc_frequency(1)
    ratio = log((toxic_freq + 1) / (n_toxic + 2)) - log(
        (clean_freq + 1) / (n_clean + 2)
    )
    log_likelihood_ratio = (
        log_likelihood(clean_freq, n_clean)
        + log_likelihood(toxic_freq, n_toxic)
        - log_likelihood(clean_freq + toxic_freq, n_clean + n_toxic)
    )
    return (
        examples.mapInArrow(count_partition_keys, "key long, count long")
        .groupBy(shiftright("key", 1).alias("slot"))
        .agg(ratio.alias("ratio"), (2 * log_likelihood_ratio).alias("evidence"))
    )


def _hash_char_ngrams(
    texts: pa.Array, orders: Sequence[int], slot_mask: np.ndarray | None = None
) -> SparseRows:
    """Hash each text's n-grams to slots, keeping only those nonzero in `slot_mask` if given."""
    padded = [f" {text.lower()} " if text else "" for text in texts.to_pylist()]
    bounds = words.sizes_to_bounds([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    code_points = np.maximum(code_points, np.uint32(ord(" ")))

    rows, slots = [], []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for order in range(1, max(orders) + 1):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + code_points[order - 1 :]
        ) * _HASH_MULTIPLIER
        if order in orders:
            slot = hashes >> 32 - _HASH_BITS
            positions = (
                np.arange(len(slot))
                if slot_mask is None
                else np.flatnonzero(slot_mask.take(slot))
            )
            row = words.row_indices(np.searchsorted(positions, bounds))
            within_text = positions + order <= bounds[row + 1]
            rows.append(row[within_text])
            slots.append(slot[positions[within_text]])
    return count_features(
        np.concatenate(rows), np.concatenate(slots), len(texts), _HASH_BITS
    )
