"""Sparse logistic regression for text, trained with follow-the-regularised-leader (FTRL).

Updates use FTRL-Proximal (McMahan et al., "Ad Click Prediction", 2013). The executors train on
shards of the examples in parallel and the resulting weights are averaged (Mann et al., 2009), so
only a fixed-length weight vector is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    octet_length,
    pmod,
    xxhash64,
)

from roadlens.llm import words
from roadlens.llm.corpus import select_id_and_text
from roadlens.sources.scratch import pin

_SHARD_BYTES = 2**23


class SparseRows(NamedTuple):
    """Feature vectors in compressed sparse row (CSR) format. Indices are unique within a row."""

    bounds: np.ndarray
    index: np.ndarray
    value: np.ndarray


Featurizer = Callable[[pa.Array], SparseRows]


def count_features(
    row_ids: np.ndarray, feature_ids: np.ndarray, num_rows: int, feature_bits: int
) -> SparseRows:
    """Count each feature per row, given one (row, feature) entry per occurrence."""
    dtype = np.uint32 if num_rows << feature_bits <= 2**32 else np.uint64
    keys, counts = np.unique(
        row_ids.astype(dtype) << feature_bits | feature_ids.astype(dtype),
        return_counts=True,
    )
    bounds = np.searchsorted(keys >> feature_bits, np.arange(num_rows + 1, dtype=dtype))
    return SparseRows(bounds, (keys & 2**feature_bits - 1).astype(np.int32), counts)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for a deterministic sample of up to `max_examples` ids.

    `labels` has `doc_id` and a `label` of 0 or 1. Rows with a null in either column are ignored,
    and conflicting labels for an id resolve to 1.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).dropna()
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    matched_labels = deduplicated_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    return pin(select_id_and_text(docs).join(broadcast(sample), "doc_id").distinct())


@dataclass(frozen=True)
class TextClassifier:
    """A featurizer and its trained weights. The last weight is the intercept."""

    features: Featurizer
    weights: Broadcast[np.ndarray]

    def probability(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1, which depends only on the full, untruncated text."""

        def compute_margins(texts: pa.Array) -> np.ndarray:
            rows = self.features(texts)
            weights = self.weights.value
            return (
                words.row_sums(weights[rows.index] * rows.value, rows.bounds)
                + weights[-1]
            )

        def predict_batch(texts: pa.Array) -> pa.Array:
            margins = np.concatenate(
                [[], *map(compute_margins, words.iter_text_slices(texts))]
            )
            return pa.array(_sigmoid(margins))

        return arrow_udf(predict_batch, "double")(text)


@dataclass(frozen=True)
class FtrlTrainer:
    """FTRL-Proximal trainer. Each shard trains for at least `min_epochs` and `min_steps`."""

    alpha: float
    beta: float
    l1: float
    l2: float
    min_epochs: int = 4
    min_steps: int = 8000

    def fit(
        self, examples: DataFrame, featurizer: Featurizer, num_features: int
    ) -> TextClassifier:
        """Train on the output of `sample_labelled_examples`. If it is empty, all texts score 0.5."""

        def train_shard(shard: pa.Table) -> pa.Table:
            sorted_shard = shard.sort_by(
                [("doc_id", "ascending"), ("text", "ascending")]
            )
            words.release_memory()
            weights = self._learn(sorted_shard, featurizer, num_features)
            words.release_memory()
            nonzero_indices = np.flatnonzero(weights)
            # Use fixed-point integers so the sum does not depend on shard order.
            scaled_weights = np.rint(
                weights[nonzero_indices] * len(shard) * 2**24
            ).astype(np.int64)
            return pa.table({"index": nonzero_indices, "scaled": scaled_weights})

        num_examples, total_bytes = examples.agg(
            count("*"), F.sum(octet_length("text"))
        ).first()
        shard_id = pmod(F.hash("doc_id"), (total_bytes or 0) // _SHARD_BYTES + 1)
        shard_weights = examples.groupBy(shard_id).applyInArrow(
            train_shard, "index long, scaled long"
        )
        indices, weight_sums = (
            shard_weights.groupBy("index").sum("scaled").toArrow().columns
        )
        weights = np.zeros(num_features + 1)
        weights[indices.to_numpy()] = weight_sums.to_numpy() / (num_examples * 2**24)
        return TextClassifier(
            featurizer, examples.sparkSession.sparkContext.broadcast(weights)
        )

    def _learn(
        self, shard: pa.Table, featurizer: Featurizer, num_features: int
    ) -> np.ndarray:
        vectors = []
        for rows in map(
            featurizer, words.iter_text_slices(shard["text"].combine_chunks())
        ):
            row_ends = rows.bounds[1:]
            split_points = (row_ends + np.arange(1, len(row_ends) + 1))[:-1]
            indices = np.split(
                np.insert(rows.index, row_ends, num_features), split_points
            )
            values = np.split(
                np.insert(rows.value.astype(np.float32), row_ends, 1), split_points
            )
            vectors += zip(indices, values, strict=True)

        labels = shard["label"].to_numpy()
        z = np.zeros(num_features + 1)
        sqrt_n = np.zeros(num_features + 1)
        rng = np.random.default_rng(0)
        for _ in range(max(self.min_epochs, math.ceil(self.min_steps / len(labels)))):
            for i in rng.permutation(len(labels)):
                indices, values = vectors[i]
                old_z, old_sqrt_n = z[indices], sqrt_n[indices]
                weights = self._weights(old_z, old_sqrt_n)
                gradient = (_sigmoid(weights @ values) - labels[i]) * values
                sqrt_n[indices] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
                z[indices] = (
                    old_z + gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
                )
        return self._weights(z, sqrt_n)

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL weights.

        `z` holds the adjusted gradient sums and `sqrt_n` the square roots of the summed squared
        gradients.
        """
        soft_thresholded = z.clip(-self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + sqrt_n) / self.alpha + self.l2)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margin, -700)))
