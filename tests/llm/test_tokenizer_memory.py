"""Check that tokenizer task memory does not grow with corpus size. All texts are synthetic."""

import os
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, repeat
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from roadlens.llm import pieces


@pytest.fixture(scope="module")
def model():
    path = Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    return SentencePieceProcessor(model_file=str(path))


def test_memory_stays_bounded_with_many_distinct_words(model):
    encoder = pieces._Encoder(model)
    texts = [" ".join(map(str, range(n, n + 1000))) for n in range(0, 130_000, 1000)]
    tracemalloc.start()
    try:
        for text in texts:
            encoder._encode(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 12 * 2**20


def test_cache_collisions_and_oversized_words_preserve_token_ids(model, monkeypatch):
    monkeypatch.setattr(pieces, "_SLOTS", 2)
    monkeypatch.setattr(pieces, "_MEMORY", 0)
    words = [
        letter * n for letter in "a梦\x00" for n in (*range(1, 50), *range(50, 0, -1))
    ]
    text = " ".join(word for word in words for _ in range(2))
    assert pieces._Encoder(model)(pa.array([text])).to_pylist() == [model.encode(text)]


def test_long_texts_reach_python_untruncated_in_small_arrow_batches(spark):
    session = spark.newSession()
    text_col = repeat(lit("road "), 20_000).alias("text")
    docs_df = session.range(100, numPartitions=1).select(
        col("id").alias("doc_id"), text_col
    )
    corpus_pipeline.tokenize(session, docs_df, "")

    def measure_batches(batches):
        return (pa.record_batch({"size": [batch["text"].nbytes]}) for batch in batches)

    batch_sizes = [
        size for (size,) in docs_df.mapInArrow(measure_batches, "size long").collect()
    ]
    assert sum(batch_sizes) >= 100 * 100_000 and max(batch_sizes) < 3 * 2**20
