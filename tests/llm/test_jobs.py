"""Test jobs against their SQL specifications, where available, and the pipeline end to end."""

from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from roadlens.llm import jobs
from roadlens.sources.scratch import pin
from tests.llm.texts import EDGE_CASE_TEXTS, corpus, apply_random_edits
from tests.support import SqlSpecRunner, as_tuples, assert_same_rows


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_groups, jobs.url_verdicts, jobs.exact_copies]
)
def test_job_matches_sql_spec(spark, sample_dir, job):
    assert_same_rows(job(spark, sample_dir), SqlSpecRunner(sample_dir)[job.__name__])


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    documents, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    high_quality_df = documents.join(labels, "doc_id").where(
        "quality = 1 AND n_chars BETWEEN 2000 AND 2400"
    )
    a, b, c = sorted({row.text for row in high_quality_df.collect()})[::5][:3]
    # Derive exact duplicates, near-duplicates and low-quality text from three high-quality texts.
    texts = [a, a, b, apply_random_edits(Random(9), b, 2), c, c.replace(" ", "$$$ ")]
    rows = [(n, text, "s") for n, text in enumerate(texts)] + [
        (2, b, "s"),
        (None, a, None),
    ]
    rows += [(n, text, "s") for n, text in enumerate(EDGE_CASE_TEXTS, start=100)]
    docs = corpus(spark, rows, ", source string")

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs, docs = docs, pin(stage(spark, docs, sample_dir))
        assert docs.columns == input_docs.columns or name == "sentencepiece"
        ids_by_stage[name] = [
            n for (n,) in as_tuples(docs.select("doc_id")) if n is None or n < 100
        ]
    assert ids_by_stage == {
        "quality_classifier": [None, 0, 1, 2, 2, 3, 4],
        "exact_dedup": [1, 2, 3, 4],
        "jaccard_join": [1, 2, 4],
        "source_mixing": [1, 2, 4],
        "sentencepiece": [1, 2, 4],
    }
    assert docs.where("NOT round_trip").isEmpty()


def test_pipeline_runs_on_populated_and_empty_tables(spark, tiny_dir, tmp_path):
    tokens = corpus_pipeline.run(spark, tiny_dir)
    assert not tokens.isEmpty() and tokens.where("NOT round_trip").isEmpty()
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{tiny_dir}/{name}")[:0], tmp_path / name)
    empty_result = corpus_pipeline.run(spark, str(tmp_path))
    assert empty_result.isEmpty() and empty_result.columns == tokens.columns


@pytest.mark.parametrize(
    "job", [jobs.repeated_passages, jobs.piece_ids, jobs.source_mix]
)
def test_job_returns_one_row_per_document(spark, tiny_dir, job):
    ids = pq.read_table(f"{tiny_dir}/documents.parquet", columns=["doc_id"])
    assert_same_rows(job(spark, tiny_dir).toArrow().select(["doc_id"]), ids)
