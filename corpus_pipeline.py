"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All but the
last return rows of `docs` with their columns and text unchanged. Handling of nulls, empty text and
duplicate rows is documented on the operator each stage calls; empty input yields empty output.
Stages that send text to Python workers lower the session's Arrow batch size and do not restore it.
"""

from pyspark.sql import DataFrame, SparkSession

from roadlens.llm import jobs
from roadlens.llm.corpus import DOCUMENTS, use_small_batches
from roadlens.llm.exact_dedup import drop_exact_duplicates
from roadlens.llm.jaccard import JaccardJoin
from roadlens.llm.pieces import PieceTokenizer
from roadlens.llm.quality import filter_by_quality
from roadlens.sources.inputs import read_input
from roadlens.sources.scratch import scratch_scope
from roadlens.sources.store import TableStore


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `sf_dir`."""
    use_small_batches(spark)
    return filter_by_quality(
        docs, jobs.quality_classifier(spark, sf_dir), jobs.MIN_QUALITY
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Documents with no words are all kept."""
    use_small_batches(spark)
    return JaccardJoin().keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights, dropping empty ones."""
    use_small_batches(spark)
    return jobs.MIXTURE.sample(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids and verify that they decode to its text."""
    use_small_batches(spark)
    return PieceTokenizer(spark).tokenize(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    docs = read_input(spark, sf_dir, DOCUMENTS)
    output_root = TableStore(spark).root
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(str(output_root / name))
        docs = spark.read.parquet(str(output_root / name))
    return docs
