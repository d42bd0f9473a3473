"""Jobs that run the corpus operators with production settings on a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    length,
    lit,
    lower,
    sha2,
    size,
    struct,
)

from roadlens.errors import MissingInputError
from roadlens.llm import imatch, url_filter
from roadlens.llm.collocations import score_collocations, get_top_collocations
from roadlens.llm.corpus import (
    BLOCKED_DOMAINS,
    CONVERSATIONS,
    DOCUMENTS,
    LABELS,
    PAGES,
    in_fold,
)
from roadlens.llm.exact_dedup import DigestIndex
from roadlens.llm.jaccard import JaccardJoin
from roadlens.llm.linear import TextClassifier
from roadlens.llm.maximal_repeats import RepeatFinder
from roadlens.llm.mixing import Mixture, cyclic_weights
from roadlens.llm.phrases import PhraseCounter
from roadlens.llm.pieces import PieceTokenizer
from roadlens.llm.prefix_trie import PrefixTrie
from roadlens.llm.quality import fit_quality
from roadlens.llm.repeats import remove_repeats
from roadlens.llm.suffix_tree import fit_suffix_tree
from roadlens.llm.toxicity import fit_toxicity
from roadlens.sources.inputs import input_path, read_input

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5
# Wrapping lines at this many words ensures any repeat of over 50 words contains a removable run.
WRAP_WORDS = 13
COLLOCATIONS_PER_LANGUAGE = 2000
MIXTURE = Mixture(cyclic_weights(5, 2, 1))
URL_RULES = (
    ("org", "/", url_filter.ALLOW),
    ("example.org", "/es/", url_filter.BLOCK),
    ("example.org", "/en/1", url_filter.BLOCK),
    ("com", "/fr/", url_filter.ALLOW),
    ("com", "/de/", url_filter.BLOCK),
)

# Holdout fold for each model, as (fold index, number of folds).
_LANGUAGE_FOLD = (2, 7)
_TOXICITY_FOLD = (0, 5)
_QUALITY_FOLD = (2, 4)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by five-word shingle Jaccard similarity of at least 0.8."""
    return JaccardJoin().components(read_input(spark, data_dir, DOCUMENTS))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a language model trained on six of seven folds."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    held_out = in_fold(*_LANGUAGE_FOLD)
    model = fit_suffix_tree(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to `blocked_domains`.

    If that table is missing, hosts whose names contain a spam keyword are blocked instead.
    """
    pages = read_input(spark, data_dir, PAGES)
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(inline(rule_structs)).toDF("host", "path", "verdict")
    try:
        blocklist = read_input(spark, data_dir, BLOCKED_DOMAINS)
    except MissingInputError:
        blocklist = url_filter.find_hosts_by_keyword(pages)
    return url_filter.classify_urls(pages, rules, blocklist)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an I-Match fingerprint for each document. Small edits change only part of it."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    return imatch.compute_fingerprints(docs, imatch.build_lexicon(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report their locations."""
    return remove_repeats(read_input(spark, data_dir, DOCUMENTS), max_words=WRAP_WORDS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text for toxicity with a classifier trained on four of five label folds."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    held_out = in_fold(*_TOXICITY_FOLD)
    classifier = fit_toxicity(
        docs, _read_labels(spark, data_dir, "toxic").where(~held_out)
    )
    return _classify_documents(docs, classifier, held_out, MIN_TOXICITY)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and check that it round-trips."""
    return PieceTokenizer(spark).tokenize(read_input(spark, data_dir, DOCUMENTS))


def exact_copies(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Mark which exact duplicate to keep. With `state_dir`, later runs hash only new files."""
    index = DigestIndex(spark, str(input_path(spark, data_dir, DOCUMENTS)), state_dir)
    text_sha256 = lower(F.hex("digest")).alias("text_sha256")
    return (
        index.update()
        .verdicts()
        .select("doc_id", "keep_id", "group_size", "kept", text_sha256)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return MIXTURE.plan(read_input(spark, data_dir, DOCUMENTS))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text for quality with a classifier trained on three of four label folds."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    held_out = in_fold(*_QUALITY_FOLD)
    return _classify_documents(
        docs, quality_classifier(spark, data_dir), held_out, MIN_QUALITY
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring found in an earlier document and summarise what remains."""
    return (
        RepeatFinder()
        .remove(read_input(spark, data_dir, DOCUMENTS))
        .select(
            "doc_id",
            "n_bytes",
            (col("n_bytes") - length("kept")).alias("n_removed"),
            size("spans").cast("long").alias("n_spans"),
            sha2("kept", 256).alias("kept_sha256"),
        )
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the conversation prefix trie, with the savings from caching each."""
    return PrefixTrie.of(read_input(spark, data_dir, CONVERSATIONS)).nodes


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top collocations for each language.

    `a` is the phrase count, `l` and `r` are the counts of its left and right parts at the weakest
    split, and `n` is the total word count.
    """
    phrases = PhraseCounter().count(read_input(spark, data_dir, DOCUMENTS))
    return get_top_collocations(
        score_collocations(phrases), COLLOCATIONS_PER_LANGUAGE
    ).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "words AS n",
        "score",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> TextClassifier:
    labels = _read_labels(spark, data_dir, "quality").where(~in_fold(*_QUALITY_FOLD))
    return fit_quality(read_input(spark, data_dir, DOCUMENTS), labels)


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_input(spark, data_dir, LABELS).select(
        "doc_id", col(label_col).alias("label")
    )


def _classify_documents(
    docs: DataFrame, classifier: TextClassifier, held_out: Column, threshold: float
) -> DataFrame:
    score = classifier.probability().alias("score")
    scored = docs.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
