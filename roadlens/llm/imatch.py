"""I-Match fingerprints that are robust to changes in a text's most and least frequent words.

Only terms with mid-range inverse document frequency (IDF) are used (Chowdhury et al., 2002). Each
of several random subsets of that lexicon yields one signature, so a changed term affects only some
signatures (Kolcz, Chowdhury and Alspector, 2004). A term is a lowercased run of letters and digits.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log,
    lower,
    lpad,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from roadlens.llm.corpus import filter_by_keys, quote_columns
from roadlens.operators.projection import with_expensive_columns
from roadlens.sources.scratch import pin

_SEPARATOR = "-"


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(5), max_idf: float = math.log(2000)
) -> DataFrame:
    """Return the hash, as `term`, of each term whose IDF is between `min_idf` and `max_idf`.

    IDF is ln(total rows / rows containing the term). Terms that occur in only one row are always
    excluded, which matters for small corpora.
    """
    doc_freqs = (
        docs.select(explode(_extract_terms()).alias("term"))
        .groupBy(_hash_term())
        .count()
    )
    idf = log(lit(docs.count()) / col("count"))
    return pin(
        doc_freqs.where(idf.between(min_idf, max_idf) & (col("count") > 1)).select(
            "term"
        )
    )


def compute_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    subsets: int = 16,
    subset_share: float = 0.125,
    min_terms: int = 2,
) -> DataFrame:
    """Return each document's `keys` and `fingerprint`, which has one hex signature per subset.

    A signature hashes the text's sorted, distinct terms that belong to the subset. If there are
    fewer than `min_terms`, it falls back to all the text's lexicon terms, then to all its terms.
    Whitespace, punctuation, case and word order therefore never affect the fingerprint of a text
    with terms. A text without terms matches only exact duplicates, and null is treated as empty.

    Texts are never truncated. Keys may be null, and rows with the same keys and terms are
    deduplicated. Other columns are ignored, and empty input produces empty output.

    No shuffle is needed if `docs` is partitioned by some of the `keys` and the lexicon is
    broadcast.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(*quote_columns(keys), coalesce("text", lit(""))).toDF(
        *key_aliases, "text"
    )
    term_hashes = sort_array(transform(_extract_terms(), lambda term: xxhash64(term)))
    fallback_hash = when(size("terms") > 0, xxhash64("terms")).otherwise(
        xxhash64("text")
    )
    doc_terms = with_expensive_columns(
        with_expensive_columns(texts, {"terms": term_hashes}), {"whole": fallback_hash}
    )
    # Add an empty sentinel term to every text and to the lexicon so the join drops no documents.
    sentinel = xxhash64(lit(""))
    doc_terms = doc_terms.withColumn("term", explode(array_append("terms", sentinel)))
    lexicon_with_sentinel = lexicon.union(docs.sparkSession.range(1).select(sentinel))
    matched_terms = (
        filter_by_keys(
            doc_terms.select(*key_aliases, "whole", "term"), lexicon_with_sentinel
        )
        .groupBy("whole", *key_aliases)
        .agg(collect_list("term").alias("terms"))
    )
    sorted_terms = sort_array(array_except("terms", array(sentinel)))
    hash_threshold = int(subset_share * 2**64) - 2**63 - 1

    def sample_terms(subset_index: Column) -> Column:
        return F.filter(
            "terms", lambda term: xxhash64(term, subset_index) <= hash_threshold
        )

    def compute_signature(subset_terms: Column, subset_index: Column) -> Column:
        candidates = (
            when(size(terms) >= min_terms, xxhash64(terms))
            for terms in (subset_terms, "terms")
        )
        selected_hash = coalesce(*candidates, "whole")
        return lpad(lower(F.hex(xxhash64(selected_hash, subset_index))), 16, "0")

    signatures = transform(
        transform(lit(list(range(subsets))), sample_terms), compute_signature
    )
    fingerprint = array_join(signatures, _SEPARATOR)
    sorted_terms_df = with_expensive_columns(matched_terms, {"terms": sorted_terms})
    return sorted_terms_df.select(*key_aliases, fingerprint).toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of signatures that match between two fingerprints, from 0 to 1."""
    matches = zip_with(
        split(left, _SEPARATOR), split(right, _SEPARATOR), lambda a, b: a == b
    )
    return size(array_remove(matches, False)) / size(matches)


def _extract_terms() -> Column:
    tokens = split(lower(coalesce("text", lit(""))), r"[^\p{L}\p{N}]+")
    return array_except(tokens, array(lit("")))


def _hash_term() -> Column:
    return xxhash64("term").alias("term")
