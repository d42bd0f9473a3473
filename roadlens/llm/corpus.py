"""Corpus table schemas, and Spark expressions and joins shared by several operators."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    zeroifnull,
)

from roadlens.operators.lookup import lookup_join
from roadlens.schemas import Table
from roadlens.sources.scratch import dropping_shuffles, pin
from roadlens.sources.task_size import cap_size_setting

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
BLOCKED_DOMAINS = Table("blocked_domains", {"domain": "string"})
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

# A hash table of this many 64-bit keys takes about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000
_BATCH_BYTES = 2**21


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, `text` (with null replaced by an empty string) and `extra_cols`."""
    text = coalesce("text", lit("")).alias("text")
    return docs.select(col("doc_id").cast("long"), text, *extra_cols)


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]


def compute_num_partitions(df: DataFrame, total_size: int, partition_size: int) -> int:
    """Return a partition count for the target size, no lower than the shuffle partition count."""
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        total_size // partition_size,
    )


def pin_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a step with a corpus-sized shuffle and immediately free its shuffle files."""
    with dropping_shuffles(df.sparkSession):
        return pin(df)


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches that this session sends to Python workers to about 2 MB.

    A task holds several off-heap copies of a batch, and Spark allows batches of up to 64 MB.
    The setting is not restored because it is only read at execution time. Rows are never split.
    """
    cap_size_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    # `translate` is much slower, so use `lower` for pure ASCII text, where the two are equivalent.
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document hashes to `fold` out of `num_folds`. A null ID is in no fold."""
    doc_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return doc_fold.eqNullSafe(fold)


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Semi-join `df` to `keys`, a single column of 64-bit values, or anti-join with `left_anti`.

    Text is expensive to shuffle, so the keys are counted and broadcast if there are at most
    `MAX_BROADCAST_KEYS`, regardless of the session's broadcast threshold. Larger key sets use a
    shuffle join with hot keys salted.
    """
    keys = pin(keys)
    if keys.count() <= MAX_BROADCAST_KEYS:
        return df.join(broadcast(keys), keys.columns, how).select(
            *quote_columns(df.columns)
        )
    packed_df = df.select(*keys.columns, struct("*").alias("row"))
    return lookup_join(packed_df, keys, keys.columns, how).select("row.*")


def quote_columns(names: Sequence[str]) -> list[str]:
    """Quote column names so that Spark resolves them even if they contain dots or backticks."""
    return ["`" + name.replace("`", "``") + "`" for name in names]
