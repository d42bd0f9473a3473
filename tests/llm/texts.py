"""Synthetic test texts and a reference word tokenizer."""

import re
from collections.abc import Iterable
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ÉTÉ Été\u00a0İß ΣΑΣ",
    "été été\u00a0İß σας",
    "nul\x00 nul \x1c 😀 \u2003 末尾\n",
    "x" * 70_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row size key term score label digest locator set_id component_id version rank taken ids host"
    " path runs _metadata other_0 a.b"
).split()

_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def random_text(rng: Random, length: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def corpus(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with internal names."""
    docs_df = spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_ddl}"
    ).coalesce(3)
    return docs_df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )
