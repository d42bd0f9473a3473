"""Collocations: frequent phrases whose words co-occur far more often than expected by chance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    split,
    struct,
    xxhash64,
)

from roadlens.operators.lookup import lookup_join
from roadlens.sources.scratch import pin

# Score of a phrase that is exactly as frequent as expected if its two parts were independent.
BASELINE_SCORE = 1000


def score_collocations(phrases: DataFrame, subsumption_percent: int = 100) -> DataFrame:
    """Score the phrases of two or more words in the output of a `PhraseCounter`.

    Each two-way split scores `BASELINE_SCORE * count * words / (left_count * right_count)`, rounded
    down in exact arithmetic, where `words` is the language's total word count. A phrase takes its
    lowest-scoring split, with ties going to the first. It is dropped if a longer phrase containing
    it has at least `subsumption_percent` percent of its count. Empty input returns no rows.
    """
    counts = phrases.select("lang", "phrase", "count")
    n_words = col("n_words")
    tokens = split("phrase", " ")
    candidates = phrases.select(*counts.columns, n_words).where(n_words >= 2)

    def subphrase(start: Column | int, length: Column) -> Column:
        return array_join(F.slice(tokens, lit(start), length), " ")

    superphrase_counts = (
        candidates.where(n_words > 2)
        .withColumn("length", explode(sequence(lit(2), n_words - 1)))
        .withColumn("first", explode(sequence(lit(1), n_words - col("length") + 1)))
        .groupBy("lang", subphrase(col("first"), col("length")).alias("phrase"))
        .agg(F.max("count").alias("longer"))
    )
    is_subsumed = 100 * _as_decimal("longer") >= subsumption_percent * _as_decimal(
        "count"
    )
    retained = candidates.join(superphrase_counts, ["lang", "phrase"], "left").where(
        ~is_subsumed.eqNullSafe(True)
    )

    split_pos = col("cut")
    sides = {
        "left_count": subphrase(1, split_pos),
        "right_count": subphrase(split_pos + 1, n_words - split_pos),
    }
    splits = pin(retained.withColumn("cut", explode(sequence(lit(1), n_words - 1))))
    with_counts = splits
    for count_col, side in sides.items():
        keyed_df, skew_df = (
            df.withColumn("side", side) for df in (with_counts, splits)
        )
        side_counts = counts.toDF("lang", "side", count_col)
        with_counts = lookup_join(
            keyed_df, side_counts, ["lang", "side"], "inner", skewed_like=skew_df
        )
    totals = phrases.where(n_words == 0).select("lang", col("count").alias("words"))
    with_counts = lookup_join(
        with_counts, totals, ["lang"], "inner", skewed_like=splits
    )

    numerator = BASELINE_SCORE * _as_decimal("count") * _as_decimal("words")
    score = call_function(
        "div", numerator, _as_decimal("left_count") * _as_decimal("right_count")
    )
    min_split = F.min(struct(score.alias("score"), split_pos, *sides)).alias("weakest")
    scored = with_counts.groupBy("lang", "phrase", "count", "words").agg(min_split)
    return scored.select("lang", "phrase", "count", "words", "weakest.*")


def get_top_collocations(scored: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` phrases per language with a `rank` by score, count, then phrase bytes."""
    order = [desc("score"), desc("count"), "phrase"]

    def take_top(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn("rank", rank.cast("long")).where(col("rank") <= top_n)

    # One language may hold most phrases, so rank within hash buckets first to avoid skew.
    num_buckets = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return take_top(
        take_top(scored, "lang", pmod(xxhash64("phrase"), num_buckets)), "lang"
    )


def _as_decimal(col_name: str) -> Column:
    return col(col_name).cast("decimal(38, 0)")
