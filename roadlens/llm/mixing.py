"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Blocks are allocated to sources in proportion to their targets, then to each source's shards in
proportion to their sizes, both by the highest-quotient method. Each shard concatenates its
documents in a seeded order to form a ring and reads its quota of blocks from a seeded start block,
wrapping around as needed. No word in a shard is repeated until every word has been sampled once.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    arrow_udf,
    bround,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from roadlens.llm import words
from roadlens.llm.apportion import (
    compute_capped_share,
    allocate_sainte_lague,
    with_seats,
)
from roadlens.llm.corpus import quote_columns
from roadlens.operators.lookup import lookup_join
from roadlens.operators.ranking import with_row_numbers
from roadlens.sources.scratch import pin

# Capped because a single task receives one row for every shard of a source.
_MAX_SHARDS = 2**16
_SHARD_KEYS = ["source_no", "shard"]
_QUOTA_SCHEMA = "source_no long, shard long, ring long, quota long"
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"

Source = str | None
# Maps a source's name and index to its weight. Indices start at 0, in code point order, nulls last.
Weighting = Callable[[Column, Column], Column]


def cyclic_weights(*pattern: float) -> Weighting:
    weights = list(map(float, pattern))
    return lambda _, source_no: get(
        lit(weights), (source_no % len(weights)).cast("int")
    )


def explicit_weights(weights: Mapping[Source, float]) -> Weighting:
    names = [name for name in weights if name is not None]

    def get_weight(name: Column, _: Column) -> Column:
        values = lit([float(weights[name]) for name in names]).cast("array<double>")
        by_name = map_from_arrays(lit(names).cast("array<string>"), values)
        return when(name.isNull(), weights.get(None)).otherwise(
            try_element_at(by_name, name)
        )

    return get_weight


@dataclass(frozen=True)
class Mixture:
    """Split `budget` times the corpus word count among sources in proportion to their `weights`.

    Any number of sources is supported, and sources without a weight are not sampled. Each source is
    capped at `max_repeats` times its own word count, with the shortfall redistributed to the
    others. Blocks have `block_words` words; a source's last block is truncated or extended to meet
    its target exactly. Shards have about `shard_words` words, but a source is limited to 65,536
    shards, so very large sources have larger shards.
    """

    weights: Mapping[Source, float] | Weighting
    budget: float = 1.0
    max_repeats: int = 3
    block_words: int = 512
    shard_words: int = 2**16
    seed: int = 0

    def plan(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `size` in words, `source_size`, `target` and words `taken`.

        Blocks split at most two documents per shard; for all others `taken` is a multiple of
        `size`. A null source is treated as its own source, and null text has zero words. Every row
        counts as a document, including duplicates and rows without an id. The result is
        deterministic. Texts are never truncated, other columns are ignored, and empty input gives
        empty output.
        """
        sizes_df = self._sized(docs_df)
        plan_df = self._planned(sizes_df, self._sources(sizes_df))
        return plan_df.select("doc_id", "size", "source_size", "target", "taken")

    def sample(self, docs_df: DataFrame) -> DataFrame:
        """Sample whole documents, repeating each row `taken / size` times, rounded to nearest.

        Copies are spread evenly across rows with the same id, text and source. The plan is computed
        without the text column; full rows are then joined to a small per-shard lookup of steps.
        """
        sizes_df = self._sized(docs_df)
        sources_df = self._sources(sizes_df)
        steps_df = pin(_steps(self._planned(sizes_df, sources_df)))
        row = struct(*quote_columns(docs_df.columns)).alias("row")
        full_df = docs_df.where(col("text").rlike(_WORD_CHAR_PATTERN)).select(
            row, *self._place()
        )
        wide_df, narrow_df = (
            _assign_shards(df, sources_df, sizes_df) for df in (full_df, sizes_df)
        )
        prior_steps = F.filter("steps", lambda step: step["draw"] <= col("draw"))
        joined_df = lookup_join(
            wide_df, steps_df, _SHARD_KEYS, "inner", skewed_like=narrow_df
        ).select("row", *_SHARD_KEYS, array_max(prior_steps).alias("step"))
        sampled_df = joined_df.select(inline(array_repeat("row", col("step.copies"))))
        if steps_df.where(array_max("steps.spare") > 0).isEmpty():
            return sampled_df
        window = Window.partitionBy(*_SHARD_KEYS, "step.draw").orderBy(
            col("row").cast("string")
        )
        ties_df = joined_df.where("step.spare > 0").withColumn(
            "turn", row_number().over(window)
        )
        return sampled_df.union(ties_df.where("turn <= step.spare").select("row.*"))

    def _place(self) -> list[Column]:
        """Return `source`, as a struct for null-safe joins, and the seeded sort key `draw`."""
        return [
            struct(col("source").cast("string").alias("name")).alias("source"),
            xxhash64(lit(self.seed), "doc_id", "text").alias("draw"),
        ]

    def _sized(self, docs_df: DataFrame) -> DataFrame:
        size = arrow_udf(words.count_words, "long")("text").alias("size")
        return pin(docs_df.select("doc_id", size, *self._place()))

    def _sources(self, sizes_df: DataFrame) -> DataFrame:
        """Compute `source_no`, `source_size`, `target`, `blocks` and `shards` per `source`."""
        size = col("source_size")
        name = col("source.name")
        totals_df = pin(
            sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        indexed_df = with_row_numbers(
            totals_df, [name.asc_nulls_last()], "source_no", start=0
        )
        weight_fn = (
            self.weights if callable(self.weights) else explicit_weights(self.weights)
        )
        weight = weight_fn(name, col("source_no")).cast("double")
        cap = self.max_repeats * size

        total_words, capacity = indexed_df.agg(
            F.sum(size), F.sum(when(weight > 0, cap))
        ).first()
        word_budget = self.budget * (total_words or 0)
        targets_df = indexed_df.withColumn(
            "target", compute_capped_share(indexed_df, word_budget, weight, cap)
        )
        num_blocks = round(min(word_budget, capacity or 0) / self.block_words)
        allocated_df = with_seats(targets_df, "source_no", "target", num_blocks)
        num_shards = least(floor(size / self.shard_words) + 1, lit(_MAX_SHARDS))
        return pin(
            allocated_df.withColumnRenamed("seats", "blocks").withColumn(
                "shards", num_shards
            )
        )

    def _planned(self, sizes_df: DataFrame, sources_df: DataFrame) -> DataFrame:
        sharded_df = _assign_shards(sizes_df, sources_df, sizes_df)
        block_size = self.block_words
        multi_shard_df = (
            sharded_df.where("shards > 1")
            .groupBy(*_SHARD_KEYS, "blocks", "target")
            .agg(F.sum("size").alias("ring"))
            .groupBy("source_no")
            .applyInArrow(lambda shards: self._shard_quotas(shards), _QUOTA_SCHEMA)
        )
        single_shard_df = sources_df.where("shards = 1").select(
            "source_no", lit(0), "source_size", bround("target").cast("long")
        )
        shard_window = Window.partitionBy(*_SHARD_KEYS).orderBy("draw", "doc_id")
        running_window = shard_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        offsets_df = sharded_df.withColumn("end", F.sum("size").over(running_window))

        size = col("size")
        ring_size = greatest("ring", lit(1))
        shard_hash = xxhash64(lit(self.seed), "source.name", "shard")
        quota_start = pmod(shard_hash, ceil(ring_size / block_size)) * block_size
        quota_end = quota_start + col("quota")

        def count_words_before(position: Column) -> Column:
            """Count the document's words before `position`, once for each pass over the ring."""
            offset_in_doc = position % ring_size - (col("end") - size)
            full_passes = call_function("div", position, ring_size)
            return full_passes * size + least(greatest(offset_in_doc, lit(0)), size)

        quotas_df = offsets_df.join(multi_shard_df.union(single_shard_df), _SHARD_KEYS)
        return quotas_df.withColumn(
            "taken", count_words_before(quota_end) - count_words_before(quota_start)
        )

    def _shard_quotas(self, shards: pa.Table) -> pa.Table:
        """Compute word quotas for one source's shards: whole blocks, adjusted to hit the target."""
        shards = shards.sort_by("shard")
        shard_sizes = shards["ring"].to_pylist()
        limits = [self.max_repeats * size for size in shard_sizes]
        blocks = allocate_sainte_lague(shard_sizes, shards["blocks"][0].as_py())
        quotas = [
            min(n * self.block_words, limit)
            for n, limit in zip(blocks, limits, strict=True)
        ]
        shortfall = round(shards["target"][0].as_py()) - sum(quotas)
        for n in reversed(range(len(quotas))):
            adjustment = max(-quotas[n], min(shortfall, limits[n] - quotas[n]))
            quotas[n], shortfall = quotas[n] + adjustment, shortfall - adjustment
        result = shards.drop_columns(["blocks", "target"])
        return result.append_column("quota", pa.array(quotas, pa.int64()))


def _assign_shards(
    df: DataFrame, sources_df: DataFrame, skewed_like: DataFrame
) -> DataFrame:
    joined_df = lookup_join(
        df, sources_df, ["source"], "inner", skewed_like=skewed_like
    )
    return joined_df.withColumn("shard", pmod("draw", "shards"))


def _steps(plan_df: DataFrame) -> DataFrame:
    """Return each shard's `steps`: the `draw` values at which the number of `copies` changes.

    The count only changes at the two quota boundaries, so a shard has at most five steps. If a
    boundary falls among rows with the same draw, `spare` of those rows get one extra copy.
    """
    draws_df = (
        plan_df.where("size > 0")
        .groupBy(*_SHARD_KEYS, "draw")
        .agg(
            expr("sum((2 * taken + size) DIV (2 * size)) AS total"),
            count("*").alias("n"),
        )
    )
    share = expr("struct(int(total DIV n) AS copies, total % n AS spare)")
    prev_share = lag(share).over(Window.partitionBy(*_SHARD_KEYS).orderBy("draw"))
    shares_df = draws_df.withColumns({"share": share, "earlier": prev_share})
    step = struct("draw", "share.copies", "share.spare")
    by_shard = shares_df.where("share IS DISTINCT FROM earlier").groupBy(*_SHARD_KEYS)
    return by_shard.agg(collect_list(step).alias("steps"))
