"""Exact deduplication using Structured Streaming with keyed state on disk.

Each file is hashed once, on arrival. For each digest, non-expiring RocksDB state stores the row
count and the ID and locator (file and row index) of the canonical row, which is the one to keep.
Another row with the same digest is only a candidate duplicate until both texts have been fetched
by locator and compared in full.

Text comparison is ASCII case-insensitive and treats null as an empty string.
"""

from __future__ import annotations

from collections.abc import Callable
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    ifnull,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from roadlens.llm.corpus import filter_by_keys, lower_ascii
from roadlens.operators.lookup import lookup_join
from roadlens.sources.paths import StoragePath
from roadlens.sources.scratch import new_scratch_path, pin, register_cleanup
from roadlens.streaming.sources import catch_up, stream_parquet

_CORPUS_SCHEMA = "doc_id long, text string"
_OCCURRENCE_SCHEMA = "digest binary, entry struct<doc_id: long, locator: struct<file: string, row: long>>"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore."
_STATE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Share one memory budget across an executor's partitions, and do not preallocate disk space.
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.allowFAllocate": "false",
    # Each update is a single batch, so unload the stores afterwards to free off-heap memory.
    "unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


class DigestIndex:
    """Deduplication state, stored in `folder`, for a Parquet file or an append-only directory.

    `folder` must be accessible to all executors. The corpus has `doc_id` and `text` columns, and
    its files must not change once processed. `digest` does not need to be collision-free.
    """

    def __init__(
        self,
        spark: SparkSession,
        corpus: str | PathLike[str],
        folder: str | PathLike[str] | None = None,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        """If `folder` is omitted, the state is stored in a temporary directory."""
        self._spark, self._digest = spark, digest
        self._corpus = StoragePath(spark, corpus)
        self._folder = StoragePath(spark, folder) if folder else _get_temp_dir(spark)

    def update(self) -> DigestIndex:
        """Ingest new files. Safe to retry after a crash, as each row is counted exactly once."""
        session = _clone_session_with_rocksdb(self._spark)
        log_path = str(self._folder / "sightings")
        occurrences = stream_parquet(session, self._corpus, _CORPUS_SCHEMA).select(
            self._digest(_normalise_text(col("text"))).cast("binary").alias("digest"),
            struct("doc_id", _row_locator()).alias("entry"),
        )
        log_writer = occurrences.writeStream.format("parquet").option("path", log_path)
        catch_up(
            log_writer.option("checkpointLocation", str(self._folder / "progress"))
        )

        state = (
            session.readStream.schema(_OCCURRENCE_SCHEMA)
            .parquet(log_path)
            .groupBy("digest")
            .agg(F.max("entry"), count("*"))
        )
        state_writer = state.writeStream.format("noop").outputMode("update")
        catch_up(state_writer.option("checkpointLocation", str(self._folder / "state")))
        return self

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator` per ingested row.

        Exactly one row is kept per group of equal texts: the one with the largest ID, where null
        sorts lowest. Ties go to the last row in file order.
        """
        occurrences = self._spark.read.schema(_OCCURRENCE_SCHEMA).parquet(
            str(self._folder / "sightings")
        )
        matched = lookup_join(
            occurrences, self._repeated_digests(occurrences), ["digest"]
        )
        collisions = self._false_hits(matched.where(col("keeper").isNotNull()))
        if not collisions.isEmpty():
            matched = _resolve_hash_collisions(matched, collisions)
        canonical = coalesce("keeper", "entry")
        return matched.select(
            "entry.doc_id",
            canonical["doc_id"].alias("keep_id"),
            coalesce("rows", lit(1)).alias("group_size"),
            (canonical["locator"] == col("entry.locator")).alias("kept"),
            "digest",
            "entry.locator",
        )

    def _repeated_digests(self, occurrences: DataFrame) -> DataFrame:
        if not (self._folder / "state" / "commits").glob("[0-9]*"):
            return occurrences.limit(0).selectExpr(
                "digest", "entry AS keeper", "0L AS rows"
            )
        raw_state = self._spark.read.format("statestore").load(
            str(self._folder / "state")
        )
        state = raw_state.select("key.*", "value.*").toDF("digest", "keeper", "rows")
        return pin(state.where(col("rows") > 1))

    def _false_hits(self, candidates: DataFrame) -> DataFrame:
        """Return candidates whose text differs from the canonical row's, with `text` normalised."""
        candidates = pin(candidates.withColumn("locator", col("entry.locator")))
        corpus_df = self._spark.read.schema(_CORPUS_SCHEMA).parquet(str(self._corpus))
        texts = _filter_by_locator(
            corpus_df.select(ifnull("text", lit("")).alias("text"), _row_locator()),
            candidates,
        )
        missing_error = raise_error(
            concat(lit("no longer in the corpus: "), "locator.file")
        )
        with_text = candidates.join(texts, "locator", "left").withColumn(
            "text", coalesce("text", missing_error)
        )
        with_text = pin(with_text)

        is_canonical = col("locator") == col("keeper.locator")
        canonical_df = with_text.where(is_canonical).select(
            "digest", col("text").alias("kept")
        )
        text = col("text")
        canonical_text = col("kept")
        return pin(
            lookup_join(
                with_text.where(~is_canonical), canonical_df, ["digest"], "inner"
            )
            .where(
                (text != canonical_text)
                & (_normalise_text(text) != _normalise_text(canonical_text))
            )
            .select("digest", "entry", _normalise_text(text).alias("text"))
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` by text, keeping all columns of the rows that `verdicts` marks as kept."""
    spark = docs.sparkSession
    aliases = {
        name: f"other_{i}" for i, name in enumerate(docs.columns) if name != "text"
    }
    staged_cols = [aliases.get(name, name) for name in docs.columns]
    # Stage to Parquet because locators refer to files and `docs` may be an arbitrary query.
    staging_path = str(_get_temp_dir(spark) / "corpus")
    staged = docs.toDF(*staged_cols).withColumn(
        "doc_id", col(aliases["doc_id"]).cast("long")
    )
    staged.write.parquet(staging_path)

    duplicates = (
        DigestIndex(spark, staging_path).update().verdicts().where(~col("kept"))
    )
    corpus_df = (
        spark.read.schema(staged.schema)
        .parquet(staging_path)
        .select(*staged_cols, _row_locator())
    )
    deduplicated = corpus_df.join(
        pin(duplicates.select("locator")), "locator", "left_anti"
    )
    return deduplicated.select(*staged_cols).toDF(*docs.columns)


def _resolve_hash_collisions(matched: DataFrame, collisions: DataFrame) -> DataFrame:
    """Remove colliding rows from their digest's group and regroup them by full text."""
    text_groups = collisions.groupBy("text").agg(
        F.max("entry").alias("own_keeper"), count("*").alias("own_rows")
    )
    regrouped = lookup_join(collisions, text_groups, ["text"]).select(
        "entry.locator", "own_keeper", "own_rows"
    )
    collision_counts = collisions.groupBy("digest").agg(count("*").alias("leavers"))
    return (
        lookup_join(matched, collision_counts, ["digest"])
        .join(regrouped, col("entry.locator") == col("locator"), "left")
        .withColumn("keeper", coalesce("own_keeper", "keeper"))
        .withColumn("rows", coalesce("own_rows", col("rows") - zeroifnull("leavers")))
    )


def _filter_by_locator(df: DataFrame, locators: DataFrame) -> DataFrame:
    """Filter `df` to the given `locators` by hash. Rare collisions may let extra rows through."""
    locator_hash = xxhash64("locator").alias("short")
    return filter_by_keys(
        df.select("*", locator_hash), locators.select(locator_hash)
    ).drop("short")


def _normalise_text(text: Column) -> Column:
    return lower_ascii(coalesce(text, lit("")))


def _row_locator() -> Column:
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    return struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _get_temp_dir(spark: SparkSession) -> StoragePath:
    temp_dir = new_scratch_path(spark, "dedup")
    temp_dir.make_folder()
    register_cleanup(temp_dir)
    return temp_dir


def _clone_session_with_rocksdb(spark: SparkSession) -> SparkSession:
    """Clone the session with RocksDB enabled so the caller's other streams keep their state store."""
    session = spark.newSession()
    overrides = {
        _STATE_STORE_PREFIX + name: value for name, value in _STATE_SETTINGS.items()
    }
    for name, value in (spark.conf.getAll | overrides).items():
        if name in overrides or spark.conf.isModifiable(name):
            session.conf.set(name, value)
    return session
