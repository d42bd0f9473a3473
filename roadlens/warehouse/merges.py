"""Dimension upserts that preserve the surrogate keys referenced by the fact tables.

Rows are never deleted, and merging a batch is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from roadlens.operators.ranking import with_row_numbers
from roadlens.sources.scratch import pin
from roadlens.warehouse import dimensions


def extend_dates(known: DataFrame, deliveries: DataFrame) -> DataFrame:
    return upsert(
        known, dimensions.get_distinct_dates(deliveries), ["fecha"], ["fecha"]
    )


def extend_detectors(known: DataFrame, variants: DataFrame) -> DataFrame:
    return upsert(
        known, dimensions.deduplicate_detectors(variants), ["codigo"], ["codigo"]
    )


def extend_locations(known: DataFrame, places: DataFrame) -> DataFrame:
    """Upsert locations. `places` must be cumulative: concatenated descriptions cannot be split."""
    locations = dimensions.aggregate_locations(places)
    return upsert(known, locations, ["latitud", "longitud"], dimensions.LOCATION_ORDER)


def upsert(
    known: DataFrame,
    batch: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Upsert `batch` into `known`, assigning the next ids to new keys in `order_by` order.

    Both sides must have one row per key. Key comparison is null-safe.
    """
    join_key = struct(*key_columns).alias("key")
    attributes = struct(*batch.columns)
    merged = pin(
        known.select(join_key, "id", attributes.alias("old"))
        .join(batch.select(join_key, attributes.alias("new")), "key", "full")
        .select("id", coalesce("new", "old").alias("row"))
        .select("id", "row.*")
    )
    next_id = known.agg(coalesce(F.max("id"), lit(0)) + 1).scalar()
    inserted = with_row_numbers(merged.where(isnull("id")), order_by, start=next_id)
    return merged.dropna(subset="id").unionByName(inserted).select(*known.columns)


def has_changed_ids(
    known: DataFrame, rebuilt: DataFrame, key_columns: Sequence[str]
) -> bool:
    """Return whether any key present in both versions of a dimension has a different id in each."""
    join_key = struct(*key_columns).alias("key")
    joined = known.select(join_key, col("id").alias("known_id")).join(
        rebuilt.select(join_key, "id"), "key"
    )
    return not joined.where("id != known_id").isEmpty()


def with_merge_action(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of a merged dimension as `inserted`, `updated` or `unchanged`."""
    row_struct = struct(*after.columns)
    action = (
        when(isnull("earlier"), "inserted")
        .when(col("earlier") == row_struct, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(before.select("id", row_struct.alias("earlier")), "id", "left")
    return joined.select(*after.columns, action.alias("action"))
