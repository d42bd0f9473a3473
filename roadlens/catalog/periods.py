"""Date coverage of datasets, and overlap checks to find which in a config can be analysed together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    count,
    greatest,
    least,
    lit,
    make_date,
    size,
    struct,
    when,
)

from roadlens.functions.file_names import extract_years, extract_abbreviated_month_dates
from roadlens.functions.temporal import format_year_month
from roadlens.operators.intervals import find_overlapping_pairs
from roadlens.operators.lookup import fan_out_join, lookup_join
from roadlens.sources.scratch import pin

_PERIOD_COLUMNS = ["dataset_key", "period_start", "period_end"]
_PAIR_COLUMNS = ["dataset_a", "dataset_b"]


def parse_resource_periods(resources: DataFrame) -> DataFrame:
    """Parse a date range from each distinct resource name, dropping names without a date.

    With one or two abbreviated months, as in `ene-2022 a mar-2022`, the bounds are the first days of
    those months. Otherwise the range covers whole years, from the earliest in the name to the latest.
    """
    name, months = col("name"), col("months")
    first_year = array_min("years")
    last_year = array_max("years")
    month_bounds = array(array_min(months), array_max(months))
    year_bounds = array(
        make_date(first_year, lit(1), lit(1)), make_date(last_year, lit(12), lit(31))
    )
    bounds = when(size(months).between(1, 2), month_bounds).when(
        first_year > 0, year_bounds
    )
    periods = (
        resources.select("dataset_key", "name")
        .distinct()
        .withColumns(
            {
                "months": extract_abbreviated_month_dates(name),
                "years": extract_years(name),
            }
        )
        .withColumn("bounds", bounds)
        .selectExpr(
            "dataset_key",
            "name",
            "bounds[0] AS period_start",
            "bounds[1] AS period_end",
        )
    )
    # Materialize first: every caller reads this twice, and filter pushdown would re-parse each name.
    return pin(periods).dropna(subset="period_start")


def summarize_coverage(periods: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return each dataset with its count of dated resources and the first and last day they cover."""
    coverage = periods.groupBy("dataset_key").agg(
        count("*").alias("dated_resources"),
        F.min("period_start").alias("first_day"),
        F.max("period_end").alias("last_day"),
    )
    return datasets.join(coverage, "dataset_key", "left").fillna(0, "dated_resources")


def find_resource_overlaps(periods: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return overlapping resource pairs from different datasets in a config, with the overlap range."""
    pairs = pin(_find_period_overlaps(periods, datasets))
    for side in ("a", "b"):
        key = f"period_{side}"
        names = periods.select(
            struct(*_PERIOD_COLUMNS).alias(key), col("name").alias(f"name_{side}")
        )
        pairs = fan_out_join(pairs, names, [key])
    return pairs.select(
        *_PAIR_COLUMNS, "name_a", "name_b", "overlap_start", "overlap_end"
    )


def count_overlaps_by_month_range(periods: DataFrame, datasets: DataFrame) -> DataFrame:
    """Count `find_resource_overlaps` rows per dataset pair and month range without generating them."""
    months = (
        format_year_month(f"overlap_{bound}").alias(f"{bound}_month")
        for bound in ("start", "end")
    )
    grouped = _find_period_overlaps(periods, datasets).groupBy(*_PAIR_COLUMNS, *months)
    return grouped.agg(F.sum("resource_pairs").alias("resource_pairs"))


def compare_datasets(periods: DataFrame, datasets: DataFrame) -> DataFrame:
    """Check each pair of dated datasets in a config for overlapping resources or overall date spans."""
    spans = summarize_coverage(periods, datasets).dropna(subset="first_day")

    def select_spans(suffix: str) -> DataFrame:
        selected = spans.select("config_id", "dataset_key", "first_day", "last_day")
        return selected.toDF(
            "config_id", f"dataset_{suffix}", f"first_{suffix}", f"last_{suffix}"
        )

    overlaps_by_pair = _find_period_overlaps(periods, datasets).groupBy(*_PAIR_COLUMNS)
    overlap_counts = overlaps_by_pair.agg(
        F.sum("resource_pairs").alias("overlapping_pairs")
    )
    start = greatest("first_a", "first_b")
    end = least("last_a", "last_b")
    resources_overlap = col("overlapping_pairs") > 0
    only_spans_overlap = ~resources_overlap & (start <= end)
    verdict = when(resources_overlap, "resources_overlap").when(
        only_spans_overlap, "spans_meet"
    )
    # The output has a row for every dataset pair, so the self-join cannot be pruned.
    return (
        fan_out_join(select_spans("a"), select_spans("b"), ["config_id"])
        .where("dataset_a < dataset_b")
        .join(overlap_counts, _PAIR_COLUMNS, "left")
        .fillna(0, "overlapping_pairs")
        .select(
            "config_id",
            *_PAIR_COLUMNS,
            "overlapping_pairs",
            verdict.otherwise("disjoint").alias("verdict"),
            when(only_spans_overlap, format_year_month(start)).alias("meet_start"),
            when(only_spans_overlap, format_year_month(end)).alias("meet_end"),
        )
    )


def _find_period_overlaps(periods: DataFrame, datasets: DataFrame) -> DataFrame:
    """Find overlaps between distinct periods. Each row represents `resource_pairs` resource pairs."""
    period_counts = periods.groupBy(*_PERIOD_COLUMNS).agg(count("*").alias("resources"))
    intervals = lookup_join(
        period_counts, datasets.select("dataset_key", "config_id"), ["dataset_key"]
    )
    earlier, later, a, b = map(col, ("earlier", "later", "a", "b"))
    in_key_order = earlier["dataset_key"] < later["dataset_key"]
    return (
        find_overlapping_pairs(intervals, "period_start", "period_end", ["config_id"])
        .where(earlier["dataset_key"] != later["dataset_key"])
        .withColumn("a", when(in_key_order, earlier).otherwise(later))
        .withColumn("b", when(in_key_order, later).otherwise(earlier))
        .select(
            a["dataset_key"].alias("dataset_a"),
            b["dataset_key"].alias("dataset_b"),
            struct(*(a[name].alias(name) for name in _PERIOD_COLUMNS)).alias(
                "period_a"
            ),
            struct(*(b[name].alias(name) for name in _PERIOD_COLUMNS)).alias(
                "period_b"
            ),
            later["period_start"].alias("overlap_start"),
            least(a["period_end"], b["period_end"]).alias("overlap_end"),
            (a["resources"] * b["resources"]).alias("resource_pairs"),
        )
    )
