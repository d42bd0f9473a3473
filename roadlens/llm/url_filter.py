"""URL filtering with allowlists and blocklists stored as Bloom filter cascades."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    from_json,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
)

from roadlens.llm.bloom_cascade import with_matching_keys
from roadlens.llm.corpus import lower_ascii
from roadlens.sources.scratch import pin

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
BLOCKLIST_KEYWORDS = (
    "casino",
    "bets",
    "betting",
    "poker",
    "adult",
    "porn",
    "xxx",
    "escort",
    "pills",
    "viagra",
    "ads",
    "adserver",
    "spam",
)

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame | None = None,
    bits_per_key: int = 10,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matching `rule` and a `verdict` for each page.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest rule wins, and blocking rules win ties. If no rule matches, a
    page is blocked if its host or a parent domain is in the single-column `blocked_domains`.

    The cascades are built over every key these pages can query, so there are no false positives.
    A null URL, or one without `://`, has an empty host and path and is allowed. A rule without a
    host is ignored, one without a path matches every path, and one without a verdict allows.
    Duplicate pages are preserved, URLs and lists may be of any length, other columns are ignored,
    and empty input returns no rows.
    """
    urls = parse_urls(pages)
    host, path = col("host"), col("path")
    rules = pin(
        rules.select(
            lower_ascii(host).alias("host"),
            coalesce(path, lit("")).alias("path"),
            "verdict",
        ).where(host != "")
    )
    rule_keys = rules.select(concat(host, path))
    blocking_keys = rules.where(col("verdict") == BLOCK).select(concat(host, path))

    matched = with_matching_keys(
        urls, "fitting", _candidate_rule_keys(rules), rule_keys, bits_per_key
    )
    flagged = with_matching_keys(
        matched, "blocking", col("fitting"), blocking_keys, bits_per_key
    )

    def rule_priority(key: Column) -> Column:
        is_blocking = array_contains("blocking", key)
        return struct(length(key), is_blocking.alias("blocks"), key.alias("key"))

    is_domain_blocked = lit(False)
    if blocked_domains is not None:
        flagged = _with_blocklist_matches(flagged, blocked_domains, bits_per_key)
        is_domain_blocked = size("domains") > 0
    verdict = when(coalesce("winner.blocks", is_domain_blocked), BLOCK).otherwise(ALLOW)
    return flagged.withColumn(
        "winner", array_max(transform("fitting", rule_priority))
    ).select(
        "page_id", host, path, col("winner.key").alias("rule"), verdict.alias("verdict")
    )


def parse_urls(pages: DataFrame) -> DataFrame:
    """Return `page_id`, the ASCII-lowercased `host` including any port, and the `path`."""
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    return pages.select("page_id", lower_ascii(host).alias("host"), path.alias("path"))


def find_hosts_by_keyword(
    pages: DataFrame, keywords: Sequence[str] = BLOCKLIST_KEYWORDS
) -> DataFrame:
    """Build a fallback blocklist of the hosts that contain one of `keywords` as a whole word."""
    pattern = f"(?<![a-z])({'|'.join(map(re.escape, keywords))})(?![a-z])"
    return parse_urls(pages).select("host").where(col("host").rlike(pattern)).distinct()


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Return a URL's lookup keys, one per distinct (host label count, path length) in `rules`."""
    shapes = rules.select(
        _host_label_count().alias("labels"), length("path").alias("chars")
    ).distinct()
    shapes_json = shapes.agg(to_json(collect_list(struct("labels", "chars")))).first()[
        0
    ]
    return transform(
        from_json(lit(shapes_json), "array<struct<labels: int, chars: int>>"),
        lambda shape: concat(_domain_suffix(shape.labels), left("path", shape.chars)),
    )


def _with_blocklist_matches(
    urls: DataFrame, domains: DataFrame, bits_per_key: int
) -> DataFrame:
    domains = domains.toDF("host").where(col("host") != "")
    domains = pin(domains.select(lower_ascii(col("host")).alias("host")))
    max_labels = domains.agg(F.max(_host_label_count())).first()[0] or 1
    suffixes = transform(
        sequence(lit(1), least(_host_label_count(), lit(max_labels))), _domain_suffix
    )
    return with_matching_keys(urls, "domains", suffixes, domains, bits_per_key)


def _host_label_count() -> Column:
    return regexp_count("host", lit(r"\.")) + 1


def _domain_suffix(labels: Column) -> Column:
    return call_function("substring_index", col("host"), lit("."), -labels)
