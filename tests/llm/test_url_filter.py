import re
from random import Random

import pytest
from pyspark.sql.functions import col

from roadlens.llm import jobs
from roadlens.llm.bloom_cascade import BloomCascade
from roadlens.llm.corpus import BLOCKED_DOMAINS, PAGES
from roadlens.llm.url_filter import classify_urls
from tests.llm.texts import corpus
from tests.support import as_tuples, write_input

RULE_SCHEMA = "host string, path string, verdict string"


def make_pages_df(spark, rows):
    return corpus(spark, rows).withColumnsRenamed({"doc_id": "page_id", "text": "url"})


def test_cascade_of_undersized_filters_is_exact_over_its_universe(spark):
    universe_df = spark.range(20_000).select(col("id").cast("string"))
    members_df = universe_df.where("id % 97 = 0")
    cascade = BloomCascade.build(
        members_df.union(members_df), universe_df, bits_per_key=3
    )
    assert len(cascade.levels) > 3
    assert as_tuples(universe_df.where(cascade.contains(col("id")))) == as_tuples(
        members_df
    )


def test_blocklist_exceeding_one_filter_matches_reference(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("roadlens.llm.bloom_cascade.MAX_FILTER_BITS", 40_000)
    # Synthetic domains.
    rng = Random(1)
    domains = [f"site{n}.{rng.choice(['com', 'net', 'org'])}" for n in range(20_000)]
    blocked = set(rng.sample(domains, 7000))
    hosts = [
        rng.choice(["", "www.", "x"]) + name for name in domains + ["example.org"] * 99
    ]
    urls = [
        (host, rng.choice(["", "/", "/es/a", "/en/12", "/fr/", "/de/"]))
        for host in hosts
    ]
    write_input(tmp_path, BLOCKED_DOMAINS, ({"domain": name} for name in blocked))
    rows = (
        {"page_id": n, "url": f"http://{host}{path}"}
        for n, (host, path) in enumerate(urls)
    )
    write_input(tmp_path, PAGES, rows)

    def classify_url(host, path):
        suffixes = {host.split(".", n)[-1] for n in range(4)}
        matches = [
            (h + p, v)
            for h, p, v in jobs.URL_RULES
            if h in suffixes and path.startswith(p)
        ]
        fallback = None, "block" if suffixes & blocked else "allow"
        return (
            host,
            path,
            *max(matches, key=lambda rule: len(rule[0]), default=fallback),
        )

    expected = [(n, *classify_url(*url)) for n, url in enumerate(urls)]
    assert as_tuples(jobs.url_verdicts(spark, str(tmp_path))) == expected


def test_uses_longest_matching_rule_and_falls_back_to_blocklist(spark):
    # Synthetic rules and URLs.
    rules = [
        ("org", "/", "allow"),
        ("Example.org", "/en/1", "block"),
        ("example.org", "/en/12", None),
        ("both.net", None, "allow"),
        ("both.net", "", "block"),
        (None, "/", "block"),
    ]
    expected = {
        "HTTP://A.EXAMPLE.ORG/en/1?q=/": (
            "a.example.org",
            "/en/1",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/123#x": (
            "example.org",
            "/en/123",
            "example.org/en/12",
            "allow",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "http://example.org?/en/1": ("example.org", "", None, "allow"),
        "http://example.org:80/en/1": ("example.org:80", "/en/1", None, "allow"),
        "x://both.net": ("both.net", "", "both.net", "block"),
        "x://É.bad.com/a://b\nc": ("É.bad.com", "/a://b\nc", None, "block"),
        "x://bad.org/": ("bad.org", "/", "org/", "allow"),
        "x://" + "a." * 40_000: ("a." * 40_000, "", None, "allow"),
        "example.org/en/1": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(None, None), *enumerate(expected), (len(expected) - 1, None)]
    blocked_df = spark.createDataFrame(
        [("BAD.com",), ("bad.org",), ("",), (None,)], "name string"
    )
    result_df = classify_urls(
        make_pages_df(spark, rows),
        spark.createDataFrame(rules, RULE_SCHEMA),
        blocked_df,
    )
    assert as_tuples(result_df) == [(page_id, *expected[url]) for page_id, url in rows]
    assert not re.search(
        "Join|Exchange|Python", result_df._jdf.queryExecution().sparkPlan().toString()
    )


def test_empty_rules_allow_all_urls_and_empty_pages_return_no_rows(spark):
    empty_df = spark.createDataFrame([], RULE_SCHEMA)
    result_df = classify_urls(
        make_pages_df(spark, [(1, "x://a/b")]), empty_df, empty_df.select("host")
    )
    assert as_tuples(result_df) == [(1, "a", "/b", None, "allow")]
    single_rule_df = spark.createDataFrame([("a", "/", "block")], RULE_SCHEMA)
    assert classify_urls(make_pages_df(spark, []), single_rule_df).isEmpty()
