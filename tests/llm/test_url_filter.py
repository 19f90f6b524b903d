"""Tests for the URL filter. All URLs are synthetic."""

from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, format_string

from obsgrid.llm import queries
from obsgrid.llm.url_filter import (
    Rule,
    build_bloom_filter,
    canonical_url,
    classify_urls,
    probe_bloom_filter,
)
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import sort_rows, check_and_collect_rows, add_colliding_columns

RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "org", "/fr/"),
]


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def make_numbered_urls_df(spark, *range_args):
    return spark.range(*range_args).select(
        format_string("http://site.example/%d", "id").alias("url")
    )


def test_canonical_url_normalizes_variants(spark):
    expected = {
        "https://user@WWW.Site.example.:443/A/?b=2&utm_source=x&a=1#top": "site.example/A?a=1&b=2",
        "http://site.example:8080?&fbclid=1": "site.example:8080",
        "http://site.example/#no?query": "site.example",
        "file:///no/host": None,
        "site.example/a": None,
        None: None,
    }
    assert (
        dict(
            make_urls_df(spark, expected)
            .select("url", canonical_url(col("url")))
            .collect()
        )
        == expected
    )


def test_uses_longest_matching_rule_and_falls_back_to_blocklist(spark):
    expected = [
        (
            "http://A.Example.NET/en/1?x",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
            True,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block", False),
        ("http://noexample.net/en/", "noexample.net", "/en/", "net/", "block", False),
        ("http://example.net?/en/", "example.net", "", None, "allow", False),
        ("x://Éplanet/#://net/", "Éplanet", "/", None, "allow", False),
        (
            "https://www.spam.example/buy/#a",
            "www.spam.example",
            "/buy/",
            None,
            "block",
            True,
        ),
        ("https://spam.example/buy2", "spam.example", "/buy2", None, "allow", False),
        (
            "://org/fr/" + "a\n" * 100_000,
            "org",
            "/fr/" + "a\n" * 100_000,
            "org/fr/",
            "allow",
            False,
        ),
        *[
            (url, "", "", None, "allow", False)
            for url in (None, None, "", "example.net/")
        ],
    ]
    blocklist = ["http://spam.example/buy"] * 2 + [
        "http://a.example.net/en/1?x",
        None,
        "",
        "example.net/",
    ]
    pages_df = add_colliding_columns(
        make_urls_df(spark, [url for url, *_ in expected]), "host", "listed"
    )
    classified_df = classify_urls(
        pages_df, add_colliding_columns(make_urls_df(spark, blocklist)), RULES
    )
    assert check_and_collect_rows(
        classified_df, "url", "host", "path", "rule", "verdict", "listed"
    ) == sort_rows(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    blocks = build_bloom_filter(make_numbered_urls_df(spark, 3_200), 100)
    probed_df, might_contain = probe_bloom_filter(
        make_numbered_urls_df(spark, 23_200), col("url"), blocks, 100
    )
    candidate_ids = {
        int(row.url.rpartition("/")[2])
        for row in probed_df.filter(might_contain).collect()
    }
    assert set(range(3_200)) <= candidate_ids and len(candidate_ids) < 3_300


def test_saturated_bloom_filter_does_not_change_verdicts(spark, capsys):
    classified_df = classify_urls(
        make_numbered_urls_df(spark, 2_000),
        make_numbered_urls_df(spark, 0, 9_000, 2),
        max_filter_bytes=64,
    )
    assert dict(classified_df.groupBy("verdict").count().collect()) == {
        "allow": 1_000,
        "block": 1_000,
    }
    classified_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    urls_df = make_numbered_urls_df(spark, 1)
    empty_df = make_urls_df(spark, [])
    assert classify_urls(urls_df, empty_df).first().verdict == "allow"
    assert classify_urls(empty_df, urls_df).collect() == []
    with pytest.raises(ValueError, match="a rule needs"):
        classify_urls(urls_df, empty_df, [Rule("deny", "net")])


def test_query_applies_all_four_rules_and_normalizes_blocklist(spark, tmp_path):
    rules = {
        "net/": "block",
        "example.net/en/": "allow",
        "example.com/de/": "block",
        "org/fr/": "allow",
    }
    hosts = [
        f"{prefix}{tld}"
        for prefix in ("", "x", "example.", "a.Example.")
        for tld in ("net", "com", "org")
    ]
    host_paths = list(
        product(hosts, ["", "/x", "/en/1", "/de/1", "/de", "/fr/1", "/x/fr/1"])
    )
    urls = [f"https://{host}{path}?b=2&a=1" for host, path in host_paths]
    pq.write_table(
        pa.table({"page_id": range(len(urls)), "url": urls}), tmp_path / "pages.parquet"
    )
    blocklist = [
        f"http://www.{host.upper()}:80{path}/?a=1&utm_x=y&b=2#z"
        for host, path in host_paths[::3]
    ]
    blocklist += [f"https://{host}{path}?a=1" for host, path in host_paths]

    expected = []
    for page_id, (host, path) in enumerate(
        (host.lower(), path) for host, path in host_paths
    ):
        domains = [host.split(".", n_splits)[-1] for n_splits in range(3)]
        matching_rules = [
            rule
            for rule in rules
            if any((domain + path).startswith(rule) for domain in domains)
        ]
        rule, is_blocklisted = (
            max(matching_rules, key=len, default=None),
            page_id % 3 == 0,
        )
        verdict = rules.get(rule, "block" if is_blocklisted else "allow")
        expected.append((page_id, host, path, rule, verdict, is_blocklisted))
    assert {row[3] for row in expected} == {*rules, None}
    assert_rows(
        queries.url_filter(spark, str(tmp_path), make_urls_df(spark, blocklist)),
        expected,
    )


def test_rules_match_sql(spark, sample_dir):
    classified_df = queries.url_filter(
        spark, sample_dir, make_numbered_urls_df(spark, 100)
    )
    assert_matches_sql(classified_df, queries.URL_RULES_SQL, sample_dir)
