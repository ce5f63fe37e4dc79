"""Tests for URL classification. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from levelcast.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    build_blocklist,
    canonical_url,
    classify_urls,
)
from levelcast.operators.skew import HOT_ROWS
from levelcast.sources.scratch import create_local_df
from tests.llm.corpora import collect_by_id

RULES = [
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(ALLOW, "org", "/fr/"),
    Rule(BLOCK, "org", "/fr/"),
]


def pages(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id bigint, url string")


def make_urls_df(spark, start, stop):
    return spark.range(start, stop).selectExpr(
        "id", "concat('https://a.example/', id) AS url"
    )


def test_canonicalizes_url_variants(spark):
    canonical_by_url = {
        " HTTP://user:pw@WWW.Example.COM.:80//a/./b/../c/?utm_source=x&b=2&&a=1#top ": "example.com/a/c?a=1&b=2",
        "https://example.com": "example.com/",
        "https://example.com:443/../?ref=feed": "example.com/",
        "https://example.com:8080/A#x?y=1": "example.com:8080/A",
        "https://wwwexample.com/?next=http://b.example/": "wwwexample.com/?next=http://b.example/",
        "example.com/a": None,
        "file:///etc": None,
    }
    actual_df = pages(spark, canonical_by_url).select(
        "url", canonical_url(F.col("url"))
    )
    assert dict(actual_df.collect()) == canonical_by_url


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    expected = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
            True,
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", BLOCK, False),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK, False),
        "x://net/": ("net", "/", "net/", BLOCK, False),
        "http://example.net?/en/": ("example.net", "", None, ALLOW, False),
        "http://example.net:81/": ("example.net:81", "/", None, ALLOW, False),
        "http://Ä.magnet/a\nb": ("Ä.magnet", "/a\nb", None, ALLOW, False),
        "http://a.org/fr/": ("a.org", "/fr/", "org/fr/", ALLOW, False),
        "https://www.spam.example/offer/?utm_medium=mail": (
            "www.spam.example",
            "/offer/",
            None,
            BLOCK,
            True,
        ),
        "spam.example/offer": ("", "", None, ALLOW, False),
        "": ("", "", None, ALLOW, False),
        None: ("", "", None, ALLOW, False),
    }
    blocklist_urls = [
        "http://spam.example/offer",
        "http://spam.example/offer",
        "http://a.example.net/en/1?x",
        "",
        None,
    ]
    classified_df = classify_urls(
        pages(spark, expected), build_blocklist(pages(spark, blocklist_urls)), RULES
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict, row.listed)
        for row in classified_df.collect()
    } == expected


@pytest.mark.parametrize(
    "max_bytes, least, most", [(1 << 20, 0, 0.005), (2048, 0.01, 0.2), (64, 1, 1)]
)
def test_bloom_filter_false_positives_do_not_affect_verdicts(
    spark, max_bytes, least, most
):
    blocklist = build_blocklist(
        make_urls_df(spark, 0, 2000), max_filter_bytes=max_bytes
    )
    probed_df = blocklist.probe(
        make_urls_df(spark, 2000, 12_000).withColumn(
            "canonical", canonical_url(F.col("url"))
        )
    )

    assert blocklist.blocks.count() * 64 <= max_bytes
    assert least <= probed_df.filter("possible_hit").count() / 10_000 <= most
    verdicts = collect_by_id(
        classify_urls(make_urls_df(spark, 1000, 12_000), blocklist), "verdict", "id"
    )
    assert verdicts == {
        url_id: BLOCK if url_id < 2000 else ALLOW for url_id in range(1000, 12_000)
    }


def test_only_bloom_filter_candidates_are_hash_joined(spark, capsys):
    classify_urls(
        make_urls_df(spark, 0, 100), build_blocklist(make_urls_df(spark, 0, 10))
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "ShuffledHashJoin" in plan
        and plan.count("Exchange hashpartitioning") == 2
        and "Python" not in plan
    )


def test_hot_blocklisted_urls_are_salted(spark, capsys):
    visits_df = spark.range(HOT_ROWS + 3).selectExpr(
        "concat('https://a.example/', least(id, 2)) AS url"
    )
    classified_df = classify_urls(visits_df, build_blocklist(make_urls_df(spark, 1, 3)))
    classified_df.explain()
    assert "salt" in capsys.readouterr().out
    assert dict(classified_df.groupBy("verdict").count().collect()) == {
        ALLOW: 1,
        BLOCK: HOT_ROWS + 2,
    }


def test_handles_edge_case_rows(spark):
    long_url = "http://a.example/" + "b/" * 3000
    pages_df = pages(spark, [long_url, "http://b.example/"]).withColumns(
        dict.fromkeys(["block", "verdict"], F.lit("extra"))
    )
    classified_df = classify_urls(
        pages_df.union(pages_df), build_blocklist(pages(spark, [long_url]))
    )
    assert sorted(classified_df.select("page_id", "block", "verdict").collect()) == [
        *[(0, "extra", BLOCK)] * 2,
        *[(1, "extra", ALLOW)] * 2,
    ]
    assert set(
        collect_by_id(
            classify_urls(pages_df, build_blocklist(pages_df.limit(0))),
            "verdict",
            "page_id",
        ).values()
    ) == {ALLOW}
    assert classify_urls(pages_df.limit(0), build_blocklist(pages_df)).isEmpty()
