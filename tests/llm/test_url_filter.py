from __future__ import annotations

import pytest
from pyspark.sql.functions import array, col, concat, count_if, lit

from refinery.llm.bloom import BlockedBloomFilter
from refinery.llm.queries import url_verdicts
from refinery.llm.statements import URL_VERDICTS
from refinery.llm.url_filter import apply_url_rules, build_url_rules, build_site_rules
from refinery.session import create_local_df
from tests.llm.support import run_statement, with_conflicting_columns
from tests.support import assert_same_rows

# Synthetic test URLs, some intentionally malformed.
URLS = [
    None,
    "",
    "example.com/en/no-scheme",
    "://",
    "http://example.com",
    "http://example.com?to=/en/",
    "HTTP://WWW.Example.COM/en/A?x#y",
    "http://a.www.example.com/en/",
    "http://awww.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com:8080/en/",
    "http://net/fr/x\ny",
    "http://İ.example.net/es",
    "view:http://example.org/?next=http://example.net/es/",
    f"http://{'a.' * 5000}example.net/es/{'b/' * 5000}",
]


def make_url_df(spark, urls):
    return create_local_df(spark, zip(urls), "url string").coalesce(2)


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_url_verdicts_match_reference_sql(spark, data_root, tmp_path, source):
    data_dir = f"{data_root}/sf0.001" if source == "sample" else str(tmp_path)
    if source == "awkward":
        rows = [*enumerate(URLS), *[(None, URLS[6])] * 2]
        create_local_df(spark, rows, "page_id long, url string").coalesce(
            1
        ).write.parquet(f"{data_dir}/pages.parquet")
    assert_same_rows(
        url_verdicts(spark, data_dir), run_statement(URL_VERDICTS, data_dir, "pages")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 40_000, numPartitions=2).select(
        "id", concat(lit("key-"), "id").alias("key")
    )
    bloom = BlockedBloomFilter(keys_df.filter("id < 10000"))
    matched_df = keys_df.withColumn("flags", bloom.might_contain(array("key"))).filter(
        "flags[0]"
    )
    true_positives, false_positives = matched_df.agg(
        count_if(col("id") < 10_000), count_if(col("id") >= 10_000)
    ).first()
    assert true_positives == 10_000 and false_positives < 90


def test_join_removes_false_positives_from_saturated_bloom_filter(spark, no_broadcast):
    blocklist_df = build_url_rules(
        make_url_df(spark, [f"https://site.test/{n}" for n in range(0, 4000, 2)])
    )
    pages_df = with_conflicting_columns(
        make_url_df(spark, [f"http://site.test/{n}" for n in [*range(100), *[2] * 50]]),
        "_salt",
        "_slot",
    )
    actual = apply_url_rules(pages_df, blocklist_df, max_filter_bytes=64).collect()
    assert len(actual) == 150 and {row["_salt"] for row in actual} == {"theirs"}
    assert all(
        row.verdict == ("allow" if int(row.path[1:]) % 2 else "block") for row in actual
    )


def test_url_rules_match_normalized_urls_and_override_site_rules(spark):
    site_rules = [
        ("Site.test", None, "allow"),
        ("tie.test", "/", "allow"),
        ("tie.test", "/", "block"),
        (None, "/", "block"),
    ]
    site_rules.append(("x.test", "/", None))
    rules_df = build_site_rules(
        create_local_df(spark, site_rules, "host string, path string, verdict string")
    )
    rules_df = rules_df.union(
        build_url_rules(
            make_url_df(
                spark, ["https://site.test/bad?a=1&b=2"] * 2 + [None, "no host"]
            )
        )
    )
    expected = {
        "http://user@WWW.site.test.:80/bad/?b=2&utm_source=x&a=1#top": (
            "site.test/bad?a=1&b=2",
            "block",
        ),
        "http://site.test/bad?a=1&b=2": ("site.test/bad?a=1&b=2", "block"),
        "http://site.test/bad?a=1": ("site.test", "allow"),
        "http://tie.test/": ("tie.test/", "block"),
        "http://x.test/": (None, "block"),
    }
    pages_df = with_conflicting_columns(
        make_url_df(spark, expected), "host", "rule", "verdict", "key", "_hits"
    )
    actual = apply_url_rules(pages_df, rules_df, unlisted="block").collect()
    assert {row.url: (row.rule, row.verdict) for row in actual} == expected
    assert {(row.key, row["_hits"]) for row in actual} == {("theirs", "theirs")}


def test_handles_empty_pages_or_rules(spark):
    urls_df = make_url_df(spark, ["http://site.test/"])
    empty_df = make_url_df(spark, [])
    assert apply_url_rules(urls_df, build_url_rules(empty_df)).select(
        "rule", "verdict"
    ).collect() == [(None, "allow")]
    assert apply_url_rules(empty_df, build_url_rules(urls_df)).collect() == []
