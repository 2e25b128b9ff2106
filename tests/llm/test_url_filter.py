"""Test URL classification against a brute-force reference. All URLs are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from nightledger.llm import queries
from nightledger.llm.bloom_cascade import BloomCascade
from nightledger.llm.corpus import read_table
from nightledger.llm.url_filter import classify_urls
from tests.llm import plain
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows, make_df

RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "HTTP://WWW.Example.COM/en/a",
    "http://www.example.com/EN/",
    "http://notexample.com/en/",
    "http://a.b.www.example.com/en/?q=1",
    "http://example.com:80/en/",
    "http://example.com?/en/",
    "http://example.com#/en/",
    "http://É.example.net/es/\nx://y/z",
    "http://example.network/es/",
    "http://" + "a." * 50_000 + "net/fr/" + "x" * 50_000,
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "page_id bigint, url string"))


def expected_verdicts(rows, rules):
    return [(page_id, *plain.url_verdict(url, rules)) for page_id, url in rows]


def test_classifies_sample_without_joins_shuffles_or_python_udfs(
    spark, sample_dir, capsys
):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    rows = read_table(spark, sample_dir, "pages").select("page_id", "url").collect()
    assert_same_rows(verdicts_df, expected_verdicts(rows, queries.URL_RULES))
    verdicts_df.explain()
    assert not re.search("Join|Exchange|Python|Arrow", capsys.readouterr().out)


def test_classifies_edge_case_and_duplicate_urls(spark):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (6, EDGE_CASE_URLS[6]),
        (None, EDGE_CASE_URLS[5]),
    ]
    verdicts_df = classify_urls(
        make_pages_df(spark, rows), make_df(spark, queries.URL_RULES, RULES_SCHEMA)
    )
    assert_same_rows(verdicts_df, expected_verdicts(rows, queries.URL_RULES))


@pytest.mark.parametrize("rules_per_cascade", [10**6, 150])
def test_many_rules_with_ties(spark, rules_per_cascade):
    rng = Random(0)

    def generate_host_and_path(max_parts):
        host = ".".join(rng.choices("abcdefgh", k=rng.randint(1, max_parts)))
        return host, "/".join(["", *rng.choices("xyz", k=rng.randrange(max_parts))])

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    rows = [
        (page_id, "ftp://" + "".join(generate_host_and_path(4)))
        for page_id in range(3000)
    ]
    rules_df = make_df(spark, rules, RULES_SCHEMA)
    verdicts_df = classify_urls(
        make_pages_df(spark, rows), rules_df, rules_per_cascade=rules_per_cascade
    )
    assert_same_rows(verdicts_df, expected_verdicts(rows, rules))


def test_handles_empty_input_and_invalid_rules(spark):
    assert classify_urls(
        make_pages_df(spark, []), make_df(spark, queries.URL_RULES, RULES_SCHEMA)
    ).isEmpty()
    invalid_rules_df = make_df(
        spark, [(None, "/", "allow"), ("", "", "allow"), ("a", "/", None)], RULES_SCHEMA
    )
    verdicts_df = classify_urls(
        make_pages_df(spark, [(1, "x://a/"), (2, None)]),
        invalid_rules_df,
        default="block",
    )
    assert_same_rows(
        verdicts_df, [(1, "a", "/", None, "block"), (2, "", "", None, "block")]
    )


def test_bloom_cascade_eliminates_false_positives(spark):
    universe = spark.range(200_000).toDF("key")
    cascade = BloomCascade.build(universe.where("key % 50 = 0"), universe)
    assert len(cascade.levels) > 2
    assert sum(8 * len(level.words) for level in cascade.levels) < 3 * 4000
    assert universe.where(cascade.levels[0].passes(F.col("key"))).count() > 4000
    assert universe.where(
        cascade.holds(F.col("key")) != F.expr("key % 50 = 0")
    ).isEmpty()
