"""Test that a Bloom-filtered join matches a regular join regardless of filter size."""

import pytest

from nightledger.llm import sieve
from tests.support import assert_same_rows


@pytest.mark.parametrize("words", [1, 10, 1000])
@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_join_by_id_matches_regular_join(spark, monkeypatch, how, words):
    monkeypatch.setattr(sieve, "_MOST_WORDS", words)
    docs = spark.range(2000).selectExpr(
        "int(nullif(id % 1500, 7)) AS doc_id", "id AS key"
    )
    lookup_df = spark.range(0, 2100, 7).selectExpr("id AS doc_id", "-id AS mark")
    assert_same_rows(
        sieve.join_by_id(docs, lookup_df, how), docs.join(lookup_df, "doc_id", how)
    )


def test_false_positive_rate_is_low(spark):
    filtered_df = spark.range(200_000).where(
        sieve.might_contain(spark.range(100_000), "id")
    )
    assert 100_000 <= filtered_df.count() < 105_000
