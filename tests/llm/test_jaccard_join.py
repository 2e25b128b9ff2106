"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from functools import partial
from random import Random

import pytest

from nightledger.llm import linking, queries, shingle_order
from nightledger.llm.jaccard_join import (
    THRESHOLD,
    choose_size_boundary,
    find_jaccard_groups,
    find_jaccard_pairs,
)
from nightledger.llm.linking import Buckets
from nightledger.session import run_in_parallel
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    mutate_words,
    documents,
    make_docs_with_invalid_ids,
    generate_words,
)
from tests.support import assert_same_rows


def shingle_sets(texts, width=5):
    tokenized_texts = (plain.split_on_whitespace(plain.lowered(text)) for text in texts)
    return {
        doc_id: plain.shingles(words, width)
        for doc_id, words in enumerate(tokenized_texts)
    }


def expected_groups(texts, percent=75, width=5):
    sets = shingle_sets(texts, width)
    component_ids = plain.components(sets, plain.jaccard_links(sets, percent))
    return [(doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets]


@pytest.fixture(scope="module")
def tangled_texts():
    """Return borderline near-duplicates, a similarity chain, nested short texts and boilerplate."""
    base = generate_words(1, 80)
    chain = generate_words(2, 200)
    short = generate_words(3, 24)
    texts = [mutate_words(base, seed, seed % 5) for seed in range(70)]
    texts += [chain[start : start + 39] for start in range(0, 160, 5)]
    texts += [short[start:end] for start in range(3) for end in range(start + 1, 25)]
    texts += [
        base[:60] + generate_words(seed, 5 + seed % 20) for seed in range(100, 130)
    ]
    return EDGE_CASE_TEXTS + [
        " ".join(words) for words in Random(0).sample(texts, len(texts))
    ]


def test_sample_groups_match_reference(spark, sample_dir, mixed_texts):
    groups = queries.near_duplicate_groups(spark, sample_dir).drop("class_id")
    assert_same_rows(groups, expected_groups(mixed_texts[len(EDGE_CASE_TEXTS) :]))


def test_groups_are_independent_of_size_boundary_tiling_and_hot_keys(
    spark, splitting_spark, tangled_texts, monkeypatch
):
    def check(session, boundary):
        groups = find_jaccard_groups(
            documents(session, tangled_texts), boundary=boundary
        )
        assert_same_rows(groups.drop("class_id"), expected)

    monkeypatch.setattr(linking, "_TILE_ROWS", 4)
    monkeypatch.setattr(linking, "PAIRS_PER_ROW", 1)
    monkeypatch.setattr(shingle_order, "_SHINGLES_PER_BUCKET", 5000)
    expected = expected_groups(tangled_texts)
    cases = [(spark, 0), (spark, 1000), (splitting_spark, 12)]
    run_in_parallel(spark, [partial(check, *case) for case in cases])


@pytest.mark.parametrize(
    ("percent", "width", "boundary"), [(75, 5, 9), (30, 1, 4), (90, 2, None)]
)
def test_finds_all_similar_pairs_between_classes(
    spark, tangled_texts, percent, width, boundary
):
    sets = shingle_sets(tangled_texts, width)
    class_ids = {
        n: min(m for m in sets if m == n or sets[n] and sets[m] == sets[n])
        for n in sets
    }
    result = find_jaccard_pairs(
        documents(spark, tangled_texts), Fraction(percent, 100), width, boundary
    )
    assert_same_rows(result.members, [(n, len(sets[n]), class_ids[n]) for n in sets])
    assert_same_rows(
        result.pairs,
        [
            (
                b,
                a,
                len(sets[a] & sets[b]),
                len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
            )
            for a, b in plain.jaccard_links(
                {n: sets[n] for n in class_ids.values()}, percent
            )
        ],
    )


def test_large_near_duplicate_group_needs_few_verifications(spark, monkeypatch):
    pair_counts = []
    original_verify = Buckets._verified

    def count_and_verify(buckets, pairs, sets):
        pair_counts.append(pairs.count())
        return original_verify(buckets, pairs, sets)

    monkeypatch.setattr(Buckets, "_verified", count_and_verify)
    texts = [
        " ".join(mutate_words(generate_words(1, 200), seed, 2)) for seed in range(1500)
    ]
    assert {
        row.component_id
        for row in find_jaccard_groups(documents(spark, texts)).collect()
    } == {0}
    assert sum(pair_counts) < 2 * len(texts)


def test_uses_subsets_only_for_small_sets_in_long_posting_lists(spark):
    def make_token_sets(first_token_expr):
        df = spark.range(40_000).selectExpr("id", "IF(id % 100 = 0, 400L, 12L) AS size")
        return df.selectExpr(
            "*",
            f"sequence({first_token_expr}, {first_token_expr} + size - 1) AS tokens",
        )

    assert choose_size_boundary(make_token_sets("id % 3"), THRESHOLD) in range(12, 400)
    assert choose_size_boundary(make_token_sets("id * 1000"), THRESHOLD) == 0


def test_handles_invalid_ids_and_empty_input(spark, no_docs):
    assert_same_rows(
        find_jaccard_groups(make_docs_with_invalid_ids(spark)),
        [(n, 1, n, n) for n in (-1, 2**62)],
    )
    assert not find_jaccard_groups(no_docs).collect()
