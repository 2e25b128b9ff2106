"""Test index-based decontamination against a brute-force sliding-window search."""

from hashlib import sha256
from random import Random

import pytest

from nightledger.llm import queries
from nightledger.llm.corpus import read_table
from nightledger.llm.decontamination import compute_benchmark_overlap
from nightledger.llm.positional_index import PositionalIndex
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_invalid_ids,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        make_df(spark, items, "item_id bigint, text string")
    )


def find_covered_positions(words, ngram, slop):
    for start in range(-slop, len(words)):
        positions = [
            [
                pos
                for pos, word in enumerate(words)
                if word == term and min_pos <= pos <= min_pos + slop
            ]
            for min_pos, term in enumerate(ngram, start)
        ]
        if all(positions):
            yield from range(min(map(min, positions)), max(map(min, positions)) + 1)


def test_sample_contamination_matches_reference(spark, sample_dir, sample_docs):
    ngram_index = plain.index_benchmark_ngrams(
        read_table(spark, sample_dir, "benchmark").collect()
    )
    expected = []
    for row in sample_docs.collect():
        n_words, n_hit, item_ids, contaminated = plain.benchmark_overlap(
            row.text, ngram_index
        )
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (row.doc_id, n_words, n_hit, len(item_ids), digest, contaminated)
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)


def test_edge_case_items_and_documents_match_reference(spark):
    quoted = generate_words(1, 20)
    items = [
        (2, " ".join(quoted)),
        (10, "-".join(quoted[3:]).upper()),
        (3, "Two, three"),
        (3, "é"),
    ]
    items += [
        (4, "la " * 30),
        (4, "la " * 30),
        (5, None),
        (6, "..."),
        (None, "same line"),
    ]
    parts = [
        quoted[:12],
        quoted[12:],
        quoted[:13] + generate_words(2, 247),
        quoted[:13] + generate_words(3, 248),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, parts),
        "? ".join(quoted * 2),
        "two",
        "three",
    ]
    ngram_index = plain.index_benchmark_ngrams(items)
    overlap_df = compute_benchmark_overlap(
        documents(spark, texts).orderBy("doc_id"), make_benchmark_df(spark, items)
    )
    assert list(map(tuple, overlap_df.orderBy("doc_id").collect())) == [
        (doc_id, *plain.benchmark_overlap(text, ngram_index))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_multi_pass_search_finds_phrase_and_proximity_matches(spark, tmp_path, slop):
    rng = Random(slop)
    texts = [rng.choices("abcdefgh", k=rng.randrange(40)) for _ in range(60)]
    items = [rng.choices("abcdefgh", k=rng.randrange(2, 8)) for _ in range(12)]
    expected = {
        (doc_id, item_id, pos)
        for doc_id, words in enumerate(texts)
        for item_id, item_words in enumerate(items)
        for ngram in plain.shingles(item_words, 4)
        for pos in find_covered_positions(words, ngram, slop)
    }

    PositionalIndex.build(
        documents(spark, list(map(" ".join, texts))), str(tmp_path / "index")
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    benchmark_df = make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    matches = index.search(benchmark_df, 4, slop, item_bytes_per_pass=40).collect()
    actual = [
        (doc_id, int(item_id), pos)
        for doc_id, item_id, start, end in matches
        for pos in range(start, end)
    ]
    assert expected
    assert_same_rows(actual, expected)


def test_handles_invalid_ids_and_empty_inputs(spark, no_docs):
    columns = ("doc_id", "n_words", "n_hit", "contaminated")
    empty_benchmark_result = compute_benchmark_overlap(
        make_docs_with_invalid_ids(spark), make_benchmark_df(spark, [])
    )
    assert_same_rows(
        empty_benchmark_result.select(*columns),
        [(-1, 1, 0, False), (2**62, 2, 0, False)],
    )
    null_text_result = compute_benchmark_overlap(
        documents(spark, [None]), make_benchmark_df(spark, [(1, "b")])
    )
    assert_same_rows(null_text_result.select(*columns), [(0, 0, 0, False)])
    assert not compute_benchmark_overlap(
        no_docs, make_benchmark_df(spark, [(1, "b")])
    ).collect()
