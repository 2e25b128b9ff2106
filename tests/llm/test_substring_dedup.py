"""Test duplicate passage detection against a brute-force comparison of n-grams and paragraphs."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm import queries
from nightledger.llm.paragraph_minhash import Banding
from nightledger.llm.substring_dedup import remove_passages, find_duplicate_passages
from nightledger.llm.words import Words
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    mutate_words,
    documents,
    make_docs_with_invalid_ids,
    generate_words,
)
from tests.support import assert_same_rows, make_df

PASSAGES_SCHEMA = "doc_id bigint, first_word int, n_words int, source_id bigint"


def words_to_remove(texts):
    """Return the (doc_id, word position) pairs in duplicate passages, keyed by passage kind."""
    verbatim = set()
    first_doc_by_hash = {}
    paragraphs = {}
    for doc_id, text in enumerate(map(plain.lowered, texts)):
        for start, ngram in enumerate(
            plain.word_ngrams(plain.split_on_whitespace(text), 50)
        ):
            if first_doc_by_hash.setdefault(hash(ngram), doc_id) < doc_id:
                verbatim.update((doc_id, start + offset) for offset in range(50))
        lines = [plain.split_on_whitespace(line) for line in text.split("\n")]
        for end, line in zip(accumulate(map(len, lines)), lines, strict=True):
            if line:
                paragraphs[doc_id, end - len(line), end] = plain.shingles(line)
    component_ids = plain.components(paragraphs, plain.jaccard_links(paragraphs))
    spans_by_doc = defaultdict(list)
    component_counts = defaultdict(Counter)
    near_duplicates = set()
    for span in paragraphs:
        spans_by_doc[span[0]].append(span)
        component_counts[span[0]][component_ids[span]] += 1
    for doc_id, start, _ in paragraphs:
        run_counts, source_ids = Counter(), range(doc_id)
        for span in (span for span in spans_by_doc[doc_id] if span[1] >= start):
            run_counts[component_ids[span]] += 1
            if not (
                source_ids := [
                    source_id
                    for source_id in source_ids
                    if run_counts <= component_counts[source_id]
                ]
            ):
                break
            if span[2] - start >= 50:
                near_duplicates.update((doc_id, pos) for pos in range(start, span[2]))
    return {"verbatim": verbatim, "paragraph": near_duplicates}


@pytest.fixture(scope="module")
def planted_texts():
    """Return texts with near-minimum-length duplicates at varied offsets and mutated paragraphs."""
    passage = generate_words(1, 120)
    paragraph = generate_words(2, 150)
    texts = [
        " ".join(
            generate_words(seed, seed % 7)
            + passage[seed % 40 :][: 45 + seed % 11]
            + generate_words(-seed, 30)
        )
        for seed in range(100, 160)
    ]
    texts += [
        f"{seed}\n{' '.join(mutate_words(paragraph, seed, seed % 9))}\nend"
        for seed in range(60)
    ]
    texts.append("\n".join(passage).upper())
    texts.append("\n".join([" ".join(generate_words(3, 60))] * 2))
    return [*EDGE_CASE_TEXTS, *texts, "la " * 50, "la " * 49]


def test_finds_injected_duplicate_passages(any_spark, planted_texts):
    actual = defaultdict(set)
    for row in find_duplicate_passages(documents(any_spark, planted_texts)).collect():
        assert row.source_id < row.doc_id
        actual[row.kind].update(
            (row.doc_id, row.first_word + offset) for offset in range(row.n_words)
        )
    assert actual == words_to_remove(planted_texts)


def test_removes_consecutive_short_paragraphs_totaling_fifty_words_from_one_source(
    any_spark,
):
    a, b, c, d, common = (
        generate_words(seed, count) for seed, count in enumerate((24, 24, 23, 30, 2))
    )
    near_a, near_b = [*a[:-1], "p"], [*b[:-1], "q"]
    cases = [
        ([common, d], 0),
        ([a, common, b, c], 0),
        ([generate_words(10, 5), near_a, common, near_b, generate_words(11, 5)], 50),
        ([c, near_b, near_a], 71),
        ([near_a, common, c], 0),
        ([near_a, d], 0),
        ([near_a, generate_words(12, 1), common, near_b], 0),
        ([c, c, c], 0),
    ]
    docs = documents(any_spark, ["\n".join(map(" ".join, lines)) for lines, _ in cases])
    deduped_df = remove_passages(docs, find_duplicate_passages(docs))
    expected = [
        (doc_id, n_removed, [1] if n_removed else [])
        for doc_id, (_, n_removed) in enumerate(cases)
    ]
    assert (
        sorted(deduped_df.select("doc_id", "n_removed_words", "source_ids").collect())
        == expected
    )


def test_removes_only_duplicate_passages_from_sample(spark, sample_dir, mixed_texts):
    texts = mixed_texts[len(EDGE_CASE_TEXTS) :]
    removed = set.union(*words_to_remove(texts).values())
    rows = queries.deduplicated_texts(spark, sample_dir).collect()
    assert removed and len(rows) == len(texts)
    for row in rows:
        words = plain.split_on_whitespace(texts[row.doc_id])
        remaining = [
            word for pos, word in enumerate(words) if (row.doc_id, pos) not in removed
        ]
        assert plain.split_on_whitespace(row.text) == remaining
        assert row.n_removed_words == len(words) - len(remaining)
        assert (
            (row.text == texts[row.doc_id])
            == (not row.source_ids)
            == (remaining == words)
        )


def test_remove_passages_preserves_line_breaks_and_other_columns(spark):
    cases = [
        ("a b  c d", [(1, 2)], "a d"),
        ("a b\nc", [(1, 1)], "a\nc"),
        ("a\n\nb c", [(1, 1)], "a\n\nc"),
        (" a b\né ", [(0, 1), (2, 1)], "b"),
        ("a b c\nd e", [(1, 1), (2, 1), (1, 2)], "a\nd e"),
        (" a b ", [(0, 2)], ""),
        (" as  is ", [], " as  is "),
        (None, [], None),
    ]
    spans = [
        (doc_id, *span, -1)
        for doc_id, (_, spans, _) in enumerate(cases)
        for span in spans
    ]
    docs = documents(spark, [case[0] for case in cases])
    deduped_df = remove_passages(docs, make_df(spark, spans, PASSAGES_SCHEMA))
    expected = [(case[2], "extra", "extra", [-1] if case[1] else []) for case in cases]
    rows = (
        deduped_df.orderBy("doc_id")
        .select("text", "spans", "row", "source_ids")
        .collect()
    )
    assert list(map(tuple, rows)) == expected


def test_tuned_lsh_bands_meet_target_recall_at_threshold():
    banding = Banding.tuned(0.75)
    assert (
        banding.collision_chance(0.75) >= 0.995 > 0.05 > banding.collision_chance(0.3)
    )
    # Two 70-shingle texts offset by 10 words have a Jaccard similarity of exactly 0.75.
    word_lists = [generate_words(seed, 84) for seed in range(3000)]
    words = Words.spaced(
        pa.array(
            [
                " ".join(word_list[offset:][:74])
                for word_list in word_lists
                for offset in (0, 10)
            ]
        )
    )
    keys = banding.keys(words.shingle_sets(words.bounds[:-1], words.counts, 5))
    collisions = keys[::2] == keys[1::2]
    assert np.mean(collisions) == pytest.approx(0.75**banding.rows, abs=0.01)
    assert np.mean(collisions.any(axis=1)) >= 0.99


def test_handles_invalid_ids_and_empty_input(spark, no_docs):
    docs = make_docs_with_invalid_ids(spark)
    deduped_df = remove_passages(docs, find_duplicate_passages(docs))
    assert_same_rows(deduped_df.select("doc_id", "text"), [(-1, "b"), (2**62, "c c")])
    assert not remove_passages(no_docs, find_duplicate_passages(no_docs)).collect()
