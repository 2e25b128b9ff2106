"""Test section token counts against a reference that assigns each full-text token to a section."""

from collections import Counter
from random import Random

import pytest

from nightledger.llm import queries
from nightledger.llm.encoding import tokenizer_path
from nightledger.llm.token_counts import CrossingRule, count_by_fields, count_by_spans
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_docs_with_invalid_ids

TOKENIZER = "byte_bpe_50k.json"


def expected_token_counts(text, spans, rule=CrossingRule.MAJORITY):
    section_by_pos = {}
    valid_spans = [
        (span[0], i, span[1])
        for i, span in enumerate(spans)
        if span and None not in span
    ]
    for start, section, end in sorted(valid_spans):
        section_by_pos = dict.fromkeys(range(start, end), section) | section_by_pos
    counts = [0] * len(spans)
    n_crossing = 0
    offsets = plain.encode_text(text, TOKENIZER).offsets
    for start, end in offsets:
        if overlaps := Counter(
            section_by_pos[pos] for pos in range(start, end) if pos in section_by_pos
        ):
            majority = max(overlaps, key=overlaps.get)
            first, *_, last = *overlaps, *overlaps
            counts[
                {
                    CrossingRule.FIRST: first,
                    CrossingRule.LAST: last,
                    CrossingRule.MAJORITY: majority,
                }[rule]
            ] += 1
            n_crossing += overlaps[majority] < end - start
    return len(offsets), n_crossing, len(offsets) - sum(counts), counts


def split_spans(text, separator):
    spans, start = [], 0
    for part in [] if text is None else text.split(separator):
        spans.append((start, start + len(part)))
        start += len(part) + len(separator)
    return spans


def collect_by_doc_id(counts_df):
    return {row.doc_id: tuple(row[1:]) for row in counts_df.collect()}


def test_sample_line_token_counts_match_reference(spark, sample_dir, sample_docs):
    assert collect_by_doc_id(queries.line_token_counts(spark, sample_dir)) == {
        row.doc_id: expected_token_counts(row.text, split_spans(row.text, "\n"))
        for row in sample_docs.collect()
    }


def test_handles_edge_case_texts_with_letter_separator(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert collect_by_doc_id(
        count_by_fields(docs, "split(text, 'e')", "e", tokenizer_path(TOKENIZER))
    ) == {
        doc_id: expected_token_counts(text, split_spans(text, "e"))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


@pytest.mark.parametrize("rule", CrossingRule)
def test_handles_unordered_overlapping_and_invalid_spans(spark, rule):
    rng, rows = Random(0), []
    for doc_id, text in enumerate(EDGE_CASE_TEXTS[:13] * 20):
        starts = rng.choices(range(60), k=rng.randrange(25))
        spans = [(start, start + rng.randrange(-1, 6)) for start in starts]
        rows.append(
            (doc_id, text, [*spans, None, (None, 5), (5, None)] if doc_id % 7 else None)
        )
    schema = "doc_id int, text string, at array<struct<start: int, end: int>>"
    docs = spark.createDataFrame(rows, schema)
    assert collect_by_doc_id(
        count_by_spans(docs, "at", tokenizer_path(TOKENIZER), rule)
    ) == {
        doc_id: expected_token_counts(text, spans or [], rule)
        for doc_id, text, spans in rows
    }


def test_handles_null_fields_duplicate_rows_and_empty_input(spark, no_docs):
    def count_tokens(docs):
        return count_by_fields(
            docs, "array(source, text)", "\n", tokenizer_path(TOKENIZER)
        )

    actual = sorted(
        row.section_tokens
        for row in count_tokens(make_docs_with_invalid_ids(spark)).collect()
    )
    assert actual == [[0, 1]] * 4 + [[0, 2]]
    assert not count_tokens(no_docs).collect()
