"""Test that packing places every token exactly once and fills sequences to near capacity."""

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm import queries
from nightledger.llm.encoding import tokenizer_path
from nightledger.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_pieces_to_sequences,
)
from nightledger.llm.packing_plan import (
    best_fit_decreasing,
    plan_sequences,
    sequence_count,
)
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_invalid_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

TOKENIZER = "byte_bpe_50k.json"


def count_bins_sequentially(counts, capacity):
    remaining_capacities = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 12)))
def test_plan_packs_all_pieces_in_no_more_sequences_than_best_fit(counts):
    plan = plan_sequences(counts, 40)
    assert all(sum(pattern.lengths) <= 40 and pattern.repeats for pattern in plan)
    assert (
        Counter(sum((pattern.lengths * pattern.repeats for pattern in plan), ()))
        == counts
    )
    assert (
        sequence_count(plan)
        <= sequence_count(best_fit_decreasing(counts, 40))
        == count_bins_sequentially(counts, 40)
    )


@pytest.mark.parametrize(
    "lengths", [(44, 33, 23), (35, 25, 21, 19), (22, 22, 22, 17, 17)]
)
def test_exact_fit_patterns_beat_best_fit_at_large_counts(lengths):
    counts = {length: 10**12 * copies for length, copies in Counter(lengths).items()}
    assert sequence_count(plan_sequences(counts, 100)) == 10**12
    assert sequence_count(best_fit_decreasing(counts, 100)) > 10**12


def test_sample_packing_is_near_optimal(spark, sample_dir, sample_docs):
    expected = []
    for row in sample_docs.collect():
        token_ids = np.array([*plain.encode_text(row.text, TOKENIZER).ids, 0], "<u4")
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (row.doc_id, piece, start, end - start, crc32(token_ids[start:end]))
            )
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert_same_rows([row[:5] for row in pieces], expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and len(lengths) <= sum(lengths) // 2048 + 2


def test_edge_case_texts_round_trip_through_assembled_sequences(spark):
    pieces = tokenize_and_split(
        documents(spark, EDGE_CASE_TEXTS), tokenizer_path(TOKENIZER), 401, 7
    )
    assignments = assign_pieces_to_sequences(pieces, 401)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assignments).collect()
    }
    restored = defaultdict(list)
    for row in sorted(assignments.collect()):
        sequence = sequences[row.sequence_id]
        assert (row.doc_id, row.offset) in zip(
            sequence.doc_ids, sequence.offsets, strict=True
        )
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        restored[row.doc_id] += token_ids[row.offset : row.offset + row.length]
    assert list(restored.values()) == [
        [*plain.encode_text(t, TOKENIZER).ids, 7] for t in EDGE_CASE_TEXTS
    ]


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces = with_conflicting_columns(
        spark.range(3000).selectExpr("id AS doc_id")
    ).selectExpr(
        "* EXCEPT (length, piece)", "0 AS piece", "IF(doc_id % 3 = 0, 6L, 2L) AS length"
    )
    assignments = assign_pieces_to_sequences(pieces, 10).collect()
    assert sequence_lengths(assignments) == [10] * 1000
    assert_same_rows(assign_pieces_to_sequences(pieces.repartition(7), 10), assignments)
    with pytest.raises(ValueError, match="1000 pieces"):
        assign_pieces_to_sequences(pieces, 5)


def test_handles_invalid_ids_and_empty_input(spark, no_docs):
    def pack_documents(docs):
        return assign_pieces_to_sequences(
            tokenize_and_split(docs, tokenizer_path(TOKENIZER), 8, 0), 8
        )

    assert_same_rows(
        pack_documents(make_docs_with_invalid_ids(spark)).select("doc_id", "length"),
        [(-1, 2), (2**62, 3)],
    )
    assert not pack_documents(no_docs).collect()
