"""Count tokens per section from a single encoding of the whole document.

Encoding sections separately produces different tokens than a model sees, and counts that do not add
up. Instead, token character spans are joined with section spans. A token inside a section counts
toward it, a token that crosses a boundary is assigned to one section by a :class:`CrossingRule`,
and a token that overlaps no section counts as outside. The counts thus sum to the document total.
"""

from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import (
    counts_to_bounds,
    flatten_lists,
    to_list_column,
    parent_indices,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from nightledger.llm.blocks import Columns, annotate
from nightledger.llm.corpus import sanitize_text
from nightledger.llm.encoding import SharedTokenizer, Tokens

_COUNTS_SCHEMA = (
    "n_tokens bigint, n_crossing bigint, n_outside bigint, section_tokens array<bigint>"
)
# Offset between a block's texts, so their spans share one coordinate space without overlapping.
_TEXT_STRIDE = 2**32


class CrossingRule(Enum):
    """Rule for assigning a boundary-crossing token to one of the sections it overlaps."""

    FIRST = "the first one"
    LAST = "the last one"
    MAJORITY = "the one with most of its characters, and the first of equals"


def count_by_spans(
    docs: DataFrame,
    spans_col: str,
    tokenizer_file: str,
    rule: CrossingRule = CrossingRule.MAJORITY,
) -> DataFrame:
    """Count the tokens of each row's ``text`` by the sections in ``spans_col``.

    ``spans_col`` holds an array of structs, in any order, with ``start`` and exclusive ``end`` in
    code points. Where sections overlap, the overlap belongs to the one that starts first. A section
    that is null or has a null bound is empty, and a null text has no tokens.

    Returns one row per input row, including duplicates: ``doc_id``, ``n_tokens``, ``n_crossing``
    (tokens assigned by ``rule``), ``n_outside`` and ``section_tokens`` (one count per section).
    """
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_file, with_spans=True)

    def count_tokens(block: pa.RecordBatch) -> Columns:
        (starts, bounds), (ends, _) = flatten_lists(block["starts"]), flatten_lists(
            block["ends"]
        )
        return _assign_tokens_to_sections(
            tokenizer.encode(block["text"]), starts, ends, bounds, rule
        )

    def build_bound_expr(field: str) -> str:
        clamped_expr = f"least(greatest(bigint(each.{field}), 0), {_TEXT_STRIDE - 1})"
        return f"transform({spans_col}, each -> IF(each.start < each.end, {clamped_expr}, 0)) AS {field}s"

    sections = docs.selectExpr(
        "doc_id", sanitize_text(), build_bound_expr("start"), build_bound_expr("end")
    )
    return annotate(sections, ["doc_id"], count_tokens, _COUNTS_SCHEMA)


def count_by_fields(
    docs: DataFrame,
    fields_expr: str,
    separator: str,
    tokenizer_file: str,
    rule: CrossingRule = CrossingRule.MAJORITY,
) -> DataFrame:
    """Count tokens like :func:`count_by_spans`, for documents of fields joined by ``separator``.

    ``fields_expr`` is a SQL expression for an array of strings, such as ``array(title, body)``.
    Null fields are treated as empty. Tokens that contain only separators count as outside.
    """
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_file, with_spans=True)

    def count_tokens(block: pa.RecordBatch) -> Columns:
        lengths, bounds = flatten_lists(block["lengths"])
        offsets = counts_to_bounds(lengths + len(separator))
        starts = offsets[:-1] - offsets[bounds[parent_indices(bounds)]]
        tokens = tokenizer.encode(block["text"])
        return _assign_tokens_to_sections(
            tokens, starts, starts + lengths, bounds, rule
        )

    parts_expr = f"transform({fields_expr}, field -> coalesce(make_valid_utf8(field), '')) AS parts"
    concatenated = docs.selectExpr("doc_id", parts_expr).select(
        "doc_id",
        F.array_join("parts", separator).alias("text"),
        F.expr("transform(parts, part -> length(part)) AS lengths"),
    )
    return annotate(concatenated, ["doc_id"], count_tokens, _COUNTS_SCHEMA)


def _assign_tokens_to_sections(
    tokens: Tokens,
    starts: np.ndarray,
    ends: np.ndarray,
    bounds: np.ndarray,
    rule: CrossingRule,
) -> Columns:
    """Count a block's tokens per section; ``bounds`` delimits the sections of each text."""
    token_base, section_base = (
        parent_indices(offsets) * _TEXT_STRIDE for offsets in (tokens.bounds, bounds)
    )
    token_starts = token_base + tokens.spans[:, 0]
    token_ends = np.maximum(token_base + tokens.spans[:, 1], token_starts + 1)
    section_indices, starts, ends = _remove_span_overlaps(
        section_base + starts, section_base + ends
    )

    # Token and section spans are both sorted, so binary search finds each section's tokens.
    overlapping_start = np.searchsorted(token_ends, starts, "right")
    contained_start = np.searchsorted(token_starts, starts)
    contained_end = np.maximum(
        np.searchsorted(token_ends, ends, "right"), contained_start
    )
    overlapping_end = np.searchsorted(token_starts, ends)

    boundary_counts = np.append(
        contained_start - overlapping_start, overlapping_end - contained_end
    )
    token_indices = concat_ranges(
        np.append(overlapping_start, contained_end), boundary_counts
    )
    candidates = np.repeat(np.tile(np.arange(len(section_indices)), 2), boundary_counts)
    intersection_ends = np.minimum(token_ends[token_indices], ends[candidates])
    overlap = intersection_ends - np.maximum(
        token_starts[token_indices], starts[candidates]
    )
    sort_key = {
        CrossingRule.FIRST: candidates,
        CrossingRule.LAST: -candidates,
        CrossingRule.MAJORITY: -overlap,
    }[rule]
    order = np.lexsort((candidates, sort_key, token_indices))
    assigned_sections = section_indices[
        candidates[order[run_bounds(token_indices[order])[:-1]]]
    ]

    crossing_counts = np.bincount(assigned_sections, minlength=bounds[-1])
    section_counts = crossing_counts.copy()
    section_counts[section_indices] += contained_end - contained_start
    totals = np.diff(tokens.bounds)
    return {
        "n_tokens": totals,
        "n_crossing": segment_sums(crossing_counts, bounds),
        "n_outside": totals - segment_sums(section_counts, bounds),
        "section_tokens": to_list_column(section_counts, bounds),
    }


def _remove_span_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort spans and trim overlaps with earlier ones; return non-empty spans' indices and bounds."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    starts[1:] = np.maximum(starts[1:], np.maximum.accumulate(ends)[:-1])
    is_nonempty = starts < ends
    return order[is_nonempty], starts[is_nonempty], ends[is_nonempty]
