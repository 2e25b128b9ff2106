"""Remove long passages that already occur in an earlier document.

Earlier means a smaller ``doc_id``. Two kinds of passage are removed, both of at least ``min_words``
words: consecutive paragraphs, however short, that are near duplicates of paragraphs in a single
earlier document (``paragraph_minhash``), and verbatim duplicates at any position
(``sliding_minhash``). Shorter duplicates and duplicates within one document are kept. Words are
split on ASCII whitespace and compared after ASCII lowercasing.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nightledger.llm.arrays import (
    to_binary_column,
    counts_to_bounds,
    merge_spans,
    concat_ranges,
    segment_sums,
)
from nightledger.llm.blocks import block_column
from nightledger.llm.corpus import deduplicate_by_id, quoted, select_texts_by_id
from nightledger.llm.jaccard_join import SHINGLE_WORDS, THRESHOLD
from nightledger.llm.paragraph_minhash import Banding, CollidingParagraphs
from nightledger.llm.sieve import join_by_id
from nightledger.llm.sliding_minhash import CollidingWindows
from nightledger.llm.words import Words
from nightledger.operators.relational import aggregate, with_pushdown_barrier
from nightledger.storage.scratch import materialize, workspace

MIN_WORDS = 50

_ADDED_COLUMNS = ("n_removed_words", "source_ids")


def find_duplicate_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    threshold: Fraction = THRESHOLD,
    width: int = SHINGLE_WORDS,
    banding: Banding | None = None,
) -> DataFrame:
    """Find passages to remove: ``doc_id``, ``first_word``, ``n_words``, ``source_id``, ``kind``.

    ``source_id`` is an earlier document containing the passage, and ``kind`` is ``paragraph`` or
    ``verbatim``; passages may overlap. Null, empty and short texts yield no passages. Null and
    duplicate ids are handled as in ``corpus.deduplicate_by_id``. All verbatim duplicates are found.
    Near duplicates are found with the recall that ``banding`` is tuned for, by default 0.995 at the
    threshold and higher above it.
    """
    texts = select_texts_by_id(docs)
    banding = banding or Banding.tuned(threshold)
    with workspace(docs.sparkSession) as work:
        paragraphs = CollidingParagraphs.find(work, texts, width, threshold, banding)
        windows = CollidingWindows.find(work, texts, min_words)
        candidate_spans = paragraphs.suspects().join(
            windows.suspects(), "doc_id", "full"
        )
        candidates = work.store(join_by_id(texts, work.store(candidate_spans), "inner"))
        near_duplicates = paragraphs.repeats(candidates, min_words).selectExpr(
            "*", "'paragraph' AS kind"
        )
        exact_duplicates = windows.repeats(candidates).selectExpr(
            "*", "'verbatim' AS kind"
        )
        return materialize(near_duplicates.unionByName(exact_duplicates))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages found by :func:`find_duplicate_passages` from each document's ``text``.

    Adds ``n_removed_words`` and the sorted ``source_ids``, replacing any columns with those names.
    Of the whitespace around a removed span, the side with more line breaks is kept. A text with
    nothing to remove, including null, is unchanged; a text with all words removed becomes empty.
    """
    spans_by_doc = aggregate(
        passages,
        ["doc_id"],
        "collect_list(struct(first_word, n_words)) AS spans",
        "sort_array(collect_set(source_id)) AS source_ids",
    )
    unique_docs = deduplicate_by_id(docs).selectExpr("doc_id", "struct(*) AS row")
    text_expr = "IF(spans IS NULL, NULL, make_valid_utf8(row.text)) AS text"
    return_type = "struct<text: string, n_removed: bigint>"
    cleaned_col = block_column(
        docs.sparkSession, _remove_spans, return_type, text_expr, "spans"
    )
    select_exprs = [
        (
            "IF(spans IS NULL, row.text, cut.text) AS text"
            if name == "text"
            else f"row.{quoted(name)}"
        )
        for name in docs.columns
        if name not in _ADDED_COLUMNS
    ]
    cleaned_docs = with_pushdown_barrier(
        join_by_id(unique_docs, materialize(spans_by_doc), "left").withColumn(
            "cut", cleaned_col
        )
    )
    return cleaned_docs.selectExpr(
        *select_exprs,
        "cut.n_removed AS n_removed_words",
        "coalesce(source_ids, array()) AS source_ids",
    )


def _remove_spans(block: pa.RecordBatch) -> pa.Array:
    words = Words.spaced(block["text"], lower=False)
    spans = block["spans"]
    span_starts, word_counts = (field.to_numpy() for field in spans.flatten().flatten())
    # Offset each document to keep its spans separate, and extend spans by one to merge adjacent ones.
    span_starts = span_starts + (
        np.repeat(np.arange(len(block)), spans.value_lengths().fill_null(0)) << 32
    )
    merged_starts, merged_ends = merge_spans(span_starts, span_starts + word_counts + 1)
    doc_indices = merged_starts >> 32
    word_counts = merged_ends - merged_starts - 1
    first_words = words.bounds[doc_indices] + (merged_starts & (2**32 - 1))

    byte_starts, byte_ends = _byte_spans_with_margin(
        words, doc_indices, first_words, first_words + word_counts - 1
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = False
    keep_mask[words.text_bounds[1:] - 1] = False
    texts = to_binary_column(
        words.data[keep_mask],
        counts_to_bounds(segment_sums(keep_mask, words.text_bounds)),
    )
    removed_counts = np.bincount(doc_indices, word_counts, len(block)).astype(np.int64)
    return pa.StructArray.from_arrays(
        [texts.cast(pa.string()), removed_counts], ["text", "n_removed"]
    )


def _byte_spans_with_margin(
    words: Words,
    doc_indices: np.ndarray,
    first_words: np.ndarray,
    last_words: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte range of each word span, including the adjacent whitespace to remove."""
    at_doc_start = first_words == words.bounds[doc_indices]
    at_doc_end = last_words + 1 == words.bounds[doc_indices + 1]
    start = words.starts[first_words]
    end = words.ends[last_words]
    padded_start = np.where(
        at_doc_start, words.text_bounds[doc_indices], words.ends[first_words - 1]
    )
    next_start = words.starts[np.minimum(last_words + 1, len(words.starts) - 1)]
    padded_end = np.where(
        at_doc_end, words.text_bounds[doc_indices + 1] - 1, next_start
    )
    newlines = np.flatnonzero(words.data == ord("\n"))
    newlines_before = np.searchsorted(newlines, start) - np.searchsorted(
        newlines, padded_start
    )
    newlines_after = np.searchsorted(newlines, padded_end) - np.searchsorted(
        newlines, end
    )
    at_boundary = at_doc_start | at_doc_end
    keep_trailing = newlines_after > newlines_before
    byte_starts = np.where(at_boundary | keep_trailing, padded_start, start)
    return byte_starts, np.where(at_boundary | ~keep_trailing, padded_end, end)
