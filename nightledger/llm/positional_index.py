"""A positional inverted index of a corpus, with phrase and proximity search.

The index is a Parquet table of *segments*. A segment covers one block of documents, whose words are
numbered consecutively, and stores a sorted posting list of positions per term. Even the most
frequent term's postings are spread over all segments, and neither indexing nor search shuffles.

Phrase search starts from the rarest term in each segment: its positions, minus its offset in the
phrase, are the candidate starts, which are intersected with the other posting lists, rarest first.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from nightledger.llm.arrays import (
    counts_to_bounds,
    to_list_column,
    merge_spans,
    parent_indices,
    concat_ranges,
    slice_by_budget,
)
from nightledger.llm.blocks import Columns, map_batches, map_blocks
from nightledger.llm.corpus import sanitize_text, select_texts_by_id
from nightledger.llm.words import Words
from nightledger.operators.relational import union_all
from nightledger.storage.scratch import materialize

_SEGMENT_SCHEMA = (
    "doc_ids array<bigint>, doc_lengths array<bigint>, "
    "terms array<binary>, list_lengths array<int>, positions binary"
)
_MATCH_SCHEMA = "doc_id bigint, item_id string, start bigint, end bigint"
# Keep row groups small: each segment is a multi-megabyte row, and readers load a whole row group.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}
_CANDIDATES_PER_BATCH = 2**19


@dataclass(frozen=True)
class PositionalIndex:
    """Stored index segments. Text is tokenized by ``Words.alphanumeric``; terms match exactly."""

    segments: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, location: str) -> "PositionalIndex":
        """Index every word of every ``text`` and write to ``location``, which must not exist.

        A null text has no words. Null and duplicate ids are handled as in ``corpus.deduplicate_by_id``.
        """
        segments = map_blocks(
            select_texts_by_id(docs), _build_index_segment, _SEGMENT_SCHEMA
        )
        segments.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(location)
        return cls.open(docs.sparkSession, location)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "PositionalIndex":
        """Open the index stored at ``location``."""
        return cls(spark.read.schema(_SEGMENT_SCHEMA).parquet(location))

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed document."""
        inline_expr = "inline(arrays_zip(doc_ids, doc_lengths)) AS (doc_id, n_words)"
        return self.segments.selectExpr(inline_expr)

    def search(
        self,
        items: DataFrame,
        width: int,
        slop: int = 0,
        item_bytes_per_pass: int = 2**21,
    ) -> DataFrame:
        """Find where windows of ``items`` (``item_id``, ``text``) occur in the documents.

        A window is ``width`` consecutive words of an item, or all words of a shorter one; an item
        without words has none. With ``slop`` 0 it must match as an exact phrase. Otherwise each
        word may occur up to ``slop`` positions after its expected position in the phrase.

        Returns ``doc_id``, ``item_id`` as a string, and the word offsets ``start`` and ``end``
        (exclusive). Overlapping matches of one item's text are merged. Items are broadcast in
        batches of about ``item_bytes_per_pass``, with one pass over the index per batch.
        """
        items = items.selectExpr(
            "string(item_id) AS item_id", sanitize_text()
        ).distinct()
        total_bytes = items.selectExpr("sum(octet_length(text))").first()[0] or 0
        n_passes = total_bytes // item_bytes_per_pass + 1
        pass_expr = f"pmod(xxhash64(item_id, text), {n_passes})"
        return union_all(
            self._pass(items.where(f"{pass_expr} = {pass_id}"), width, slop)
            for pass_id in range(n_passes)
        )

    def _pass(self, items: DataFrame, width: int, slop: int) -> DataFrame:
        broadcast_items = items.sparkSession.sparkContext.broadcast(
            items.where("text <> ''").toArrow()
        )

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            windows = _Windows.of(broadcast_items.value, width)
            for batch in batches:
                for row in range(len(batch)):
                    yield _Segment(batch, row).matches(windows, slop)

        matches = materialize(
            map_batches(self.segments, search_partition, _MATCH_SCHEMA)
        )
        broadcast_items.unpersist()
        return matches


def _build_index_segment(block: pa.RecordBatch) -> Columns:
    words = Words.alphanumeric(block["text"])
    terms = words.spellings().dictionary_encode()
    term_ids = terms.indices.to_numpy().astype(np.int64)
    postings = np.sort(term_ids << 32 | np.arange(len(term_ids)))
    list_columns = {
        "doc_ids": block["doc_id"],
        "doc_lengths": words.counts,
        "terms": terms.dictionary,
        "list_lengths": np.bincount(term_ids),
    }
    segment_row = {
        name: to_list_column(values, [0, len(values)])
        for name, values in list_columns.items()
    }
    return segment_row | {"positions": [postings.astype("<u4").tobytes()]}


@dataclass(frozen=True)
class _Windows:
    """Query windows: spans of ``lengths`` words at ``firsts`` in the dictionary-encoded items."""

    width: int
    item_ids: pa.Array
    terms: pa.Array
    codes: np.ndarray
    items: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, width: int) -> "_Windows":
        words = Words.alphanumeric(items["text"].combine_chunks())
        terms = words.spellings().dictionary_encode()
        ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        window_counts = np.where(
            words.counts > 0, np.maximum(words.counts - width + 1, 1), 0
        )
        return cls(
            width=width,
            item_ids=ids.dictionary,
            terms=terms.dictionary,
            codes=terms.indices.to_numpy(),
            items=np.repeat(ids.indices.to_numpy().astype(np.int64), window_counts),
            firsts=concat_ranges(words.bounds[:-1], window_counts),
            lengths=np.repeat(np.minimum(words.counts, width), window_counts),
        )


class _Segment:
    """One index segment. A posting packs a term id (high 32 bits) and a position (low 32 bits)."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self._doc_ids = batch["doc_ids"][row].values
        self._doc_bounds = counts_to_bounds(batch["doc_lengths"][row].values.to_numpy())
        self._terms = batch["terms"][row].values.cast(pa.large_binary())
        self._list_lengths = batch["list_lengths"][row].values.to_numpy()
        self._list_bounds = counts_to_bounds(self._list_lengths)
        positions = np.frombuffer(batch["positions"][row].as_buffer(), "<u4")
        postings = parent_indices(self._list_bounds) << 32 | positions
        self._postings = np.append(postings, np.iinfo(np.int64).max)

    def matches(self, windows: _Windows, slop: int) -> Columns:
        """Return the merged spans in which each item occurs."""
        starts = ends = np.zeros(0, np.int64)
        for item_indices, term_ids, offsets in self._rarest_first(windows, slop):
            window, first_pos, last_pos = self._intersect(term_ids, offsets, slop)
            item_base = item_indices[window] << 32
            starts, ends = merge_spans(
                np.append(starts, item_base + first_pos),
                np.append(ends, item_base + last_pos + 1),
            )
        item_indices, first_pos = np.divmod(starts, 2**32)
        doc_indices = np.searchsorted(self._doc_bounds, first_pos, "right") - 1
        start = first_pos - self._doc_bounds[doc_indices]
        return {
            "doc_id": self._doc_ids.take(doc_indices),
            "item_id": windows.item_ids.take(item_indices),
            "start": start,
            "end": start + ends - starts,
        }

    def _rarest_first(
        self, windows: _Windows, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of items, term ids and offsets for windows with no missing term."""
        local_ids = (
            pc.index_in(windows.terms, self._terms)
            .fill_null(-1)
            .to_numpy()[windows.codes]
        )
        missing_before = counts_to_bounds(local_ids < 0)
        has_all_terms = (
            missing_before[windows.firsts + windows.lengths]
            == missing_before[windows.firsts]
        )
        # Pad short windows by repeating the last word, so that all have the same width.
        offsets = np.minimum(
            np.arange(windows.width), windows.lengths[has_all_terms, None] - 1
        )
        term_ids = local_ids[windows.firsts[has_all_terms, None] + offsets].astype(
            np.int64
        )
        order = np.argsort(self._list_lengths[term_ids], axis=1)
        term_ids, offsets = (
            np.take_along_axis(array, order, axis=1) for array in (term_ids, offsets)
        )
        item_indices = windows.items[has_all_terms]
        budget = _CANDIDATES_PER_BATCH // (slop + 1)
        for batch_slice in slice_by_budget(self._list_lengths[term_ids[:, 0]], budget):
            yield item_indices[batch_slice], term_ids[batch_slice], offsets[batch_slice]

    def _intersect(
        self, term_ids: np.ndarray, offsets: np.ndarray, slop: int
    ) -> list[np.ndarray]:
        """Intersect posting lists; return each match's window index and first and last position."""
        counts = self._list_lengths[term_ids[:, 0]]
        anchors = self._postings[
            concat_ranges(self._list_bounds[term_ids[:, 0]], counts)
        ] & (2**32 - 1)
        window = np.repeat(np.arange(len(term_ids)), counts * (slop + 1))
        doc = np.repeat(
            np.searchsorted(self._doc_bounds, anchors, "right") - 1, slop + 1
        )
        start = (anchors[:, None] - np.arange(slop + 1)).ravel() - offsets[window, 0]
        first_pos = self._doc_bounds[doc + 1]
        last_pos = self._doc_bounds[doc]
        for rank in range(term_ids.shape[1]):
            term_base = term_ids[window, rank] << 32
            expected_pos = start + offsets[window, rank]
            min_pos = np.maximum(expected_pos, self._doc_bounds[doc])
            next_pos = (
                self._postings[np.searchsorted(self._postings, term_base + min_pos)]
                - term_base
            )
            in_range = next_pos <= np.minimum(
                expected_pos + slop, self._doc_bounds[doc + 1] - 1
            )
            state = (
                window,
                doc,
                start,
                np.minimum(first_pos, next_pos),
                np.maximum(last_pos, next_pos),
            )
            window, doc, start, first_pos, last_pos = (
                column[in_range] for column in state
            )
        return [window, first_pos, last_pos]
