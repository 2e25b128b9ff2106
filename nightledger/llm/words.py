"""Tokenization, word hashing and shingling for a batch of texts, computed on the UTF-8 bytes."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from nightledger.llm.arrays import (
    to_binary_column,
    counts_to_bounds,
    flatten_bytes,
    mix64,
    concat_ranges,
    segment_sums,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_HASH_BYTES = 64
# An odd multiplier is invertible modulo 2^64, so any n-gram can be hashed from two prefix sums.
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_ROLLING_HASH_BASE_INVERSE = pow(_ROLLING_HASH_BASE, -1, 2**64)


def between(data: np.ndarray, min_char: str, max_char: str) -> np.ndarray:
    """Return a mask of the bytes between ``min_char`` and ``max_char``, inclusive."""
    return data - np.uint8(ord(min_char)) <= ord(max_char) - ord(min_char)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words.

    ``data`` holds the texts, each followed by a newline, and ``text_bounds`` their byte offsets.
    Word ``w`` is ``data[starts[w]:ends[w]]``, and ``bounds`` holds the word offsets of each text.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def spaced(cls, texts: pa.Array, lower: bool = True) -> "Words":
        """Tokenize on ASCII whitespace, lowercasing A-Z if ``lower`` is set."""
        data, text_bounds = _flatten_with_newlines(
            pc.ascii_lower(texts) if lower else texts
        )
        return cls._marked(
            data, text_bounds, ~((data == ord(" ")) | between(data, "\t", "\r"))
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
        data, text_bounds = _flatten_with_newlines(pc.ascii_lower(texts))
        in_word = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
        return cls._marked(data, text_bounds, in_word)

    @classmethod
    def _marked(
        cls, data: np.ndarray, text_bounds: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        transitions = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = transitions[::2].copy()
        ends = transitions[1::2].copy()
        return cls(
            data,
            text_bounds,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        return to_binary_column(
            self.data[self.in_word], counts_to_bounds(self.ends - self.starts)
        )

    def line_bounds(self) -> np.ndarray:
        """Return the word offsets of each line, skipping lines with no words."""
        line_ends = np.searchsorted(self.starts, np.flatnonzero(self.data == ord("\n")))
        return np.unique(np.append(0, line_ends))

    def run_hashes(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a position-independent 64-bit hash of each word n-gram."""
        prefix_sums, inverse_powers = self._rolling
        return mix64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def shingle_sets(
        self, start_indices: np.ndarray, word_counts: np.ndarray, width: int
    ) -> "ShingleSets":
        """Build the set of ``width``-word shingles for each span of words.

        A span shorter than ``width`` yields one shingle, and an empty span yields the empty set.
        """
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
        )
        lengths = np.repeat(np.minimum(word_counts, width), shingle_counts)
        hashes = self.run_hashes(concat_ranges(start_indices, shingle_counts), lengths)
        return ShingleSets.of(
            (hashes >> (64 - ShingleSets.BITS)).view(np.int64), shingle_counts
        )

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        num_words = len(self.starts)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        powers = np.cumprod(np.full(num_words, _ROLLING_HASH_BASE, np.uint64))
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return prefix_sums, np.cumprod(
            np.full(num_words, _ROLLING_HASH_BASE_INVERSE, np.uint64)
        )


@dataclass(frozen=True)
class ShingleSets:
    """Sets of ``BITS``-bit shingle hashes, each sorted in ascending order."""

    BITS = 56

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray) -> "ShingleSets":
        """Sort consecutive segments of ``counts`` hashes in place, then deduplicate each one."""
        bounds = counts_to_bounds(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_new = np.diff(hashes, prepend=-1) != 0
        is_new[bounds[:-1][counts > 0]] = True
        return cls(hashes[is_new], counts_to_bounds(segment_sums(is_new, bounds)))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def fingerprints(self) -> dict[str, np.ndarray]:
        """Return a 128-bit digest of each set, as the columns ``print_high`` and ``print_low``."""
        spans = pairwise(self.bounds.tolist())
        digests = b"".join(
            xxhash.xxh3_128_digest(self.hashes[start:end]) for start, end in spans
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        return {"print_high": high, "print_low": low}


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_HASH_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending]) ^ chunk
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return mix64(hashes)


def _flatten_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    return flatten_bytes(
        pc.binary_join_element_wise(texts.fill_null(""), empty, newline)
    )
