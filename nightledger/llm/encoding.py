"""Encode texts as token ids using a ``tokenizers`` JSON file.

A tokenizer spends most of its time on repeated words. When the pre-tokenizer is known to end a
token before whitespace and punctuation, texts are split into chunks at those boundaries and each
worker caches the encoded chunks. The ids and offsets match those from encoding the whole text.
"""

import json
import os
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from nightledger.llm.arrays import (
    to_binary_column,
    counts_to_bounds,
    flatten_bytes,
    concat_ranges,
    slice_by_budget,
)
from nightledger.llm.words import between

_REMEMBERED_BYTES = 6 * 2**20
_OFFSET_BYTES = 8
_BYTES_PER_CALL = 2**16

# With these normalizers and this split pattern, no token crosses a chunk boundary.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


class Tokens(NamedTuple):
    """Tokens for a batch of texts; ``spans`` holds each token's code point offsets in its text."""

    ids: np.ndarray
    bounds: np.ndarray
    spans: np.ndarray | None = None

    def ended_by(self, eos_id: int) -> "Tokens":
        """Return the token ids with ``eos_id`` appended to each text."""
        ids = np.insert(self.ids, self.bounds[1:], eos_id)
        return Tokens(ids, self.bounds + np.arange(len(self.bounds)))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer loaded on the driver and broadcast to the executors.

    Special token strings in the input are encoded as ordinary text, and truncation is disabled.
    """

    _encoder: Broadcast
    vocabulary_size: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, with_spans: bool = False
    ) -> "SharedTokenizer":
        """Read the ``tokenizers`` JSON file at ``path``."""
        config = Path(path).read_text(encoding="utf-8")
        vocab_size = Tokenizer.from_str(config).get_vocab_size()
        return cls(
            spark.sparkContext.broadcast(_CachingEncoder(config, with_spans)),
            vocab_size,
        )

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize each text in full without adding special tokens; null yields no tokens."""
        return self._encoder.value.encode(texts)


class _CachingEncoder:
    """A tokenizer with a bounded cache of encoded chunks.

    As a broadcast value, it stays alive on a worker only while tasks keep using it.
    """

    def __init__(self, config: str, with_spans: bool):
        self._config = config
        self._may_cut = _supports_chunking(json.loads(config))
        self._with_spans = with_spans
        self._chunks = pa.array([], pa.large_string())
        self._known = Tokens(
            np.zeros(0, "<u4"), np.zeros(1, np.int64), np.zeros((0, 2), np.int32)
        )
        self._reuses = np.zeros(0, np.int32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._config)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> Tokens:
        data, text_bounds = flatten_bytes(texts)
        is_boundary = _cuts(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = to_binary_column(data, chunk_bounds).view(pa.large_string())
        first_chunks = np.searchsorted(chunk_bounds, text_bounds)

        dict_encoded = chunks.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        token_starts = self._known.bounds[cache_indices]
        counts = self._known.bounds[cache_indices + 1] - token_starts
        token_indices = concat_ranges(token_starts, counts)
        tokens = Tokens(
            self._known.ids[token_indices], counts_to_bounds(counts)[first_chunks]
        )
        if not self._with_spans:
            return tokens
        chunk_starts = counts_to_bounds(pc.utf8_length(chunks).to_numpy())
        text_starts = np.repeat(chunk_starts[first_chunks[:-1]], np.diff(first_chunks))
        shifts = np.repeat((chunk_starts[:-1] - text_starts).astype(np.int32), counts)
        return tokens._replace(
            spans=self._known.spans.take(token_indices, axis=0) + shifts[:, None]
        )

    def _entries(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and caching any misses."""
        if self._chunks.nbytes > _REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[hits]] = hits
        self._reuses[hits] += 1
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        self._learn(chunks.take(misses))
        return cache_indices

    def _learn(self, chunks: pa.Array) -> None:
        tokenizer = self._tokenizer
        encode = (
            tokenizer.encode_batch if self._with_spans else tokenizer.encode_batch_fast
        )
        ids = [self._known.ids]
        counts = [np.diff(self._known.bounds)]
        spans = [self._known.spans]
        for batch_slice in slice_by_budget(
            pc.binary_length(chunks).to_numpy(), _BYTES_PER_CALL
        ):
            encodings = encode(
                chunks[batch_slice].to_pylist(), add_special_tokens=False
            )
            counts.append(np.fromiter(map(len, encodings), np.int64))
            ids.append(
                np.fromiter(chain.from_iterable(enc.ids for enc in encodings), "<u4")
            )
            if self._with_spans:
                offsets = chain.from_iterable(enc.offsets for enc in encodings)
                spans.append(
                    np.fromiter(chain.from_iterable(offsets), np.int32).reshape(-1, 2)
                )
        bounds = counts_to_bounds(np.concatenate(counts))
        cached_tokens = Tokens(np.concatenate(ids), bounds, np.concatenate(spans))
        self._chunks, self._known = (
            pa.concat_arrays([self._chunks, chunks]),
            cached_tokens,
        )
        self._reuses = np.pad(self._reuses, (0, len(chunks)))

    def _forget(self) -> None:
        """Evict least frequently used chunks down to 2/3 of capacity and halve the hit counts."""
        hit_order = np.argsort(-self._reuses, kind="stable")
        sizes = pc.binary_length(self._chunks).to_numpy()[hit_order] + _OFFSET_BYTES
        retained = np.sort(hit_order[np.cumsum(sizes) <= 2 * _REMEMBERED_BYTES // 3])
        ids, bounds, spans = self._known
        counts = np.diff(bounds)[retained]
        token_indices = concat_ranges(bounds[retained], counts)
        spans = spans[token_indices] if self._with_spans else spans
        self._known = Tokens(ids[token_indices], counts_to_bounds(counts), spans)
        self._chunks, self._reuses = (
            self._chunks.take(retained),
            (self._reuses[retained] + 1) // 2,
        )


def _cuts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are guaranteed pre-token boundaries.

    These occur before whitespace that follows a visible character, and before punctuation that
    follows an ASCII letter. U+00C0 to U+07FF count as visible, since none of them is whitespace.
    """
    is_visible = between(data, "!", "~")
    is_visible[1:] |= between(data[:-1], "\xc3", "\xdf")
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_letter = between(data | 0x20, "a", "z")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & is_whitespace[1:]
    word_ends = np.flatnonzero(is_letter[:-1] & ~(is_letter | is_whitespace)[1:]) + 1
    is_boundary[word_ends] = _IS_PUNCTUATION[data[word_ends]]
    return is_boundary


def _supports_chunking(config: dict) -> bool:
    """Return whether the boundaries from :func:`_cuts` are safe for this tokenizer config."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = config.get(component)
        return step.get(sequence_key, [step]) if step else []

    def is_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def splits_words(step: dict) -> bool:
        if step["type"] == "Split":
            keeps_matches = step["invert"] and step["behavior"] == "Removed"
            return keeps_matches and step["pattern"] == {"Regex": _WORD_PATTERN}
        return is_byte_level(step) and step.get("use_regex", True)

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and splits_words(pre_tokenizers[0])
        and all(map(is_byte_level, pre_tokenizers[1:]))
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and not config.get("post_processor")
    )
