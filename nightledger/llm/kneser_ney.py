"""Per-language word n-gram language models with modified Kneser-Ney smoothing.

Words are split on ASCII whitespace and represented as 64-bit hashes, so no vocabulary is built or
truncated. Every n-gram of every distinct text is counted, without pruning.

The model is a table of 64-bit keys and their weights, sharded by key so that frequent words do not
cause skew. It stores each n-gram's count, each context's total count and backoff mass (``spared``,
the mass freed by discounting), and the discounts. Probabilities are computed as
``p(word | context) = (count - discount + spared * p(word | shorter context)) / total``, and an
unseen context backs off entirely to the shorter one (Chen and Goodman, "An Empirical Study of
Smoothing Techniques for Language Modeling"). Only a bounded *head* of the highest-weight entries is
broadcast; the rest are looked up in the shards.

Hashed n-grams are several times larger than their source text, so a large corpus is counted and
scored in passes, each of which releases its disk space before the next. A counting pass covers a
subset of contexts across all texts, and a scoring pass covers a subset of texts. The number of
passes does not affect the results.
"""

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from nightledger.llm.arrays import (
    to_binary_column,
    flatten_bytes,
    mix64,
    run_bounds,
    slice_by_budget,
    segment_sums,
)
from nightledger.llm.blocks import (
    NO_ANNOTATION,
    Annotation,
    Columns,
    annotate,
    map_batches,
    map_blocks,
    map_bucket_pairs,
    map_buckets,
    iter_text_blocks,
)
from nightledger.llm.corpus import sanitize_text
from nightledger.llm.parcels import PARCEL_SCHEMA, pack, unpack
from nightledger.llm.sieve import might_contain
from nightledger.llm.words import Words
from nightledger.operators.relational import aggregate, with_pushdown_barrier, union_all
from nightledger.operators.skew import join_statistics
from nightledger.storage.scratch import (
    Workspace,
    materialize,
    materialize_bucketed,
    released_scratch,
    workspace,
)

# SQL expression for a row's language key; null is treated as a separate language.
LANGUAGE_HASH = "xxhash64(string(lang)) AS language"
# SQL expression for the hash used to detect duplicates of a sanitized text.
TEXT_DIGEST = "xxhash64(text) AS digest"
# The unigram backoff mass is spread uniformly over this many words, seen or unseen.
ASSUMED_VOCAB_SIZE = 2**32

_START_TOKEN = np.uint64(0)
_GRAM, _CONTEXT, _LEVEL = range(3)
_ENTRY_DTYPE = np.dtype([("key", "<i8"), ("weight", "<f4"), ("spared", "<f4")])
_ENTRY_ROW_SCHEMA = "bucket int, contents binary, grades array<int>"
_ROW_HEADER_DTYPE = np.dtype(
    [("first_key", "<i8"), ("is_used", "?", (_ENTRY_DTYPE.itemsize,))]
)
# Most responses are small counts that fit in one byte. This sentinel marks one stored in ``long``.
_LONG_MARKER = 0xFF
_RESPONSE_SCHEMA = "bucket int, shard int, short binary, long binary"
# Per-context statistics: total count, distinct n-grams, and n-grams with a count of exactly 1 to 4.
_CONTEXT_STAT_COLUMNS = ("total", "n_grams", "n1", "n2", "n3", "n4")
_CONTEXT_STATS_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("total", "<i8"),
        *((name, "<u4") for name in _CONTEXT_STAT_COLUMNS[1:]),
    ]
)
_TEXT_PER_SHARD = 2**22
_TEXT_PER_BUCKET = 2**22
_REQUESTERS_PER_SHARD = 2
_ENTRIES_PER_ROW = 2**16
_SHARDS_PER_FILE = 8
_MAX_FILES = 2**16
_NGRAMS_PER_BATCH = 2**20
# Contexts or suffixes from this many n-gram buckets are aggregated together.
_BUCKETS_PER_SUM = 4
_TEXT_PER_PASS = 2**25
_MAX_PASSES = 5
# Size of each counting pass relative to the previous one, as the growing model leaves less disk.
_TAPER_FACTOR = 0.82


@dataclass(frozen=True)
class LanguageModel:
    """The models for all languages, materialized in ``shards`` as rows of encoded entries.

    ``head`` holds the highest-weight entries, indexed by :func:`_build_entry_index`. If
    ``is_whole`` is true, it holds the entire model.
    """

    order: int
    shards: DataFrame
    n_shards: int
    head: Broadcast
    is_whole: bool

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 2, head_entries: int = 2**20
    ) -> "LanguageModel":
        """Train one model per ``lang`` on the deduplicated ``text`` values of ``docs``.

        An ``order`` above 2 memorizes the training texts, including low-quality ones, so use it
        only to score held-out texts. ``head_entries`` caps the number of broadcast entries
        (16 bytes each) and does not affect the results.
        """
        if order < 2:
            raise ValueError(f"the order must be at least 2, not {order}")
        spark = docs.sparkSession
        with workspace(spark) as work:
            texts = docs.selectExpr(LANGUAGE_HASH, sanitize_text()).selectExpr(
                "*", TEXT_DIGEST
            )
            agg_exprs = "count(*) AS n", "max(octet_length(text)) AS n_bytes"
            digests = work.store(aggregate(texts, ["language", "digest"], *agg_exprs))
            n_bytes = digests.selectExpr("sum(n_bytes)").first()[0] or 0
            n_shards = n_bytes // _TEXT_PER_SHARD + 1
            n_passes = min(n_bytes // _TEXT_PER_PASS + 1, _MAX_PASSES)
            n_tasks = max(
                n_shards // _SHARDS_PER_FILE, spark.sparkContext.defaultParallelism
            )
            n_files = min(n_tasks, n_shards, _MAX_FILES)
            with closing(_entries(texts, digests, order, n_shards, n_passes)) as parts:
                repartitioned = (part.repartition(n_files, "bucket") for part in parts)
                shards = materialize_bucketed(spark, repartitioned, "bucket", n_files)
            head, is_whole = _collect_top_entries(shards, head_entries)
        return cls(
            order, shards, n_shards, spark.sparkContext.broadcast(head), is_whole
        )

    def perplexities(
        self, rows: DataFrame, also: Annotation = NO_ANNOTATION
    ) -> DataFrame:
        """Return ``rows``, materialized, with ``text`` replaced by its per-word ``perplexity``.

        ``rows`` must have a sanitized ``text`` and the ``LANGUAGE_HASH`` column. Perplexity is null
        for texts with no words. The columns of ``also`` are computed in the same pass. Unless the
        head holds the entire model, rows are bucketed and each bucket looks up its remaining keys
        in the shards. In that case ``rows`` is read several times, so it must be deterministic.
        """
        order = self.order
        head = self.head
        n_shards = self.n_shards
        passthrough_cols = [name for name in rows.columns if name != "text"]
        added_schema = ", ".join(filter(None, [also.schema, "perplexity double"]))

        def score_block(
            block: pa.RecordBatch, answers: pa.Table | None = None
        ) -> Columns:
            ngrams, bounds = _Grams.of(block, order)
            log_probs = ngrams.log_probabilities(
                partial(_resolve_weights, head.value, n_shards, answers)
            )
            n_words = np.diff(bounds)
            perplexity = np.exp(
                -segment_sums(log_probs, bounds) / np.maximum(n_words, 1)
            )
            return {
                **also.compute(block),
                "perplexity": pa.array(perplexity, mask=n_words == 0),
            }

        def build_requests(bucket: pa.Table) -> Columns:
            keys = _Grams.of(_to_sorted_batch(bucket), order)[0].needed_keys()
            keys = keys[head.value[0].get_indexer(keys) < 0]
            requesters = np.full(len(keys), bucket["bucket"][0].as_py())
            return pack(_assign_shards(keys, n_shards), requesters, keys)

        def score_bucket(bucket: pa.Table, answers: pa.Table) -> Columns:
            block = _to_sorted_batch(bucket)
            return {name: block[name] for name in passthrough_cols} | score_block(
                block, answers
            )

        if self.is_whole:
            return materialize(
                annotate(rows, passthrough_cols, score_block, added_schema)
            )
        spark, scored_parts = rows.sparkSession, []
        schema = ", ".join(
            [rows.select(*passthrough_cols).schema.toDDL(), added_schema]
        )
        with workspace(spark) as work:
            for part, buckets in _iter_scoring_passes(rows):
                with released_scratch(spark):
                    bucketed = materialize_bucketed(
                        spark, [part], "bucket", min(buckets, _MAX_FILES)
                    )
                    responses = self._answers(
                        map_buckets(bucketed, None, build_requests, PARCEL_SCHEMA),
                        buckets,
                    )
                    scored = map_bucket_pairs(
                        bucketed, responses, None, score_bucket, schema
                    )
                    scored_parts.append(work.store(scored))
            return materialize(union_all(scored_parts))

    def _answers(self, requests: DataFrame, n_requesters: int) -> DataFrame:
        """Return one response row per request, with its ``shard`` and weights in request order."""

        def serve_requests(shard: pa.Table, requests: pa.Table) -> Columns:
            requesters, keys = unpack(requests, "<i8")
            weights = _look_up_weights(
                *_build_entry_index(_decode_entries(shard)), keys
            )
            short_values = np.minimum(weights[:, 0], _LONG_MARKER).astype(np.uint8)
            short_values[(short_values != weights[:, 0]) | (weights[:, 1] != 0)] = (
                _LONG_MARKER
            )
            long_indices = np.flatnonzero(short_values == _LONG_MARKER)
            bounds = run_bounds(requesters)
            return {
                "bucket": requesters[bounds[:-1]],
                "shard": requests["bucket"],
                "short": to_binary_column(short_values, bounds),
                "long": to_binary_column(
                    weights[long_indices].ravel(),
                    2 * np.searchsorted(long_indices, bounds),
                ),
            }

        # Every bucket queries every shard, so replicate shards until each serves only a few buckets.
        n_replicas = n_requesters // (_REQUESTERS_PER_SHARD * self.n_shards) + 1
        if n_replicas == 1:
            return map_bucket_pairs(
                self.shards, requests, None, serve_requests, _RESPONSE_SCHEMA
            )
        requests = requests.selectExpr(
            "* EXCEPT (bucket)",
            f"bucket * {n_replicas} + pmod(hash(owners), {n_replicas}) AS bucket",
        )
        replica_expr = f"explode(sequence(bucket * {n_replicas}, (bucket + 1) * {n_replicas} - 1)) AS bucket"
        shards = self.shards.selectExpr("* EXCEPT (bucket)", replica_expr)
        return map_bucket_pairs(
            shards,
            requests,
            self.n_shards * n_replicas,
            serve_requests,
            _RESPONSE_SCHEMA,
        )


class _NgramLevel(NamedTuple):
    """The distinct n-grams of one order, with their contexts and languages.

    Each field is a ``(codes, unique_keys)`` pair, as returned by ``pd.factorize``.
    """

    grams: tuple[np.ndarray, np.ndarray]
    contexts: tuple[np.ndarray, np.ndarray]
    languages: tuple[np.ndarray, np.ndarray]

    def needed_keys(self) -> np.ndarray:
        """Return the n-gram keys, context keys and discount keys, in that order."""
        discount_keys = self.languages[1][:, None] ^ np.arange(4)
        return np.concatenate([self.grams[1], self.contexts[1], discount_keys.ravel()])

    def probabilities(
        self, weights: np.ndarray, lower: np.ndarray | float
    ) -> np.ndarray:
        """Return the interpolated probability of every n-gram.

        ``weights`` is aligned with :meth:`needed_keys`, and ``lower`` holds the lower-order
        probability of each distinct n-gram's suffix.
        """
        (
            (ngram_codes, ngram_keys),
            (context_codes, context_keys),
            (language_codes, _),
        ) = self
        parts = np.split(
            weights.T.astype(np.float64),
            np.cumsum([len(ngram_keys), len(context_keys)]),
            1,
        )
        (counts, _), (totals, backoff_mass), (discounts, _) = parts
        discount = discounts[
            4 * language_codes + np.minimum(counts, 3).astype(np.int64)
        ]
        mass = counts - discount + backoff_mass[context_codes] * lower
        totals = totals[context_codes]
        return np.where(totals > 0, mass / np.maximum(totals, 1), lower)[ngram_codes]


@dataclass(frozen=True)
class _Grams:
    """N-grams of one order, each with a language key and a row of word hashes."""

    languages: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch, order: int) -> tuple["_Grams", np.ndarray]:
        """Return the n-gram ending at each word in a block, and the offsets delimiting each text."""
        words = Words.spaced(block["text"], lower=False)
        columns = np.empty((order, len(words.starts)), np.uint64)
        columns[-1] = words.hashes
        for column in range(order - 1, 0, -1):
            columns[column - 1, 1:] = columns[column, :-1]
            columns[column - 1, words.bounds[:-1][words.counts > 0]] = _START_TOKEN
        return (
            cls(np.repeat(block["language"].to_numpy(), words.counts), columns.T),
            words.bounds,
        )

    def at(self, indices: np.ndarray) -> "_Grams":
        """Select the n-grams at ``indices``."""
        return _Grams(
            self.languages[indices],
            np.stack([column[indices] for column in self.words.T]).T,
        )

    def keys(self, key_type: int = _GRAM) -> np.ndarray:
        """Hash each n-gram to a 64-bit key, seeded by its language and ``key_type``."""
        runs = run_bounds(self.languages)
        keys = mix64(self.languages[runs[:-1]].view(np.uint64) + np.uint64(key_type))
        keys = np.repeat(keys, np.diff(runs))
        for column in self.words.T:
            keys = mix64(keys ^ column)
        return keys.view(np.int64)

    def context_keys(self) -> np.ndarray:
        """Return the key for each n-gram's context total and backoff mass."""
        return _Grams(self.languages, self.words[:, :-1]).keys(_CONTEXT)

    def level_keys(self) -> np.ndarray:
        """Return each n-gram's (language, order) key. XOR with 1, 2 or 3 gives a discount key."""
        return _Grams(self.languages, self.words[:, :0]).keys(
            _LEVEL + self.words.shape[1]
        )

    def added_up(self, counts: np.ndarray) -> tuple["_Grams", np.ndarray]:
        """Return the distinct n-grams and the sum of ``counts`` for each."""
        indices, [totals] = _sum_by_key(self.keys(), counts)
        return self.at(indices), totals

    def parcels(self, n_shards: int, counts: np.ndarray | None = None) -> Columns:
        """Sum ``counts`` (default 1 each) per distinct n-gram and pack the results by shard."""
        ngrams, counts = self.added_up(
            np.ones_like(self.languages) if counts is None else counts
        )
        records = np.empty(len(counts), _ngram_count_dtype(self.words.shape[1]))
        records["words"], records["n"] = ngrams.words, counts
        return _pack_by_shard(ngrams.keys(), n_shards, ngrams.languages, records)

    def needed_keys(self) -> np.ndarray:
        """Return the keys that :meth:`log_probabilities` looks up, in the same order."""
        return np.concatenate([level.needed_keys() for level in self._levels()])

    def log_probabilities(
        self, get_weights: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return each n-gram's log probability. ``get_weights`` must return 0 for unseen keys."""
        levels = self._levels()
        probability = 1 / ASSUMED_VOCAB_SIZE
        keys_by_level = [level.needed_keys() for level in levels]
        weights_by_level = np.split(
            get_weights(np.concatenate(keys_by_level)),
            np.cumsum([*map(len, keys_by_level[:-1])]),
        )
        for level, weights in zip(levels, weights_by_level, strict=True):
            probability = level.probabilities(weights, probability)
        return np.log(probability)

    def _levels(self) -> list[_NgramLevel]:
        """Return the levels from unigrams up, each built from the next's distinct n-grams' suffixes."""
        ngrams, levels = self, []
        while ngrams.words.shape[1]:
            codes, keys = pd.factorize(ngrams.keys())
            ngrams = ngrams.at(_representative_indices(codes, len(keys)))
            contexts, languages = map(
                pd.factorize, (ngrams.context_keys(), ngrams.level_keys())
            )
            levels.append(_NgramLevel((codes, keys), contexts, languages))
            ngrams = _Grams(ngrams.languages, ngrams.words[:, 1:])
        return levels[::-1]


def _to_sorted_batch(bucket: pa.Table) -> pa.RecordBatch:
    """Combine a bucket's rows into one batch, sorted so that it does not depend on read order."""
    [block] = bucket.sort_by("place").combine_chunks().to_batches()
    return block


def _iter_scoring_passes(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Yield each pass's rows, with a ``bucket`` column added, and its bucket count.

    Each partition maps to as few buckets as its text needs, so they can be written without a shuffle.
    """
    split_expr = f"pmod(xxhash64(text), {_MAX_PASSES})"
    row_sizes = rows.selectExpr(
        f"{split_expr} AS lot",
        "spark_partition_id() AS source",
        "octet_length(text) + 8 AS n_bytes",
    )
    partition_sizes = aggregate(row_sizes, ["lot", "source"], "sum(n_bytes) AS n_bytes")
    split_sizes = np.zeros((_MAX_PASSES, 2), np.int64)
    for split_id, *sizes in aggregate(
        partition_sizes, ["lot"], "sum(n_bytes)", "max(n_bytes)"
    ).collect():
        split_sizes[split_id] = sizes
    for splits in slice_by_budget(split_sizes[:, 0], _TEXT_PER_PASS):
        buckets, per_partition = (
            split_sizes[splits].sum(axis=0) // _TEXT_PER_BUCKET + 1
        ).tolist()
        pass_rows = with_pushdown_barrier(rows).where(
            f"{split_expr} BETWEEN {splits.start} AND {splits.stop - 1}"
        )
        indexed = pass_rows.selectExpr("*", "monotonically_increasing_id() AS place")
        bucket_expr = f"int((spark_partition_id() * {per_partition}L + place % {per_partition}) % {buckets}) AS bucket"
        yield indexed.selectExpr("*", bucket_expr), buckets


def _deduplicate_texts(
    work: Workspace, texts: DataFrame, digests: DataFrame
) -> DataFrame:
    """Deduplicate ``text`` per ``language``, shuffling and materializing only likely duplicates."""
    texts = with_pushdown_barrier(texts)
    maybe_duplicate = might_contain(digests.where("n > 1"), "digest")
    deduplicated = work.store(texts.where(maybe_duplicate).distinct())
    return texts.where(~maybe_duplicate).union(deduplicated).drop("digest")


def _entries(
    texts: DataFrame, digests: DataFrame, order: int, n_shards: int, n_passes: int
) -> Iterator[DataFrame]:
    """Yield all model entries in parts, each valid only until the next is requested.

    Lower orders use continuation counts: the number of distinct preceding words.
    """
    spark, context_stats = texts.sparkSession, []
    stats_schema = ", ".join(
        f"{name} bigint" for name in ("level", "key", *_CONTEXT_STAT_COLUMNS)
    )

    def count_ngrams(
        ngrams: DataFrame, length: int, buckets: int
    ) -> Iterator[DataFrame]:
        with workspace(spark) as step_work:
            merge_buckets = buckets // _BUCKETS_PER_SUM + 1
            count_fn = partial(_count_bucket_ngrams, length, merge_buckets, n_shards)
            schema = f"{PARCEL_SCHEMA}, grades array<int>, part string"
            counted = step_work.store(map_buckets(ngrams, buckets, count_fn, schema))
            partial_stats = counted.where("part = 'tallies'")
            context_stats.append(
                work.store(
                    map_buckets(
                        partial_stats, merge_buckets, _merge_context_stats, stats_schema
                    )
                )
            )
            if length > 1:
                partial_suffixes = counted.where("part = 'endings'")
                merge_fn = partial(_merge_counts, length - 1, n_shards)
                suffixes.append(
                    suffix_work.store(
                        map_buckets(
                            partial_suffixes, merge_buckets, merge_fn, PARCEL_SCHEMA
                        )
                    )
                )
            yield counted.where("part = 'entries'").select(
                "bucket", "contents", "grades"
            )

    with workspace(spark) as work:
        with workspace(spark) as suffix_work:
            suffixes = []
            with workspace(spark) as text_work:
                distinct_texts = _deduplicate_texts(text_work, texts, digests)
                edges = (1 - _TAPER_FACTOR ** np.arange(n_passes + 1)).tolist()
                for low, high in pairwise(edge / edges[-1] for edge in edges):
                    buckets = int(n_shards * (high - low)) + 1
                    emit_fn = partial(_emit_ngrams, order, low, high, buckets)
                    yield from count_ngrams(
                        map_batches(distinct_texts, emit_fn, PARCEL_SCHEMA),
                        order,
                        buckets,
                    )
            for length in range(order - 1, 0, -1):
                ngrams, suffixes = union_all(suffixes), []
                yield from count_ngrams(ngrams, length, n_shards)
        weights = _compute_context_weights(work, union_all(context_stats))
        parcels = map_batches(
            weights, partial(_partition_entries, n_shards), PARCEL_SCHEMA
        )
        yield map_buckets(
            parcels, n_shards, partial(_merge_entries, n_shards), _ENTRY_ROW_SCHEMA
        )


def _emit_ngrams(
    order: int, low: float, high: float, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield packed counts of the n-grams whose second-to-last word hashes into ``[low, high)``."""
    buffer = []

    def flush() -> Columns:
        languages = np.concatenate([ngrams.languages for ngrams in buffer])
        words = np.hstack([ngrams.words.T for ngrams in buffer]).T
        buffer.clear()
        return _Grams(languages, words).parcels(buckets)

    for block in iter_text_blocks(batches):
        ngrams, _ = _Grams.of(block, order)
        hashes = ngrams.words[:, -2] >> 32
        in_range = (hashes >= int(low * 2**32)) & (hashes < int(high * 2**32))
        buffer.append(ngrams.at(np.flatnonzero(in_range)))
        if sum(len(chunk.words) for chunk in buffer) >= _NGRAMS_PER_BATCH:
            yield flush()
    if buffer:
        yield flush()


def _count_bucket_ngrams(
    length: int, buckets: int, n_shards: int, parcels: pa.Table
) -> pa.Table:
    """Aggregate a bucket's n-grams into model entries, context statistics and suffix counts."""
    languages, records = unpack(parcels, _ngram_count_dtype(length))
    ngrams, counts = _Grams(languages, records["words"]).added_up(records["n"])

    context_keys = ngrams.context_keys()
    indices, totals = _sum_by_key(
        context_keys, counts, counts > 0, *(counts == k for k in range(1, 5))
    )
    stats = np.rec.fromarrays([context_keys[indices], *totals], _CONTEXT_STATS_DTYPE)
    entries = np.rec.fromarrays(
        [ngrams.keys(), counts, np.zeros_like(counts)], _ENTRY_DTYPE
    )
    parts = {
        "entries": _encode_entries(entries, n_shards),
        "tallies": _pack_by_shard(
            context_keys[indices], buckets, ngrams.level_keys()[indices], stats
        ),
    }
    if length > 1:
        parts["endings"] = _Grams(ngrams.languages, ngrams.words[:, 1:]).parcels(
            buckets
        )
    tables = (
        pa.table({**cols, "part": [name] * len(cols["bucket"])})
        for name, cols in parts.items()
    )
    return pa.concat_tables(tables, promote_options="permissive")


def _merge_counts(length: int, n_shards: int, parcels: pa.Table) -> Columns:
    languages, records = unpack(parcels, _ngram_count_dtype(length))
    return _Grams(languages, records["words"]).parcels(n_shards, records["n"])


def _merge_context_stats(parcels: pa.Table) -> Columns:
    levels, stats = unpack(parcels, _CONTEXT_STATS_DTYPE)
    indices, totals = _sum_by_key(
        stats["key"], *(stats[name] for name in _CONTEXT_STAT_COLUMNS)
    )
    columns = dict(zip(_CONTEXT_STAT_COLUMNS, totals, strict=True))
    return {"level": levels[indices], "key": stats["key"][indices], **columns}


def _compute_context_weights(work: Workspace, context_stats: DataFrame) -> DataFrame:
    """Compute the context entries (total count and backoff mass) and the discount entries."""

    def discount_expr(k: int) -> str:
        # Fall back to half the count when there is too little text for a valid estimate.
        estimate = (
            f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        )
        return f"IF({estimate} > 0 AND {estimate} < {k}, {estimate}, {k / 2}D) AS d{k}"

    counts_of_counts = aggregate(
        context_stats, ["level"], *(f"sum(n{k}) AS n{k}" for k in range(1, 5))
    )
    discounts = work.store(
        counts_of_counts.selectExpr("level", *map(discount_expr, (1, 2, 3)))
    )
    backoff_expr = "d1 * n1 + d2 * n2 + d3 * (n_grams - n1 - n2) AS spared"
    return (
        join_statistics(context_stats, discounts, ["level"], ["key"])
        .selectExpr("key", "double(total) AS weight", backoff_expr)
        .union(
            discounts.selectExpr(
                "stack(3, level ^ 1, d1, level ^ 2, d2, level ^ 3, d3)", "0D"
            )
        )
    )


def _collect_top_entries(
    shards: DataFrame, most: int
) -> tuple[tuple[pd.Index, np.ndarray], bool]:
    """Return an index of up to ``most`` top-weight entries, and whether it covers the whole model."""

    def filter_entries(rows: pa.RecordBatch) -> Columns:
        entries = _decode_entries(rows)
        return {
            "entries": [
                entries[_quantize_weights(entries["weight"]) > cutoff_bin].tobytes()
            ]
        }

    counts = shards.selectExpr("posexplode(grades) AS (grade, n)")
    histogram = sorted(aggregate(counts, ["grade"], "sum(n)").collect(), reverse=True)
    running_totals = accumulate(n_entries for _, n_entries in histogram)
    excluded_bins = (
        row[0]
        for row, total in zip(histogram, running_totals, strict=True)
        if total > most
    )
    cutoff_bin = next(excluded_bins, -1)
    top_entries = map_blocks(
        shards, filter_entries, "entries binary", "contents"
    ).where("length(entries) > 0")
    head = np.frombuffer(
        b"".join(row.entries for row in top_entries.collect()), _ENTRY_DTYPE
    )
    return _build_entry_index(head), cutoff_bin < 0


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    """Map weights to log-scale bins, about eight per doubling, using their float bit patterns."""
    return ((1 + weights).view(np.int32) - np.float32(1).view(np.int32)) >> 20


def _partition_entries(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        keys = batch["key"].to_numpy()
        entries = np.rec.fromarrays(
            [batch[name].to_numpy() for name in _ENTRY_DTYPE.names], _ENTRY_DTYPE
        )
        yield pack(_assign_shards(keys, n_shards), np.zeros_like(keys), entries)


def _merge_entries(n_shards: int, parcels: pa.Table) -> Columns:
    return _encode_entries(unpack(parcels, _ENTRY_DTYPE)[1], n_shards)


def _encode_entries(entries: np.ndarray, n_shards: int) -> Columns:
    """Encode entries as compact per-shard rows, each with a histogram of weight bins (``grades``).

    Keys are delta-encoded. After the header, a row is byte-shuffled: the first byte of every entry,
    then the second byte, and so on. All-zero byte planes are omitted.
    """
    entries = np.asarray(entries).take(np.argsort(entries["key"].copy()))
    keys = entries["key"].copy()
    weights = entries["weight"]
    shards = _assign_shards(keys, n_shards)
    bounds = run_bounds(shards, np.arange(len(keys)) // _ENTRIES_PER_ROW)
    entries["key"] = np.diff(keys, prepend=0)
    entries["key"][bounds[:-1]] = 0
    byte_planes = entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T.copy()
    contents, histograms = [], []
    for start, end in pairwise(bounds):
        is_used = byte_planes[:, start:end].any(axis=1)
        header = np.array((keys[start], is_used), _ROW_HEADER_DTYPE)
        contents.append(header.tobytes() + byte_planes[is_used, start:end].tobytes())
        histograms.append(np.bincount(_quantize_weights(weights[start:end])).tolist())
    return {
        "bucket": shards[bounds[:-1]],
        "contents": pa.array(contents, pa.large_binary()),
        "grades": pa.array(histograms, pa.list_(pa.int32())),
    }


def _decode_entries(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode rows produced by :func:`_encode_entries`."""
    data, bounds = flatten_bytes(rows["contents"])
    parts = [np.zeros(0, np.uint8)]
    for start, end in pairwise(bounds):
        header, payload = np.split(data[start:end], [_ROW_HEADER_DTYPE.itemsize])
        [(first_key, is_used)] = header.view(_ROW_HEADER_DTYPE)
        byte_planes = payload.reshape(is_used.sum(), -1)
        part = np.zeros(byte_planes.shape[1] * _ENTRY_DTYPE.itemsize, np.uint8)
        for byte_offset, values in zip(
            np.flatnonzero(is_used), byte_planes, strict=True
        ):
            part[byte_offset :: _ENTRY_DTYPE.itemsize] = values
        deltas = part.view(_ENTRY_DTYPE)["key"]
        deltas[:] = first_key + np.cumsum(deltas)
        parts.append(part)
    return np.concatenate(parts).view(_ENTRY_DTYPE)


def _assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition keys. They are hashes, so shards are balanced and key deltas stay small."""
    shards = (keys.view(np.uint64) >> 32) * np.uint64(n_shards) >> 32
    return shards.astype(np.min_scalar_type(n_shards))


def _pack_by_shard(
    keys: np.ndarray, n_shards: int, owners: np.ndarray, values: np.ndarray
) -> Columns:
    """Pack records by shard, clustered by owner and first byte to improve shuffle compression."""
    # NumPy copies raw bytes faster than structured records and sorts 16-bit integers in linear time.
    values = np.asarray(values).view(f"V{values.itemsize}")
    sort_keys = pd.factorize(owners)[0] << 8 | values.view(np.uint8)[:: values.itemsize]
    order = np.argsort(sort_keys.astype(np.uint16), kind="stable")
    return pack(_assign_shards(keys, n_shards)[order], owners[order], values[order])


def _ngram_count_dtype(length: int) -> np.dtype:
    return np.dtype([("words", "<u8", (length,)), ("n", "<u4")])


def _build_entry_index(entries: np.ndarray) -> tuple[pd.Index, np.ndarray]:
    """Build a key index and a matching array of (weight, backoff mass) rows.

    A trailing row of zeros is the default for missing keys. On a hash collision, one entry is kept.
    """
    keys = pd.Index(entries["key"].copy())
    if not keys.is_unique:
        return _build_entry_index(entries[~keys.duplicated()])
    weights = np.zeros((len(keys) + 1, 2), np.float32)
    weights[:-1, 0], weights[:-1, 1] = entries["weight"], entries["spared"]
    return keys, weights


def _look_up_weights(
    keys: pd.Index, weights: np.ndarray, lookup_keys: np.ndarray
) -> np.ndarray:
    return weights.take(keys.get_indexer(lookup_keys), axis=0)


def _resolve_weights(
    head: tuple[pd.Index, np.ndarray],
    n_shards: int,
    answers: pa.Table | None,
    keys: np.ndarray,
) -> np.ndarray:
    """Look up weights in ``head``, then in the shard responses (``answers``), defaulting to 0."""
    weights = _look_up_weights(*head, keys)
    if answers is not None:
        misses = np.flatnonzero(weights[:, 0] == 0)
        answers = answers.sort_by("shard")
        misses = misses[
            np.argsort(_assign_shards(keys[misses], n_shards), kind="stable")
        ]
        (short_values, _), (long_bytes, _) = flatten_bytes(
            answers["short"]
        ), flatten_bytes(answers["long"])
        weights[misses, 0] = short_values
        weights[misses[short_values == _LONG_MARKER]] = long_bytes.view("<f4").reshape(
            -1, 2
        )
    return weights


def _sum_by_key(
    keys: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index for each distinct key, and each column's per-key sums."""
    codes, unique_keys = pd.factorize(keys)
    totals = np.zeros((len(columns), len(unique_keys)), np.int64)
    for total, values in zip(totals, columns, strict=True):
        np.add.at(total, codes, values.astype(np.int64))
    return _representative_indices(codes, len(unique_keys)), totals


def _representative_indices(codes: np.ndarray, n_distinct: int) -> np.ndarray:
    """Return the index of one occurrence in ``codes`` of each code below ``n_distinct``."""
    indices = np.empty(n_distinct, np.int64)
    indices[codes] = np.arange(len(codes))
    return indices
