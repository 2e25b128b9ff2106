"""Sort each document's shingles in a global order of ascending document frequency.

All shingles are shuffled once to be counted. Those that occur in only one document cannot be in an
intersection and are dropped. The rest are regrouped by document as *tokens*: integers that store
the frequency class in the bits above the shingle hash, so the rarest sort first. Hot shingles, too
frequent for one task, are not grouped by hash; their estimated frequencies are broadcast instead.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nightledger.llm.arrays import (
    counts_to_bounds,
    to_list_column,
    look_up,
    mix64,
    run_bounds,
    segment_sums,
)
from nightledger.llm.blocks import (
    Columns,
    annotate,
    map_batches,
    map_blocks,
    map_bucket_pairs,
    map_buckets,
)
from nightledger.llm.linking import SETS_SCHEMA, build_set_columns
from nightledger.llm.parcels import PARCEL_SCHEMA, assign_buckets, pack, unpack
from nightledger.llm.words import ShingleSets, Words
from nightledger.operators.relational import aggregate
from nightledger.session import get_hot_group_threshold

_SHINGLES_PER_BUCKET = 2**20
_MAX_HOT_SHINGLES = 2**20
_SAMPLES_PER_HOT_SHINGLE = 32
_CLASSES_PER_DOUBLING = 3
_HASH_BYTES = ShingleSets.BITS // 8


def summarize_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return the ``size``, fingerprint and ``probes`` of each document's shingle set.

    ``probes`` is a small hash-based sample of the shingles, used to detect hot shingles.
    """
    sampling_interval = _get_sampling_interval(texts)

    def summarize_block(block: pa.RecordBatch) -> Columns:
        sets, doc_ids = _extract_shingles(block, width)
        is_sampled = (
            mix64(sets.hashes.view(np.uint64) ^ mix64(doc_ids.view(np.uint64)))
            % sampling_interval
            == 0
        )
        samples = to_list_column(
            sets.hashes[is_sampled],
            counts_to_bounds(segment_sums(is_sampled, sets.bounds)),
        )
        return {"size": sets.sizes, "probes": samples, **sets.fingerprints()}

    summary_schema = (
        "size bigint, print_high bigint, print_low bigint, probes array<bigint>"
    )
    return annotate(texts, ["doc_id"], summarize_block, summary_schema)


def build_ordered_sets(
    texts: DataFrame,
    summaries: DataFrame,
    requested_docs: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Build sorted token sets (``linking.SETS_SCHEMA``) for ``requested_docs`` (``id``, ``size``).

    A document that shares less than ``threshold`` of its shingles with the rest of the corpus
    cannot match any other document and is pruned.
    """
    num_buckets = (
        summaries.selectExpr("sum(size)").first()[0] or 0
    ) // _SHINGLES_PER_BUCKET + 1
    hot_shingles = texts.sparkSession.sparkContext.broadcast(
        _estimate_hot_shingles(summaries)
    )

    def partition_shingles(block: pa.RecordBatch) -> Columns:
        sets, doc_ids = _extract_shingles(block, width)
        partition_keys = np.where(
            look_up(*hot_shingles.value, sets.hashes, 0) > 0, doc_ids, sets.hashes
        )
        hash_bytes = sets.hashes.view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES].ravel()
        return pack(
            assign_buckets(partition_keys, num_buckets),
            doc_ids,
            hash_bytes.view(f"V{_HASH_BYTES}"),
        )

    def rank_shingles(parcels: pa.Table) -> Columns:
        doc_ids, hash_bytes = unpack(parcels, np.uint8)
        hashes = np.pad(
            hash_bytes.reshape(-1, _HASH_BYTES), ((0, 0), (0, 8 - _HASH_BYTES))
        )
        hashes = hashes.view("<i8").ravel()
        shared_hashes, frequencies = _count_shared_shingles(hashes, *hot_shingles.value)
        frequency_classes = np.minimum(
            _CLASSES_PER_DOUBLING * np.log2(frequencies), 127
        ).astype(np.int64)
        shared_indices = pc.index_in(hashes, pa.array(shared_hashes))
        doc_ids = doc_ids[shared_indices.is_valid().to_numpy(zero_copy_only=False)]
        tokens = (frequency_classes << ShingleSets.BITS | shared_hashes)[
            shared_indices.drop_null().to_numpy()
        ]
        return pack(assign_buckets(doc_ids, num_buckets), doc_ids, tokens)

    def partition_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield pack(assign_buckets(ids, num_buckets), ids, batch["size"].to_numpy())

    def build_token_sets(requests: pa.Table, parcels: pa.Table) -> Columns:
        (requested_ids, sizes), (doc_ids, tokens) = unpack(requests, "<i8"), unpack(
            parcels, "<i8"
        )
        request_order = np.argsort(requested_ids)
        doc_order = np.argsort(doc_ids, kind="stable")
        bounds = run_bounds(doc_ids[doc_order])
        unique_ids = doc_ids[doc_order[bounds[:-1]]]
        shared_counts = np.diff(bounds)
        sizes = look_up(
            requested_ids[request_order], sizes[request_order], unique_ids, 0
        )
        is_candidate = (sizes > 0) & (
            threshold.denominator * shared_counts >= threshold.numerator * sizes
        )
        sets = ShingleSets.of(
            tokens[doc_order[np.repeat(is_candidate, shared_counts)]],
            shared_counts[is_candidate],
        )
        return build_set_columns(
            unique_ids[is_candidate], sizes[is_candidate], sets.hashes, sets.bounds
        )

    tokens = map_buckets(
        map_blocks(texts, partition_shingles, PARCEL_SCHEMA),
        num_buckets,
        rank_shingles,
        PARCEL_SCHEMA,
    )
    requests = map_batches(
        requested_docs.select("id", "size"), partition_requests, PARCEL_SCHEMA
    )
    return map_bucket_pairs(
        requests, tokens, num_buckets, build_token_sets, SETS_SCHEMA
    )


def _extract_shingles(
    block: pa.RecordBatch, width: int
) -> tuple[ShingleSets, np.ndarray]:
    """Return the shingle sets of a block's documents and the ``doc_id`` of each shingle."""
    words = Words.spaced(block["text"])
    sets = words.shingle_sets(words.bounds[:-1], words.counts, width)
    return sets, np.repeat(block["doc_id"].to_numpy(), sets.sizes)


def _count_shared_shingles(
    hashes: np.ndarray, hot: np.ndarray, hot_frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's distinct shingles found in multiple documents, and their frequencies."""
    sorted_hashes = np.sort(hashes)
    bounds = run_bounds(sorted_hashes)
    sorted_hashes = sorted_hashes[bounds[:-1]]
    frequencies = look_up(hot, hot_frequencies, sorted_hashes, 0)
    np.copyto(frequencies, np.diff(bounds), where=frequencies == 0)
    return sorted_hashes[frequencies > 1], frequencies[frequencies > 1]


def _get_sampling_interval(rows: DataFrame) -> int:
    return max(
        get_hot_group_threshold(rows.sparkSession) // _SAMPLES_PER_HOT_SHINGLE, 1
    )


def _estimate_hot_shingles(summaries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hot shingles and their estimated frequencies.

    Any shingle order produces the same links, so estimation errors only affect performance.
    """
    samples = summaries.selectExpr("explode(probes) AS shingle")
    estimates = aggregate(
        samples, ["shingle"], f"count(*) * {_get_sampling_interval(summaries)} AS n"
    )
    hot_shingles = estimates.where(
        f"n >= {get_hot_group_threshold(summaries.sparkSession)}"
    )
    table = (
        hot_shingles.orderBy("n", ascending=False)
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return table["shingle"].to_numpy(), table["n"].to_numpy()
