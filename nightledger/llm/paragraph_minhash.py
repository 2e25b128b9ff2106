"""Find paragraphs that are near-duplicates of one in an earlier document, using MinHash LSH.

Identical paragraphs are deduplicated first. Each distinct one gets a MinHash signature, split into
bands. Paragraphs that match in a band are candidates, which are verified by exact Jaccard similarity
and clustered by connected components. Paragraphs of every length are included; the minimum word
count is applied to runs of consecutive paragraphs (``paragraph_runs``).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nightledger.llm.arrays import to_list_column, mix64
from nightledger.llm.blocks import Columns, map_blocks
from nightledger.llm.linking import SETS_SCHEMA, Buckets, build_set_columns
from nightledger.llm.paragraph_runs import find_duplicate_runs
from nightledger.llm.words import ShingleSets, Words
from nightledger.operators.relational import aggregate
from nightledger.operators.skew import HotKeys
from nightledger.storage.scratch import Workspace, workspace

_FINGERPRINT_COLUMNS = ["print_high", "print_low"]
_PARAGRAPHS_SCHEMA = (
    "doc_id bigint, first_word int, n_words int, size bigint, "
    "print_high bigint, print_low bigint, bands array<bigint>"
)


class Banding(NamedTuple):
    """LSH parameters for a signature of ``bands`` times ``rows`` MinHash values."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float = 0.995, max_hashes: int = 128
    ) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at the threshold."""
        for rows in range(max_hashes, 0, -1):
            band_match_prob = min(float(threshold) ** rows, recall)
            min_bands = (
                math.log1p(-recall) / math.log1p(-band_match_prob)
                if band_match_prob
                else math.inf
            )
            if min_bands <= max_hashes // rows:
                return cls(math.ceil(min_bands), rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match in any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Compute a 64-bit key per band for each shingle set. All sets must be non-empty."""
        hashes = shingle_sets.hashes.astype(np.uint32)
        seeds = np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        multipliers = (
            (mix64(seeds) | 1).astype(np.uint32).reshape(self.bands, self.rows)
        )
        keys = np.repeat(
            mix64(seeds[: self.bands, None]), len(shingle_sets.sizes), axis=1
        )
        for band, band_multipliers in enumerate(multipliers):
            for multiplier in band_multipliers:
                min_hashes = np.minimum.reduceat(
                    hashes * multiplier, shingle_sets.bounds[:-1]
                )
                keys[band] = mix64(keys[band] ^ min_hashes)
        return keys.T.view(np.int64)


@dataclass(frozen=True)
class CollidingParagraphs:
    """Paragraph locations, their exact-duplicate groups, and the LSH buckets those groups share."""

    work: Workspace
    width: int
    places: DataFrame
    classes: DataFrame
    buckets: Buckets

    @classmethod
    def find(
        cls,
        work: Workspace,
        texts: DataFrame,
        shingle_size: int,
        threshold: Fraction,
        banding: Banding,
    ) -> "CollidingParagraphs":
        """Compute MinHash signatures and LSH buckets for every line with at least one word."""

        def compute_signatures(block: pa.RecordBatch) -> Columns:
            words = Words.spaced(block["text"])
            line_bounds = words.line_bounds()
            starts = line_bounds[:-1]
            word_counts = np.diff(line_bounds)
            doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
            shingle_sets = words.shingle_sets(starts, word_counts, shingle_size)
            band_keys = banding.keys(shingle_sets).ravel()
            return {
                "doc_id": block["doc_id"].take(doc_indices),
                "first_word": starts - words.bounds[doc_indices],
                "n_words": word_counts,
                "size": shingle_sets.sizes,
                "bands": to_list_column(
                    band_keys, np.arange(len(doc_indices) + 1) * banding.bands
                ),
                **shingle_sets.fingerprints(),
            }

        with workspace(work.spark) as staging:
            paragraphs = staging.store(
                map_blocks(texts, compute_signatures, _PARAGRAPHS_SCHEMA)
            )
            earliest_expr = (
                "min(struct(doc_id, first_word, n_words, size, bands)) AS earliest"
            )
            stats_exprs = "count(*) AS copies", "max(doc_id) AS last_id"
            groups = staging.store(
                aggregate(
                    paragraphs, _FINGERPRINT_COLUMNS, earliest_expr, *stats_exprs
                ).selectExpr(
                    "* EXCEPT (earliest)",
                    "earliest.*",
                    "monotonically_increasing_id() AS id",
                )
            )
            entries = groups.selectExpr(
                "explode(bands) AS key", "id", "size", "size AS reach"
            )
            buckets = Buckets.of(work, entries, threshold)
            locations, groups = (
                work.store(df.drop("bands")) for df in (paragraphs, groups)
            )
        return cls(work, shingle_size, locations, groups, buckets)

    def suspects(self) -> DataFrame:
        """Return each ``doc_id`` with its candidate ``paragraphs``, whose text needs verifying."""
        candidates = self.classes.join(self.buckets.entries.select("id"), "id", "semi")
        paragraphs_expr = "collect_list(struct(id, first_word, n_words)) AS paragraphs"
        return aggregate(candidates, ["doc_id"], paragraphs_expr)

    def repeats(self, candidates: DataFrame, min_words: int) -> DataFrame:
        """Return ``doc_id``, ``first_word``, ``n_words`` and ``source_id`` of passages to remove.

        A passage is one or more paragraphs totalling at least ``min_words`` words. ``candidates``
        is the output of :meth:`suspects`, joined with each document's ``text``.
        """
        components = self.buckets.components(
            self.work.store(_build_shingle_sets(candidates, self.width))
        )
        groups = self.work.store(
            self.classes.join(components, "id", "left").selectExpr(
                "* EXCEPT (first_word, n_words, size)",
                "coalesce(component, id) AS cluster",
            )
        )
        stats_exprs = (
            "min(doc_id) AS source_id",
            "max(last_id) AS last_id",
            "sum(copies) AS n_rows",
        )
        clusters = self.work.store(
            aggregate(groups, ["cluster"], *stats_exprs)
            .where("source_id < last_id")
            .drop("last_id")
        )
        hot_clusters = HotKeys.from_sizes(clusters, ["cluster"], "n_rows")
        shared_groups = hot_clusters.join(
            groups.select(*_FINGERPRINT_COLUMNS, "id", "cluster"), clusters, ["id"]
        )
        hot_fingerprints = HotKeys.from_sizes(groups, _FINGERPRINT_COLUMNS, "copies")
        members = hot_fingerprints.join(self.places, shared_groups, ["doc_id"]).drop(
            *_FINGERPRINT_COLUMNS, "id", "size"
        )
        return find_duplicate_runs(
            self.work, self.work.store(members), hot_clusters, min_words
        )


def _build_shingle_sets(candidates: DataFrame, shingle_size: int) -> DataFrame:
    def compute_shingles(block: pa.RecordBatch) -> Columns:
        words = Words.spaced(block["text"])
        paragraphs = block["paragraphs"]
        ids, starts, word_counts = (
            field.to_numpy() for field in paragraphs.flatten().flatten()
        )
        starts = starts + np.repeat(words.bounds[:-1], paragraphs.value_lengths())
        shingle_sets = words.shingle_sets(starts, word_counts, shingle_size)
        return build_set_columns(
            ids, shingle_sets.sizes, shingle_sets.hashes, shingle_sets.bounds
        )

    with_paragraphs = candidates.where("paragraphs IS NOT NULL").select(
        "text", "paragraphs"
    )
    return map_blocks(with_paragraphs, compute_shingles, SETS_SCHEMA)
