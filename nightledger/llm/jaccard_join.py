"""Exact self-join of a corpus on the Jaccard similarity of word shingles.

Candidates are generated by prefix filtering: with shingles sorted rarest first, two matching sets
share at least one shingle in their prefixes, and two when the prefixes are extended by one. The
join is size-aware, following Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees":

- a *small* set enumerates the two-element subsets of its prefix and is compared only with sets
  that share one of those subsets, regardless of how frequent the individual shingles are;
- a *large* set has too many subsets, so it scans the inverted lists of its prefix shingles instead.

The size boundary between the two strategies is chosen by estimating their costs on the input data.

Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer words than the shingle
width produces a single shingle. A text that is null or has no words produces an empty set and
matches nothing. Null and duplicate ids are handled as in ``corpus.deduplicate_by_id``. Shingles are
compared by their 56-bit hashes.
"""

from fractions import Fraction
from math import log
from typing import NamedTuple

from pyspark.sql import DataFrame

from nightledger.llm.corpus import select_texts_by_id
from nightledger.llm.linking import PAIRS_PER_ROW, Buckets
from nightledger.llm.shingle_order import build_ordered_sets, summarize_sets
from nightledger.operators.relational import aggregate
from nightledger.operators.skew import HotKeys
from nightledger.storage.scratch import Workspace, materialize, workspace

SHINGLE_WORDS = 5
THRESHOLD = Fraction(3, 4)

# Above this size, subsets far outnumber shingles, so no cost comparison is needed.
_MAX_SIZE_BOUNDARY = 1024
_FINGERPRINT_COLUMNS = ["print_high", "print_low"]


class JaccardJoinResult(NamedTuple):
    """A join result that groups documents with identical shingle sets into equivalence classes.

    ``members`` has ``doc_id``, ``n_shingles`` and ``class_id``, the smallest ``doc_id`` of the
    class. ``pairs`` has ``class_id``, a smaller ``other_class_id``, ``overlap`` and ``jaccard``.
    """

    members: DataFrame
    pairs: DataFrame


def find_jaccard_groups(
    docs_df: DataFrame,
    threshold: Fraction = THRESHOLD,
    shingle_width: int = SHINGLE_WORDS,
    boundary: int | None = None,
) -> DataFrame:
    """Group similar documents into connected components.

    Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each document.
    ``component_id`` is the smallest ``doc_id`` in the component, and ``class_id`` is the smallest
    with an identical shingle set. ``boundary`` overrides the cost-based size limit for small sets;
    it affects performance only.
    """
    with workspace(docs_df.sparkSession) as scratch:
        members_df, sets_df, buckets = _generate_candidates(
            scratch, docs_df, threshold, shingle_width, boundary
        )
        components_df = buckets.components(sets_df).toDF("class_id", "component")
        labelled_df = HotKeys.counted(members_df, ["class_id"]).join(
            members_df, components_df, ["doc_id"], "left"
        )
        component_expr = "coalesce(component, class_id) AS component_id"
        return materialize(
            labelled_df.selectExpr("doc_id", "n_shingles", component_expr, "class_id")
        )


def find_jaccard_pairs(
    docs_df: DataFrame,
    threshold: Fraction = THRESHOLD,
    shingle_width: int = SHINGLE_WORDS,
    boundary: int | None = None,
) -> JaccardJoinResult:
    """Find all pairs of distinct shingle sets that meet the similarity threshold.

    Unlike the output of :func:`find_jaccard_groups`, the number of pairs can grow quadratically.
    """
    with workspace(docs_df.sparkSession) as scratch:
        members_df, sets_df, buckets = _generate_candidates(
            scratch, docs_df, threshold, shingle_width, boundary
        )
        pairs_df = buckets.links(sets_df).toDF(
            "class_id", "other_class_id", "overlap", "jaccard"
        )
        return JaccardJoinResult(materialize(members_df), materialize(pairs_df))


def choose_size_boundary(sets_df: DataFrame, threshold: Fraction) -> int:
    """Return the set size up to which subset enumeration is cheaper than inverted list scans."""
    capped_size_expr = f"least(size, {_MAX_SIZE_BOUNDARY + 1}) AS size"
    max_log_ratio = f"{log(1 / threshold):.6f}D"
    size_window = f"ORDER BY ln(size) RANGE BETWEEN {max_log_ratio} PRECEDING AND {max_log_ratio} FOLLOWING"
    # The k-th prefix shingle accounts for k two-element subsets of the prefix extended by one.
    list_stats_df = aggregate(
        _build_inverted_list_entries(sets_df, threshold),
        ["key", capped_size_expr],
        "count(*) AS entries",
        "sum(place + 1) AS subsets",
    ).selectExpr(
        "*", f"sum(entries) OVER (PARTITION BY key {size_window}) - 1 AS others"
    )
    costs = aggregate(
        list_stats_df,
        ["size"],
        f"sum(double(subsets) * {PAIRS_PER_ROW}) AS enumerating",
        f"sum(double(entries) * ({PAIRS_PER_ROW} + others)) AS scanning",
    ).collect()

    def estimate_cost(boundary: int) -> float:
        min_indexed_size = float(threshold * (boundary + 1))
        enumeration_cost = sum(row.enumerating for row in costs if row.size <= boundary)
        return enumeration_cost + sum(
            row.scanning for row in costs if row.size >= min_indexed_size
        )

    return min(
        [0, *sorted(row.size - 1 for row in costs), _MAX_SIZE_BOUNDARY],
        key=estimate_cost,
    )


def _generate_candidates(
    scratch: Workspace,
    docs_df: DataFrame,
    threshold: Fraction,
    shingle_width: int,
    boundary: int | None,
) -> tuple[DataFrame, DataFrame, Buckets]:
    """Return each document's class, the shingle sets of candidate classes, and their buckets."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    texts_df = select_texts_by_id(docs_df)
    summaries_df = scratch.store(summarize_sets(texts_df, shingle_width))
    classes_df = scratch.store(
        aggregate(
            summaries_df.where("size > 0"),
            [*_FINGERPRINT_COLUMNS, "size"],
            "min(doc_id) AS id",
            "count(*) AS copies",
        )
    )
    members_df = (
        HotKeys.from_sizes(classes_df, _FINGERPRINT_COLUMNS, "copies")
        .join(
            summaries_df,
            classes_df.where("copies > 1").drop("size"),
            ["doc_id"],
            "left",
        )
        .selectExpr("doc_id", "size AS n_shingles", "coalesce(id, doc_id) AS class_id")
    )
    sets_df = scratch.store(
        build_ordered_sets(texts_df, summaries_df, classes_df, shingle_width, threshold)
    )

    if boundary is None:
        boundary = choose_size_boundary(sets_df, threshold)
    numerator, denominator = threshold.as_integer_ratio()
    # Also index small sets that could match a large set, or match on a single shared shingle.
    indexed_df = sets_df.where(
        f"{denominator} * size >= {numerator * (boundary + 1)} OR {numerator} * size <= {denominator}"
    )
    entries_df = _build_subset_entries(
        sets_df.where(f"size <= {boundary}"), threshold
    ).unionByName(_build_inverted_list_entries(indexed_df, threshold).drop("place"))
    return (
        scratch.store(members_df),
        sets_df,
        Buckets.of(scratch, entries_df, threshold),
    )


def _extract_prefixes(
    sets_df: DataFrame, threshold: Fraction, min_shared: int
) -> DataFrame:
    """Extract prefixes long enough that matching sets share ``min_shared`` prefix tokens."""
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap_expr = f"({numerator} * size + {denominator - 1}) DIV {denominator}"
    prefix_expr = f"slice(tokens, 1, int(size(tokens) - {min_overlap_expr}) + {min_shared}) AS prefix"
    return sets_df.selectExpr("id", "size", "size(tokens) AS held", prefix_expr)


def _build_inverted_list_entries(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    return (
        _extract_prefixes(sets_df, threshold, 1)
        .selectExpr("*", "posexplode(prefix) AS (place, key)")
        .selectExpr("key", "id", "size", "held - place AS reach", "place")
    )


def _build_subset_entries(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    return (
        _extract_prefixes(sets_df, threshold, 2)
        .selectExpr("*", "posexplode(prefix) AS (place, second)")
        .selectExpr("*", "explode(slice(prefix, 1, place)) AS first")
        .selectExpr(
            "xxhash64(first, second) AS key", "id", "size", "held - place + 1 AS reach"
        )
    )
