"""Detect benchmark contamination in training documents using a positional index."""

from fractions import Fraction

from pyspark.sql import DataFrame

from nightledger.llm.positional_index import PositionalIndex
from nightledger.operators.relational import aggregate
from nightledger.storage.scratch import materialize, workspace

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD = Fraction(1, 20)


def compute_benchmark_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
    threshold: Fraction = CONTAMINATION_THRESHOLD,
) -> DataFrame:
    """Build a temporary index of ``docs_df`` and run :func:`compute_overlap_from_index` on it."""
    with workspace(docs_df.sparkSession) as scratch:
        index = PositionalIndex.build(docs_df, scratch.location())
        return materialize(
            compute_overlap_from_index(index, benchmark_df, ngram_size, slop, threshold)
        )


def compute_overlap_from_index(
    index: PositionalIndex,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
    threshold: Fraction = CONTAMINATION_THRESHOLD,
) -> DataFrame:
    """Measure how much of each indexed document is covered by benchmark n-gram matches.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words in any match), ``item_ids``
    (sorted as strings) and ``contaminated`` (the matched fraction is nonzero and at least
    ``threshold``). Documents with no words are never flagged, and an empty benchmark flags nothing.
    Duplicate items count once; items with a null id add to ``n_hit`` but not to ``item_ids``.
    """
    preceding_window = "PARTITION BY doc_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    matches_df = index.search(benchmark_df, ngram_size, slop).selectExpr(
        "doc_id",
        "item_id",
        f"end - greatest(start, max(end) OVER ({preceding_window})) AS newly_hit",
    )
    overlap_df = aggregate(
        matches_df,
        ["doc_id"],
        "sum(greatest(newly_hit, 0)) AS hit",
        "sort_array(collect_set(item_id)) AS items",
    )
    meets_threshold = (
        f"{threshold.denominator} * hit >= {threshold.numerator} * n_words"
    )
    return (
        index.documents()
        .join(overlap_df, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(hit, 0) AS n_hit",
            "coalesce(items, array()) AS item_ids",
            f"coalesce({meets_threshold}, false) AS contaminated",
        )
    )
