"""Quality filters: heuristics for short or repetitive text, and a perplexity band per language.

Very high perplexity under its language's model indicates garbled or wrong-language text, and very
low perplexity indicates filler. The band is based on the interquartile range of each language's
distinct texts, so it rejects outliers rather than a fixed fraction.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from nightledger.llm.arrays import mix64, parent_indices, segment_sums
from nightledger.llm.blocks import Annotation, Columns
from nightledger.llm.corpus import sanitize_text
from nightledger.llm.kneser_ney import TEXT_DIGEST, LANGUAGE_HASH, LanguageModel
from nightledger.llm.words import Words
from nightledger.operators.relational import aggregate
from nightledger.operators.skew import join_statistics
from nightledger.storage.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_FRACTION = Fraction(1, 5)
REPEAT_WORDS = 5

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_STEPS_PER_NAT = 1000


def evaluate_quality(
    docs: DataFrame,
    model: LanguageModel,
    iqr_multiplier: float = 1.5,
    min_margin_factor: float = 1.08,
) -> DataFrame:
    """Evaluate every row of ``docs`` (``doc_id``, ``text``, ``lang``), including duplicates.

    Words are separated by ASCII whitespace, and a null text has none. Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in a 5-gram that occurs more than once in the text;
    - ``base_failed``: fewer than ten words, or more than a fifth of them repeated;
    - ``kept``: not failed, and ``perplexity`` is between ``band_low`` and ``band_high``.

    See :func:`compute_perplexity_bands` for ``iqr_multiplier`` and ``min_margin_factor``. Rows with
    a null language get their own model and band. A text without words has null perplexity.
    """
    texts = docs.selectExpr("doc_id", LANGUAGE_HASH, sanitize_text()).selectExpr(
        "*", TEXT_DIGEST
    )
    metrics = Annotation(
        ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS), _compute_metrics
    )
    scored = model.perplexities(texts, also=metrics)
    bands = materialize(
        compute_perplexity_bands(scored, iqr_multiplier, min_margin_factor)
    )
    numerator, denominator = MAX_REPEATED_FRACTION.as_integer_ratio()
    failed_expr = f"n_words < {MIN_WORDS} OR {denominator} * n_repeat_words > {numerator} * n_words"
    return join_statistics(scored, bands, ["language"], ["doc_id"]).selectExpr(
        "doc_id",
        *_METRIC_COLUMNS,
        f"{failed_expr} AS base_failed",
        f"NOT ({failed_expr}) AND perplexity BETWEEN band_low AND band_high AS kept",
        "perplexity",
        "band_low",
        "band_high",
    )


def compute_perplexity_bands(
    scored: DataFrame, iqr_multiplier: float, min_margin_factor: float
) -> DataFrame:
    """Compute ``band_low`` and ``band_high`` per ``language`` as Tukey's fences on log perplexity.

    The band extends ``iqr_multiplier`` interquartile ranges beyond the quartiles of the scored
    texts, deduplicated by ``digest``. It extends by at least a factor of ``min_margin_factor``, so
    that it cannot collapse to a point for a language with only a few texts.
    """
    deduplicated = aggregate(
        scored, ["language", "digest"], "min(perplexity) AS perplexity"
    )
    histogram = aggregate(
        deduplicated.where("perplexity IS NOT NULL"),
        [
            "language",
            f"round(ln(perplexity) * {_STEPS_PER_NAT}) / {_STEPS_PER_NAT} AS level",
        ],
        "count(*) AS n",
    )
    by_language = "PARTITION BY language"
    cdf_expr = (
        f"sum(n) OVER ({by_language} ORDER BY level) / sum(n) OVER ({by_language})"
    )
    quartiles = aggregate(
        histogram.selectExpr("*", f"{cdf_expr} AS share"),
        ["language"],
        "min(level) FILTER (WHERE share >= 0.25) AS lower",
        "min(level) FILTER (WHERE share >= 0.75) AS upper",
    )
    margin_expr = (
        f"greatest({iqr_multiplier} * (upper - lower), ln({min_margin_factor}))"
    )
    return quartiles.selectExpr(
        "language",
        f"exp(lower - {margin_expr}) AS band_low",
        f"exp(upper + {margin_expr}) AS band_high",
    )


def _compute_metrics(block: pa.RecordBatch) -> Columns:
    words = Words.spaced(block["text"], lower=False)
    is_char_start = (words.data & 0xC0) != 0x80
    texts = block["text"].cast(pa.binary()).to_pylist()
    lines_by_doc = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.in_word & is_char_start, words.text_bounds),
        "n_symbols": segment_sums(_IS_SYMBOL[words.data], words.text_bounds),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
        "n_repeat_words": segment_sums(_repeated_ngram_mask(words), words.bounds),
    }


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WORDS)
    doc_indices = parent_indices(words.bounds)[starts].astype(np.uint64)
    ngram_hashes = words.run_hashes(starts, REPEAT_WORDS) + mix64(doc_indices)
    codes, _ = pd.factorize(ngram_hashes)
    mask = np.zeros(len(words.starts), bool)
    mask[starts[np.bincount(codes)[codes] > 1, None] + np.arange(REPEAT_WORDS)] = True
    return mask
