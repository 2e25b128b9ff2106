"""Find verbatim duplicate passages that do not align with paragraph boundaries.

Paragraph similarity misses passages embedded in a paragraph or spanning several short ones. To
find them, every sliding window of the minimum passage length gets a single-band MinHash signature:
the minimum hash of its shingles. Identical windows always collide, and adjacent windows usually
share their minimum, so each text emits one row per *run* of windows with the same signature.

Inside a copied passage, entire runs match those of the earlier document. Windows are compared
individually only where colliding runs differ, such as at the ends of a passage.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nightledger.llm.arrays import concat_ranges, run_bounds
from nightledger.llm.blocks import Columns, map_blocks
from nightledger.llm.sieve import might_contain
from nightledger.llm.words import Words
from nightledger.operators.relational import aggregate
from nightledger.operators.skew import HotKeys
from nightledger.storage.scratch import Workspace, workspace

_POSITION_COLUMNS = ("doc_id", "first_word", "n_windows")
_SPAN_SCHEMA = "doc_id bigint, first_word int, n_windows int, digest bigint"


@dataclass(frozen=True)
class CollidingWindows:
    """The ``runs`` of ``length``-word windows whose MinHash occurs in multiple documents."""

    work: Workspace
    length: int
    runs: DataFrame

    @classmethod
    def find(cls, work: Workspace, texts: DataFrame, length: int) -> "CollidingWindows":
        """MinHash every window and tag each colliding run with the earliest document containing it."""

        def compute_signatures(block: pa.RecordBatch) -> Columns:
            words = Words.spaced(block["text"])
            window_starts = words.window_starts(length)
            doc_indices = np.repeat(
                np.arange(len(block)), np.maximum(words.counts - length + 1, 0)
            )
            min_hashes = _sliding_min_hashes(words, length)[window_starts]
            bounds = run_bounds(min_hashes, doc_indices)
            run_starts = bounds[:-1]
            window_counts = np.diff(bounds)
            return {
                "doc_id": block["doc_id"].take(doc_indices[run_starts]),
                "first_word": window_starts[run_starts]
                - words.bounds[doc_indices[run_starts]],
                "n_windows": window_counts,
                "digest": words.run_hashes(
                    window_starts[run_starts], window_counts + length - 1
                ).view(np.int64),
                "band": min_hashes[run_starts].view(np.int64),
            }

        with workspace(work.spark) as scratch:
            signatures = scratch.store(
                map_blocks(texts, compute_signatures, f"{_SPAN_SCHEMA}, band bigint")
            )
            digests_differ_expr = "min(digest) < max(digest) AS has_rivals"
            collisions = _with_first_document(
                scratch, signatures, "band", "inner", digests_differ_expr
            )
            collisions = scratch.store(collisions.drop("band", "source_id"))
            runs = work.store(
                _with_first_document(scratch, collisions, "digest", "left")
            )
        return cls(work, length, runs)

    def suspects(self) -> DataFrame:
        """Return per ``doc_id`` the ``runs`` with no earlier copy that may have duplicate windows."""
        candidate_runs = self.runs.where(
            "has_rivals AND coalesce(source_id, doc_id) = doc_id"
        )
        runs_expr = "collect_list(struct(first_word, n_windows)) AS runs"
        return aggregate(candidate_runs, ["doc_id"], runs_expr)

    def repeats(self, candidates: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``first_word``, ``n_words`` and ``source_id`` of passages to remove.

        A passage is a sequence of consecutive windows that also occur in a single earlier document.
        ``candidates`` is the output of :meth:`suspects` joined with ``text``.
        """
        length = self.length

        def hash_windows(block: pa.RecordBatch) -> Columns:
            words = Words.spaced(block["text"])
            runs = block["runs"]
            run_starts, window_counts = (
                field.to_numpy() for field in runs.flatten().flatten()
            )
            doc_indices = np.repeat(
                np.repeat(np.arange(len(block)), runs.value_lengths()), window_counts
            )
            window_starts = concat_ranges(run_starts, window_counts)
            return {
                "doc_id": block["doc_id"].take(doc_indices),
                "first_word": window_starts,
                "n_windows": np.ones_like(window_starts),
                "digest": words.run_hashes(
                    words.bounds[doc_indices] + window_starts, length
                ).view(np.int64),
            }

        docs_with_runs = candidates.where("runs IS NOT NULL").select(
            "doc_id", "text", "runs"
        )
        windows = self.work.store(
            map_blocks(docs_with_runs, hash_windows, _SPAN_SCHEMA)
        )
        windows = _with_first_document(self.work, windows, "digest", "inner")
        duplicates = windows.unionByName(self.runs.drop("has_rivals")).where(
            "source_id < doc_id"
        )
        running_total = (
            "sum(n_windows) OVER (PARTITION BY doc_id ORDER BY source_id, first_word)"
        )
        return aggregate(
            duplicates.selectExpr(
                "*", f"first_word + n_windows - {running_total} AS passage"
            ),
            ["doc_id", "source_id", "passage"],
            "min(first_word) AS first_word",
            f"int(sum(n_windows)) + {length - 1} AS n_words",
        ).drop("passage")


def _sliding_min_hashes(words: Words, length: int) -> np.ndarray:
    """Return the minimum shingle hash in the ``length``-word window starting at each word.

    Shingles span at least a third of a window, so that only copied text collides. Their width is
    chosen so that the number of shingles per window is a power of two.
    """
    num_doublings = max(2 * length // 3, 1).bit_length() - 1
    shingle_width = length - 2**num_doublings + 1
    min_hashes = words.run_hashes(
        np.arange(len(words.starts) - shingle_width + 1), shingle_width
    )
    for level in range(num_doublings):
        min_hashes = np.minimum(min_hashes[: -(2**level)], min_hashes[2**level :])
    return min_hashes


def _with_first_document(
    work: Workspace, df: DataFrame, key: str, how: str, *agg_exprs: str
) -> DataFrame:
    """Join materialized ``df`` with ``source_id`` and ``agg_exprs`` of keys in multiple documents."""
    base_agg_exprs = (
        "min(doc_id) AS source_id",
        "max(doc_id) AS last_id",
        "count(*) AS n_rows",
    )
    key_stats = aggregate(df, [key], *base_agg_exprs, *agg_exprs)
    shared_keys = work.store(key_stats.where("source_id < last_id").drop("last_id"))
    hot_keys = HotKeys.from_sizes(shared_keys, [key], "n_rows")
    df = df.where(might_contain(shared_keys, key)) if how == "inner" else df
    return hot_keys.join(df, shared_keys.drop("n_rows"), _POSITION_COLUMNS, how)
