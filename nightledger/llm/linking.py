"""Find verified links and their connected components from buckets of candidate similar sets.

A bucket may hold millions of near-duplicates, so its pairs are not enumerated. Components need only
enough links to preserve connectivity, and these are found in two steps:

1. Each set is verified against one *pivot*, the most representative member of its buckets. This
   alone connects most of a near-duplicate cluster.
2. In buckets that still span several components, each set outside the largest component is joined
   with all other sets, in tiles of bounded size. Two exact upper bounds on the overlap prune most
   of these pairs inside the join, and the rest are verified.

Verification is skipped only for pairs that are already connected or provably below the threshold.
"""

from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import to_list_column, parent_indices
from nightledger.llm.blocks import Columns
from nightledger.llm.sieve import might_contain
from nightledger.operators import graph
from nightledger.operators.relational import aggregate, create_empty_df
from nightledger.operators.skew import HotKeys
from nightledger.storage.scratch import Workspace

# ``tokens`` may omit elements that are unique to the set; ``size`` still includes them.
SETS_SCHEMA = "id bigint, size bigint, tokens array<bigint>, sketch array<bigint>"

_SKETCH_WORDS = 8
_TILE_ROWS = 512
# Testing this many pairs inside a join costs about as much as shuffling one row a few times.
PAIRS_PER_ROW = 500


def build_set_columns(
    ids: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, bounds: np.ndarray
) -> Columns:
    """Build the columns of ``SETS_SCHEMA``.

    Each token flips one bit of its set's sketch, so the Hamming distance between two sketches is a
    lower bound on the number of tokens in which the sets differ.
    """
    n_bits = 64 * _SKETCH_WORDS
    bit_indices, flips = np.unique(
        parent_indices(bounds) * n_bits + tokens % n_bits, return_counts=True
    )
    parity = np.zeros(len(ids) * n_bits, bool)
    parity[bit_indices] = flips % 2
    sketches = np.packbits(parity).view(np.int64)
    return {
        "id": ids,
        "size": sizes,
        "tokens": to_list_column(tokens, bounds),
        "sketch": to_list_column(sketches, np.arange(len(ids) + 1) * _SKETCH_WORDS),
    }


@dataclass(frozen=True)
class Buckets:
    """Entries of the candidate buckets that span more than one component.

    Each entry has the bucket's ``key``, ``n_rows``, largest component (``main``) and number of sets
    outside it (``outsiders``); the set's ``id``, ``size`` and ``component``; and an upper bound on
    the overlap (``reach``).
    """

    work: Workspace
    threshold: Fraction
    entries: DataFrame
    hot: HotKeys

    @classmethod
    def of(cls, work: Workspace, entries: DataFrame, threshold: Fraction) -> "Buckets":
        """Bucket ``entries`` (``key``, ``id``, ``size``, ``reach``), with one component per set.

        Any two linked sets must share a key under which both have a ``reach`` of at least their
        overlap. A set's size is always a valid ``reach``.
        """
        bucket_sizes = work.store(
            aggregate(entries, ["key"], "count(*) AS n_rows").where("n_rows > 1")
        )
        hot_keys = HotKeys.from_sizes(bucket_sizes, ["key"], "n_rows")
        candidates = hot_keys.join(
            entries.where(might_contain(bucket_sizes, "key")), bucket_sizes, ["id"]
        ).selectExpr(
            "*",
            "id AS component",
            "bigint(NULL) AS main",
            "n_rows AS outsiders",
            "sum(n_rows) OVER (PARTITION BY id) AS typicality",
        )
        return cls(work, threshold, work.store(candidates), hot_keys)

    def components(self, sets: DataFrame) -> DataFrame:
        """Return the ``id`` and ``component`` of each linked set, excluding component roots.

        A component is labelled by its root, the smallest id in it. Pivot rounds repeat, with pivots
        chosen by hash, as long as they cost less than testing the pairs they eliminate.
        """
        labels = create_empty_df(self.work.spark, "id bigint, component bigint")
        remaining, prev_n_pairs = self, None
        for iteration in count():
            priority_expr = f"xxhash64(id, {iteration})" if iteration else "typicality"
            labels = self._merged(
                labels, self._verified(remaining._pivot_pairs(priority_expr), sets)
            )
            remaining, n_rows, n_pairs = remaining._regrouped(labels)
            if (
                n_pairs if prev_n_pairs is None else prev_n_pairs - n_pairs
            ) <= PAIRS_PER_ROW * n_rows:
                break
            prev_n_pairs = n_pairs
        if not n_pairs:
            return labels
        return self._merged(
            labels, self._verified(remaining._outsider_pairs(sets), sets)
        )

    def links(self, sets: DataFrame) -> DataFrame:
        """Return each link once, as ``id``, a smaller ``other_id``, ``overlap`` and ``jaccard``."""
        return self._verified(self._outsider_pairs(sets), sets)

    def _pivot_pairs(self, priority_expr: str) -> DataFrame:
        """Pair each set with the highest-priority pivot in its buckets that it could link to."""
        names = ("id", "size", "reach", "component")
        fields = ", ".join(f"{name} AS other_{name}" for name in names)
        pivot_expr = f"max(struct({priority_expr} AS preference, {fields})) AS pivot"
        with_pivots = self.hot.join(
            self.entries, aggregate(self.entries, ["key"], pivot_expr), ["id"]
        )
        candidates = with_pivots.select("*", "pivot.*").where(
            f"component <> other_component AND {self._suffices('least(reach, other_reach)')}"
        )
        return aggregate(candidates, ["id"], "max(pivot).other_id AS other_id")

    def _regrouped(self, labels: DataFrame) -> tuple["Buckets", int, float]:
        """Apply ``labels`` and return the unresolved buckets with their row and untested pair counts."""
        labelled = (
            self.entries.select("key", "id", "size", "reach")
            .join(labels, "id", "left")
            .withColumn("component", F.expr("coalesce(component, id)"))
        )
        bucket_stats = aggregate(
            aggregate(labelled, ["key", "component"], "count(*) AS members"),
            ["key"],
            "sum(members) AS n_rows",
            "sum(members) - max(members) AS outsiders",
            "max_by(component, members) AS main",
        )
        bucket_stats = self.work.store(bucket_stats.where("outsiders > 0"))
        n_rows, n_pairs = bucket_stats.selectExpr(
            "sum(n_rows)", "sum(double(n_rows) * outsiders)"
        ).first()
        entries = self.work.store(self.hot.join(labelled, bucket_stats, ["id"]))
        return replace(self, entries=entries), n_rows or 0, n_pairs or 0

    def _outsider_pairs(self, sets: DataFrame) -> DataFrame:
        """Return the cross-component pairs in each bucket that the overlap bounds cannot prune."""

        def tile_count_expr(rows: str) -> str:
            return f"int(ceil({rows} / {_TILE_ROWS}))"

        def assign_tiles(
            entries: DataFrame, count_col: str, other_count_col: str
        ) -> DataFrame:
            return entries.selectExpr(
                "*",
                f"pmod(hash(id), {tile_count_expr(count_col)}) AS {count_col}_tile",
                f"explode(sequence(0, {tile_count_expr(other_count_col)} - 1)) AS {other_count_col}_tile",
            )

        with_sketches = self.entries.join(
            sets.selectExpr("id", "size(tokens) AS held", "sketch"), "id"
        )
        non_main_entries = assign_tiles(
            with_sketches.where("NOT component <=> main"), "outsiders", "n_rows"
        )
        all_entries = _with_other_prefix(
            assign_tiles(with_sketches, "n_rows", "outsiders")
        )
        hamming_expr = " + ".join(
            f"bit_count(sketch[{word}] ^ other_sketch[{word}])"
            for word in range(_SKETCH_WORDS)
        )
        conditions = [
            *(
                f"{name} = other_{name}"
                for name in ("key", "outsiders_tile", "n_rows_tile")
            ),
            "component <> other_component",
            "(other_component <=> main OR other_id < id)",
            self._suffices("least(reach, other_reach)"),
            self._suffices(f"((held + other_held - ({hamming_expr})) DIV 2)"),
        ]
        pairs = non_main_entries.join(all_entries, F.expr(" AND ".join(conditions)))
        return pairs.select("id", "other_id").distinct()

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold."""
        joined = pairs = self.work.store(pairs)
        token_sets = sets.select("id", "size", "tokens")
        for join_key, side in (
            ("id", token_sets),
            ("other_id", _with_other_prefix(token_sets)),
        ):
            prefiltered = side.where(might_contain(pairs, join_key))
            joined = HotKeys.counted(pairs, [join_key]).join(
                joined, prefiltered, ["id", "other_id"]
            )
        overlap_expr = "explode(array(bigint(size(array_intersect(tokens, other_tokens))))) AS overlap"
        links = (
            joined.selectExpr("id", "other_id", "size", "other_size", overlap_expr)
            .where(self._suffices("overlap"))
            .withColumn("jaccard", F.expr("overlap / (size + other_size - overlap)"))
        )
        return self.work.store(links.drop("size", "other_size"))

    def _merged(self, labels: DataFrame, links: DataFrame) -> DataFrame:
        if links.isEmpty():
            return labels
        edges = links.selectExpr("greatest(id, other_id)", "least(id, other_id)").union(
            labels
        )
        return graph.components(edges.toDF("node", "anchor")).toDF("id", "component")

    def _suffices(self, overlap_expr: str) -> str:
        """Build a SQL predicate: the overlap meets the threshold for ``size`` and ``other_size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"{numerator + denominator}L * {overlap_expr} >= {numerator}L * (size + other_size)"


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"other_{name}" for name in rows.columns))
