"""Exact set membership as a column expression, using a Bloom filter cascade.

The first filter contains the member keys. The second contains the first filter's false positives
from the key universe, the third contains the members that are false positives of the second, and
so on until a filter has no false positives (Larisch et al., "CRLite"). A key in the universe is a
member if and only if it passes an odd number of consecutive filters. Filters are built and probed
using only SQL functions.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.operators.relational import aggregate
from nightledger.storage.scratch import workspace

# A half-full filter with k probes has a false positive rate of 1 in 2^k.
_LATER_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A bit array stored as 64-bit ``words``, in which each key sets ``probes`` bits."""

    level: int
    probes: int
    words: Sequence[int]

    @classmethod
    def build(
        cls, keys_df: DataFrame, num_keys: int, level: int, probes: int
    ) -> "BloomFilter":
        """Build a filter from ``keys_df.key``, sized for ``num_keys`` keys."""
        words = [0] * math.ceil(num_keys * probes / math.log(2) / 64)
        empty_filter = cls(level, probes, words)
        bits = F.transform(
            empty_filter._probe_numbers(),
            lambda probe: empty_filter._bit(F.col("key"), probe),
        )
        bits_df = keys_df.select(F.explode(bits).alias("bit"))
        words_df = aggregate(
            bits_df, ["bit DIV 64"], "bit_or(shiftleft(1L, int(bit % 64)))"
        )
        for index, word in words_df.collect():
            words[index] = word
        return cls(level, probes, tuple(words))

    def passes(self, key: Column) -> Column:
        """Test whether the filter might contain ``key``; there are no false negatives."""
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")

        def is_set(probe: Column) -> Column:
            bit = self._bit(key, probe)
            return (
                F.bit_get(
                    words[F.shiftright(bit, 6).cast("int")], (bit % 64).cast("int")
                )
                == 1
            )

        return F.forall(self._probe_numbers(), is_set)

    def _probe_numbers(self) -> Column:
        return F.expr(f"sequence(1, {self.probes})")

    def _bit(self, key: Column, probe: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.level), probe, key), F.lit(64 * len(self.words))
        )


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters that separate members from non-members within a fixed key universe."""

    levels: Sequence[BloomFilter]

    @classmethod
    def build(cls, members_df: DataFrame, universe_df: DataFrame) -> "BloomCascade":
        """Encode ``members_df.key`` against ``universe_df.key``; both may contain duplicates.

        The first filter is sized to give about as many false positives as there are members, so
        the cascade takes a few bytes per member and grows only logarithmically with the universe.
        """
        with workspace(members_df.sparkSession) as scratch:
            included_df = scratch.store(members_df.select("key").distinct())
            num_keys = included_df.count()
            if not num_keys:
                return cls(())
            universe_size = universe_df.selectExpr(
                "approx_count_distinct(key)"
            ).first()[0]
            probes = math.ceil(math.log2(max(universe_size / num_keys, 2)))
            levels = [BloomFilter.build(included_df, num_keys, 0, probes)]

            candidates_df = universe_df.where(levels[0].passes(F.col("key")))
            labeled_df = candidates_df.selectExpr("key", "false AS listed").union(
                included_df.selectExpr("key", "true AS listed")
            )
            non_members_df = aggregate(
                labeled_df, ["key"], "any(listed) AS listed"
            ).where("NOT listed")
            false_positives_df = scratch.store(non_members_df.select("key"))
            while num_keys := false_positives_df.count():
                levels.append(
                    BloomFilter.build(
                        false_positives_df, num_keys, len(levels), _LATER_PROBES
                    )
                )
                next_false_positives_df = scratch.store(
                    included_df.where(levels[-1].passes(F.col("key")))
                )
                included_df, false_positives_df = (
                    false_positives_df,
                    next_false_positives_df,
                )
            return cls(tuple(levels))

    def holds(self, key: Column) -> Column:
        """Test membership of ``key``: exact within the universe, arbitrary outside it."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member
