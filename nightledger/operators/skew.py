"""Salting for skewed joins, where a few keys account for a large share of one side's rows.

The rows of a hot key are distributed across salt buckets, and the other side's matching rows are
replicated to every bucket. All other keys use salt 0. This does not rely on adaptive query
execution, and the choice of hot keys never affects results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.relational import aggregate
from nightledger.session import get_hot_group_threshold, get_shuffle_partitions

# Caps both the number of hot keys collected and the replication factor of their lookup rows.
_MAX_SALT_BUCKETS = 1024
_MAX_BROADCAST_ROWS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values of the ``keys`` columns, and the number of salt buckets for each."""

    keys: Sequence[str]
    hashes: Sequence[int] = ()
    salts: int = 1

    @classmethod
    def counted(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by counting rows per key in the materialized table ``df``."""
        if df.count() < get_salting_threshold(df.sparkSession):
            return cls(keys)
        return cls.from_sizes(aggregate(df, keys, "count(*) AS _rows"), keys, "_rows")

    @classmethod
    def from_sizes(
        cls, counts_df: DataFrame, keys: Sequence[str], count_col: str
    ) -> "HotKeys":
        """Select hot keys from a table with per-key row counts in ``count_col``."""
        spark = counts_df.sparkSession
        num_salts = get_salt_count(spark)
        hot_keys_df = counts_df.where(f"{count_col} >= {get_salting_threshold(spark)}")
        top_hashes_df = (
            hot_keys_df.orderBy(count_col, ascending=False)
            .limit(num_salts)
            .selectExpr(_build_hash_expr(keys))
        )
        return cls(keys, [row[0] for row in top_hashes_df.collect()], num_salts)

    def deal(self, df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Add ``_salt`` by hashing ``salt_cols``, so it is deterministic across task retries."""
        return df.selectExpr(
            "*",
            f"int(pmod({_build_hash_expr(salt_cols)}, {self._salts_of_key()})) AS _salt",
        )

    def repeat(self, lookup_df: DataFrame) -> DataFrame:
        """Add ``_salt``, replicating each row to every salt bucket of its key."""
        salt_expr = (
            f"explode(sequence(0, {self._salts_of_key()} - 1))" if self.hashes else "0"
        )
        return lookup_df.selectExpr("*", f"{salt_expr} AS _salt")

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        salt_cols: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join on the keys, salting the hot-key rows of ``df`` by ``salt_cols``."""
        if not self.hashes:
            return df.join(lookup_df, list(self.keys), how)
        joined_df = self.deal(df, salt_cols).join(
            self.repeat(lookup_df), [*self.keys, "_salt"], how
        )
        return joined_df.drop("_salt")

    def _salts_of_key(self) -> str:
        if not self.hashes:
            return "1"
        hash_literals = ", ".join(f"{value}L" for value in self.hashes)
        return (
            f"IF({_build_hash_expr(self.keys)} IN ({hash_literals}), {self.salts}, 1)"
        )


def join_statistics(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left join a narrow, materialized table of per-key statistics: broadcast if small, else salted."""
    if stats_df.count() <= _MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(stats_df), list(keys), "left")
    return HotKeys.counted(df, keys).join(df, stats_df, salt_cols, "left")


def get_salting_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is salted; well below task capacity, as salting is cheap."""
    return max(get_hot_group_threshold(spark) // 32, 2)


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salt buckets per hot key."""
    return min(get_shuffle_partitions(spark), _MAX_SALT_BUCKETS)


def _build_hash_expr(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"
