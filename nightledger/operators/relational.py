"""Joins and per-key aggregations that tolerate data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left_df``.

    Also use this to join rows to a per-key aggregate. Adaptive query execution splits a hot key
    only if both sides come directly from a shuffle. A plain equi-join would reuse the aggregate's
    partitioning and leave the hot key in one task; a null-safe join cannot reuse it.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    joined_df = left_df.join(
        right_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    )
    return (
        joined_df if how in ("semi", "anti") else joined_df.drop(*key_aliases.values())
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all its columns. Either side may be skewed."""
    return join_null_safe(df, keys_df.distinct(), keys_df.columns, "semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``, the complement of :func:`semi_join`."""
    return join_null_safe(df, keys_df.distinct(), keys_df.columns, "anti")


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, ordered by ``columns`` with nulls lowest.

    Uses an aggregate rather than a window, so that a hot key is reduced before the shuffle.
    """
    max_struct = F.expr(f"max(struct({', '.join(columns)})) AS _greatest")
    return df.groupBy(*keys).agg(max_struct).selectExpr(*keys, "_greatest.*")


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``, all given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op step that blocks predicate pushdown.

    A filter pushed below a projection recomputes the columns it references, which doubles the
    work for parsed text.
    """
    return df.selectExpr("inline(array(struct(*)))")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS row) LIMIT 0"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
