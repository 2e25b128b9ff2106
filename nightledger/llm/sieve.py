"""Join a large table with a small set of integer keys using a Bloom filter (``operators.sieve``)."""

from pyspark.sql import Column, DataFrame

from nightledger.operators.sieve import may_match

_MOST_WORDS = 2**20
_KEYS_PER_WORD = 8


def might_contain(lookup_df: DataFrame, key: str) -> Column:
    """Test if integer ``key`` is in the materialized ``lookup_df``, with rare false positives."""
    keys = lookup_df.selectExpr(f"bigint({key}) AS key")
    return may_match(
        keys,
        f"bigint({key})",
        stored=False,
        keys_per_word=_KEYS_PER_WORD,
        most_words=_MOST_WORDS,
    )


def join_by_id(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Inner, left or anti join on ``doc_id``; rows rejected by the Bloom filter skip the join."""
    is_candidate = might_contain(lookup_df, "doc_id")
    joined = docs.where(is_candidate).join(lookup_df, "doc_id", how)
    if how == "inner":
        return joined
    return joined.unionByName(docs.where(~is_candidate), allowMissingColumns=True)
