"""Bloom filtering to select a few keys from a large table without shuffling the whole table.

The filter is a blocked Bloom filter: all bits of a key are in one word, so a probe is a single
array access in generated code. Its size is capped because it is sent to every task. The false
positive rate grows with the number of keys, until the filter is no longer worth building. Rows
with equal keys always get the same result, and matching is null-safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.operators.relational import aggregate, join_null_safe, semi_join
from nightledger.session import is_broadcastable
from nightledger.storage.scratch import materialize

_MAX_KEYS_PER_WORD = 32
_BITS_PER_KEY = 3


def may_match(
    keys_df: DataFrame,
    *probe_exprs: str,
    stored: bool = True,
    keys_per_word: int = 4,
    most_words: int = 2**20,
) -> Column:
    """Build a Bloom filter predicate testing whether ``probe_exprs`` may match a row of ``keys_df``.

    False positives are possible, false negatives are not. ``keys_df`` is read twice, so pass a
    cheap scan. The SQL ``probe_exprs`` default to its column names and must match its column types.
    If ``stored`` is false, the filter is not materialized and each job that uses it rebuilds it.
    """
    key_count = keys_df.count()
    if key_count > _MAX_KEYS_PER_WORD * most_words:
        return F.lit(True)
    num_words = min(key_count // keys_per_word + 1, most_words)
    zero_words_df = keys_df.sparkSession.range(0, num_words, 1, 1).selectExpr(
        "int(id) AS place", "0L AS bits"
    )
    bitmasks_df = zero_words_df.union(
        keys_df.select(*_get_word_and_bitmask(num_words, *keys_df.columns))
    )
    words_df = aggregate(bitmasks_df, ["place"], "bit_or(bits) AS bits")
    bloom_df = words_df.selectExpr(
        "sort_array(collect_list(struct(place, bits))).bits AS words"
    )
    word_index, bitmask = _get_word_and_bitmask(
        num_words, *(probe_exprs or keys_df.columns)
    )
    return (materialize(bloom_df) if stored else bloom_df).scalar()[
        word_index
    ].bitwiseAND(bitmask) == bitmask


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows matching ``keys_df`` on all its columns; none is shuffled."""
    if is_broadcastable(keys_df):
        return join_null_safe(df, keys_df, keys_df.columns, "semi")
    cast_keys = (
        F.col(name).try_cast(df.schema[name].dataType).alias(name)
        for name in keys_df.columns
    )
    return df.where(may_match(keys_df.select(*cast_keys)))


def bloom_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Run an exact semi join, shuffling only the rows that pass :func:`bloom_prefilter`."""
    candidates_df = bloom_prefilter(df, keys_df)
    return (
        candidates_df
        if is_broadcastable(keys_df)
        else semi_join(candidates_df, keys_df)
    )


def _get_word_and_bitmask(num_words: int, *columns: str) -> tuple[Column, Column]:
    """Return a key's word index and its bitmask within that word."""
    key_hash = f"xxhash64({', '.join(columns)})"
    bit_exprs = (
        f"shiftleft(1L, int(({key_hash} >>> {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    return F.expr(f"int(({key_hash} >>> {6 * _BITS_PER_KEY}) % {num_words})"), F.expr(
        " | ".join(bit_exprs)
    )
