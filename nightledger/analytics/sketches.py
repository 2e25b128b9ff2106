"""Approximate aggregations using mergeable sketches, which avoid shuffling raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.relational import aggregate, join_null_safe
from nightledger.operators.temporal import Versions

# 2^13 registers give a standard error of about 1.2%.
_HLL_PRECISION = 13
# A quantile's rank error is at most 1/5000 of the group size.
_QUANTILE_ACCURACY = 5000
# Doubles are not relied on for cent precision at or above this amount.
_INEXACT_AMOUNT_THRESHOLD = 10**13


def estimate_active_cards(transactions: DataFrame, cities: Versions) -> DataFrame:
    """Estimate distinct cards per city and day, and per city overall (null ``trans_day``)."""
    daily_sketches = aggregate(
        cities.attach(transactions.where("card_num IS NOT NULL"), "trans_date"),
        ["city", "CAST(trans_date AS DATE) AS trans_day"],
        f"hll_sketch_agg(xxhash64(card_num), {_HLL_PRECISION}) AS sketch",
    )
    with_rollup = daily_sketches.selectExpr(
        "city", "explode(array(trans_day, NULL)) AS trans_day", "sketch"
    )
    return aggregate(
        with_rollup,
        ["city", "trans_day"],
        "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_cards",
    )


def estimate_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return the exact count and approximate amount percentiles per operation type and result.

    The sketch stores doubles, so very large estimates are joined back to an actual decimal amount.
    That lookup reads only the row groups that contain such amounts.
    """
    group_keys = ["oper_type", "oper_result"]
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    estimates = aggregate(
        transactions,
        group_keys,
        "count(*) AS transaction_count",
        f"approx_percentile(double(amt), array({fractions}), {_QUANTILE_ACCURACY}) AS estimates",
    ).selectExpr(
        *group_keys,
        "transaction_count",
        "posexplode(estimates) AS (position, estimate)",
    )
    large_amounts = aggregate(
        transactions.where(
            f"amt >= {_INEXACT_AMOUNT_THRESHOLD}.00 OR amt <= -{_INEXACT_AMOUNT_THRESHOLD}.00"
        ),
        [*group_keys, "double(amt) AS estimate"],
        "max(amt) AS amt",
    )
    amount_expr = "coalesce(amt, try_cast(estimate AS DECIMAL(18, 2)))"
    return aggregate(
        join_null_safe(estimates, large_amounts, [*group_keys, "estimate"], "left"),
        [*group_keys, "transaction_count"],
        *(
            f"max({amount_expr}) FILTER (WHERE position = {position}) AS p{percentile}"
            for position, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the cards and terminals that account for at least ``min_share`` of all transactions.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per key type, with no false
    negatives. An exact count of just those candidates then removes the false positives.
    """
    columns = {"card": "card_num", "terminal": "terminal"}
    sketches = transactions.freqItems(list(columns.values()), min_share / 2).first()
    candidates = [
        F.when(
            F.col(column).isin([value for value in sketch if value is not None]),
            F.col(column),
        )
        for column, sketch in zip(columns.values(), sketches, strict=True)
    ]
    by_key_type = transactions.select(*candidates).toDF(*columns)
    keys = by_key_type.unpivot([], None, "key_type", "key_value")
    counts = aggregate(keys.dropna(), keys.columns, "count(*) AS approx_count")
    return counts.where(f"approx_count >= {min_share} * {transactions.count()}")
