"""Card behaviour profiling: card segmentation and transaction anomaly scoring."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.fraud.patterns import IS_REJECT
from nightledger.operators.relational import aggregate, join_null_safe
from nightledger.operators.temporal import Versions
from nightledger.storage.scratch import materialize

_LOG_AMOUNT = "ln(1 + abs(double(amt)))"
_CARD_FEATURES = {
    "log_count": "ln(count(*))",
    "mean_log_amt": f"avg({_LOG_AMOUNT})",
    "reject_share": f"avg(int({IS_REJECT}))",
    "cash_share": "avg(int(oper_type <=> 'WITHDRAW'))",
}
# A standard deviation below this is floating-point noise on a constant feature.
_EPSILON = 1e-12
# Smoothing prior: each card's profile includes this many pseudo-transactions at the global average.
_PRIOR_ROWS = 5
_HOURS_PER_DAYPART = 3


def segments(
    transactions: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return each card's four behaviour features and a k-means ``segment`` from their z-scores."""
    card_features = materialize(
        aggregate(
            transactions.where("card_num IS NOT NULL"),
            ["card_num"],
            *(f"{expr} AS {name}" for name, expr in _CARD_FEATURES.items()),
        )
    )
    stats = card_features.selectExpr(
        *(f"(avg({name}), stddev_pop({name}))" for name in _CARD_FEATURES)
    )
    z_scores = [
        f"({name} - {mean}D) / {stddev}D"
        for name, (mean, stddev) in zip(_CARD_FEATURES, stats.first(), strict=True)
        if stddev is not None and stddev > _EPSILON
    ]
    if not z_scores:
        return card_features.selectExpr("*", "0 AS segment")
    scaled = card_features.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(z_scores)})"))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=30, tol=0.02, predictionCol="segment"
    ).fit(scaled)
    return model.transform(scaled).drop("features")


def score_anomalies(transactions: DataFrame, cities: Versions) -> DataFrame:
    """Compute an anomaly score for each card transaction from its amount, hour and city.

    Each component is a leave-one-out negative log-likelihood under the card's other transactions,
    smoothed with a global prior so that a new card is scored like an average one. ``score`` is the
    sum of the three, and ``main_cause`` names the largest. ``cities`` must match at most one city
    per transaction.
    """
    with_city = cities.attach(
        transactions.where("card_num IS NOT NULL"), "trans_date", "left"
    )
    features = with_city.selectExpr(
        "*",
        f"hour(trans_date) DIV {_HOURS_PER_DAYPART} AS daypart",
        f"{_LOG_AMOUNT} AS size",
    )
    group_keys = ["card_num", "daypart", "city"]
    group_stats = materialize(
        aggregate(
            features,
            group_keys,
            "count(*) AS n",
            "sum(size) AS sizes",
            "sum(size * size) AS squares",
        )
    )
    total_count, global_mean, global_mean_square = group_stats.selectExpr(
        "coalesce(sum(n), 1)",
        "coalesce(sum(sizes) / sum(n), 0)",
        "coalesce(sum(squares) / sum(n), 0)",
    ).first()

    # Windows stay small: a card has one row per daypart and city, regardless of transaction count.
    profiles = group_stats.repartition("card_num").selectExpr(
        *group_keys,
        f"sum(n) OVER (PARTITION BY card_num) - 1 + {_PRIOR_ROWS} AS weight",
        "sum(sizes) OVER (PARTITION BY card_num) AS sizes",
        "sum(squares) OVER (PARTITION BY card_num) AS squares",
        "sum(n) OVER (PARTITION BY card_num, daypart) AS daypart_rows",
        "sum(n) OVER (PARTITION BY card_num, city) AS city_rows",
    )
    for feature in ("daypart", "city"):
        shares = aggregate(
            group_stats, [feature], f"sum(n) / {total_count} AS {feature}_share"
        )
        profiles = join_null_safe(profiles, shares, [feature])

    def build_surprise_expr(feature: str) -> str:
        return f"ln(weight / ({feature}_rows - 1 + {_PRIOR_ROWS} * {feature}_share))"

    card_mean = f"((sizes - size + {_PRIOR_ROWS * global_mean}D) / weight)"
    variance = f"(squares - size * size + {_PRIOR_ROWS * global_mean_square}D) / weight - pow({card_mean}, 2)"
    return (
        join_null_safe(features, profiles, group_keys)
        .selectExpr(
            "trans_id",
            "card_num",
            "trans_date",
            "amt",
            "city",
            f"pow(size - {card_mean}, 2) / (2 * greatest({variance}, 0.01D)) AS amount_surprise",
            f"{build_surprise_expr('daypart')} AS hour_surprise",
            f"IF(city IS NULL, 0, {build_surprise_expr('city')}) AS city_surprise",
        )
        .selectExpr(
            "*",
            "amount_surprise + hour_surprise + city_surprise AS score",
            """CASE greatest(amount_surprise, hour_surprise, city_surprise)
                   WHEN amount_surprise THEN 'amount' WHEN hour_surprise THEN 'hour' ELSE 'city'
               END AS main_cause""",
        )
    )
