"""Fraud investigation views: city conflicts, reject runs, bursts, duplicate charges and refunds."""

from datetime import timedelta

from pyspark.sql import DataFrame

from nightledger.fraud.patterns import (
    DEFAULT_THRESHOLDS,
    IS_REJECT,
    IS_SUCCESS,
    RuleThresholds,
    build_card_sequences,
    two_city_hits,
)
from nightledger.functions.times import interval
from nightledger.functions.windows import forward_fill, backward_fill
from nightledger.operators.relational import aggregate, join_null_safe
from nightledger.operators.sequences import Sequences
from nightledger.operators.temporal import Versions
from nightledger.storage.scratch import materialize


def find_nearest_city_conflicts(
    transactions: DataFrame,
    cities: Versions,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find the card's closest-in-time transaction in another city, per two-city hit and city.

    Ties are broken by smallest id, then smallest city. All transactions in a *visit* (same card,
    timestamp and city) share the result, so it is computed once per visit and joined back.
    """
    # Both sides of a conflict are hits, so all other transactions can be filtered out first.
    rule_inputs = transactions.select("trans_id", "card_num", "trans_date", "terminal")
    hits = materialize(
        cities.attach(two_city_hits(rule_inputs, cities, thresholds), "trans_date")
    )
    visit_keys = ["card_num", "trans_date", "city"]
    visits = aggregate(hits, visit_keys, "min(trans_id) AS trans_id")
    sequences = Sequences.measure(
        hits, ["card_num"], ["trans_date", "trans_id", "city"]
    )
    conflicts = (
        sequences.scan(visits, _with_nearest_other_visit, per=["city"])
        .where(f"other.gap < {interval(thresholds.city_gap)}")
        .select(*visit_keys, "other")
    )
    return (
        join_null_safe(hits, conflicts, visit_keys)
        .selectExpr(
            "trans_id",
            "city",
            "card_num",
            "trans_date",
            "other.visit.trans_id AS other_trans_id",
            "other.visit.city AS other_city",
            "other.visit.trans_date AS other_trans_date",
        )
        .distinct()
    )


def find_reject_runs(
    transactions: DataFrame, min_length: int = DEFAULT_THRESHOLDS.rejects
) -> DataFrame:
    """Find each maximal run of at least ``min_length`` rejects on a card and the next transaction."""

    def with_run_columns(df: DataFrame, window: str) -> DataFrame:
        return df.selectExpr(
            "*",
            f"{forward_fill('IF(rejected, NULL, trans_id)', window)} AS run",
            f"NOT lag(rejected, 1, false) OVER ({window}) AS opens",
            f"NOT lead(rejected, 1, false) OVER ({window}) AS closes",
            f"amt < lag(amt) OVER ({window}) AS falls",
            f"lead(trans_id) OVER ({window}) AS next_trans_id",
            f"lead(oper_result) OVER ({window}) AS next_result",
        )

    card_txns = transactions.where("card_num IS NOT NULL").selectExpr(
        "trans_id",
        "card_num",
        "trans_date",
        "amt",
        "oper_result",
        f"{IS_REJECT} AS rejected",
    )
    rejects = (
        build_card_sequences(card_txns)
        .scan(card_txns, with_run_columns, per=["rejected"])
        .where("rejected")
    )
    runs = aggregate(
        rejects,
        ["card_num", "run"],
        "max(trans_id) FILTER (WHERE opens) AS first_trans_id",
        "min(trans_date) AS started_at",
        "max(trans_date) AS ended_at",
        "count(*) AS rejects",
        "bool_and(opens OR falls) AS amounts_fall",
        "max(next_trans_id) FILTER (WHERE closes) AS next_trans_id",
        "max(next_result) FILTER (WHERE closes) AS next_result",
    )
    return runs.where(f"rejects >= {min_length}").selectExpr(
        "first_trans_id", "* EXCEPT (first_trans_id, run)"
    )


def find_bursts(
    transactions: DataFrame,
    span: timedelta = DEFAULT_THRESHOLDS.probing_span,
    max_operations: int = 3,
) -> DataFrame:
    """Find transactions at which the card's rolling count over ``span`` exceeds ``max_operations``.

    Each transaction emits an entry event (+1) at its timestamp and an exit event (-1) ``span``
    later. The rolling totals are running sums of these events, sampled by a read event (0) that
    sorts after all entries and exits with the same timestamp.
    """
    candidates = transactions.where("card_num IS NOT NULL").selectExpr(
        "trans_id", "card_num", "trans_date", "amt", f"{IS_REJECT} AS rejected"
    )
    if max_operations > 0:
        # Prefilter: most transactions have no neighbour within the span, so cannot be in a burst.
        nearest_gap = (
            "least(trans_date - lag(trans_date) OVER ({window}), "
            "lead(trans_date) OVER ({window}) - trans_date)"
        )
        candidates = materialize(
            build_card_sequences(candidates).where(
                candidates, f"{nearest_gap} < {interval(span)}"
            )
        )
    events = candidates.selectExpr(
        "*", "explode(array(1, 0, -1)) AS operations"
    ).selectExpr(
        "trans_id",
        "card_num",
        f"IF(operations < 0, trans_date + {interval(span)}, trans_date) AS moment",
        "operations = 0 AS reading",
        "operations",
        "IF(rejected, operations, 0) AS rejects",
        "CASE operations WHEN 1 THEN amt WHEN -1 THEN -amt ELSE 0 END AS total_amt",
    )
    return (
        Sequences.measure(events, ["card_num"], ["moment", "reading", "trans_id"])
        .running_sums(events, ["operations", "rejects", "total_amt"])
        .where(f"reading AND operations > {max_operations}")
        .selectExpr(
            "trans_id",
            "card_num",
            "moment AS trans_date",
            "operations",
            "rejects",
            "CAST(total_amt AS DECIMAL(28, 2)) AS total_amt",
        )
    )


def find_duplicate_charges(
    transactions: DataFrame, span: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Find successes that repeat another's card, terminal, type and amount in under ``span``."""
    match_keys = ["card_num", "terminal", "oper_type", "amt"]

    def with_previous_charge(df: DataFrame, window: str) -> DataFrame:
        return df.selectExpr(
            "*",
            f"lag(trans_id) OVER ({window}) AS earlier_trans_id",
            f"lag(trans_date) OVER ({window}) AS earlier_trans_date",
        )

    charges = transactions.where(f"card_num IS NOT NULL AND {IS_SUCCESS}").select(
        "trans_id", "trans_date", *match_keys
    )
    return (
        Sequences.measure(charges, match_keys, ["trans_date", "trans_id"])
        .scan(charges, with_previous_charge)
        .where(f"trans_date - earlier_trans_date < {interval(span)}")
    )


def find_excess_refunds(transactions: DataFrame) -> DataFrame:
    """Find refunds after which a card's total refunds at a terminal exceed its payments there.

    A refund is an operation with a negative amount. Only successes with a card and a terminal are
    counted. ``uncovered_amt`` is the part of the refund not covered by earlier payments.
    """
    partition_keys = ["card_num", "terminal"]
    sort_keys = ["trans_date", "trans_id"]
    settled = (
        transactions.where(f"{IS_SUCCESS} AND (oper_type = 'PAYMENT' OR amt < 0)")
        .where("card_num IS NOT NULL AND terminal IS NOT NULL")
        .selectExpr("trans_id", "trans_date", *partition_keys, "amt", "amt AS balance")
    )
    uncovered_expr = "CAST(-greatest(amt, balance) AS DECIMAL(18, 2)) AS uncovered_amt"
    return (
        Sequences.measure(settled, partition_keys, sort_keys)
        .running_sums(settled, ["balance"])
        .where("amt < 0 AND balance < 0")
        .selectExpr("* EXCEPT (balance)", uncovered_expr)
    )


def _with_nearest_other_visit(visits: DataFrame, window: str) -> DataFrame:
    """Add the struct ``other``: the nearest ``visit`` in another city and the time ``gap`` to it.

    Visits that share a timestamp are in different cities, so the first two contain the best match
    for any city. A timestamp with no match has visits in the current city only, so the match is
    forward- or backward-filled across it.
    """

    def build_match_expr(pair_col: str) -> str:
        return f"IF({pair_col}.first.city <> city, {pair_col}.first, {pair_col}.second)"

    def build_sort_key(visit_col: str) -> str:
        gap = f"abs({visit_col}.trans_date - trans_date)"
        return (
            f"IF({visit_col} IS NULL, NULL, struct({gap} AS gap, {visit_col} AS visit))"
        )

    current_visit = "struct(trans_id, city, trans_date)"
    second_visit = "IF(following.trans_date = trans_date, following, NULL)"
    first_two_visits = (
        f"IF(opens, struct({current_visit} AS first, {second_visit} AS second), NULL)"
    )
    return (
        visits.selectExpr(
            "*",
            f"NOT lag(trans_date) OVER ({window}) <=> trans_date AS opens",
            f"lead({current_visit}) OVER ({window}) AS following",
        )
        .selectExpr("*", f"{forward_fill(first_two_visits, window)} AS instant")
        .selectExpr(
            "*",
            f"lag(instant) OVER ({window}) AS earlier",
            f"lead(instant) OVER ({window}) AS later",
        )
        .selectExpr(
            "*",
            f"{build_match_expr('instant')} AS beside",
            f"{forward_fill(build_match_expr('earlier'), window)} AS behind",
            f"{backward_fill(build_match_expr('later'), window)} AS ahead",
        )
        .selectExpr(
            "*",
            f"least({build_sort_key('beside')}, {build_sort_key('behind')}, {build_sort_key('ahead')}) AS other",
        )
    )
