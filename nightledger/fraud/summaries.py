"""Summaries of fraud events and flags for investigators, and backtests of the rule thresholds."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.fraud.patterns import (
    IS_REJECT,
    IS_SUCCESS,
    RuleThresholds,
    with_signals,
)
from nightledger.fraud.rules import AMOUNT_PROBING, EVENT_KEY, TWO_CITIES
from nightledger.histories.lookups import Holders
from nightledger.operators.relational import (
    aggregate,
    get_max_row_per_key,
    join_null_safe,
)
from nightledger.operators.temporal import Versions


def summarize_daily_events(events: DataFrame) -> DataFrame:
    """Count report rows, passports and newly reported passports per day and rule."""
    passport_days = aggregate(
        events,
        ["CAST(event_dt AS DATE) AS event_day", "event_type", "passport"],
        "count(*) AS report_rows",
    ).selectExpr(
        "*", "min(event_day) OVER (PARTITION BY event_type, passport) AS first_day"
    )
    return aggregate(
        passport_days,
        ["event_day", "event_type"],
        "sum(report_rows) AS report_rows",
        "count(passport) AS passports",
        "count(passport) FILTER (WHERE event_day = first_day) AS new_passports",
    )


def get_top_passports(events: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` passports, ranked by number of rules violated, then by event count."""
    distinct_events = events.where("passport IS NOT NULL").select(*EVENT_KEY).distinct()
    passport_stats = aggregate(
        distinct_events,
        ["passport"],
        "bigint(bit_count(bit_or(shiftleft(1, int(event_type))))) AS rules_broken",
        "count(*) AS event_count",
        "min(event_dt) AS first_event",
        "max(event_dt) AS last_event",
    )
    sorted_passports = passport_stats.orderBy(
        F.desc("rules_broken"), F.desc("event_count"), "passport"
    )
    sort_struct = "struct(-rules_broken, -event_count, passport, struct(*) AS entry)"
    return (
        sorted_passports.limit(top_n)
        .selectExpr(f"sort_array(collect_list({sort_struct})) AS ranking")
        .selectExpr("posexplode(ranking) AS (position, ranked)")
        .selectExpr("position + 1L AS place", "ranked.entry.*")
    )


def compute_terminal_rates(flagged: DataFrame) -> DataFrame:
    """Compute rejects, behaviour rule hits, flagged cards and the hit rate per terminal."""
    is_hit = "two_cities OR amount_probing"
    return aggregate(
        flagged.where("terminal IS NOT NULL"),
        ["terminal"],
        "count(*) AS transaction_count",
        f"count_if({IS_REJECT}) AS rejects",
        "count_if(two_cities) AS two_city_hits",
        "count_if(amount_probing) AS probing_hits",
        f"count(DISTINCT IF({is_hit}, card_num, NULL)) AS flagged_cards",
        f"count_if({is_hit}) / count(*) AS flagged_share",
    )


def summarize_deleted_terminal_activity(
    transactions: DataFrame, terminals: Versions
) -> DataFrame:
    """Summarize the transactions each terminal processed while missing from the snapshots."""
    deleted_versions = terminals.transform(
        lambda df: df.where("deleted_flg = 'Y'")
    ).distinct()
    matched_transactions = deleted_versions.attach(
        transactions, "trans_date"
    ).selectExpr("*", f"IF({IS_SUCCESS}, amt, 0) AS moved")
    return aggregate(
        get_max_row_per_key(
            matched_transactions,
            ["trans_id"],
            ["terminal", "trans_date", "card_num", "moved"],
        ),
        ["terminal"],
        "count(*) AS transaction_count",
        "count(DISTINCT card_num) AS cards",
        "sum(moved) AS success_amt",
        "min(trans_date) AS first_trans_date",
        "max(trans_date) AS last_trans_date",
    )


def compute_blacklist_exposure(
    transactions: DataFrame, holders: Holders, blacklist: DataFrame
) -> DataFrame:
    """Summarize the activity of each blacklisted passport that has transactions.

    Count transactions before and since its entry date, and sum the successful amounts since then.
    """
    entry_dates = aggregate(blacklist, ["passport_num"], "min(entry_dt) AS entry_dt")
    blacklisted_holders = holders.distinct(client=["passport_num"]).with_clients(
        lambda clients: join_null_safe(clients, entry_dates, ["passport_num"])
    )
    matched_transactions = blacklisted_holders.attach(transactions).selectExpr(
        "passport_num",
        "entry_dt",
        "trans_id",
        "trans_date",
        f"IF({IS_SUCCESS}, amt, 0) AS moved",
        "(trans_date < CAST(entry_dt AS TIMESTAMP_NTZ)) IS TRUE AS early",
    )
    return aggregate(
        matched_transactions.distinct(),
        ["passport_num", "entry_dt"],
        "count_if(early) AS before_entry",
        "count_if(NOT early) AS since_entry",
        "sum(IF(early, 0, moved)) AS success_amt_since",
        "max(trans_date) AS last_trans_date",
    )


def diff_events(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the events found only in ``after`` ('added') or only in ``before`` ('withdrawn')."""
    combined = before.selectExpr(*EVENT_KEY, "false AS later").unionByName(
        after.selectExpr(*EVENT_KEY, "true AS later")
    )
    return (
        aggregate(
            combined, EVENT_KEY, "bool_and(later) AS added", "bool_or(later) AS stands"
        )
        .where("added OR NOT stands")
        .selectExpr(*EVENT_KEY, "IF(added, 'added', 'withdrawn') AS change_type")
    )


def sweep_thresholds(
    transactions: DataFrame,
    cities: Versions,
    city_minutes: Sequence[int] = (15, 30, 60, 120),
    probing_minutes: Sequence[int] = (10, 20, 40),
    run_lengths: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Count flagged transactions and cards for each threshold setting in a single pass."""
    conditions = {
        (TWO_CITIES, minutes, 0): RuleThresholds(
            city_gap=timedelta(minutes=minutes)
        ).two_cities
        for minutes in city_minutes
    } | {
        (AMOUNT_PROBING, minutes, run_length): RuleThresholds(
            probing_span=timedelta(minutes=minutes), rejects=run_length
        ).amount_probing
        for minutes in probing_minutes
        for run_length in run_lengths
    }
    hits_per_card = aggregate(
        with_signals(transactions, cities, run_lengths).where(
            " OR ".join(conditions.values())
        ),
        ["card_num"],
        *(
            f"count_if({condition}) AS hits_{i}"
            for i, condition in enumerate(conditions.values())
        ),
    )
    summary_structs = ", ".join(
        f"struct('{event_type}' AS event_type, {minutes} AS limit_minutes, {run_length} AS rejects_needed, "
        f"coalesce(sum(hits_{i}), 0) AS flagged, count_if(hits_{i} > 0) AS cards)"
        for i, (event_type, minutes, run_length) in enumerate(conditions)
    )
    return hits_per_card.selectExpr(f"array({summary_structs}) AS settings").selectExpr(
        "inline(settings)"
    )
