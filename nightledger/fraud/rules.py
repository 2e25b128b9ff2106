"""The four fraud rules and the events they report.

An event identifies a cardholder as of the transaction time: ``event_dt``, ``passport``, ``fio``
(the full name), ``phone`` and ``event_type``. A transaction without a holder produces no event,
but is still part of the card's transaction sequence for pattern detection.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.fraud.patterns import (
    DEFAULT_THRESHOLDS,
    RuleThresholds,
    build_card_sequences,
    find_pattern_hits,
    with_pattern_flags,
)
from nightledger.functions.times import timestamp
from nightledger.histories.lookups import Holders, get_terminal_cities
from nightledger.operators.relational import aggregate, join_null_safe
from nightledger.operators.sieve import may_match
from nightledger.session import run_in_parallel, is_broadcastable
from nightledger.sources.tables import TableSource
from nightledger.storage.scratch import materialize

# The event types of the report.
INVALID_PASSPORT = "1"
EXPIRED_CONTRACT = "2"
TWO_CITIES = "3"
AMOUNT_PROBING = "4"

# The columns that identify an event in the report.
EVENT_KEY = ("event_dt", "passport", "event_type")

# The transaction columns that the rules read.
RULE_INPUT_COLUMNS = ("trans_id", "trans_date", "card_num", "oper_result", "terminal")

_PASSPORT_IS_INVALID = "blacklisted OR trans_date > passport_valid_to"
_CONTRACT_IS_EXPIRED = "trans_date > valid_to"
_DOCUMENT_RULES = {
    INVALID_PASSPORT: _PASSPORT_IS_INVALID,
    EXPIRED_CONTRACT: _CONTRACT_IS_EXPIRED,
}
_BEHAVIOUR_RULES = {TWO_CITIES: "two_cities", AMOUNT_PROBING: "amount_probing"}
_EVENT_COLUMNS = ("trans_date AS event_dt", "passport_num AS passport", "fio", "phone")


def filter_invalid_passports(
    transactions: DataFrame, holders: Holders, blacklist: DataFrame
) -> DataFrame:
    """Return transaction-holder pairs whose passport had expired or is blacklisted.

    The blacklist applies regardless of when the passport was added to it.
    """
    is_suspect = F.col("blacklisted") | _may_be_expired(
        "passport_valid_to", transactions
    )
    suspect_holders = holders.with_clients(
        lambda df: _mark_blacklisted(df, blacklist).where(is_suspect)
    )
    return suspect_holders.attach(transactions).where(_PASSPORT_IS_INVALID)


def filter_expired_contracts(transactions: DataFrame, holders: Holders) -> DataFrame:
    """Return transaction-holder pairs whose account contract had expired.

    A contract with a null ``valid_to`` never expires.
    """
    is_suspect = _may_be_expired("valid_to", transactions)
    suspect_holders = holders.with_accounts(lambda df: df.where(is_suspect))
    return suspect_holders.attach(transactions).where(_CONTRACT_IS_EXPIRED)


def find_invalid_passport_events(
    transactions: DataFrame, holders: Holders, blacklist: DataFrame
) -> DataFrame:
    """Return the events for rule 1. Unlike those of the other rules, they are deduplicated."""
    hits = filter_invalid_passports(transactions, holders, blacklist)
    return to_events(hits, INVALID_PASSPORT).distinct()


def find_expired_contract_events(
    transactions: DataFrame, holders: Holders
) -> DataFrame:
    """Return the events for rule 2."""
    return to_events(filter_expired_contracts(transactions, holders), EXPIRED_CONTRACT)


def find_document_violations(tables: TableSource, transactions: DataFrame) -> DataFrame:
    """Return one row per transaction, holder and violated document rule (rules 1 and 2)."""
    holders = _with_suspect_flag(
        _get_holders_with_blacklist_flag(tables, transactions), transactions
    )
    return _explode_matching_rules(
        holders.attach(transactions).where("suspect"), _DOCUMENT_RULES
    )


def detect_fraud_events(
    tables: TableSource,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
    transactions: DataFrame | None = None,
) -> DataFrame:
    """Return the events of all four rules for ``transactions`` (default: the whole fact table).

    Transactions are flagged first and then joined to their holders once. Only those that are
    flagged, or whose card may belong to a suspect account, enter that join.
    """
    if transactions is None:
        transactions = tables["fct_transactions"]
    rule_input = transactions.selectExpr(*RULE_INPUT_COLUMNS)

    def build_holders_and_prefilter() -> tuple[Holders, Column]:
        holders = _with_suspect_flag(
            _get_holders_with_blacklist_flag(tables, rule_input), rule_input
        )
        if is_broadcastable(rule_input):
            return holders, F.lit(True)
        suspect_cards = materialize(
            holders.cards.rows.where("suspect").select("card_num")
        )
        return holders, may_match(suspect_cards)

    (holders, may_be_suspect), cities, sequences = run_in_parallel(
        tables.spark,
        [
            build_holders_and_prefilter,
            lambda: get_terminal_cities(tables, rule_input),
            lambda: build_card_sequences(rule_input),
        ],
    )
    flagged = find_pattern_hits(
        rule_input, sequences, cities, thresholds, also=may_be_suspect
    )
    candidates = holders.attach(flagged).where(
        "suspect OR two_cities OR amount_probing"
    )
    hits = _explode_matching_rules(candidates, _DOCUMENT_RULES | _BEHAVIOUR_RULES)
    # Deduplicate rule 1 events only; the others are counted per transaction and exploded back.
    should_deduplicate = f"event_type = '{INVALID_PASSPORT}'"
    group_keys = [
        *_EVENT_COLUMNS,
        "event_type",
        f"IF({should_deduplicate}, NULL, trans_id) AS _source",
    ]
    explode_expr = (
        f"explode(sequence(1L, IF({should_deduplicate}, 1L, _copies))) AS _copy"
    )
    event_counts = aggregate(hits, group_keys, "count(*) AS _copies")
    return event_counts.selectExpr("*", explode_expr).drop(
        "_source", "_copies", "_copy"
    )


def flag_transactions(
    tables: TableSource, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per transaction, with ``has_holder`` and a flag for each rule."""
    transactions = tables["fct_transactions"]
    holders, flagged = run_in_parallel(
        tables.spark,
        [
            lambda: Holders.of(tables),
            lambda: _flag_patterns(tables, transactions, thresholds),
        ],
    )
    holders = holders.distinct(
        account=["valid_to"], client=["passport_num", "passport_valid_to"]
    )
    clients = holders.clients.transform(
        lambda df: _mark_blacklisted(df, tables["fct_passport_blacklist"])
    )
    has_holder = "blacklisted IS NOT NULL"
    return aggregate(
        replace(holders, clients=clients).attach(flagged, "left"),
        ["trans_id", "trans_date", "card_num"],
        f"bool_or({has_holder}) AS has_holder",
        f"bool_or(({_PASSPORT_IS_INVALID}) IS TRUE) AS invalid_passport",
        f"bool_or({has_holder} AND ({_CONTRACT_IS_EXPIRED}) IS TRUE) AS expired_contract",
        "bool_or(two_cities) AS two_cities",
        "bool_or(amount_probing) AS amount_probing",
    )


def to_events(hits: DataFrame, event_type: str) -> DataFrame:
    """Convert transaction-holder pairs to events of the given type."""
    return hits.selectExpr(*_EVENT_COLUMNS, f"'{event_type}' AS event_type")


def to_report(events: DataFrame, report_dt: datetime) -> DataFrame:
    """Add ``report_dt`` to the events to match the report table's schema."""
    return events.selectExpr("*", f"{timestamp(report_dt)} AS report_dt")


def _flag_patterns(
    tables: TableSource, transactions: DataFrame, thresholds: RuleThresholds
) -> DataFrame:
    cities = get_terminal_cities(tables, transactions)
    return with_pattern_flags(
        transactions.selectExpr(*RULE_INPUT_COLUMNS), cities, thresholds
    )


def _get_holders_with_blacklist_flag(
    tables: TableSource, transactions: DataFrame
) -> Holders:
    """Return the holders with a ``blacklisted`` flag on each client version."""
    holders = Holders.of(tables, transactions)
    blacklist = tables["fct_passport_blacklist"]
    clients = holders.clients.transform(lambda df: _mark_blacklisted(df, blacklist))
    return replace(holders, clients=clients)


def _with_suspect_flag(holders: Holders, transactions: DataFrame) -> Holders:
    """Flag as ``suspect`` the card versions whose account or client could violate rule 1 or 2."""
    may_be_invalid = F.col("blacklisted") | _may_be_expired(
        "passport_valid_to", transactions
    )
    suspect_client_accounts = holders.with_clients(
        lambda df: df.where(may_be_invalid)
    ).accounts.rows
    expired_accounts = holders.accounts.rows.where(
        _may_be_expired("valid_to", transactions)
    )
    accounts = suspect_client_accounts.unionByName(expired_accounts).selectExpr(
        "account", "true AS suspect"
    )
    suspect_accounts = materialize(accounts.distinct())
    cards = holders.cards.transform(
        lambda df: df.join(suspect_accounts, "account", "left")
    )
    return replace(holders, cards=cards)


def _explode_matching_rules(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Emit each row once per ``event_type`` whose condition it satisfies."""
    stack_args = ", ".join(
        f"({condition}), '{event_type}'" for event_type, condition in conditions.items()
    )
    stacked = df.selectExpr(
        "*", f"stack({len(conditions)}, {stack_args}) AS (_hit, event_type)"
    )
    return stacked.where("_hit").drop("_hit")


def _may_be_expired(expiry_column: str, transactions: DataFrame) -> Column:
    """Check whether ``expiry_column`` precedes both ``effective_to`` and the latest transaction.

    Few versions match this predicate, so filtering on it lets the first join drop most transactions.
    """
    max_trans_date = transactions.selectExpr("max(trans_date)").scalar()
    return F.col(expiry_column) < F.least("effective_to", max_trans_date)


def _mark_blacklisted(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    blacklisted_passports = blacklist.selectExpr(
        "passport_num", "true AS listed"
    ).distinct()
    return join_null_safe(
        clients, blacklisted_passports, ["passport_num"], "left"
    ).selectExpr("* EXCEPT (listed)", "listed IS NOT NULL AS blacklisted")
