"""Streaming fraud alerts that handle out-of-order transactions and arbitrary batch boundaries.

Each transaction must be delivered exactly once. A micro-batch is evaluated against the dimension
histories and the blacklist in the warehouse at processing time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightledger.fraud import rules
from nightledger.fraud.patterns import (
    DEFAULT_THRESHOLDS,
    RuleThresholds,
    probing_hits,
    two_city_hits,
)
from nightledger.functions.times import day_of, interval
from nightledger.histories.lookups import get_terminal_cities
from nightledger.operators.temporal import filter_by_time_proximity
from nightledger.storage.scratch import materialize
from nightledger.storage.tables import partitions_of
from nightledger.storage.warehouse import Snapshot, Transaction, Warehouse
from nightledger.streaming.commits import append_to_journal, journaled, start_stream

DOCUMENT_ALERTS = "alerts_documents"
TWO_CITY_ALERTS = "alerts_two_cities"
PROBING_ALERTS = "alerts_amount_probing"


def start_document_alerts(
    warehouse: Warehouse, transactions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Alert on invalid passports and expired contracts, once per transaction, client and rule."""

    def process_batch(txn: Transaction, batch: DataFrame, _: Snapshot) -> None:
        hits_df = rules.find_document_violations(txn, batch)
        alerts_df = hits_df.selectExpr(
            "trans_id", "event_type", "client_id", "trans_date AS event_dt"
        )
        txn.append(DOCUMENT_ALERTS, alerts_df.distinct())

    stream_df = transactions.select("trans_id", "trans_date", "card_num")
    return start_stream(stream_df, warehouse, DOCUMENT_ALERTS, process_batch, every)


def start_two_city_alerts(
    warehouse: Warehouse,
    transactions: DataFrame,
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Append alerts for both transactions in a two-city hit once the second one arrives."""

    def process_batch(txn: Transaction, batch: DataFrame, _: Snapshot) -> None:
        events_df = _journal_with_nearby_events(
            txn, TWO_CITY_ALERTS, batch, limits.city_gap, reach=1
        )
        hits_df = two_city_hits(events_df, get_terminal_cities(txn, events_df), limits)
        alerts_df = hits_df.select("trans_id", "card_num", "trans_date")
        txn.append_new(TWO_CITY_ALERTS, _repartition_by_day(alerts_df), ["trans_id"])

    stream_df = transactions.select("trans_id", "card_num", "trans_date", "terminal")
    return start_stream(stream_df, warehouse, TWO_CITY_ALERTS, process_batch, every)


def start_probing_alerts(
    warehouse: Warehouse,
    transactions: DataFrame,
    limits: RuleThresholds = DEFAULT_THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an alert per probing hit, retracting it if a late transaction breaks the pattern."""

    def process_batch(txn: Transaction, batch: DataFrame, _: Snapshot) -> None:
        # A new event affects rows up to one span away; re-evaluating those needs one more span.
        events_df = _journal_with_nearby_events(
            txn, PROBING_ALERTS, batch, limits.probing_span, reach=2
        )
        is_affected = "spans_away <= 1"
        alerts_df = (
            probing_hits(events_df, limits)
            .where(is_affected)
            .select("trans_id", "card_num", "trans_date", "first_reject_dt")
        )
        affected_df = events_df.where(is_affected)
        days = partitions_of(affected_df, day_of("trans_date"))
        unchanged_df = txn.read(PROBING_ALERTS, days).join(
            affected_df, "trans_id", "anti"
        )
        txn.append(
            PROBING_ALERTS,
            _repartition_by_day(unchanged_df.unionByName(alerts_df)),
            days,
        )

    stream_df = transactions.select("trans_id", "card_num", "trans_date", "oper_result")
    return start_stream(stream_df, warehouse, PROBING_ALERTS, process_batch, every)


def _journal_with_nearby_events(
    txn: Transaction, name: str, batch: DataFrame, span: timedelta, reach: int
) -> DataFrame:
    """Journal a batch and return it with previously received, nearby events for the same cards.

    ``spans_away`` is a row's time distance from the batch in units of ``span``, at most ``reach``.
    """
    new_df = append_to_journal(
        txn, name, _repartition_by_day(batch.where("card_num IS NOT NULL"))
    )
    batch_events_df = new_df.selectExpr("*", "0 AS spans_away")
    margin = interval((reach + 1) * (span + timedelta(seconds=1)))
    start_date, end_date = (f"date(trans_date {sign} {margin})" for sign in "-+")
    days_df = new_df.selectExpr(f"explode(sequence({start_date}, {end_date})) AS day")
    journal_df = journaled(txn, name, partitions_of(days_df, day_of("day")))
    if journal_df is None:
        return batch_events_df
    event_times_df = new_df.select("card_num", "trans_date")
    nearby_df = filter_by_time_proximity(
        journal_df, event_times_df, "card_num", "trans_date", span, reach
    )
    return batch_events_df.unionByName(materialize(nearby_df))


def _repartition_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance by day so that a batch writes a few files per day instead of one per task."""
    with_day_df = rows.selectExpr("*", "date(trans_date) AS _day")
    return with_day_df.hint("rebalance", "_day").drop("_day")
