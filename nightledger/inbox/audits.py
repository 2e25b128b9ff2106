"""Dry-run audits that show how loading a delivery would affect the warehouse."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from nightledger.functions.times import MIN_TIMESTAMP, time_by_feed, timestamp
from nightledger.inbox.parsing import (
    DELIVERY_ORDER,
    IS_VALID,
    IS_REJECTED,
    deduplicate_daily,
)
from nightledger.operators import scd2
from nightledger.operators.relational import aggregate, get_max_row_per_key
from nightledger.schemas import TERMINALS, TRANSACTION_ATTRIBUTES

_TRANSACTION_STRUCT = f"struct({', '.join(TRANSACTION_ATTRIBUTES)})"


def reconcile(parsed: DataFrame, fact: DataFrame, watermark: datetime) -> DataFrame:
    """Count the rejected, refused, superseded, inserted and updated lines per file date."""
    # Lines that are not loaded share a null id, so that one pass over the text counts them all.
    is_loadable = f"{IS_VALID} AND file_date > {timestamp(watermark)}"
    grouped_lines = aggregate(
        parsed,
        ["file_date", f"IF({is_loadable}, trans_id, NULL) AS trans_id"],
        f"count_if({IS_REJECTED}) AS rejected",
        f"count_if({IS_VALID}) AS good",
        f"max(struct({', '.join(DELIVERY_ORDER)}, trans_date, amt)) FILTER (WHERE {is_loadable}) AS won",
    )
    first_date_expr = "min(file_date) OVER (PARTITION BY trans_id)"
    outcomes = grouped_lines.join(
        fact.selectExpr("trans_id", "true AS stored"), "trans_id", "left"
    ).selectExpr(
        "*",
        f"IF(won IS NULL, NULL, stored IS NULL AND file_date = {first_date_expr}) AS new",
    )
    return aggregate(
        outcomes,
        ["file_date"],
        "sum(rejected + good) AS data_lines",
        "sum(rejected) AS rejected",
        "sum(IF(won IS NULL, good, 0)) AS refused",
        "sum(IF(won IS NULL, 0, good - 1)) AS superseded",
        "count_if(new) AS inserted",
        "count_if(NOT new) AS updated",
        "count_if(won.trans_date < file_date) AS late",
        "coalesce(sum(won.amt), 0) AS loaded_amt",
    )


def find_corrections(
    staged: DataFrame, fact: DataFrame, watermark: datetime
) -> DataFrame:
    """Find existing transactions that the load would overwrite with different values."""
    latest_records = get_max_row_per_key(
        staged.where(f"file_date > {timestamp(watermark)}"),
        ["trans_id"],
        ["file_date", *DELIVERY_ORDER, *TRANSACTION_ATTRIBUTES],
    )
    changed_field_exprs = ", ".join(
        f"IF({column} <=> stored.{column}, NULL, '{column}')"
        for column in TRANSACTION_ATTRIBUTES
    )
    return (
        latest_records.join(
            fact.selectExpr("trans_id", f"{_TRANSACTION_STRUCT} AS stored"), "trans_id"
        )
        .where(f"NOT stored <=> {_TRANSACTION_STRUCT}")
        .selectExpr(
            "trans_id",
            f"concat_ws(',', {changed_field_exprs}) AS changed_fields",
            "CAST(amt - stored.amt AS DECIMAL(28, 2)) AS amt_change",
            "file_date AS update_dt",
        )
    )


def find_refused_mismatches(
    staged: DataFrame, fact: DataFrame, watermark: datetime
) -> DataFrame:
    """Find refused rows that are missing from the fact table or differ from the stored values.

    A row is refused if its file date is at or before the watermark.
    """
    refused = deduplicate_daily(
        staged.where(f"file_date <= {timestamp(watermark)}"), "trans_id"
    )
    return (
        refused.join(
            fact.selectExpr("trans_id", f"{_TRANSACTION_STRUCT} AS stored"),
            "trans_id",
            "left",
        )
        .where(f"NOT stored <=> {_TRANSACTION_STRUCT}")
        .selectExpr(
            "file_date",
            "trans_id",
            "IF(stored IS NULL, 'not_stored', 'differs') AS status",
            "amt",
            "stored.amt AS stored_amt",
        )
    )


def detect_terminal_changes(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Return the terminals that the latest snapshot inserts, updates or deletes.

    The result is empty if no snapshot is staged.
    """
    latest_file_date = _get_latest_file_date(staged)
    snapshot = deduplicate_daily(
        staged.where(f"file_date = {timestamp(latest_file_date)}"), TERMINALS.key
    )
    changes = scd2.capture_changes(history, snapshot, TERMINALS).selectExpr(
        TERMINALS.key,
        "change_type",
        *(
            f"{side}.{column} AS {column.replace('terminal', side)}"
            for side in ("old", "new")
            for column in TERMINALS.attributes
        ),
    )
    return changes if latest_file_date else changes.limit(0)


def find_delisted_passports(staged: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Find previously blacklisted passports that are missing from the latest staged blacklist.

    The result is empty if no blacklist is staged.
    """
    latest_file_date = _get_latest_file_date(staged)
    staged_entries = staged.selectExpr(
        "passport_num",
        "entry_dt",
        "file_date AS listed",
        f"file_date = {timestamp(latest_file_date)} AS in_newest",
    )
    existing_entries = blacklist.selectExpr(
        "passport_num",
        "entry_dt",
        "greatest(create_dt, update_dt) AS listed",
        "false AS in_newest",
    )
    passports = aggregate(
        staged_entries.unionByName(existing_entries),
        ["passport_num"],
        "min(entry_dt) AS entry_dt",
        "max(listed) AS last_listed",
        "bool_or(in_newest) AS in_newest",
    )
    delisted = passports.where("NOT in_newest").drop("in_newest")
    return delisted if latest_file_date else delisted.limit(0)


def find_calendar_gaps(
    file_dates: DataFrame, watermarks: Mapping[str, datetime]
) -> DataFrame:
    """Find missing date ranges between each ``feed``'s watermark and its latest ``file_date``."""
    previous_date_expr = "lag(file_date) OVER (PARTITION BY feed ORDER BY file_date)"
    watermark_expr = f"nullif({time_by_feed(watermarks)}, {timestamp(MIN_TIMESTAMP)})"
    return (
        file_dates.distinct()
        .selectExpr(
            "feed",
            f"date(greatest({previous_date_expr}, {watermark_expr})) + 1 AS first_missing",
            "date(file_date) - 1 AS last_missing",
        )
        .where("first_missing <= last_missing")
    )


def _get_latest_file_date(staged: DataFrame) -> datetime | None:
    return staged.selectExpr("max(file_date)").first()[0]
