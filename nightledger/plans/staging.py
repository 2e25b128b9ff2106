"""Staging: parse or extract each feed once, and quarantine invalid rows.

Each run overwrites the feed's ``stg_<feed>`` table. Downstream steps read that table, so text is
parsed once and the bank's database is queried once.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from nightledger.functions.times import timestamp
from nightledger.inbox.parsing import (
    IS_VALID,
    IS_REJECTED,
    FileFeed,
    good_rows,
    get_rejected_rows,
)
from nightledger.operators.relational import aggregate
from nightledger.schemas import Dimension
from nightledger.sources.bank import Bank
from nightledger.sources.tables import Inbox
from nightledger.storage.warehouse import Transaction, Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batches:
    """A feed's valid rows and their distinct file dates in ascending order."""

    rows: DataFrame
    dates: Sequence[datetime]

    def after(self, cutoff: datetime) -> "Batches":
        """Return the batches dated strictly after ``cutoff``."""
        return self._where(
            f"file_date > {timestamp(cutoff)}", lambda date: date > cutoff
        )

    def up_to(self, cutoff: datetime) -> "Batches":
        """Return the batches dated at or before ``cutoff``."""
        return self._where(
            f"file_date <= {timestamp(cutoff)}", lambda date: date <= cutoff
        )

    def _where(
        self, condition: str, date_filter: Callable[[datetime], bool]
    ) -> "Batches":
        return Batches(
            self.rows.where(condition), list(filter(date_filter, self.dates))
        )


@dataclass(frozen=True)
class Delivery:
    """A feed's staged files: all parsed rows and the metadata needed to load them.

    See :class:`~nightledger.sources.tables.FeedFiles` for the schema of ``files``.
    """

    feed: FileFeed
    parsed: DataFrame
    batches: Batches
    dates: Sequence[datetime]
    rejected: int
    files: DataFrame | None

    @classmethod
    def of(
        cls, feed: FileFeed, parsed_df: DataFrame, files: DataFrame | None = None
    ) -> "Delivery":
        """Build a delivery from parsed rows, collecting only one summary row per calendar day."""
        stats = aggregate(
            parsed_df,
            ["file_date"],
            f"count_if({IS_VALID}) AS good",
            f"count_if({IS_REJECTED}) AS rejected",
        ).collect()
        batches = Batches(
            good_rows(parsed_df), sorted(row.file_date for row in stats if row.good)
        )
        dates = sorted(row.file_date for row in stats)
        return cls(
            feed, parsed_df, batches, dates, sum(row.rejected for row in stats), files
        )

    def outcomes(self, status: str, up_to: datetime | None = None) -> DataFrame | None:
        """Return ``files``, with row counts and ``status`` set for the files that were read.

        If ``up_to`` is given, files dated after it are marked 'staged' instead.
        """
        if self.files is None:
            return None
        agg_exprs = (f"count_if({IS_VALID}) AS good", f"count_if({IS_REJECTED}) AS bad")
        status_expr = f"IF(file_date > {timestamp(up_to)}, 'staged', '{status}')"
        counts_df = aggregate(self.parsed, ["file_name"], *agg_exprs)
        return self.files.join(counts_df, "file_name", "left").selectExpr(
            "* EXCEPT (status, good, bad)",
            f"IF(status = 'read', {status_expr}, status) AS status",
            "IF(status = 'read', coalesce(good, 0), NULL) AS good_rows",
            "IF(status = 'read', coalesce(bad, 0), NULL) AS bad_rows",
        )


def stage_files(
    change: Transaction, feed: FileFeed, inbox: Inbox, watermark: datetime | None = None
) -> Delivery:
    """Overwrite the feed's staging table with the rows currently in the inbox.

    For a guarded feed, files dated at or before ``watermark`` may be skipped.
    """
    feed_files = inbox.open_feed(feed.name, watermark if feed.guarded else None)
    parsed_df = change.replace(f"stg_{feed.name}", feed.parse(feed_files.rows))
    return Delivery.of(feed, parsed_df, feed_files.files)


def stage_only(
    warehouse: Warehouse, inbox: Inbox, feed: FileFeed, run_dt: datetime | None = None
) -> DataFrame:
    """Stage a feed without loading it, record its rejects and files, and return the valid rows."""
    with warehouse.transaction() as change:
        delivery = stage_files(change, feed, inbox)
        quarantine(change, delivery)
        record_files(change, delivery.outcomes("staged"), run_dt)
    return delivery.batches.rows


def stage_bank_changes(
    change: Transaction, dimension: Dimension, bank: Bank
) -> DataFrame:
    """Overwrite the feed's staging table with the source rows changed since its watermark."""
    extract_df = bank.extract(dimension.bank_table, change.watermarks[dimension.feed])
    return change.replace(f"stg_{dimension.feed}", extract_df)


def quarantine(change: Transaction, delivery: Delivery) -> None:
    """Append rejected rows to ``quarantine``, skipping those recorded by an earlier run."""
    if delivery.rejected:
        _log.warning(
            "%s: %d rows cannot be loaded", delivery.feed.name, delivery.rejected
        )
        rejected_df = get_rejected_rows(delivery.parsed, delivery.feed)
        change.append_new("quarantine", rejected_df, rejected_df.columns)


def record_refusals(
    change: Transaction, delivery: Delivery, watermark: datetime
) -> None:
    """Append a guarded feed's files dated at or before ``watermark`` to ``refused_files``."""
    if not delivery.feed.guarded:
        return
    delivered_df, dates = delivery.parsed, delivery.dates
    if delivery.files is not None:
        delivered_df = delivery.files
        dates = sorted(
            date for (date,) in delivered_df.select("file_date").distinct().collect()
        )
    refused_dates = [date for date in dates if date <= watermark]
    if not refused_dates:
        return
    for date in refused_dates:
        _log.warning(
            "%s: refused %s, loaded up to %s",
            delivery.feed.name,
            date.date(),
            watermark,
        )
    refused_df = delivered_df.where(f"file_date <= {timestamp(watermark)}").selectExpr(
        f"'{delivery.feed.name}' AS feed",
        "file_name",
        "file_date",
        f"{timestamp(watermark)} AS last_update",
    )
    change.append_new("refused_files", refused_df.distinct(), refused_df.columns)


def record_files(
    change: Transaction, files: DataFrame | None, run_dt: datetime | None
) -> None:
    """Append each file's status to ``inbox_ledger`` under ``run_dt``, which defaults to now.

    Rerunning with the same ``run_dt`` leaves existing rows unchanged.
    """
    if files is None:
        return
    status_counts = sorted(aggregate(files, ["status"], "count(*)").collect())
    for status, count in status_counts:
        level = (
            logging.INFO
            if status in ("loaded", "staged", "backfilled")
            else logging.WARNING
        )
        _log.log(level, "inbox: %d files %s", count, status)
    run_files_df = files.selectExpr(
        f"{timestamp(run_dt or datetime.now())} AS run_dt", "*"
    )
    ledger_df = change.read("inbox_ledger", ()).unionByName(
        run_files_df, allowMissingColumns=True
    )
    change.append_new("inbox_ledger", ledger_df, ["run_dt", "file_name"])
